"""A fitted linear model that predicts log power from encoded features."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

from gustline.functions.numeric import total
from gustline.models.encoding import Design, Encoding

# Power is often exactly 0, so the model predicts ln(power + POWER_OFFSET).
POWER_OFFSET = 0.1


def power_from_log(log_prediction: Column) -> Column:
    """Invert the log transform of the target. The result isn't clipped to [0, 1]."""
    return exp(log_prediction) - POWER_OFFSET


@dataclass(frozen=True)
class PowerModel:
    """A feature encoding, one coefficient per feature (None if not selected) and an intercept."""

    encoding: Encoding
    coefficients: tuple[float | None, ...]
    intercept: float
    # Normalised importances used for feature selection, or None if selection was disabled.
    importances: tuple[float, ...] | None = None

    @property
    def design(self) -> Design:
        """The features the model was fitted on."""
        return self.encoding.design

    @property
    def kept_inputs(self) -> list[str]:
        """The names of the selected features, sorted in byte order."""
        pairs = zip(self.design.names, self.coefficients, strict=True)
        return sorted(name for name, coefficient in pairs if coefficient is not None)

    def can_score(self) -> Column:
        """Return a predicate for rows that have all numeric features, selected or not, as required in training."""
        return self.design.is_complete()

    def prediction(self) -> Column:
        """Return predicted power as a native Spark expression for batch or streaming; null if a row can't be scored."""
        design, encoding = self.design, self.encoding
        numeric_params = zip(
            design.numeric,
            encoding.centres,
            encoding.scales,
            self.coefficients,
            strict=False,
        )
        terms = [
            (col(name) - centre) * (weight / scale)
            for name, centre, scale, weight in numeric_params
            if weight
        ]
        for (column, value), weight in zip(
            design.levels, self.coefficients[len(design.numeric) :], strict=True
        ):
            if weight:
                terms.append(
                    when(col(column).cast("string") == value, weight).otherwise(0.0)
                )
        return when(
            self.can_score(), power_from_log(total(lit(self.intercept), *terms))
        )

    def weights(self, design: Design, origin: np.ndarray) -> tuple[np.ndarray, float]:
        """Return unscaled slopes aligned with `design`, which may have extra levels, and the log prediction at `origin`."""
        coefficients_by_name = dict(
            zip(self.design.names, self.coefficients, strict=True)
        )
        slopes = np.array(
            [coefficients_by_name.get(name) or 0.0 for name in design.names]
        )
        centres = np.zeros_like(slopes)
        slopes[: len(design.numeric)] /= self.encoding.scales
        centres[: len(design.numeric)] = self.encoding.centres
        return slopes, self.intercept + (origin - centres) @ slopes

    def to_record(self) -> dict:
        """Convert the model to a dict that can be serialised as JSON without loss of precision."""
        return asdict(self)

    @classmethod
    def from_record(cls, record: dict) -> "PowerModel":
        """Rebuild a model from the output of `to_record`."""
        encoding_dict = record["encoding"]
        importances = record["importances"]
        design_dict = encoding_dict["design"]
        design = Design(
            tuple(design_dict["numeric"]),
            tuple(design_dict["categorical"]),
            tuple(map(tuple, design_dict["levels"])),
        )
        encoding = Encoding(
            design, tuple(encoding_dict["centres"]), tuple(encoding_dict["scales"])
        )
        return cls(
            encoding,
            tuple(record["coefficients"]),
            record["intercept"],
            importances and tuple(importances),
        )
