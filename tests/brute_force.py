"""Simple reference implementations of ridge regression and upload parsing to test against."""

from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from gustline.models.settings import STANDARD_INPUTS
from gustline.queries import features_sql, streams_sql
from tests.support import run_sql

INPUTS = list(STANDARD_INPUTS)
FARM_HOUR = ["site_id", "windfarm", "valid_at"]


def in_order(rows: DataFrame | pd.DataFrame, *keys: str) -> pd.DataFrame:
    """Return the rows as a pandas DataFrame sorted by `keys`, or by farm and hour by default."""
    rows = rows.toArrow().to_pandas() if isinstance(rows, DataFrame) else rows
    return rows.sort_values(list(keys) or FARM_HOUR).reset_index(drop=True)


def assert_close(actual: object, expected: object, tolerance: float = 1e-9) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), tolerance, tolerance
    )


@cache
def subset(
    folder: str, name: str, sql: str = features_sql.SPLIT_TRAIN_PREDICT
) -> pd.DataFrame:
    """Return the train or predict split, computed with DuckDB."""
    return in_order(
        run_sql(
            f"SELECT * EXCLUDE (subset) FROM ({sql}) WHERE subset = '{name}'", folder
        ).to_pandas()
    )


def filter_training_rows(train: pd.DataFrame) -> pd.DataFrame:
    return train[train.wp > -0.1].dropna(subset=INPUTS).reset_index(drop=True)


def median_baseline_error(power: pd.Series) -> float:
    """Return the mean absolute error of a baseline that always predicts the median."""
    return (power - power.median()).abs().mean()


class ReferenceRidge:
    """Ridge regression fitted directly on the rows by least squares, using all standard features or those in `kept`."""

    def __init__(
        self,
        rows: pd.DataFrame,
        alpha: float = 30.0,
        kept: Iterable[str] | None = None,
        with_intercept: bool = True,
    ) -> None:
        features = rows[INPUTS]
        self._farms = sorted(rows.windfarm.unique())
        self._mean = features.mean()
        self._scale = features.std(ddof=0).where(features.nunique() > 1, 1.0)
        encoded = self._encoded(rows)
        if kept is not None:
            encoded = encoded[
                list(dict.fromkeys([*kept, *["intercept"] * with_intercept]))
            ]
        self.coefficients = penalised_least_squares(encoded, rows.wp, alpha)

    def predict(self, rows: pd.DataFrame) -> pd.Series:
        predictions = (
            np.exp(self._encoded(rows)[self.coefficients.index] @ self.coefficients)
            - 0.1
        )
        return predictions.where(rows[INPUTS].notna().all(axis=1))

    def errors(self, rows: pd.DataFrame) -> tuple[float, float]:
        """Return the mean absolute error and mean squared error."""
        abs_errors = (self.predict(rows) - rows.wp).abs()
        return abs_errors.mean(), (abs_errors**2).mean()

    def _encoded(self, rows: pd.DataFrame) -> pd.DataFrame:
        scaled = ((rows[INPUTS] - self._mean) / self._scale).add_prefix("num__")
        indicators = {
            f"cat__windfarm_{farm}": (rows.windfarm == farm).astype(float)
            for farm in self._farms
        }
        return scaled.assign(**indicators, intercept=1.0)


def penalised_least_squares(
    features: pd.DataFrame, power: pd.Series, alpha: float
) -> pd.Series:
    """Fit ridge coefficients for ln(power + 0.1). The `intercept` column is not penalised."""
    penalties = (
        np.sqrt(alpha) * np.eye(features.shape[1])[features.columns != "intercept"]
    )
    target = np.concatenate([np.log(power + 0.1), np.zeros(len(penalties))])
    return pd.Series(
        np.linalg.lstsq(np.vstack([features, penalties]), target)[0], features.columns
    )


def load_valid_upload_lines(
    folder: str, required_columns: Sequence[str] = ()
) -> pd.DataFrame:
    """Parse the data lines of uploads that pass validation and also contain `required_columns`."""
    ids_sql = (
        f"SELECT upload_id FROM ({streams_sql.VALIDATE_UPLOADS}) WHERE verdict = 'ok'"
    )
    records = []
    for upload in run_sql(
        f"SELECT DISTINCT * FROM score_uploads WHERE upload_id IN ({ids_sql})", folder
    ).to_pylist():
        header, *lines = (
            line.split(",")
            for line in upload.pop("body").replace("\r\n", "\n").split("\n")
            if line
        )
        if set(required_columns) <= set(header):
            for line_no, fields in enumerate(lines, 1):
                records.append(
                    {
                        **upload,
                        "line_no": line_no,
                        **{name: fields[header.index(name)] for name in header},
                    }
                )
    rows = in_order(pd.DataFrame(records), "upload_id", "line_no").astype(
        dict.fromkeys(INPUTS, float)
    )
    return rows.assign(
        wp=pd.to_numeric(rows.wp, errors="coerce").replace([np.inf, -np.inf], np.nan)
    )
