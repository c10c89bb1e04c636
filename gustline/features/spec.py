"""Validate an ordered list of features and apply it to a panel."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gustline.errors import require, require_known
from gustline.features.base import Feature
from gustline.features.scan import POSITION_COLUMN, SegmentedScan, SeriesScan
from gustline.names import FARM_HOUR
from gustline.operators.panel import Panel


@dataclass(frozen=True)
class FeatureSpec:
    """Features in evaluation order; each can use the outputs of earlier features."""

    features: tuple[Feature, ...]
    # Columns to drop after all features are computed.
    drop: tuple[str, ...] = ()
    cut_warmup: bool = True
    # Extra warm-up rows to drop, for lookback features that depend on other lookback features.
    additional_drops: int = 0

    def __post_init__(self) -> None:
        require(self.additional_drops >= 0, "additional_drops can't be negative")

    @property
    def warmup(self) -> int:
        """The number of rows dropped from the start of each series: the longest warm-up plus `additional_drops`."""
        if not self.cut_warmup:
            return 0
        return (
            max((feature.warmup for feature in self.features), default=0)
            + self.additional_drops
        )

    @property
    def reach(self) -> int:
        """The maximum lookback in rows, including transitive dependencies between features."""
        lookback_by_column: dict[str, int] = {}
        for feature in self.features:
            input_lookback = max(
                (lookback_by_column.get(name, 0) for name in feature.inputs), default=0
            )
            lookback_by_column |= dict.fromkeys(
                feature.outputs, input_lookback + feature.reach
            )
        return max(lookback_by_column.values(), default=0)

    def output_columns(self, input_columns: Sequence[str]) -> list[str]:
        """Return the column names of the feature table.

        Raises ConfigurationError if a column is used before it is defined, or if an output name collides with an
        existing column that the feature isn't updating in place.
        """
        columns = dict.fromkeys(input_columns)
        for feature in self.features:
            missing = [name for name in feature.inputs if name not in columns]
            require(
                not missing, f"{feature} uses {', '.join(missing)} before it exists"
            )
            collisions = [
                name
                for name in feature.outputs
                if name in columns and name not in feature.inputs
            ]
            require(
                not collisions,
                f"{feature} would overwrite {', '.join(collisions)}; give it a suffix or another name",
            )
            columns |= dict.fromkeys(feature.outputs)
        require_known(self.drop, columns, "column to drop")
        return [name for name in columns if name not in self.drop]

    def needed_for(self, columns: Sequence[str]) -> list[Feature]:
        """Return the features required to compute the given columns, in evaluation order."""
        required_columns = set(columns)
        required_features = []
        for feature in reversed(self.features):
            if required_columns.intersection(feature.outputs):
                required_columns.update(feature.inputs)
                required_features.append(feature)
        return required_features[::-1]


def with_features(
    panel: Panel, spec: FeatureSpec, columns: Sequence[str] | None = None
) -> Panel:
    """Return the panel with features added and warm-up rows dropped.

    If `columns` is given, features that those columns don't depend on are pruned from the query plan.
    """
    available = spec.output_columns(panel.rows.columns)
    columns = available if columns is None else columns
    require_known(columns, available, "feature")

    def apply_features(scan: SeriesScan) -> DataFrame:
        for feature in spec.needed_for(columns):
            feature.add_to(scan)
        df = scan.result()
        return (
            df.filter(col(POSITION_COLUMN) >= spec.warmup) if spec.warmup else df
        ).select(*columns)

    return panel.with_positions(POSITION_COLUMN).by_length(
        lambda df: apply_features(SeriesScan(df, panel.keys)),
        lambda df: apply_features(SegmentedScan(df, panel.keys, spec.reach)),
    )


def build_features(
    panel: Panel, spec: FeatureSpec, columns: Sequence[str] | None = None
) -> DataFrame:
    """Build the feature table for a panel."""
    return with_features(panel, spec, columns).rows


def row_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build the feature table as a plain projection. The spec must have no lookback or warm-up."""
    require(
        spec.reach == spec.warmup == 0,
        "features that look back or cut rows need a panel",
    )
    return build_features(Panel(FARM_HOUR, short=df), spec)
