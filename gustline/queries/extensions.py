"""Example user-defined operations, registered by name and then used in settings like the built-in ones.

A module like this one can be listed under `plugins` in a settings file.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, sqrt, stddev_pop

from gustline.features import (
    FEATURE_KINDS,
    WINDOW_REDUCERS,
    ColumnFeature,
    Combine,
    FeatureSpec,
    Math,
    Rolling,
    WindowReducer,
)
from gustline.functions.numeric import COMBINERS, MATH_OPERATIONS, clamp, total
from gustline.functions.sliding import over_windows
from gustline.names import LEAD, SPEED
from gustline.operators.clipping import CLIP_METHODS, BoundsSpec, ClipSettings, clip
from gustline.operators.panel import Panel
from gustline.operators.reduction import (
    STRATEGIES,
    ReductionSettings,
    per_hour,
    reduce_forecasts,
)
from gustline.plans import preparation
from gustline.queries import inputs
from gustline.settings import Settings
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import materialize, create_scratch_folder


@STRATEGIES.register("lead_weighted")
def lead_weighted_speed(forecasts: DataFrame, settings: ReductionSettings) -> DataFrame:
    """Average each hour's forecast wind speeds, weighted by inverse lead time."""
    weight = 1 / col(LEAD)
    return per_hour(
        forecasts.dropna(subset=[SPEED]),
        {SPEED: F.sum(col(SPEED) * weight) / F.sum(weight)},
    )


@CLIP_METHODS.register("three_sigma")
def three_sigma(settings: ClipSettings) -> BoundsSpec:
    """Define clip bounds as the mean plus or minus three population standard deviations."""
    return BoundsSpec(
        lambda mean, sigma: (mean - 3 * sigma, mean + 3 * sigma),
        aggregates=(avg, stddev_pop),
    )


@MATH_OPERATIONS.register("load")
def turbine_load(speed: Column, rated_speed: float = 12.0) -> Column:
    """Return an ideal turbine's output as a fraction of its rated power."""
    speed_ratio = clamp(speed, 0.0, rated_speed) / rated_speed
    return speed_ratio * speed_ratio * speed_ratio


@COMBINERS.register("norm")
def euclidean_norm(*parts: Column) -> Column:
    """Return the Euclidean norm of the given vector components."""
    return sqrt(total(*(part * part for part in parts)))


def trimmed_mean(windows: np.ndarray) -> np.ndarray:
    """Return the mean of each window, excluding its two smallest and two largest values."""
    return np.sort(windows, axis=1)[:, 2:-2].mean(axis=1)


WINDOW_REDUCERS.register("trim")(WindowReducer(over_windows(trimmed_mean)))


@FEATURE_KINDS.register("slope")
@dataclass(frozen=True)
class Slope(ColumnFeature):
    """Mean change per row over the last `rows` rows."""

    column: str
    rows: int

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.column,)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (f"{self.column}_d1s{self.rows}",)

    @property
    def reach(self) -> int:
        return self.rows

    def expressions(self, window: WindowSpec) -> list[Column]:
        return [
            (col(self.column) - lag(self.column, self.rows).over(window)) / self.rows
        ]


LOAD_FEATURES = FeatureSpec(
    features=(
        Math("ws", "load"),
        Combine(("u", "v"), "norm", suffix="norm"),
        Slope("ws_load", 3),
        Rolling("ws_load_d1s3", "trim", 24),
    ),
    drop=("hors", "u", "v", "ws", "wd", "wp"),
    additional_drops=3,
)


def custom_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly lead-weighted wind speed, before and after three-sigma clipping per farm."""
    reduced_df = reduce_forecasts(
        inputs.forecasts(spark, folder), ReductionSettings(all_hours=("lead_weighted",))
    )
    speeds_df = materialize(reduced_df).withColumn("ws_clipped", col(SPEED))
    return clip(
        Panel.measured(speeds_df), ClipSettings(method="three_sigma", exclude=(SPEED,))
    ).rows


def custom_feature_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Build chained features using the custom math operation, combiner, feature kind and window reducer."""
    hours_df = DataFolder(spark, folder).farm_hours()
    output_path = create_scratch_folder(spark, "featured")
    return preparation.create_features(
        spark, hours_df, output_path, Settings(features=LOAD_FEATURES)
    )["featured"]
