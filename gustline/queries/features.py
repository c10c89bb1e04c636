"""Feature queries: the standard feature table, its train/predict split, and one query per feature family."""

from pyspark.sql import DataFrame, SparkSession

from gustline.features import (
    Bands,
    Calendar,
    Combine,
    Difference,
    Feature,
    FeatureSpec,
    LagDifferences,
    Lags,
    Math,
    Rolling,
    Sector,
    Smooth,
    Wavelets,
    build_features,
    row_features,
)
from gustline.features.standard import HOURS_PER_DAY, HOURS_PER_WEEK
from gustline.names import FARM_HOUR, POWER
from gustline.operators.attach import FILLED_POWER, attach_predictions
from gustline.operators.clipping import clip
from gustline.operators.panel import Panel
from gustline.operators.selection import union_subsets
from gustline.plans import preparation
from gustline.queries import inputs
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import create_scratch_folder


def create_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 44 standard features from the clipped hourly archive, dropping each farm's first week of rows."""
    clipped_panel = clip(inputs.series(spark, folder), skip=("u", "v"))
    return preparation.create_features(
        spark, clipped_panel, create_scratch_folder(spark, "featured")
    )["featured"]


def split_train_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the train and predict tables built from the hourly archive."""
    output_paths = create_scratch_folder(spark, "train"), create_scratch_folder(
        spark, "predict"
    )
    return union_subsets(
        **preparation.split_train_predict(
            spark, inputs.features(spark, folder), *output_paths
        ).tables
    )


def raw_to_train_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the train and predict tables built from the live sites' raw deliveries."""
    return union_subsets(
        **preparation.raw_to_train_predict(
            spark, folder, create_scratch_folder(spark, "prepared")
        ).tables
    )


def features_by_forecast_order(spark: SparkSession, folder: str) -> DataFrame:
    """Augment the train table up to fourfold by treating each forecast order as a separate series."""
    return preparation.augment_train_table(
        spark, inputs.merged(spark, folder), create_scratch_folder(spark, "train")
    )["train"]


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the hour, day of month, ISO week and month."""
    spec = FeatureSpec((Calendar(("hour", "day", "week", "month")),))
    return row_features(inputs.hours(spark, folder).select(*FARM_HOUR), spec)


def math_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute power, root, reciprocal, logarithm, sigmoid, exponential and phase-shifted trigonometric features."""
    features = (
        Math("ws", "power", {"exponent": 3}, suffix="pr3"),
        Math("ws", "sqrt"),
        Math("ws", "power", {"exponent": -1, "add": 1}, suffix="frac"),
        Math("ws", "log", {"add": 1}),
        Math("ws", "exp"),
        Math("u", "sigmoid"),
        Math("ws", "exp", {"of": "sqrt"}, suffix="exp_sqrt"),
        Math("wd", "sin"),
        Math("wd", "cos", {"add": 40}, suffix="cos40"),
        Math("wd_sin", "sin", {"add": 40, "given": "sine"}, suffix="40"),
    )
    return row_features(
        inputs.hours(spark, folder),
        FeatureSpec(features, drop=("hors", "u", "v", "ws", "wd", "wp")),
    )


def direction_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Bin wind direction into twelve compass sectors (index and label) and into six (label only)."""
    spec = FeatureSpec(
        (
            Sector(12),
            Sector(12, "side_label", as_label=True),
            Sector(6, "side6_label", as_label=True),
        )
    )
    return row_features(inputs.hours(spark, folder).select(*FARM_HOUR, "wd"), spec)


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute products, a sum and power-coefficient-style interactions of wind speed and direction."""
    features = (
        Math("wd", "sin"),
        Math("wd", "cos"),
        Combine(("ws", "wd_sin"), "product"),
        Combine(("wd_cos", "wd_sin"), "product"),
        Combine(("u", "v"), "sum"),
        *(
            Combine(("ws", component), "cp_exp", suffix="cp_exp")
            for component in ("wd_sin", "wd_cos")
        ),
    )
    spec = FeatureSpec(
        features, drop=("hors", "u", "v", "ws", "wd", "wp", "wd_sin", "wd_cos")
    )
    return row_features(inputs.hours(spark, folder), spec)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lags 1 to 4 and the matching lag differences for wind speed and the sine of wind direction."""
    features = (
        feature_cls(name, (1, 2, 3, 4))
        for name in ("ws", "wd_sin")
        for feature_cls in (Lags, LagDifferences)
    )
    return _build_speed_direction_features(spark, folder, *features)


def finite_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute backward finite differences of several orders and step sizes."""
    difference_args = (
        ("ws", 1, 1),
        ("ws", 3, 1),
        ("ws", 3, 2),
        ("wd_sin", 3, 1),
        ("wd_sin", 3, 3),
    )
    return _build_speed_direction_features(
        spark, folder, *(Difference(*args) for args in difference_args)
    )


def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling means, medians, minimum, maximum and sum over full trailing windows."""
    short_term = (
        Rolling(name, reducer, n)
        for name, reducer in (("ws", "mean"), ("wd_sin", "med"))
        for n in (3, 8, 12)
    )
    long_term = (
        Rolling("ws", "min", HOURS_PER_DAY),
        Rolling("ws", "max", HOURS_PER_DAY),
        Rolling("ws", "sum", HOURS_PER_WEEK),
    )
    return _build_speed_direction_features(spark, folder, *short_term, *long_term)


def shifted_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 24-row rolling mean and standard deviation shifted by eight rows, dropping the warm-up rows."""
    spec = FeatureSpec(
        (
            Rolling("ws", "mean", HOURS_PER_DAY, shift=8),
            Rolling("u", "std", HOURS_PER_DAY, shift=8),
        ),
        drop=("ws", "u"),
    )
    return build_features(inputs.series(spark, folder, "ws", "u"), spec)


def smooth_exponential(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponentially weighted moving averages over the full history of each series."""
    return _build_speed_direction_features(
        spark, folder, Smooth(("ws", "wd_sin"), factor=0.2)
    )


def decompose_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return wind speed and five fixed, causal bands that sum to it, ordered from high to low frequency."""
    return _build_features_keeping_warmup(
        inputs.series(spark, folder, "ws"), Bands("ws", 5)
    )


def decompose_wavelet(spark: SparkSession, folder: str) -> DataFrame:
    """Return wind speed and five wavelet components, ordered from low to high frequency.

    The bands adapt to the trailing week of rows. The components sum to the wind speed and are null
    unless that window is complete.
    """
    return _build_features_keeping_warmup(
        inputs.series(spark, folder, "ws"), Wavelets("ws", 5, HOURS_PER_WEEK)
    )


def attached_target_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lags and a shifted rolling mean of power, after filling missing values with prior predictions."""
    prior_predictions_df = DataFolder(spark, folder).prior_predictions()
    filled_panel = inputs.series(spark, folder, POWER).transform(
        lambda df: attach_predictions(df, prior_predictions_df)
    )
    spec = FeatureSpec(
        (
            Lags(FILLED_POWER, (3, HOURS_PER_DAY)),
            Rolling(FILLED_POWER, "mean", HOURS_PER_DAY, shift=8),
        ),
        drop=(FILLED_POWER, "origin"),
    )
    return build_features(filled_panel, spec)


def _build_speed_direction_features(
    spark: SparkSession, folder: str, *features: Feature
) -> DataFrame:
    return _build_features_keeping_warmup(
        inputs.series(spark, folder, "ws", "wd"),
        Math("wd", "sin"),
        *features,
        drop=("ws", "wd", "wd_sin")
    )


def _build_features_keeping_warmup(
    panel: Panel, *features: Feature, drop: tuple[str, ...] = ()
) -> DataFrame:
    return build_features(panel, FeatureSpec(features, drop, cut_warmup=False))
