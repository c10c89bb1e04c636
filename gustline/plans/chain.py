"""The preparation steps composed into one lazy plan, shared by batch, refresh and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.errors import require
from gustline.features import build_features
from gustline.names import FARM, POWER, TIME
from gustline.operators.attach import FILLED_POWER, attach_predictions
from gustline.operators.clipping import clip
from gustline.operators.forecasts import get_requested_hours
from gustline.operators.panel import Panel
from gustline.operators.reduction import ORDER, reduce_forecasts, split_by_order
from gustline.settings import AttachSettings, Settings
from gustline.sources import schemas
from gustline.sources.readers import read_table


def get_reduced_schema(spark: SparkSession, settings: Settings) -> StructType:
    """Return the schema of the reduced and clipped tables, which depends on the reduction strategies."""
    if settings.reduction.only_picks and settings.reduction.scope == "farm":
        return schemas.HOURS
    return reduce_forecasts(
        spark.createDataFrame([], schemas.MERGED), settings.reduction
    ).schema


def resolve_feature_columns(spark: SparkSession, settings: Settings) -> list[str]:
    """Return the pipeline's output columns, failing fast on incompatible settings."""
    require(
        settings.reduction.scope == "farm",
        "features need one row per hour, which the site scope doesn't give",
    )
    attached_columns = [FILLED_POWER] if settings.attach.predictions else []
    columns = settings.features.output_columns(
        [*get_reduced_schema(spark, settings).names, *attached_columns]
    )
    missing_columns = [
        name for name in schemas.LABELLED_HOURS.names if name not in columns
    ]
    require(
        not missing_columns,
        f"the feature table can't do without {', '.join(missing_columns)}",
    )
    return columns


def with_filled_power(hourly_df: DataFrame, settings: AttachSettings) -> DataFrame:
    """Add the filled power and its source, using the tables configured in `settings`."""
    spark = hourly_df.sparkSession
    requested_hours_df = settings.listed_hours and get_requested_hours(
        read_table(spark, settings.listed_hours, schemas.TEST_HOURS)
    )
    return attach_predictions(
        hourly_df,
        read_table(spark, settings.predictions, schemas.WIDE_PREDICTIONS),
        requested_hours_df,
    )


def build_features_from_clipped(
    clipped_panel: Panel, settings: Settings, columns: Sequence[str] | None = None
) -> DataFrame:
    """Attach prior predictions, if configured, and build the features."""
    if settings.attach.predictions:
        clipped_panel = clipped_panel.transform(
            lambda df: with_filled_power(df, settings.attach).select(
                *df.columns, FILLED_POWER
            )
        )
    return build_features(clipped_panel, settings.features, columns)


def clip_for_features(hourly_panel: Panel, settings: Settings) -> Panel:
    """Clip the hourly data, skipping columns that are neither feature inputs nor kept in the output."""
    feature_spec = settings.features
    input_columns = {
        name for feature in feature_spec.features for name in feature.inputs
    }
    return clip(
        hourly_panel,
        settings.clip,
        skip=[name for name in feature_spec.drop if name not in input_columns],
    )


def build_features_from_hours(
    hourly_panel: Panel,
    settings: Settings = Settings(),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clip the hourly data and build the features."""
    return build_features_from_clipped(
        clip_for_features(hourly_panel, settings), settings, columns
    )


def build_features_from_merged(
    merged_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Reduce, clip and build features from a table that was merged for the configured period."""
    return build_features_from_hours(
        Panel.within(reduce_forecasts(merged_df, settings.reduction), settings.period),
        settings,
    )


def build_features_by_order(
    merged_df: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Clip and build features separately per farm and forecast order, giving up to four rows per metered hour."""
    order_panel = Panel.within(
        split_by_order(merged_df.filter(settings.period.contains(TIME))),
        settings.period,
        (*FARM, ORDER),
    )
    features_df = build_features_from_hours(order_panel, settings).dropna(
        subset=[POWER]
    )
    return features_df.select(*dict.fromkeys([ORDER, *features_df.columns]))
