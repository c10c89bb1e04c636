"""Input datasets shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gustline.functions.times import Period
from gustline.names import FARM_HOUR
from gustline.operators.forecasts import get_latest_forecasts, merge_raw_lines
from gustline.operators.panel import Panel, deduplicate_hours
from gustline.operators.selection import select_train_rows
from gustline.plans.chain import build_features_from_hours, build_features_from_merged
from gustline.sources.readers import DataFolder


def forecasts(
    spark: SparkSession, folder: str, period: Period | None = None
) -> DataFrame:
    """Return the live sites' latest valid forecast for each farm, run and lead time."""
    return get_latest_forecasts(DataFolder(spark, folder).forecast_lines(), period)


def merged(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live sites' forecasts for the modelled period, joined to metered power."""
    data_folder = DataFolder(spark, folder)
    return merge_raw_lines(data_folder.forecast_lines(), data_folder.meter_lines())


def hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated hourly archive."""
    return deduplicate_hours(DataFolder(spark, folder).farm_hours())


def series(spark: SparkSession, folder: str, *columns: str) -> Panel:
    """Return the hourly archive as a panel with one series per farm, optionally limited to the keys and `columns`."""
    hours_df = DataFolder(spark, folder).farm_hours()
    return Panel.distinct(
        hours_df.select(*FARM_HOUR, *columns) if columns else hours_df
    )


def features(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Build the standard features from the clipped hourly archive."""
    return build_features_from_hours(series(spark, folder), columns=columns)


def train(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Build the train table from the hourly archive, without materializing the result."""
    return select_train_rows(features(spark, folder, columns))


def build_live_train_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the train table for the live sites, without materializing the result."""
    return select_train_rows(build_features_from_merged(merged(spark, folder)))
