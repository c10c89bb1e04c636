"""Ingestion and data quality queries for raw deliveries."""

from pyspark.sql import DataFrame, SparkSession

from gustline.functions.times import MODELLED_PERIOD
from gustline.operators import forecasts, quality
from gustline.operators.cycles import build_cycle_report
from gustline.plans import deliveries, preparation
from gustline.sources.readers import DataFolder
from gustline.sources.scratch import create_scratch_folder


def merge_data(spark: SparkSession, folder: str) -> DataFrame:
    """Join the latest valid forecasts in the modelled period to metered power by farm and hour."""
    output_paths = create_scratch_folder(spark, "merged"), create_scratch_folder(
        spark, "test-hours"
    )
    return preparation.merge_data(spark, folder, *output_paths)["merged"]


def quarantine_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw rows with a missing or invalid date or lead time, along with the rejection reason."""
    return deliveries.quarantine_lines(
        spark, folder, create_scratch_folder(spark, "quarantine")
    )["quarantine"]


def parse_test_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dates of the test hours into timestamps; invalid dates become null."""
    return forecasts.parse_test_hours(DataFolder(spark, folder).test_hours())


def unpivot_power(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the latest power readings to one row per farm and hour."""
    return forecasts.unpivot_farms(
        forecasts.get_latest_readings(DataFolder(spark, folder).meter_lines())
    )


def check_forecast_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each farm's history has four forecasts per hour, no missing hours and complete cycles."""
    return build_cycle_report(
        forecasts.parse_valid_forecast_lines(
            DataFolder(spark, folder).forecast_lines(), MODELLED_PERIOD
        )
    )


def check_date_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the hourly archive and the prior predictions cover the same hours for each farm."""
    data_folder = DataFolder(spark, folder)
    return quality.date_alignment(
        data_folder.farm_hours(), data_folder.prior_predictions()
    )


def check_repeated_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find site hours with multiple meter readings, distinguishing duplicates from conflicting values."""
    return quality.repeated_readings(DataFolder(spark, folder).meter_lines())


def check_test_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per farm, how many of its site's requested hours have a forecast available."""
    data_folder = DataFolder(spark, folder)
    return quality.coverage_of_wanted_hours(
        forecasts.get_latest_forecasts(data_folder.forecast_lines()),
        data_folder.test_hours(),
    )
