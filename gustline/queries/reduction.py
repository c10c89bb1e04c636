"""Queries that reduce each hour's overlapping forecasts to training rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gustline.functions.times import MODELLED_PERIOD, Period
from gustline.names import FARM_HOUR, LEAD, MEASURES
from gustline.operators import cycles, reduction
from gustline.operators.reduction import ReductionSettings
from gustline.plans import preparation
from gustline.profiling.pairs import compute_strategy_correlations
from gustline.queries import inputs
from gustline.settings import Settings
from gustline.sources.scratch import cached, create_scratch_folder


def aggregate_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Select one forecast per farm and hour: the fourth if power is known, otherwise the latest."""
    return _reduce_forecasts(inputs.merged(spark, folder), ReductionSettings())


def aggregate_weather_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Average each hour's forecasts after simulating the prediction period's forecast gaps in the history."""
    with cached(inputs.merged(spark, folder)) as merged_df:
        return _reduce_forecasts(
            merged_df, ReductionSettings(all_hours=("thinned_average",))
        )


def aggregate_weather_site_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the known-power and missing-power strategies, each to all of a site's farms if any farm qualifies that hour."""
    return reduction.reduce_forecasts(
        inputs.merged(spark, folder), ReductionSettings(scope="site")
    )


def freshest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast with the shortest lead time per farm and hour, ignoring null wind speeds."""
    return reduction.freshest(inputs.forecasts(spark, folder), ReductionSettings())


def forecasts_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Split the overlapping forecasts into four datasets by forecast order, oldest to latest."""
    merged_df = inputs.merged(spark, folder)
    output_dir = create_scratch_folder(spark, "orders")
    return preparation.split_by_forecast_order(spark, merged_df, output_dir)["orders"]


def random_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample one forecast with a non-null wind speed per farm and hour."""
    sampled_df = reduction.pick_random.with_counts(
        inputs.forecasts(spark, folder), ReductionSettings()
    )
    return sampled_df.select(*FARM_HOUR, reduction.CANDIDATE_COUNT, LEAD, *MEASURES)


def wide_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each hour's first four forecasts into columns."""
    return reduction.pivot_forecasts(inputs.forecasts(spark, folder))


def average_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and median of each hour's forecasts, with wind direction encoded as sine and cosine."""
    return reduction.compute_hourly_statistics(
        inputs.forecasts(spark, folder), ["mean", "median"]
    )


def thin_forecast_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecasts that remain after simulating forecast gaps across the whole history."""
    return cycles.simulate_forecast_gaps(
        inputs.forecasts(spark, folder, MODELLED_PERIOD), MODELLED_PERIOD
    )


def pad_forecast_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the period's forecasts (`pad` = 0) plus zero-filled padding for the runs missing from its final hours."""
    tail_period = Period(min(cycles.Cycle.padding_from), MODELLED_PERIOD.last)
    padding_df = cycles.build_tail_padding(inputs.forecasts(spark, folder, tail_period))
    return (
        inputs.forecasts(spark, folder, MODELLED_PERIOD)
        .withColumn("pad", lit(0))
        .unionByName(padding_df)
    )


def compare_reduction_strategies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between reduced wind speed and metered power, per farm and strategy."""
    return compute_strategy_correlations(inputs.merged(spark, folder))


def _reduce_forecasts(merged_df: DataFrame, settings: ReductionSettings) -> DataFrame:
    spark = merged_df.sparkSession
    output_dir = create_scratch_folder(spark, "reduced")
    return preparation.aggregate_weather(
        spark, merged_df, output_dir, Settings(reduction=settings)
    )["reduced"]
