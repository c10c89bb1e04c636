"""Jobs that build the train and predict tables from raw input files. Rerunning a job overwrites its outputs."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gustline.errors import DataError, require
from gustline.names import POWER, TIME_ORDER
from gustline.operators import attach, forecasts, quality
from gustline.operators.clipping import clip
from gustline.operators.cycles import build_cycle_report
from gustline.operators.panel import Panel, deduplicate_hours
from gustline.operators.reduction import ORDER, reduce_forecasts, split_by_order
from gustline.operators.selection import (
    SUBSET,
    select_predict_rows,
    select_train_rows,
    with_subset,
)
from gustline.operators.skew import scaled_shuffle_partitions
from gustline.plans import chain
from gustline.plans.result import JobResult
from gustline.session import run_concurrently
from gustline.settings import Settings
from gustline.sources import schemas
from gustline.sources.files import is_same_file_system, join_path
from gustline.sources.readers import DataFolder, Source, check_columns, read_table
from gustline.sources.scratch import cached, materialized
from gustline.sources.table import Table, split_and_write


def merge_data(
    spark: SparkSession,
    input_folder: str,
    merged_output: str,
    test_hours_output: str,
    settings: Settings = Settings(),
) -> JobResult:
    """Merge all forecast and meter records into one long-format table, and parse the hours to predict.

    Invalid records are written to the `quarantine` table inside the merged table's folder.
    """
    raw = DataFolder(spark, input_folder)
    with materialized(
        quality.forecast_census(raw.forecast_lines())
    ) as forecast_quality_df:
        records_df = forecasts.merge_raw_lines(
            raw.forecast_lines(),
            raw.meter_lines(),
            settings.period,
            forecast_quality_df.filter("is_usable"),
        )
        invalid_df = quality.unusable_lines(
            forecast_quality_df.filter("NOT is_usable"),
            raw.meter_lines(),
            raw.test_hours(),
        )
        merged_df, test_hours_df, quarantine_df = run_concurrently(
            spark,
            lambda: Table(spark, merged_output).write(records_df),
            lambda: Table(spark, test_hours_output).write(
                forecasts.parse_test_hours(raw.test_hours())
            ),
            lambda: Table(spark, join_path(merged_output, "quarantine")).write(
                invalid_df
            ),
        )
    tables = {
        "merged": merged_df,
        "test_hours": test_hours_df,
        "quarantine": quarantine_df,
    }
    return JobResult("merge", tables, {"n_unusable_lines": quarantine_df.count()})


def aggregate_weather(
    spark: SparkSession, source: Source, output: str, settings: Settings = Settings()
) -> JobResult:
    """Aggregate the merged table to one row per farm and hour, and count the hours dropped for missing forecasts.

    With the `thinned_average` strategy, farms whose padded history has incomplete cycles are written to
    the `broken_cycles` table inside the output folder.
    """
    merged_df = read_table(spark, source, schemas.MERGED)
    reduction = settings.reduction
    if reduction.only_picks:
        observation = Observation()
        reduced_df = Table(spark, output).write(
            reduce_forecasts(merged_df, reduction, observation)
        )
        return JobResult(
            "reduce",
            {"reduced": reduced_df},
            _get_observed_metrics(observation, n_hours=0, n_lost_hours=0),
        )

    tables = {
        "reduced": Table(spark, output).write(reduce_forecasts(merged_df, reduction))
    }
    with cached(
        build_cycle_report(merged_df, reduction.cycle, padded=True)
    ) as cycle_report_df:
        n_hours = cycle_report_df.agg(F.sum("n_hours")).first()[0] or 0
        stats = {
            "n_hours": n_hours,
            "n_lost_hours": n_hours - tables["reduced"].count(),
        }
        if "thinned_average" in reduction.strategies:
            incomplete_df = Table(spark, join_path(output, "broken_cycles")).write(
                cycle_report_df.filter("NOT whole_cycles")
            )
            tables["broken_cycles"], stats["n_farms_with_broken_cycles"] = (
                incomplete_df,
                incomplete_df.count(),
            )
    return JobResult("reduce", tables, stats)


def clip_outliers(
    spark: SparkSession, source: Source, output: str, settings: Settings = Settings()
) -> JobResult:
    """Clip the wind measures to bounds computed per farm."""
    clipped_panel = clip(_read_hourly_panel(spark, source, settings), settings.clip)
    return JobResult(
        "clip", {"clipped": Table(spark, output).write(clipped_panel.rows)}
    )


def create_features(
    spark: SparkSession,
    source: Source | Panel,
    output: str,
    settings: Settings = Settings(),
) -> JobResult:
    """Build the configured features from the clipped hourly data, dropping each farm's warm-up rows."""
    features_df = chain.build_features_from_clipped(
        _read_hourly_panel(spark, source, settings), settings
    )
    output_df = Table(spark, output).write(features_df)
    return JobResult(
        "features", {"featured": output_df}, {"warmup_rows": settings.features.warmup}
    )


def split_train_predict(
    spark: SparkSession,
    source: Source,
    train_output: str,
    predict_output: str,
    settings: Settings = Settings(),
) -> JobResult:
    """Split a feature table into train and predict tables. The predict table omits the power column."""
    features_df = read_table(spark, source, schemas.LABELLED_HOURS)
    train_table = Table(spark, train_output)
    predict_table = Table(spark, predict_output)
    if is_same_file_system(spark, train_output, predict_output):
        write_train_predict(features_df, train_table, predict_table, settings)
    else:
        train_table.write(select_train_rows(features_df, settings.split))
        predict_table.write(select_predict_rows(features_df, settings.split))
    return JobResult(
        "split", {"train": train_table.read(), "predict": predict_table.read()}
    )


def write_train_predict(
    features_df: DataFrame,
    train_table: Table,
    predict_table: Table,
    settings: Settings,
    keys_df: DataFrame | None = None,
) -> None:
    """Write both tables, or only the given keys, in a single pass over the features.

    Features are computed per farm, so the wide rows can be written to the site folders without another shuffle.
    """
    predict_cols = [name for name in features_df.columns if name != POWER]
    outputs = {
        "train": (train_table, features_df.columns),
        "predict": (predict_table, predict_cols),
    }
    split_and_write(
        with_subset(features_df, settings.split),
        SUBSET,
        outputs,
        keys_df,
        rebalance=False,
    )


def raw_to_train_predict(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    settings: Settings = Settings(),
) -> JobResult:
    """Merge, reduce, clip and build features in one query plan, and write the `train` and `predict` tables."""
    chain.resolve_feature_columns(spark, settings)
    raw = DataFolder(spark, input_folder)
    merged_df = forecasts.merge_raw_lines(
        raw.forecast_lines(), raw.meter_lines(), settings.period
    )
    output_paths = (join_path(output_folder, name) for name in ("train", "predict"))
    return split_train_predict(
        spark,
        chain.build_features_from_merged(merged_df, settings),
        *output_paths,
        settings,
    )


def split_by_forecast_order(
    spark: SparkSession, source: Source, output: str
) -> JobResult:
    """Write the merged table as four partitions, one per forecast order from oldest to latest."""
    orders_df = split_by_order(read_table(spark, source, schemas.MERGED))
    return JobResult(
        "orders",
        {"orders": Table(spark, output).write(orders_df, partition_by=[ORDER])},
    )


def augment_train_table(
    spark: SparkSession, source: Source, output: str, settings: Settings = Settings()
) -> JobResult:
    """Build a training table from the merged table, treating each forecast order as a separate time series."""
    augmented_df = chain.build_features_by_order(
        read_table(spark, source, schemas.MERGED), settings
    )
    return JobResult("enlarge", {"train": Table(spark, output).write(augmented_df)})


def attach_predictions(
    spark: SparkSession, source: Source, output: str, settings: Settings
) -> JobResult:
    """Fill missing power values with the earlier predictions specified in the settings.

    The output is published only if it contains each of the input's farm-hour keys exactly once.
    """
    require(settings.attach.predictions, "the settings name no predictions to attach")
    hours = read_table(spark, source, schemas.LABELLED_HOURS)
    filled_df = chain.with_filled_power(deduplicate_hours(hours), settings.attach)
    return JobResult(
        "attach",
        {
            "attached": Table(spark, output).write(
                filled_df, check=partial(_validate_same_hours, hours)
            )
        },
    )


def export_power_history(
    spark: SparkSession, source: Source, predictions: Source, output: str
) -> JobResult:
    """Export all farms' hourly power as CSV, filling gaps from another model's wide-format predictions.

    Rows are sorted by site, hour and farm across the files, when read in file name order. Each task sorts and writes
    one range partition. The export is published only if it contains each of the input's farm-hour keys exactly once.
    """
    hours = read_table(spark, source, schemas.LABELLED_HOURS, only_declared=True)
    predictions_df = read_table(
        spark, predictions, schemas.WIDE_PREDICTIONS, only_declared=True
    )
    filled_df = attach.attach_predictions(
        deduplicate_hours(hours), predictions_df
    ).orderBy(*TIME_ORDER)
    with scaled_shuffle_partitions(spark, hours.count()):
        output_df = Table(spark, output).write(
            filled_df, "csv", check=partial(_validate_same_hours, hours)
        )
    return JobResult("deliver", {"history": output_df})


def _validate_same_hours(hours: DataFrame, written: DataFrame) -> None:
    n_mismatched = (
        quality.hour_counts(hours, written).filter("n_left = 0 OR n_right <> 1").count()
    )
    if n_mismatched:
        raise DataError(
            f"attaching predictions added, lost or repeated {n_mismatched} farm hours"
        )


def _read_hourly_panel(
    spark: SparkSession, source: Source | Panel, settings: Settings
) -> Panel:
    require(
        settings.reduction.scope == "farm",
        "series need one row per hour, which the site scope doesn't give",
    )
    expected_schema = chain.get_reduced_schema(spark, settings)
    if isinstance(source, Panel):
        check_columns(source.rows, expected_schema, "the input")
        return source
    return Panel.distinct(read_table(spark, source, expected_schema))


def _get_observed_metrics(
    observation: Observation, **defaults: object
) -> dict[str, object]:
    return defaults | observation.get
