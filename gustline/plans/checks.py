"""Job that runs the data quality checks and reports a pass/fail result per site and check."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from gustline.errors import DataError, require, require_known
from gustline.names import FARM_HOUR, LEAD, SITE, SPEED, TIME
from gustline.operators import forecasts, quality
from gustline.operators.cycles import build_cycle_report
from gustline.plans.result import JobResult
from gustline.session import run_concurrently
from gustline.settings import Settings
from gustline.sources import schemas
from gustline.sources.files import exists, join_path
from gustline.sources.readers import DataFolder, Source, read_table
from gustline.sources.scratch import materialize
from gustline.sources.table import Table

_EXPECTATIONS = "expectations"
_SITE_TABLES = (
    "wind_forecasts",
    "power_wide",
    "test_hours",
    "farm_hours",
    "prior_predictions",
)


@dataclass
class _CheckContext:
    """Shared inputs for the checks. Each check method returns that check's findings."""

    data: DataFolder
    expectations: Source | None
    settings: Settings

    @cached_property
    def speeds(self) -> DataFrame:
        """Reduced speeds from the latest forecasts, materialized so the raw lines are shuffled only once."""
        latest_df = forecasts.get_latest_forecasts(self.data.forecast_lines())
        return materialize(quality.reduced_speeds(latest_df, with_lead=True))

    def raw_lines(self) -> DataFrame:
        return quality.unusable_lines(
            self.data.forecast_lines(), self.data.meter_lines(), self.data.test_hours()
        )

    def repeated_targets(self) -> DataFrame:
        return quality.repeated_readings(self.data.meter_lines()).filter(
            "n_conflicting_farms > 0"
        )

    def forecast_cycles(self) -> DataFrame:
        valid_df = forecasts.parse_valid_forecast_lines(
            self.data.forecast_lines(), self.settings.period
        )
        return build_cycle_report(valid_df, self.settings.reduction.cycle).filter(
            "NOT whole_cycles"
        )

    def test_coverage(self) -> DataFrame:
        latest_speeds_df = self.speeds.withColumnRenamed("fresh", SPEED)
        coverage_df = quality.coverage_of_wanted_hours(
            latest_speeds_df, self.data.test_hours()
        )
        return coverage_df.filter("n_covered < n_wanted")

    def expected_speeds(self) -> DataFrame:
        expected_df = read_table(
            self.data.spark, self.expectations, schemas.KEYED_HOURS
        )
        actual_df = self.speeds.drop(LEAD)
        require_known(
            expected_df.columns, actual_df.columns, "column of the expectations"
        )
        require(
            len(expected_df.columns) > len(FARM_HOUR),
            "the expectations need a column fresh or mean",
        )
        return quality.unmet_expectations(actual_df, expected_df)

    def date_alignment(self) -> DataFrame:
        return quality.date_alignment(
            self.data.farm_hours(), self.data.prior_predictions()
        ).filter("NOT aligned")


@dataclass(frozen=True)
class _Check:
    find: Callable[[_CheckContext], DataFrame]
    inputs: tuple[str, ...]
    # Name of the timestamp column in the findings, if any.
    time: str | None = None


CHECKS = {
    "raw_lines": _Check(
        _CheckContext.raw_lines, ("wind_forecasts", "power_wide", "test_hours")
    ),
    "repeated_targets": _Check(_CheckContext.repeated_targets, ("power_wide",), TIME),
    "forecast_cycles": _Check(_CheckContext.forecast_cycles, ("wind_forecasts",)),
    "test_coverage": _Check(
        _CheckContext.test_coverage,
        ("wind_forecasts", "test_hours"),
        "first_uncovered_at",
    ),
    "expected_speeds": _Check(
        _CheckContext.expected_speeds, ("wind_forecasts", _EXPECTATIONS), TIME
    ),
    "date_alignment": _Check(
        _CheckContext.date_alignment,
        ("farm_hours", "prior_predictions"),
        "first_mismatch_at",
    ),
}


def data_quality_report(
    spark: SparkSession,
    input_folder: str,
    report_folder: str,
    expectations: Source | None = None,
    settings: Settings = Settings(),
) -> JobResult:
    """Run the checks, writing one findings table per check and one row per site and check to `verdicts`.

    `expectations` holds expected wind speeds by farm and hour, in a `fresh` column, a `mean` column or both, one per
    reduction method. A failed check does not stop the others. If `settings.checks.fail` is set, it fails the job at the end.
    """
    require_known(settings.checks.names or (), CHECKS, "check")
    context = _CheckContext(DataFolder(spark, input_folder), expectations, settings)
    existing_tables = [
        table for table in _SITE_TABLES if exists(spark, context.data.path(table))
    ]
    available_inputs = {
        *existing_tables,
        *([] if expectations is None else [_EXPECTATIONS]),
    }
    check_names = settings.checks.names or [
        name for name, check in CHECKS.items() if available_inputs >= set(check.inputs)
    ]
    missing_inputs = sorted(
        {table for name in check_names or CHECKS for table in CHECKS[name].inputs}
        - available_inputs
    )
    require(not missing_inputs, f"the checks need {', '.join(missing_inputs)}")

    lazy_findings = {name: CHECKS[name].find(context) for name in check_names}
    write_tasks = (
        partial(Table(spark, join_path(report_folder, name)).write, df)
        for name, df in lazy_findings.items()
    )
    findings = dict(
        zip(lazy_findings, run_concurrently(spark, *write_tasks), strict=True)
    )
    sites_df = reduce(
        DataFrame.union,
        (context.data.read(table).select(SITE) for table in existing_tables),
    ).distinct()
    summary_df = Table(spark, join_path(report_folder, "verdicts")).write(
        _summarize_check_results(sites_df, findings)
    )

    finding_counts = dict(summary_df.groupBy("check_name").sum("n_findings").collect())
    if settings.checks.fail and (
        failed_checks := [name for name in findings if finding_counts.get(name)]
    ):
        raise DataError(
            f"these checks failed: {', '.join(failed_checks)}; their findings are in {report_folder}"
        )
    return JobResult(
        "check",
        findings | {"verdicts": summary_df},
        {name: finding_counts.get(name, 0) for name in findings},
    )


def _summarize_check_results(
    sites_df: DataFrame, findings: dict[str, DataFrame]
) -> DataFrame:
    count_dfs = [
        sites_df.select(
            SITE, explode(lit(list(findings))), lit(0), lit(None).cast("timestamp_ntz")
        )
    ]
    count_dfs += [
        df.select(SITE, lit(name), lit(1), CHECKS[name].time or lit(None))
        for name, df in findings.items()
    ]
    combined_df = reduce(DataFrame.union, count_dfs).toDF(SITE, "check_name", "n", "at")
    return combined_df.groupBy(SITE, "check_name").agg(
        F.sum("n").alias("n_findings"),
        F.min("at").alias("first_at"),
        (F.sum("n") == 0).alias("passed"),
    )
