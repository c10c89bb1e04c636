"""Parse, deduplicate and join raw forecast and meter records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    row_number,
    struct,
    when,
)

from gustline.functions.times import (
    MODELLED_PERIOD,
    Period,
    add_hours,
    to_hour_code,
    is_valid_hour_code,
    parse_hour,
)
from gustline.names import (
    FARM,
    FARM_HOUR,
    FARM_NAME,
    LEAD,
    MAX_LEAD,
    MEASURES,
    METERED_FARMS,
    POWER,
    SITE,
    SITE_HOUR,
    TIME,
)
from gustline.operators.skew import get_max_group_rows, split_by_groups
from gustline.sources.scratch import cached

ISSUED = "issued_at"

# Deduplication order: among records with the same key, the last one by these columns is kept.
ARRIVAL_ORDER = ("received_at", "line_id")

# Valid hour and lead time together also identify the forecast run.
FORECAST_KEY = (TIME, *FARM, LEAD)


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], tie_break: Column | None = None
) -> DataFrame:
    """Return the most recently received record for each key. Its nulls are not filled from older records.

    Spark keeps only each task's top record per key before the shuffle (a partial WindowGroupLimit), so
    a hot key with millions of revisions or replays costs no more than any other.
    Among duplicates of a record, the one with the lowest `tie_break` is kept.
    """
    sort_cols = [*map(desc, ARRIVAL_ORDER), *([] if tie_break is None else [tie_break])]
    latest_first = Window.partitionBy(*keys).orderBy(*sort_cols)
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def has_valid_lead() -> Column:
    """Return a predicate that is true when the lead time is between 1 and `MAX_LEAD` hours."""
    return col(LEAD).between(1, MAX_LEAD)


def parse_valid_forecast_lines(
    raw_df: DataFrame, period: Period | None = None
) -> DataFrame:
    """Keep forecast records with a valid issue date and lead time, and add their issue and valid timestamps."""
    hour_code = col("issue_date")
    valid_df = raw_df.filter(
        has_valid_lead() & is_valid_hour_code(hour_code)
    ).withColumn(ISSUED, parse_hour(hour_code))
    parsed_df = valid_df.withColumn(TIME, add_hours(col(ISSUED), col(LEAD)))
    if period is not None:
        # Issue-date predicates are pushed down to the Parquet scan and resolve all runs except at the period's edges.
        horizon = timedelta(hours=MAX_LEAD)
        overlaps_period = hour_code.between(
            to_hour_code(period.first - horizon), to_hour_code(period.last)
        )
        within_period = hour_code.between(
            to_hour_code(period.first), to_hour_code(period.last - horizon)
        )
        parsed_df = parsed_df.filter(
            overlaps_period & (within_period | period.contains())
        )
    return parsed_df.select(
        *FARM, ISSUED, LEAD, TIME, *MEASURES, "line_id", "received_at"
    )


def parse_valid_meter_lines(
    raw_df: DataFrame, period: Period | None = None
) -> DataFrame:
    """Keep meter records with a valid date, and parse it into a timestamp."""
    hour_code = col("valid_date")
    if period is not None:
        raw_df = raw_df.filter(
            hour_code.between(to_hour_code(period.first), to_hour_code(period.last))
        )
    parsed_df = raw_df.filter(is_valid_hour_code(hour_code)).withColumn(
        TIME, parse_hour(hour_code)
    )
    return parsed_df.select(*SITE_HOUR, *METERED_FARMS, "line_id", "received_at")


def window_by_lead_desc(*then_by: Column) -> WindowSpec:
    """Return a farm-hour window by descending lead. Site and hour come first so joins on them can reuse the sort."""
    return Window.partitionBy(*SITE_HOUR, FARM_NAME).orderBy(desc(LEAD), *then_by)


def get_latest_forecasts(
    raw_df: DataFrame, period: Period | None = None, runs: DataFrame | None = None
) -> DataFrame:
    """Return the latest forecast for each farm, valid hour and lead time.

    Records are repartitioned by site and hour, so the power join and hourly aggregation can reuse the shuffle.
    If the `count` of valid records per site and run is already available, pass it as `runs`.
    """
    valid_df = parse_valid_forecast_lines(raw_df, period)
    valid_df = _deduplicate_skewed_sites(
        valid_df, valid_df.groupBy(SITE, ISSUED).count() if runs is None else runs
    )
    previous_lead = lag(LEAD, default=0).over(
        window_by_lead_desc(*map(desc, ARRIVAL_ORDER))
    )
    flagged_df = valid_df.repartition(*SITE_HOUR).withColumn(
        "_is_newest", col(LEAD) != previous_lead
    )
    return flagged_df.filter("_is_newest").select(*FARM_HOUR, LEAD, *MEASURES)


def get_latest_readings(raw_df: DataFrame, period: Period | None = None) -> DataFrame:
    """Return the latest meter reading for each site and hour, with one column per farm."""
    return deduplicate_latest(
        parse_valid_meter_lines(raw_df, period), SITE_HOUR
    ).select(*SITE_HOUR, *METERED_FARMS)


def parse_test_hours(test_hours: DataFrame) -> DataFrame:
    """Parse each test row's date into a timestamp. Rows with invalid dates are kept with a null timestamp."""
    return test_hours.withColumn(TIME, parse_hour(col("valid_date"))).drop("valid_date")


def get_requested_hours(test_hours: DataFrame) -> DataFrame:
    """Return the distinct valid hours to predict for each site."""
    return (
        parse_test_hours(test_hours)
        .select(*SITE_HOUR)
        .filter(col(TIME).isNotNull())
        .distinct()
    )


def unpivot_farms(wide_df: DataFrame, name: str = POWER) -> DataFrame:
    """Unpivot a table with one column per farm into one row per farm and hour, keeping null values."""
    return wide_df.unpivot(
        list(SITE_HOUR), list(METERED_FARMS), FARM_NAME, name
    ).select(*FARM_HOUR, name)


def pivot_farms(df: DataFrame, name: str = POWER) -> DataFrame:
    """Pivot a farm-hour column into one row per site and hour, with one column per farm."""
    farm_cols = [
        F.max(when(col(FARM_NAME) == farm, col(name))).alias(farm)
        for farm in METERED_FARMS
    ]
    return df.groupBy(*SITE_HOUR).agg(*farm_cols)


def with_farm_value(
    df: DataFrame, wide_df: DataFrame, name: str, by_time: bool = False
) -> DataFrame:
    """Look up each row's farm value in a wide table with one row per site and hour. Unmatched rows get null.

    Joining the wide table directly shuffles a sixth as many rows as unpivoting it first.
    With `by_time`, the join is range-partitioned by hour, so time-partitioned writes need no further shuffle.
    """
    farm_value = coalesce(
        *(when(col(FARM_NAME) == farm, col(farm)) for farm in METERED_FARMS)
    )
    lookup_df = wide_df.select(*SITE_HOUR, *METERED_FARMS)
    joined_df = (
        _left_join_via_window(df, lookup_df)
        if by_time
        else df.join(lookup_df, list(SITE_HOUR), "left")
    )
    return joined_df.select(*df.columns, farm_value.alias(name))


def with_power(
    forecasts: DataFrame, readings: DataFrame, by_time: bool = False
) -> DataFrame:
    """Build the merged table by left-joining each forecast to the metered power for its farm and hour."""
    return with_farm_value(
        forecasts.select(*FARM_HOUR, LEAD, *MEASURES), readings, POWER, by_time
    )


def merge_raw_lines(
    raw_forecasts: DataFrame,
    raw_readings: DataFrame,
    period: Period = MODELLED_PERIOD,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Build the merged table for a period from raw forecast and meter records."""
    return with_power(
        get_latest_forecasts(raw_forecasts, period, runs),
        get_latest_readings(raw_readings, period),
    )


def _left_join_via_window(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join on site and hour using a union and a window, since Spark joins only support hash partitioning."""
    packed_df = lookup_df.select(*SITE_HOUR, struct(*METERED_FARMS).alias("_line"))
    union_df = df.unionByName(packed_df, allowMissingColumns=True).repartitionByRange(
        TIME, SITE
    )
    filled_df = union_df.withColumn(
        "_cells", first("_line", ignorenulls=True).over(Window.partitionBy(TIME, SITE))
    )
    return filled_df.filter(col("_line").isNull()).select(*df.columns, "_cells.*")


def _deduplicate_skewed_sites(valid_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Deduplicate the sites where a single hour may have too many records for one task.

    An hour's records come from at most 48 runs, so a cheap per-run count rules out skew at all other sites.
    """
    site_stats = runs.groupBy(SITE).agg(
        F.max("count").alias("_largest_run"), F.sum("count").alias("_n_lines")
    )
    with cached(
        site_stats.filter(
            col("_largest_run") > get_max_group_rows(valid_df.sparkSession) // MAX_LEAD
        )
    ) as hot_keys:
        if not hot_keys.count():
            return valid_df
        regular_df, skewed_df = split_by_groups(valid_df, hot_keys, [SITE], "_n_lines")
    return regular_df.unionByName(deduplicate_latest(skewed_df, FORECAST_KEY))
