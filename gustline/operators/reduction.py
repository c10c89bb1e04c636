"""Reduce the overlapping forecasts for each farm and hour to a single row.

All groups here are small by construction: an hour has at most one current forecast per lead time.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from gustline.errors import require, require_known
from gustline.functions.numeric import cosine, sine
from gustline.functions.times import MODELLED_PERIOD, Period
from gustline.names import (
    DIRECTION,
    FARM,
    FARM_HOUR,
    FORECASTS_PER_HOUR,
    LEAD,
    MEASURES,
    POWER,
    SITE_HOUR,
    SPEED,
    TIME,
)
from gustline.operators.cycles import CYCLE_POSITION, Cycle, simulate_forecast_gaps
from gustline.operators.forecasts import window_by_lead_desc
from gustline.registry import Registry

ORDER = "forecast_order"
CANDIDATE_COUNT = "n_candidates"

_FIRST_OF_HOUR = "_first_of_hour"

STATISTICS: Registry[Callable[[Column], Column]] = Registry(
    "statistic",
    {"mean": avg, "min": F.min, "max": F.max, "sum": F.sum, "std": stddev_samp},
)


@STATISTICS.register("median")
def small_group_median(value: Column) -> Column:
    """Compute the median from a sorted array, which is faster for small groups than Spark's hash-based median."""
    sorted_values = sort_array(collect_list(value))
    count = F.count(value)
    lower, upper = (get(sorted_values, (n / 2).cast("int")) for n in (count - 1, count))
    return (lower + upper) / 2


# A strategy takes the forecasts and settings, and returns at most one row per farm and hour.
Strategy = Callable[[DataFrame, "ReductionSettings"], DataFrame]
STRATEGIES: Registry[Strategy] = Registry("reduction strategy")


@dataclass(frozen=True)
class ReductionSettings:
    """The reduction strategies to apply and their parameters."""

    # Strategies for hours with and without metered power, respectively.
    known: str = "order"
    missing: str = "fresh"
    # An optional single strategy that overrides both `known` and `missing`.
    all_hours: tuple[str, ...] = ()
    # The level at which power counts as known or missing: the farm itself, or any farm at the site.
    scope: str = "farm"
    order: int = 3
    seed: int = 42
    statistic: str = "mean"
    # The period that "thinned_average" divides into cycles.
    period: Period = MODELLED_PERIOD
    cycle: Cycle = Cycle()

    def __post_init__(self) -> None:
        require(
            len(self.all_hours) <= 1,
            f"all hours can have only one strategy, not {', '.join(self.all_hours)}",
        )
        require(self.order >= 0, "the forecast order counts from 0")
        require_known([self.scope], ("farm", "site"), "scope")
        STRATEGIES.check(*self.strategies)
        STATISTICS.check(self.statistic)
        require(
            self.scope == "farm" or (self.only_picks and not self.all_hours),
            "the site scope needs two picks",
        )

    @property
    def strategies(self) -> tuple[str, str]:
        """The effective strategy names for hours with known and missing power."""
        return self.all_hours * 2 or (self.known, self.missing)

    @property
    def only_picks(self) -> bool:
        """Whether both strategies select an existing forecast row, preserving the merged table's columns."""
        return all(
            isinstance(STRATEGIES[name], PickStrategy) for name in self.strategies
        )


@dataclass(frozen=True)
class PickStrategy:
    """A strategy that selects one candidate by forecast order. Pick strategies can share a single pass."""

    order: Callable[[ReductionSettings], Column]

    def __call__(self, forecasts: DataFrame, settings: ReductionSettings) -> DataFrame:
        return self.with_counts(forecasts, settings).select(*forecasts.columns)

    def with_counts(
        self, forecasts: DataFrame, settings: ReductionSettings
    ) -> DataFrame:
        """Return the selected forecasts with their forecast order and candidate count."""
        return rank_forecasts(forecasts).filter(col(ORDER) == self.order(settings))


class _LatestPickStrategy(PickStrategy):
    """Select the latest forecast. Used alone it needs no count, so tasks can drop older rows before the shuffle."""

    def __call__(self, forecasts: DataFrame, settings: ReductionSettings) -> DataFrame:
        recency_rank = row_number().over(Window.partitionBy(TIME, *FARM).orderBy(LEAD))
        return (
            forecasts.filter(col(SPEED).isNotNull())
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age")
        )


pick_by_order = STRATEGIES.register("order")(
    PickStrategy(lambda settings: lit(settings.order))
)
freshest = STRATEGIES.register("fresh")(
    _LatestPickStrategy(lambda settings: col(CANDIDATE_COUNT) - 1)
)
pick_random = STRATEGIES.register("random")(
    PickStrategy(
        lambda settings: pmod(
            xxhash64(lit(settings.seed), *FARM_HOUR), greatest(CANDIDATE_COUNT, lit(1))
        )
    )
)


def rank_forecasts(forecasts: DataFrame) -> DataFrame:
    """Count each hour's candidates (forecasts with a non-null speed) and rank them from 0, oldest run first.

    Forecasts with a null speed are kept and get a null order.
    """
    window = window_by_lead_desc()
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return forecasts.withColumns(
        {
            ORDER: when(
                col(SPEED).isNotNull(), F.count(SPEED).over(running_window) - 1
            ).cast("int"),
            CANDIDATE_COUNT: F.count(SPEED).over(full_window).cast("int"),
        }
    )


def split_by_order(
    forecasts: DataFrame, n_orders: int = FORECASTS_PER_HOUR
) -> DataFrame:
    """Return the first `n_orders` candidates per hour. Each forecast order forms a separate dataset."""
    non_key_columns = [name for name in forecasts.columns if name not in FARM_HOUR]
    return (
        rank_forecasts(forecasts)
        .filter(col(ORDER) < n_orders)
        .select(*FARM_HOUR, ORDER, *non_key_columns)
    )


def per_hour(forecasts: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Aggregate and count the forecasts per farm and hour, keeping the cycle position and power if present."""
    cycle_columns, power_columns = (
        [name] if name in forecasts.columns else [] for name in (CYCLE_POSITION, POWER)
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    hourly_df = forecasts.groupBy(*FARM_HOUR, *cycle_columns, *power_columns).agg(
        F.count("*").cast("int").alias("n_forecasts"), *agg_exprs
    )
    return hourly_df.select(
        *FARM_HOUR, *cycle_columns, "n_forecasts", *aggregates, *power_columns
    )


@STRATEGIES.register("wide")
def pivot_forecasts(
    forecasts: DataFrame, settings: ReductionSettings | None = None
) -> DataFrame:
    """Pivot each hour's first four forecasts into one row, oldest first. A forecast's null measures become 0."""
    ranked_df = forecasts.withColumn(
        ORDER, row_number().over(window_by_lead_desc()) - 1
    )
    pivot_exprs = {
        f"{measure}_{order}": F.max(
            when(col(ORDER) == order, coalesce(measure, lit(0.0)))
        )
        for measure in MEASURES
        for order in range(FORECASTS_PER_HOUR)
    }
    return per_hour(ranked_df, pivot_exprs)


@STRATEGIES.register("average")
def average(forecasts: DataFrame, settings: ReductionSettings) -> DataFrame:
    """Aggregate each hour's forecasts with the configured statistic."""
    return per_hour(forecasts, _build_measure_aggregates(settings.statistic))


@STRATEGIES.register("thinned_average")
def thinned_average(forecasts: DataFrame, settings: ReductionSettings) -> DataFrame:
    """Simulate the prediction period's forecast gaps in the history, then aggregate the remaining forecasts."""
    period_df = forecasts.filter(settings.period.contains())
    return average(
        simulate_forecast_gaps(period_df, settings.period, settings.cycle), settings
    )


def compute_hourly_statistics(
    forecasts: DataFrame, statistics: Sequence[str]
) -> DataFrame:
    """Compute several statistics in a single aggregation, returning one row per farm, hour and statistic."""
    statistic_structs = [
        struct(
            lit(name).alias("statistic"),
            *(value.alias(m) for m, value in _build_measure_aggregates(name).items()),
        )
        for name in statistics
    ]
    exploded_df = per_hour(forecasts, {"rows": array(*statistic_structs)}).select(
        *FARM_HOUR, "n_forecasts", inline("rows")
    )
    return exploded_df.select(
        *FARM_HOUR,
        "statistic",
        "n_forecasts",
        *_build_measure_aggregates(statistics[0]),
    )


def reduce_forecasts(
    merged_df: DataFrame,
    settings: ReductionSettings = ReductionSettings(),
    observation: Observation | None = None,
) -> DataFrame:
    """Reduce the merged table using the configured strategies.

    If both are pick strategies, `observation` can record the total number of hours and how many get no output row.
    """
    known_strategy, missing_strategy = (
        STRATEGIES[name] for name in settings.strategies
    )
    if settings.only_picks and POWER in merged_df.columns:
        return _pick_by_power_availability(
            merged_df,
            known_strategy.order(settings),
            missing_strategy.order(settings),
            settings.scope,
            observation,
        )
    if known_strategy is missing_strategy:
        return known_strategy(merged_df, settings)
    has_power = col(POWER).isNotNull()
    reduced_dfs = known_strategy(
        merged_df.filter(has_power), settings
    ), missing_strategy(merged_df.filter(~has_power), settings)
    return reduced_dfs[0].unionByName(reduced_dfs[1], allowMissingColumns=True)


def _pick_by_power_availability(
    merged_df: DataFrame,
    known_order: Column,
    missing_order: Column,
    scope: str,
    observation: Observation | None,
) -> DataFrame:
    """Apply both pick strategies in one pass. In site scope an hour can get a row from each, labelled by `pick`."""
    power_flags = {"_known": col(POWER).isNotNull(), "_missing": col(POWER).isNull()}
    if scope == "site":
        power_flags = {
            name: bool_or(flag).over(Window.partitionBy(*SITE_HOUR))
            for name, flag in power_flags.items()
        }
    ranked_df = rank_forecasts(merged_df.withColumns(power_flags))
    target_orders = {
        "known": when(col("_known"), known_order),
        "missing": when(col("_missing"), missing_order),
    }
    if observation is not None:
        has_match = greatest(
            *(
                order.between(0, col(CANDIDATE_COUNT) - 1)
                for order in target_orders.values()
            )
        )
        is_first_row = col(_FIRST_OF_HOUR)
        ranked_df = ranked_df.withColumn(
            _FIRST_OF_HOUR, row_number().over(window_by_lead_desc()) == 1
        ).observe(
            observation,
            count_if(is_first_row).alias("n_hours"),
            count_if(is_first_row & ~has_match).alias("n_lost_hours"),
        )
    pick_labels = [
        when(col(ORDER) == order, name) for name, order in target_orders.items()
    ]
    if scope == "farm":
        return ranked_df.filter(coalesce(*pick_labels).isNotNull()).select(
            *merged_df.columns
        )
    non_key_columns = [name for name in merged_df.columns if name not in FARM_HOUR]
    return ranked_df.select(
        *FARM_HOUR,
        explode(array_compact(array(*pick_labels))).alias("pick"),
        *non_key_columns,
    )


def _build_measure_aggregates(statistic: str) -> dict[str, Column]:
    """Build an aggregate per measure. Direction is encoded as sine and cosine because it wraps at 360 degrees."""
    measure_exprs = {name: col(name) for name in MEASURES if name != DIRECTION}
    measure_exprs |= {
        f"{DIRECTION}_sin": sine(col(DIRECTION)),
        f"{DIRECTION}_cos": cosine(col(DIRECTION)),
    }
    return {name: STATISTICS[statistic](value) for name, value in measure_exprs.items()}
