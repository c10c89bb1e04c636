"""Exact quantiles and order statistics for groups of any size.

Spark's `percentile` collects a group's distinct values in one task, so it is used only for short series.
Larger groups use an iterative histogram search: each pass builds a histogram over the range that contains
a target rank, then narrows the range to the bucket containing that rank.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    floor,
    get,
    inline,
    lit,
    percentile,
    posexplode,
    sort_array,
    struct,
    when,
    width_bucket,
)

from gustline.functions.numeric import total
from gustline.names import TIME
from gustline.operators.panel import Panel
from gustline.operators.skew import join_groups
from gustline.sources.scratch import checkpoint

MEASURE = "measure"
VALUE = "value"
COUNT = "n_values"
QUANTILES = "quantiles"

# Buckets per histogram. For uniformly distributed values, two passes resolve a billion and three resolve trillions.
HISTOGRAM_BUCKETS = 1 << 15

_SIZE = "_size"
_EDGES = "_edges"
_RANGES = "_spans"
_AT = "_at"


def unpivot_measures(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Unpivot measures into one row per key, hour and measure, dropping null values."""
    wide_df = df.select(
        *keys,
        TIME,
        *(value.cast("double").alias(name) for name, value in measures.items()),
    )
    return wide_df.unpivot([*keys, TIME], list(measures), MEASURE, VALUE).filter(
        col(VALUE).isNotNull()
    )


def compute_quantiles(
    panel: Panel, measures: Mapping[str, Column], probabilities: Sequence[float]
) -> DataFrame:
    """Return the count and linearly interpolated quantiles for each series and measure that has non-null values."""
    keys = [*panel.keys, MEASURE]

    def aggregate_percentiles(df: DataFrame) -> DataFrame:
        quantiles = percentile(VALUE, list(probabilities))
        return df.groupBy(*keys).agg(
            F.count("*").alias(COUNT), quantiles.alias(QUANTILES)
        )

    unpivoted = panel.transform(lambda df: unpivot_measures(df, panel.keys, measures))
    return unpivoted.by_length(
        aggregate_percentiles,
        lambda df: _compute_quantiles_by_search(df, keys, probabilities),
    ).rows


def with_quantiles(
    panel: Panel, measures: Mapping[str, Column], probabilities: Sequence[float]
) -> Panel:
    """Add an array column of per-series quantiles for each measure. It is null if the series has no values."""
    keys = list(panel.keys)

    def compute_via_window(df: DataFrame) -> DataFrame:
        exprs = {
            name: percentile(value, list(probabilities)).over(panel.whole)
            for name, value in measures.items()
        }
        return df.withColumns(exprs)

    def compute_via_search(df: DataFrame) -> DataFrame:
        quantiles_df = _compute_quantiles_by_search(
            unpivot_measures(df, keys, measures), [*keys, MEASURE], probabilities
        )
        pivot_cols = [
            F.max(when(col(MEASURE) == name, col(QUANTILES))).alias(name)
            for name in measures
        ]
        sizes = df.groupBy(*keys).agg(F.count("*").alias(_SIZE))
        per_series = checkpoint(
            quantiles_df.groupBy(*keys).agg(*pivot_cols).join(sizes, keys)
        )
        return join_groups(df, per_series, keys, _SIZE).select(*df.columns, *measures)

    return panel.by_length(compute_via_window, compute_via_search)


def with_quantile_bins(panel: Panel, bins: int, name: str) -> Panel:
    """Assign each `value` to bin floor(bins * r / n), where r of the n values in its series are smaller."""

    def bin_by_rank(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*panel.keys).orderBy(VALUE)
        count = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return df.withColumn(
            name,
            ((F.rank().over(window) - 1).cast("bigint") * bins / count).cast("int"),
        )

    def get_edge_ranks(count: Column) -> list[Column]:
        return [ceil(count * bin_index / bins) - 1 for bin_index in range(1, bins)]

    def bin_by_edges(df: DataFrame) -> DataFrame:
        edges_df = checkpoint(compute_order_statistics(df, panel.keys, get_edge_ranks))
        joined_df = join_groups(
            df,
            edges_df.withColumnsRenamed({COUNT: _SIZE, "picked": _EDGES}),
            panel.keys,
            _SIZE,
        )
        bin_index = total(
            *((col(VALUE) > col(_EDGES)[i]).cast("int") for i in range(bins - 1))
        )
        return joined_df.select(*df.columns, bin_index.cast("int").alias(name))

    return panel.by_length(bin_by_rank, bin_by_edges)


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
    cells: int = HISTOGRAM_BUCKETS,
    spread_by: str = TIME,
) -> DataFrame:
    """Return each group's count and, in the array column `picked`, the values at the requested ranks.

    `df` must contain the keys, a finite `value` and the `spread_by` column, which must vary within a group.
    `ranks_fn` maps a group's count to the zero-based target ranks. No task handles more of a group than one
    histogram of `cells` buckets.
    """
    keys = list(keys)
    stats_df = df.groupBy(*keys).agg(
        F.count("*").alias(COUNT), F.min(VALUE).alias("low"), F.max(VALUE).alias("high")
    )
    target_ranks = ranks_fn(col(COUNT))
    exploded_ranks = posexplode(array(*target_ranks)).alias("slot", "rank")
    searches = checkpoint(
        stats_df.select("*", col(COUNT).alias("n_inside"), exploded_ranks)
    )
    is_unresolved = col("low") < col("high")
    while not searches.filter(is_unresolved).isEmpty():
        narrowed = _narrow_search_ranges(
            df,
            keys,
            searches.filter(is_unresolved),
            len(target_ranks),
            cells,
            spread_by,
        )
        searches = checkpoint(searches.filter(~is_unresolved).unionByName(narrowed))
    sorted_results = sort_array(collect_list(struct("slot", "low")))
    return searches.groupBy(*keys, COUNT).agg(sorted_results["low"].alias("picked"))


def _compute_quantiles_by_search(
    df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    def get_adjacent_ranks(count: Column) -> list[Column]:
        return [
            round_fn((count - 1) * probability)
            for probability in probabilities
            for round_fn in (floor, ceil)
        ]

    def interpolate(index: int, probability: float) -> Column:
        lower = col("picked")[2 * index]
        upper = col("picked")[2 * index + 1]
        return lower + (upper - lower) * ((col(COUNT) - 1) * probability % 1)

    quantiles = array(*(interpolate(*pair) for pair in enumerate(probabilities)))
    return compute_order_statistics(df, keys, get_adjacent_ranks).select(
        *keys, COUNT, quantiles.alias(QUANTILES)
    )


def _with_candidate_range(
    df: DataFrame, keys: list[str], ranges: DataFrame, max_ranges: int, spread_by: str
) -> DataFrame:
    """Binary-search a group's disjoint ranges (at most `max_ranges`) for the only one that could contain each value."""
    sorted_ranges = sort_array(collect_list(struct("low", "high", "n_inside"))).alias(
        _RANGES
    )
    per_group = checkpoint(
        ranges.groupBy(*keys, COUNT)
        .agg(sorted_ranges)
        .withColumn(_EDGES, col(_RANGES)["low"])
    )
    joined_df = join_groups(df, per_group, keys, COUNT, spread_by).filter(
        col(COUNT).isNotNull()
    )
    index = col(_AT)
    joined_df = joined_df.withColumn(_AT, lit(0))
    for step in (1 << bit for bit in reversed(range((max_ranges - 1).bit_length()))):
        joined_df = joined_df.withColumn(
            _AT,
            index + when(get(_EDGES, index + step) <= col(VALUE), step).otherwise(0),
        )
    # The generator blocks predicate pushdown, which would copy the binary search expression into downstream filters.
    return joined_df.select(*keys, VALUE, inline(array(get(_RANGES, index))))


def _narrow_search_ranges(
    df: DataFrame,
    keys: list[str],
    searches: DataFrame,
    max_ranges: int,
    cells: int,
    spread_by: str,
) -> DataFrame:
    """Run one pass: narrow each search to the bucket containing its rank, and make the rank relative to that bucket."""
    range_keys = [*keys, "low", "high"]
    value = col(VALUE)
    low = col("low")
    high = col("high")
    ranges = searches.select(*range_keys, COUNT, "n_inside").distinct()
    joined_df = _with_candidate_range(
        df.select(*keys, spread_by, VALUE), keys, ranges, max_ranges, spread_by
    )
    in_range_df = joined_df.filter(value.between(low, high))
    bucket = when(col("n_inside") <= cells, value).otherwise(
        width_bucket(value, low, high, lit(cells))
    )
    histogram = in_range_df.groupBy(*range_keys, bucket.alias("cell")).agg(
        F.count("*").alias("n_cell"),
        F.min(VALUE).alias("cell_low"),
        F.max(VALUE).alias("cell_high"),
    )
    offset = F.sum("n_cell").over(
        Window.partitionBy(*range_keys).orderBy("cell_low")
    ) - col("n_cell")
    rank = col("rank") - col("n_before")
    matched_df = searches.join(
        histogram.withColumn("n_before", offset), range_keys
    ).filter(rank.between(0, col("n_cell") - 1))
    return matched_df.select(
        *keys,
        COUNT,
        when(rank == col("n_cell") - 1, col("cell_high"))
        .otherwise(col("cell_low"))
        .alias("low"),
        when(rank == 0, col("cell_low")).otherwise(col("cell_high")).alias("high"),
        col("n_cell").alias("n_inside"),
        "slot",
        rank.alias("rank"),
    )
