"""Pairwise correlations and linear regressions, each computed over the rows where both columns are non-null.

Both are derived from a table of pair moments: the count, means, centred sums of squares and products,
and min/max per group and pair (x, y). Min and max detect constant columns exactly, which a sum of
squares cannot do because of floating-point error.
"""

import warnings
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from gustline.functions.numeric import clamp
from gustline.names import FARM, FARM_HOUR, FORECASTS_PER_HOUR, POWER, SPEED
from gustline.operators.batches import as_matrix, pack_columns, group_row_indices
from gustline.operators.reduction import CANDIDATE_COUNT, ORDER, rank_forecasts

CATEGORY = "category"

_STATISTICS = ("x_mean", "y_mean", "xx", "yy", "xy", "x_min", "x_max", "y_min", "y_max")

# A task flushes partial results when it buffers more than this many categories.
_MAX_BUFFERED_CATEGORIES = 256


def compute_pair_moments(
    df: DataFrame, keys: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute pair moments with built-in Spark aggregates. Suited to a few pairs and any number of groups."""

    def build_pair_struct(index: int, x: str, y: str) -> Column:
        both_not_null = col(x).isNotNull() & col(y).isNotNull()
        fields = (
            when(both_not_null, col(name).cast("double")).alias(alias)
            for alias, name in (("_x", x), ("_y", y))
        )
        return struct(lit(index).alias("_pair"), *fields)

    stacked_df = df.select(
        *keys,
        inline(
            array(
                *(build_pair_struct(index, *pair) for index, pair in enumerate(pairs))
            )
        ),
    )
    count = F.count("_x")
    statistics = (
        *(avg("_x"), avg("_y")),
        *(var_pop("_x") * count, var_pop("_y") * count, covar_pop("_x", "_y") * count),
        *(F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")),
    )
    agg_exprs = (
        statistic.alias(name)
        for name, statistic in zip(_STATISTICS, statistics, strict=True)
    )
    moments = stacked_df.groupBy(*keys, "_pair").agg(count.alias("n_pairs"), *agg_exprs)
    x, y = (lit(list(names))[col("_pair")] for names in zip(*pairs, strict=True))
    return moments.select(*keys, x.alias("x"), y.alias("y"), "n_pairs", *_STATISTICS)


def compute_partial_pair_moments(
    df: DataFrame, columns: Sequence[str], category: Column | None = None
) -> DataFrame:
    """Compute partial moments of all pairs (x before y) per task and `category`, to be combined by `merge_moments`.

    Suited to many columns: each batch needs four matrix products instead of one aggregate per pair.
    """
    names = np.array(columns)
    x_idx, y_idx = np.triu_indices(len(names), 1)

    def to_record_batch(name: str | None, moments: _Grid) -> pa.RecordBatch:
        x, y = (
            _Grid(*(matrix[indices] for matrix in moments))
            for indices in ((x_idx, y_idx), (y_idx, x_idx))
        )
        labels = [
            pa.array([name] * len(x_idx), pa.string()),
            pa.array(names[x_idx]),
            pa.array(names[y_idx]),
        ]
        statistics = [
            x.mean,
            y.mean,
            x.squares,
            y.squares,
            x.products,
            x.low,
            x.high,
            y.low,
            y.high,
        ]
        arrays = [*labels, x.count.astype("int64"), *statistics]
        return pa.record_batch(arrays, [CATEGORY, "x", "y", "n_pairs", *_STATISTICS])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_category: dict[str | None, _Grid] = {}
        for batch in filter(len, batches):
            matrix = as_matrix(batch)
            for name, row_indices in group_row_indices(batch["_category"]):
                moments = _Grid.of(matrix[row_indices])
                moments_by_category[name] = (
                    moments_by_category[name].merged(moments)
                    if name in moments_by_category
                    else moments
                )
            while len(moments_by_category) > _MAX_BUFFERED_CATEGORIES:
                yield to_record_batch(*moments_by_category.popitem())
        yield from (to_record_batch(*item) for item in moments_by_category.items())

    label = lit("") if category is None else category.cast("string")
    labelled_df = df.select(pack_columns(columns), label.alias("_category"))
    statistics_ddl = ", ".join(f"{name} double" for name in _STATISTICS)
    return labelled_df.mapInArrow(
        aggregate_partition,
        f"{CATEGORY} string, x string, y string, n_pairs bigint, {statistics_ddl}",
    )


def merge_moments(partials_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge the partial moments of disjoint sets of rows. Each pair has one partial row per task and category."""
    group_cols = [*keys, "x", "y"]
    count = col("n_pairs")
    window = Window.partitionBy(*group_cols)

    def pooled_mean(name: str) -> Column:
        return try_divide(
            F.sum(count * col(name)).over(window), F.sum(count).over(window)
        )

    dx = col("x_mean") - col("_x")
    dy = col("y_mean") - col("_y")
    grouped = partials_df.withColumns(
        {"_x": pooled_mean("x_mean"), "_y": pooled_mean("y_mean")}
    ).groupBy(*group_cols)
    return grouped.agg(
        F.sum(count).alias("n_pairs"),
        F.max("_x").alias("x_mean"),
        F.max("_y").alias("y_mean"),
        F.sum(col("xx") + count * dx * dx).alias("xx"),
        F.sum(col("yy") + count * dy * dy).alias("yy"),
        F.sum(col("xy") + count * dx * dy).alias("xy"),
        *(F.min(when(count > 0, col(name))).alias(name) for name in ("x_min", "y_min")),
        *(F.max(when(count > 0, col(name))).alias(name) for name in ("x_max", "y_max")),
    )


def compute_correlations(
    moments: DataFrame, keys: Sequence[str] = (), decimals: int | None = None
) -> DataFrame:
    """Compute the Pearson correlation per pair; null if either column has fewer than two distinct values."""
    pearson_r = clamp(try_divide("xy", sqrt("xx") * sqrt("yy")), -1.0, 1.0)
    correlation = when(
        _has_variance("x") & _has_variance("y"),
        pearson_r if decimals is None else F.round(pearson_r, decimals),
    )
    return moments.select(*keys, "x", "y", "n_pairs", correlation.alias("correlation"))


def compute_regressions(moments: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the least-squares regression of y on x per pair, with the range of x for plotting."""
    slope = when(_has_variance("x"), try_divide("xy", "xx"))
    coefficients = slope.alias("slope"), (col("y_mean") - slope * col("x_mean")).alias(
        "intercept"
    )
    return moments.select(*keys, "x", "y", "n_pairs", *coefficients, "x_min", "x_max")


def compute_strategy_correlations(merged_df: DataFrame) -> DataFrame:
    """Correlate each forecast reduction strategy's wind speed with the metered power, per farm.

    All strategies are compared on the same hours: those with a meter reading and a full set of forecasts.
    """
    complete_df = rank_forecasts(merged_df.dropna(subset=[SPEED, POWER])).filter(
        col(CANDIDATE_COUNT) >= FORECASTS_PER_HOUR
    )
    orders = {f"order_{order}": order for order in range(FORECASTS_PER_HOUR)} | {
        "fresh": col(CANDIDATE_COUNT) - 1
    }
    speed_exprs = (
        F.max(when(col(ORDER) == order, col(SPEED))).alias(name)
        for name, order in orders.items()
    )
    hourly_df = complete_df.groupBy(*FARM_HOUR, POWER).agg(
        *speed_exprs, avg(SPEED).alias("mean")
    )
    correlations_df = compute_correlations(
        compute_pair_moments(
            hourly_df, FARM, [(name, POWER) for name in (*orders, "mean")]
        ),
        FARM,
    )
    return correlations_df.select(
        *FARM,
        col("x").alias("strategy"),
        col("n_pairs").alias("n_hours"),
        "correlation",
    )


def _has_variance(prefix: str) -> Column:
    return col(f"{prefix}_min") < col(f"{prefix}_max")


class _Grid(NamedTuple):
    """Pairwise moment matrices. Entry (i, j) describes column i over the rows where both i and j are non-null."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "_Grid":
        not_null = ~np.isnan(matrix)
        # Centre the sums on the median, which is robust to outliers.
        with warnings.catch_warnings(action="ignore", category=RuntimeWarning):
            centre = np.nan_to_num(np.nanmedian(matrix, axis=0))
        shifted = np.where(not_null, matrix - centre, 0.0)
        weights = not_null.astype(float)
        count = weights.T @ weights
        sums = shifted.T @ weights
        offset = sums / np.maximum(count, 1)
        squares = np.maximum((shifted * shifted).T @ weights - sums * offset, 0.0)
        products = shifted.T @ shifted - sums * offset.T
        return cls(
            count,
            centre[:, None] + offset,
            squares,
            products,
            *_compute_pairwise_min_max(matrix),
        )

    def merged(self, other: "_Grid") -> "_Grid":
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / np.maximum(count, 1)
        return _Grid(
            count,
            self.mean * (1 - weight) + other.mean * weight,
            self.squares + other.squares + delta * delta * self.count * weight,
            self.products + other.products + delta * delta.T * self.count * weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def _compute_pairwise_min_max(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max of each column i over the rows where column j is non-null."""
    is_complete = ~np.isnan(matrix).any(axis=1)
    complete_rows, candidates = matrix[is_complete], matrix[~is_complete]
    if len(complete_rows):
        # Complete rows contribute equally to every pair, so they can be replaced by their column-wise min and max.
        candidates = np.vstack(
            [candidates, complete_rows.min(axis=0), complete_rows.max(axis=0)]
        )
    non_null_rows_by_column = [candidates[~np.isnan(column)] for column in candidates.T]
    mins = np.column_stack(
        [
            np.fmin.reduce(rows, axis=0, initial=np.inf)
            for rows in non_null_rows_by_column
        ]
    )
    maxs = np.column_stack(
        [
            np.fmax.reduce(rows, axis=0, initial=-np.inf)
            for rows in non_null_rows_by_column
        ]
    )
    return mins, maxs
