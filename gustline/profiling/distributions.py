"""Univariate distributions: box plot statistics, approximate quartiles and kernel density estimates."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    stack,
    stddev_samp,
    try_divide,
    when,
)

from gustline.operators.panel import Panel
from gustline.operators.quantiles import (
    COUNT,
    MEASURE,
    QUANTILES,
    VALUE,
    unpivot_measures,
    compute_quantiles,
    with_quantiles,
)
from gustline.operators.skew import join_groups
from gustline.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A notch shows the median's 95% confidence interval (McGill, Tukey and Larsen, 1978).
NOTCH_FACTOR = 1.57

# Prevents floating-point error from flagging a value exactly on a whisker limit as an outlier.
_TOLERANCE = 1e-9

# A density curve extends this many bandwidths beyond the minimum and maximum values.
_GRID_MARGIN = 3

# Values are binned at 1/32 of a bandwidth and the kernel is truncated at nine bandwidths. Even at
# that distance, the error in a bin's contribution is below 1%.
_BINS_PER_BANDWIDTH = 32
_KERNEL_RADIUS = 9


def identity_measures(columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to its untransformed column expression."""
    return {name: col(name) for name in columns}


def z_scores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Map each column name to its z-score, using the sample standard deviation. Constant columns yield null."""
    summary = df.agg(
        *(array(avg(c), when(F.min(c) < F.max(c), stddev_samp(c))) for c in columns)
    ).first()
    column_stats = zip(columns, summary, strict=True)
    return {
        name: try_divide(col(name) - lit(mean), lit(stddev))
        for name, (mean, stddev) in column_stats
    }


def box_statistics(
    panel: Panel, measures: Mapping[str, Column], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers, notches and the outlier count per series and non-empty measure.

    Each whisker ends at the most extreme value within `iqr_factor` interquartile ranges of the box.
    """
    value = col(VALUE)
    q1, median, q3 = (col(name) for name in QUARTILES)
    max_whisker_length = (q3 - q1) * iqr_factor + _TOLERANCE
    is_outlier = (value < q1 - max_whisker_length) | (value > q3 + max_whisker_length)
    notch = (q3 - q1) * NOTCH_FACTOR / sqrt(count("*"))
    grouped = _values_with_quartiles(panel, measures).groupBy(
        *panel.keys, MEASURE, *QUARTILES
    )
    box_stats_df = grouped.agg(
        count("*").alias(COUNT),
        least(F.min(when(~is_outlier, value)), q1).alias("whisker_low"),
        greatest(F.max(when(~is_outlier, value)), q3).alias("whisker_high"),
        (median - notch).alias("notch_low"),
        (median + notch).alias("notch_high"),
        count_if(is_outlier).alias("n_outliers"),
    )
    return box_stats_df.select(
        *dict.fromkeys([*panel.keys, MEASURE, COUNT, *box_stats_df.columns])
    )


def _values_with_quartiles(panel: Panel, measures: Mapping[str, Column]) -> DataFrame:
    probabilities = list(QUARTILES.values())
    if panel.keys:
        wide_df = with_quantiles(
            panel,
            {f"_{name}_q": value for name, value in measures.items()},
            probabilities,
        ).rows
        stack_args = [
            c
            for name, value in measures.items()
            for c in (lit(name), value.cast("double"), f"_{name}_q")
        ]
        stack_expr = stack(lit(len(measures)), *stack_args).alias(
            MEASURE, VALUE, QUANTILES
        )
        values_df = wide_df.select(*panel.keys, stack_expr).filter(
            col(VALUE).isNotNull()
        )
    else:
        quantiles_df = checkpoint(compute_quantiles(panel, measures, probabilities))
        values_df = join_groups(
            unpivot_measures(panel.rows, panel.keys, measures),
            quantiles_df,
            [*panel.keys, MEASURE],
            COUNT,
        )
    return values_df.withColumns(
        {name: col(QUANTILES)[index] for index, name in enumerate(QUARTILES)}
    )


def compute_approx_column_stats(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.002
) -> DataFrame:
    """Compute exact count, min, max, mean and stddev plus approximate quartiles per non-empty column, in one pass."""
    approx_quartiles = percentile_approx(
        VALUE, list(QUARTILES.values()), round(1 / relative_error)
    )
    grouped = unpivot_measures(df, (), identity_measures(columns)).groupBy(
        col(MEASURE).alias("feature")
    )
    return grouped.agg(
        count("*").alias(COUNT),
        F.min(VALUE).alias("minimum"),
        F.max(VALUE).alias("maximum"),
        avg(VALUE).alias("mean"),
        stddev_samp(VALUE).alias("deviation"),
        *(approx_quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def compute_density_curves(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth per group and non-constant column.

    The input is scanned twice. The second scan aggregates values into narrow bins before any shuffle,
    so only the bins are exploded across the nearby grid points of their curve.
    """
    curve_keys = [*keys, MEASURE]
    values_df = unpivot_measures(df, keys, identity_measures(columns))
    bandwidth = col("bandwidth")
    start = col("start")
    step = col("step")

    scott_bandwidth = stddev_samp(VALUE) * F.pow(count("*"), -0.2)
    stats_df = values_df.groupBy(*curve_keys).agg(
        count("*").alias(COUNT),
        when(F.min(VALUE) < F.max(VALUE), scott_bandwidth).alias("bandwidth"),
        (F.min(VALUE) - _GRID_MARGIN * scott_bandwidth).alias("start"),
        (
            (F.max(VALUE) - F.min(VALUE) + 2 * _GRID_MARGIN * scott_bandwidth)
            / (n_points - 1)
        ).alias("step"),
    )
    curves_df = checkpoint(stats_df.filter(bandwidth > 0))

    bin_index = floor((col(VALUE) - start) / bandwidth * _BINS_PER_BANDWIDTH)
    joined_df = join_groups(values_df, curves_df, curve_keys, COUNT).filter(
        bandwidth.isNotNull()
    )
    bins_df = joined_df.groupBy(*curves_df.columns, bin_index).agg(
        count("*").alias("weight"), avg(VALUE).alias("centre")
    )

    def nearest_grid_index(offset_bandwidths: int) -> Column:
        index = floor(
            (col("centre") + offset_bandwidths * bandwidth - start) / step + 0.5
        )
        return least(greatest(index, lit(0)), lit(n_points - 1)).cast("int")

    x = start + col("point_no") * step
    distance = (x - col("centre")) / bandwidth
    nearby_indices = explode(
        sequence(
            nearest_grid_index(-_KERNEL_RADIUS), nearest_grid_index(_KERNEL_RADIUS)
        )
    )
    contributions_df = bins_df.withColumn("point_no", nearby_indices).select(
        *curves_df.columns,
        "point_no",
        (col("weight") * exp(-0.5 * distance * distance)).alias("mass"),
    )
    zero_grid_df = curves_df.select(
        "*", explode(sequence(lit(0), lit(n_points - 1))), lit(0.0)
    )
    density = F.sum("mass") / (col(COUNT) * bandwidth * math.sqrt(2 * math.pi))
    density_df = (
        contributions_df.union(zero_grid_df)
        .groupBy(*curves_df.columns, "point_no")
        .agg(density.alias("density"))
    )
    return density_df.select(
        *curve_keys, "point_no", COUNT, "bandwidth", x.alias("x"), "density"
    )
