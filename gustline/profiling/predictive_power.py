"""Predictive power score: how well a single column predicts another, including nonlinear relationships.

A piecewise-constant model of x is evaluated with cross-validation. The score is the relative reduction
in mean absolute error (MAE) over a median baseline: 0 for no improvement, 1 for a perfect prediction.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gustline.names import FARM_HOUR, POWER, TIME
from gustline.operators.batches import as_matrix, pack_columns, sum_over_batches
from gustline.operators.panel import Panel
from gustline.operators.quantiles import (
    MEASURE,
    QUANTILES,
    VALUE,
    compute_quantiles,
    with_quantile_bins,
    with_quantiles,
)
from gustline.profiling.distributions import identity_measures
from gustline.sources.formats import create_single_partition_df

_FOLD = "_fold"
_MATRIX_SCHEMA = "x string, y string, baseline_mae double, model_mae double"


def predictive_power_by_series(
    panel: Panel, predictors: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute each predictor's predictive power score per series, with power as the target.

    Uses equal-frequency bins and odd and even days as folds, so that scores are comparable across series.
    The prediction for a bin is its median power in the other fold.
    """
    group_keys = (*panel.keys, "x")
    power = col(POWER)
    is_odd_day = dayofmonth(TIME) % 2 == 1

    def unpivot_predictors(df: DataFrame) -> DataFrame:
        # Unlike unpivot, a generator preserves the panel's partitioning, which keeps task sizes bounded.
        predictor_structs = array(
            *(
                struct(lit(name).alias("x"), col(name).alias(VALUE))
                for name in predictors
            )
        )
        long_df = df.filter(power.isNotNull()).select(
            *panel.keys, TIME, POWER, inline(predictor_structs)
        )
        return long_df.filter(col(VALUE).isNotNull())

    predictor_panel = (
        panel.transform(unpivot_predictors).subdivided("x").with_long_stored()
    )
    binned_panel = with_quantile_bins(
        with_quantiles(predictor_panel, {"overall": power}, [0.5]), n_bins, "bin"
    )
    panel_by_bin = binned_panel.subdivided("bin").with_long_stored()
    medians_df = with_quantiles(
        panel_by_bin,
        {"odd": when(is_odd_day, power), "even": when(~is_odd_day, power)},
        [0.5],
    ).rows

    overall_median = col("overall")[0]
    prediction = coalesce(
        when(is_odd_day, col("even")).otherwise(col("odd"))[0], overall_median
    )
    errors_df = medians_df.groupBy(*group_keys).agg(
        count("*").alias("n_rows"),
        avg(F.abs(power - prediction)).alias("model_mae"),
        avg(F.abs(power - overall_median)).alias("baseline_mae"),
    )
    return errors_df.withColumn("score", _predictive_power_score())


def predictive_power_matrix(
    df: DataFrame,
    features: Mapping[str, str],
    seed: int = 42,
    n_folds: int = 4,
    n_bins: int = 32,
) -> DataFrame:
    """Compute the predictive power score for every ordered pair of columns among the features and power.

    `features` maps feature names to column names. `df` must have no missing values and must be
    materialized, because it is scanned several times. Each scan covers all pairs.
    x is binned by exact quantiles. The prediction for a bin is the median of y, rounded to the nearest
    quantile of y on a grid twice as fine as the bins.
    """
    columns = {**features, POWER: POWER}
    spark = df.sparkSession
    source_columns = list(columns.values())
    n_rows = df.count()
    mae_rows = []
    if n_rows:
        probabilities = [k / (2 * n_bins) for k in range(1, 2 * n_bins)]
        quantiles_df = compute_quantiles(
            Panel.bounded(df, n_rows, keys=()),
            identity_measures(source_columns),
            probabilities,
        )
        quantiles_by_column = dict(quantiles_df.select(MEASURE, QUANTILES).collect())
        quantile_grid = np.sort([quantiles_by_column[name] for name in source_columns])
        bin_edges = quantile_grid[:, 1::2]
        overall_medians = quantile_grid[:, n_bins - 1]
        fold_id = pmod(xxhash64(lit(seed), *FARM_HOUR), lit(n_folds))
        packed_df = df.select(pack_columns(source_columns), fold_id.alias(_FOLD))
        bin_medians = _compute_bin_medians(packed_df, quantile_grid, bin_edges, n_folds)
        *model_mae, baseline_mae = (
            _sum_absolute_errors(
                packed_df, source_columns, bin_edges, overall_medians, bin_medians
            )
            / n_rows
        )
        indexed_names = list(enumerate(columns))
        mae_rows = [
            (x, y, baseline_mae[j], 0.0 if i == j else model_mae[i][j])
            for i, x in indexed_names
            for j, y in indexed_names
        ]
    score = when(col("x") == col("y"), 1.0).otherwise(_predictive_power_score())
    return create_single_partition_df(spark, mae_rows, _MATRIX_SCHEMA).withColumn(
        "score", score
    )


def _compute_bin_medians(
    df: DataFrame, quantile_grid: np.ndarray, bin_edges: np.ndarray, n_folds: int
) -> np.ndarray:
    """Compute the out-of-fold median of y for each bin of x, indexed [x, fold, bin, y].

    Bins with no out-of-fold rows fall back to the overall median. A single pass builds a histogram
    over y's quantile grid for each fold and bin. Only the histograms are shuffled, keyed by x.
    """
    (n_columns, n_levels), n_bins = quantile_grid.shape, bin_edges.shape[1] + 1
    midpoints = (quantile_grid[:, 1:] + quantile_grid[:, :-1]) / 2
    histogram_shape = (n_columns, n_folds, n_bins, n_levels)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((n_columns, np.prod(histogram_shape)), np.uint32)
        for batch in filter(len, batches):
            columns = np.ascontiguousarray(as_matrix(batch).T)
            fold_ids = batch[_FOLD].to_numpy()
            y_offsets = np.stack(list(map(np.searchsorted, midpoints, columns)))
            y_offsets += np.arange(n_columns)[:, None] * n_folds * n_bins * n_levels
            for x_counts, x_bins in zip(
                counts, map(np.searchsorted, bin_edges, columns), strict=True
            ):
                np.add.at(
                    x_counts,
                    (y_offsets + (fold_ids * n_bins + x_bins) * n_levels).ravel(),
                    np.uint32(1),
                )
        for x, x_counts in enumerate(counts):
            yield pa.record_batch({"x": [x], "counts": [x_counts.tobytes()]})

    def compute_median_levels(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_counts = (
            np.frombuffer(buffer.as_py(), np.uint32)
            for batch in batches
            for buffer in batch["counts"]
        )
        counts = sum(
            partial_counts, np.zeros(np.prod(histogram_shape), np.int64)
        ).reshape(histogram_shape)
        cum_counts = (counts.sum(axis=1, keepdims=True) - counts).cumsum(axis=-1)
        median_levels = np.where(
            cum_counts[..., -1] > 0,
            (2 * cum_counts >= cum_counts[..., -1:]).argmax(axis=-1),
            n_levels // 2,
        )
        yield pa.record_batch(
            {
                "x": [key[0].as_py()],
                "levels": [median_levels.transpose(1, 2, 0).ravel()],
            }
        )

    grouped_histograms = df.mapInArrow(
        build_histograms, "x bigint, counts binary"
    ).groupBy("x")
    level_rows = sorted(
        grouped_histograms.applyInArrow(
            compute_median_levels, "x bigint, levels array<bigint>"
        ).collect()
    )
    return quantile_grid[
        np.arange(n_columns),
        np.reshape(
            [levels for _, levels in level_rows],
            (n_columns, n_folds, n_bins, n_columns),
        ),
    ]


def _sum_absolute_errors(
    df: DataFrame,
    columns: Sequence[str],
    bin_edges: np.ndarray,
    overall_medians: np.ndarray,
    bin_medians: np.ndarray,
) -> np.ndarray:
    """Sum absolute errors into a matrix with one column per y, one row per x and a last row for the baseline."""

    def sum_batch_errors(batch: pa.RecordBatch) -> np.ndarray:
        values = as_matrix(batch)
        fold_ids = batch[_FOLD].to_numpy()
        error_sums, ones = [], np.ones(len(batch))
        for x, x_edges in enumerate(bin_edges):
            residuals = bin_medians[x][fold_ids, np.searchsorted(x_edges, values[:, x])]
            residuals -= values
            error_sums.append(ones @ np.abs(residuals, out=residuals))
        return np.array([*error_sums, ones @ np.abs(values - overall_medians)])

    return sum_over_batches(df, sum_batch_errors, (len(columns) + 1, len(columns)))


def _predictive_power_score() -> Column:
    return greatest(1 - try_divide("model_mae", "baseline_mae"), lit(0.0))
