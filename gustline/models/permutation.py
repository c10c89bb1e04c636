"""Permutation importance: the drop in a forest's holdout R-squared when one feature is permuted."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, var_pop, when

from gustline.models.binned_trees import BINS_COLUMN, decode_bins
from gustline.models.forest import IS_TEST, Forest, HoldoutForest, with_bins
from gustline.models.sampling import ROW_HASH, ticket
from gustline.names import POWER
from gustline.sources.formats import create_single_partition_df
from gustline.sources.scratch import materialized

_BLOCK = "_block"
_BLOCK_ROWS = 10_000
_BLOCKS_PER_TASK = 64

_SCHEMA = (
    "feature string, n_test bigint, drops array<double>, mean_drop double, q1 double, median double, q3 double, "
    "whisker_low double, whisker_high double, importance_rank int, test_mae double"
)


def permutation_importance(
    holdout: HoldoutForest, repeats: int = 10, whisker: float = 10.0, seed: int = 42
) -> DataFrame:
    """Return one row per feature with its R-squared drops, their box plot statistics and its importance rank."""
    spark = holdout.rows.sparkSession
    names = list(holdout.features)
    variance_expr = when(F.min(POWER) < F.max(POWER), var_pop(POWER))
    sse_deltas = np.zeros((len(names), repeats))
    with materialized(_score_holdout_rows(holdout)) as test_df:
        variance, test_mae = test_df.agg(
            variance_expr, avg(F.abs("plain_error"))
        ).first()
        for feature_idx, repeat, sse_delta in _sum_permutation_errors(
            holdout, test_df, repeats, seed
        ).collect():
            sse_deltas[feature_idx, repeat] = sse_delta
    drops = dict(
        zip(names, sse_deltas / holdout.n_test / (variance or math.inf), strict=True)
    )
    ranking = sorted(names, key=lambda name: (-drops[name].mean(), name))
    rows = [
        (
            name,
            holdout.n_test,
            drops[name].tolist(),
            drops[name].mean(),
            *_compute_box_stats(drops[name], whisker),
            rank,
            test_mae,
        )
        for rank, name in enumerate(ranking, 1)
    ]
    return create_single_partition_df(spark, rows, _SCHEMA)


def _sum_permutation_errors(
    holdout: HoldoutForest, test_df: DataFrame, repeats: int, seed: int
) -> DataFrame:
    """Compute the increase in the sum of squared errors (SSE) for each permuted feature and repeat.

    The holdout rows are permuted globally in two steps (Rao, 1961): each repeat reassigns the rows
    to random blocks, and each feature is then permuted within every block.
    """
    spark = holdout.rows.sparkSession
    broadcast_forest = holdout.fitted
    n_blocks = math.ceil(holdout.n_test / _BLOCK_ROWS)

    def score_permuted_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        block = block.sort_by(ROW_HASH)
        block_id = key[0].as_py()
        bins = decode_bins(block)
        errors = block["plain_error"].to_numpy()
        permuted_bins = np.random.default_rng([seed % 2**63, block_id]).permuted(
            bins, axis=0
        )
        deltas = compute_prediction_deltas(broadcast_forest.value, bins, permuted_bins)
        sse_deltas = (deltas * (deltas + 2 * errors[:, None])).sum(axis=0)
        key_columns = {
            "place": np.arange(len(sse_deltas)),
            "repeat": np.full(len(sse_deltas), block_id // n_blocks),
        }
        return pa.table(key_columns | {"added": sse_deltas})

    block_ids = array(
        *(
            ticket(seed, f"repeat {repeat}") % n_blocks + repeat * n_blocks
            for repeat in range(repeats)
        )
    )
    n_partitions = min(
        repeats * n_blocks,
        max(
            spark.sparkContext.defaultParallelism,
            repeats * n_blocks // _BLOCKS_PER_TASK,
        ),
    )
    exploded_df = test_df.drop(POWER).withColumn(
        _BLOCK, explode(block_ids.cast("array<int>"))
    )
    by_block = exploded_df.repartitionById(n_partitions, _BLOCK).groupBy(_BLOCK)
    block_sums_df = by_block.applyInArrow(
        score_permuted_block, "place bigint, repeat bigint, added double"
    )
    return block_sums_df.groupBy("place", "repeat").agg(F.sum("added"))


def compute_prediction_deltas(
    forest: Forest, bins: np.ndarray, permuted_bins: np.ndarray
) -> np.ndarray:
    """Return the change in prediction for each row and feature when only that feature takes its permuted value.

    Each tree is re-traversed only from the node where the permuted value first diverges from the row's original path.
    """
    all_bins = np.concatenate([bins.ravel(), permuted_bins.ravel()])
    row_offsets = np.arange(len(bins)) * bins.shape[1]
    deltas = np.zeros(bins.size)
    max_depth = int(forest.depth.max())
    for root in range(forest.settings.trees):
        node = np.full(len(bins), root)
        has_diverged = np.zeros(bins.size, bool)
        # For each diverged (alternative) path: its current node, the permuted value's flat index, and its row offset.
        alt_node = alt_idx = alt_offset = np.empty(0, np.intp)
        for _ in range(max_depth):
            split_idx = alt_offset + forest.feature.take(alt_node)
            alt_node = forest.left.take(alt_node) + (
                all_bins.take(split_idx + (split_idx == alt_idx) * bins.size)
                > forest.cut.take(alt_node)
            )

            split_idx = row_offsets + forest.feature.take(node)
            cut = forest.cut.take(node)
            left = forest.left.take(node)
            is_right = all_bins.take(split_idx) > cut
            is_right_permuted = all_bins.take(split_idx + bins.size) > cut
            diverging = np.flatnonzero(
                (is_right != is_right_permuted) & ~has_diverged.take(split_idx)
            )
            has_diverged[split_idx[diverging]] = True
            alt_node = np.concatenate(
                [alt_node, left[diverging] + is_right_permuted[diverging]],
                dtype=np.intp,
            )
            alt_idx = np.concatenate([alt_idx, split_idx[diverging]])
            alt_offset = np.concatenate([alt_offset, row_offsets[diverging]])
            node = (left + is_right).astype(np.intp)
        deltas[alt_idx] += forest.value.take(alt_node) - forest.value.take(node).take(
            alt_offset // bins.shape[1]
        )
    return deltas.reshape(bins.shape) / forest.settings.trees


def _score_holdout_rows(holdout: HoldoutForest) -> DataFrame:
    """Return the holdout rows' bins and power, with the unpermuted prediction error in `plain_error`."""
    scored_df = holdout.with_prediction(holdout.rows.filter(IS_TEST))
    binned_df = with_bins(
        scored_df, list(holdout.features.values()), holdout.forest.edges
    )
    return binned_df.select(
        BINS_COLUMN,
        POWER,
        ROW_HASH,
        (col("prediction") - col(POWER)).alias("plain_error"),
    )


def _compute_box_stats(values: np.ndarray, whisker: float) -> tuple[float, ...]:
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[
        (values >= q1 - whisker * (q3 - q1)) & (values <= q3 + whisker * (q3 - q1))
    ]
    return q1, median, q3, inliers.min(initial=q1), inliers.max(initial=q3)
