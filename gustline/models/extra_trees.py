"""Feature importances from extremely randomized trees (Geurts, Ernst and Wehenkel, 2006).

Spark ML has no extra-trees implementation, and feature selection only needs the importances. Rows are therefore
hashed into shards of bounded size for a fixed number of rounds. A full tree is grown on each shard, and Spark
sums the split gains (pasting; Breiman, 1999). One shuffle serves all cross-validation subsets, every row is
used equally often, and the result is independent of the input partitioning.

All shards of a row belong to the same random partition, so the row is shuffled once rather than once per tree.
Partitions are processed in waves, so only one wave's shuffle data is on disk at a time.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, explode, zeroifnull

from gustline.models.sampling import ROW_HASH, ticket
from gustline.models.settings import ModelSettings
from gustline.models.training_set import TrainingSet, log_power, get_subset_masks
from gustline.operators.batches import PACKED
from gustline.sources.scratch import releasing_shuffles

_TASK_COLUMN = "_task"
_TREES_COLUMN = "_trees"
_SHARDS_PER_PARTITION = 32

# Each wave rescans the input, so limit the number of waves to this many per subset.
_MAX_WAVES = 4

# Features are compared as float32, which halves the shuffle size and memory traffic.
_MAX_ABS_INPUT = 1e37


def assign_rows_to_trees(n_rows: int, settings: ModelSettings) -> tuple[int, Column]:
    """Return the number of trees and an array column of each row's tree ids, one per sharding round."""
    n_shards, n_partitions, partition_id = _assign_rows_to_partitions(n_rows, settings)
    rounds = range(settings.trees_per_row)
    shards_in_partition = ceil((n_shards - partition_id) / n_partitions)
    tree_ids = (
        partition_id
        + ticket(settings.seed, f"trees {round_id}")
        % shards_in_partition
        * n_partitions
        + round_id * n_shards
        for round_id in rounds
    )
    return n_shards * len(rounds), array(*tree_ids).cast("array<int>")


def _assign_rows_to_partitions(
    n_rows: int, settings: ModelSettings
) -> tuple[int, int, Column]:
    """Return the shard count, partition count and each row's partition id. Shards are assigned round-robin."""
    n_shards = max(1, math.ceil(n_rows / settings.rows_per_tree))
    n_partitions = math.ceil(n_shards / _SHARDS_PER_PARTITION)
    return (
        n_shards,
        n_partitions,
        ticket(settings.seed, "pools") % n_shards % n_partitions,
    )


def compute_split_gains(
    data: TrainingSet, subsets: Sequence[Column], settings: ModelSettings
) -> np.ndarray:
    """Compute the total squared error reduction from splits on each feature, with one row per subset."""
    return compute_gains_by_leaf_size(
        data, subsets, settings, [settings.min_leaf_rows]
    )[settings.min_leaf_rows]


def compute_gains_by_leaf_size(
    data: TrainingSet,
    subsets: Sequence[Column],
    settings: ModelSettings,
    leaf_sizes: Sequence[int],
) -> dict[int, np.ndarray]:
    """Compute the split gains for each `min_leaf_rows` value in `leaf_sizes`, shuffling the rows only once."""
    design, seed = data.design, settings.seed
    _, n_partitions, partition_id = _assign_rows_to_partitions(data.n_rows, settings)
    n_cores = data.rows.sparkSession.sparkContext.defaultParallelism
    # With too few partitions to use all cores, replicate each one across several tasks that divide up its rounds.
    n_replicas = min(settings.trees_per_row, max(1, n_cores // n_partitions))

    def fit_shard(tree_id: int, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(ROW_HASH)
        inputs = (
            design.by_input(shard)
            .clip(-_MAX_ABS_INPUT, _MAX_ABS_INPUT)
            .astype(np.float32)
        )
        target = log_power(shard)
        tree_seed = [seed % 2**63, tree_id]
        gains = [
            compute_tree_gains(
                inputs.compress(mask, axis=1),
                target[mask],
                min_leaf_rows,
                np.random.default_rng(tree_seed),
            )
            for min_leaf_rows in leaf_sizes
            for mask in get_subset_masks(shard)
        ]
        return pa.table({"cell": np.arange(np.size(gains)), "gain": np.ravel(gains)})

    def fit_partition(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tree_ids_by_round = (
            pc.list_flatten(table[_TREES_COLUMN])
            .to_numpy()
            .reshape(len(table), -1)
            .T[key[0].as_py() % n_replicas :: n_replicas]
        )
        shards = (
            (tree_id, np.flatnonzero(tree_ids == tree_id))
            for tree_ids in tree_ids_by_round
            for tree_id in np.unique(tree_ids).tolist()
        )
        return pa.concat_tables(
            fit_shard(tree_id, table.take(row_indices))
            for tree_id, row_indices in shards
        )

    float32_df = data.rows.withColumn(PACKED, col(PACKED).cast("array<float>"))
    tree_ids_col = assign_rows_to_trees(data.n_rows, settings)[1].alias(_TREES_COLUMN)
    # Decimal sums are order-independent, so a rerun selects exactly the same features.
    total_gain = zeroifnull(F.sum(col("gain").cast("decimal(28, 12)")))
    result = np.zeros((len(leaf_sizes), len(subsets), len(design.names)), object)
    for wave in batched(
        range(n_partitions),
        n_cores * math.ceil(n_partitions / (n_cores * _MAX_WAVES * len(subsets))),
    ):
        task_ids = array(
            *(
                (partition_id - wave[0]) * n_replicas + replica
                for replica in range(n_replicas)
            )
        ).cast("array<int>")
        wave_df = float32_df.filter(partition_id.between(wave[0], wave[-1])).withColumn(
            _TASK_COLUMN, explode(task_ids)
        )
        shuffled_df = wave_df.repartitionById(len(wave) * n_replicas, _TASK_COLUMN)
        # Compute subset membership and tree ids after the shuffle, so they don't add to the shuffle size.
        assigned_df = replace(data, rows=shuffled_df).for_tasks(
            subsets, ROW_HASH, _TASK_COLUMN, tree_ids_col
        )
        gains_df = assigned_df.groupBy(_TASK_COLUMN).applyInArrow(
            fit_partition, "cell bigint, gain double"
        )
        with releasing_shuffles(data.rows.sparkSession):
            for flat_index, gain in gains_df.groupBy("cell").agg(total_gain).collect():
                result.flat[flat_index] += gain
    return dict(zip(leaf_sizes, result.astype(float), strict=True))


def compute_tree_gains(
    inputs: np.ndarray, target: np.ndarray, min_leaf_rows: int, rng: np.random.Generator
) -> np.ndarray:
    """Grow one tree on a matrix with one row per feature, and return the total split gain of each feature.

    Each node samples one random threshold per feature and picks the best. Splitting is vectorized across a
    level: records stay grouped by node, and `node_sizes` holds the record count of each node.
    """
    gains = np.zeros(len(inputs))
    node_sizes = np.array(
        [len(target)] if len(target) >= 2 * min_leaf_rows else [], dtype=int
    )
    while len(node_sizes):
        thresholds = _sample_split_thresholds(inputs, node_sizes, rng)
        threshold_gains = _compute_threshold_gains(
            inputs, target, node_sizes, thresholds, min_leaf_rows
        )
        best_feature = threshold_gains.argmax(axis=0)
        best_gain = threshold_gains.max(axis=0)
        np.add.at(gains, best_feature, best_gain)

        # Regroup the records by child node, dropping those that have reached a leaf.
        node_ids = np.repeat(np.arange(len(node_sizes)), node_sizes)
        split_features = best_feature[node_ids]
        child_ids = 2 * node_ids + (
            inputs[split_features, np.arange(len(node_ids))]
            > thresholds[split_features, node_ids]
        )
        node_sizes = np.bincount(child_ids, minlength=2 * len(node_sizes))
        is_splittable = (node_sizes >= 2 * min_leaf_rows) & np.repeat(best_gain > 0, 2)
        order = np.argsort(child_ids, kind="stable")[
            np.repeat(is_splittable, node_sizes)
        ]
        inputs = inputs.take(order, axis=1)
        target = target[order]
        node_sizes = node_sizes[is_splittable]
    return gains


def _reduce_per_node(
    ufunc: np.ufunc, values: np.ndarray, node_sizes: np.ndarray
) -> np.ndarray:
    return ufunc.reduceat(values, np.cumsum(node_sizes) - node_sizes, axis=-1)


def _sample_split_thresholds(
    inputs: np.ndarray, node_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a threshold per feature and node, uniformly between the minimum and maximum value."""
    low = _reduce_per_node(np.minimum, inputs, node_sizes)
    high = _reduce_per_node(np.maximum, inputs, node_sizes)
    return low + rng.random(low.shape, dtype=np.float32) * (high - low)


def _compute_threshold_gains(
    inputs: np.ndarray,
    target: np.ndarray,
    node_sizes: np.ndarray,
    thresholds: np.ndarray,
    min_leaf_rows: int,
) -> np.ndarray:
    """Compute the squared error reduction per feature and node, or 0 if either child would be too small."""
    residuals = target - np.repeat(
        _reduce_per_node(np.add, target, node_sizes) / node_sizes, node_sizes
    )
    # Reuse one buffer for each record's threshold, then the right-child mask, then the masked residuals.
    buffer = np.repeat(thresholds, node_sizes, axis=1)
    np.greater(inputs, buffer, out=buffer)
    n_right = _reduce_per_node(np.add, buffer, node_sizes)
    buffer *= residuals.astype(np.float32)
    n_left = node_sizes - n_right
    gains = (
        _reduce_per_node(np.add, buffer, node_sizes) ** 2
        * node_sizes
        / np.maximum(n_left * n_right, 1)
    )
    return np.where(np.minimum(n_left, n_right) >= min_leaf_rows, gains, 0)
