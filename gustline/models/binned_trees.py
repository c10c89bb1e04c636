"""Regression trees on binned features, trained in two stages (PLANET; Panda, Herbach, Basu and Bayardo, 2009).

Nodes too large for one task are split using histograms, computed in one pass per level across all trees.
Smaller nodes have their rows shuffled to a task that grows the whole subtree locally, avoiding further passes.
Sums are exact and feature sampling is seeded by node path, so the trees don't depend on partitioning or stage.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gustline.models.settings import ForestSettings
from gustline.names import POWER
from gustline.operators.batches import Batch, group_row_indices
from gustline.operators.skew import get_max_group_rows
from gustline.sources.scratch import releasing_shuffles

# Binary column with one byte per feature, holding the bin index of the feature's value.
BINS_COLUMN = "_bins"
N_BINS = 32

# A row is routed to `left`, or to `left + 1` if its bin is greater than `cut`. A leaf points to itself.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "u1"),
        ("left", "i4"),
        ("size", "f8"),
        ("total", "f8"),
        ("depth", "u1"),
        ("key", "u8"),
    ]
)

# Limits the copies of the binned rows on disk at once. Exceeded only when needed to keep all cores busy.
_TREES_PER_SHUFFLE = 4


def encode_bins(bins: np.ndarray) -> pa.Array:
    """Encode a matrix of bin indices as a binary Arrow column."""
    buffer = pa.py_buffer(bins.tobytes())
    return pa.Array.from_buffers(
        pa.binary(bins.shape[1]), len(bins), [None, buffer]
    ).cast(pa.binary())


def decode_bins(batch: Batch) -> np.ndarray:
    """Decode the bins of a non-empty batch into a matrix with one row per record."""
    return _concat_binary_column(batch[BINS_COLUMN], np.uint8).reshape(len(batch), -1)


def find_leaves(
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    root: int,
    bins: np.ndarray,
) -> np.ndarray:
    """Traverse the tree from `root` and return the leaf id for each row."""
    row_offsets = np.arange(len(bins)) * bins.shape[1]
    node_ids = np.full(len(bins), root)
    while True:
        child_ids = left.take(node_ids) + (
            bins.take(row_offsets + feature.take(node_ids)) > threshold.take(node_ids)
        )
        if np.array_equal(child_ids, node_ids):
            return node_ids
        node_ids = child_ids.astype(np.intp)


def get_traversal_arrays(nodes: np.ndarray) -> list[np.ndarray]:
    """Return copies of the `feature`, `cut` and `left` arrays used for tree traversal."""
    return [nodes[name].copy() for name in ("feature", "cut", "left")]


def grow_trees(
    df: DataFrame, n_rows: int, target_sum: float, width: int, settings: ForestSettings
) -> np.ndarray:
    """Return the nodes of all trees, roots first. `df` must be materialized, with `width` bins and exactly summable power."""
    spark = df.sparkSession
    max_group_rows = get_max_group_rows(df.sparkSession)
    keys = np.random.default_rng(settings.seed % 2**63).integers(
        2**63, size=settings.trees, dtype=np.uint64
    )
    nodes = _make_leaves(0, n_rows, target_sum, 0, keys)
    frontier = _find_splittable_nodes(nodes, 0, settings)
    local_node_ids = []
    while len(frontier):
        fits_in_task = nodes["size"][frontier] <= max_group_rows
        local_node_ids += frontier[fits_in_task].tolist()
        if fits_in_task.all():
            break
        splits = _find_splits_distributed(
            df, nodes, frontier[~fits_in_task], width, settings
        )
        first_child = len(nodes)
        nodes = _apply_splits(nodes, frontier[~fits_in_task], splits)
        frontier = _find_splittable_nodes(nodes, first_child, settings)

    node_arrays = [nodes]
    n_nodes = len(nodes)
    top_nodes = nodes.copy()
    trees_per_shuffle = max(
        _TREES_PER_SHUFFLE,
        4 * spark.sparkContext.defaultParallelism * max_group_rows // n_rows,
    )
    for roots in batched(
        range(settings.trees if local_node_ids else 0), trees_per_shuffle
    ):
        for node_id, subtree in _grow_local_subtrees(
            df, top_nodes, roots, local_node_ids, width, settings
        ):
            if len(subtree) > 1:
                subtree["left"] += n_nodes - 1
                nodes[node_id], n_nodes = subtree[0], n_nodes + len(subtree) - 1
                node_arrays.append(subtree[1:])
    return np.concatenate(node_arrays)


def _find_splits_distributed(
    df: DataFrame,
    nodes: np.ndarray,
    frontier: np.ndarray,
    width: int,
    settings: ForestSettings,
) -> np.ndarray:
    """Find the best split for each frontier node in a single pass that shuffles only histograms."""
    sampled_features = _sample_features(nodes["key"][frontier], width)
    traversal_arrays = get_traversal_arrays(nodes)
    position_by_node = np.full(len(nodes), -1)
    position_by_node[frontier] = np.arange(len(frontier))

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((len(frontier), sampled_features.shape[1], 2, N_BINS))
        for batch in filter(len, batches):
            bins = decode_bins(batch)
            power = batch[POWER].to_numpy()
            for root in range(settings.trees):
                positions = position_by_node[find_leaves(*traversal_arrays, root, bins)]
                row_indices = np.flatnonzero(positions >= 0)
                has_rows = (
                    np.bincount(positions[row_indices], minlength=len(frontier)) > 0
                )
                dense_positions = (np.cumsum(has_rows) - 1)[positions[row_indices]]
                histograms[has_rows] += _build_histograms(
                    bins,
                    power,
                    row_indices,
                    dense_positions,
                    sampled_features[has_rows],
                )
        yield pa.record_batch(
            {
                "node": np.arange(len(frontier), dtype=np.int32),
                "data": [hist.tobytes() for hist in histograms],
            }
        )

    def select_split(position: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        partial_sums = (
            _concat_binary_column(batch["data"], float)
            .reshape(len(batch), -1, 2, N_BINS)
            .sum(axis=0)
            for batch in batches
        )
        return _find_best_splits(
            sum(partial_sums)[None],
            sampled_features[[position]],
            settings.min_leaf_rows,
        )

    return np.stack(
        [
            split
            for _, split in _aggregate_by_node(
                df, build_partial_histograms, select_split, float, len(frontier) // 64
            )
        ]
    )


def _grow_local_subtrees(
    df: DataFrame,
    nodes: np.ndarray,
    roots: Sequence[int],
    local_node_ids: Sequence[int],
    width: int,
    settings: ForestSettings,
) -> list[tuple[int, np.ndarray]]:
    """Grow a subtree, within a single task, for each of `local_node_ids` under the given roots."""
    local_id_set = set(local_node_ids)
    traversal_arrays = get_traversal_arrays(nodes)

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bins = decode_bins(batch)
            records = np.hstack([bins, batch[POWER].to_numpy()[:, None].view(np.uint8)])
            for root in roots:
                groups = group_row_indices(
                    pa.array(find_leaves(*traversal_arrays, root, bins))
                )
                data = {
                    node_id: records[row_indices].tobytes()
                    for node_id, row_indices in groups
                    if node_id in local_id_set
                }
                if data:
                    yield pa.record_batch(
                        {
                            "node": pa.array(list(data), pa.int32()),
                            "data": list(data.values()),
                        }
                    )

    def grow_from_batches(
        node_id: int, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        records = np.concatenate(
            [_concat_binary_column(batch["data"], np.uint8) for batch in batches]
        ).reshape(-1, width + 8)
        bins = records[:, :width].copy()
        power = records[:, width:].copy().view(float).ravel()
        return _grow_subtree(nodes[[node_id]], bins, power, settings)

    return _aggregate_by_node(
        df,
        route_rows,
        grow_from_batches,
        NODE_DTYPE,
        len(local_node_ids) * len(roots) // settings.trees,
    )


def _aggregate_by_node(
    df: DataFrame,
    map_func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    reduce_func: Callable[[int, Iterator[pa.RecordBatch]], np.ndarray],
    dtype: np.dtype | type,
    n_partitions: int,
) -> list[tuple[int, np.ndarray]]:
    """Shuffle the `data` from `map_func` by `node`, reduce each group to an array, and collect in node order."""
    spark = df.sparkSession
    schema = "node int, data binary"

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        node = key[0].as_py()
        yield pa.record_batch(
            {
                "node": pa.array([node], pa.int32()),
                "data": [reduce_func(node, batches).tobytes()],
            }
        )

    with releasing_shuffles(spark):
        shuffled_df = df.mapInArrow(map_func, schema).repartitionById(
            max(n_partitions, spark.sparkContext.defaultParallelism), "node"
        )
        results = (
            shuffled_df.groupBy("node").applyInArrow(reduce_group, schema).collect()
        )
    return [(node, np.frombuffer(data, dtype).copy()) for node, data in sorted(results)]


def _grow_subtree(
    nodes: np.ndarray, bins: np.ndarray, power: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Expand a single leaf into a subtree, level by level. `bins` and `power` must hold all of the leaf's rows."""
    nodes["left"] = 0
    frontier, row_indices, positions = (
        np.array([0]),
        np.arange(len(bins)),
        np.zeros(len(bins), int),
    )
    while len(frontier):
        sampled_features = _sample_features(nodes["key"][frontier], bins.shape[1])
        first_child = len(nodes)
        splits = _find_best_splits(
            _build_histograms(bins, power, row_indices, positions, sampled_features),
            sampled_features,
            settings.min_leaf_rows,
        )
        nodes = _apply_splits(nodes, frontier, splits)
        feature, threshold, left = (
            column.take(positions) for column in get_traversal_arrays(nodes[frontier])
        )
        frontier, position_by_node = _find_splittable_nodes(
            nodes, first_child, settings
        ), np.full(len(nodes), -1)
        position_by_node[frontier] = np.arange(len(frontier))
        positions = position_by_node.take(
            left + (bins.take(row_indices * bins.shape[1] + feature) > threshold)
        )
        row_indices, positions = row_indices[positions >= 0], positions[positions >= 0]
    return nodes


def _build_histograms(
    bins: np.ndarray,
    power: np.ndarray,
    row_indices: np.ndarray,
    positions: np.ndarray,
    sampled_features: np.ndarray,
) -> np.ndarray:
    """Compute the row count and power sum per node, sampled feature and bin. `positions` maps selected rows to nodes."""
    histograms = np.empty((*sampled_features.shape, 2, N_BINS))
    row_offsets = row_indices * bins.shape[1]
    node_offsets = positions * N_BINS
    weights = (None, power[row_indices])
    for slot, features in enumerate(sampled_features.T):
        flat_indices = node_offsets + bins.take(row_offsets + features.take(positions))
        for stat_index, weight in enumerate(weights):
            histograms[:, slot, stat_index] = np.bincount(
                flat_indices, weight, len(sampled_features) * N_BINS
            ).reshape(-1, N_BINS)
    return histograms


def _find_best_splits(
    histograms: np.ndarray, sampled_features: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return each node's best split as (squared error reduction, feature, threshold, left count, left sum)."""
    best_splits = np.zeros((len(sampled_features), 5))
    node_indices = np.arange(len(sampled_features))
    for slot, features in enumerate(sampled_features.T):
        n_left, left_sum = histograms[:, slot].cumsum(axis=-1).swapaxes(0, 1)
        n_right = n_left[:, -1:] - n_left
        right_sum = left_sum[:, -1:] - left_sum
        mean_diff = left_sum / np.maximum(n_left, 1) - right_sum / np.maximum(
            n_right, 1
        )
        gains = (
            mean_diff
            * mean_diff
            * (n_left * n_right)
            * (np.minimum(n_left, n_right) >= min_leaf_rows)
        )
        best_index = node_indices, gains.argmax(axis=1)
        candidates = np.column_stack(
            [
                gains[best_index] / n_left[:, -1],
                features,
                best_index[1],
                n_left[best_index],
                left_sum[best_index],
            ]
        )
        best_splits = np.where(
            candidates[:, :1] > best_splits[:, :1], candidates, best_splits
        )
    return best_splits


def _apply_splits(
    nodes: np.ndarray, frontier: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return the nodes with two child leaves appended for each split with positive gain."""
    has_gain = splits[:, 0] > 0
    frontier, (_, feature, threshold, n_left, left_sum) = (
        frontier[has_gain],
        splits[has_gain].T,
    )
    parents = nodes[frontier]
    sizes = np.column_stack([n_left, parents["size"] - n_left]).ravel()
    totals = np.column_stack([left_sum, parents["total"] - left_sum]).ravel()
    children = _make_leaves(
        len(nodes),
        sizes,
        totals,
        parents["depth"].repeat(2) + 1,
        _draw_random_numbers(parents["key"], 2).ravel(),
    )
    all_nodes = np.concatenate([nodes, children])
    (
        all_nodes["feature"][frontier],
        all_nodes["cut"][frontier],
        all_nodes["left"][frontier],
    ) = (feature, threshold, children["left"][::2])
    return all_nodes


def _make_leaves(
    start_id: int,
    sizes: np.ndarray | int,
    totals: np.ndarray | float,
    depths: np.ndarray | int,
    keys: np.ndarray,
) -> np.ndarray:
    leaves = np.zeros(len(keys), NODE_DTYPE)
    leaves["cut"], leaves["left"] = N_BINS, start_id + np.arange(len(keys))
    leaves["size"], leaves["total"], leaves["depth"], leaves["key"] = (
        sizes,
        totals,
        depths,
        keys,
    )
    return leaves


def _find_splittable_nodes(
    nodes: np.ndarray, start_id: int, settings: ForestSettings
) -> np.ndarray:
    new_nodes = nodes[start_id:]
    return start_id + np.flatnonzero(
        (new_nodes["size"] >= 2 * settings.min_leaf_rows)
        & (new_nodes["depth"] < settings.max_depth)
    )


def _sample_features(keys: np.ndarray, width: int) -> np.ndarray:
    """Sample a random third of the features for each node."""
    return np.argsort(_draw_random_numbers(~keys, width), axis=1)[
        :, : math.ceil(width / 3)
    ]


def _draw_random_numbers(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate a row of `count` pseudorandom numbers per key using SplitMix64."""
    state = (
        keys[:, None] + np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return state ^ state >> 31


def _concat_binary_column(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
