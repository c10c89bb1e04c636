"""Exact top-k inner product search, with MaxScore pruning (Turtle and Flood, 1995) in every shard.

A vector is a row with a bigint `id` and two arrays of equal length: distinct bigint `terms` and their signed
integer `weights`. The corpus is partitioned into shards and the queries into blocks. Each task indexes one
shard and runs one block of queries against it, and the per-shard results are then merged for each query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from gustline.errors import DataError, require
from gustline.llm import arrays
from gustline.llm.frames import compute_shard_count, hash_shard_id

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)

# Scores stay below this, leaving int64 headroom to add an upper bound and to mask a query's own row with a sentinel.
_SCORE_LIMIT = 1 << 61

# After a third of the query's terms, this many top rows per requested hit are fully scored to seed the threshold.
_SEEDS_PER_HIT = 8


def quantize_embeddings(
    embeddings: DataFrame, id_column: str, vector_column: str, scale: int = 256
) -> DataFrame:
    """Convert dense vectors to terms 0, 1, ... with weights floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped. Vector lengths may differ.
    """
    vector = col(vector_column).cast("array<double>")
    finite_embeddings = embeddings.filter(forall(vector, lambda x: F.abs(x) < math.inf))
    return finite_embeddings.select(
        col(id_column).cast("bigint").alias("id"),
        transform(vector, lambda _, i: i.cast("bigint")).alias("terms"),
        transform(vector, lambda x: floor(x * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_own: bool = False,
    shard_rows: int = 1 << 15,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `id` and `score` for each query's top k vectors, or all if there are fewer.

    Ties go to the smaller id. Vectors that share no term with the query score 0 and are still ranked. With
    `skip_own`, the vector with the query's own id is excluded. Rows with a null in id, terms or weights are
    dropped, and rows that share an id are deduplicated deterministically by content hash. Scores that could
    reach 2 ** 61 raise an error. Other columns are ignored.
    """
    require(k > 0, "k must be positive")
    queries = _usable(queries)
    corpus = _usable(corpus)
    n_shards = compute_shard_count(corpus.sparkSession, corpus.count(), shard_rows)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))

    blocks = queries.withColumn("shard", explode_range(n_shards)).withColumn(
        "block", hash_shard_id(n_blocks, "id")
    )
    shards = corpus.withColumn("shard", hash_shard_id(n_shards, "id")).withColumn(
        "block", explode_range(n_blocks)
    )
    hits = (
        blocks.groupBy("shard", "block")
        .cogroup(shards.groupBy("shard", "block"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, skip_own),
            "query_id bigint, id bigint, score bigint",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


class ShardIndex:
    """An inverted index over one shard's vectors, with rows numbered in id order."""

    def __init__(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> None:
        self._size = len(offsets) - 1
        self._offsets = offsets
        self._own_weights = weights
        self._terms, self._own_lists, lengths = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        term_order = np.argsort(self._own_lists, kind="stable")
        list_offsets = arrays.lengths_to_offsets(lengths)
        self._rows = np.split(
            arrays.spread(np.diff(offsets))[0][term_order], list_offsets[1:-1]
        )
        self._weights = np.split(weights[term_order], list_offsets[1:-1])
        self._least, self._most = (
            ufunc.reduceat(weights[term_order], list_offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        self.postings_read = 0

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the top k rows and their scores, ignoring `excluded_rows`."""
        is_indexed, list_ids = arrays.lookup_sorted(self._terms, terms)
        weights = weights[is_indexed]
        min_weights = self._least[list_ids]
        max_weights = self._most[list_ids]
        if (
            np.abs(weights.astype(float))
            @ np.maximum(np.abs(min_weights.astype(float)), max_weights)
            >= _SCORE_LIMIT
        ):
            raise DataError("the weights are too large for exact 64-bit scores")
        upper_bounds = np.maximum(
            0, np.maximum(weights * min_weights, weights * max_weights)
        )
        bound_order = np.argsort(-upper_bounds, kind="stable")
        list_ids = list_ids[bound_order].tolist()
        weights = weights[bound_order].tolist()
        remaining_bounds = (
            upper_bounds.sum() - arrays.lengths_to_offsets(upper_bounds[bound_order])
        ).tolist()

        # Terms are essential while the remaining upper bound still lets an unseen row reach the threshold.
        scores = np.zeros(self._size, np.int64)
        threshold = -_SCORE_LIMIT
        n_traversed = 0
        scores[excluded_rows] = -3 * _SCORE_LIMIT
        while (
            n_traversed < len(list_ids) and remaining_bounds[n_traversed] >= threshold
        ):
            self._traverse(list_ids[n_traversed], weights[n_traversed], scores)
            if (
                n_traversed == len(list_ids) // 3
                and self._size - len(excluded_rows) > _SEEDS_PER_HIT * k
            ):
                seed_rows = np.argpartition(scores, -_SEEDS_PER_HIT * k)[
                    -_SEEDS_PER_HIT * k :
                ]
                threshold = np.sort(self._whole_scores(seed_rows, list_ids, weights))[
                    -k
                ]
            n_traversed += 1

        rows = np.flatnonzero(scores >= threshold - remaining_bounds[n_traversed])
        rows = rows[~np.isin(rows, excluded_rows)] if len(excluded_rows) else rows
        scores = scores[rows]
        for i in range(n_traversed, len(list_ids)):
            scores += weights[i] * self._probe(list_ids[i], rows)
            candidates = (scores >= threshold - remaining_bounds[i + 1]).nonzero()[0]
            rows = rows.take(candidates)
            scores = scores.take(candidates)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return rows[top_indices], scores[top_indices]

    def _traverse(self, list_id: int, weight: int, scores: np.ndarray) -> None:
        rows = self._rows[list_id]
        self.postings_read += len(rows)
        scores[slice(None) if len(rows) == self._size else rows] += (
            weight * self._weights[list_id]
        )

    def _probe(self, list_id: int, rows: np.ndarray) -> np.ndarray:
        self.postings_read += len(rows)
        if len(self._rows[list_id]) == self._size:
            return self._weights[list_id].take(rows)
        has_posting, positions = arrays.lookup_sorted(self._rows[list_id], rows)
        row_weights = np.zeros(len(rows), np.int64)
        row_weights[has_posting] = self._weights[list_id][positions]
        return row_weights

    def _whole_scores(
        self, rows: np.ndarray, list_ids: list[int], weights: list[int]
    ) -> np.ndarray:
        lengths = self._offsets[rows + 1] - self._offsets[rows]
        list_order = np.argsort(list_ids)
        row_indices, positions = arrays.spread(lengths)
        entries = self._offsets[rows][row_indices] + positions
        in_query, term_indices = arrays.lookup_sorted(
            np.array(list_ids)[list_order], self._own_lists[entries]
        )
        scores = np.zeros(len(rows), np.int64)
        np.add.at(
            scores,
            row_indices[in_query],
            self._own_weights[entries[in_query]]
            * np.array(weights)[list_order][term_indices],
        )
        return scores


def _usable(vectors: DataFrame) -> DataFrame:
    terms, weights = (
        col(name).cast("array<bigint>").alias(name) for name in ("terms", "weights")
    )
    has_no_nulls = forall(concat("terms", "weights"), lambda value: value.isNotNull())
    typed_vectors = vectors.select(col("id").cast("bigint").alias("id"), terms, weights)
    valid_vectors = typed_vectors.filter(
        col("id").isNotNull() & has_no_nulls & (size("terms") == size("weights"))
    )
    return valid_vectors.withColumn("content", xxhash64("terms", "weights"))


def _group_vectors_by_id(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    """Deduplicate vectors by id and return the sorted ids with their offsets, terms and weights."""
    vectors = vectors.sort_by([("id", "ascending"), ("content", "ascending")])
    vectors = vectors.take(arrays.find_run_boundaries(vectors["id"].to_numpy())[:-1])
    terms, weights = (
        vectors[name].combine_chunks().flatten().to_numpy()
        for name in ("terms", "weights")
    )
    return (
        vectors["id"].to_numpy(),
        arrays.lengths_to_offsets(arrays.value_lengths(vectors["terms"])),
        terms,
        weights,
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    if not len(block) or not len(shard):
        return _HITS_SCHEMA.empty_table()
    (ids, *vectors), (query_ids, offsets, terms, weights) = _group_vectors_by_id(
        shard
    ), _group_vectors_by_id(block)
    index, hits = ShardIndex(*vectors), []
    for i, query_id in enumerate(query_ids):
        query_slice = slice(offsets[i], offsets[i + 1])
        excluded_rows = arrays.lookup_sorted(ids, query_ids[i : i + skip_own])[1]
        rows, scores = index.search(
            terms[query_slice], weights[query_slice], k, excluded_rows
        )
        hits.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*hits, strict=True)],
        schema=_HITS_SCHEMA,
    )
