"""Test MaxScore top-k search against brute-force scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from gustline.errors import DataError
from gustline.llm import queries, queries_sql
from gustline.llm.arrays import lengths_to_offsets
from gustline.llm.maxscore import ShardIndex, quantize_embeddings, top_k
from tests.llm.support import load_fixture_rows, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, get_fixture_folder

EMBEDDINGS_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
)


def build_shard_index(matrix):
    rows, terms = matrix.nonzero()
    return ShardIndex(
        lengths_to_offsets(np.count_nonzero(matrix, axis=1)), terms, matrix[rows, terms]
    )


def make_embedding_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row, strict=True)) for row in rows],
        EMBEDDINGS_SCHEMA,
    )


def run_top_k_search(spark, rows, **options):
    vectors = quantize_embeddings(
        with_conflicting_columns(spark.createDataFrame(make_embedding_table(rows))),
        "vec_id",
        "embedding",
    )
    return top_k(
        vectors.filter("id % 50 = 0"), vectors, 5, skip_own=True, **options
    ).withColumnRenamed("id", "vec_id")


@pytest.mark.parametrize(
    ("least", "most", "density"),
    [(-100, 100, 1), (-1, 1, 0.5), (0, 9, 0.1), (-9, -1, 1), (0, 0, 1)],
)
def test_shard_search_matches_brute_force(least, most, density):
    rng = np.random.default_rng(0)
    matrix = rng.integers(least, most + 1, (400, 24)) * (
        rng.random((400, 24)) < density
    )
    index = build_shard_index(matrix)
    for excluded_row, query in enumerate(
        [*matrix[:40], *rng.integers(-5, 6, (20, 24))]
    ):
        scores = matrix @ query
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable") if row != excluded_row
        ][:5]
        actual_rows, actual_scores = index.search(
            np.arange(24), query, 5, np.array([excluded_row])
        )
        assert (
            actual_rows.tolist() == expected_rows
            and actual_scores.tolist() == scores[expected_rows].tolist()
        )


def test_skips_most_postings_of_frequent_low_weight_terms():
    rng = np.random.default_rng(0)
    rarity = np.arange(1, 13)
    matrix = (
        (rng.random((5000, 12)) < 0.9 / rarity)
        * rng.integers(1, 10, (5000, 12))
        * rarity
    )
    index = build_shard_index(matrix)
    rows, _ = index.search(np.arange(12), rarity, 5, np.array([], int))
    assert rows.tolist() == np.argsort(-matrix @ rarity, kind="stable")[:5].tolist()
    assert index.postings_read < np.count_nonzero(matrix) / 2


def test_score_overflow_raises_data_error():
    with pytest.raises(DataError, match="too large"):
        build_shard_index(np.array([[2**40]])).search(
            np.array([0]), np.array([2**40]), 1, np.array([], int)
        )


def test_top_k_is_exact_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(0, 0.2, (600, 8)).tolist()))
    vectors |= dict.fromkeys(range(0, 600, 3), vectors[0])
    vectors |= {
        50: None,
        100: [0.0] * 8,
        200: [],
        250: [0.1, None],
        1: [math.nan],
        2: [-math.inf],
        4: [9.0],
        350: [-1.0] * 11,
    }
    rows = list(vectors.items())
    actual_df = run_top_k_search(
        spark, [*rows, *rows[:10], (None, [5.0] * 8)], shard_rows=150, block_rows=4
    )
    assert_same_rows(
        actual_df,
        run_sql(queries_sql.TOP_K_SEARCH_SQL, embeddings=make_embedding_table(rows)),
    )


def test_top_k_handles_fewer_than_k_vectors(spark):
    assert [
        tuple(hit)
        for hit in run_top_k_search(spark, [(0, [0.5]), (1, [-0.001])]).collect()
    ] == [(0, 1, 1, -128)]
    assert (
        run_top_k_search(spark, [(0, [0.5])]).collect()
        == run_top_k_search(spark, []).collect()
        == []
    )


def test_top_k_search_query_matches_reference(spark):
    expected = run_sql(
        queries_sql.TOP_K_SEARCH_SQL,
        embeddings=pa.Table.from_pylist(
            load_fixture_rows("embeddings"), EMBEDDINGS_SCHEMA
        ),
    )
    assert_same_rows(
        queries.top_k_search(spark, get_fixture_folder("sf0.001")), expected
    )
