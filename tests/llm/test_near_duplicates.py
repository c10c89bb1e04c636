"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm import minhash, queries, queries_sql
from gustline.llm.components import connected_components
from gustline.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_table,
    documents,
    load_fixture_rows,
    in_order,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows, get_fixture_folder


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def assert_matches_brute_force(spark, texts, **options):
    rows = list(
        zip(random.Random(0).sample(range(10_000), len(texts)), texts, strict=True)
    )
    actual = group_near_duplicates(
        documents(spark, rows), NearDuplicateSettings(shingle_words=2, **options)
    )
    assert_same_rows(
        actual,
        run_sql(queries_sql.NEAR_DUPLICATES_SQL, documents=make_document_table(rows)),
    )


def test_minhash_estimates_jaccard_similarity():
    texts = [
        numbered_words(1000 * pair + shift, 1000 * pair + shift + 91)
        for pair in range(400)
        for shift in (0, 10)
    ]
    signatures = np.array(
        minhash.compute_sketches(pa.array(texts), 2, 128).field("signature").to_pylist()
    )
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(
        128 * 0.8, abs=1
    ) and matches.std() == pytest.approx(4.5, abs=0.6)
    assert matches.min() >= NearDuplicateSettings().min_matches == 82


def test_handles_threshold_pairs_transitive_matches_and_edge_cases(spark):
    at_threshold = [
        numbered_words(0, 41),
        numbered_words(0, 51),
        numbered_words(100, 140),
        numbered_words(100, 151),
    ]
    chain = [numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(25)]
    long_text = generate_text(1, 30_000)
    short_texts = ["One", "one\n", "ONE two", "one  TWO", "É", "é"]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS * 2,
            *at_threshold,
            *chain,
            *short_texts,
            long_text,
            apply_random_edits(long_text, 1, 300),
        ],
    )


def test_large_clusters_with_similarities_above_and_below_threshold(spark, spread_out):
    base = generate_text(0, 100)
    texts = [
        apply_random_edits(centre, seed, 1 + seed % 9)
        for centre in (base, apply_random_edits(base, -1, 9))
        for seed in range(90)
    ]
    texts += [apply_random_edits(text, seed, 2) for seed, text in enumerate(texts[::3])]
    assert_matches_brute_force(spark, texts + texts[:1] * 100, block_size=16)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (1, text),
        (5, other_text),
        (5, generate_text(3, 50)),
        (7, None),
        (8, None),
        (None, generate_text(4, 50)),
        (9, "a b"),
    ]
    duplicates = [
        (2, apply_random_edits(text, 1, 2)),
        (3, text.upper()),
        (None, text),
        (5, other_text),
        (10, "A  b"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, expected + duplicates))
    assert in_order(deduplicated.collect()) == in_order(
        documents(spark, expected).collect()
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(-10, 10), 20)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(-9, 10), -10) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_near_duplicates_query_matches_reference_sql(spark):
    expected = run_sql(
        queries_sql.NEAR_DUPLICATES_SQL,
        documents=pa.Table.from_pylist(load_fixture_rows("documents", "sf0.01")),
    )
    assert_same_rows(
        queries.near_duplicates(spark, get_fixture_folder("sf0.01")), expected
    )
