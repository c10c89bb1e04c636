"""Test suffix arrays against naive sorting and repeat detection against brute-force window counts."""

import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gustline.llm import queries
from gustline.llm.substring_dedup import find_repeats, remove_repeats
from gustline.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_fixture_rows,
    in_order,
    generate_text,
)
from tests.support import get_fixture_folder


def reference_repeats(texts, min_length):
    """Yield each text's maximal spans covered by repeated windows, and the bytes outside those spans."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    for data in encoded:
        is_repeated = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if window_counts[data[start : start + min_length]] > 1:
                is_repeated[start : start + min_length] = True
        spans = [match.span() for match in re.finditer(b"\x01+", is_repeated.tobytes())]
        yield spans, np.frombuffer(data, np.uint8)[~is_repeated].tobytes()


def assert_matches_reference(spark, rows, min_length, **options):
    results = find_repeats(
        documents(spark, rows).withColumnRenamed("lang", "repeats"),
        min_length,
        **options,
    ).collect()
    assert len(results) == len(rows)
    assert [(row.repeats, row.kept_bytes) for row in results] == list(
        reference_repeats([row.text for row in results], min_length)
    )


@given(
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 5),
    st.lists(st.integers(0, 300), max_size=20),
)
@settings(max_examples=300, deadline=None, database=None)
def test_suffix_array_and_lcp_match_brute_force(pattern, repetitions, tail):
    text = pattern * repetitions + tail
    symbols = np.array(text, np.uint16)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    predecessors, permuted_lcp = compute_permuted_lcp(symbols, suffix_array)
    assert predecessors[suffix_array[1:]].tolist() == suffix_array[:-1].tolist()
    assert permuted_lcp.tolist() == [
        len(commonprefix([text[start:], text[predecessor:]]))
        for start, predecessor in enumerate(predecessors)
    ]


def test_suffix_array_is_sorted_across_multiple_blocks_and_levels():
    data = (generate_text(0, 9000, "bb") + generate_text(1, 500) * 20).encode()
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    ranks = np.append(np.argsort(suffix_array), -1)
    keys = list(
        zip(
            np.frombuffer(data, np.uint8)[suffix_array],
            ranks[suffix_array + 1],
            strict=True,
        )
    )
    assert keys == sorted(set(keys)) and len(keys) == len(data)


def test_find_repeats_handles_boundary_cases(spark, either_plan):
    passage = generate_text(1, 40)[:60]
    long_text = generate_text(2, 12_000, "cc")
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{delimiter}{passage}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{generate_text(3, 40)[:59]}{delimiter}" for delimiter in "34"),
        *("y" * 60, "z" * 61, "uv" * 3000),
        f"{generate_text(4, 30)}5{generate_text(4, 30)}",
        *(
            generate_text(5, 40)[:70],
            generate_text(5, 40)[:35],
            generate_text(5, 40)[35:70],
        ),
        *(long_text, f"6{long_text[16_300:16_500]}7{long_text[-40:]}"),
    ]
    assert_matches_reference(
        spark,
        [
            *enumerate(texts),
            (None, passage),
            (9, generate_text(6, 30)),
            (9, generate_text(6, 30)),
        ],
        60,
    )


def test_find_repeats_handles_passage_too_frequent_for_one_shard(spark):
    passage = generate_text(0, 25)
    line = generate_text(1, 20)[:45]
    texts = [
        f"{generate_text(n, 12, 'bb')} {passage if n % 2 else line} {generate_text(-n // 3, 12, 'cc')}"
        for n in range(2, 300)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 60, shard_bytes=4000)


@pytest.mark.parametrize("length", [1, 12])
def test_find_repeats_handles_short_windows(spark, length):
    assert_matches_reference(
        spark,
        [(seed, generate_text(seed, 200) + chr(0x4E00 + seed)) for seed in range(20)],
        length,
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = generate_text(1, 30)
    # The repeat begins in the last byte of é and ũ, and ends in the first byte of ö and ü.
    rows = [
        (1, f"one é{passage}ö two"),
        (2, f"three ũ{passage}ü four"),
        (3, f" {passage}\n"),
        (4, None),
        (5, " "),
        (6, "é"),
    ]
    expected_df = documents(spark, [(1, "one  two"), (2, "three  four"), *rows[3:]])
    assert in_order(remove_repeats(documents(spark, rows), 60).collect()) == in_order(
        expected_df.collect()
    )
    assert remove_repeats(documents(spark, [])).collect() == []


def test_substring_dedup_query_matches_reference(spark):
    docs = load_fixture_rows("documents")
    expected = [
        (
            doc["doc_id"],
            n_bytes := len(doc["text"].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, reference_repeats([doc["text"] for doc in docs], 400), strict=True
        )
    ]
    assert in_order(
        queries.substring_dedup(spark, get_fixture_folder("sf0.001")).collect()
    ) == in_order(expected)
