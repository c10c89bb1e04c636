"""Test vectorised word hashing and lookup against Python's built-in split and dict."""

import numpy as np
import pyarrow as pa
import pytest

from gustline.llm.hashed_keys import NOT_FOUND, HashIndex, hash_words
from gustline.llm.ngram_counts import NgramSettings, count_ngrams
from tests.llm.support import documents, generate_text


def test_hashes_match_if_and_only_if_words_match():
    # Synthetic words that differ by a single byte or in length, plus whitespace edge cases.
    words = [
        "a" * i + char + "a" * j
        for i in range(20)
        for j in range(20)
        for char in ("a", "b", "\0", "é")
    ]
    texts = [
        "",
        " ".join(words),
        " \t\r\n",
        "\x0b\x0c".join(words * 12),
        "a\x08\x0e\x1f\xa0b",
        "a",
    ]
    hashes, offsets = hash_words(pa.array(["left out", *texts])[1:])
    expected_tokens = [text.encode().split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected_tokens))
    pairs = set(zip(sum(expected_tokens, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_hash_index_finds_only_indexed_keys(count):
    dense_keys = np.arange(40, dtype=np.uint64)
    probes = np.concatenate(
        [
            ~dense_keys,
            dense_keys,
            np.random.default_rng(1).integers(2**64, size=9000, dtype=np.uint64),
        ]
    )
    keys = np.tile(probes[1::2][:count], 2)
    index = HashIndex(keys)
    assert np.array_equal(keys[index.standing_for], keys) and len(
        set(index.standing_for)
    ) == len(set(keys))
    positions = dict(zip(keys.tolist(), index.standing_for.tolist(), strict=True))
    assert index.find(probes).tolist() == [
        positions.get(key, NOT_FOUND) for key in probes.tolist()
    ]


def test_counts_all_words_and_splits_shards_evenly_across_passes(spark):
    texts = [generate_text(seed, 100) for seed in range(20)]
    words = " ".join(texts).split()
    settings = NgramSettings(word_bits=4, shard_ngrams=len(words) // 7)
    model = count_ngrams(documents(spark, list(enumerate(texts))), settings)
    assert (model.n_words, model.n_types, model.coder.n_shards) == (
        len(words),
        len(set(words)),
        2 * settings.passes,
    )
