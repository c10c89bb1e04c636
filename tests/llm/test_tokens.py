"""Test BPE tokenization and sequence packing against the `tokenizers` library."""

import hashlib
import json
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gustline.errors import ConfigurationError
from gustline.llm import queries
from gustline.llm.arrays import split_words
from gustline.llm.bpe import PrefixEncoder, Vocabulary, decode_ids, encode_texts
from gustline.llm.packing import pack_documents
from gustline.llm.plain_words import PlainWordEncoder
from gustline.llm.tokenization import (
    TextEncoder,
    CachedWordEncoder,
    to_token_id_array,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_fixture_rows,
    in_order,
    generate_text,
)
from tests.support import get_fixture_folder

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2009\u205f\u3000'sdle10.éÀ漢😀\u0301Σ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "aaa",
]


def reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def generate_random_texts(count):
    rng = np.random.default_rng(0)
    return ["".join(rng.choice(FRAGMENTS, rng.integers(12))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(BYTE_LEVEL))


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.text("ab", max_size=30),
)
@settings(max_examples=300, deadline=None, database=None)
def test_prefix_encoder_matches_rank_ordered_merging(merge_candidates, text):
    tokens, merges = [b"a", b"b"], []
    for left, right in merge_candidates:
        left, right = left % len(tokens), right % len(tokens)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    ids = ["ab".index(char) for char in text]
    merge_table = {(left, right): merged_id for left, right, merged_id in merges}
    while applicable_merges := [
        (merge_table[pair], pos)
        for pos, pair in enumerate(pairwise(ids))
        if pair in merge_table
    ]:
        merged_id, pos = min(applicable_merges)
        ids[pos : pos + 2] = [merged_id]
    assert PrefixEncoder(Vocabulary(tokens, merges, {})).encode(text) == ids


def test_encoding_matches_reference_and_round_trips(spark, vocabulary):
    code_point_sweep = "".join(f"{chr(code_point)}'s" for code_point in range(0x3000))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(3000),
        "=" * 70_001,
        generate_text(0, 40_000, "cc"),
        code_point_sweep,
    ]
    docs = documents(
        spark, [*enumerate(texts), (None, "twice"), (None, "twice")]
    ).withColumnRenamed("lang", "ids")
    rows = decode_ids(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts) + 2
    assert [row.ids for row in rows] == reference_token_ids(
        BYTE_LEVEL, [row.text for row in rows]
    )
    assert all(row.decoded == (row.text or "") for row in rows)
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_single_word_tokenization_matches_reference(vocabulary):
    words = [
        f"{prefix}a{chr(code_point)}{suffix}"
        for code_point in range(0x260)
        for prefix in ("", " ", "  ", "\n", "\t ", "\r\n")
        for suffix in ("", "s", "?!")
    ]
    assert [*map(PrefixEncoder(vocabulary).encode, words)] == reference_token_ids(
        BYTE_LEVEL, words
    )


def test_decoding_handles_invalid_ids(spark, vocabulary):
    partial_char_ids = reference_token_ids(BYTE_LEVEL, ["😀"])[0][:1]
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -5, 99_999, 65],), (partial_char_ids,)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, vocabulary).collect()] == [
        "",
        "ab",
        "\ufffd",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ConfigurationError, match="not a plain byte-level"):
        Vocabulary.load(resolve_tokenizer_path(WORD_LEVEL))


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_per_word_encoding_matches_reference(name):
    texts = [*EDGE_CASE_TEXTS[1:], *generate_random_texts(2000)]
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        name, texts
    )


def test_plain_word_batch_encoding_matches_reference():
    tokenizer_json = Path(resolve_tokenizer_path(WORD_LEVEL)).read_text(
        encoding="utf-8"
    )
    encoder = PlainWordEncoder(
        Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)["model"]
    )
    rng = np.random.default_rng(0)
    words = [
        "".join(
            [
                *rng.choice([*letters], rng.integers(1, 20)),
                *rng.choice([*".,!?"], rng.integers(5)),
            ]
        )
        for letters in ("a", "ha", "etaoinshrTHE", "aéÉüßñçe", "ΟΔΣςσο", "данЯЁё")
        for _ in range(1000)
    ]
    assert encoder.accepts(pa.array(words)).all()
    assert encoder.encode(pa.array(words)).to_pylist() == reference_token_ids(
        WORD_LEVEL, words
    )
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []
    assert not encoder.accepts(
        pa.array(["it's", "a1", "a.b", ".", "e\u0301", "İ", "漢", "a" * 65, "a\n"])
    ).any()


@pytest.mark.parametrize(
    "cut",
    [{"type": "WhitespaceSplit"}, {"type": "BertPreTokenizer"}],
    ids=["never at marks", "at every mark"],
)
def test_text_encoder_respects_configured_pre_tokenizer(cut):
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(WORD_LEVEL)).read_text(encoding="utf-8")
    ) | {"pre_tokenizer": cut}
    text = "Wait... what?! Nothing, really."
    expected = (
        Tokenizer.from_str(json.dumps(tokenizer_config))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert TextEncoder(json.dumps(tokenizer_config)).encode(
        pa.array([text])
    ).to_pylist() == [expected]


def test_word_cache_resets_when_full():
    encoder = CachedWordEncoder(
        lambda words: to_token_id_array(
            [list(word.encode()) for word in words.to_pylist()]
        ),
        capacity=2000,
    )
    for seed in range(6):
        text = generate_text(seed, 40)
        assert encoder.encode(*split_words(pa.array([text]))).to_pylist() == [
            list("".join(text.split()).encode())
        ]


def test_packing_uses_power_of_two_chunks_and_preserves_all_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(1, 20_000),
        *(generate_text(seed, seed) for seed in range(60)),
    ]

    def run_packing(rows, num_partitions):
        docs = documents(spark, rows, num_partitions)
        return pack_documents(
            docs,
            resolve_tokenizer_path(WORD_LEVEL),
            end_id=7,
            max_length=64,
            batch_tokens=128,
        ).collect()

    rows = [*enumerate(texts), (None, "a b c"), (None, "a b c")]
    chunks = run_packing(rows, 3)
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        chunks_by_doc[chunk.doc_id].append(chunk)
    assert [chunk.length for chunk in chunks_by_doc[None]] == [4, 4]
    for doc_id, ids in enumerate(reference_token_ids(WORD_LEVEL, texts)):
        doc_chunks, n_tokens = chunks_by_doc[doc_id], len(ids) + 1
        lengths = [64] * (n_tokens // 64) + [
            1 << bit for bit in range(5, -1, -1) if n_tokens >> bit & 1
        ]
        assert [(c.start, c.length, c.doc_tokens) for c in doc_chunks] == [
            (sum(lengths[:i]), length, n_tokens) for i, length in enumerate(lengths)
        ]
        assert np.frombuffer(
            b"".join(chunk.ids for chunk in doc_chunks), "<u4"
        ).tolist() == [*ids, 7]

    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))
    assert all(
        chunk.offset == 0 and chunk.length == 1 << chunk.bucket for chunk in chunks
    )
    batch_sizes = Counter((chunk.bucket, chunk.batch) for chunk in chunks)
    assert all(
        size << bucket == 128
        for (bucket, batch), size in batch_sizes.items()
        if (bucket, batch + 1) in batch_sizes
    )
    assert in_order(run_packing(rows[::-1], 1)) == in_order(chunks)
    assert run_packing([], 1) == []


def test_bpe_and_packing_queries_report_correct_checksums(spark):
    docs = load_fixture_rows("documents")
    texts = [doc["text"] for doc in docs]

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert in_order(
        queries.bpe_round_trip(spark, get_fixture_folder("sf0.001")).collect()
    ) == in_order(
        (
            doc["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc, ids in zip(docs, reference_token_ids(BYTE_LEVEL, texts), strict=True)
    )
    ids = {
        doc["doc_id"]: np.array([*token_ids, 1], "<u4")
        for doc, token_ids in zip(
            docs, reference_token_ids(WORD_LEVEL, texts), strict=True
        )
    }
    chunks = queries.power_of_two_packing(
        spark, get_fixture_folder("sf0.001")
    ).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert all(
        c.ids_crc32 == zlib.crc32(ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )
