"""Test that each pipeline stage handles its injected cases and leaves other documents unchanged."""

from string import ascii_letters

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from gustline.llm.frames import stored
from gustline.llm.tokenization import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_document_table,
    documents,
    in_order,
    generate_text,
)


def test_each_stage_applies_expected_changes(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 6)
    ]
    passage = generate_text(99, 60)
    injected_texts = {
        30: None,
        31: "1 2 3",
        32: " ".join(generate_text(32, 40, language) for language in SYLLABLES),
        40: clean_rows[0][1],
        41: f"{clean_rows[3][1]} kalo",
        50: f"{generate_text(50, 80)}({passage})",
        51: f"{generate_text(51, 80)}[{passage}]",
        # This password is fake test data.
        60: f"{generate_text(60, 80)} password=made-up-for-the-test",
    }
    docs = documents(spark, [*clean_rows, clean_rows[1], *injected_texts.items()])
    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows} | injected_texts
    stage_changes = [
        dict.fromkeys([30, 31, 32]),
        dict.fromkeys([40, 41]),
        {50: f"{generate_text(50, 80)}()", 51: f"{generate_text(51, 80)}[]"},
        {60: f"{generate_text(60, 80)} password=[SECRET]"},
    ]
    for (_, stage), changes in zip(
        corpus_pipeline.STAGES[:-1], stage_changes, strict=True
    ):
        docs, input_dtypes = stored(stage(spark, docs, "")), docs.dtypes
        expected_texts = {
            doc_id: text for doc_id, text in (expected_texts | changes).items() if text
        }
        assert docs.dtypes == input_dtypes
        assert {(row.doc_id, row.text, row.n_chars) for row in docs.collect()} == {
            (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
        }

    chunks = (
        corpus_pipeline.STAGES[-1][1](spark, docs, "")
        .orderBy("doc_id", "start")
        .collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected_ids = [
        token
        for text in expected_texts.values()
        for token in [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    ]
    assert (
        np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
        == expected_ids
    )


def test_removes_repeated_passages_over_fifty_short_words(spark):
    shortest = " ".join(ascii_letters[:51])
    fifty_words = " ".join(f"é{number}" for number in range(50))
    longest = "\n".join(f"w{number:03}" for number in range(51))[2:-3]
    assert (len(shortest), len(longest)) == (101, 249)
    rows, expected = [], []
    for passage, remainder in (
        (shortest, ""),
        (longest, ""),
        (fifty_words, fifty_words),
        (generate_text(99, 30), generate_text(99, 30)),
    ):
        for opening, closing in ("()", "[]"):
            prefix = generate_text(len(rows), 80) + opening
            suffix = closing + generate_text(len(rows), 20, "cc")
            expected.append((len(rows), prefix + remainder + suffix))
            rows.append((len(rows), prefix + passage + suffix))
    deduplicated_df = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, rows), ""
    )
    assert in_order(deduplicated_df.select("doc_id", "text").collect()) == expected


def test_pipeline_handles_empty_table(spark, tmp_path):
    pq.write_table(make_document_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_handles_unlabeled_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 60_000)),
    ]
    pq.write_table(make_document_table(rows), tmp_path / "documents.parquet")
    packed_doc_ids = (
        corpus_pipeline.run(spark, str(tmp_path))
        .filter("start = 0")
        .select("doc_id")
        .collect()
    )
    assert in_order(packed_doc_ids) == [(3,), (5,), (6,), (7,), (None,)]
