"""Test the CRF against brute-force path enumeration, and language identification on held-out data."""

import zlib
from itertools import product

import numpy as np
import pytest

from gustline.errors import DataError
from gustline.llm import queries
from gustline.llm.crf import LinearChainCrf, SparseFeatures, LabelledSequences
from gustline.llm.language_id import (
    LanguageSettings,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    load_fixture_rows,
    in_order,
    generate_text,
)
from tests.support import get_fixture_folder

LENGTHS = np.array([3, 0, 1, 4])
LABELLED_DOCUMENTS = [
    (doc_id, generate_text(doc_id, 120, language), language)
    for doc_id, language in enumerate([*SYLLABLES] * 12)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (100, generate_text(100, 50), None),
        (101, None, "dd"),
        (None, "1 2 3", "ee"),
    ]
    return train_language_model(documents(spark, LABELLED_DOCUMENTS + invalid_rows))


def make_random_crf():
    rng = np.random.default_rng(1)
    features = SparseFeatures(8, np.repeat(np.arange(8), 2), rng.integers(0, 5, 16))
    return LinearChainCrf(rng.normal(size=(3, 5)), rng.normal(size=(3, 3))), features


def path_probabilities(crf, features):
    """Yield the item indices, all label paths and their probabilities for each non-empty sequence."""
    scores = crf.weights[:, features.numbers].reshape(3, 8, 2).sum(axis=2)
    for indices in filter(len, np.split(np.arange(8), np.cumsum(LENGTHS)[:-1])):
        paths = np.array(list(product(range(3), repeat=len(indices))))
        weights = np.exp(
            scores[paths, indices].sum(axis=1)
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        yield indices, paths, weights / weights.sum()


def test_marginals_match_brute_force():
    crf, features = make_random_crf()
    expected = [
        np.bincount(labels, probs)
        for _, paths, probs in path_probabilities(crf, features)
        for labels in paths.T
    ]
    np.testing.assert_allclose(
        crf.marginals(crf.potentials(features), LENGTHS), expected, atol=1e-5
    )


def test_gradients_match_finite_differences():
    (crf, features), labels = make_random_crf(), np.array([0, 2, 2, 1, 0, 0, 1, 2])

    def compute_log_likelihood():
        chains = path_probabilities(crf, features)
        return sum(
            np.log(probs[(paths == labels[indices]).all(axis=1)]).item()
            for indices, paths, probs in chains
        )

    gradients = crf.gradients(LabelledSequences(features, labels, LENGTHS))
    baseline = compute_log_likelihood()
    for matrix, gradient in zip((crf.weights, crf.transitions), gradients, strict=True):
        for index in np.ndindex(matrix.shape):
            matrix[index] += 1e-6
            assert (compute_log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            matrix[index] -= 1e-6


def test_detects_language_switches_at_correct_word_offsets(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    assert (model.field.transitions.argmax(axis=1) == np.arange(3)).all()
    mixed_text = " ".join(
        [
            generate_text(201, 40, "bb"),
            generate_text(202, 10, "cc"),
            "4711",
            generate_text(203, 20, "aa"),
        ]
    )
    (row,) = identify_languages(
        documents(spark, [(1, mixed_text, "cc")]), model
    ).collect()
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.75
    assert [tuple(segment) for segment in row.segments] == [
        ("bb", 0, 40),
        ("cc", 40, 10),
        ("aa", 51, 20),
    ]


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = f"{generate_text(1, 20_000)} {generate_text(2, 30_000, 'cc')}"
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, long_mixed_text),
            (50, "да" * 50_000),
            (51, "ka"),
            (51, "ka"),
        ],
    )
    predictions = identify_languages(
        docs.withColumnRenamed("source", "score"), model
    ).collect()
    assert len(predictions) == docs.count() and {row.row for row in predictions} == {
        "extra"
    }
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (row.score > 0) == bool(
            row.segments
        ) and row.score <= 1
    assert [row.lang_pred for row in predictions if row.doc_id in (None, 50)] == [
        "cc",
        "cc",
    ]


def test_filter_keeps_documents_with_dominant_language(spark, model):
    trilingual_text = " ".join(generate_text(5, 30, language) for language in SYLLABLES)
    docs = documents(
        spark, [(1, generate_text(300, 8)), (2, trilingual_text), (3, "1 2"), (4, None)]
    )
    assert in_order(filter_by_language_score(docs, model).collect()) == in_order(
        docs.filter("doc_id = 1").collect()
    )


def test_training_ignores_row_order_partitioning_and_invalid_rows(spark, model):
    retrained = train_language_model(
        documents(spark, LABELLED_DOCUMENTS[::-1], partitions=1)
    )
    np.testing.assert_array_equal(retrained.field.weights, model.field.weights)


def test_untrained_model_does_not_filter_by_language(spark):
    empty_docs = documents(spark, [])
    untrained = train_language_model(empty_docs)
    assert identify_languages(empty_docs, untrained).isEmpty()
    assert [
        row.doc_id
        for row in filter_by_language_score(
            documents(spark, [(1, "ka"), (2, "2")]), untrained
        ).collect()
    ] == [1]


def test_training_raises_on_too_many_languages(spark):
    with pytest.raises(DataError, match="more than 2"):
        train_language_model(
            documents(spark, LABELLED_DOCUMENTS), LanguageSettings(max_languages=2)
        )


def test_held_out_accuracy(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in load_fixture_rows("documents", "sf0.01")
    }
    rows = queries.language_id(spark, get_fixture_folder("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(b"%d" % key) % 4 == 2 for key in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
