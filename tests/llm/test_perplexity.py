"""Test the sharded n-gram model against a recursive reference implementation of Kneser-Ney smoothing."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gustline.llm import queries
from gustline.llm.ngram_counts import FALLBACK_DISCOUNTS, NgramSettings, count_ngrams
from gustline.llm.perplexity import filter_by_perplexity, compute_perplexities
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_fixture_rows,
    generate_text,
)
from tests.support import get_fixture_folder


class ReferenceKneserNey:
    """Dictionary-based implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.known = {word for text in texts for word in (text or "").encode().split()}
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            lower_order_counts, count_freq = Counter(), Counter(counts.values())
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == ("begin",) else 1
                )
            self.discounts[length], counts = FALLBACK_DISCOUNTS, lower_order_counts
            if all(count_freq[count] for count in (1, 2, 3, 4)):
                estimated = [
                    k
                    - (k + 1)
                    * count_freq[1]
                    / (count_freq[1] + 2 * count_freq[2])
                    * count_freq[k + 1]
                    / count_freq[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    estimated if min(estimated) > 0 else FALLBACK_DISCOUNTS
                )

    def ngrams(self, text):
        words = [
            word if word in self.known else "unknown"
            for word in (text or "").encode().split()
        ]
        padded = ["begin"] * (self.order - 1) + words + ["end"]
        return (
            [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]
            if words
            else []
        )

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 2)
        )
        if not (next_word_counts := self.followers.get(context)):
            return lower_order_prob
        discounts = [0, *self.discounts[len(context) + 1]]
        count = next_word_counts.get(word, 0)
        backoff_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text):
        ngram_counts = Counter(self.ngrams(text))
        log_probs = [
            math.log(self.probability(ngram[:-1], ngram[-1])) for ngram in ngram_counts
        ]
        return math.exp(-np.average(log_probs, weights=list(ngram_counts.values())))


@pytest.mark.parametrize(("order", "word_bits"), [(2, 4), (3, 8), (5, 7)])
def test_perplexities_match_reference(spark, order, word_bits):
    corpus = [*EDGE_CASE_TEXTS, *(generate_text(seed % 70, 60) for seed in range(80))]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 1 + seed % 40) for seed in range(50, 300)),
        generate_text(1, 50, "cc"),
        "ka lo " * 20_000,
    ]
    model = count_ngrams(
        documents(spark, list(enumerate(corpus))),
        NgramSettings(order, word_bits, shard_ngrams=1000),
    )
    reference = ReferenceKneserNey(corpus, order)
    assert sum(
        reference.probability(("begin",), word)
        for word in [*reference.known, "unknown", "end"]
    ) == pytest.approx(1)
    assert model.coder.n_shards > 3
    assert all(
        model.discounts[n] == pytest.approx(reference.discounts[n])
        for n in reference.discounts
    )

    actual = {
        row.doc_id: row.perplexity
        for row in compute_perplexities(
            documents(spark, list(enumerate(texts))), model
        ).collect()
    }
    assert actual == pytest.approx(
        {
            doc_id: reference.perplexity(text)
            for doc_id, text in enumerate(texts)
            if reference.ngrams(text)
        },
        rel=1e-5,
    )


def test_large_vocabulary_is_not_truncated(spark):
    corpus = [
        " ".join(f"w{number:05}" for number in range(start, start + 100))
        for start in range(0, 40_000, 100)
    ]
    texts = [
        corpus[-1],
        " ".join(reversed(corpus[-1].split())),
        corpus[-1].replace("w", "x"),
    ]
    model = count_ngrams(documents(spark, list(enumerate(corpus))))
    reference = ReferenceKneserNey(corpus, 3)
    scored = (
        compute_perplexities(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    seen, reordered, unseen = actual = [row.perplexity for row in scored]
    assert 10 * seen < min(reordered, unseen)
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-5
    )


def test_perplexities_match_reference_with_skewed_bigram(spark):
    corpus = [generate_text(0, 900)]
    texts = [f"{generate_text(seed, 3)} {'ka ' * 60}" for seed in range(400)]
    model = count_ngrams(
        documents(spark, list(enumerate(corpus))), NgramSettings(3, 6, shard_ngrams=500)
    )
    actual = {
        row.doc_id: row.perplexity
        for row in compute_perplexities(
            documents(spark, list(enumerate(texts))), model
        ).collect()
    }
    reference = ReferenceKneserNey(corpus, 3)
    assert actual == pytest.approx(
        dict(enumerate(map(reference.perplexity, texts))), rel=1e-5
    )


def test_threshold_is_computed_per_language(spark):
    model = count_ngrams(
        documents(
            spark, [(seed, generate_text(seed, 200)) for seed in range(1000, 1020)]
        )
    )
    rows = [
        (seed, generate_text(seed, 40, language or "bb"), language)
        for seed, language in enumerate(["aa", None] * 10)
    ]
    rows += [
        *((seed, "tied text", "cc") for seed in range(30, 35)),
        (30, "tied text", "dd"),
        (40, None, "aa"),
        (None, "ka", "aa"),
    ]
    scored = filter_by_perplexity(
        documents(spark, rows), model, keep_share=0.7
    ).collect()
    assert (
        Counter(row.lang for row in scored if row.kept) == {"aa": 7, "und": 7, "cc": 5}
        and len(scored) == 26
    )
    assert all(
        row.kept == (row.perplexity is not None and row.perplexity <= row.threshold)
        for row in scored
    )
    assert {
        row.doc_id: row.n_tokens for row in scored if row.doc_id in (30, 31, 40)
    } == {30: 6, 31: 3, 40: 0}


def test_handles_empty_input(spark):
    untrained = count_ngrams(documents(spark, []))
    assert filter_by_perplexity(documents(spark, []), untrained).collect() == []
    scored = filter_by_perplexity(
        documents(spark, [(seed, generate_text(seed, seed)) for seed in range(1, 30)]),
        untrained,
    )
    assert all(row.kept for row in scored.collect())


def test_perplexity_filter_query_rejects_low_quality_documents(spark):
    quality = {
        row["doc_id"]: row["quality"] for row in load_fixture_rows("labels", "sf0.01")
    }
    scored = queries.perplexity_filter(spark, get_fixture_folder("sf0.01")).collect()
    keep_rate = {
        label: np.mean([row.kept for row in scored if quality.get(row.doc_id) == label])
        for label in (0, 1, None)
    }
    assert keep_rate[0] < 0.5 and keep_rate[1] > 0.98 and keep_rate[None] > 0.85
