"""Test text statistics against a pure Python reference and the MCD estimator against a NumPy reference."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from gustline.llm import queries
from gustline.llm.frames import stored
from gustline.llm.mcd import McdSettings, chi_square_quantile, chi_square_cdf, fit_mcd
from gustline.llm.quality_rules import evaluate_quality
from gustline.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    load_fixture_rows,
    generate_text,
)
from tests.support import get_fixture_folder


def reference_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def reference_mcd(points, support_fraction):
    """Estimate the MCD center and covariance using C-steps from random starts, then reweight once."""
    n_features = points.shape[1]
    rng = np.random.default_rng(0)

    def fit_subset(subset, fraction):
        consistency_factor = fraction / chi_square_cdf(
            chi_square_quantile(fraction, n_features), n_features + 2
        )
        return subset.mean(axis=0), consistency_factor * np.cov(subset.T, bias=True)

    def squared_mahalanobis(center, covariance):
        return np.einsum(
            "ij,jk,ik->i", points - center, np.linalg.inv(covariance), points - center
        )

    fits = [
        fit_subset(rng.choice(points, 2 * n_features, replace=False), support_fraction)
        for _ in range(20)
    ]
    for _ in range(20):
        fits = [
            fit_subset(
                points[
                    np.argsort(squared_mahalanobis(*fit))[
                        : int(support_fraction * len(points))
                    ]
                ],
                support_fraction,
            )
            for fit in fits
        ]
    best_fit = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    return fit_subset(
        points[
            squared_mahalanobis(*best_fit) <= chi_square_quantile(0.975, n_features)
        ],
        0.975,
    )


def test_text_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c A b c",
        "a b c x a b c d",
        "x\r\nx\n \n \nx\r\n#<é>|",
        generate_text(0, 40_000),
    ]
    docs = documents(spark, list(enumerate(texts)))
    rows = docs.select("text", text_statistics(col("text")).alias("counts")).collect()
    assert all(
        reference_statistics(row.text).items() <= row.counts.asDict().items()
        for row in rows
    )


def test_chi_square_quantiles_match_published_tables():
    quantiles = [
        chi_square_quantile(*args)
        for args in ((0.95, 1), (0.975, 5), (0.5, 2), (0.999, 10))
    ]
    assert quantiles == pytest.approx([3.841, 12.833, 1.386, 29.588], abs=1e-3)


def test_mcd_is_robust_to_one_third_contamination(spark):
    rng = np.random.default_rng(1)
    correlated_points = rng.normal(size=(1000, 3)) @ np.array(
        [[3, 2, 0], [0, 1, 1], [0, 0, 1]]
    )
    groups = {
        "clean": correlated_points + 50,
        "spoilt": np.vstack([correlated_points, rng.normal((9, -9, 9), 2, (500, 3))]),
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    rows += [("tied", [1.0, 2.0, 3.0])] * 9
    points = stored(spark.createDataFrame(rows, "group string, point array<double>"))
    fits = {
        fit.group: fit for fit in fit_mcd(points, 3, McdSettings(ridge=1e-4)).collect()
    }
    for name, group_points in groups.items():
        center, covariance = reference_mcd(group_points, 0.6)
        np.testing.assert_allclose(fits[name].center, center, atol=0.05)
        np.testing.assert_allclose(
            np.reshape(fits[name].precision, (3, 3)) @ covariance, np.eye(3), atol=0.12
        )
        assert fits[name].log_det == pytest.approx(
            np.linalg.slogdet(covariance)[1], abs=0.05
        )
    assert fits["tied"].center == [1, 2, 3]


def test_quality_is_evaluated_per_group(spark, spread_out):
    def generate_table_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    inliers = [
        (seed, generate_text(seed, 60 + seed), "aa", "blog") for seed in range(150)
    ]
    inliers += [
        (seed, generate_table_text(seed), "aa", None) for seed in range(200, 260)
    ]
    inliers += [
        (None, generate_text(300, 80), "aa", "rare"),
        (303, generate_text(303, 80), None, "rare"),
        inliers[0],
        (302, generate_text(302, 50), "aa", "blog"),
    ]
    outliers = [
        *((seed, generate_table_text(400), "aa", "blog") for seed in range(400, 600)),
        (600, generate_text(600, 90).upper(), "aa", "rare"),
        (301, generate_table_text(301), None, "rare"),
    ]
    base_failures = [
        (700, generate_text(700, 49), "aa", "blog"),
        (701, f"{generate_text(701, 40)} " * 2, "aa", "blog"),
        (702, None, None, None),
    ]
    results = evaluate_quality(
        documents(spark, inliers + outliers + base_failures)
    ).collect()
    assert Counter(
        (row.doc_id, row.base_failed, row.kept) for row in results
    ) == Counter(
        (row[0], rows is base_failures, rows is inliers)
        for rows in (inliers, outliers, base_failures)
        for row in rows
    )
    assert all(row.distance is not None for row in results)


def test_detects_outliers_in_corpus_below_min_group_size(spark):
    rows = [(seed, generate_text(seed, 100), "aa", "blog") for seed in range(20)]
    rows.append((20, generate_text(20, 100).replace(" ", " #$% "), "bb", "blog"))
    results = evaluate_quality(documents(spark, rows)).collect()
    assert [(row.doc_id, row.base_failed) for row in results if not row.kept] == [
        (20, False)
    ]


def test_evaluate_quality_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_outliers_query_agrees_with_labels(spark):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_outliers(
            spark, get_fixture_folder("sf0.01")
        ).collect()
    }
    for doc in load_fixture_rows("documents", "sf0.01"):
        assert (
            reference_statistics(doc["text"]).items()
            <= results_by_id[doc["doc_id"]].asDict().items()
        )
    labeled_results = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in load_fixture_rows("labels", "sf0.01")
    ]
    retention_rates = {
        value: np.mean(
            [
                row.kept
                for quality, row in labeled_results
                if quality == value and not row.base_failed
            ]
        )
        for value in (0, 1)
    }
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.1
