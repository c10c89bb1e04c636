"""Tests for the random forest and permutation feature importance."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, hour, lit, sin, sqrt

from gustline.errors import DataError
from gustline.models.forest import fit_holdout_forest
from gustline.models.permutation import (
    compute_prediction_deltas,
    permutation_importance,
)
from gustline.models.sampling import ROW_HASH
from gustline.models.settings import ForestSettings
from gustline.operators.selection import Selection
from gustline.operators.skew import GROUP_ROWS_SETTING
from gustline.queries import models
from tests.brute_force import (
    FARM_HOUR,
    assert_close,
    in_order,
    median_baseline_error,
    subset,
)
from tests.support import (
    assert_same_rows,
    make_hourly_series,
    override_spark_conf,
    get_shuffle_write_bytes,
)


@pytest.fixture(scope="module")
def complete(odd_folder):
    train_pdf = subset(odd_folder, "train").dropna()
    return in_order(train_pdf[train_pdf.windfarm.str.fullmatch("wp[0-9]+")])


@pytest.fixture(scope="module")
def small_forest(spark):
    speeds_df = make_hourly_series(
        spark, wp1=np.random.default_rng(2).uniform(0, 12, 800)
    )
    train_df = speeds_df.withColumns(
        {"hour": hour("valid_at"), "stuck": lit(1.0)}
    ).withColumn("wp", col("ws") / 15 + col("hour") / 100)
    with fit_holdout_forest(
        train_df, settings=ForestSettings(trees=6, max_depth=6)
    ) as holdout:
        yield holdout


def test_permutation_importance_matches_brute_force_without_saving_model(
    small_forest, monkeypatch
):
    forest = small_forest.forest
    feature_names = list(small_forest.features)
    monkeypatch.setattr(
        type(forest),
        "write",
        lambda _: pytest.fail("the saved layout is private to Spark"),
    )
    test_df = (
        small_forest.rows.filter("is_test")
        .orderBy(ROW_HASH)
        .select("wp", *small_forest.features.values())
    )
    test_data = np.array(test_df.collect(), float)
    labels, inputs = test_data[:, 0], test_data[:, 1:]

    def compute_errors(matrix):
        return np.array([forest.predict(Vectors.dense(row)) for row in matrix]) - labels

    importances = {
        row.feature: row for row in permutation_importance(small_forest, 2).collect()
    }
    baseline_errors = compute_errors(inputs)
    for repeat, feature_idx in np.ndindex(2, len(feature_names)):
        permuted = inputs.copy()
        permuted[:, feature_idx] = np.random.default_rng([42, repeat]).permuted(
            inputs, axis=0
        )[:, feature_idx]
        r2_drop = (
            np.mean(compute_errors(permuted) ** 2 - baseline_errors**2) / labels.var()
        )
        assert importances[feature_names[feature_idx]].drops[repeat] == pytest.approx(
            r2_drop
        )
    assert importances["ws"].test_mae == pytest.approx(np.abs(baseline_errors).mean())


def test_incremental_prediction_deltas_match_full_rescoring(small_forest):
    forest = small_forest.forest
    bins, replacement_bins = np.random.default_rng(3).integers(
        0, 32, (2, 300, 4), np.uint8
    )
    deltas = compute_prediction_deltas(forest, bins, replacement_bins)
    for feature_idx in range(4):
        modified_bins = np.where(np.arange(4) == feature_idx, replacement_bins, bins)
        assert_close(
            deltas[:, feature_idx],
            forest.estimates(modified_bins) - forest.estimates(bins),
        )
    assert deltas[:, :2].any(axis=0).all()


def test_constant_feature_has_zero_importance(small_forest):
    importances = in_order(
        permutation_importance(small_forest, repeats=4), "importance_rank"
    )
    assert list(importances.feature) == ["ws", "hour", "stuck", "windfarm"]
    assert len(set(importances.drops[0])) == 4 and not importances.drops[2].any()


@pytest.mark.parametrize(("max_depth", "counts"), [(1, [2, 2]), (5, [4, 0])])
def test_leaf_counts_reports_depth_limited_leaves(spark, max_depth, counts):
    train_df = make_hourly_series(spark, wp1=np.arange(200.0) % 4).withColumn(
        "wp", col("ws") / 4
    )
    with fit_holdout_forest(
        train_df,
        Selection(include=("ws",)),
        ForestSettings(trees=1, max_depth=max_depth),
    ) as holdout:
        assert list(holdout.leaf_counts().values()) == counts


def test_deep_trees_have_bounded_shuffle_size_and_are_independent_of_partitioning(
    spark,
):
    train_df = make_hourly_series(
        spark, wp1=np.random.default_rng(4).uniform(0, 12, 4000)
    )
    noise_features = {f"wave_{i}": sin(col("ws") * 100 * i) for i in range(1, 9)}
    train_df = train_df.withColumns({**noise_features, "wp": sqrt("ws") / 4})
    settings = ForestSettings(trees=5)
    initial_bytes = get_shuffle_write_bytes(spark)
    with fit_holdout_forest(train_df, settings=settings) as baseline:
        assert (
            get_shuffle_write_bytes(spark) - initial_bytes < 4000 * 30 * settings.trees
        )
        assert baseline.leaf_counts()["n_leaves"] > 200 * settings.trees
        expected = baseline.predictions().toArrow()
    with override_spark_conf(spark, {GROUP_ROWS_SETTING: 1200}), fit_holdout_forest(
        train_df, settings=settings
    ) as distributed:
        assert_same_rows(distributed.predictions(), expected, tolerance=0)


def test_saved_leaves_meet_min_size_and_store_mean_training_label(
    spark, small_forest, tmp_path
):
    small_forest.forest.write(spark, str(tmp_path / "nodes"))
    nodes = spark.read.parquet(str(tmp_path / "nodes")).orderBy("node").collect()
    labels_by_leaf = {node: [] for node in nodes if node.threshold is None}
    train_df = small_forest.rows.filter("NOT is_test").select(
        "wp", *small_forest.features.values()
    )
    for label, *inputs in train_df.collect():
        for node in nodes[:6]:
            while node.threshold is not None:
                node = nodes[node.left + (inputs[node.feature] > node.threshold)]
            labels_by_leaf[node].append(label)
    assert all(
        len(labels) >= 10 and leaf.value == pytest.approx(np.mean(labels))
        for leaf, labels in labels_by_leaf.items()
    )


def test_fit_rejects_single_row_input(spark):
    with pytest.raises(DataError, match="too few"), fit_holdout_forest(
        make_hourly_series(spark, "wp", wp1=[0.5])
    ):
        pass


def test_forest_outperforms_median_baseline_on_holdout_set(spark, odd_folder, complete):
    predictions = in_order(models.forest_holdout_predictions(spark, odd_folder))
    assert predictions[[*FARM_HOUR, "wp"]].equals(complete[[*FARM_HOUR, "wp"]])
    test_pdf = predictions[predictions.is_test]
    train_pdf = predictions[~predictions.is_test]
    assert len(test_pdf) == math.ceil(len(predictions) / 4)
    assert predictions.prediction.between(train_pdf.wp.min(), train_pdf.wp.max()).all()
    assert (test_pdf.prediction - test_pdf.wp).abs().mean() < 0.5 * (
        train_pdf.wp.median() - test_pdf.wp
    ).abs().mean()


def test_importance_report_ranks_wind_speed_first(spark, odd_folder, complete):
    report = in_order(
        models.feature_importance_report(spark, odd_folder), "importance_rank"
    )
    assert (
        list(report.importance_rank) == list(range(1, 46))
        and report.mean_drop.is_monotonic_decreasing
    )
    assert report.feature[0] in ("ws", "ws_log", "ws_frac", "ws_exp")
    assert set(report.n_test) == {
        math.ceil(len(complete) / 4)
    } and report.test_mae.max() < median_baseline_error(complete.wp)
    r2_drops = np.stack(report.drops)
    assert r2_drops.shape == (45, 10)
    assert_close(
        report[["q1", "median", "q3"]].T,
        np.quantile(r2_drops, [0.25, 0.5, 0.75], axis=1),
    )
    assert report.whisker_low.between(r2_drops.min(axis=1), report.q1).all()
    assert report.whisker_high.between(report.q3, r2_drops.max(axis=1)).all()
