"""Tests that compare approximate profiling statistics with exact values."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from gustline.profiling import pairs
from gustline.profiling.distributions import compute_density_curves
from gustline.profiling.predictive_power import predictive_power_matrix
from gustline.queries import cleaning, inputs, inputs_sql, profiling
from tests.brute_force import assert_close, in_order, median_baseline_error, subset
from tests.support import assert_same_rows, make_hourly_series, run_sql


@pytest.fixture(scope="module")
def hours(odd_folder):
    return run_sql(f"WITH {inputs_sql.HOURS} FROM archived", odd_folder).to_pandas()


def assert_near_quantile(estimate, values, probability, rank_error=0.005):
    sorted_values = np.sort(values)
    max_rank = len(values) - 1
    low = math.floor((probability - rank_error) * max_rank)
    high = math.ceil((probability + rank_error) * max_rank)
    assert sorted_values[low] - 1e-9 <= estimate <= sorted_values[high] + 1e-9


def assert_matches_exact_density(curve, values):
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    points = np.linspace(
        values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
    )
    kernels = np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    expected = kernels.mean(axis=1)
    assert_close(curve.x, points)
    assert_close(
        curve[["n_values", "bandwidth"]].drop_duplicates(), [[len(values), bandwidth]]
    )
    assert np.abs(curve.density - expected).max() <= 0.01 * expected.max()


def test_approx_clip_bounds_include_exact_counts(spark, odd_folder, hours):
    actual = in_order(cleaning.approx_clip_bounds(spark, odd_folder), "measure")
    farms = hours.groupby(["site_id", "windfarm"])
    assert len(actual) == 3 * farms.ngroups
    for row in actual.itertuples():
        values = farms.get_group((row.site_id, row.windfarm))[row.measure].dropna()
        assert_near_quantile(row.lower_bound, values, 0.05)
        assert_near_quantile(row.upper_bound, values, 0.95)
        assert row.n_values == len(values)
        assert (row.n_below, row.n_above) == (
            (values < row.lower_bound).sum(),
            (values > row.upper_bound).sum(),
        )


def test_approx_quartiles_include_exact_moments(spark, odd_folder):
    actual = in_order(profiling.approx_feature_quartiles(spark, odd_folder), "feature")
    assert len(actual) == 45
    for row in actual.itertuples():
        values = subset(odd_folder, "train")[row.feature].dropna()
        assert_close(
            row[2:7],
            (len(values), values.min(), values.max(), values.mean(), values.std()),
        )
        for estimate, probability in zip(row[7:], (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, values, probability)


def test_density_curves_per_farm_name(spark, odd_folder, hours):
    curves = in_order(profiling.density_curves(spark, odd_folder), "point_no").groupby(
        ["windfarm", "measure"]
    )
    has_variance = (
        hours.groupby("windfarm")[["u", "v", "ws", "wd", "wp"]].nunique().stack() > 1
    )
    assert set(curves.groups) == set(has_variance.index[has_variance])
    for (name, measure), curve in curves:
        assert_matches_exact_density(
            curve, hours[hours.windfarm == name][measure].dropna().to_numpy()
        )


@pytest.mark.usefixtures("spread_out")
def test_density_handles_extreme_outlier_and_skips_constant_series(spark):
    values = np.append(np.random.default_rng(0).normal(0, 1, 5000), 1e5)
    curves = in_order(
        compute_density_curves(
            make_hourly_series(spark, spiky=values, stuck=[0.1] * 30),
            ["windfarm"],
            ["ws"],
        ),
        "point_no",
    )
    assert_matches_exact_density(curves, values)


def test_pair_moments_from_matrices_equal_those_from_aggregates(spark, odd_folder):
    df = inputs.hours(spark, odd_folder).withColumn("stuck", lit(0.1))
    columns = ["hors", "u", "ws", "wp", "stuck"]
    partials = pairs.compute_partial_pair_moments(
        df.repartition(3), columns, col("windfarm")
    )
    from_matrices = pairs.merge_moments(partials, ["category"]).withColumnRenamed(
        "category", "windfarm"
    )
    from_aggregates = pairs.compute_pair_moments(
        df, ["windfarm"], list(combinations(columns, 2))
    )
    for compute_stats in (pairs.compute_correlations, pairs.compute_regressions):
        assert_same_rows(
            compute_stats(from_matrices, ["windfarm"]),
            compute_stats(from_aggregates, ["windfarm"]),
        )


def test_predictive_power_detects_nonlinear_relationship(spark):
    df = make_hourly_series(
        spark, "u", wp1=np.random.default_rng(4).uniform(-1, 1, 4000)
    )
    df = df.withColumns({"wp": col("u") * col("u"), "stuck": lit(1.0)})
    scores = (
        in_order(predictive_power_matrix(df, {"u": "u", "stuck": "stuck"}), "x", "y")
        .set_index(["x", "y"])
        .score
    )
    assert scores["u", "wp"] > 0.9 and scores["wp", "u"] < 0.05
    assert (
        scores["stuck", "wp"] == scores["wp", "stuck"] == 0
        and scores["stuck", "stuck"] == 1
    )


@pytest.mark.usefixtures("either_plan")
def test_predictive_power_is_deterministic_and_robust_to_outliers(spark):
    # About 5% of power values are outliers. Predicting each bin's mean would far overshoot all other rows and score 0.
    df = make_hourly_series(
        spark, "u", wp1=np.random.default_rng(5).uniform(0, 1, 6000)
    )
    df = df.withColumn(
        "wp", col("u") + when(xxhash64("valid_at") % 20 == 0, 10).otherwise(0)
    )
    first, second = (
        in_order(predictive_power_matrix(df.repartition(n), {"u": "u"}), "x", "y")
        for n in (2, 5)
    )
    assert_close(first.score, second.score, 1e-12)
    assert first.set_index(["x", "y"]).score["u", "wp"] > 0.25


def test_predictive_power_matrix_on_train_table(spark, odd_folder):
    actual = in_order(
        profiling.predictive_power_matrix(spark, odd_folder), "x", "y"
    ).set_index(["x", "y"])
    train = subset(odd_folder, "train").dropna().drop(columns=["site_id", "valid_at"])
    train = train[train.windfarm.str.fullmatch("wp[0-9]+")].assign(
        windfarm=lambda df: df.windfarm.str[2:].astype(int)
    )
    assert len(actual) == 46 * 46
    assert_close(
        actual.baseline_mae["ws"][train.columns], train.apply(median_baseline_error)
    )
    assert (
        actual.score["ws", "ws_log"] > 0.75
        and actual.score["ws", "wp"] > actual.score["hour", "wp"] + 0.5
    )
