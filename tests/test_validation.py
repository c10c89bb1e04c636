"""Tests for random splits, tree-based feature selection, cross-validation, learning curves and tuning."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, hour, lit, when
from gustline.models.extra_trees import (
    assign_rows_to_trees,
    compute_split_gains,
    compute_tree_gains,
)
from gustline.models.fitting import fit_subsets
from gustline.models.sampling import (
    SampleSpec,
    assign_splits,
    build_exact_sample_masks,
    ticket,
    with_row_hash,
)
from gustline.models.settings import ModelSettings, SplitterSettings
from gustline.models.training_set import training_set
from gustline.queries import inputs, models
from gustline.sources.scratch import materialize
from tests.brute_force import (
    FARM_HOUR,
    assert_close,
    in_order,
    median_baseline_error,
    filter_training_rows,
    subset,
)
from tests.support import (
    assert_same_rows,
    get_fixture_folder,
    make_hourly_series,
    get_shuffle_write_bytes,
)

BASELINE_SETTINGS = ModelSettings(select=False)
SPEED_INPUTS = {"num__ws", "num__ws_log", "num__ws_frac", "num__ws_exp"}


@pytest.fixture(scope="module")
def rows(odd_folder):
    return filter_training_rows(subset(odd_folder, "train"))


@pytest.fixture(scope="module")
def given_rows():
    return filter_training_rows(subset(get_fixture_folder("sf0.01"), "train"))


@pytest.fixture(scope="module")
def train(spark, odd_folder):
    return materialize(inputs.train(spark, odd_folder))


@pytest.fixture(scope="module")
def data(train):
    with training_set(train) as dataset:
        yield dataset


@pytest.fixture(scope="module")
def draw(data):
    """Return a function that splits a subset of training rows into a sample (lowest sampling keys) and the rest."""

    def split(population, sample_name, size):
        sampling_keys = in_order(
            data.rows.select(*FARM_HOUR, ticket(42, sample_name).alias("ticket"))
        ).ticket
        sampled_index = sampling_keys[population.index].nsmallest(size).index
        return population.loc[sampled_index], population.drop(sampled_index)

    return split


def holdout_size(rows):
    return math.ceil(len(rows) / 10)


@pytest.mark.parametrize("cells", [4, 1 << 15])
def test_exact_sample_selects_lowest_sampling_keys(spark, cells):
    hashed_df = with_row_hash(make_hourly_series(spark, wp1=np.zeros(500)))
    sizes = (0, 1, 50, 499, 500)
    sampling_key = ticket(1, "draw")
    masks = build_exact_sample_masks(
        hashed_df, [SampleSpec(sampling_key, 500, size) for size in sizes], cells
    )
    sorted_masks = np.array(hashed_df.orderBy(sampling_key).select(*masks).collect())
    assert (sorted_masks == (np.arange(500)[:, None] < sizes)).all()


def test_splits_depend_on_seed_but_not_row_order_or_partitioning(spark):
    hours_df = make_hourly_series(spark, wp1=np.zeros(30))
    splits_df = assign_splits(hours_df)
    assert splits_df.filter("is_test").count() == 5 * 3
    assert_same_rows(
        splits_df, assign_splits(hours_df.orderBy(desc("valid_at")).repartition(7))
    )
    assert not splits_df.exceptAll(assign_splits(hours_df, seed=1)).isEmpty()


def test_shuffle_splits_each_hold_out_an_independent_tenth(spark, odd_folder):
    actual = in_order(models.shuffle_splits(spark, odd_folder))
    splits = actual.pivot(index=FARM_HOUR, columns="split_no", values="is_test")
    assert len(splits) == inputs.hours(spark, odd_folder).dropna(subset=["wp"]).count()
    assert list(splits) == [1, 2, 3, 4, 5] and set(splits.sum()) == set(
        actual.n_test
    ) == {holdout_size(splits)}
    for split_a, split_b in combinations(splits, 2):
        assert (
            0.03
            < (splits[split_a] & splits[split_b]).sum() / holdout_size(splits)
            < 0.2
        )


def test_tree_gains_are_bounded_by_total_sum_of_squares_and_dominated_by_informative_feature():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(3, 2000)).astype(np.float32)
    target = np.sin(6 * features[1].astype(float))
    gains = compute_tree_gains(features, target, 30, rng)
    assert 0.8 * target.var() * 2000 < gains[1] <= gains.sum() <= target.var() * 2000
    assert_close(
        compute_tree_gains(features, target, 1, rng).sum(), target.var() * 2000, 1e-4
    )
    assert not compute_tree_gains(features[:, :59], target[:59], 30, rng).any()


def test_importances_do_not_depend_on_row_order_or_partitioning(train, data):
    settings = ModelSettings(rows_per_tree=700)
    all_rows_masks = [lit(True)]
    with training_set(train.orderBy(desc("ws")).repartition(5)) as shuffled:
        assert (
            compute_split_gains(data, all_rows_masks, settings)
            == compute_split_gains(shuffled, all_rows_masks, settings)
        ).all()


@pytest.mark.parametrize("rows_per_tree", [300, 10**6])
def test_trees_per_row_is_constant_for_any_tree_size(data, rows_per_tree):
    settings = ModelSettings(rows_per_tree=rows_per_tree)
    n_trees, tree_ids = assign_rows_to_trees(data.n_rows, settings)
    assignments = np.array(data.rows.select(tree_ids).collect())[:, 0]
    n_shards = -(-data.n_rows // rows_per_tree)
    assert (
        assignments // n_shards == np.arange(settings.trees_per_row)
    ).all() and n_trees == len(np.unique(assignments))
    assert np.bincount(assignments.ravel()).max() < 1.2 * rows_per_tree
    assert len(np.unique(assignments[:, :2], axis=0)) == n_shards**2


def test_each_row_is_shuffled_once_for_all_its_trees(spark, data):
    settings = ModelSettings(rows_per_tree=data.n_rows // 70, min_leaf_rows=3)
    bytes_before = get_shuffle_write_bytes(spark)
    (gains,) = compute_split_gains(data, [lit(True)], settings)
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < data.n_rows * 8 * len(data.design.numeric)
    )
    assert data.design.names[gains.argmax()] in SPEED_INPUTS
    n_trees, tree_ids = assign_rows_to_trees(data.n_rows, settings)
    assert np.array_equal(
        np.unique(data.rows.select(tree_ids).collect()), np.arange(n_trees)
    )


def test_rows_outside_subset_do_not_affect_fit(train, data):
    in_subset = hour("valid_at") < 18
    settings = ModelSettings()
    perturbed_df = train.withColumns(
        {name: col(name) * when(in_subset, 1).otherwise(1.5) for name in ("ws", "side")}
    )
    with training_set(perturbed_df) as perturbed_data:
        original_model, perturbed_model = (
            fit_subsets(dataset, [in_subset], settings)[0].model(settings)
            for dataset in (data, perturbed_data)
        )
    assert original_model == perturbed_model


def test_higher_thresholds_select_fewer_features(spark, odd_folder, rows):
    actual = in_order(
        models.select_features(spark, odd_folder), "threshold_percent", "feature_name"
    )
    assert set(actual.n_rows) == {len(rows)} and set(actual.threshold_percent) == {
        20,
        60,
        80,
        100,
        110,
    }
    assert (actual.groupby("feature_name").importance.nunique() == 1).all()
    for percent, features in actual.groupby("threshold_percent"):
        assert len(features) == 38 + rows.windfarm.nunique()
        assert features.kept.equals(
            features.importance >= percent / 100 * features.importance.median()
        )
        assert SPEED_INPUTS & set(features.nlargest(3, "importance").feature_name)


def test_every_split_beats_median_baseline_on_fixture_data(spark, given_rows):
    actual = in_order(
        models.cross_validate_model(spark, get_fixture_folder("sf0.01")), "split_no"
    )
    assert list(actual.n_test) == [holdout_size(given_rows)] * 5 and set(
        actual.n_train + actual.n_test
    ) == {len(given_rows)}
    assert (actual.test_mae < median_baseline_error(given_rows.wp)).all()


def test_more_training_data_does_not_degrade_holdout_error(spark, given_rows):
    actual = in_order(
        models.learning_curve(spark, get_fixture_folder("sf0.01")), "step_no"
    )
    n_train = len(given_rows) - holdout_size(given_rows)
    assert list(actual.train_size) == [
        n_train * thousandths // 1000 for thousandths in (100, 325, 550, 775, 1000)
    ]
    assert actual.test_mean.iloc[-1] < min(
        median_baseline_error(given_rows.wp), 1.05 * actual.test_mean[0]
    )


def test_tuning_selects_candidate_with_lowest_mae_median_plus_std(spark, given_rows):
    actual = in_order(
        models.tune_and_train_model(spark, get_fixture_folder("sf0.01")), "split_no"
    )
    for row in actual.itertuples():
        assert_close(
            row.mae_median, (np.median(row.inner_maes) + row.test_mae) / 2, 1e-5
        )
        assert_close(row.mae_std, np.std([*row.inner_maes, row.test_mae]), 1e-5)
    assert_close(actual.mae_eval, actual.mae_median + actual.mae_std)
    assert list(actual.index[actual.chosen]) == [actual.mae_eval.idxmin()]
    assert (actual.test_mae < median_baseline_error(given_rows.wp)).all()
