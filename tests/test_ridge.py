"""Tests for ridge training, prediction and evaluation against an in-memory least-squares reference."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, lit

from gustline.errors import ConfigurationError, DataError
from gustline.models.encoding import Encoding
from gustline.models.fitting import fit_all_rows
from gustline.models.moments import compute_subset_moments
from gustline.models.settings import ModelSettings
from gustline.models.training_set import training_set
from gustline.operators.selection import Selection
from gustline.plans import modelling
from gustline.queries import features_sql, inputs, inputs_sql, models
from gustline.settings import BacktestSettings, Settings
from tests.brute_force import (
    FARM_HOUR,
    ReferenceRidge,
    assert_close,
    in_order,
    median_baseline_error,
    filter_training_rows,
    penalised_least_squares,
    subset,
)
from tests.support import get_fixture_folder, make_hourly_series, run_sql

BASELINE_SETTINGS = ModelSettings(inputs=Selection(), select=False, alpha=2.0)


@pytest.fixture(scope="module")
def rows(odd_folder):
    return filter_training_rows(subset(odd_folder, "train"))


@pytest.fixture(scope="module")
def trained(spark, odd_folder):
    return in_order(models.train_model(spark, odd_folder), "feature_name").set_index(
        "feature_name"
    )


def test_ridge_coefficients(spark, odd_folder, rows):
    actual = in_order(models.ridge_coefficients(spark, odd_folder), "feature_name")
    expected = ReferenceRidge(rows)
    assert list(actual.feature_name) == sorted(expected.coefficients.index)
    assert_close(actual.coefficient, expected.coefficients[actual.feature_name])
    assert_close(
        actual[["n_rows", "train_mae"]].drop_duplicates(),
        [[len(rows), expected.errors(rows)[0]]],
    )


def test_training_selects_features_with_at_least_median_importance(trained, rows):
    importances = trained.importance.drop("intercept")
    assert_close(importances.sum(), 1)
    assert trained.kept.drop("intercept").equals(importances >= importances.median())
    expected = ReferenceRidge(rows, kept=trained.index[trained.kept])
    assert_close(trained.coefficient, expected.coefficients.reindex(trained.index))
    assert set(trained.train_mae) == {round(expected.errors(rows)[0], 2)}
    assert trained.train_mae.max() < median_baseline_error(rows.wp)


def test_saved_model_predictions_match_fitted_model(spark, odd_folder, trained, rows):
    actual = in_order(models.predict_power(spark, odd_folder))
    predict = subset(odd_folder, "predict")
    assert actual[FARM_HOUR].equals(predict[FARM_HOUR])
    assert_close(
        actual.wp,
        ReferenceRidge(rows, kept=trained.index[trained.kept]).predict(predict),
    )
    assert actual.scored.equals(actual.wp.notna()) and not actual.scored.all()
    assert actual.scored[actual.windfarm == "wp7"].all()


def test_end_to_end_predictions_correlate_with_wind_speed(spark):
    folder = get_fixture_folder("sf0.001")
    train, predict = (
        subset(folder, name, features_sql.RAW_TO_TRAIN_PREDICT)
        for name in ("train", "predict")
    )
    actual = in_order(models.raw_to_predictions(spark, folder))
    assert actual[FARM_HOUR].equals(predict[FARM_HOUR])
    assert set(actual.n_train) == {len(filter_training_rows(train))}
    assert actual[["wp", "ws"]].corr("spearman").iloc[0, 1] > 0.7


@pytest.mark.usefixtures("either_plan")
def test_fits_one_model_per_site(spark, odd_folder, rows):
    actual = in_order(
        models.ridge_per_site(spark, odd_folder), "site_id", "feature_name"
    )
    assert set(actual.site_id) == set(rows.site_id)
    for site, summary in actual.groupby("site_id"):
        train = rows[rows.site_id == site]
        expected = ReferenceRidge(train)
        assert list(summary.feature_name) == sorted(expected.coefficients.index)
        assert_close(summary.coefficient, expected.coefficients[summary.feature_name])
        assert_close(
            summary[["n_rows", "train_mae"]].drop_duplicates(),
            [[len(train), expected.errors(train)[0]]],
        )


def test_each_site_is_scored_by_its_own_model(spark, odd_folder, rows):
    actual = in_order(models.predict_per_site(spark, odd_folder))
    predict = subset(odd_folder, "predict")
    expected = [
        ReferenceRidge(rows[rows.site_id == site]).predict(group)
        for site, group in predict.groupby("site_id")
    ]
    assert_close(actual.wp, pd.concat(expected))
    assert actual.scored.equals(actual.wp.notna())


def test_encoding_and_site_models_handle_high_cardinality_farm_names(spark, tmp_path):
    row_id = col("ws").cast("bigint")
    columns = {
        "site_id": row_id % 143,
        "windfarm": format_string("wp%04d", row_id % 1001),
        "wp": row_id % 9 / 10,
    }
    train = make_hourly_series(spark, wp1=np.arange(2002.0)).withColumns(columns)
    encoded = (
        Encoding.fit(train, ["ws"], ["windfarm"])
        .apply(train)
        .where("ws = 1000")
        .first()
    )
    assert encoded.indicators == [0] * 1000 + [1]
    fitted = modelling.train_site_models(
        spark, train, tmp_path, Settings(model=BASELINE_SETTINGS)
    )["models"].collect()
    assert len(fitted) == 143 and {len(model.names) for model in fitted} == {1 + 7}


def test_backtest_uses_expanding_window_and_tunes_on_previous_quarter(spark):
    folder = get_fixture_folder("sf0.001")
    rows = filter_training_rows(subset(folder, "train"))
    actual = models.backtest_model(spark, folder).toArrow().to_pandas()
    quarters = rows.valid_at.dt.to_period("Q").dt.start_time.dt.date
    best_params = (30, 30.0, True)
    assert (
        sorted(set(actual.quarter_start)) == sorted(set(quarters))[1:]
        and quarters.nunique() > 2
    )
    for start, trials in actual.set_index(
        ["min_leaf", "alpha", "with_intercept"]
    ).groupby("quarter_start"):
        train = rows[quarters < start]
        test = rows[quarters == start]
        assert len(trials) == 8 and list(trials.index[trials.chosen]) == [best_params]
        best_params = trials.test_mse.idxmin()
        for (_, alpha, with_intercept), trial in trials.iterrows():
            expected = ReferenceRidge(train, alpha, trial.kept_inputs, with_intercept)
            assert (trial.n_train, trial.n_test) == (len(train), len(test))
            assert_close(
                trial["train_mae":"test_mse"],
                (*expected.errors(train), *expected.errors(test)),
                1e-7,
            )
            assert_close(trial.baseline_mae, (test.wp - train.wp.median()).abs().mean())


def test_backtest_grid_accepts_any_model_setting(spark, tmp_path):
    train = make_hourly_series(spark, wp1=np.arange(5000.0) % 12).withColumn(
        "wp", col("ws") / 12
    )
    grid = BacktestSettings(
        {"inputs": [{"include": ["windfarm"]}, {"include": ["ws"]}], "select": [False]},
        "mae",
    )
    trials = modelling.backtest_model(
        spark, train, tmp_path, Settings(model=BASELINE_SETTINGS, backtest=grid)
    )["backtest"]
    assert [
        '"ws"' in trial.inputs
        for trial in trials.where("chosen").orderBy("quarter_start").collect()
    ] == [False, True]
    for invalid_kwargs in (
        {"grid": {"depth": [1]}},
        {"grid": {"alpha": ["high"]}},
        {"decide_by": "rmse"},
    ):
        with pytest.raises(ConfigurationError):
            BacktestSettings(**invalid_kwargs)


def test_ridge_alpha_grid(spark, odd_folder, rows):
    is_test = rows.valid_at >= "2011-01-01 01:00"
    actual = in_order(models.ridge_alpha_grid(spark, odd_folder), "grid_no")
    assert_close(actual.alpha, 10 ** (np.arange(25) / 4 - 3))
    for row in actual.itertuples():
        expected = ReferenceRidge(rows[~is_test], row.alpha)
        norm = np.linalg.norm(expected.coefficients.drop("intercept"))
        assert (row.n_train, row.n_test) == ((~is_test).sum(), is_test.sum())
        assert_close(
            (row.train_mae, row.coefficient_norm),
            (expected.errors(rows[~is_test])[0], norm),
            1e-7,
        )
        assert_close((row.test_mae, row.test_mse), expected.errors(rows[is_test]))


def test_leave_one_farm_out_cross_validation(spark, odd_folder, rows):
    actual = in_order(models.leave_one_farm_out(spark, odd_folder), "windfarm")
    assert list(actual.windfarm) == sorted(set(rows.windfarm))
    for row in actual.itertuples():
        held_out = rows.windfarm == row.windfarm
        assert (row.n_train, row.n_test) == ((~held_out).sum(), held_out.sum())
        assert_close(
            (row.test_mae, row.test_mse),
            ReferenceRidge(rows[~held_out]).errors(rows[held_out]),
        )


def test_errors_by_forecast_order(spark, odd_folder):
    by_order = (
        run_sql(features_sql.FEATURES_BY_FORECAST_ORDER, odd_folder)
        .to_pandas()
        .groupby("forecast_order")
    )
    expected = ReferenceRidge(filter_training_rows(by_order.get_group(3)))
    actual = in_order(
        models.errors_by_forecast_order(spark, odd_folder), "forecast_order"
    )
    assert list(actual.n_metered) == list(by_order.size())
    assert_close(
        actual[["mae", "mse"]], [expected.errors(group) for _, group in by_order]
    )


def test_wide_export_covers_all_requested_hours_of_archived_sites(
    spark, odd_folder, rows
):
    sql = f"WITH {inputs_sql.REQUESTED_HOURS} FROM wanted WHERE site_id IN (SELECT site_id FROM farm_hours)"
    requested = in_order(run_sql(sql, odd_folder).to_pandas(), "site_id", "valid_at")
    predict = subset(odd_folder, "predict")
    pivoted = (
        predict.assign(wp=ReferenceRidge(rows).predict(predict))
        .set_index(["site_id", "valid_at", "windfarm"])
        .wp.unstack()
    )
    actual = in_order(
        models.export_predictions_wide(spark, odd_folder), "site_id", "valid_at"
    )
    assert actual.iloc[:, :2].equals(requested)
    assert_close(
        actual.iloc[:, 2:],
        pivoted.reindex(
            index=pd.MultiIndex.from_frame(requested), columns=actual.columns[2:]
        ),
    )


def test_iterative_prediction_with_lagged_power(spark, odd_folder):
    sql = f"WITH {inputs_sql.HOURS_WITH_PREDICTION}, {inputs_sql.clipped('compared')} FROM clipped"
    hours = in_order(run_sql(sql, odd_folder).to_pandas())
    actual = in_order(models.repredict_with_attached(spark, odd_folder))
    estimate = hours.prediction
    assert_close(actual.estimate_0, estimate[hours.wp.isna()])
    for iteration in (1, 2, 3):
        filled = (
            hours.wp.fillna(estimate)
            .clip(0, 1)
            .groupby([hours.site_id, hours.windfarm])
        )
        lagged = hours[["ws"]].assign(
            **{f"l{lag}": filled.shift(lag) for lag in (1, 3, 24)}, intercept=1.0
        )
        is_train = lagged.notna().all(axis=1) & (hours.wp > -0.1)
        weights = penalised_least_squares(lagged[is_train], hours.wp[is_train], 30)
        estimate = (np.exp(lagged @ weights) - 0.1).fillna(estimate)
        assert_close(actual[f"estimate_{iteration}"], estimate[hours.wp.isna()])


@pytest.mark.parametrize(
    "query",
    [
        models.ridge_alpha_grid,
        models.leave_one_farm_out,
        models.ridge_per_site,
        models.repredict_with_attached,
        models.backtest_model,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()


def test_moments_match_with_two_stage_aggregation(spark, odd_folder):
    with training_set(inputs.train(spark, odd_folder).repartition(7)) as data:
        subsets = [col("site_id") == 11, lit(False)]
        (one_stage, empty), (two_stage, _) = (
            compute_subset_moments(data, subsets, fan_in) for fan_in in (64, 2)
        )
    assert empty is None
    for one_stage_moment, two_stage_moment in zip(one_stage, two_stage, strict=True):
        assert_close(one_stage_moment, two_stage_moment)


def test_constant_feature_has_zero_importance_and_coefficient(spark):
    train = make_hourly_series(spark, wp1=np.linspace(0, 12, 300)).withColumns(
        {"wp": col("ws") / 12, "stuck": lit(0.1)}
    )
    settings = replace(BASELINE_SETTINGS, select=True, factor=0.0)
    with training_set(train, settings) as data:
        model = fit_all_rows(data, settings).model(settings)
    assert model.design.names == ["num__ws", "num__stuck", "cat__windfarm_wp1"]
    assert model.importances == (1, 0, 0) and model.coefficients[1:] == (0, 0)


def test_fit_without_intercept_or_scaling(spark):
    speed = np.linspace(1, 12, 50)
    settings = replace(
        BASELINE_SETTINGS,
        inputs=Selection(include=("ws",)),
        fit_intercept=False,
        standardise=False,
    )
    with training_set(
        make_hourly_series(spark, wp1=speed).withColumn("wp", col("ws") / 12), settings
    ) as data:
        model = fit_all_rows(data, settings).model(settings)
    assert_close(
        (*model.coefficients, model.intercept),
        (speed @ np.log(speed / 12 + 0.1) / (speed @ speed + 2), 0),
    )


def test_invalid_training_data_is_rejected(spark):
    train = make_hourly_series(
        spark, wp1=np.arange(BASELINE_SETTINGS.max_levels + 1.0)
    ).withColumn("wp", lit(0.5))
    invalid_cases = [
        (train.withColumn("wp", lit(-1.0)), DataError, "too few"),
        (
            train.withColumn("windfarm", col("ws").cast("string")),
            DataError,
            "can't be encoded",
        ),
        (
            train.withColumn("remark", lit("calm")),
            ConfigurationError,
            "neither numeric nor",
        ),
    ]
    for df, error, message in invalid_cases:
        with pytest.raises(error, match=message), training_set(
            df, BASELINE_SETTINGS
        ) as data:
            fit_all_rows(data, BASELINE_SETTINGS)
