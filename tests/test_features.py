"""Feature tests against a pandas reference, for both the single-task and the segmented plan."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from gustline.errors import ConfigurationError
from gustline.features import (
    STANDARD_FEATURES,
    Bands,
    Calendar,
    Combine,
    Difference,
    FeatureSpec,
    LagDifferences,
    Lags,
    Math,
    Rolling,
    Smooth,
    Wavelets,
    build_features,
    row_features,
)
from gustline.functions.wavelets import compute_latest_components
from gustline.operators.panel import Panel
from gustline.queries import features, inputs
from gustline.sources import schemas
from tests.brute_force import assert_close
from tests.support import assert_same_rows, make_hourly_series, physical_plan


@pytest.fixture(scope="module")
def farms():
    rng = np.random.default_rng(3)
    with_gaps = rng.normal(5, 2, 2600)
    with_gaps[[0, 1, 40, 99, 100]] = np.nan
    with_gaps[300:2200] = np.nan
    return {
        "gappy": with_gaps,
        "whole": rng.normal(5, 2, 1500),
        "frozen": np.full(220, 0.1),
        "absent": np.full(30, np.nan),
        "single": np.array([4.0]),
    }


def built(spark, farms, *feature_defs, **spec_options):
    """Build the features and return a pandas DataFrame per farm, sorted by time."""
    spec = FeatureSpec(feature_defs, **{"cut_warmup": False, **spec_options})
    pdf = (
        build_features(Panel.measured(make_hourly_series(spark, **farms)), spec)
        .toArrow()
        .to_pandas()
        .sort_values("valid_at")
    )
    return {farm: pdf[pdf.windfarm == farm].reset_index(drop=True) for farm in farms}


@pytest.mark.usefixtures("either_plan")
def test_lags_and_differences(spark, farms):
    results = built(
        spark,
        farms,
        Lags("ws", (1, 130)),
        LagDifferences("ws", (2,)),
        Difference("ws", 3, 2),
    )
    for farm, pdf in results.items():
        series = pd.Series(farms[farm])
        assert_close(pdf.ws_l1, series.shift(1))
        assert_close(pdf.ws_l130, series.shift(130))
        assert_close(pdf.ws_ld2, series.diff(2))
        assert_close(pdf.ws_d3s2, series.diff(2).diff(2).diff(2) / 8)


@pytest.mark.usefixtures("either_plan")
def test_rolling_statistics_of_short_long_and_shifted_windows(spark, farms):
    numpy_reducers = {
        "mean": np.mean,
        "sum": np.sum,
        "min": np.min,
        "max": np.max,
        "med": np.median,
        "std": np.std,
    }
    feature_defs = [
        Rolling("ws", reducer, length)
        for reducer in numpy_reducers
        for length in (1, 6, 41, 168)
    ]
    feature_defs += [
        Rolling("ws", "mean", 5, shift=3),
        Rolling("ws", "med", 50, shift=7),
        Rolling("ws", "sum", 600),
    ]
    for farm, pdf in built(spark, farms, *feature_defs).items():
        for feature in feature_defs:
            windows = (
                pd.Series(farms[farm]).shift(feature.shift).rolling(feature.length)
            )
            assert_close(
                pdf[feature.outputs[0]],
                windows.apply(numpy_reducers[feature.reducer], raw=True),
            )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("factor", [0.01, 0.2, 0.9])
def test_exponential_smoothing_continues_across_gaps_of_any_length(
    spark, farms, factor
):
    for farm, pdf in built(spark, farms, Smooth(("ws",), factor)).items():
        assert_close(pdf.ws_smth, pd.Series(farms[farm]).ewm(alpha=factor).mean())


@pytest.mark.usefixtures("either_plan")
def test_features_can_be_chained_and_applied_in_place(spark, farms):
    chain = (
        Rolling("ws", "med", 5),
        Lags("ws_med5", (60,)),
        Rolling("ws_med5_l60", "std", 70),
        Smooth(("ws",), 0.5, in_place=True),
        Rolling("ws", "med", 3),
    )
    for farm, pdf in built(spark, farms, *chain).items():
        series = pd.Series(farms[farm])
        assert_close(
            pdf.ws_med5_l60_std70,
            series.rolling(5).median().shift(60).rolling(70).apply(np.std, raw=True),
        )
        assert_close(pdf.ws_med3, series.ewm(alpha=0.5).mean().rolling(3).median())


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "feature", [Bands("ws", 5), Wavelets("ws", 4, 48)], ids=["bands", "wavelets"]
)
def test_components_sum_to_series_without_lookahead(spark, farms, feature):
    results = built(spark, {**farms, "start": farms["whole"][:400]}, feature)
    outputs = list(feature.outputs)
    for pdf in results.values():
        has_full_window = pdf.ws.rolling(feature.reach + 1).count() == feature.reach + 1
        assert_close(
            pdf[outputs].sum(axis=1, skipna=False), pdf.ws.where(has_full_window)
        )
    assert_close(results["start"][outputs], results["whole"][outputs][:400])


def test_wavelet_query_decomposes_trailing_week_per_farm(spark, odd_folder):
    pdf = (
        features.decompose_wavelet(spark, odd_folder)
        .toArrow()
        .to_pandas()
        .sort_values("valid_at")
    )
    assert len(pdf) == inputs.hours(spark, odd_folder).count()
    farm_pdf = pdf[pdf.windfarm == "wp7"]
    components = farm_pdf.filter(like="decomp").to_numpy()
    assert np.isnan(components[:167]).all()
    assert_close(
        components[167:],
        compute_latest_components(farm_pdf.ws.to_numpy(), 168, components=5),
    )


@pytest.mark.usefixtures("either_plan")
def test_warmup_rows_are_dropped_from_each_series(spark, farms):
    results = built(
        spark,
        farms,
        Rolling("ws", "mean", 100),
        Lags("ws", (3,)),
        cut_warmup=True,
        additional_drops=20,
    )
    for farm, pdf in results.items():
        assert_close(pdf.ws, farms[farm][120:])


def test_downstream_filter_does_not_change_window_results(spark, farms):
    features_df = build_features(
        Panel.measured(make_hourly_series(spark, **farms)),
        FeatureSpec((Rolling("ws", "med", 24),)),
    )
    materialized_df = spark.createDataFrame(features_df.toArrow(), features_df.schema)
    assert_same_rows(
        features_df.where(col("ws") > 5), materialized_df.where(col("ws") > 5)
    )


def test_deduplication_clipping_and_standard_features_share_one_shuffle_and_sort(
    spark, odd_folder
):
    plan = physical_plan(inputs.features(spark, odd_folder))
    assert (
        plan.count("Exchange "),
        plan.count("Sort "),
        plan.count("ArrowEvalPython "),
    ) == (1, 1, 1)


def test_standard_spec_warmup_lookback_and_column_count():
    assert (STANDARD_FEATURES.warmup, STANDARD_FEATURES.reach) == (168, 167)
    assert len(STANDARD_FEATURES.output_columns(schemas.HOURS.names)) == 48


def test_chained_features_accumulate_lookback_but_not_warmup():
    spec = FeatureSpec((Lags("ws", (3,)), Rolling("ws_l3", "mean", 24)))
    assert (spec.reach, spec.warmup) == (26, 24)


def test_references_to_undefined_columns_are_rejected():
    with pytest.raises(ConfigurationError, match="wd_sin before it exists"):
        FeatureSpec((Lags("wd_sin", (1,)), Math("wd", "sin"))).output_columns(
            schemas.HOURS.names
        )
    with pytest.raises(ConfigurationError, match="column to drop"):
        FeatureSpec((), drop=("gust",)).output_columns(schemas.HOURS.names)


def test_row_features_rejects_features_with_lookback(spark):
    with pytest.raises(ConfigurationError):
        row_features(
            make_hourly_series(spark, wp1=[1.0]), FeatureSpec((Lags("ws", (1,)),))
        )


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        (Calendar, (("century",),)),
        (Math, ("ws", "cube")),
        (Combine, (("u", "v"), "quotient")),
        (Lags, ("ws", (0,))),
        (Rolling, ("ws", "mode", 3)),
        (Rolling, ("ws", "mean", 3, -1)),
        (Smooth, (("ws",), 1.5)),
        (Wavelets, ("ws", 5, 8)),
    ],
)
def test_invalid_feature_arguments_are_rejected(kind, arguments):
    with pytest.raises(ConfigurationError):
        kind(*arguments)


def test_feature_output_columns_must_be_unique():
    rolling_mean = Rolling("ws", "mean", 24, shift=8)
    rolling_std = Rolling("ws", "std", 24, shift=8)
    with pytest.raises(ConfigurationError, match="would overwrite ws_rol8a24"):
        FeatureSpec((rolling_mean, rolling_std)).output_columns(["ws"])
    valid_spec = FeatureSpec(
        (
            rolling_mean,
            Rolling("ws", "std", 24, 8, "spread"),
            Smooth(("ws",), 0.2, in_place=True),
        )
    )
    assert valid_spec.output_columns(["ws"]) == ["ws", "ws_rol8a24", "ws_spread"]
