"""Edge case tests for column expressions and NumPy routines."""

import math
from datetime import UTC, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import col, lit

from gustline.errors import ConfigurationError
from gustline.functions import sliding
from gustline.functions.numeric import (
    compass_sector,
    finite_or_null,
    clamp,
    power_coefficient,
)
from gustline.functions.text import parse_decimal, farm_number
from gustline.functions.times import (
    Period,
    add_hours,
    hours_between,
    is_valid_hour_code,
    parse_hour,
    timestamp,
)
from gustline.functions.wavelets import (
    band_boundaries,
    low_pass_gain,
    compute_latest_components,
)

X = "x"


def evaluate(spark, column_fn, values, data_type):
    df = spark.createDataFrame([(value,) for value in values], f"{X} {data_type}")
    return [row[0] for row in df.select(column_fn(col(X))).collect()]


def parse_hour_code(code):
    try:
        parsed = datetime(
            code // 1_000_000, code // 10_000 % 100, code // 100 % 100, code % 100
        )
    except (ValueError, OverflowError):
        return None
    return parsed if parsed.year >= 1000 else None


def test_hour_code_parsing_matches_python_datetime(spark):
    codes = [
        ((year * 100 + month) * 100 + day) * 100 + hour
        for year in (999, 1000, 1900, 2011, 2012, 9999, 10_000)
        for month in (0, 1, 2, 3, 4, 12, 13)
        for day in (0, 1, 13, 28, 29, 30, 31, 32)
        for hour in (0, 2, 23, 24, 99)
    ] + [0, -2011010100, 2**63 - 1, -(2**63)]
    expected = [parse_hour_code(code) for code in codes]
    assert evaluate(spark, parse_hour, codes, "bigint") == expected
    assert evaluate(spark, is_valid_hour_code, codes, "bigint") == [
        parsed is not None for parsed in expected
    ]


def test_hour_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2011, 3, 13, 0)
    end = datetime(2011, 3, 13, 5)
    shifted = add_hours(timestamp(start), lit(5))
    elapsed_hours = hours_between(timestamp(start), timestamp(end))
    assert spark.range(1).select(shifted, elapsed_hours).first() == (end, 5)


@pytest.mark.parametrize(
    "first", [datetime(2012, 1, 2), datetime(2011, 1, 1, tzinfo=UTC)]
)
def test_period_rejects_reversed_or_timezone_aware_bounds(first):
    with pytest.raises(ConfigurationError):
        Period(first, datetime(2012, 1, 1))


def test_compass_sector_upper_bound_is_inclusive(spark):
    cases = {
        0.0: 0,
        15.0: 0,
        15.01: 1,
        45.0: 1,
        345.0: 11,
        345.01: 0,
        360.0: 0,
        -20.0: 0,
        400.0: 0,
        None: 0,
    }
    assert evaluate(spark, lambda x: compass_sector(x, 12), cases, "double") == list(
        cases.values()
    )


def test_compass_sector_handles_inexact_float_boundaries(spark):
    edges = [(sector + 0.5) * (360 / 7) for sector in range(7)]
    above_edges = [math.nextafter(edge, math.inf) for edge in edges]
    assert evaluate(
        spark, lambda x: compass_sector(x, 7), edges + above_edges, "double"
    ) == [*range(7), *range(1, 7), 0]


def test_power_coefficient_returns_limit_on_division_by_zero(spark):
    cases = {
        (0.0, 0.5): -0.25,
        (3.0, -1.0): 2.0,
        (-1.0, 0.0): 0.0,
        (2.0, 1.0): math.exp(-1),
        (None, 1.0): None,
    }
    df = spark.createDataFrame(list(cases), "speed double, angle double")
    actual = df.select(power_coefficient(col("speed"), col("angle"))).collect()
    assert [row[0] for row in actual] == pytest.approx(list(cases.values()))


def test_clamp_preserves_nulls_and_ignores_null_bounds(spark):
    values = [None, -5.0, 0.5, 5.0]
    assert evaluate(spark, lambda x: clamp(x, 0.0, 1.0), values, "double") == [
        None,
        0.0,
        0.5,
        1.0,
    ]
    assert (
        evaluate(spark, lambda x: clamp(x, lit(None), lit(None)), values, "double")
        == values
    )
    assert evaluate(
        spark, finite_or_null, [math.inf, -math.inf, math.nan, 1.0], "double"
    ) == [None, None, None, 1.0]


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, "-1.": -1.0, "+.5": 0.5, "1E-2": 0.01, "007": 7.0, "1e-999": 0.0}
    invalid = [
        "",
        " 1",
        "1 ",
        "1\r",
        ".",
        "-",
        "1e",
        "1e999",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "١",
        None,
    ]
    assert evaluate(spark, parse_decimal, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_farm_number_parsing(spark):
    cases = {
        "wp3": 3,
        "WP007": 7,
        "wp999999999": 999_999_999,
        "wp1234567890": None,
        "wp": None,
        "wp3 ": None,
        "": None,
    }
    assert evaluate(spark, farm_number, cases, "string") == list(cases.values())


@pytest.mark.parametrize(
    ("slide", "plain"),
    [
        (sliding.sliding_sum, np.sum),
        (sliding.sliding_mean, np.mean),
        (sliding.sliding_min, np.min),
        (sliding.sliding_max, np.max),
        (sliding.sliding_median, np.median),
        (sliding.sliding_std, np.std),
    ],
)
@settings(database=None, deadline=None, derandomize=True)
@given(values=st.lists(st.floats(-100, 100), min_size=1, max_size=60), data=st.data())
def test_sliding_aggregates_match_per_window_recomputation(slide, plain, values, data):
    length = data.draw(st.integers(1, len(values)))
    values = np.array(values)
    np.testing.assert_allclose(
        slide(values, length),
        plain(sliding_window_view(values, length), axis=1),
        atol=1e-10,
    )


def test_outlier_causes_no_precision_loss_in_later_windows():
    values = np.array([1e15, *[0.1] * 40])
    assert not sliding.sliding_std(values, 24)[1:].any()
    np.testing.assert_allclose(sliding.sliding_sum(values, 24)[1:], 2.4, rtol=1e-15)


def test_wavelet_band_boundaries_lie_between_spectral_peaks():
    phases = np.arange(168) * 2 * np.pi / 168
    window = np.sin(4 * phases) + np.sin(30 * phases)
    assert band_boundaries(window[None], 3).tolist() == [[4, 34]]


def test_wavelet_components_match_fft_filtering_of_mirrored_windows():
    values = np.random.default_rng(1).normal(5, 2, 80)
    length = 48
    actual = compute_latest_components(values, length, components=4)
    for window, components in zip(
        sliding_window_view(values, length), actual, strict=True
    ):
        spectrum = np.fft.rfft(np.concatenate([window, window[::-1]]))
        boundaries = band_boundaries((window - window.mean())[None], 4)[0]
        low_pass_values = [
            np.fft.irfft(spectrum * low_pass_gain(np.arange(length + 1), b))[length - 1]
            for b in boundaries
        ]
        np.testing.assert_allclose(
            components, np.diff([0, *low_pass_values, window[-1]]), atol=1e-10
        )


def test_constant_series_has_only_lowest_frequency_wavelet_component():
    np.testing.assert_allclose(
        compute_latest_components(np.full(20, 3.0), 20, components=3),
        [[3, 0, 0]],
        atol=1e-12,
    )
