"""Tests for sliding medians over long windows."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from gustline.functions import sliding


@pytest.mark.parametrize("length", [33, 168, 1000])
def test_long_window_median_is_exact_without_per_window_sort(monkeypatch, length):
    values = np.random.default_rng(1).normal(size=1000).round(1) * np.tile(
        [1, 1, 1e-9, 1e200], 250
    )
    monkeypatch.setattr(
        sliding,
        "over_windows",
        lambda reduce_rows: pytest.fail("every window is sorted"),
    )
    expected = np.median(sliding_window_view(values, length), axis=1)
    assert np.array_equal(sliding.sliding_median(values, length), expected)
