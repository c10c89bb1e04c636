"""Sliding window aggregations over NumPy arrays.

Spark re-evaluates a sliding frame for each row, which is slow for long windows and very slow for
medians. These functions run inside tasks on one Arrow batch at a time. Each takes finite values and a
window length and returns one result per full window, which depends only on that window's values.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

SlidingFunction = Callable[[np.ndarray, int], np.ndarray]

# Windows are passed to the reducer in chunks of about this many values, so that they fit in the CPU cache.
_CHUNK_VALUES = 1 << 17

# Above this length, incrementally maintaining a sorted window is cheaper than sorting each window.
_MAX_SORTED_WINDOW_LENGTH = 32


def over_windows(reducer: Callable[[np.ndarray], np.ndarray]) -> SlidingFunction:
    """Build a sliding window function from a reducer that aggregates each row of a matrix of windows."""

    def apply_reducer(values: np.ndarray, length: int) -> np.ndarray:
        windows = sliding_window_view(values, length)
        chunk_size = max(1, _CHUNK_VALUES // length)
        return np.concatenate(
            [
                reducer(windows[start : start + chunk_size])
                for start in range(0, len(windows), chunk_size)
            ]
        )

    return apply_reducer


def sliding_sum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the sum of each window."""
    return _fold(values, length, lambda left, right, *_: left + right)


def sliding_mean(values: np.ndarray, length: int) -> np.ndarray:
    """Return the mean of each window."""
    return sliding_sum(values, length) / length


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each window."""
    return _fold(values, length, lambda left, right, *_: np.minimum(left, right))


def sliding_max(values: np.ndarray, length: int) -> np.ndarray:
    """Return the maximum of each window."""
    return _fold(values, length, lambda left, right, *_: np.maximum(left, right))


def sliding_std(values: np.ndarray, length: int) -> np.ndarray:
    """Return the population standard deviation of each window; exactly 0 for constant windows."""

    def merge(
        left: np.ndarray, right: np.ndarray, n_left: int, n_right: int
    ) -> np.ndarray:
        delta = right[0] - left[0]
        right_weight = n_right / (n_left + n_right)
        return np.stack(
            [
                left[0] + delta * right_weight,
                left[1] + right[1] + delta * delta * (n_left * right_weight),
            ]
        )

    _, sum_squared_deviations = _fold(
        np.stack([values, np.zeros_like(values)]), length, merge
    )
    return np.sqrt(sum_squared_deviations / length)


def sliding_median(values: np.ndarray, length: int) -> np.ndarray:
    """Return the median of each window, averaging the two middle values for even lengths."""
    if length > _MAX_SORTED_WINDOW_LENGTH:
        return pd.Series(values).rolling(length).median().to_numpy()[length - 1 :]

    def compute_medians(windows: np.ndarray) -> np.ndarray:
        sorted_windows = np.sort(windows, axis=1)
        return (
            sorted_windows[:, (length - 1) // 2] + sorted_windows[:, length // 2]
        ) / 2

    return over_windows(compute_medians)(values, length)


def _fold(
    single: np.ndarray, length: int, merge: Callable[..., np.ndarray]
) -> np.ndarray:
    """Compute all window aggregates from single-value aggregates (last axis) in O(log(length)) steps.

    Windows are built by merging adjacent partial aggregates, never by subtracting, so an outlier causes no
    rounding error in later windows.
    """

    def merge_adjacent(
        left: np.ndarray, right: np.ndarray, n_left: int, n_right: int
    ) -> np.ndarray:
        return merge(left[..., :-n_right], right[..., n_left:], n_left, n_right)

    if length == 1:
        return single
    if length % 2:
        return merge_adjacent(_fold(single, length - 1, merge), single, length - 1, 1)
    half = _fold(single, length // 2, merge)
    return merge_adjacent(half, half, length // 2, length // 2)
