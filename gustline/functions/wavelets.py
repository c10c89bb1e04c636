"""Empirical wavelet transform (Gilles, 2013) that computes only the latest value of each component."""

import numpy as np

from gustline.functions.sliding import over_windows

# Half-width of a filter's transition band, as a fraction of the boundary frequency.
TRANSITION_RATIO = 0.2


def compute_latest_components(
    values: np.ndarray, length: int, components: int
) -> np.ndarray:
    """Return the last value of each component per sliding window, lowest frequency first.

    The components sum to the window's last value. Band boundaries adapt to each window and lie midway
    between its strongest spectral peaks.
    """
    low_pass_weights = _last_sample_low_pass_weights(length)

    def decompose(windows: np.ndarray) -> np.ndarray:
        mean = windows.mean(axis=1, keepdims=True)
        centred = windows - mean
        filtered = (
            np.take_along_axis(
                centred @ low_pass_weights, band_boundaries(centred, components), axis=1
            )
            + mean
        )
        return np.diff(filtered, axis=1, prepend=0.0, append=windows[:, -1:])

    return over_windows(decompose)(values, length)


def band_boundaries(windows: np.ndarray, components: int) -> np.ndarray:
    """Return the ascending band boundaries of each mean-centred window, in half cycles per window."""
    spectrum = np.abs(np.fft.rfft(windows, axis=1))
    interior = spectrum[:, 1:-1]
    is_peak = (interior > spectrum[:, :-2]) & (interior >= spectrum[:, 2:])
    # Windows with too few peaks fall back to the strongest non-peak frequencies, which rank below every peak.
    scores = np.where(is_peak, interior, interior - interior.max(axis=1, keepdims=True))
    peaks = (
        np.sort(
            np.argpartition(-scores, components - 2, axis=1)[:, : components - 1],
            axis=1,
        )
        + 1
    )
    return peaks + np.pad(peaks[:, :-1], ((0, 0), (1, 0)))


def low_pass_gain(frequency: np.ndarray, boundary: np.ndarray) -> np.ndarray:
    """Return the gain of the Meyer scaling filter applied twice, for analysis and synthesis."""
    x = np.clip(
        (frequency / boundary - 1 + TRANSITION_RATIO) / (2 * TRANSITION_RATIO), 0.0, 1.0
    )
    return np.cos(np.pi / 2 * x**4 * (35 - 84 * x + 70 * x**2 - 20 * x**3)) ** 2


def _last_sample_low_pass_weights(length: int) -> np.ndarray:
    """Build a matrix whose column b maps a centred window to its last sample, low-pass filtered at boundary b.

    The window is extended symmetrically at both ends, so filtering is done in the cosine (DCT) basis.
    """
    frequency = np.arange(1, length)[:, None]
    basis = np.sqrt(2 / length) * np.cos(
        np.pi * frequency * (np.arange(length) + 0.5) / length
    )
    gains = low_pass_gain(frequency, np.maximum(np.arange(length), 0.5))
    return basis.T @ (gains * basis[:, -1:])
