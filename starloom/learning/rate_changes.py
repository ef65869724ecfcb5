"""Change point detection for a short time series of counts. Runs inside Spark tasks, once per repo."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def rate_changes(
    counts: np.ndarray, min_length: int, min_factor: float
) -> list[tuple[int, float, float]]:
    """Return ``(index, rate before, rate after)`` for each change point with at least ``min_length`` periods per side.

    Clips spikes, then applies binary segmentation: the series is split recursively at the point of maximum Poisson
    likelihood while the split is significant. Changes with a rate ratio below ``min_factor`` are dropped.
    """
    if len(counts) < 2 * min_length:
        return []
    clipped = _clip_spikes(counts, min_length)
    prefix_sums = np.concatenate([[0.0], np.cumsum(clipped)])
    # Real counts are overdispersed relative to Poisson, which would otherwise make noise look significant.
    dispersion = max(np.sum(np.diff(clipped) ** 2) / (2 * prefix_sums[-1]), 1.0)
    threshold = 1.5 * np.log(len(clipped)) * dispersion

    def mean_rate(start, end):
        return (prefix_sums[end] - prefix_sums[start]) / (end - start)

    def log_likelihood(start, end):
        return (prefix_sums[end] - prefix_sums[start]) * np.log(
            np.maximum(mean_rate(start, end), 1e-12)
        )

    def find_splits(start: int, end: int) -> list[int]:
        candidates = np.arange(start + min_length, end - min_length + 1)
        if not len(candidates):
            return []
        gains = (
            log_likelihood(start, candidates)
            + log_likelihood(candidates, end)
            - log_likelihood(start, end)
        )
        best = int(candidates[gains.argmax()])
        return (
            [*find_splits(start, best), best, *find_splits(best, end)]
            if gains.max() > threshold
            else []
        )

    bounds = [0, *find_splits(0, len(clipped)), len(clipped)]
    changes = [
        (i, mean_rate(start, i), mean_rate(i, end))
        for start, i, end in zip(bounds, bounds[1:], bounds[2:])
    ]
    return [
        (i, *rates) for i, *rates in changes if max(rates) >= min_factor * min(rates)
    ]


def _clip_spikes(counts: np.ndarray, radius: int) -> np.ndarray:
    """Cap each count at three Poisson standard deviations above the rolling median."""
    rolling_median = np.median(
        sliding_window_view(np.pad(counts, radius, mode="reflect"), 2 * radius + 1),
        axis=1,
    )
    return np.minimum(counts, rolling_median + 3 * np.sqrt(rolling_median + 0.25))
