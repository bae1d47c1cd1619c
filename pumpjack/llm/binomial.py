"""Exact one-sided confidence bounds for a proportion (Clopper and Pearson, 1934)."""

from __future__ import annotations

import math

import numpy as np


def binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return the binomial CDF at `events`. `rate` must be strictly between 0 and 1."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_coefficients = np.concatenate(
        [[0], np.cumsum(np.log(trials - counts[:-1]) - np.log(counts[1:]))]
    )
    return float(
        np.exp(
            log_coefficients
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
    )


def rate_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the rate above which the probability of observing at most `events` events is below `alpha`."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(events, trials, mid) > alpha else (low, mid)
        )
    return high


def min_trials_for_bound(rate: float, alpha: float) -> int:
    """Return the number of zero-event trials needed for an upper bound of `rate` at significance level `alpha`."""
    return math.ceil(math.log(alpha) / math.log1p(-rate))
