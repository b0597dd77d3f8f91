"""Two-sided p-values for precomputed test statistics."""

from __future__ import annotations

import math

import numpy as np


def normal_cdf(z: float) -> float:
    """Return the standard normal CDF at ``z``."""
    return math.erfc(-z / math.sqrt(2)) / 2


def normal_p(z: float) -> float:
    """Return the two-sided p-value of a standard normal statistic."""
    return 2 * normal_cdf(-abs(z))


def student_p(t: float, df: float) -> float:
    """Return the two-sided p-value of a Student's t statistic; ``df`` may be fractional."""
    if t * t == 0:
        return 1.0
    if math.isinf(t * t):
        return 0.0
    if df > 1e6:
        # Log-gamma loses precision at large df, where this normal approximation is nearly exact.
        return normal_p(math.sqrt((df - 0.5) * math.log1p(t * t / df)))
    complement = t * t / (df + t * t)
    x = df / (df + t * t)
    if x < (df + 2) / (df + 5):
        return _incomplete_beta(x, complement, df / 2, 0.5)
    return 1 - _incomplete_beta(complement, x, 0.5, df / 2)


def exact_rank_sum_p(w: float, n_first: int, n_second: int) -> float:
    """Return the exact two-sided p-value of the rank-sum statistic ``w``, assuming no ties."""
    # counts[k, s] is the number of size-k subsets of the zero-based ranks seen so far that sum to s.
    min_rank_sum = n_first * (n_first - 1) // 2
    width = min_rank_sum + n_first * n_second + 1
    counts = np.zeros((n_first + 1, width))
    counts[0, 0] = 1
    for rank in range(n_first + n_second):
        counts[1:, rank:] += counts[:-1, : width - rank].copy()
    pmf = counts[n_first, min_rank_sum:] / counts[n_first].sum()
    return float(min(1.0, 2 * min(pmf[: int(w) + 1].sum(), pmf[int(w) :].sum())))


def _incomplete_beta(x: float, complement: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by its continued fraction (DLMF 8.17.22)."""
    tail = 1.0
    for m in range(400, 0, -1):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        tail = 1 + odd / (1 + even / tail)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(complement) - log_beta) / (a * tail)
