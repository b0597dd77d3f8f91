"""Per-batch log-likelihood kernels. Spark runs them in tasks and aggregates the partial sums.

Each row is a *history*: one subject's cells ``[trials, successes, 1, x1, x2, ...]``, plus
``copies``, the number of subjects with identical cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PARTIAL_SUMS_SCHEMA = "slot bigint, part double"

# Points are evaluated in chunks to limit intermediate arrays to roughly this many elements.
_WORKING_SIZE = 1 << 16


class EvaluationRequest(NamedTuple):
    """Parameters at which to evaluate a model whose design matrix is multiplied by ``basis``.

    If ``points`` is a vector, the result is the value, gradient and Hessian at that point. If it is
    a matrix, the result is the value at each row.
    """

    model: int
    basis: np.ndarray
    points: np.ndarray

    @property
    def size(self) -> int:
        count = len(self.points)
        return count if self.points.ndim == 2 else 1 + count + count * count


class HistoryBlock:
    """One model's histories from a single batch, flattened into NumPy arrays."""

    def __init__(self, batch: pa.RecordBatch, basis: np.ndarray) -> None:
        lengths = batch["cells"].value_lengths().to_numpy()
        cells = batch["cells"].flatten().flatten().to_numpy().reshape(lengths.sum(), -1)
        self.trials = cells[:, 0].copy()
        self.successes = cells[:, 1].copy()
        self.x = cells[:, 2 : 2 + len(basis)] @ basis
        self.copies = batch["copies"].to_numpy().astype(float)
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self._starts = np.cumsum(lengths) - lengths

    def per_subject(self, values: np.ndarray) -> np.ndarray:
        """Sum per-cell values by subject along the last axis."""
        return np.add.reduceat(values, self._starts, axis=-1)

    def binomial(self, log_odds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each cell's log-likelihood, residual, and success and failure probabilities."""
        exp_neg_abs = np.exp(-np.abs(log_odds))
        max_prob = 1 / (1 + exp_neg_abs)
        p = np.where(log_odds > 0, max_prob, exp_neg_abs * max_prob)
        q = np.where(log_odds > 0, exp_neg_abs * max_prob, max_prob)
        log_lik = self.successes * log_odds - self.trials * (
            np.maximum(log_odds, 0) + np.log1p(exp_neg_abs)
        )
        return log_lik, self.successes * q - (self.trials - self.successes) * p, p, q


Kernel = Callable[[HistoryBlock, np.ndarray], np.ndarray]


def sum_kernel_results(
    batches: Iterable[pa.RecordBatch],
    kernel: Kernel,
    requests: Sequence[EvaluationRequest],
) -> np.ndarray:
    """Sum each request's kernel output over the batches and concatenate the totals into one vector."""
    totals = [np.zeros(request.size) for request in requests]
    for batch in batches:
        models = batch["model"].to_numpy()
        for total, (model, basis, points) in zip(totals, requests, strict=True):
            if not (models == model).any():
                continue
            block = HistoryBlock(batch.filter(pa.array(models == model)), basis)
            if points.ndim == 1:
                total += kernel(block, points)
                continue
            chunk_size = max(1, _WORKING_SIZE // len(block.trials))
            for start in range(0, len(points), chunk_size):
                total[start : start + chunk_size] += kernel(
                    block, points[start : start + chunk_size]
                )
    return np.concatenate(totals)


def emit_parts(
    batches: Iterable[pa.RecordBatch],
    kernel: Kernel,
    requests: Sequence[EvaluationRequest],
) -> Iterator[pa.RecordBatch]:
    """Yield the output of :func:`sum_kernel_results` as a batch with :data:`PARTIAL_SUMS_SCHEMA`."""
    partial_sums = sum_kernel_results(batches, kernel, requests)
    yield pa.record_batch({"slot": np.arange(len(partial_sums)), "part": partial_sums})


def append_modes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append a ``mode`` column with the conditional mode of ``u`` for each history.

    Expects a ``sigma`` column and cells whose last element is the fixed-effects linear predictor.
    """
    for batch in batches:
        sigmas = batch["sigma"].fill_null(0).to_numpy()
        modes = np.zeros(len(batch))
        for sigma in np.unique(sigmas):
            block = HistoryBlock(batch.filter(pa.array(sigmas == sigma)), np.eye(1))
            modes[sigmas == sigma] = _conditional_modes(
                block, block.x[:, 0], np.array([sigma])
            )
        yield batch.append_column("mode", pa.array(modes))


def plain_logit(block: HistoryBlock, points: np.ndarray) -> np.ndarray:
    """Evaluate the log-likelihood of an ordinary logistic regression."""
    copies = block.copies[block.owner]
    log_lik, residual, p, q = block.binomial(points @ block.x.T)
    if points.ndim == 2:
        return log_lik @ copies
    hessian = -(block.x.T * (copies * block.trials * p * q)) @ block.x
    return np.concatenate(
        [[log_lik @ copies], (copies * residual) @ block.x, hessian.ravel()]
    )


def mixed_logit(block: HistoryBlock, points: np.ndarray) -> np.ndarray:
    """Evaluate the Laplace-approximated log-likelihood with a random intercept ``sigma * u`` per subject.

    ``sigma`` is the last parameter and ``u`` is standard normal. This parameterisation makes the
    likelihood smooth and even in ``sigma``, so 0 is an ordinary stationary point, not a boundary.
    """
    fixed_log_odds = points[..., :-1] @ block.x.T
    sigma = points[..., -1:]
    u = _conditional_modes(block, fixed_log_odds, sigma)
    log_lik, residual, p, q = block.binomial(
        fixed_log_odds + (sigma * u)[..., block.owner]
    )
    precision = 1 + sigma**2 * block.per_subject(block.trials * p * q)
    total = (
        block.per_subject(log_lik) - (u * u + np.log(precision)) / 2
    ) @ block.copies
    if points.ndim == 2:
        return total
    gradient, hessian = _mixed_derivatives(block, sigma[0], u, residual, p, q)
    return np.concatenate([[total], gradient, hessian.ravel()])


def _conditional_modes(
    block: HistoryBlock, fixed_log_odds: np.ndarray, sigma: np.ndarray
) -> np.ndarray:
    """Find each subject's conditional mode of ``u`` using Newton steps damped to prevent overshooting."""
    successes = block.per_subject(block.successes)
    u = np.zeros((*fixed_log_odds.shape[:-1], len(successes)))
    while True:
        p = (1 + np.tanh((fixed_log_odds + (sigma * u)[..., block.owner]) / 2)) / 2
        expected = block.trials * p
        gradient = sigma * (successes - block.per_subject(expected)) - u
        step = gradient / (1 + sigma**2 * block.per_subject(expected * (1 - p)))
        log_odds_shift = np.maximum(np.abs(sigma * step), 1e-300)
        u += step * (np.log1p(log_odds_shift) / log_odds_shift)
        if not (log_odds_shift >= 1e-6).any():
            return u


def _mixed_derivatives(
    block: HistoryBlock,
    sigma: float,
    u: np.ndarray,
    residual: np.ndarray,
    p: np.ndarray,
    q: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian, accounting for each mode ``u`` depending on the parameters.

    Arrays named ``d_...`` hold derivatives, with one row per parameter.
    """
    subject_index = block.owner
    copies = block.copies
    per_subject = block.per_subject
    z = np.vstack([block.x.T, u[subject_index]])
    d_sigma = np.eye(len(z))[:, -1:]

    # Binomial variance per cell, and its first two derivatives with respect to the log-odds.
    w = block.trials * p * q
    w1, w2 = w * (q - p), w * (1 - 6 * p * q)
    w_sum, w1_sum = per_subject(w), per_subject(w1)
    precision = 1 + sigma**2 * w_sum

    d_u = (d_sigma * per_subject(residual) - sigma * per_subject(w * z)) / precision
    d_log_odds = z + sigma * d_u[:, subject_index]
    d_w_sum = per_subject(w1 * d_log_odds)
    d_precision = 2 * sigma * w_sum * d_sigma + sigma**2 * d_w_sum
    precision_weight = copies / (2 * precision)
    gradient = z @ (copies[subject_index] * residual) - d_precision @ precision_weight

    # Second derivative of each subject's precision, summed with weights `precision_weight`.
    cell_curvature = sigma**2 * (
        w2 - sigma**2 * (w1_sum / precision)[subject_index] * w1
    )
    d_residual_sum = -per_subject(w * d_log_odds) - sigma * w_sum * d_u
    cross_terms = 2 * sigma * d_w_sum + sigma**2 * w1_sum * (
        d_u + sigma * d_residual_sum / precision
    )
    sigma_terms = d_sigma * ((cross_terms + w_sum * d_sigma) @ precision_weight)
    precision_hessian = (
        (d_log_odds * (precision_weight[subject_index] * cell_curvature)) @ d_log_odds.T
        + sigma_terms
        + sigma_terms.T
    )

    joint_hessian = (d_u * (copies * precision)) @ d_u.T - (
        z * (copies[subject_index] * w)
    ) @ z.T
    return (
        gradient,
        joint_hessian
        - precision_hessian
        + (d_precision * (precision_weight / precision)) @ d_precision.T,
    )
