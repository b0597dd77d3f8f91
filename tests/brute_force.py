"""Unoptimized in-memory reference implementations used to validate the Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pandas as pd


def expit(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def design(df: pd.DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Build a design matrix: an intercept, plus the product of each term's ``:``-separated columns."""
    columns = [df[term.split(":")].prod(axis=1).to_numpy(float) for term in terms]
    return np.column_stack([np.ones(len(df)), *columns])


def fit_logit(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Fit a logistic regression by Newton's method; return None if rank-deficient or not converged."""
    if len(x) == 0 or np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    beta = np.zeros(x.shape[1])
    for _ in range(22):
        p = expit(x @ beta)
        step = np.linalg.pinv(x.T @ (x * (p * (1 - p))[:, None]), 1e-18) @ x.T @ (y - p)
        beta += step
    return beta if np.abs(x @ step).max() < 1e-7 else None


def clustered_standard_errors(
    x: np.ndarray, residual: np.ndarray, weight: np.ndarray, clusters: pd.DataFrame
) -> list[float | None]:
    n, n_params = x.shape
    bread = np.linalg.inv(x.T @ (x * weight[:, None]))
    scores = pd.DataFrame(x * residual[:, None], index=clusters.index)
    covariance = np.zeros((n_params, n_params))
    for n_dims in range(1, clusters.shape[1] + 1):
        for cluster_columns in combinations(clusters.columns, n_dims):
            sums = (
                scores.groupby([clusters[name] for name in cluster_columns])
                .sum()
                .to_numpy()
            )
            if len(sums) < 2:
                return [None] * n_params
            scale = len(sums) / (len(sums) - 1) * (n - 1) / (n - n_params)
            covariance -= (-1) ** n_dims * scale * bread @ sums.T @ sums @ bread
    is_valid = np.diag(covariance) > 1e-13 * np.diag(bread)
    return [
        math.sqrt(v) if ok else None
        for v, ok in zip(np.diag(covariance), is_valid, strict=True)
    ]


def logit_wald_tests(
    x: np.ndarray, y: np.ndarray, clusters: pd.DataFrame
) -> list[tuple]:
    """Return the estimate, clustered standard error, z-score and p-value for each column."""
    beta = fit_logit(x, y)
    if beta is None:
        return [(None,) * 4] * x.shape[1]
    p = expit(x @ beta)
    std_errors = clustered_standard_errors(x, y - p, p * (1 - p), clusters)
    return [
        (
            (b, se, b / se, math.erfc(abs(b / se) / math.sqrt(2)))
            if se
            else (b, None, None, None)
        )
        for b, se in zip(beta.tolist(), std_errors, strict=True)
    ]


def student_t_p_value(t: float, df: float) -> float:
    """Compute the two-sided p-value by quadrature after substituting ``sqrt(df) * tan(angle)``."""
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate_tail(start: float) -> float:
        half_width = (math.pi / 2 - start) / 2
        return (
            half_width * weights @ np.cos(start + half_width * (nodes + 1)) ** (df - 1)
        )

    return float(integrate_tail(math.atan(abs(t) / math.sqrt(df))) / integrate_tail(0))


def compute_correlations(df: pd.DataFrame) -> list[tuple]:
    result = []
    for a, b in combinations(sorted(df.columns), 2):
        complete_cases = df[[a, b]].dropna().astype(float)
        n = len(complete_cases)
        if n < 3 or complete_cases.nunique().min() < 2:
            result.append((a, b, n, None, None))
        else:
            r = float(complete_cases[a].corr(complete_cases[b]))
            result.append(
                (
                    a,
                    b,
                    n,
                    r,
                    student_t_p_value(r * math.sqrt((n - 2) / (1 - r * r)), n - 2),
                )
            )
    return result


def make_laplace_log_likelihood(
    x: np.ndarray, y: np.ndarray, subjects: Sequence
) -> Callable[[np.ndarray], np.ndarray]:
    """Build the mixed logit's log-likelihood over rows of (coefficients, sigma), finding modes by bisection."""
    unique_rows, counts = np.unique(
        np.column_stack([pd.factorize(subjects)[0], y, x]), axis=0, return_counts=True
    )
    subject, y, x = unique_rows[:, 0].astype(int), unique_rows[:, 1], unique_rows[:, 2:]
    subject_weights = np.eye(subject.max() + 1)[subject] * counts[:, None]

    def log_likelihood(points: np.ndarray) -> np.ndarray:
        fixed_effects = points[:, :-1] @ x.T
        sigma = np.abs(points[:, -1:])
        high = sigma * subject_weights.sum(0) + 1
        low = -high
        for _ in range(55):
            u = (low + high) / 2
            logits = fixed_effects + (sigma * u)[:, subject]
            is_below_mode = sigma * ((y - expit(logits)) @ subject_weights) > u
            low = np.where(is_below_mode, u, low)
            high = np.where(is_below_mode, high, u)
        curvature = 1 + sigma**2 * (expit(logits) * expit(-logits)) @ subject_weights
        return (y * logits - np.logaddexp(0, logits)) @ counts - (
            u * u + np.log(curvature)
        ).sum(1) / 2

    return log_likelihood


def numerical_derivatives(
    function: Callable[[np.ndarray], np.ndarray], point: np.ndarray, h: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian by central differences."""
    steps = h * np.eye(len(point))

    def gradient(x: np.ndarray) -> np.ndarray:
        return (function(x + steps) - function(x - steps)) / (2 * h)

    hessian_rows = [
        (gradient(point + step) - gradient(point - step)) / (2 * h) for step in steps
    ]
    return gradient(point), np.array(hessian_rows)


def log_prior(points: np.ndarray, x: np.ndarray, locations, scales, df) -> np.ndarray:
    """Evaluate independent Student-t log priors; the intercept prior applies at the predictor means."""
    centred = np.column_stack([points @ x.mean(0), points[:, 1:]])
    z2 = ((centred - locations) / scales) ** 2
    df = np.minimum(df, 1e9)
    return (-(df + 1) / 2 * np.log1p(z2 / df)).sum(1)


def sample_metropolis(
    log_density: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 500
) -> np.ndarray:
    """Draw samples using differential evolution MCMC (ter Braak, 2006)."""
    rng = np.random.default_rng(0)
    chains = start + 0.1 * rng.standard_normal((120, len(start)))
    log_probs, samples = log_density(chains), []
    for _ in range(steps):
        jump = rng.permutation(chains) - rng.permutation(chains)
        proposed = chains + jump * rng.choice([0.3, 1.7]) / math.sqrt(len(start))
        proposed_log_probs = log_density(proposed)
        accepted = np.log(rng.random(len(chains))) < proposed_log_probs - log_probs
        chains = np.where(accepted[:, None], proposed, chains)
        log_probs = np.where(accepted, proposed_log_probs, log_probs)
        samples.append(chains)
    return np.vstack(samples[steps // 3 :])


def compute_roc_placements(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the ROC direction and the positive and negative placement values, comparing all pairs."""
    positive = scores[labels == 1]
    negative = scores[labels == 0]
    sign = 1 if np.median(negative) <= np.median(positive) else -1
    concordance = (np.sign(sign * (positive[:, None] - negative)) + 1) / 2
    return "<" if sign == 1 else ">", concordance.mean(1), concordance.mean(0)


def auc_variance(
    positive_placements: np.ndarray, negative_placements: np.ndarray
) -> float:
    return float(
        sum(
            values.var(ddof=1) / len(values)
            for values in (positive_placements, negative_placements)
        )
    )


def compute_graph_metrics(
    edges: Sequence[tuple[str, str, int]],
) -> tuple[int, int, dict[str, float]]:
    """Compute diameter, connected pair count and eigenvector centralities from a dense adjacency matrix."""
    vertices = sorted({vertex for u, v, _ in edges for vertex in (u, v)})
    adjacency = np.zeros((len(vertices), len(vertices)))
    for u, v, multiplicity in edges:
        adjacency[vertices.index(u), vertices.index(v)] += multiplicity
    adjacency += adjacency.T.copy()

    distance = np.where(adjacency > 0, 1, np.inf)
    for via in range(len(vertices)):
        distance = np.minimum(distance, distance[:, [via]] + distance[[via]])
    pair_distances = distance[np.triu_indices(len(vertices), 1)]
    finite_distances = pair_distances[np.isfinite(pair_distances)]

    eigenvalues, eigenvectors = np.linalg.eigh(adjacency)
    eigenspace = eigenvectors[:, eigenvalues > eigenvalues[-1] - 1e-9]
    projection = eigenspace @ eigenspace.sum(0)
    centrality = dict(
        zip(vertices, (projection / projection.max()).tolist(), strict=True)
    )
    return int(finite_distances.max()), len(finite_distances), centrality
