"""Small gradient-boosted classifiers, trained on a bounded sample and compiled to SQL for scoring.

A fitted model is a sum of nested ``if`` expressions. Spark evaluates it like any other column
expression, including on array elements, so scoring needs neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from coplay.functions.expressions import double_literal

MAX_THRESHOLDS = 64
L2_REGULARIZATION = 1.0
MIN_GAIN = 0.05


@dataclass(frozen=True)
class SplitNode:
    """An internal decision tree node. Each child is another node or a leaf value in log odds."""

    feature: int
    threshold: float
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over named features that predicts log odds as ``shift + scale * sum(tree outputs)``."""

    features: tuple[str, ...]
    trees: tuple[SplitNode | float, ...]
    scale: float = 1.0
    shift: float = 0.0

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        return self.shift + self.scale * sum(
            _predict(tree, samples) for tree in self.trees
        )

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(samples))

    def sql(self, prefix: str = "") -> str:
        """Return a SQL expression for the log odds, prepending ``prefix`` to each feature name."""

        def tree_to_sql(tree: SplitNode | float) -> str:
            if not isinstance(tree, SplitNode):
                return double_literal(self.scale * tree)
            condition = f"{prefix}{self.features[tree.feature]} <= {double_literal(tree.threshold)}"
            return f"if({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

        return " + ".join([double_literal(self.shift), *map(tree_to_sql, self.trees)])

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated on held-out samples using Platt scaling (Platt, 1999).

        Label smoothing and an L2 penalty towards the identity transform keep the coefficients
        finite even if the samples are few or perfectly separable.
        """
        n_positives = labels.sum()
        targets = np.where(
            labels,
            (n_positives + 1) / (n_positives + 2),
            1 / (len(labels) - n_positives + 2),
        )
        design = np.column_stack([self.log_odds(samples), np.ones(len(samples))])
        coef = identity_coef = np.array([1.0, 0.0])

        def loss(coef: np.ndarray) -> float:
            log_loss = np.logaddexp(0, design @ coef) - targets * (design @ coef)
            return (
                log_loss.sum()
                + L2_REGULARIZATION * np.sum((coef - identity_coef) ** 2) / 2
            )

        while True:
            probs = _sigmoid(design @ coef)
            hessian = design.T * (
                probs * (1 - probs)
            ) @ design + L2_REGULARIZATION * np.eye(2)
            step = np.linalg.solve(
                hessian,
                design.T @ (probs - targets)
                + L2_REGULARIZATION * (coef - identity_coef),
            )
            while loss(coef - step) > loss(coef):
                step /= 2
            coef = coef - step
            if np.abs(step).max() < 1e-6:
                return replace(
                    self,
                    scale=self.scale * coef[0],
                    shift=self.shift * coef[0] + coef[1],
                )


def fit_boosted_trees(
    features: Sequence[str],
    samples: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees sequentially using the gradient and Hessian of the logistic loss (Friedman, 2001)."""
    thresholds = [_compute_bin_thresholds(column) for column in samples.T]
    bins = np.array(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(thresholds, samples.T, strict=True)
        ]
    )

    def build_tree(
        indices: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth_left: int
    ) -> SplitNode | float:
        gain, feature, split_bin = _find_best_split(
            bins[:, indices], grad[indices], hess[indices]
        )
        if not depth_left or gain < MIN_GAIN:
            return float(
                -learning_rate
                * grad[indices].sum()
                / (hess[indices].sum() + L2_REGULARIZATION)
            )
        is_low = bins[feature, indices] <= split_bin
        children = (
            build_tree(indices[mask], grad, hess, depth_left - 1)
            for mask in (is_low, ~is_low)
        )
        return SplitNode(feature, float(thresholds[feature][split_bin]), *children)

    trees: list[SplitNode | float] = [
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    ]
    log_odds = np.full(len(labels), trees[0])
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        trees.append(
            build_tree(
                np.arange(len(labels)), probs - labels, probs * (1 - probs), depth
            )
        )
        log_odds += _predict(trees[-1], samples)
    return BoostedTrees(tuple(features), tuple(trees))


def threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest decision threshold of at least 0.5 that achieves ``precision``, or 1.0 if none does."""
    for threshold in np.unique([0.5, *probabilities[probabilities > 0.5]]):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            return float(threshold)
    return 1.0


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced ranks and at the widest gaps."""
    values = np.unique(column)
    gaps = np.diff(values)
    spaced_indices = np.linspace(
        0, len(gaps) - 1, min(len(gaps), MAX_THRESHOLDS)
    ).astype(int)
    indices = np.union1d(spaced_indices, np.argsort(gaps)[-MAX_THRESHOLDS // 4 :])
    return values[indices] + gaps[indices] / 2


def _find_best_split(
    bins: np.ndarray, grad: np.ndarray, hess: np.ndarray
) -> tuple[float, int, int]:
    """Return the best split as ``(gain, feature index, last bin of the low child)``."""

    def score(grad_sums: np.ndarray, hess_sums: np.ndarray) -> np.ndarray:
        return grad_sums**2 / (hess_sums + L2_REGULARIZATION)

    best_split = (0.0, 0, 0)
    for feature, column in enumerate(bins):
        grad_sums, hess_sums = (
            np.bincount(column, grad).cumsum(),
            np.bincount(column, hess).cumsum(),
        )
        if len(grad_sums) > 1:
            split_scores = score(grad_sums, hess_sums) + score(
                grad_sums[-1] - grad_sums, hess_sums[-1] - hess_sums
            )
            split_bin = int(split_scores[:-1].argmax())
            best_split = max(
                best_split,
                (
                    float(split_scores[split_bin] - split_scores[-1]) / 2,
                    feature,
                    split_bin,
                ),
            )
    return best_split


def _predict(tree: SplitNode | float, samples: np.ndarray) -> np.ndarray:
    if not isinstance(tree, SplitNode):
        return np.full(len(samples), tree)
    is_low = samples[:, tree.feature] <= tree.threshold
    return np.where(is_low, _predict(tree.low, samples), _predict(tree.high, samples))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
