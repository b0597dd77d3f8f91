"""Learn a vector space partitioning from the k-NN graph of a bounded sample (Dong et al., 2020)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Maximum number of vertices in a partition, as a multiple of the average.
MAX_IMBALANCE = 1.05
SMOOTHING_STEPS, REFINING_STEPS = 60, 30
HIDDEN_UNITS = 128
TRAINING_STEPS = 1000
BATCH_ROWS = 256
LEARNING_RATE = 0.01


@dataclass(frozen=True)
class Router:
    """A neural network with one hidden layer that predicts which partitions hold a vector's neighbours."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @property
    def dimension(self) -> int:
        return len(self.hidden_weights)

    @property
    def n_parts(self) -> int:
        return len(self.output_bias)

    def rank_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -self.layers(_normalize_vectors(vectors))[1], axis=1, kind="stable"
        )

    def layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias


def balanced_partition(
    neighbours: np.ndarray, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each vertex to a partition, keeping partition sizes balanced and the edge cut small.

    Row v of ``neighbours`` lists the neighbours of vertex v. The graph is split by recursive spectral
    bisection, then refined by moving vertices to the partition that holds most of their neighbours.
    """
    n_vertices, degree = neighbours.shape
    edges = np.stack([np.repeat(np.arange(n_vertices), degree), neighbours.ravel()])
    edges = np.hstack([edges, edges[::-1]])
    part_ids = _bisect(edges, n_vertices, n_parts, rng)
    capacity = math.ceil(MAX_IMBALANCE * n_vertices / n_parts)
    for _ in range(REFINING_STEPS if edges.size else 0):
        edge_counts = np.bincount(
            edges[0] * n_parts + part_ids[edges[1]], minlength=n_vertices * n_parts
        )
        edge_counts = edge_counts.reshape(n_vertices, n_parts)
        targets = edge_counts.argmax(axis=1)
        gains = edge_counts.max(axis=1) - edge_counts[np.arange(n_vertices), part_ids]
        # Only a random half may move per step, so that neighbours do not oscillate between partitions.
        candidates = np.flatnonzero((gains > 0) & (rng.random(n_vertices) < 0.5))
        candidates = candidates[np.lexsort((-gains[candidates], targets[candidates]))]
        rank_in_target = np.arange(len(candidates)) - np.searchsorted(
            targets[candidates], targets[candidates]
        )
        free_capacity = capacity - np.bincount(part_ids, minlength=n_parts)
        accepted = candidates[rank_in_target < free_capacity[targets[candidates]]]
        part_ids[accepted] = targets[accepted]
    return part_ids


def train_router(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    part_ids: np.ndarray,
    n_parts: int,
    rng: np.random.Generator,
) -> Router:
    """Train a router with Adam on soft labels: the partition distribution of each vertex and its neighbours."""
    inputs = _normalize_vectors(vectors)
    dimension = vectors.shape[1]
    neighbourhood_parts = np.column_stack([part_ids, part_ids[neighbours]])
    targets = np.zeros((len(vectors), n_parts))
    np.add.at(
        targets,
        (np.arange(len(vectors))[:, None], neighbourhood_parts),
        1 / neighbourhood_parts.shape[1],
    )
    params = [
        rng.normal(0, dimension**-0.5, (dimension, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros((HIDDEN_UNITS, n_parts)),
        np.zeros(n_parts),
    ]
    router = Router(*params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1 if n_parts > 1 else 0):
        batch = rng.integers(len(inputs), size=BATCH_ROWS)
        hidden, logits = router.layers(inputs[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        logit_grad = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        ) / BATCH_ROWS
        hidden_grad = (logit_grad @ router.output_weights.T) * (hidden > 0)
        grads = [
            inputs[batch].T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * math.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return router


def _bisect(
    edges: np.ndarray, n_vertices: int, n_parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph along its Fiedler vector, approximated by repeated neighbour averaging."""
    part_ids = np.zeros(n_vertices, np.int64)
    if n_parts == 1 or not n_vertices:
        return part_ids
    degrees = np.bincount(edges[0], minlength=n_vertices) + 1
    fiedler = rng.normal(size=n_vertices)
    for _ in range(SMOOTHING_STEPS):
        fiedler = (
            fiedler
            + (fiedler + np.bincount(edges[0], fiedler[edges[1]], n_vertices)) / degrees
        )
        fiedler = (fiedler - fiedler.mean()) / (fiedler.std() or 1)
    n_left_parts = n_parts // 2
    is_left = np.argsort(np.argsort(fiedler)) < n_vertices * n_left_parts // n_parts
    for mask, offset, n_subparts in (
        (is_left, 0, n_left_parts),
        (~is_left, n_left_parts, n_parts - n_left_parts),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        part_ids[mask] = offset + _bisect(
            subgraph_edges, int(mask.sum()), n_subparts, rng
        )
    return part_ids


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit RMS. A query's magnitude does not affect its nearest neighbours."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.mean(vectors**2, axis=1, keepdims=True))
