"""In-memory distance and leading eigenvector algorithms for one graph, using memory linear in its edge count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DIAMETER_SCHEMA = "session string, diameter bigint, connected_pairs bigint"
LOADING_SCHEMA = "session string, pid string, eigenvalue double, loading double"

SOURCES_AT_ONCE = 256
MAX_DENSE_VERTICES = 200
RESIDUAL_TOLERANCE = 1e-13


class Graph:
    """Compressed sparse row (CSR) adjacency lists: vertex v's arcs are at ``starts[v]:starts[v + 1]``."""

    def __init__(self, edges: pa.Table) -> None:
        encoded_vertices = pa.concat_arrays(
            [*edges["u"].chunks, *edges["v"].chunks]
        ).dictionary_encode()
        self.names = encoded_vertices.dictionary
        self.size = len(encoded_vertices.dictionary)
        tails = encoded_vertices.indices.to_numpy()
        order = np.argsort(tails)
        self.tails = tails[order]
        self.heads = np.roll(tails, len(edges))[order]
        self.copies = np.tile(edges["copies"].to_numpy(), 2)[order].astype(float)
        self.starts = np.searchsorted(self.tails, np.arange(self.size + 1))

    def arcs_of(self, vertices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outgoing arc indices of ``vertices``, in input order, and each vertex's out-degree."""
        degrees = self.starts[vertices + 1] - self.starts[vertices]
        return (
            np.arange(degrees.sum())
            + np.repeat(self.starts[vertices + 1] - degrees.cumsum(), degrees),
            degrees,
        )

    def components(self) -> np.ndarray:
        """Label each vertex with the smallest vertex index in its connected component."""
        roots = np.arange(self.size)
        while (roots[self.tails] != roots[self.heads]).any():
            np.minimum.at(roots, roots[self.tails], roots[self.heads])
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        return roots

    def levels(
        self, sources: np.ndarray, search_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Run a bit-parallel BFS with one bit per search ID, yielding the combined frontier at each level."""
        visited = np.zeros((self.size, search_ids.max() // 64 + 1), np.int64)
        visited[sources, search_ids // 64] = 1 << (search_ids % 64)
        frontier = sources
        frontier_bits = visited[sources]
        while len(frontier):
            yield frontier
            arcs, degrees = self.arcs_of(frontier)
            order = np.argsort(self.heads[arcs])
            neighbours = self.heads[arcs[order]]
            group_starts = np.flatnonzero(
                np.append(True, neighbours[1:] != neighbours[:-1])
            )
            frontier_indices = np.repeat(np.arange(len(frontier)), degrees)[order]
            frontier_bits = (
                np.bitwise_or.reduceat(frontier_bits[frontier_indices], group_starts)
                & ~visited[neighbours[group_starts]]
            )
            has_new_bits = frontier_bits.any(axis=1)
            frontier = neighbours[group_starts][has_new_bits]
            frontier_bits = frontier_bits[has_new_bits]
            visited[frontier] |= frontier_bits

    def distances(self, sources: np.ndarray) -> np.ndarray:
        """Return each vertex's distance from the nearest source."""
        distances = np.zeros(self.size, np.int64)
        for distance, frontier in enumerate(
            self.levels(sources, np.zeros_like(sources))
        ):
            distances[frontier] = distance
        return distances


def compute_partial_diameter(edges: pa.Table) -> pa.Table:
    """Compute the longest shortest path from this task's shard of the BFS sources (``share`` of ``n_shares``).

    Sources are processed in descending order of distance from their component's centre. Two vertices
    within distance d of the centre are at most 2d apart, so the search terminates as soon as the
    diameter's lower bound reaches 2d.
    """
    graph = Graph(edges)
    shard_index = edges["share"][0].as_py()
    n_shards = edges["n_shares"][0].as_py()
    components = graph.components()
    diameter = 0
    sources = np.arange(graph.size)
    depths = np.full(graph.size, graph.size)
    if graph.size > SOURCES_AT_ONCE:
        first_sweep_distances = graph.distances(
            _argmax_by_component(graph.distances(np.unique(components)), components)
        )
        second_sweep_distances = graph.distances(
            _argmax_by_component(first_sweep_distances, components)
        )
        depths = graph.distances(
            _argmax_by_component(
                -np.maximum(first_sweep_distances, second_sweep_distances), components
            )
        )
        diameter = second_sweep_distances.max()
        sources = np.argsort(-depths, kind="stable")
    sources = sources[shard_index::n_shards]
    while len(sources) and 2 * depths[sources[0]] > diameter:
        batch, sources = sources[:SOURCES_AT_ONCE], sources[SOURCES_AT_ONCE:]
        diameter = max(
            diameter, sum(1 for _ in graph.levels(batch, np.arange(len(batch)))) - 1
        )
    component_sizes = np.bincount(components)
    connected_pairs = (
        component_sizes @ (component_sizes - 1) // 2 if shard_index == 0 else 0
    )
    return pa.table(
        {
            "session": edges["session"][:1],
            "diameter": [int(diameter)],
            "connected_pairs": [int(connected_pairs)],
        }
    )


def shared_graph_extent(edges: pa.Table) -> pa.Table:
    """Run :func:`compute_partial_diameter`, sorting the edges first if several tasks share the graph.

    Those tasks must assign the same vertex indices regardless of input row order.
    """
    is_shared = edges["n_shares"][0].as_py() > 1
    return compute_partial_diameter(
        edges.sort_by([("u", "ascending"), ("v", "ascending")]) if is_shared else edges
    )


def graph_loadings(edges: pa.Table) -> pa.Table:
    """Compute the rows of :func:`coplay.operators.graph.connectivity.compute_eigenvector_loadings` for one graph."""
    graph = Graph(edges)
    components = graph.components()
    sorted_vertices = np.argsort(components, kind="stable")
    eigenvalues = np.empty(graph.size)
    loadings = np.empty(graph.size)
    for members in np.split(
        sorted_vertices, np.flatnonzero(np.diff(components[sorted_vertices])) + 1
    ):
        arcs, degrees = graph.arcs_of(members)
        eigenvalue, eigenvector = _compute_leading_eigenpair(
            degrees, np.searchsorted(members, graph.heads[arcs]), graph.copies[arcs]
        )
        eigenvalues[members], loadings[members] = eigenvalue, np.abs(
            eigenvector * eigenvector.sum()
        )
    session = pa.repeat(edges["session"][0], graph.size)
    return pa.table(
        {
            "session": session,
            "pid": graph.names,
            "eigenvalue": eigenvalues,
            "loading": loadings,
        }
    )


def best_combination(sums: pa.Array) -> pa.Array:
    """Apply :func:`_rayleigh_ritz` to each row of two flattened 3x3 matrices.

    Each output row holds the three weights followed by the Rayleigh quotient.
    """
    solutions = (
        _rayleigh_ritz(*np.reshape(row, (2, 3, 3))) for row in sums.to_pylist()
    )
    return pa.array(
        [[*weights, quotient] for weights, quotient in solutions],
        pa.list_(pa.float64()),
    )


def _argmax_by_component(values: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Return the vertex with the largest value in each component."""
    order = np.lexsort((-values, components))
    return order[np.unique(components[order], return_index=True)[1]]


def _compute_leading_eigenpair(
    degrees: np.ndarray, heads: np.ndarray, copies: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a component's largest eigenvalue and unit eigenvector, using a dense solver if small, else LOBPCG."""
    n_vertices = len(degrees)
    if n_vertices <= MAX_DENSE_VERTICES:
        adjacency = np.zeros((n_vertices, n_vertices))
        adjacency[np.repeat(np.arange(n_vertices), degrees), heads] = copies
        eigenvalues, eigenvectors = np.linalg.eigh(adjacency)
        return eigenvalues[-1], eigenvectors[:, -1]

    row_offsets = degrees.cumsum() - degrees

    def multiply_by_adjacency(vectors: np.ndarray) -> np.ndarray:
        return np.add.reduceat(vectors[..., heads] * copies, row_offsets, axis=-1)

    eigenvector = np.ones(n_vertices)
    search_direction = np.zeros(n_vertices)
    while True:
        eigenvector /= np.linalg.norm(eigenvector)
        adjacency_product = multiply_by_adjacency(eigenvector)
        eigenvalue = eigenvector @ adjacency_product
        residual = adjacency_product - eigenvalue * eigenvector
        if (
            np.linalg.norm(residual - (residual @ eigenvector) * eigenvector)
            <= RESIDUAL_TOLERANCE * eigenvalue
        ):
            return eigenvalue, eigenvector
        subspace = np.stack([eigenvector, residual, search_direction])
        # Shift by the current eigenvalue estimate so small improvements are not lost to rounding error.
        shifted_products = np.vstack(
            [residual, multiply_by_adjacency(subspace[1:]) - eigenvalue * subspace[1:]]
        )
        weights, _ = _rayleigh_ritz(
            subspace @ subspace.T, subspace @ shifted_products.T
        )
        eigenvector = weights @ subspace
        search_direction = weights[1:] @ subspace[1:]


def _rayleigh_ritz(
    gram: np.ndarray, projected_adjacency: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights of the unit-norm linear combination with the largest Rayleigh quotient, and that quotient.

    ``gram`` holds the inner products of the vectors being combined, and ``projected_adjacency`` holds
    their inner products under the adjacency operator.
    """
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_independent = gram_eigenvalues > 1e-10
    basis = (
        gram_eigenvectors[:, is_independent]
        / np.sqrt(gram_eigenvalues[is_independent])
        / norms[:, None]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ (projected_adjacency + projected_adjacency.T) @ basis / 2
    )
    return basis @ eigenvectors[:, -1], eigenvalues[-1]
