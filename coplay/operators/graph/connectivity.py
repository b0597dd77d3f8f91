"""Graph metrics that depend on entire connected components: diameter and eigenvector centrality.

Almost all sessions have a few dozen players and are processed in a single Spark task each. For larger
sessions, the breadth-first searches (BFS) are distributed across several tasks. A session that would
not fit in task memory is split into connected components, and components that are still too large
are processed with iterative joins. All strategies produce the same results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.graph import large_graphs, small_graphs
from coplay.operators.graph.large_graphs import COMPONENT_KEY
from coplay.operators.graph.structure import VERTEX_KEY
from coplay.operators.relational import append, lookup_join
from coplay.session import ship_to_executors
from coplay.sources.storage import materialize

# A task needs about 300 bytes of memory per edge.
MAX_TASK_EDGES = 1_000_000
# A graph's BFS sources are split across ceil(n_edges / EDGES_PER_SEARCH_TASK) tasks.
EDGES_PER_SEARCH_TASK = 25_000

# Relative tolerance for treating two eigenvalues as equal.
EIGENVALUE_TOLERANCE = 1e-10


def compute_session_diameters(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each graph's diameter (longest finite shortest path) and number of connected vertex pairs."""

    def compute_in_memory(
        sized_edges: DataFrame, group_key: Sequence[str]
    ) -> DataFrame:
        with_shard_count = sized_edges.withColumn(
            "n_shares", F.ceil(F.col("n_edges") / EDGES_PER_SEARCH_TASK)
        )
        replicated_edges = with_shard_count.withColumn(
            "share", F.expr("explode(sequence(0, n_shares - 1))")
        )
        diameter_fn = ship_to_executors(small_graphs.shared_graph_extent)
        return replicated_edges.groupBy(*group_key, "share").applyInArrow(
            diameter_fn, small_graphs.DIAMETER_SCHEMA
        )

    def compute_with_joins(oversized_edges: DataFrame) -> DataFrame:
        component_diameters = large_graphs.diameters(oversized_edges)
        return component_diameters.selectExpr(
            "session", "diameter", "size * (size - 1) DIV 2 AS connected_pairs"
        )

    partial_diameters = _dispatch_by_size(
        edges, max_task_edges, compute_in_memory, compute_with_joins
    )
    return partial_diameters.groupBy("session").agg(
        *alias_columns(
            diameter="int(max(diameter))", connected_pairs="sum(connected_pairs)"
        )
    )


def compute_eigenvector_loadings(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Compute each non-isolated vertex's ``loading`` and its component's largest ``eigenvalue``.

    The loading is the vertex's entry in the projection of the all-ones vector onto the component's
    leading eigenvector.
    """

    def compute_in_memory(
        sized_edges: DataFrame, group_key: Sequence[str]
    ) -> DataFrame:
        return sized_edges.groupBy(*group_key).applyInArrow(
            ship_to_executors(small_graphs.graph_loadings), small_graphs.LOADING_SCHEMA
        )

    loadings = _dispatch_by_size(
        edges, max_task_edges, compute_in_memory, large_graphs.leading_eigenvectors
    )
    return materialize(
        loadings.select(*VERTEX_KEY, "eigenvalue", "loading"), "loadings"
    )


def with_eigen_centrality(vertices: DataFrame, loadings: DataFrame) -> DataFrame:
    """Add each vertex's eigenvector centrality, scaled to [0, 1], and drop graphs with no edges.

    Centrality is nonzero only in components whose eigenvalue equals the largest in their graph.
    """
    eigenvalue_thresholds = loadings.groupBy("session").agg(
        *alias_columns(top=f"max(eigenvalue) * (1 - {EIGENVALUE_TOLERANCE}D)")
    )
    leading_loadings = lookup_join(
        loadings, eigenvalue_thresholds, ["session"], salt_by=["pid"]
    ).filter("eigenvalue >= top")
    max_loadings = leading_loadings.groupBy("session", "top").agg(
        *alias_columns(peak="max(loading)")
    )
    return lookup_join(
        vertices.join(loadings, VERTEX_KEY, "left"),
        max_loadings,
        ["session"],
        salt_by=["pid"],
    ).selectExpr(
        *vertices.columns,
        # Round so that vertices in symmetric positions get exactly equal values.
        "if(eigenvalue >= top, round(loading / peak, 12), 0) AS eigen_centrality",
    )


def _dispatch_by_size(
    edges: DataFrame,
    max_edges: int,
    compute_in_memory: Callable[[DataFrame, Sequence[str]], DataFrame],
    compute_with_joins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    small_sessions, large_sessions = _split_by_size(edges, ["session"], max_edges)
    if large_sessions is None:
        return compute_in_memory(small_sessions, ["session"])
    labelled_edges = materialize(
        large_graphs.label_components(large_sessions), "components"
    )
    small_components, large_components = _split_by_size(
        labelled_edges, COMPONENT_KEY, max_edges
    )
    results = [
        compute_in_memory(small_sessions, ["session"]),
        compute_in_memory(small_components, COMPONENT_KEY),
    ]
    return (
        append(*results)
        if large_components is None
        else append(*results, compute_with_joins(large_components))
    )


def _split_by_size(
    edges: DataFrame, group_key: Sequence[str], max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges of groups within ``max_edges``, with ``n_edges`` added, and the rest (None if empty)."""
    edge_counts = edges.groupBy(*group_key).agg(*alias_columns(n_edges="count(*)"))
    largest_count = edge_counts.agg(F.max("n_edges")).first()[0] or 0
    if largest_count <= min(max_edges, EDGES_PER_SEARCH_TASK):
        return edges.withColumn("n_edges", F.lit(largest_count)), None
    sized_edges = lookup_join(edges, edge_counts, group_key, salt_by=["u", "v"])
    oversized_edges = sized_edges.filter(F.col("n_edges") > max_edges).drop("n_edges")
    return sized_edges.filter(F.col("n_edges") <= max_edges), (
        materialize(oversized_edges, "large-graphs")
        if largest_count > max_edges
        else None
    )
