"""Iterative join-based algorithms for graphs too large for a single task.

State is stored per vertex, never per vertex pair. It is checkpointed to shared storage after every
iteration, so losing an executor costs at most one iteration. Each iteration processes all components.
"""

from __future__ import annotations

from functools import partial
from itertools import count, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.graph.small_graphs import best_combination
from coplay.operators.graph.structure import to_directed_edges
from coplay.operators.ordering import with_row_numbers
from coplay.operators.relational import append, lookup_join
from coplay.session import ship_to_executors
from coplay.sources.storage import (
    IterationCheckpointer,
    materialize,
    materialize_result,
    create_scratch_folder,
)

COMPONENT_KEY = ["session", "component"]
COMPONENT_VERTEX_KEY = [*COMPONENT_KEY, "pid"]

SOURCES_PER_BFS_BATCH = 1024
EIGEN_TOLERANCE = 1e-11


def label_components(edges: DataFrame) -> DataFrame:
    """Label each edge with its connected ``component``, identified by the component's smallest vertex.

    Uses the alternating large-star and small-star contraction of Kiveris et al. (2014), whose
    iteration count grows with the logarithm of a component's size rather than with its diameter.
    """
    checkpointer = IterationCheckpointer("stars")
    contracted_edges = edges.select("session", "u", "v")
    while not _is_star_forest(contracted_edges):
        neighbours = _with_smallest_neighbour(to_directed_edges(contracted_edges))
        large_star = neighbours.filter("other > pid").selectExpr(
            "session", "other AS pid", "hub AS other"
        )
        small_star = _with_smallest_neighbour(large_star.distinct()).selectExpr(
            "session", "hub AS u", "if(other = hub, pid, other) AS v"
        )
        contracted_edges = checkpointer.save(small_star.distinct())
    component_labels = contracted_edges.selectExpr("session", "v", "u AS component")
    return lookup_join(edges, component_labels, ["session", "v"])


def diameters(
    edges: DataFrame, sources_per_sweep: int = SOURCES_PER_BFS_BATCH
) -> DataFrame:
    """Compute the exact diameter and size of each labelled component.

    BFS sources are processed in descending order of distance from a central vertex. Two vertices
    within distance d of the centre are at most 2d apart, so the search terminates as soon as the
    diameter's lower bound reaches 2d (Crescenzi et al., 2013).
    """
    directed_edges = to_directed_edges(edges)
    centres = (
        directed_edges.groupBy(*COMPONENT_VERTEX_KEY)
        .count()
        .groupBy(*COMPONENT_KEY)
        .agg(*alias_columns(pid="max_by(pid, struct(count, pid))", position="0L"))
    )
    centre_distances = _multi_source_bfs(directed_edges, centres).selectExpr(
        *COMPONENT_VERTEX_KEY, "distance", "-distance AS closeness"
    )
    ranked_sources = materialize(
        with_row_numbers(centre_distances, ["closeness", "pid"], by=COMPONENT_KEY),
        "sources",
    )

    def update_lower_bounds(lower_bounds: DataFrame, sources: DataFrame) -> DataFrame:
        distances = _multi_source_bfs(directed_edges, sources).selectExpr(
            *COMPONENT_KEY, "distance AS diameter"
        )
        return (
            append(lower_bounds, distances)
            .groupBy(*COMPONENT_KEY)
            .agg(*alias_columns(diameter="max(diameter)", size="max(size)"))
        )

    lower_bounds = ranked_sources.groupBy(*COMPONENT_KEY).agg(
        *alias_columns(diameter="max(distance)", size="count(*)")
    )
    for offset in count(0, sources_per_sweep):
        batch = ranked_sources.filter(
            F.col("position").between(offset, offset + sources_per_sweep - 1)
        )
        sources = batch.join(lower_bounds, COMPONENT_KEY).filter(
            "2 * distance > diameter"
        )
        if sources.isEmpty():
            return lower_bounds
        lower_bounds = materialize_result(
            edges.sparkSession,
            partial(update_lower_bounds, lower_bounds, sources),
            "diameters",
        )


def leading_eigenvectors(edges: DataFrame) -> DataFrame:
    """Compute each labelled component's largest ``eigenvalue`` and the ``loading`` of each of its vertices.

    Uses LOBPCG (Knyazev, 2001): each iteration takes the optimal linear combination of the current
    vector ``x``, its residual ``r`` and the previous search direction ``p``. Columns prefixed with
    ``a`` hold the vector's product with the adjacency matrix. Unlike power iteration, LOBPCG handles
    bipartite graphs and a small gap between the two largest eigenvalues.
    """
    directed_edges = to_directed_edges(edges)
    rayleigh_ritz_udf = F.arrow_udf(
        ship_to_executors(best_combination), "array<double>"
    )
    inner_products = [
        f"sum({a} * {prefix}{b})"
        for prefix in ("", "a")
        for a, b in product("xrp", repeat=2)
    ]
    vector_checkpointer = IterationCheckpointer("vectors")
    weight_checkpointer = IterationCheckpointer("weights")

    vectors = (
        directed_edges.groupBy(*COMPONENT_VERTEX_KEY)
        .agg(*alias_columns(ax="double(sum(copies))"))
        .selectExpr(
            *COMPONENT_VERTEX_KEY,
            "1D AS x",
            "ax",
            "ax AS r",
            "0D AS p",
            "0D AS ap",
            "0D AS eigenvalue",
        )
    )
    while True:
        residual_product = (
            lookup_join(
                directed_edges,
                vectors.select(*COMPONENT_VERTEX_KEY, "r"),
                COMPONENT_VERTEX_KEY,
            )
            .groupBy(*COMPONENT_KEY, F.col("other").alias("pid"))
            .agg(*alias_columns(ar="sum(copies * r)"))
        )
        vectors = vector_checkpointer.save(
            vectors.join(residual_product, COMPONENT_VERTEX_KEY)
        )
        component_totals = vectors.groupBy(*COMPONENT_KEY).agg(
            *alias_columns(
                sums=f"array({', '.join(inner_products)})",
                mass="sum(x)",
                settled=f"sqrt(sum(r * r)) <= {EIGEN_TOLERANCE} * max(eigenvalue)",
            )
        )
        weights = weight_checkpointer.save(
            component_totals.withColumn("w", rayleigh_ritz_udf("sums")).drop("sums")
        )
        vectors_with_weights = lookup_join(
            vectors, weights, COMPONENT_KEY, salt_by=["pid"]
        )
        if weights.filter("NOT settled").isEmpty():
            return vectors_with_weights.selectExpr(
                *COMPONENT_VERTEX_KEY, "eigenvalue", "abs(x * mass) AS loading"
            )
        vectors = _apply_component_weights(vectors_with_weights)


def _apply_component_weights(vectors_with_weights: DataFrame) -> DataFrame:
    """Update the vectors with each component's weights ``w``; converged components keep their eigenpair."""
    return (
        vectors_with_weights.withColumn(
            "w", F.expr("if(settled, array(1D, 0D, 0D, eigenvalue), w)")
        )
        .selectExpr(
            *COMPONENT_VERTEX_KEY,
            "w[0] * x + w[1] * r + w[2] * p AS x",
            "w[0] * ax + w[1] * ar + w[2] * ap AS ax",
            "w[1] * r + w[2] * p AS p",
            "w[1] * ar + w[2] * ap AS ap",
            "w[3] AS eigenvalue",
        )
        .withColumn("r", F.expr("ax - eigenvalue * x"))
    )


def _multi_source_bfs(directed_edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a bit-parallel breadth-first search from many sources, packing 64 sources into each ``word``.

    Returns a row for each vertex, word and ``distance`` at which any of the word's sources first
    reaches the vertex. An edge can lead back at most one level, so each iteration reads only the last
    two frontiers and writes only the next one.
    """
    frontiers_dir = create_scratch_folder(directed_edges.sparkSession, "frontiers")
    frontier = sources.selectExpr(
        *COMPONENT_VERTEX_KEY,
        "position DIV 64 AS word",
        "shiftleft(1L, int(position % 64)) AS fresh",
        "0L AS distance",
    )
    reader = directed_edges.sparkSession.read.schema(frontier.schema)
    recent_frontiers = []
    for distance in count(1):
        level_path = (frontiers_dir / f"level-{distance}").path
        frontier.write.parquet(level_path)
        recent_frontiers = [*recent_frontiers[-1:], reader.parquet(level_path)]
        if recent_frontiers[-1].isEmpty():
            return reader.parquet(frontiers_dir.path, recursiveFileLookup=True)
        messages = lookup_join(
            directed_edges, recent_frontiers[-1], COMPONENT_VERTEX_KEY
        ).selectExpr(*COMPONENT_KEY, "other AS pid", "word", "fresh AS arriving")
        aggregates = alias_columns(
            fresh="bit_or(arriving) & ~coalesce(bit_or(fresh), 0)",
            distance=f"{distance}L",
        )
        frontier = (
            append(*recent_frontiers, messages)
            .groupBy(*COMPONENT_VERTEX_KEY, "word")
            .agg(*aggregates)
            .filter("fresh <> 0")
        )


def _with_smallest_neighbour(directed_edges: DataFrame) -> DataFrame:
    """Add ``hub`` to each directed edge: the minimum of its source vertex and that vertex's neighbours."""
    min_neighbours = directed_edges.groupBy("session", "pid").agg(
        *alias_columns(hub="least(pid, min(other))")
    )
    return lookup_join(directed_edges, min_neighbours, ["session", "pid"])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has exactly one neighbour."""
    edges_by_vertex = to_directed_edges(edges).groupBy("session", "pid")
    return (
        edges_by_vertex.agg(*alias_columns(loose="max(other < pid) AND count(*) > 1"))
        .filter("loose")
        .isEmpty()
    )
