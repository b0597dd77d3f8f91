"""Join-based graph metrics: degree, density, triangle count and assortativity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.relational import append, lookup_join
from coplay.sources.storage import materialize

VERTEX_KEY = ["session", "pid"]
POOLED_SESSION = "All"


def filter_induced_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges whose endpoints are both in ``vertices``."""
    for endpoint in ("u", "v"):
        endpoint_ids = vertices.select("session", F.col("pid").alias(endpoint))
        edges = lookup_join(edges, endpoint_ids, ["session", endpoint], "left_semi")
    return edges.select("session", "u", "v", "copies")


def merge_session_graphs(edges: DataFrame, name: str = POOLED_SESSION) -> DataFrame:
    """Merge all session graphs into one. A player who appears in several sessions becomes a single vertex."""
    merged = edges.groupBy("u", "v").agg(*alias_columns(copies="sum(copies)"))
    return merged.select(F.lit(name).alias("session"), "u", "v", "copies")


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges, from ``pid`` to ``other``."""
    other_cols = [name for name in edges.columns if name not in ("u", "v")]
    return edges.selectExpr(*other_cols, "stack(2, u, v, v, u) AS (pid, other)")


def degrees(edges: DataFrame) -> DataFrame:
    """Compute ``degree`` (including parallel edges) and distinct ``neighbors`` for each non-isolated vertex."""
    return (
        to_directed_edges(edges)
        .groupBy(*VERTEX_KEY)
        .agg(*alias_columns(degree="sum(copies)", neighbors="count(*)"))
    )


def with_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the :func:`degrees` columns to the vertices, using 0 for isolated vertices."""
    return vertices.join(degrees(edges), VERTEX_KEY, "left").fillna(
        0, ["degree", "neighbors"]
    )


def compute_reciprocity(directed_edges: DataFrame) -> DataFrame:
    """Compute the fraction of distinct arcs from ``pid`` to ``other`` that are reciprocated, per session."""
    return (
        directed_edges.filter("pid <> other")
        .groupBy("session", F.least("pid", "other"), F.greatest("pid", "other"))
        .agg(*alias_columns(directions="int(max(pid < other)) + int(max(pid > other))"))
        .groupBy("session")
        .agg(
            *alias_columns(
                n_arcs="sum(directions)",
                reciprocity="2 * count_if(directions = 2) / sum(directions)",
            )
        )
    )


def graph_metrics(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute size, density, reciprocity, transitivity and degree assortativity for each graph with edges.

    ``vertices`` must come from :func:`with_degree`. Assortativity is a ratio of integers, which are
    summed as decimals so that rounding error cannot mask a graph with zero degree variance.
    """
    edges_with_degrees = edges
    for endpoint in ("u", "v"):
        endpoint_degrees = vertices.selectExpr(
            "session",
            f"pid AS {endpoint}",
            f"degree AS {endpoint}_degree",
            f"neighbors AS {endpoint}_neighbors",
        )
        edges_with_degrees = lookup_join(
            edges_with_degrees, endpoint_degrees, ["session", endpoint]
        )
    edges_with_degrees = materialize(edges_with_degrees, "graded-edges")

    decimal_type = "decimal(38,0)"
    return (
        append(
            vertices.select("session", "degree", "neighbors"),
            edges_with_degrees.select("session", "copies", "u_degree", "v_degree"),
            _count_triangles(edges_with_degrees),
        )
        .groupBy("session")
        .agg(
            *alias_columns(
                n_vertices="count(degree)",
                n_edges="sum(copies)",
                n_triangles="coalesce(sum(triangles), 0)",
                wedges="sum(double(neighbors) * (neighbors - 1) / 2)",
                squares=f"sum(CAST(degree AS {decimal_type}) * degree)",
                cubes=f"sum(CAST(degree AS {decimal_type}) * degree * degree)",
                products=f"sum(CAST(copies AS {decimal_type}) * u_degree * v_degree)",
            )
        )
        .filter("n_edges > 0")
        .selectExpr(
            "session",
            "n_vertices",
            "n_edges",
            "2 * n_edges / (double(n_vertices) * (n_vertices - 1)) AS edge_density",
            # Undirected edges are reciprocal by definition.
            "1D AS reciprocity",
            "n_triangles",
            "try_divide(3 * n_triangles, wedges) AS transitivity",
            """try_divide(double(4 * n_edges * products - squares * squares),
                double(2 * n_edges * cubes - squares * squares)) AS assortativity""",
        )
    )


def _count_triangles(edges_with_degrees: DataFrame) -> DataFrame:
    """Count each triangle once by orienting edges from low to high degree and intersecting adjacency lists.

    With m edges, no vertex has more than sqrt(2m) out-neighbours and hubs have almost none, which limits skew.
    """
    oriented_edges = edges_with_degrees.selectExpr(
        "session",
        "if(u_neighbors <= v_neighbors, u, v) AS low",
        "if(u_neighbors <= v_neighbors, v, u) AS high",
    )
    adjacency = oriented_edges.groupBy("session", "low").agg(
        *alias_columns(above="collect_list(high)")
    )
    low_adjacency = adjacency.filter("size(above) > 1").selectExpr(
        "session", "above AS above_low", "explode(above) AS high"
    )
    high_adjacency = adjacency.selectExpr(
        "session", "low AS high", "above AS above_high"
    )
    return lookup_join(low_adjacency, high_adjacency, ["session", "high"]).selectExpr(
        "session", "size(array_intersect(above_low, above_high)) AS triangles"
    )
