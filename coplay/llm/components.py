"""Connected components of a graph whose vertices are document ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.operators.relational import lookup_join
from coplay.sources.storage import IterationCheckpointer

EDGE_SCHEMA = "doc_id long, root long"
MAX_LINKS_AT_ONCE = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, root)`` for every non-root vertex, where ``root`` is its component's smallest id.

    ``edges_df`` has the same two columns and is treated as undirected. Each task first merges a
    bounded number of edges without a shuffle, which resolves components whose edges are co-located.
    Each iteration then repoints every edge to its root's root (pointer jumping) and merges the
    edges within each partition. Edges are partitioned by their larger endpoint, so the centre of
    a star never becomes a hot key.
    """
    checkpointer = IterationCheckpointer("components")
    endpoint_cols = F.greatest("doc_id", "root").alias("doc_id"), F.least(
        "doc_id", "root"
    ).alias("root")
    oriented_df = checkpointer.save(
        edges_df.filter("doc_id != root").select(*endpoint_cols)
    )
    forest_df = checkpointer.save(
        oriented_df.coalesce(oriented_df.count() // MAX_LINKS_AT_ONCE + 1).mapInArrow(
            _merge_edge_batches, EDGE_SCHEMA
        )
    )
    while not _is_star_forest(forest_df):
        parents_df = forest_df.groupBy(F.col("doc_id").alias("root")).agg(
            F.min("root").alias("above")
        )
        compressed_df = lookup_join(forest_df, parents_df, ["root"], "left").selectExpr(
            "doc_id", "nvl(above, root) AS root"
        )
        partitioned_df = compressed_df.repartition("doc_id").sortWithinPartitions(
            "doc_id"
        )
        forest_df = checkpointer.save(
            partitioned_df.mapInArrow(_merge_edge_batches, EDGE_SCHEMA)
        )
    return forest_df


def compute_star_edges(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one edge from each non-root vertex to its component's root, sorted by vertex id."""
    ids, endpoints = np.unique(np.concatenate([one, other]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids != ids[roots]
    return pa.record_batch(
        {"doc_id": ids[is_non_root], "root": ids[roots][is_non_root]}
    )


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return compute_star_edges(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            )
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(pa.record_batch(batch.columns, names=batch.schema.names))
        if sum(map(len, buffer)) >= MAX_LINKS_AT_ONCE:
            # Carry over the last vertex: with sorted input, it may have more edges in the next batch.
            star_edges = merge(buffer)
            yield star_edges.slice(0, len(star_edges) - 1)
            buffer = [star_edges.slice(len(star_edges) - 1)]
    if buffer:
        yield merge(buffer)


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Check that every vertex has at most one root and that no root has a root of its own."""
    endpoints_df = forest_df.selectExpr(
        "stack(2, doc_id, true, root, false) AS (vertex, has_root)"
    )
    vertices_df = endpoints_df.groupBy("vertex").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("unsettled")
    )
    return vertices_df.filter("unsettled").count() == 0
