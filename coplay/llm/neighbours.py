"""Approximate nearest neighbour search by inner product, using learned partitions.

The k-NN graph of a sample is split into balanced partitions, and a small classifier learns that split.
It assigns each row to its most probable partition and routes each query to its top few partitions,
where the rows are scored exactly. The number of probes needed depends on how clustered the vectors
are, so it is calibrated against brute force instead of being fixed.

Each partition's rows and queries are hashed into blocks of bounded size. A task joins one block of
each, so skew, such as one vector making up a third of the table or the queries, only adds more tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay import DEFAULT_SEED
from coplay.functions.expressions import nested_literal
from coplay.llm.columns import sample_by_hash
from coplay.llm.partitioning import Router, balanced_partition, train_router
from coplay.llm.vectors import MATCH_SCHEMA, to_padded_matrix, find_top_k_matches
from coplay.operators.relational import append, keep_first
from coplay.sources.storage import materialize, scratch_scope

BLOCK_ROWS = 8192
MIN_SAMPLE_PER_PART = 16


@dataclass(frozen=True)
class PartitionIndex:
    """A materialized table of ``vec_id``, ``vector`` and ``part``, and the router that assigned the partitions."""

    rows: DataFrame
    router: Router
    block_rows: int = BLOCK_ROWS

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        ``queries`` comes from :func:`select_valid_vectors`, and a query never matches the row with its own
        id. Scores are exact inner products in double precision, and ties go to the smaller id. A query
        probes ``n_probes`` partitions, or more if those contain too few rows, so it returns fewer
        than ``k`` matches only if the index has no more.
        """
        row_counts = _count_rows_per_partition(self.rows)
        part_sizes = np.array(
            [row_counts.get(part, 0) for part in range(self.router.n_parts)]
        )
        routed = materialize(
            _route_to_partitions(queries, self.router, n_probes, part_sizes, k + 1),
            "routed-queries",
        )
        probes = routed.select("vec_id", "vector", F.explode("parts").alias("part"))
        return _search_partitions(
            probes, self.rows, k, self.router.dimension, self.block_rows
        )

    def recall_curve(
        self, queries: DataFrame, k: int, n_queries: int = 512, seed: int = DEFAULT_SEED
    ) -> np.ndarray:
        """Return recall@k after probing the first 1, 2, ... partitions.

        Ground truth comes from a brute-force search of all rows for a deterministic sample of ``n_queries``.
        """
        hits = np.zeros(self.router.n_parts)
        with scratch_scope():
            sample = _route_to_partitions(
                sample_by_hash(queries, n_queries, "vec_id", seed + 1),
                self.router,
                self.router.n_parts,
            )
            sample = materialize(sample, "trial-queries")
            ground_truth = brute_force_search(
                sample, self.rows, k, self.router.dimension, self.block_rows
            )
            # Both broadcasts are bounded by the sample size: k rows and one row per query, respectively.
            neighbour_parts = self.rows.select("vec_id", "part").join(
                F.broadcast(ground_truth), "vec_id"
            )
            routes = F.broadcast(
                sample.select(F.col("vec_id").alias("query_id"), "parts")
            )
            rank_counts = (
                neighbour_parts.join(routes, "query_id")
                .groupBy(F.expr("array_position(parts, part)"))
                .count()
            )
            for probe_rank, count in rank_counts.collect():
                hits[probe_rank - 1] = count
        return hits.cumsum() / hits.sum() if hits.any() else np.ones_like(hits)


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, cast to a ``vector`` of doubles, for the searchable rows.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that have a null
    or non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    Other columns are not read.
    """
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_valid = "forall(vector, x -> abs(x) < double('infinity')) AND exists(vector, x -> x != 0)"
    return keep_first(
        vectors.filter(f"vec_id IS NOT NULL AND {is_valid}"), ["vec_id"], ["vector"]
    )


def build_index(
    vectors: DataFrame,
    n_parts: int | None = None,
    sample_size: int = 16_384,
    graph_degree: int = 10,
    block_rows: int = BLOCK_ROWS,
    seed: int = DEFAULT_SEED,
) -> PartitionIndex:
    """Learn partitions from a deterministic sample of at most ``sample_size`` rows, and assign every row to one.

    ``vectors`` comes from :func:`select_valid_vectors` and may be empty. Shorter vectors are treated as
    zero-padded. By default n rows get sqrt(n) / 8 partitions, capped by what the sample size can support.
    """
    n_rows, dimension = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    with scratch_scope():
        sample = materialize(
            sample_by_hash(vectors, sample_size, "vec_id", seed), "index-sample"
        )
        edges = brute_force_search(
            sample, sample, graph_degree, dimension, block_rows
        ).toArrow()
        points = sample.toArrow().sort_by("vec_id")
    neighbour_ids = edges.sort_by([("query_id", "ascending"), ("rank", "ascending")])[
        "vec_id"
    ].to_numpy()
    neighbours = np.searchsorted(points["vec_id"].to_numpy(), neighbour_ids)
    neighbours = neighbours.reshape(
        len(points), len(neighbour_ids) // max(len(points), 1)
    )

    n_parts = max(
        1, min(n_parts or math.isqrt(n_rows) // 8, len(points) // MIN_SAMPLE_PER_PART)
    )
    rng = np.random.default_rng(seed)
    parts = balanced_partition(neighbours, n_parts, rng)
    router = train_router(
        to_padded_matrix(points["vector"], dimension), neighbours, parts, n_parts, rng
    )
    assigned = _route_to_partitions(vectors, router, 1).selectExpr(
        "vec_id", "vector", "parts[0] AS part"
    )
    return PartitionIndex(materialize(assigned, "vector-index"), router, block_rows)


def probes_for_recall(recall_curve: np.ndarray, target_recall: float = 0.96) -> int:
    """Return the minimum number of partitions to probe to reach the target recall."""
    return min(int(np.searchsorted(recall_curve, target_recall)) + 1, len(recall_curve))


def brute_force_search(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    dimension: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the exact ``k`` nearest rows for each query, computed blockwise. Suitable when either side is small."""
    queries, rows = (
        df.select("vec_id", "vector", F.lit(0).alias("part")) for df in (queries, rows)
    )
    return _search_partitions(queries, rows, k, dimension, block_rows)


def _count_rows_per_partition(df: DataFrame) -> dict[int, int]:
    """Count rows per ``part``. Safe to collect, as there are fewer partitions than rows in the training sample."""
    return dict(df.groupBy("part").count().collect())


def _route_to_partitions(
    vectors: DataFrame,
    router: Router,
    n_probes: int,
    part_sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> DataFrame:
    """Add ``parts``, the partitions to probe: the top ``n_probes``, or more until they contain ``min_rows`` rows."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = router.rank_parts(
                to_padded_matrix(batch["vector"], router.dimension)
            )
            row_counts = (
                np.zeros_like(ranked) if part_sizes is None else part_sizes[ranked]
            )
            is_probed = (np.arange(router.n_parts) < n_probes) | (
                row_counts.cumsum(axis=1) - row_counts < min_rows
            )
            offsets = np.append(0, is_probed.sum(axis=1).cumsum()).astype(np.int32)
            yield batch.append_column(
                "parts",
                pa.ListArray.from_arrays(offsets, ranked[is_probed].astype(np.int32)),
            )

    # Components beyond the length of the longest indexed vector do not affect any score.
    truncated = vectors.select(
        "vec_id", F.slice("vector", 1, router.dimension).alias("vector")
    )
    return truncated.mapInArrow(
        route_batches, "vec_id long, vector array<double>, parts array<int>"
    )


def _search_partitions(
    queries: DataFrame, rows: DataFrame, k: int, dimension: int, block_rows: int
) -> DataFrame:
    def count_blocks(df: DataFrame) -> Column:
        blocks_by_part = {
            part: math.ceil(count / block_rows)
            for part, count in _count_rows_per_partition(df).items()
        }
        block_counts = [
            blocks_by_part.get(part, 0)
            for part in range(max(blocks_by_part, default=0) + 1)
        ]
        return F.get(nested_literal(block_counts, "array<int>"), "part")

    def replicate_to_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.filter(n_blocks[other_side] > 0).select(
            "vec_id",
            "vector",
            "part",
            F.lit(side).alias("side"),
            F.pmod(F.hash("vec_id"), n_blocks[side]).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), n_blocks[other_side] - 1)).alias(
                f"{other_side}_block"
            ),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile_queries, tile_rows = (
            tile.filter(pc.equal(tile["side"], side)) for side in ("query", "row")
        )
        return find_top_k_matches(tile_queries, tile_rows, k, dimension)

    n_blocks = {"query": count_blocks(queries), "row": count_blocks(rows)}
    tiles = append(
        replicate_to_tiles(queries, "query", "row"),
        replicate_to_tiles(rows, "row", "query"),
    )
    matches = tiles.groupBy("part", "query_block", "row_block").applyInArrow(
        search_tile, MATCH_SCHEMA
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
        F.col("rank") <= k
    )
