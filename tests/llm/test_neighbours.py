"""Test nearest-neighbour search against brute-force inner-product search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from coplay.llm import neighbours, queries
from coplay.llm.partitioning import MAX_IMBALANCE, balanced_partition, train_router
from coplay.operators.relational import create_local_dataframe
from tests.llm.support import write_source_tables
from tests.support import assert_same_rows, rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, part string, score string"
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def make_embeddings_df(spark, records):
    return create_local_dataframe(
        spark,
        [(vec_id, vector, "clash", "clash") for vec_id, vector in records],
        EMBEDDINGS_SCHEMA,
    )


def make_clustered_vectors(n_rows: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_clusters, 16))
    return (
        centroids[rng.permutation(n_rows) % n_clusters]
        + 0.3 * rng.normal(size=(n_rows, 16))
    ).astype(np.float32)


def brute_force_top_k(vectors: dict[int, list], query_id: int, k: int) -> list[tuple]:
    scores = {
        vec_id: sum(
            a * b for a, b in zip(vectors[query_id], vectors[vec_id], strict=False)
        )
        for vec_id in vectors
    }
    top_k = sorted(
        vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
    )[:k]
    return [
        (query_id, rank, vec_id, scores[vec_id]) for rank, vec_id in enumerate(top_k, 1)
    ]


def test_recall_is_high_and_scores_are_exact(spark, tmp_path):
    scale_factors = (
        np.random.default_rng(2).uniform(0.5, 2, (3000, 1)).astype(np.float32)
    )
    vectors = dict(
        enumerate((make_clustered_vectors(3000, 30) * scale_factors).tolist())
    )
    edge_cases = [
        *zip(range(4000, 5000, 20), INVALID_VECTORS, strict=False),
        (None, vectors[0]),
        (20, vectors[20]),
    ]
    source_dir = write_source_tables(
        tmp_path, embeddings=make_embeddings_df(spark, [*vectors.items(), *edge_cases])
    )
    results = defaultdict(list)
    for query_id, rank, neighbour_id, score, _ in rows(
        queries.nearest_neighbours(spark, source_dir)
    ):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), rel=1e-12
        )
        results[query_id].append((-score, neighbour_id))
        assert rank == len(results[query_id])
    assert list(results) == list(range(0, 3000, 20))
    assert all(
        len(top_k) == 20 and top_k == sorted(top_k) for top_k in results.values()
    )
    retrieved_pairs = {
        (query_id, neighbour_id)
        for query_id, top_k in results.items()
        for _, neighbour_id in top_k
    }
    hits = [
        (query_id, neighbour_id) in retrieved_pairs
        for query_id in results
        for _, _, neighbour_id, _ in brute_force_top_k(vectors, query_id, 20)
    ]
    assert np.mean(hits) >= 0.95


def test_probing_all_partitions_is_exact_with_ties_small_blocks_and_skew(spark):
    vectors = dict(enumerate(make_clustered_vectors(240, 4).tolist()))
    vectors |= {vec_id: vectors[0] for vec_id in range(0, 240, 3)} | {500: [9.0, 9.0]}
    index = neighbours.build_index(
        neighbours.select_valid_vectors(make_embeddings_df(spark, vectors.items())),
        4,
        block_rows=32,
    )
    assert index.rows.count() == len(vectors)
    results = index.search(index.rows.filter("vec_id % 5 = 0"), k=7, n_probes=4)
    assert_same_rows(
        results,
        [
            row
            for query_id in vectors
            if query_id % 5 == 0
            for row in brute_force_top_k(vectors, query_id, 7)
        ],
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, tmp_path, n_rows):
    vectors = {vec_id: [1.0, -float(vec_id)] for vec_id in range(n_rows)}
    results = queries.nearest_neighbours(
        spark,
        write_source_tables(
            tmp_path, embeddings=make_embeddings_df(spark, vectors.items())
        ),
    )
    assert_same_rows(results.drop("measured_recall"), brute_force_top_k(vectors, 0, 20))


def test_partitions_are_balanced_with_low_edge_cut_and_high_router_accuracy():
    vectors = make_clustered_vectors(1600, 8).astype(float)
    rng = np.random.default_rng(3)
    knn_graph = np.argsort(-(vectors @ vectors.T) + 1e9 * np.eye(1600), axis=1)[:, :10]
    partition_ids = balanced_partition(knn_graph, 8, rng)
    assert np.bincount(partition_ids).max() <= MAX_IMBALANCE * 200
    assert (partition_ids[knn_graph] != partition_ids[:, None]).mean() < 0.1
    assert (
        train_router(vectors, knn_graph, partition_ids, 8, rng).rank_parts(vectors)[
            :, 0
        ]
        == partition_ids
    ).mean() > 0.9


def test_selects_minimum_probe_count_for_target_recall():
    assert neighbours.probes_for_recall(np.array([0.5, 0.9, 0.97, 1.0]), 0.9) == 2
