"""Exact inner-product search between one block of queries and one block of corpus vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
SCORES_PER_BATCH = 1 << 21


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert lists of doubles to matrix rows, zero-padding each to ``dimension``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def find_top_k_matches(
    queries: pa.Table, corpus: pa.Table, k: int, dimension: int
) -> pa.Table:
    """Return each query's top ``k`` matches by inner product, excluding its own id; ties go to the smaller id.

    Both tables have ``vec_id`` and ``vector`` columns. Rounding in a matrix product varies by
    position, so the product is used only to select candidates. These are rescored by summing in
    component order, so identical vectors get identical scores regardless of their block.
    """
    if not len(queries) or not len(corpus):
        return _MATCH_ARROW_SCHEMA.empty_table()
    ids, vectors = _drop_excess_duplicates(
        corpus["vec_id"].to_numpy(),
        to_padded_matrix(corpus["vector"], dimension),
        k + 1,
    )
    max_abs = np.abs(vectors).max(axis=0)
    match_batches = []
    for batch in queries.to_batches(max(1, SCORES_PER_BATCH // len(ids))):
        query_ids = batch["vec_id"].to_numpy()
        query_vectors = to_padded_matrix(batch["vector"], dimension)
        approx_scores = query_vectors @ vectors.T
        is_self_match = query_ids[:, None] == ids
        approx_scores[is_self_match] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        tolerance = (
            4 * dimension * np.finfo(float).eps * (np.abs(query_vectors) @ max_abs)
        )
        query_idx, corpus_idx = np.nonzero(
            (approx_scores >= (kth_score - tolerance)[:, None]) & ~is_self_match
        )
        scores = np.zeros(len(query_idx))
        for component in range(dimension):
            scores += (
                query_vectors[query_idx, component] * vectors[corpus_idx, component]
            )
        order = np.lexsort((ids[corpus_idx], -scores, query_idx))
        top_k = order[_rank_within_group(query_idx[order]) < k]
        match_batches.append(
            pa.record_batch(
                [query_ids[query_idx[top_k]], ids[corpus_idx[top_k]], scores[top_k]],
                schema=_MATCH_ARROW_SCHEMA,
            )
        )
    return pa.Table.from_batches(match_batches)


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most ``max_copies`` of each vector. Duplicates tie, so only the smallest ids can be in the top k."""
    vector_bytes = vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    keep_idx = order[_rank_within_group(group_ids[order]) < max_copies]
    return ids[keep_idx], vectors[keep_idx]


def _rank_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
