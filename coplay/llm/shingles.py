"""Executor-side shingling, min-max hash signatures and exact Jaccard comparison."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from coplay import DEFAULT_SEED
from coplay.llm.components import compute_star_edges
from coplay.llm.words import splitmix64_mix, iter_utf8_texts, hash_windows, hash_words

SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
SHINGLES_PER_BATCH = 2048
SETS_PER_BATCH = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``percent``. A signature contains the minimum and maximum of the set under each
    permutation (Ji et al., 2013), giving two values per hash evaluation. The defaults give 40 bands
    of four values, so a pair at exactly 75% is missed with a probability of one in four million.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 80
    band_size: int = 4
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.permutations % self.band_size or not 0 < self.percent <= 100:
            raise ValueError(
                "permutations must fill whole bands, and percent must lie in 1..100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes. A text of 1 to ``shingle_words`` words is one shingle."""
        word_hashes = hash_words(text)
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            hash_windows(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the min-max hash signature: all minima, followed by all maxima.

        Each value matches between two sets with probability equal to their Jaccard similarity.
        """
        multipliers, increments = self._permutations
        values = shingles.astype(np.uint32)
        minima, maxima = [], []
        for start in range(0, len(values), SHINGLES_PER_BATCH):
            permuted = multipliers * values[start : start + SHINGLES_PER_BATCH]
            permuted += increments
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert ``(doc_id, text)`` batches to :data:`SKETCH_SCHEMA`, with one LSH bucket per band."""
        for batch in batches:
            sizes = np.zeros(len(batch), np.int64)
            fingerprints = []
            signatures = np.zeros((len(batch), 2 * self.permutations), np.uint32)
            for row, shingles in enumerate(map(self.shingles, iter_utf8_texts(batch))):
                fingerprints.append(xxh3_128_digest(shingles.tobytes()))
                if len(shingles):
                    sizes[row], signatures[row] = len(shingles), self.signature(
                        shingles
                    )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "buckets": self._buckets(signatures),
                }
            )

    def full_sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop the ``text`` column and append a ``shingles`` column with each text's full shingle set."""
        for batch in batches:
            for start in range(0, len(batch), SETS_PER_BATCH):
                chunk = batch.slice(start, SETS_PER_BATCH)
                shingle_sets = [
                    self.shingles(text).view(np.int64)
                    for text in iter_utf8_texts(chunk)
                ]
                yield chunk.drop_columns("text").append_column(
                    "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
                )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Verify the pairs in a tile by exact Jaccard similarity and return one edge per matched document."""
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        intersections = _count_intersections(shingle_sets.flatten().to_numpy(), sizes)
        is_similar = (intersections > 0) & (
            100 * intersections
            >= self.percent * (sizes[:, None] + sizes - intersections)
        )
        left_idx, right_idx = np.nonzero(np.triu(is_similar, 1))
        doc_ids = tile["doc_id"].to_numpy()
        return pa.table(compute_star_edges(doc_ids[left_idx], doc_ids[right_idx]))

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Random affine hash coefficients. Odd multipliers make each hash a permutation of the 32-bit integers."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            1 << 32, size=(2, self.permutations, 1), dtype=np.uint32
        )
        return multipliers | np.uint32(1), increments

    def _buckets(self, signatures: np.ndarray) -> pa.Array:
        """Hash each signature band to an LSH bucket key.

        No band contains both the minimum and maximum of one permutation, since they are not independent.
        """
        n_bands = signatures.shape[1] // self.band_size
        keys = splitmix64_mix(np.arange(1, n_bands + 1, dtype=np.uint64))
        for position in range(self.band_size):
            keys = splitmix64_mix(keys + signatures[:, position :: self.band_size])
        offsets = np.arange(len(signatures) + 1, dtype=np.int32) * n_bands
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))


def _count_intersections(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by incidence matrix products. Only off-diagonal entries are valid."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_previous = np.zeros(len(shingles) + 1, bool)
    equals_previous[1:-1] = shingles[1:] == shingles[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, SHINGLES_PER_BATCH):
        lo, hi = np.searchsorted(columns, [start, start + SHINGLES_PER_BATCH])
        incidence = np.zeros(
            (len(sizes), min(SHINGLES_PER_BATCH, n_columns - start)), np.float32
        )
        incidence[set_indices[lo:hi], columns[lo:hi] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
