"""A log-frequency Bloom filter: approximate counts at a few bits per key (Talbot and Osborne, 2007).

Each count is quantised to a level on a logarithmic scale, and its key is inserted once for each
level up to that one. A lookup probes the levels in order until one is absent. Most n-grams occur
once and cost a single insertion. Errors are one-sided: a level is never underestimated, and is
overestimated by j with probability equal to the false-positive rate to the power j.

The filter is sharded by key hash range. Each shard is built by a separate task and sized for its
own keys, so the error rate is independent of the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from coplay.llm.words import splitmix64_mix

# Masks for every pair of bit positions in a 64-bit word, indexed by 12 bits of a hash.
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BIT_PAIR_MASKS = (_BIT_MASKS[:, None] | _BIT_MASKS).ravel()


@dataclass(frozen=True)
class CountFilter:
    """Builds and queries filter shards.

    ``growth`` is the ratio between consecutive levels. 13 bits per entry give a 0.4% false-positive
    rate. Each entry sets four bits in each of two 64-bit words, so a probe costs two memory
    accesses instead of eight (Putze et al., 2007).
    """

    growth: float = 1.25
    bits_per_entry: int = 13

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a shard's bit array, as 64-bit words, from distinct 64-bit keys and their counts."""
        levels = self.levels(counts)
        words = np.zeros(int(levels.sum()) * self.bits_per_entry // 64 + 1, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for hash_index in range(2):
                word_indices, mask = _compute_probe_masks(
                    keys, level, hash_index, len(words)
                )
                np.bitwise_or.at(words, word_indices, mask)
        return words

    def read(
        self,
        words: np.ndarray,
        keys: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's level (0 if absent), given the offset and size of its shard in ``words``."""
        levels = np.zeros(len(keys), np.int64)
        candidates = np.flatnonzero(sizes)
        for level in range(1, len(self._floors)):
            for hash_index in range(2):
                word_indices, mask = _compute_probe_masks(
                    keys[candidates], level, hash_index, sizes[candidates]
                )
                candidates = candidates[
                    words[offsets[candidates] + word_indices] & mask == mask
                ]
            if not len(candidates):
                break
            levels[candidates] = level
        return levels

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels. The smallest counts are represented exactly."""
        return np.searchsorted(self._floors, counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the midpoint of each level's range."""
        return np.concatenate([[0.0], (self._floors[:-1] + self._floors[1:] - 1) / 2])[
            levels
        ]

    @cached_property
    def _floors(self) -> np.ndarray:
        lower_bounds = [1]
        while lower_bounds[-1] < 1 << 56:
            lower_bounds.append(
                max(lower_bounds[-1] + 1, math.ceil(lower_bounds[-1] * self.growth))
            )
        return np.array(lower_bounds)


def iter_shard_slices(
    sorted_keys: np.ndarray, n_shards: int, shards_per_group: int = 1
) -> Iterator[tuple[int, slice]]:
    """Yield the index and ``sorted_keys`` slice of each non-empty group of ``shards_per_group`` shards."""
    group_ids = hash_to_shard(sorted_keys, n_shards) // shards_per_group
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(group_ids)]):
        yield int(group_ids[start]), slice(start, end)


def hash_to_shard(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes to ``range(n_buckets)`` by their upper 32 bits, preserving order."""
    return (
        ((hashes >> np.uint64(32)) * np.asarray(n_buckets).astype(np.uint64))
        >> np.uint64(32)
    ).view(np.int64)


def _compute_probe_masks(
    keys: np.ndarray, level: int, hash_index: int, n_words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for one of the two hash functions at ``level``."""
    hashes = splitmix64_mix(keys + np.uint64(2 * level + hash_index))
    hash_bits = hashes.view(np.int64)
    return (
        hash_to_shard(hashes, n_words),
        _BIT_PAIR_MASKS[hash_bits & 4095] | _BIT_PAIR_MASKS[(hash_bits >> 12) & 4095],
    )
