"""Executor-side tokenization, n-gram hashing and probability smoothing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coplay.llm.words import iter_utf8_texts, hash_windows, hash_words

CHUNK_TOKENS = 1 << 19
# Marks the end of each text, and also serves as padding before its start.
END_TOKEN = np.uint64(0)


@dataclass(frozen=True)
class TokenChunk:
    """A batch of complete documents: their non-text columns, token counts and concatenated tokens."""

    rows: pa.RecordBatch
    lengths: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> TokenChunk:
        """Tokenize the ``text`` column of a non-empty table."""
        (batch,) = docs.combine_chunks().to_batches()
        tokens = list(map(_tokenize, iter_utf8_texts(batch)))
        return cls(
            batch.drop_columns("text"),
            np.fromiter(map(len, tokens), np.int64),
            np.concatenate(tokens),
        )

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token. N-grams never cross document boundaries."""
        offsets = np.arange(len(self.tokens)) + (order - 1) * np.repeat(
            np.arange(len(self.lengths)), self.lengths
        )
        padded = np.full(len(self.tokens) + (order - 1) * len(self.lengths), END_TOKEN)
        padded[offsets + order - 1] = self.tokens
        return hash_windows(padded, order)[offsets]

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values by document."""
        return np.add.reduceat(token_values, self.starts)


@dataclass(frozen=True)
class Smoothing:
    """Interpolates each order's relative frequencies with the probabilities of the next lower order.

    As in Witten and Bell (1991), the more distinct words follow a context, the more weight goes to the
    lower order. The filter does not store that number, so by Heaps' law it is estimated as
    ``diversity * sqrt(c)`` for a context seen c times. Unigrams use add-one smoothing.
    """

    n_documents: int
    n_tokens: int
    n_words: int
    diversity: float

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, treating all unknown words as one vocabulary entry."""
        return (counts + 1) / (self.n_tokens + self.n_words + 1)

    def interpolate(
        self, counts_by_order: list[np.ndarray], doc_starts: np.ndarray
    ) -> np.ndarray:
        """Return each token's probability, given the counts of the n-grams ending at it, lowest order first."""
        counts = counts_by_order[0]
        probabilities = self.add_one(np.minimum(counts, self.n_tokens))
        for higher_order_counts in counts_by_order[1:]:
            context_counts = np.roll(counts, 1)
            context_counts[doc_starts] = self.n_documents
            # An n-gram cannot outnumber its prefix or suffix; clamping corrects most of the filter's errors.
            counts = np.minimum(higher_order_counts, np.minimum(counts, context_counts))
            backoff_weight = self.diversity * np.sqrt(np.maximum(context_counts, 1))
            probabilities = (counts + backoff_weight * probabilities) / (
                context_counts + backoff_weight
            )
        return probabilities


def iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenChunk]:
    """Tokenize the ``text`` column in chunks of about :data:`CHUNK_TOKENS` tokens."""
    for batch in batches:
        metadata = batch.drop_columns("text")
        buffer = []
        n_tokens = 0
        for n_read, text in enumerate(iter_utf8_texts(batch), 1):
            buffer.append(_tokenize(text))
            n_tokens += len(buffer[-1])
            if n_tokens >= CHUNK_TOKENS or n_read == len(batch):
                lengths = np.fromiter(map(len, buffer), np.int64)
                yield TokenChunk(
                    metadata.slice(n_read - len(buffer), len(buffer)),
                    lengths,
                    np.concatenate(buffer),
                )
                buffer, n_tokens = [], 0


def _tokenize(text: bytes) -> np.ndarray:
    return np.append(hash_words(text), END_TOKEN)
