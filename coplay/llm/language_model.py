"""Text scoring with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Training counts every n-gram of every text. Each chunk of documents is pre-aggregated map-side, so
even a word that makes up a third of the corpus is shuffled only once per chunk. Each shard of the
filter then sums the partial counts for its key range. A shard also stores exact unigram counts,
which provide a baseline score.

A model within the broadcast limit is broadcast, and scoring needs no shuffle. A larger one stays
sharded and each chunk's distinct n-grams are shuffled to the shards, producing the same scores. The
numbers of shards, chunks and tasks scale with the corpus, so memory per task stays bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.llm.count_filter import CountFilter, hash_to_shard, iter_shard_slices
from coplay.llm.ngrams import TokenChunk, Smoothing, iter_token_chunks
from coplay.llm.words import select_texts_for_udf
from coplay.operators.relational import append
from coplay.session import default_settings
from coplay.sources.storage import materialize

MAX_BROADCAST_BYTES = 256 << 20
BROADCAST_PARTS = 16
TEXT_BYTES_PER_SHARD = 8 << 20
MIN_SHARDS = 32
MAX_UNMERGED_KEYS = 1 << 21
SHARDS_PER_TASK = 4
TEXT_BYTES_PER_CHUNK = 4 << 20
CHUNKS_PER_TASK = 6
KEYS_PER_LOOKUP = 1 << 19

# The shuffled partial counts are larger than the corpus and are not needed once the model is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

COUNT_SCHEMA = "shard long, order long, keys binary, counts binary"
SHARD_SCHEMA = "shard long, bits binary, words binary, word_counts binary, n_words long, n_tokens long, n_bytes long"
REQUEST_SCHEMA = "task long, chunk long, order long, keys binary"
RESPONSE_SCHEMA = "task long, chunk long, order long, found binary"
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# Concatenated shards, as plain arrays that any worker can unpickle; see :func:`_concat_shards`.
ShardArrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Scorer:
    """The model parameters and scoring logic that a task needs in addition to the shards."""

    order: int
    n_shards: int
    count_filter: CountFilter
    smoothing: Smoothing

    def look_up(self, shards: ShardArrays, order: int, keys: np.ndarray) -> np.ndarray:
        """Return a row of the keys' filter levels and, for unigrams, a second row of exact counts."""
        shard_idx = np.clip(
            hash_to_shard(keys, self.n_shards) - shards["first"],
            -1,
            len(shards["sizes"]) - 1,
        )
        levels = self.count_filter.read(
            shards["bits"],
            keys,
            shards["starts"][shard_idx],
            shards["sizes"][shard_idx],
        )
        if order > 1:
            return levels[None]
        words = shards["words"]
        counts = shards["word_counts"]
        if not len(words):
            return np.stack([levels, np.zeros_like(levels)])
        word_idx = np.minimum(np.searchsorted(words, keys), len(words) - 1)
        return np.stack(
            [
                levels,
                np.where(words[word_idx] == keys, counts[word_idx].astype(np.int64), 0),
            ]
        )

    def score(
        self, chunk: TokenChunk, lookup_fn: Callable[[int, np.ndarray], np.ndarray]
    ) -> pa.RecordBatch:
        """Score a chunk, calling ``lookup_fn(order, keys)`` on its sorted distinct n-grams of each order."""
        approx_counts = []
        for order in range(1, self.order + 1):
            keys, inverse = np.unique(chunk.ngrams(order), return_inverse=True)
            results = lookup_fn(order, keys)
            if order == 1:
                exact_counts = results[1][inverse]
            approx_counts.append(self.count_filter.counts(results[0])[inverse])
        scores = {
            "n_tokens": chunk.lengths,
            "n_known": chunk.totals((exact_counts > 0).astype(np.int64)),
            "base_score": chunk.totals(np.log10(self.smoothing.add_one(exact_counts))),
            "score": chunk.totals(
                np.log10(self.smoothing.interpolate(approx_counts, chunk.starts))
            ),
        }
        return pa.record_batch(
            {
                **dict(zip(chunk.rows.schema.names, chunk.rows.columns, strict=True)),
                **scores,
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A materialized shard table (see :data:`SHARD_SCHEMA`), its size in bytes, and its scorer."""

    shards: DataFrame
    n_bytes: int
    scorer: Scorer


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    count_filter: CountFilter = CountFilter(),
    diversity: float = 20.0,
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` in the ``text`` column, including duplicate rows.

    Tokens are words with A-Z lower-cased, followed by one end token. A null or empty text has only the
    end token. A model trained on an empty table has no vocabulary and gives every token probability 1.
    """
    texts = select_texts_for_udf(docs)
    n_documents, text_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    n_shards = max(
        MIN_SHARDS, math.ceil(text_bytes * max(order - 1, 1) / TEXT_BYTES_PER_SHARD)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_token_chunks(batches):
            yield pa.RecordBatch.from_pylist(
                list(_compute_partial_counts(chunk, order, n_shards))
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, partials in groupby(_iter_rows(batches), itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, **_build_shard(partials, count_filter)}]
            )

    counts = _repartition_by_task(
        _with_task_id(texts.mapInArrow(count_ngrams, COUNT_SCHEMA)),
        n_shards,
        "shard",
        "order",
    )
    with default_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        shards = materialize(
            counts.mapInArrow(build_shards, SHARD_SCHEMA), "language-model"
        )
    sum_exprs = (
        f"coalesce(sum({name}), 0)" for name in ("n_tokens", "n_words", "n_bytes")
    )
    n_tokens, n_words, n_bytes = shards.selectExpr(*sum_exprs).first()
    smoothing = Smoothing(n_documents, n_tokens, n_words, diversity)
    return LanguageModel(
        shards, n_bytes, Scorer(order, n_shards, count_filter, smoothing)
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same under
    exact unigram counts with add-one smoothing. ``n_known`` is the number of tokens seen in training.
    A null or empty text has only the end token. Ids may be null or duplicated, other columns are not
    read, and an empty table gives an empty result.
    """
    texts = select_texts_for_udf(docs)
    score_fn = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    return score_fn(
        texts,
        model.shards.select("shard", "bits", "words", "word_counts"),
        model.scorer,
    )


def _compute_partial_counts(
    chunk: TokenChunk, max_order: int, n_shards: int
) -> Iterator[dict]:
    for order in range(1, max_order + 1):
        keys, counts = np.unique(chunk.ngrams(order), return_counts=True)
        counts = counts.astype(np.uint32)
        for shard, span in iter_shard_slices(keys, n_shards):
            yield {
                "shard": shard,
                "order": order,
                "keys": keys[span].tobytes(),
                "counts": counts[span].tobytes(),
            }


def _build_shard(partials: Iterable[dict], count_filter: CountFilter) -> dict:
    by_order = {
        order: _merge_partial_counts(rows)
        for order, rows in groupby(partials, itemgetter("order"))
    }
    words, word_counts = by_order.get(1) or _merge_partial_counts([])
    bits = count_filter.build(
        *map(np.concatenate, zip(*by_order.values(), strict=True))
    )
    serialized = {
        "bits": bits.tobytes(),
        "words": words.tobytes(),
        "word_counts": word_counts.tobytes(),
    }
    n_bytes = sum(map(len, serialized.values()))
    return {
        **serialized,
        "n_words": len(words),
        "n_tokens": int(word_counts.sum()),
        "n_bytes": n_bytes,
    }


def _merge_partial_counts(partials: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their total counts, merging incrementally so hot keys don't inflate memory."""

    def sum_by_key(
        parts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*parts, strict=True))
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        return distinct_keys, np.bincount(inverse, counts).astype(np.int64)

    parts, n_unmerged = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0
    for row in partials:
        parts.append(
            (
                np.frombuffer(row["keys"], np.uint64),
                np.frombuffer(row["counts"], np.uint32),
            )
        )
        n_unmerged += len(parts[-1][0])
        if n_unmerged >= MAX_UNMERGED_KEYS:
            parts, n_unmerged = [sum_by_key(parts)], 0
    return sum_by_key(parts)


def _concat_shards(rows: Iterable[Mapping]) -> ShardArrays:
    """Concatenate rows sorted by shard. Missing shards are empty, as is a sentinel appended after the last."""
    buffers, sizes = {
        name: bytearray() for name in ("bits", "words", "word_counts")
    }, {}
    for row in rows:
        sizes[row["shard"]] = len(row["bits"]) // 8
        for name, buffer in buffers.items():
            buffer += row[name]
    first_shard = min(sizes, default=0)
    sizes = np.array(
        [sizes.get(shard, 0) for shard in range(first_shard, max(sizes, default=0) + 2)]
    )
    arrays = {
        name: np.frombuffer(buffer, np.uint64) for name, buffer in buffers.items()
    }
    arrays["word_counts"] = arrays["word_counts"].astype(
        np.min_scalar_type(arrays["word_counts"].max(initial=0))
    )
    return {
        **arrays,
        "first": np.int64(first_shard),
        "sizes": sizes,
        "starts": sizes.cumsum() - sizes,
    }


def _score_by_broadcast(
    texts: DataFrame, shards: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score texts against a model broadcast in shard ranges, so only one range is being copied at a time."""
    sorted_shards = (
        shards.repartitionByRange(BROADCAST_PARTS, "shard")
        .sortWithinPartitions("shard")
        .toLocalIterator()
    )
    shard_ranges = groupby(
        sorted_shards, lambda row: row.shard * BROADCAST_PARTS // scorer.n_shards
    )
    broadcasts = [
        texts.sparkSession.sparkContext.broadcast(_concat_shards(rows))
        for _, rows in shard_ranges
    ]

    def look_up(order: int, keys: np.ndarray) -> np.ndarray:
        parts = [broadcast.value for broadcast in broadcasts] or [_concat_shards([])]
        split_points = np.searchsorted(
            hash_to_shard(keys, scorer.n_shards), [part["first"] for part in parts[1:]]
        )
        parts_with_keys = zip(parts, np.split(keys, split_points), strict=True)
        return np.hstack(
            [
                scorer.look_up(part, order, part_keys)
                for part, part_keys in parts_with_keys
            ]
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (scorer.score(chunk, look_up) for chunk in iter_token_chunks(batches))

    return texts.mapInArrow(score_batches, f"doc_id long, {SCORE_SCHEMA}")


def _score_by_shuffle(texts: DataFrame, shards: DataFrame, scorer: Scorer) -> DataFrame:
    """Score texts by shuffling n-gram lookup requests to the model's shards.

    One shuffle hash-partitions the texts into chunks and is read twice: to build requests and to score.
    Chunks are never stored as single values, because Parquet buffers values by the hundred regardless
    of their size. Duplicate rows are scored once, so they cannot make a chunk oversized.
    """

    def build_requests(docs: pa.Table) -> pa.Table:
        chunk = TokenChunk.of(docs)
        chunk_id = docs["chunk"][0].as_py()
        requests = []
        for order in range(1, scorer.order + 1):
            keys, _ = np.unique(chunk.ngrams(order), return_counts=True)
            for task, span in iter_shard_slices(keys, scorer.n_shards, SHARDS_PER_TASK):
                deltas = np.diff(keys[span], prepend=np.uint64(0))
                requests.append(
                    {
                        "task": task,
                        "chunk": chunk_id,
                        "order": order,
                        "keys": _pack_integers(deltas),
                    }
                )
        return pa.Table.from_pylist(requests)

    def build_responses(
        task_shards: ShardArrays, order: int, requests: list[dict]
    ) -> pa.RecordBatch:
        key_arrays = [_unpack_integers(row["keys"]).cumsum() for row in requests]
        keys, inverse = np.unique(np.concatenate(key_arrays), return_inverse=True)
        results = np.split(
            scorer.look_up(task_shards, order, keys).T[inverse],
            np.cumsum(list(map(len, key_arrays)))[:-1],
        )
        routing_columns = {
            name: [row[name] for row in requests] for name in ("task", "chunk", "order")
        }
        return pa.record_batch(
            {
                **routing_columns,
                "found": [_pack_integers(result.ravel()) for result in results],
            }
        )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, task_rows in groupby(_iter_rows(batches), itemgetter("task")):
            task_shards = _concat_shards([])
            # Shard rows have a null ``order``, so they sort before the requests.
            for order, rows in groupby(task_rows, itemgetter("order")):
                if order is None:
                    task_shards = _concat_shards(rows)
                else:
                    yield from (
                        build_responses(task_shards, order, requests)
                        for requests in _batch_requests(rows)
                    )

    def score_chunk(docs: pa.Table, responses: pa.Table) -> pa.Table:
        sorted_rows = sorted(responses.to_pylist(), key=itemgetter("task"))

        def look_up(order: int, keys: np.ndarray) -> np.ndarray:
            results = np.concatenate(
                [
                    _unpack_integers(row["found"])
                    for row in sorted_rows
                    if row["order"] == order
                ]
            )
            return results.view(np.int64).reshape(len(keys), -1).T

        return pa.Table.from_batches(
            [scorer.score(TokenChunk.of(docs.drop_columns("chunk")), look_up)]
        )

    (text_bytes,) = texts.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 16 * count(*)"
    ).first()
    n_chunks = text_bytes // TEXT_BYTES_PER_CHUNK + 1
    n_tasks = math.ceil(n_chunks / CHUNKS_PER_TASK)
    chunked = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "text"), n_chunks)
    ).repartition(n_tasks, "chunk")
    chunks = (
        chunked.groupBy("chunk", "doc_id", "text")
        .agg(F.count("*").alias("copies"))
        .groupBy("chunk")
    )
    requests = chunks.applyInArrow(build_requests, REQUEST_SCHEMA)
    colocated = _repartition_by_task(
        append(_with_task_id(shards), requests),
        scorer.n_shards,
        "task",
        "order",
        "shard",
    )
    responses = colocated.mapInArrow(serve_requests, RESPONSE_SCHEMA).repartition(
        n_tasks, "chunk"
    )
    scores = chunks.cogroup(responses.groupBy("chunk")).applyInArrow(
        score_chunk, f"doc_id long, copies long, {SCORE_SCHEMA}"
    )
    return scores.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copy", "copies"
    )


def _with_task_id(df: DataFrame) -> DataFrame:
    return df.withColumn("task", F.expr(f"shard div {SHARDS_PER_TASK}"))


def _repartition_by_task(df: DataFrame, n_shards: int, *order: str) -> DataFrame:
    """Give each ``task`` its own partition, sorted so that its rows can be streamed."""
    n_tasks = math.ceil(n_shards / SHARDS_PER_TASK)
    return df.repartitionById(n_tasks, F.col("task").cast("int")).sortWithinPartitions(
        *order
    )


def _batch_requests(requests: Iterable[dict]) -> Iterator[list[dict]]:
    """Batch requests into evenly sized lookups, since they get smaller and more numerous as the corpus grows."""
    batch, n_keys = [], 0
    for row in requests:
        batch.append(row)
        n_keys += len(row["keys"]) // 8
        if n_keys >= KEYS_PER_LOOKUP:
            yield batch
            batch, n_keys = [], 0
    if batch:
        yield batch


def _pack_integers(values: np.ndarray) -> bytes:
    """Encode integers as the byte width of the largest, followed by byte planes, which compress well."""
    width = max(1, math.ceil(int(values.max()).bit_length() / 8))
    return (
        bytes([width])
        + values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()
    )


def _unpack_integers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    value_bytes[:, : len(planes)] = planes.T
    return value_bytes.view("<u8").ravel()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()
