"""Test the Bloom-filter language model against a reference that uses exact counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from coplay.llm import language_model, queries
from coplay.llm.count_filter import CountFilter
from coplay.llm.language_model import score_documents, train_language_model
from tests.llm.support import (
    make_documents_df,
    assign_doc_ids,
    write_source_tables,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, rows


def chain(seed: int, n_words: int = 60) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, states = random.Random(seed), [0]
    for _ in range(n_words):
        states.append((7 * states[-1] + rng.randrange(3)) % 101)
    return " ".join(f"W{state}" for state in states)


def tokens(text: str | None) -> list[str | None]:
    return [*split_words(text, lower=True), None]


def test_count_filter_never_undercounts_and_has_low_error_rate():
    rng = np.random.default_rng(1)
    count_filter = CountFilter()
    keys, absent_keys = rng.integers(1 << 64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    shard = count_filter.build(keys, counts)
    levels = count_filter.levels(counts)
    shard_bounds = np.zeros(len(keys), int), np.full(len(keys), len(shard))
    actual_levels = count_filter.read(shard, keys, *shard_bounds)
    assert (actual_levels >= levels).all() and (actual_levels > levels).mean() < 0.005
    assert (count_filter.read(shard, absent_keys, *shard_bounds) > 0).mean() < 0.005
    assert np.abs(count_filter.counts(levels) / counts - 1).max() <= 0.125


def test_base_scores_are_exact_and_model_outperforms_them_on_held_out_text(
    spark, tmp_path
):
    records = with_edge_case_rows(assign_doc_ids(map(chain, range(300))))
    is_held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id, _ in records
    }
    counts = Counter(
        token
        for doc_id, text in records
        if not is_held_out[doc_id]
        for token in tokens(text)
    )
    denominator = counts.total() + len(counts) + 1

    def build_expected_row(doc_id: int | None, doc_tokens: list) -> tuple:
        base_score = sum(
            math.log10((counts[token] + 1) / denominator) for token in doc_tokens
        )
        return (
            doc_id,
            is_held_out[doc_id],
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            base_score,
        )

    source_dir = write_source_tables(
        tmp_path, documents=make_documents_df(spark, records, clashing=True)
    )
    scores = queries.language_model_scores(spark, source_dir).toArrow()
    assert_same_rows(
        scores.drop_columns("score"),
        [build_expected_row(doc_id, tokens(text)) for doc_id, text in records],
    )
    held_out_rows = [
        row for row in scores.to_pylist() if row["held_out"] and row["doc_id"] < 300
    ]
    assert len(held_out_rows) > 20 and all(
        0.7 * row["base_score"] < row["score"] < 0 for row in held_out_rows
    )
    assert all(-math.inf < score <= 0 for score in scores["score"].to_pylist())


def test_trigram_scores_approximate_exact_counts_with_and_without_broadcast(spark):
    train_texts = list(map(chain, range(200)))
    test_texts = [*map(chain, range(195, 215)), "never seen W0", None]

    def extract_ngrams(text: str | None, order: int) -> list[tuple]:
        padded = [None] * (order - 1) + tokens(text)
        return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]

    counts = Counter(
        ngram
        for text in train_texts
        for order in (1, 2, 3)
        for ngram in extract_ngrams(text, order)
    )
    denominator = 200 * 62 + sum(len(ngram) == 1 for ngram in counts) + 1

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / denominator
        context_count = 200 if ngram[-2] is None else counts[ngram[:-1]]
        backoff_weight = 2 * math.sqrt(max(context_count, 1))
        return (counts[ngram] + backoff_weight * probability(ngram[1:])) / (
            context_count + backoff_weight
        )

    model = train_language_model(
        make_documents_df(spark, assign_doc_ids(train_texts)), order=3, diversity=2
    )
    docs = make_documents_df(spark, assign_doc_ids(test_texts))
    scores = score_documents(docs, model).toArrow()
    expected = [
        sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text, 3))
        for text in test_texts
    ]
    assert [score for _, score in rows(scores, "doc_id", "score")] == pytest.approx(
        expected, rel=0.04
    )
    assert_same_rows(score_documents(docs, model, max_broadcast_bytes=0), scores)


def test_words_in_missing_shards_of_sparse_model_are_unknown(spark):
    model = train_language_model(make_documents_df(spark, [(1, "W0 W1 W0")]))
    texts = [chain(seed, 300) for seed in range(3)]
    docs = make_documents_df(spark, assign_doc_ids(texts))
    scores = score_documents(docs, model).toArrow()
    expected_n_known = [
        sum(token in ("w0", "w1", None) for token in tokens(text)) for text in texts
    ]
    assert [
        n_known for _, n_known in rows(scores, "doc_id", "n_known")
    ] == expected_n_known
    assert_same_rows(score_documents(docs, model, max_broadcast_bytes=0), scores)


def test_model_too_large_to_broadcast_scores_in_chunks_without_materializing_them(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_CHUNK", 4_000)
    records = [
        *assign_doc_ids(map(chain, range(100))),
        *[(7, chain(7)), (None, "W0 W1"), (None, None), (8, "")] * 3,
    ]
    docs = make_documents_df(spark, records)
    model = train_language_model(docs)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    scores = score_documents(docs, model, max_broadcast_bytes=0).toArrow()
    assert set(checkpoint_dir.glob("*/*")) == paths_before
    assert len(scores) == len(records)
    assert_same_rows(score_documents(docs, model), scores)
    assert score_documents(
        make_documents_df(spark, []), model, max_broadcast_bytes=0
    ).isEmpty()


def test_empty_model_assigns_probability_one_to_every_text(spark):
    model = train_language_model(make_documents_df(spark, []))
    assert rows(score_documents(make_documents_df(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_documents(make_documents_df(spark, []), model).isEmpty()
