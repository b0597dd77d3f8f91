"""Tests for temperature-based source mixing: the exponent solver and document sampling."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from coplay.llm import queries
from coplay.llm.mixing import mix_sources, solve_exponent
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    write_source_tables,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, rows

SIZES = {900_000: 1, 40_000: 2, 1_000: 5}


def weights(sizes: list[int], exponent: float) -> list[float]:
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def entropy(probabilities) -> float:
    return -sum(p * math.log2(p) for p in probabilities)


@pytest.mark.parametrize("target", [1.0, 2.0, 2.9])
def test_exponent_achieves_target_entropy(target):
    exponent = solve_exponent(SIZES, 1000, target, max_epochs=4)
    assert entropy(weights(list(Counter(SIZES).elements()), exponent)) == pytest.approx(
        target
    )


def test_exponent_is_clamped_for_unreachable_targets():
    assert solve_exponent(SIZES, 1000, 0.1, 4) == 1
    assert solve_exponent(SIZES, 1000, 9.0, 4) == pytest.approx(0)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = solve_exponent(SIZES, 985_000, 3.0, max_epochs=4)
    assert 985_000 * weights(list(Counter(SIZES).elements()), exponent)[
        -1
    ] == pytest.approx(4 * 1_000)
    with pytest.raises(ValueError, match="more than 4 epochs"):
        solve_exponent(SIZES, 4_000_000, 3.0, max_epochs=4)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    sources = ["hot"] * 600 + ["middling"] * 150 + ["rare"] * 30
    return [
        (doc_id, "word " * (20 + doc_id % 30), source)
        for doc_id, source in enumerate(sources)
    ]


def test_each_source_fills_its_quota_with_evenly_sampled_documents(
    spark, corpus, tmp_path
):
    corpus = with_edge_case_rows([*corpus, (900, "", "wordless")])
    doc_lengths = {doc_id: len(split_words(text)) for doc_id, text, *_ in corpus}
    source_sizes = Counter()
    for doc_id, _, *source in corpus:
        source_sizes[next(iter(source), None)] += doc_lengths[doc_id]
    source_sizes = +source_sizes
    mixture = queries.source_mixture(
        spark, write_source_tables(tmp_path, documents=make_documents_df(spark, corpus))
    ).collect()

    source_weights = {row.source: row.source_weight for row in mixture}
    assert (
        source_weights.keys()
        == source_sizes.keys()
        == {"hot", "middling", "rare", None}
    )
    natural_entropy = entropy(weights(list(source_sizes.values()), 1))
    assert entropy(source_weights.values()) == pytest.approx(
        natural_entropy + 0.75 * (2 - natural_entropy)
    )
    exponent = math.log(source_weights["hot"] / source_weights["rare"]) / math.log(
        source_sizes["hot"] / source_sizes["rare"]
    )
    assert [source_weights[source] for source in source_sizes] == pytest.approx(
        weights(list(source_sizes.values()), exponent)
    )

    for source, max_doc_length in {
        "hot": 49,
        "middling": 49,
        "rare": 49,
        None: 6000,
    }.items():
        sampled_words = sum(
            doc_lengths[row.doc_id] for row in mixture if row.source == source
        )
        assert (
            0
            <= round(source_weights[source] * source_sizes.total()) - sampled_words
            < max_doc_length
        )
    sample_counts = Counter(row.doc_id for row in mixture if row.source == "rare")
    assert (
        len(sample_counts) == 30
        and 1 < min(sample_counts.values()) >= max(sample_counts.values()) - 1
    )

    first_half_words = sum(
        doc_lengths[row.doc_id] for row in mixture if row.position < 0.5
    )
    assert first_half_words / source_sizes.total() == pytest.approx(0.5, abs=0.2)


def test_mixture_depends_on_seed_but_not_on_partitioning(spark, corpus):
    docs = make_documents_df(spark, corpus, clashing=True)
    mixture = mix_sources(docs, budget=5000).toArrow()
    assert rows(mixture.slice(0, 1), *CONFLICTING_COLUMNS) == [CONFLICTING_COLUMNS]
    assert_same_rows(mix_sources(docs.repartition(7), budget=5000), mixture)
    assert rows(mix_sources(docs, budget=5000, seed=1), "doc_id") != rows(
        mixture, "doc_id"
    )
