"""Test near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from coplay.llm import components, queries
from coplay.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from coplay.llm.shingles import SimilarityConfig
from coplay.operators.relational import create_local_dataframe
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    assign_doc_ids,
    prose,
    write_source_tables,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, rows


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_duplicates(records: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in records]
    component = {doc_id: doc_id for doc_id, _ in records}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if None not in (id_a, id_b) and a & b and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted([component[id_a], component[id_b]])
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(doc_shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def make_sequential_text(start: int, n_shingles: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n_shingles + 4))


def test_components_match_brute_force(spark, tmp_path):
    originals = [prose(seed, 40 + 15 * seed) for seed in range(15)]
    texts = [
        *originals,
        *(
            replace_random_words(text, n_edits, seed)
            for seed, text in enumerate(originals)
            for n_edits in (0, 2, 5)
        ),
        originals[1].upper().replace(" ", " \t"),
        # A transitive chain with disjoint endpoints, a pair at exactly 75% Jaccard similarity, and a pair just below.
        *(make_sequential_text(1000 + 10 * step, 100) for step in range(12)),
        *(
            make_sequential_text(0, 75),
            make_sequential_text(0, 100),
            make_sequential_text(5000, 149),
            make_sequential_text(5000, 200),
        ),
        *("two words", "words two", "été", "ÉTÉ", "", None),
    ]
    random.Random(1).shuffle(texts)
    records = with_edge_case_rows(assign_doc_ids(texts, first=-20))
    source_dir = write_source_tables(
        tmp_path, documents=make_documents_df(spark, records, clashing=True)
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, source_dir),
        brute_force_near_duplicates(records),
    )


def test_groups_much_larger_than_block_size_match_brute_force(spark):
    base_text = prose(1, 150)
    shared_prefix = prose(2, 100)
    prefixed_texts = [
        f"{shared_prefix} {prose(100 + seed, 10 + seed)}" for seed in range(60)
    ]
    texts = [
        *(replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(90)),
        *[prose(3)] * 40,
        *prefixed_texts,
        *(
            replace_random_words(text, 3, seed)
            for seed, text in enumerate(prefixed_texts[::6])
        ),
    ]
    random.Random(2).shuffle(texts)
    records = assign_doc_ids(texts)
    assert_same_rows(
        near_duplicate_components(make_documents_df(spark, records), block_documents=4),
        brute_force_near_duplicates(records),
    )


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text = prose(1)
    records = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
        (8, None),
        (9, None),
        (None, text),
    ]
    expected = make_documents_df(spark, records[2:], clashing=True)
    assert_same_rows(
        drop_near_duplicates(make_documents_df(spark, records, clashing=True)), expected
    )


def test_signature_match_rate_approximates_jaccard_similarity():
    rng = np.random.default_rng(1)
    config = SimilarityConfig()
    unions = rng.integers(1 << 63, size=(400, 80), dtype=np.uint64)
    matches = np.array(
        [
            config.signature(union[:70]) == config.signature(union[10:])
            for union in unions
        ]
    )
    min_hash_matches, max_hash_matches = np.split(matches, 2, axis=1)
    assert (min_hash_matches.mean(), max_hash_matches.mean()) == pytest.approx(
        (0.75, 0.75), abs=0.01
    )
    assert matches.reshape(400, -1, 4).all(axis=2).mean() == pytest.approx(
        0.75**4, abs=0.015
    )


def test_random_path_graph_across_partitions_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_LINKS_AT_ONCE", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids = random.Random(3).sample(range(100), 100)
    edges = create_local_dataframe(
        session, [*pairwise(ids), (500, 501), (7, 7)], components.EDGE_SCHEMA
    )
    assert rows(components.connected_components(edges)) == [
        *((vertex, 0) for vertex in range(1, 100)),
        (501, 500),
    ]


def test_vertex_with_edges_in_two_merge_batches_gets_one_root(monkeypatch):
    monkeypatch.setattr(components, "MAX_LINKS_AT_ONCE", 2)
    batches = [
        pa.record_batch({"doc_id": ids, "root": roots})
        for ids, roots in [([5, 9], [4, 3]), ([9], [1])]
    ]
    merged = pa.Table.from_batches(components._merge_edge_batches(iter(batches)))
    assert rows(merged) == [(3, 1), (5, 4), (9, 1)]
