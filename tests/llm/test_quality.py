"""Tests for the quality rules and the quality classifier."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coplay.llm import queries
from coplay.llm.quality_classifier import (
    classify_quality,
    parse_url_levels,
    with_site_quality,
)
from coplay.llm.quality_rules import (
    drop_low_quality,
    fit_label_model,
    apply_quality_rules,
)
from coplay.operators.relational import create_local_dataframe
from tests.llm.support import (
    make_documents_df,
    junk,
    assign_doc_ids,
    prose,
    write_source_tables,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows, get_query_plan, rows

LABELS_SCHEMA = "doc_id long, quality int"


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_text_metrics_match_reference_implementation(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "#", "<é>", " ", " ", " ", "\n", "\t", "\r"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)
    ]
    records = with_edge_case_rows(
        assign_doc_ids(
            [prose(0), junk(3), "a a a", "a a a a", "a b c x a b c", *random_texts]
        )
    )
    result_df = queries.quality_rule_verdicts(
        spark,
        write_source_tables(tmp_path, documents=make_documents_df(spark, records)),
    )
    assert_same_rows(
        result_df.drop("kept", "quality"),
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text in records],
    )
    assert result_df.where("base_failed AND kept").isEmpty()
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.55)

    def sample_votes(label: int) -> tuple[int, ...]:
        return tuple(
            0 if rng.random() < 0.3 else label if rng.random() < a else -label
            for a in accuracies
        )

    pattern_counts = Counter(
        sample_votes(1 if rng.random() < 0.7 else -1) for _ in range(40_000)
    )
    model = fit_label_model(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_drops_low_quality_documents_but_keeps_one_failing_a_single_rule(spark):
    unpunctuated = prose(100).replace(".", "")
    records = with_edge_case_rows(
        assign_doc_ids([*map(prose, range(40)), unpunctuated, *map(junk, range(12))])
    )
    docs_df = make_documents_df(spark, records, clashing=True)
    assert_same_rows(
        drop_low_quality(docs_df), docs_df.where("doc_id <= 40 OR doc_id IS NULL")
    )
    assert -1 in apply_quality_rules(docs_df).where("doc_id = 40").first().votes


def test_quality_filter_preserves_clean_corpus_and_handles_empty_input(spark):
    docs_df = make_documents_df(
        spark, assign_doc_ids(prose(seed, 50 + 10 * seed) for seed in range(30))
    )
    assert drop_low_quality(docs_df).count() == 30
    assert drop_low_quality(make_documents_df(spark, [])).isEmpty()


def test_classifier_generalizes_to_unlabeled_documents(spark, tmp_path):
    is_good = {doc_id: doc_id % 5 > 0 for doc_id in range(400)}
    records = with_edge_case_rows(
        [
            (doc_id, (prose if good else junk)(doc_id))
            for doc_id, good in is_good.items()
        ]
    )
    labels = [
        *((doc_id, int(is_good[doc_id])) for doc_id in range(250)),
        (1, 0),
        (300, None),
        (None, 1),
    ]
    tables = {
        "documents": make_documents_df(spark, records, clashing=True),
        "labels": create_local_dataframe(spark, labels, LABELS_SCHEMA),
    }
    result = rows(
        queries.document_quality(spark, write_source_tables(tmp_path, **tables)),
        "doc_id",
        "kept",
    )
    is_kept = dict(result)
    assert len(result) == len(records)
    assert all(is_kept[doc_id] == is_good[doc_id] for doc_id in range(250, 400))
    assert not any(is_kept[doc_id] for doc_id, text in records if not split_words(text))


def test_classifier_handles_empty_labels_and_documents(spark):
    empty_labels_df = create_local_dataframe(spark, [], LABELS_SCHEMA)
    assert rows(
        classify_quality(make_documents_df(spark, [(1, prose(1))]), empty_labels_df),
        "quality",
    ) == [(0.5,)]
    assert classify_quality(make_documents_df(spark, []), empty_labels_df).isEmpty()


def test_sparse_sites_shrink_toward_parent_and_large_sites_keep_own_mean(spark):
    site_stats = {
        (1, 10): (0.95, 300),
        (1, 11): (0.6, 300),
        (2, 20): (0.1, 300),
        (2, 21): (0.3, 300),
    }
    site_stats |= {(1, 12): (0.0, 2), (2, 22): (1.0, 2), (3, 30): (1.0, 1)}
    scored_rows = [
        (list(site), float(n < good_rate * size))
        for site, (good_rate, size) in site_stats.items()
        for n in range(size)
    ]
    result_df = with_site_quality(
        create_local_dataframe(
            spark, scored_rows, "sites array<long>, text_quality double"
        ),
        2,
    )
    prior = dict(result_df.groupBy(F.col("sites")[1]).avg("site_quality").collect())
    assert [prior[path] for path in (10, 11, 20, 21)] == pytest.approx(
        [0.95, 0.6, 0.1, 0.3], abs=0.02
    )
    assert 0.6 < prior[12] < 0.775 and 0.2 < prior[22] < 0.4
    # The prior is leave-one-out, so a host's only document falls back to the corpus mean.
    assert prior[30] == pytest.approx((585 + 3 + 1) / (1205 + 2))


def test_parses_host_and_first_directory_from_url(spark):
    urls = [
        "https://WWW.Example.com/en/a/1?x=2",
        "http://m.example.com/page.html",
        "not a url",
        None,
    ]
    levels_df = create_local_dataframe(
        spark, [(url,) for url in urls], "url string"
    ).select(*parse_url_levels("url"))
    assert [tuple(row) for row in levels_df.collect()] == [
        ("example.com", "en"),
        ("example.com", ""),
        (None, None),
        (None, None),
    ]
