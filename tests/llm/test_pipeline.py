"""End-to-end tests for the five-stage corpus pipeline. All email addresses are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from coplay.sources.storage import Folder, VersionedFolder
from tests.llm.support import (
    make_documents_df,
    replace_random_words,
    junk,
    prose,
    write_source_tables,
    with_edge_case_rows,
)
from tests.support import stopped_before_finishing


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    """Return each stage's output rows from a run that crashes once and is then resumed."""
    clean_records = [
        (doc_id, prose(doc_id), "hot" if doc_id >= 10 else "rare")
        for doc_id in range(2, 80)
    ]
    dirty_records = [
        (0, f"{prose(500)} Write to jo@example.com.", "rare"),
        (100, prose(2), "hot"),
        (101, replace_random_words(prose(3), 1, 1), "hot"),
        *((200 + seed, junk(300 + seed), "rare") for seed in range(8)),
    ]
    docs_df = make_documents_df(
        spark, with_edge_case_rows([*clean_records, *dirty_records]), clashing=True
    )
    source_dir = write_source_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs_df
    )
    output_dir = tmp_path_factory.mktemp("out")
    with stopped_before_finishing("packing"):
        corpus_pipeline.run(spark, source_dir, output_dir)
    corpus_pipeline.run(spark, source_dir, output_dir)
    assert len(list((output_dir / "near_duplicates").iterdir())) == 1
    stage_dirs = {
        name: VersionedFolder(Folder(spark, str(output_dir / name))).latest()
        for name, _ in corpus_pipeline.STAGES
    }
    stage_dfs = {
        name: spark.read.parquet(stage_dir.path)
        for name, stage_dir in stage_dirs.items()
    }
    assert all(df.dtypes == docs_df.dtypes for df in list(stage_dfs.values())[:-1])
    return {name: df.collect() for name, df in stage_dfs.items()}


def ids(stage_rows: list) -> Counter:
    return Counter(row.doc_id for row in stage_rows)


def test_filters_low_quality_documents_then_deduplicates(stages):
    assert ids(stages["quality_rules"]) == Counter(
        [0, *range(2, 80), 2, 100, 101, None]
    )
    assert ids(stages["near_duplicates"]) == Counter([0, *range(2, 80), None])


def test_redaction_changes_only_text_containing_pii(stages):
    before = {row.doc_id: row.text for row in stages["near_duplicates"]}
    after = {row.doc_id: row.text for row in stages["personal_data"]}
    assert after == before | {0: f"{prose(500)} Write to [EMAIL]."}
    assert all(row.n_chars == len(row.text) for row in stages["personal_data"])


def test_upsamples_rare_source_and_downsamples_dominant_source(stages):
    counts_by_source = Counter(row.source for row in stages["source_mixing"])
    assert counts_by_source["rare"] > 9 and counts_by_source["hot"] < 70


def test_packs_every_sampled_copy_of_each_document(stages):
    assert ids([row for row in stages["packing"] if row.piece == 0]) == ids(
        stages["source_mixing"]
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 2048
        for row in stages["packing"]
    )


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_source_tables(tmp_path, documents=make_documents_df(spark, []))
    ).isEmpty()
