"""Tests for sharding by extendible hashing, checked against a reference that splits buckets one bit at a time."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from coplay.llm import queries
from coplay.llm.sharding import assign_shards
from tests.llm.support import (
    make_documents_df,
    assign_doc_ids,
    prose,
    write_source_tables,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, get_query_plan, rows


def split(entries: list[tuple], max_bytes: int, prefix: str = "") -> list[tuple]:
    if (
        sum(size for _, _, size in entries) <= max_bytes
        or len({bits for _, bits, _ in entries}) == 1
    ):
        return [
            (doc_id, int(f"1{prefix}", 2), len(prefix), size)
            for doc_id, _, size in entries
        ]
    child_buckets = {
        prefix + bit: [entry for entry in entries if entry[1][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for child_prefix, child_entries in child_buckets.items()
        for row in split(child_entries, max_bytes, child_prefix)
    ]


def test_splits_only_oversized_buckets_and_writes_every_row(spark, tmp_path):
    docs_df = make_documents_df(
        spark,
        with_edge_case_rows(
            assign_doc_ids(prose(seed, 5 + seed) for seed in range(200))
        ),
        clashing=True,
    )
    hashed_rows = docs_df.select(
        "doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text")
    ).collect()
    entries = [
        (doc_id, format(hash_value % (1 << 64), "064b"), size or 1)
        for doc_id, hash_value, size in hashed_rows
    ]
    result_df = queries.document_shards(
        spark,
        write_source_tables(tmp_path, documents=docs_df),
        tmp_path,
        max_bytes=12_000,
    )
    expected = split(entries, 12_000)
    assert_same_rows(result_df, expected)
    assert len({depth for _, _, depth, _ in expected}) > 3

    files = list((tmp_path / "shards").rglob("*.parquet"))
    assert sorted(file.parent.name for file in files) == sorted(
        {f"shard={shard}" for _, shard, _, _ in expected}
    )
    assert_same_rows(
        spark.read.parquet(*map(str, files)).drop("n_bytes", "depth"), docs_df
    )


def test_distributes_duplicate_rows_across_shards_within_size_limit(spark):
    records = [*[(1, "x" * 100)] * 150, *assign_doc_ids(["y" * 100] * 150, first=2)]
    sharded_df = assign_shards(make_documents_df(spark, records), max_bytes=2_000)
    counts_by_shard = Counter(shard for (shard,) in rows(sharded_df, "shard"))
    assert counts_by_shard.total() == 300 and max(counts_by_shard.values()) <= 20
    assert not re.search("Python|Arrow|Pandas", get_query_plan(sharded_df))


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert queries.document_shards(
        spark, write_source_tables(tmp_path, documents=make_documents_df(spark, []))
    ).isEmpty()
