"""Tests for distributed ranking and sampling, and for joins on skewed keys."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coplay.operators import ordering
from coplay.operators.relational import (
    append,
    collect_bounded,
    lookup_join,
    create_local_dataframe,
)
from tests.support import assert_same_rows, get_query_plan, rows


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([None, "hot", "hot", "cold"]), st.integers(-9, 9))
    )
)
def test_running_totals_match_naive_sum(spark, entries):
    input_rows = [
        (group, position, weight) for position, (group, weight) in enumerate(entries)
    ]
    df = create_local_dataframe(
        spark, input_rows, "group string, place int, weight int"
    ).repartition(3)
    expected = [
        (
            *row,
            sum(w for g, p, w in input_rows if g == row[0] and p < row[1]),
            sum(w for g, _, w in input_rows if g == row[0]),
        )
        for row in input_rows
    ]
    assert_same_rows(
        ordering.with_running_totals(df, ["group"], ["place"], {"w": "weight"}),
        expected,
    )


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    df = session.range(3000).selectExpr("id", "id % 3 = 0 AS third")
    numbered_df = ordering.with_row_numbers(df, ["id"], by=["third"])
    assert len(numbered_df.inputFiles()) == 7
    mismatch_condition = "position <> if(third, id DIV 3, id - id DIV 3 - 1) OR group_rows <> if(third, 1000, 2000)"
    assert (
        numbered_df.count() == 3000 and numbered_df.filter(mismatch_condition).isEmpty()
    )


def test_sample_depends_on_seed_not_row_order(spark):
    df = spark.range(200).selectExpr("id % 50 AS value")
    sampled_rows = rows(ordering.sample_rows(df, 5, seed=1))
    assert len(sampled_rows) == 5 and {total for _, total in sampled_rows} == {200}
    assert rows(ordering.sample_rows(df.repartition(7), 5, seed=1)) == sampled_rows
    assert rows(ordering.sample_rows(df, 5, seed=2)) != sampled_rows
    assert ordering.sample_rows(df.filter("value = 0"), 5, seed=1).count() == 4


def test_duplicate_rows_are_sampled_without_bias(spark):
    df = spark.range(900).selectExpr("if(id < 300, -1, id) AS value")
    samples_df = append(*[ordering.sample_rows(df, 100, seed) for seed in range(6)])
    assert 160 < Counter(value for value, _ in rows(samples_df))[-1] < 240


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("salt_by", [(), ("id",)])
def test_lookup_join_matches_plain_join(spark, how, salt_by):
    facts_df = spark.range(60).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 7), 6) AS key", "id"
    )
    lookup_df = create_local_dataframe(
        spark, [(0, "a"), (1, "b"), (1, "c"), (None, "d")], "key bigint, tag string"
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how, salt_by),
        facts_df.join(lookup_df, "key", how),
    )


def test_skew_join_optimization_applies_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts_df = session.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    key_counts_df = facts_df.groupBy("key").count()
    result_df = (
        lookup_join(facts_df, key_counts_df, ["key"])
        .groupBy("key")
        .max("value", "count")
    )
    result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_fact_table_is_not_broadcast_even_when_estimated_smaller(spark):
    lookup_df = spark.range(10_000).selectExpr("id", "id * 2 AS twice")
    joined_df = lookup_join(spark.range(10), lookup_df, ["id"]).filter("twice > 4")
    assert "BuildRight" in get_query_plan(joined_df) and joined_df.count() == 7


def test_collect_bounded_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 headings"):
        collect_bounded(spark.range(10), 3, "headings")
