"""Test that session rows are co-located and that no step shuffles or recomputes them unnecessarily."""

from __future__ import annotations

import re

import pytest

from coplay.operators import lanes, relational
from coplay.operators.analysis.charts import study_counts
from coplay.operators.games.events import GROUP_FOLDER, decode_events
from coplay.operators.games.group_game import GroupGame
from coplay.operators.games.network_game import NetworkGame
from coplay.operators.games.network_players import DECISION_FIELDS
from coplay.operators.games.validation import validate_log
from coplay.operators.ordering import sample_rows
from coplay.session import default_settings
from tests.support import GameLogBuilder, assert_same_rows, get_query_plan, rows
from tests.test_games import make_four_player_chain_log, add_round_decisions, request


def test_only_skewed_sessions_are_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lanes, "CROWDED_ROWS", 1_000)
    monkeypatch.setattr(lanes, "TASK_ROWS", 5_000)
    log = GameLogBuilder(session="e1_crowded")
    for session_log, n_players in (
        (log, 6_000),
        (unskewed_log := GameLogBuilder(session="e1_ordinary"), 100),
    ):
        add_round_decisions(session_log, 1, [f"p{i}" for i in range(n_players)])
    log.rows += unskewed_log.rows
    events_df = decode_events(log.frame(spark), DECISION_FIELDS)
    session_partitions = rows(events_df.selectExpr("session", "spark_partition_id()"))
    sessions = [session for session, _ in set(session_partitions)]
    assert (
        len(session_partitions) == 6_100
        and sessions.count("e1_ordinary") == 1
        and sessions.count("e1_crowded") > 1
    )


def test_salting_does_not_change_session_tables(spark, monkeypatch):
    log = request(
        add_round_decisions(make_four_player_chain_log(), 1, "abcd", "c"),
        1,
        "ac make",
        "ca make",
        "cb break",
    )
    log = add_round_decisions(add_round_decisions(log, 2, "aabc"), 2, "a", "a").frame(
        spark
    )
    game = NetworkGame(log, min_players=4)
    cooperation = game.cooperation.toArrow()
    rewiring = game.rewiring.toArrow()
    assert [
        row[2]
        for row in rows(cooperation, "pid", "round", "action")
        if row[:2] == ("a", 2)
    ] == [0, 1, 1]
    monkeypatch.setattr(lanes, "CROWDED_ROWS", 1)
    salted_game = NetworkGame(log, min_players=4)
    assert_same_rows(salted_game.cooperation, cooperation)
    assert_same_rows(salted_game.rewiring, rewiring)


@pytest.fixture
def large_joins(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with default_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        yield


def test_rewiring_table_colocates_session_rows_without_broadcast(spark, large_joins):
    log = make_four_player_chain_log()
    for round_num in range(1, 7):
        request(
            add_round_decisions(log, round_num, "abcd", "c"),
            round_num,
            "ab maintain",
            "bc maintain",
            "cd maintain",
        )
    partition_ids = rows(
        NetworkGame(log.frame(spark), min_players=4).rewiring.selectExpr(
            "spark_partition_id()"
        )
    )
    assert len(partition_ids) == 18 and len(set(partition_ids)) == 1


def test_group_tables_colocate_session_rows_without_broadcast(spark, large_joins):
    log = GameLogBuilder(GROUP_FOLDER)
    for pid in "abcdefghijkl":
        log.add("ChooseGroup", pid=pid, curRound=1, group=1).add(
            "ChangeGroup", pid=pid, curRound=1, group=2
        )
        log.add("CooperationDecision", pid=pid, curRound=1, group=1, cooperation=1)
        log.add("RewiringDecision", pid=pid, curRound=1, group=2, decision=1)
    game = GroupGame(log.frame(spark))
    for df in (game.cooperation, game.rewiring):
        partition_ids = rows(df.selectExpr("spark_partition_id()"))
        assert len(partition_ids) == 12 and len(set(partition_ids)) == 1


@pytest.mark.parametrize("crowded", [[], ["s1"]])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_key_salter_matches_plain_join_with_duplicate_and_null_keys(
    spark, crowded, how
):
    session_expr = "concat('s', nullif(id % 4, 0)) AS session"
    facts_df = spark.range(84).selectExpr(session_expr, "nullif(id % 7, 0) AS key")
    lookup_df = spark.range(50).selectExpr(
        session_expr, "nullif(id % 5, 0) AS key", "nullif(id % 6, 1) AS value"
    )
    actual_df = lanes.KeySalter("session", crowded, n_rows=84, tasks=2).match(
        facts_df,
        lanes.JoinSpec(
            lookup_df, on={"key": "key"}, take={"next": "value"}, optional=how == "left"
        ),
        lanes.JoinSpec(
            lookup_df,
            on={"next": "key"},
            take={"last": "value"},
            optional=how == "left",
            repeats=True,
        ),
    )
    expected_df = facts_df.join(
        lookup_df.toDF("session", "key", "next"), ["session", "key"], how
    )
    expected_df = expected_df.join(
        lookup_df.toDF("session", "next", "last"), ["session", "next"], how
    )
    assert (
        crowded or len(re.findall(r"\(\d+\) Exchange", get_query_plan(actual_df))) == 1
    )
    assert_same_rows(actual_df, expected_df.select("session", "key", "next", "last"))


def test_join_key_hash_has_at_most_16_bits_of_entropy(spark):
    hashes_df = spark.range(200_000).select(relational._hash_join_key(["id"]))
    assert 1_000 < hashes_df.distinct().count() <= 1 << 16


def test_group_tables_reuse_materialized_eligible_sessions(spark):
    log = GameLogBuilder(GROUP_FOLDER).add("ChooseGroup", pid="a", curRound=1, group=1)
    log.add("CooperationDecision", pid="a", curRound=1, group=1, cooperation=1)
    game = GroupGame(log.frame(spark), min_players=1)
    assert rows(game.cooperation, "playerid", "ingroup") == [("a", 1)]
    assert set(game.cooperation.inputFiles()).isdisjoint(game.events.inputFiles())


def test_network_tables_reuse_materialized_requests(spark):
    log = add_round_decisions(
        request(
            add_round_decisions(make_four_player_chain_log(), 1, "abcd"),
            1,
            "ac make",
            "ca make",
        ),
        2,
        "abcd",
    )
    game = NetworkGame(log.frame(spark), min_players=4)
    request_files = set(game.requests.inputFiles())
    assert request_files.isdisjoint(game.events.inputFiles()) and request_files <= set(
        game.rewiring.inputFiles()
    )


def test_duplicates_are_detected_across_batches_with_bounded_task_size(
    spark, monkeypatch
):
    monkeypatch.setattr(lanes, "TASK_ROWS", 4)
    log_df = add_round_decisions(GameLogBuilder(), 1, "abcd").frame(spark)
    report_df = validate_log(log_df.union(log_df).union(log_df))
    assert re.search(r"hashpartitioning\(lane#\w+, 9\)", get_query_plan(report_df))
    assert rows(
        report_df.filter("violations > 0"), "rule", "violations", "sessions"
    ) == [("repeated_row", 24, 1)]


def test_sample_and_row_count_use_single_scan(spark):
    sample_df = sample_rows(spark.range(50), 5, seed=1)
    assert (
        "Range" not in get_query_plan(sample_df)
        and rows(sample_df, "source_rows") == [(50,)] * 5
    )


def test_study_counts_use_single_scan_of_decisions(spark):
    decisions_df = spark.range(6).selectExpr(
        "1 AS experiment",
        "'Fluid' AS condition",
        "'e1_day' AS session",
        "id % 2 + 1 AS round",
        "string(id % 3) AS pid",
    )
    counts_df = study_counts(
        decisions_df,
        relational.create_local_dataframe(
            spark, [("0", "x")], "pid string, empanel_id string"
        ),
    )
    assert "Range" not in get_query_plan(counts_df)
    assert rows(counts_df) == [
        (1, condition, 1, 3, 1, 3, 6) for condition in ("All", "Fluid")
    ]
