"""Tests for game log parsing and validation."""

from __future__ import annotations

from datetime import datetime

import pytest

from coplay.operators.games import events, scores
from coplay.operators.games.validation import validate_log
from tests.support import GameLogBuilder, make_log_df, rows


def test_event_rows_are_merged_across_files_and_repeated_fields(spark):
    def make_row(file_name, time, name, value):
        return file_name, "Cycle1-Experiment1", 5, "cooperationEvent", time, name, value

    log_rows = [
        make_row("e1_day_1.csv", "2017-09-14 20:00:02,5", "pid", "a"),
        make_row("e1_day_2.csv", "2017-09-14 20:00:01", "pid", "b"),
        make_row("e1_day_1.csv", "2017-09-14 19", "round", ""),
        make_row("e1_day_1.csv", None, "curRound", "_3.0"),
        make_row("e1_day_1.csv", None, "note", "x"),
        make_row("e1_day_1.csv", None, "note", "y"),
        make_row("e1_day_1.csv", None, "", "nameless"),
        make_row("e1_day_1 (1).csv", "2017-01-01 00:00:00", "action", "cooperate"),
        make_row("test_day_1.csv", None, "pid", "z"),
        make_row("e1_1.csv", None, "pid", "z"),
    ]
    actual_df = events.summarize_events(make_log_df(spark, log_rows)).drop(
        "folder", "event"
    )
    assert rows(actual_df) == [
        ("e1_day", 5, datetime(2017, 9, 14, 20, 0, 1), 3, "b", 3, None)
    ]


def test_final_scores_are_derived_from_both_layouts_and_elapsed_time(spark):
    network_log = GameLogBuilder(events.NETWORK_FOLDER).add(
        "FinalScore", a=1500, b="-20.0", c="n/a", score=7
    )
    group_log = (
        GameLogBuilder(events.GROUP_FOLDER)
        .add("FinalScore", pid="a", score=300)
        .add("FinalScore", score=1)
    )
    timed_log = (
        GameLogBuilder(events.TIMED_FOLDER)
        .add("GameStart", "20:00:00,500")
        .add("GameStart", "19:00:00")
    )
    for player, time in [
        ("a", "20:00:43,400"),
        ("b", "20:05:02"),
        ("c", "20:00:00,100"),
    ]:
        timed_log.add("PlayerWaiting", time, player=player)

    log_df = make_log_df(spark, network_log.rows + group_log.rows + timed_log.rows)
    actual_df = scores.get_final_scores(
        events.decode_events(log_df, scores.SCORE_FIELDS)
    )
    assert rows(actual_df, "experiment", "pid", "score") == [
        *[(1, "a", 1500), (1, "b", -20), (1, "score", 7), (2, "a", 300)],
        *[(3, "a", 2580), (3, "b", 0), (3, "c", 0)],
    ]


@pytest.mark.parametrize(("dedup", "expected"), [(False, (2, 1000)), (True, (1, 500))])
def test_equal_scores_across_sessions_are_summed_unless_deduplicated(
    spark, dedup, expected
):
    log_rows = [
        row
        for session in ("e1_mon", "e1_tue")
        for row in GameLogBuilder(session=session)
        .add("clientLogIn", clientId="a")
        .add("FinalScore", a=500, b=9)
        .rows
    ]
    decoded_df = events.decode_events(
        make_log_df(spark, log_rows), scores.STARTER_FIELDS, scores.SCORE_FIELDS
    )
    totals_df = scores.compute_player_totals(decoded_df, dedup)
    assert rows(totals_df, "plays_exp1", "points_exp1") == [expected]


def test_validation_reports_missing_column(spark):
    with pytest.raises(ValueError, match="lacks the required column.*data_name"):
        validate_log(GameLogBuilder().add("initStart").frame(spark).drop("data_name"))
