"""Tests for game tables, using small logs with hand-computed expected results."""

from __future__ import annotations

import pytest

from coplay.operators.games import groups
from coplay.operators.games.events import GROUP_FOLDER, decode_events
from coplay.operators.games.group_game import GroupGame
from coplay.operators.games.network_game import NetworkGame
from coplay.operators.games.network_players import build_session_metadata
from coplay.operators.games.network_ties import (
    build_edge_intervals,
    extract_initial_ties,
)
from coplay.operators.relational import create_local_dataframe
from tests.support import GameLogBuilder, rows


def make_four_player_chain_log(k: float = 0.3) -> GameLogBuilder:
    log = GameLogBuilder().add("initParameters", k=k)
    for player1, player2 in ("ab", "bc", "cd"):
        log.add("Connected", playerId1=player1, playerId2=player2)
    return log


def add_round_decisions(
    log: GameLogBuilder, round_num: int, players: str, defectors: str = ""
) -> GameLogBuilder:
    for pid in players:
        action = "defect" if pid in defectors else "cooperate"
        log.add("cooperationEvent", pid=pid, round=round_num, action=action)
    return log


def request(log: GameLogBuilder, round_num: int, *requests: str) -> GameLogBuilder:
    for (pid, nid), action in map(str.split, requests):
        log.add(
            "rewiringEvent",
            pid=pid,
            nid=nid,
            round=round_num,
            action=f"{action}Connection",
        )
    return log


def degrees(game: NetworkGame) -> dict[str, list[int]]:
    degrees_by_player: dict[str, list[int]] = {}
    for pid, _, degree in rows(game.degrees, "pid", "round", "num_neighbors"):
        degrees_by_player.setdefault(pid, []).append(degree)
    return degrees_by_player


@pytest.fixture(scope="module")
def rewired_log(spark):
    log = add_round_decisions(make_four_player_chain_log(), 1, "abcd", defectors="c")
    request(
        log, 1, "ac make", "ca make", "bc maintain", "cb break", "ad make", "ac break"
    )
    return add_round_decisions(log, 2, "abcd").frame(spark)


@pytest.fixture(scope="module")
def rewired(rewired_log):
    return NetworkGame(rewired_log, min_players=4)


def test_reciprocal_requests_resolve_to_earlier_request(rewired):
    assert rows(rewired.requests, "pid", "nid", "redundant", "overall_action") == [
        *[("a", "c", 0, 1), ("a", "d", 0, 0), ("b", "c", 0, -1)],
        *[("c", "a", 1, 0), ("c", "b", 1, -1)],
    ]


def test_redundant_break_counts_twice_unless_disabled(rewired, rewired_log):
    assert degrees(rewired) == {"a": [1, 2], "b": [2, 0], "c": [2, 1], "d": [1, 1]}
    deduplicated_game = NetworkGame(rewired_log, count_redundant=False)
    assert degrees(deduplicated_game) == {
        "a": [1, 2],
        "b": [2, 1],
        "c": [2, 2],
        "d": [1, 1],
    }


def test_unreciprocated_request_creates_edge_only_in_snapshots(rewired):
    intervals_df = build_edge_intervals(
        rewired.requests,
        extract_initial_ties(rewired.events),
        build_session_metadata(rewired.events),
    )
    assert rows(intervals_df.drop("session")) == [
        *[("a", "b", 0, 1), ("a", "c", 1, 1), ("a", "d", 1, 1)],
        *[("b", "c", 0, 0), ("c", "d", 0, 1)],
    ]
    assert rows(
        rewired.rewiring, "playerid", "alterid", "state", "previouslytie", "nowtie"
    ) == [
        ("a", "c", "CD", 0, 1),
        ("a", "d", "CC", 0, 0),
        ("b", "c", "CD", 1, 0),
    ]


def test_dropout_removes_only_edges_with_rewiring_events(spark):
    log = request(
        add_round_decisions(make_four_player_chain_log(), 1, "abcd"), 1, "bc maintain"
    )
    request(add_round_decisions(log, 2, "abd"), 2, "ab maintain")
    game = NetworkGame(add_round_decisions(log, 3, "abc").frame(spark))
    assert rows(game.leavers, "pid", "drop_round") == [("c", 1), ("d", 2)]
    assert degrees(game) == {
        "a": [1, 1, 1],
        "b": [2, 1, 1],
        "c": [2, 0, 0],
        "d": [1, 1, 1],
    }


def test_static_network_counts_active_neighbors_and_keeps_duplicate_decisions(spark):
    log = add_round_decisions(
        add_round_decisions(make_four_player_chain_log(k=0), 1, "abcd"),
        1,
        "a",
        defectors="a",
    )
    add_round_decisions(add_round_decisions(log, 2, "ab"), 3, "bc")
    cooperation_df = NetworkGame(log.frame(spark), min_players=4).cooperation.filter(
        "round > 1 OR pid = 'a'"
    )
    assert rows(cooperation_df.drop("session", "condition", "fluid_dummy")) == [
        *[(1, "a", 0, 5, None, 1), (1, "a", 1, 5, None, 1)],
        *[(2, "a", 1, 2, None, 1), (2, "b", 1, 2, 1, 1)],
        *[(3, "b", 1, 2, 1, 1), (3, "c", 1, 2, None, 1)],
    ]


def test_small_sessions_are_excluded(rewired_log):
    game = NetworkGame(rewired_log)
    assert rows(game.exclusions, "size", "n_rounds", "reason") == [(4, 2, "players")]
    assert game.cooperation.isEmpty()


def test_rolls_are_compared_numerically_and_start_next_epoch(spark):
    log = GameLogBuilder(GROUP_FOLDER)
    for roll in ("0.9", "9.1E-4", "", "0.2"):
        log.add("GroupChangeRoll", roll=roll)
    for round_num in range(1, 6):
        log.add("CooperationDecision", pid="a", curRound=round_num)
    epochs_df = groups.assign_round_epochs(
        decode_events(log.frame(spark), groups.EPOCH_FIELDS)
    )
    assert rows(epochs_df.drop("session")) == [
        (1, 0, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 1, 3),
        (5, 0, 5),
    ]


def test_disconnect_removes_all_earlier_parallel_edges(spark):
    log = GameLogBuilder(GROUP_FOLDER)
    for event in "+ab +ba -ab +ba +ab +ac -ca -ad +aa".split():
        log.add(
            "Connected" if event[0] == "+" else "Disconnected",
            playerId1=event[1],
            playerId2=event[2],
        )
    edges_df = groups.get_final_edges(
        groups.extract_tie_events(decode_events(log.frame(spark), groups.TIE_FIELDS))
    )
    assert rows(edges_df.drop("session")) == [("a", "b", 2, 4)]


@pytest.mark.parametrize(
    ("common", "short_session"), [(False, (2, 1.0)), (True, (None, None))]
)
def test_final_round_is_per_session_by_default(spark, common, short_session):
    decisions_df = create_local_dataframe(
        spark,
        [("long", "a", 1, 1, 1), ("long", "a", 2, 0, 3), ("short", "a", 1, 1, 2)],
        "session string, playerid string, round_num int, decision0d1c int, own_group int",
    )
    scores_df = decisions_df.selectExpr("session", "playerid AS pid", "1L AS score")
    actual = rows(
        groups.summarize_scored_players(decisions_df, scores_df, common),
        "session",
        "final_group",
        "av_coop",
    )
    assert actual == [("long", 3, 0.0), ("short", *short_session)]


def test_table_raises_when_required_events_are_not_loaded(spark):
    game = GroupGame(GameLogBuilder(GROUP_FOLDER).frame(spark), also=())
    with pytest.raises(ValueError, match="RewiringDecision"):
        game.rewiring.count()
