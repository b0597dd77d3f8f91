"""Player-level transformations for the network game: decisions, dropouts and neighbour counts.

Data is first aggregated to one row per player and round. Per-player windows and arrays are therefore
bounded by the session's number of rounds, regardless of how many events the player logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.games.conditions import MIN_PLAYERS, session_conditions
from coplay.operators.games.network_ties import (
    IS_REQUEST,
    extract_initial_ties,
    extract_tie_requests,
)
from coplay.operators.lanes import KeySalter, JoinSpec, preaggregate_batches
from coplay.operators.relational import append, lookup_join

PLAYER_ROUND_KEY = ["pid", "session", "round"]

DECISION_FIELDS = {"cooperationEvent": ("pid", "round", "action")}

MIN_ROUNDS = 2

_IS_DECISION = "event = 'cooperationEvent' AND pid IS NOT NULL AND round IS NOT NULL AND action IS NOT NULL"
_PLAYER_WINDOW = "PARTITION BY pid, session ORDER BY round"
_SALTED_PLAYER_WINDOW = "PARTITION BY lane, pid, session ORDER BY round"
_CUMULATIVE_WINDOW = f"{_SALTED_PLAYER_WINDOW} ROWS UNBOUNDED PRECEDING"
_UNBOUNDED_WINDOW = (
    f"{_SALTED_PLAYER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)
_PREVIOUS_DECISION = """CASE
    WHEN lag(round) OVER ({history}) = round - 1 AND lag(decisions) OVER ({history}) = 1
    THEN lag(sole_action) OVER ({history}) END AS previous_decision"""
_DECISIONS_PER_LIST = 65_536


def extract_scored_decisions(events: DataFrame) -> DataFrame:
    """Extract complete, non-practice decisions, encoding ``action`` as 1 for cooperate and 0 otherwise."""
    return events.filter(_IS_DECISION).selectExpr(
        "session", "id", "round", "pid", "int(action = 'cooperate') AS action"
    )


def build_session_metadata(events: DataFrame) -> DataFrame:
    """Return each session's condition, last decision round and last rewiring round."""
    return session_conditions(
        events,
        last_round=f"max(round) FILTER (WHERE {_IS_DECISION})",
        last_rewiring=f"max(round) FILTER (WHERE {IS_REQUEST})",
    )


def build_decision_panel(decisions: DataFrame) -> DataFrame:
    """Add each round's decision count and the player's previous-round action, if there was exactly one."""
    player_rounds = (
        decisions.groupBy(*PLAYER_ROUND_KEY)
        .agg(
            *alias_columns(
                decisions="count(*)", sole_action="max(action)", id="max(id)"
            )
        )
        .selectExpr("*", _PREVIOUS_DECISION.format(history=_PLAYER_WINDOW))
    )
    group_sizes = decisions.groupBy("session", "round").agg(
        *alias_columns(group_size="count(*)")
    )
    return lookup_join(
        _expand_to_decisions(player_rounds, decisions),
        group_sizes,
        ["session", "round"],
    ).select(
        "session", "id", "round", "pid", "action", "group_size", "previous_decision"
    )


def collect_player_rounds(
    decisions: DataFrame, sessions: DataFrame, salter: KeySalter
) -> DataFrame:
    """Collect each player's decision ``rounds`` and last round before a gap, joined to ``sessions``."""
    players = (
        decisions.groupBy("pid", "session")
        .agg(*alias_columns(rounds="sort_array(collect_set(round))"))
        .selectExpr(
            "*",
            "size(filter(rounds, (round, index) -> round = index + 1)) AS drop_round",
        )
    )
    return salter.join(players, sessions, ["pid"])


def leavers(players: DataFrame) -> DataFrame:
    """Filter to dropouts: players who played round 1 but missed a round up to the session's ``last_round``."""
    return players.filter("drop_round > 0 AND drop_round < last_round")


def find_dropouts(decisions: DataFrame) -> DataFrame:
    """Return dropouts (see :func:`leavers`) with their session's last round and a ``returned`` flag."""
    last_rounds = decisions.groupBy("session").agg(
        *alias_columns(last_round="max(round)")
    )
    return leavers(
        collect_player_rounds(decisions, last_rounds, KeySalter.of(decisions))
    ).selectExpr(
        "session",
        "pid",
        "drop_round",
        "last_round",
        "int(size(rounds) > drop_round) AS returned",
    )


def compute_degree_changes(
    resolved_requests: DataFrame,
    initial_ties: DataFrame,
    dropouts: DataFrame,
    dropout_losses: DataFrame,
    count_redundant: bool = True,
) -> DataFrame:
    """Return changes to each player's neighbour count under rewiring, keyed by the round they take effect.

    The study double-counts a break in a redundant request, so counts can go negative;
    ``count_redundant=False`` disables this. No-op requests only indicate that a player is in the
    network, so they are all assigned to round 1, where they aggregate into a single row.
    """
    change_sql = (
        "overall_action" if count_redundant else "overall_action * (1 - redundant)"
    )
    return append(
        initial_ties.selectExpr(
            "session", "explode(array(u, v)) AS pid", "1 AS round", "1 AS change"
        ),
        resolved_requests.selectExpr(
            "session",
            "explode(array(pid, nid)) AS pid",
            f"if({change_sql} = 0, 1, round + 1) AS round",
            f"{change_sql} AS change",
        ),
        dropout_losses.selectExpr(
            "session", "pid", "round + 1 AS round", "-1 AS change", "true AS bereft"
        ),
        dropouts.selectExpr(
            "session", "pid", "drop_round + 1 AS round", "true AS gone"
        ),
    )


def find_active_neighbours(
    initial_ties: DataFrame, players: DataFrame, salter: KeySalter
) -> DataFrame:
    """For sessions without rewiring, return a row per player, tie and round in which the neighbour decided."""
    rounds_join = JoinSpec(
        players.filter("last_rewiring IS NULL"),
        on={"pid": "pid"},
        take={"rounds": "rounds"},
    )
    directed_ties = initial_ties.selectExpr(
        "session", "stack(2, u, v, v, u) AS (pid, neighbour)"
    )
    return salter.match(directed_ties, rounds_join).selectExpr(
        "session", "neighbour AS pid", "explode(rounds) AS round", "1 AS active"
    )


def build_degree_timeline(
    decisions: DataFrame,
    degree_changes: DataFrame,
    active_neighbours: DataFrame,
    sessions: DataFrame,
    salter: KeySalter,
) -> DataFrame:
    """Return one row per player and round with a decision or a change in neighbour count (``tally``).

    With rewiring, ``tally`` is the cumulative sum of degree changes; without, it is the number of
    active neighbours. It is null where undefined: for players outside the network, and after rewiring
    has ended. Dropouts also get their first missed round (``gone_from``) and the net change since
    then (``tally_since``).
    """
    decision_counts = decisions.selectExpr(
        *PLAYER_ROUND_KEY, "1 AS decisions", "action AS cooperations"
    )
    sum_aggs = dict.fromkeys(["decisions", "cooperations", "change", "active"], "sum")
    partial_aggregates = preaggregate_batches(
        append(decision_counts, degree_changes, active_neighbours),
        **sum_aggs,
        bereft="max",
        gone="max",
    )
    player_rounds = (
        salter.deal(partial_aggregates, ["pid"])
        .groupBy("lane", *PLAYER_ROUND_KEY)
        .agg(
            *alias_columns(
                decisions="coalesce(sum(decisions), 0)",
                cooperations="sum(cooperations)",
                sole_action="int(max(cooperations) > 0)",
                change="sum(change)",
                active="coalesce(sum(active), 0)",
                bereft="max(bereft)",
                gone="max(gone)",
            )
        )
    )
    running_totals = player_rounds.selectExpr(
        "*",
        _PREVIOUS_DECISION.format(history=_SALTED_PLAYER_WINDOW),
        f"coalesce(sum(change) OVER ({_CUMULATIVE_WINDOW}), 0) AS total",
        f"count(change) OVER ({_UNBOUNDED_WINDOW}) > 0 AS in_network",
        f"max(if(gone, round, NULL)) OVER ({_CUMULATIVE_WINDOW}) AS gone_from",
    ).selectExpr(
        "*",
        f"total - max(if(gone, total, NULL)) OVER ({_CUMULATIVE_WINDOW}) AS tally_since",
    )
    session_metadata = sessions.select(
        "session", "condition", "fluid_dummy", "last_rewiring"
    )
    return salter.join(running_totals, session_metadata, ["pid"]).selectExpr(
        *PLAYER_ROUND_KEY,
        *session_metadata.columns[1:],
        *(
            "decisions",
            "cooperations",
            "previous_decision",
            "bereft",
            "gone_from",
            "tally_since",
        ),
        """CASE WHEN last_rewiring IS NULL AND decisions > 0 THEN active
            WHEN in_network AND round <= last_rewiring + 1 THEN total END AS tally""",
    )


def summarize_rounds(timeline: DataFrame) -> DataFrame:
    """Aggregate the timeline to one row per session, with ``group_sizes`` by round and session-level statistics.

    ``size`` and ``n_rounds`` count only the decisions that have a neighbour count.
    """
    return (
        timeline.groupBy("session", "round")
        .agg(
            *alias_columns(
                group_size="sum(decisions)",
                usable="sum(if(tally IS NULL, 0, decisions))",
                bereft="max(bereft)",
            )
        )
        .groupBy("session")
        .agg(
            *alias_columns(
                group_sizes="map_from_entries(collect_list(struct(round, group_size)))",
                size="sum(if(round = 1, usable, 0))",
                n_rounds="count_if(usable > 0)",
                loss_rounds="collect_list(if(bereft, round, NULL))",
            )
        )
    )


def with_neighbour_counts(
    timeline: DataFrame, round_summary: DataFrame, salter: KeySalter
) -> DataFrame:
    """Add ``num_neighbors``, resetting a dropout's count to 0 if anyone lost a tie to a dropout that round."""
    return salter.join(
        timeline.filter("tally IS NOT NULL"), round_summary, ["pid"]
    ).selectExpr(
        "*",
        "group_sizes[round] AS group_size",
        "if(array_contains(loss_rounds, gone_from), tally_since, tally) AS num_neighbors",
    )


def fill_degree_by_round(neighbour_counts: DataFrame) -> DataFrame:
    """Forward-fill neighbour counts so that players in rewiring sessions have a row for every round."""
    intervals = neighbour_counts.selectExpr(
        "session",
        "pid",
        "round AS changed_in",
        "num_neighbors",
        f"if(last_rewiring IS NOT NULL AND row_number() OVER ({_PLAYER_WINDOW}) = 1, 1, round) AS since",
        f"""if(last_rewiring IS NULL, round,
            coalesce(lead(round) OVER ({_PLAYER_WINDOW}) - 1, last_rewiring + 1)) AS until""",
    )
    return intervals.withColumn(
        "round", F.expr("explode(sequence(since, until))")
    ).selectExpr(
        "session",
        "pid",
        "round",
        "if(round < changed_in, 0, num_neighbors) AS num_neighbors",
    )


def exclusion_reason_sql(
    min_players: int = MIN_PLAYERS, min_rounds: int = MIN_ROUNDS
) -> str:
    """Return SQL that derives a session's exclusion reason from ``condition``, ``size`` and ``n_rounds``."""
    return f"""CASE WHEN condition = 'Other' THEN 'condition'
        WHEN size < {min_players} THEN 'players' WHEN n_rounds < {min_rounds} THEN 'rounds' END"""


def with_exclusion_reason(
    sessions: DataFrame, events: DataFrame, min_players: int = MIN_PLAYERS
) -> DataFrame:
    """Add each session's ``size``, ``n_rounds`` and exclusion ``reason`` (null for valid sessions).

    ``size`` and ``n_rounds`` count only the decisions that have a neighbour count. That depends only on
    network membership and the last rewiring round, so the neighbour counts need not be computed.
    """
    network_members = append(
        extract_initial_ties(events), extract_tie_requests(events)
    ).selectExpr(
        "session", "explode(array(u, v)) AS pid", "coalesce(round, 0) AS tied_in"
    )
    players = (
        append(extract_scored_decisions(events), network_members)
        .groupBy("pid", "session")
        .agg(
            *alias_columns(
                tied_in="max(tied_in)",
                opening="count_if(round = 1)",
                rounds="collect_set(round)",
            )
        )
    )
    round_stats = (
        players.withColumn("round", F.explode_outer("rounds"))
        .groupBy("session", "round", *alias_columns(in_network="tied_in IS NOT NULL"))
        .agg(*alias_columns(tied_in="max(tied_in)", opening="sum(opening)"))
        .withColumn(
            "last_rewiring",
            F.expr("nullif(max(tied_in) OVER (PARTITION BY session), 0)"),
        )
    )
    session_counts = (
        round_stats.filter(
            "last_rewiring IS NULL OR (in_network AND round <= last_rewiring + 1)"
        )
        .groupBy("session")
        .agg(
            *alias_columns(
                size="sum(if(round = 1, opening, 0))", n_rounds="count(DISTINCT round)"
            )
        )
    )
    sessions_with_counts = sessions.join(session_counts, "session", "left").fillna(
        0, ["size", "n_rounds"]
    )
    return sessions_with_counts.withColumn(
        "reason", F.expr(exclusion_reason_sql(min_players))
    )


def build_cooperation_panel(
    timeline: DataFrame,
    round_summary: DataFrame,
    salter: KeySalter,
    min_players: int = MIN_PLAYERS,
) -> DataFrame:
    """Return one row per decision in valid sessions, with the previous action, neighbour count and condition."""
    player_rounds = with_neighbour_counts(
        timeline.filter("decisions > 0"), round_summary, salter
    )
    # A player's decisions in a round differ only in their action. Explode in two steps to bound the array size.
    decision_rows = (
        player_rounds.filter(f"{exclusion_reason_sql(min_players)} IS NULL")
        .withColumn(
            "start", F.expr(f"explode(sequence(1, decisions, {_DECISIONS_PER_LIST}))")
        )
        .withColumn(
            "nth",
            F.expr(
                f"explode(sequence(start, least(start + {_DECISIONS_PER_LIST - 1}, decisions)))"
            ),
        )
    )
    return decision_rows.selectExpr(
        "round",
        "pid",
        "int(nth <= cooperations) AS action",
        "group_size",
        "previous_decision",
        "num_neighbors",
        "session",
        "condition",
        "fluid_dummy",
    )


def _expand_to_decisions(player_rounds: DataFrame, decisions: DataFrame) -> DataFrame:
    """Expand player-rounds to one row per decision. Only the few with multiple decisions need a join."""
    single_decision_rounds = player_rounds.filter("decisions = 1").withColumnRenamed(
        "sole_action", "action"
    )
    multi_decision_rounds = player_rounds.filter("decisions > 1").drop(
        "sole_action", "id"
    )
    return single_decision_rounds.unionByName(
        lookup_join(decisions, multi_decision_rounds, PLAYER_ROUND_KEY)
    )
