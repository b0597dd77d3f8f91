"""Tie-level transformations for the network game: rewiring requests and the resulting network.

Pairs are stored with ``u < v``. Each pair's history is independent of every other pair, so all
operations are keyed by pair and even a very large session is distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.lanes import KeySalter, JoinSpec, preaggregate_batches
from coplay.operators.relational import append, lookup_join

PAIR_KEY = ["session", "u", "v"]

INITIAL_TIE_FIELDS = {"Connected": ("player1", "player2")}
REQUEST_FIELDS = {"rewiringEvent": ("pid", "nid", "round", "action")}

IS_REQUEST = "event = 'rewiringEvent' AND pid <> nid AND round IS NOT NULL AND action IS NOT NULL"

# A request's ``code`` is the sign of this value. Only an explicit makeConnection can create a tie.
_MAKE_CONNECTION_CODE = 2
_ACTION_CODE_SQL = f"""CASE action WHEN 'breakConnection' THEN -1 WHEN 'maintainConnection' THEN 0
    WHEN 'makeConnection' THEN {_MAKE_CONNECTION_CODE} ELSE 1 END"""

_PAIR_WINDOW = "PARTITION BY u, v, session ORDER BY round"


def extract_initial_ties(events: DataFrame) -> DataFrame:
    """Extract the initial network: one row per ``Connected`` event, regardless of when it was logged."""
    return events.filter("event = 'Connected' AND player1 <> player2").selectExpr(
        "session", "least(player1, player2) AS u", "greatest(player1, player2) AS v"
    )


def extract_tie_requests(events: DataFrame) -> DataFrame:
    """Extract complete rewiring requests keyed by pair, with ``from_u`` indicating which player sent each."""
    return events.filter(IS_REQUEST).selectExpr(
        "session",
        "least(pid, nid) AS u",
        "greatest(pid, nid) AS v",
        "round",
        "id",
        "pid < nid AS from_u",
        f"{_ACTION_CODE_SQL} AS move",
    )


def resolve_requests(requests: DataFrame, salter: KeySalter | None = None) -> DataFrame:
    """Deduplicate to each player's first request per pair and round, and match it to the other player's.

    The earlier of two reciprocal requests holds the joint outcome and the later is flagged ``redundant``:
    a tie is made if both players request it and broken if either requests a break. ``either_makes`` is
    true if either explicitly asked to connect. Passing ``salter`` co-locates each session's requests.
    """
    group_key = [*PAIR_KEY, "round"]
    if salter:
        requests = salter.deal(preaggregate_batches(requests, id="min"), ["u", "v"])
        group_key = ["lane", *group_key]
    first_requests = requests.groupBy(*group_key).agg(
        *alias_columns(
            u_id="min(id) FILTER (WHERE from_u)",
            u_move="min_by(move, id) FILTER (WHERE from_u)",
            v_id="min(id) FILTER (WHERE NOT from_u)",
            v_move="min_by(move, id) FILTER (WHERE NOT from_u)",
        )
    )
    directed_requests = first_requests.selectExpr(
        "session",
        "round",
        """stack(2, u, v, u_id, u_move, v_id, v_move, v, u, v_id, v_move, u_id, u_move)
            AS (pid, nid, id, move, mirror_id, mirror_move)""",
    ).filter("id IS NOT NULL")
    return directed_requests.selectExpr(
        "session",
        "round",
        "pid",
        "nid",
        "id",
        "int(sign(move)) AS code",
        "if(mirror_id > id, int(sign(mirror_move)), 0) AS alt_code",
        "if(mirror_id < id, 1, 0) AS redundant",
        f"greatest(move, mirror_move) = {_MAKE_CONNECTION_CODE} AS either_makes",
    ).withColumn("overall_action", F.least("code", "alt_code"))


def compute_dropout_losses(
    resolved_requests: DataFrame,
    initial_ties: DataFrame,
    dropouts: DataFrame,
    salter: KeySalter,
) -> DataFrame:
    """Return one row per tie that a player (``pid``) loses in a round because the neighbour dropped out.

    Following the study, only ties with a rewiring request in that round count as lost: newly made
    ties, and initial ties left unchanged. Rows are filtered to the few requests and ties that involve
    a dropout before grouping by pair.
    """
    non_break_requests = resolved_requests.filter("overall_action >= 0").selectExpr(
        "session",
        "least(pid, nid) AS u",
        "greatest(pid, nid) AS v",
        "round",
        "overall_action",
    )
    dropout_joins = (
        JoinSpec(
            dropouts,
            on={endpoint: "pid"},
            take={f"{endpoint}_exit": "drop_round"},
            optional=True,
        )
        for endpoint in "uv"
    )
    return (
        salter.match(append(non_break_requests, initial_ties), *dropout_joins)
        .selectExpr("*", "stack(2, u, u_exit, v, v_exit) AS (leaver, drop_round)")
        .filter("coalesce(round, drop_round) = drop_round")
        .groupBy(*PAIR_KEY, "drop_round")
        .agg(
            *alias_columns(
                lost="count_if(overall_action = 1) + if(max(round IS NULL), count_if(overall_action = 0), 0)",
                survivor="CASE WHEN every(leaver = u) THEN v WHEN every(leaver = v) THEN u END",
            )
        )
        .filter("survivor IS NOT NULL")
        .selectExpr(
            "session",
            "drop_round AS round",
            "explode(array_repeat(survivor, int(lost))) AS pid",
        )
    )


def build_edge_intervals(
    resolved_requests: DataFrame, initial_ties: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the intervals of rounds that end with each pair connected, up to the session's ``last_rewiring``.

    Round 0 is the initial network. Sessions without rewiring have no intervals.
    """
    intervals = (
        _aggregate_pair_rounds(resolved_requests, initial_ties.distinct())
        .filter("tied IS NOT NULL")
        .selectExpr(
            *PAIR_KEY,
            "round",
            "tied",
            f"lag(tied, 1, false) OVER ({_PAIR_WINDOW}) AS was",
        )
        .filter("tied <> was")
        .selectExpr("*", f"lead(round) OVER ({_PAIR_WINDOW}) AS untied_in")
        .filter("tied")
    )
    last_rewiring_rounds = sessions.select("session", "last_rewiring").dropna()
    return lookup_join(
        intervals, last_rewiring_rounds, ["session"], salt_by=["u", "v"]
    ).selectExpr(
        *PAIR_KEY,
        "round AS first_round",
        "coalesce(untied_in - 1, last_rewiring) AS last_round",
    )


def build_tie_decisions(
    resolved_requests: DataFrame, initial_ties: DataFrame, salter: KeySalter
) -> DataFrame:
    """Return the outcome and the tie state before and after, for each pair and round with a request."""
    preceding_window = "PARTITION BY lane, u, v, session ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        salter.deal(
            _aggregate_pair_rounds(
                resolved_requests, preaggregate_batches(initial_ties)
            ),
            ["u", "v"],
        )
        .selectExpr(
            "*",
            f"coalesce(last(tied, true) OVER ({preceding_window}), false) AS was_tied",
        )
        .filter("round > 0")
        .selectExpr(
            "session",
            "round",
            "if(from_u, u, v) AS playerid",
            "if(from_u, v, u) AS alterid",
            "int(was_tied) AS previouslytie",
            "int(if(was_tied, overall_action <> -1, overall_action = 1)) AS nowtie",
            "int(overall_action <> 0) AS action_num",
            "int(overall_action = -1) AS break_tie",
            "int(overall_action = 1) AS make_tie",
        )
    )


def with_dyad_state(
    tie_decisions: DataFrame, decisions: DataFrame, salter: KeySalter
) -> DataFrame:
    """Add both players' actions in that round, dropping rows where either decision is missing."""
    actions = decisions.selectExpr(
        "session", "round", "pid", "if(action = 1, 'C', 'D') AS action"
    )
    action_joins = (
        JoinSpec(
            actions,
            on={"round": "round", f"{role}id": "pid"},
            take={f"{role}action": "action"},
            repeats=True,
        )
        for role in ("player", "alter")
    )
    return (
        salter.match(tie_decisions, *action_joins)
        .withColumn("state", F.concat("playeraction", "alteraction"))
        .selectExpr(
            "*",
            "int(alteraction = 'D') AS other_d",
            "int(state = 'CC') AS cc",
            "int(state = 'DD') AS dd",
        )
    )


def _aggregate_pair_rounds(
    resolved_requests: DataFrame, initial_ties: DataFrame
) -> DataFrame:
    """Return one row per pair and round with the resulting ``tied`` state, or null if the round sets none.

    Each round sums at most two request codes, and a negative sum disconnects the pair. A request to
    connect takes precedence over a break and connects the pair even if unreciprocated; otherwise any
    break disconnects it. Neither depends on the previous state, so the history can be reconstructed by
    forward-filling. A duplicated initial tie produces two identical rows for round 0.
    """
    request_states = resolved_requests.filter("redundant = 0").selectExpr(
        "session",
        "least(pid, nid) AS u",
        "greatest(pid, nid) AS v",
        "round",
        "CASE WHEN either_makes THEN true WHEN code + alt_code < 0 THEN false END AS tied",
        "pid < nid AS from_u",
        "overall_action",
    )
    return append(
        request_states, initial_ties.selectExpr(*PAIR_KEY, "0 AS round", "true AS tied")
    )
