"""Group game transformations: group membership history and in-group versus out-group decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.games.conditions import MIN_PLAYERS
from coplay.operators.lanes import KeySalter, JoinSpec
from coplay.operators.relational import append, lookup_join

# Players may change groups after a round whose random roll is below this threshold.
CHANGE_PROBABILITY = 0.25

_GROUP_CHOICE_FIELDS = ("pid", "round", "group_number")

MEMBERSHIP_FIELDS = {
    "CooperationDecision": ("pid",),
    "ChooseGroup": _GROUP_CHOICE_FIELDS,
    "ChangeGroup": _GROUP_CHOICE_FIELDS,
}
EPOCH_FIELDS = {"CooperationDecision": ("round",), "GroupChangeRoll": ("roll",)}
COOPERATION_FIELDS = (
    MEMBERSHIP_FIELDS
    | EPOCH_FIELDS
    | {"CooperationDecision": (*_GROUP_CHOICE_FIELDS, "cooperation")}
)
REWIRING_FIELDS = {
    "RewiringDecision": (*_GROUP_CHOICE_FIELDS, "decision"),
    "ChangeGroup": _GROUP_CHOICE_FIELDS,
}
TIE_FIELDS = dict.fromkeys(["Connected", "Disconnected"], ("player1", "player2"))
RATING_FIELDS = {"DIFI": ("pid", "distance_scale", "overlap_scale")}

_HAS_PLAYER_AND_ROUND = "pid IS NOT NULL AND round IS NOT NULL"


def extract_group_choices(events: DataFrame) -> DataFrame:
    """Extract group choices. An initial choice takes effect immediately, a change in the next round."""
    return events.filter(
        f"event IN ('ChooseGroup', 'ChangeGroup') AND {_HAS_PLAYER_AND_ROUND}"
    ).selectExpr(
        "session",
        "id",
        "event",
        "pid",
        "round + int(event = 'ChangeGroup') AS from_round",
        "group_number AS own_group",
    )


def build_membership_history(events: DataFrame) -> DataFrame:
    """Return the group choices of players who made at least one cooperation decision."""
    choices = extract_group_choices(events)
    active_players = (
        events.filter("event = 'CooperationDecision'")
        .select("session", "pid")
        .distinct()
    )
    return lookup_join(choices, active_players, ["session", "pid"], "left_semi").select(
        *choices.columns
    )


def assign_round_epochs(
    events: DataFrame, change_probability: float = CHANGE_PROBABILITY
) -> DataFrame:
    """Assign each played round an epoch: the most recent earlier change round plus one, or 1 if none.

    A session's n-th roll belongs to its n-th round. Rolls and played rounds are unioned and
    aggregated to one row per round, so the window size is independent of the number of players.
    """
    rolls = events.filter("event = 'GroupChangeRoll'").select(
        "session", "id", (F.col("roll") < change_probability).alias("changes")
    )
    decisions = events.filter("event = 'CooperationDecision' AND round IS NOT NULL")
    rolls_and_rounds = append(
        rolls, decisions.select("session", "round").distinct()
    ).selectExpr(
        "session",
        "changes",
        "round IS NOT NULL AS played",
        "coalesce(round, row_number() OVER (PARTITION BY session ORDER BY id NULLS LAST)) AS round",
    )
    preceding_window = "PARTITION BY session ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        rolls_and_rounds.groupBy("session", "round")
        .agg(
            *alias_columns(
                changes="coalesce(max(changes), false)", played="max(played)"
            )
        )
        .selectExpr(
            "*",
            f"max(if(changes, round, NULL)) OVER ({preceding_window}) AS last_change",
        )
        .filter("played")
        .selectExpr(
            "session",
            "round",
            "int(changes) AS change_round",
            "coalesce(last_change, 0) + 1 AS epoch",
        )
    )


def join_decisions_to_groups(events: DataFrame, salter: KeySalter) -> DataFrame:
    """Join each cooperation decision to the group the player chose for exactly that epoch."""
    decisions = events.filter(
        f"event = 'CooperationDecision' AND {_HAS_PLAYER_AND_ROUND}"
    ).select("session", "pid", "round", "group_number", "cooperation")
    epoch_join = JoinSpec(
        assign_round_epochs(events), on={"round": "round"}, take={"epoch": "epoch"}
    )
    group_join = JoinSpec(
        extract_group_choices(events),
        on={"pid": "pid", "epoch": "from_round"},
        take={"own_group": "own_group"},
        repeats=True,
    )
    return salter.match(decisions, epoch_join, group_join).selectExpr(
        "session",
        "pid AS playerid",
        "round AS round_num",
        "group_number AS group_coop",
        "cooperation AS decision0d1c",
        "own_group",
        "int(group_number = own_group) AS ingroup",
    )


def join_connections_to_groups(events: DataFrame, salter: KeySalter) -> DataFrame:
    """Join each rewiring decision to the group the player changed to in the same round."""
    decisions = events.filter(
        f"event = 'RewiringDecision' AND {_HAS_PLAYER_AND_ROUND}"
    ).select("session", "pid", "round", "group_number", "decision")
    group_changes = events.filter(f"event = 'ChangeGroup' AND {_HAS_PLAYER_AND_ROUND}")
    group_join = JoinSpec(
        group_changes,
        on={"pid": "pid", "round": "round"},
        take={"own_group": "group_number"},
        repeats=True,
    )
    return salter.match(decisions, group_join).selectExpr(
        "session",
        "pid AS playerid",
        "own_group",
        "round AS round_num",
        "group_number AS group_connect",
        "decision AS connect",
        "int(group_number = own_group) AS ingroup",
    )


def count_session_players_and_rounds(decisions: DataFrame) -> DataFrame:
    """Count the distinct players (``size``) and rounds (``n_rounds``) in each session's decisions."""
    return decisions.groupBy("session").agg(
        *alias_columns(
            size="count(DISTINCT playerid)", n_rounds="count(DISTINCT round_num)"
        )
    )


def find_undersized_sessions(
    sessions: DataFrame, decisions: DataFrame, min_players: int = MIN_PLAYERS
) -> DataFrame:
    """Return sessions below ``min_players``, with their ``size``, ``n_rounds`` and exclusion ``reason``."""
    return (
        sessions.distinct()
        .join(count_session_players_and_rounds(decisions), "session", "left")
        .fillna(0, ["size", "n_rounds"])
        .filter(F.col("size") < min_players)
        .withColumn("reason", F.lit("players"))
    )


def filter_to_valid_sessions(
    decisions: DataFrame, valid_sessions: DataFrame, salter: KeySalter
) -> DataFrame:
    """Filter decisions to valid sessions and add each session's condition columns."""
    conditions = valid_sessions.select("session", "condition", "biased", "identities")
    leading_columns = [
        name for name in decisions.columns if name not in ("session", "ingroup")
    ]
    return salter.join(decisions, conditions, ["playerid", "round_num"]).select(
        *leading_columns, "condition", "session", "ingroup", "biased", "identities"
    )


def extract_tie_events(events: DataFrame) -> DataFrame:
    """Extract connect and disconnect events, dropping self-loops and ordering each pair so ``u < v``."""
    return events.filter(
        "event IN ('Connected', 'Disconnected') AND player1 <> player2"
    ).selectExpr(
        "session",
        "least(player1, player2) AS u",
        "greatest(player1, player2) AS v",
        "id",
        "event",
    )


def get_final_edges(tie_events: DataFrame) -> DataFrame:
    """Return connections logged after each pair's last disconnection; duplicates count as parallel edges."""
    pair_key = ["session", "u", "v"]
    last_disconnects = (
        tie_events.filter("event = 'Disconnected'")
        .groupBy(*pair_key)
        .agg(*alias_columns(last_cut="max(id)"))
    )
    return (
        lookup_join(
            tie_events.filter("event = 'Connected'"), last_disconnects, pair_key, "left"
        )
        .filter("last_cut IS NULL OR id > last_cut")
        .groupBy(*pair_key)
        .agg(*alias_columns(copies="count(*)", first_id="min(id)"))
    )


def summarize_scored_players(
    cooperation: DataFrame, scores: DataFrame, common_final_round: bool = False
) -> DataFrame:
    """Return the cooperation rate, score and final-round statistics of players with decisions and a score.

    The final round is determined per session, or across all sessions if ``common_final_round`` is set.
    """
    final_rounds = (
        cooperation.groupBy("session", "round_num")
        .agg(*alias_columns(rate="avg(decision0d1c)"))
        .groupBy("session")
        .agg(
            *alias_columns(
                final_round="max(round_num)", av_coop="max_by(rate, round_num)"
            )
        )
    )
    if common_final_round:
        final_rounds = final_rounds.filter(
            F.col("final_round") == cooperation.agg(F.max("round_num")).scalar()
        )
    players = (
        lookup_join(
            cooperation,
            final_rounds,
            ["session"],
            "left",
            salt_by=["playerid", "round_num"],
        )
        .groupBy("session", F.col("playerid").alias("pid"))
        .agg(
            *alias_columns(
                prob_cooperate="avg(decision0d1c)",
                final_group="min(own_group) FILTER (WHERE round_num = final_round)",
                av_coop="max(av_coop)",
            )
        )
    )
    max_scores = scores.groupBy("session", "pid").agg(
        *alias_columns(score="max(score)")
    )
    return players.join(max_scores, ["session", "pid"]).select(
        "session", "pid", "prob_cooperate", "score", "final_group", "av_coop"
    )


def extract_identity_ratings(events: DataFrame) -> DataFrame:
    """Extract players' post-game ratings of closeness to their group (DIFI distance and overlap)."""
    return events.filter("event = 'DIFI'").select(
        "session", "id", "pid", "distance_scale", "overlap_scale"
    )
