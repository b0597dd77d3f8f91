"""Session starters, final scores and per-player totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.cycles import CYCLE1, Cycle
from coplay.functions.expressions import alias_columns
from coplay.functions.times import SECONDS_PER_UNIT, elapsed_time
from coplay.operators.games.events import SESSION_KEY, cycle_from_folder_sql
from coplay.operators.relational import append, lookup_join

PLAYER_SESSION_KEY = ["pid", "session", "folder", "experiment"]

STARTER_FIELDS = {"clientLogIn": ("client_id",)}
LOGGED_SCORE_FIELDS = {"FinalScore": ("pid", "score")}
SCORE_FIELDS = LOGGED_SCORE_FIELDS | {
    "GameStart": ("ts",),
    "PlayerWaiting": ("player", "ts"),
}

# The timed game awards the maximum points minus a per-second penalty, or 0 past the time limit.
MAX_SPEED_POINTS = 3000
POINTS_PER_SECOND = 10
TIME_LIMIT_SECONDS = 300


def starters(events: DataFrame) -> DataFrame:
    """Return one row per session and player who logged in, regardless of login time."""
    return _extract_logins(events).distinct()


def extract_logged_scores(events: DataFrame) -> DataFrame:
    """Extract the final scores logged by the network and group games, including duplicates."""
    return events.filter(
        "event = 'FinalScore' AND experiment IN (1, 2) AND pid IS NOT NULL AND score IS NOT NULL"
    ).selectExpr(*PLAYER_SESSION_KEY, "bigint(score) AS score")


def compute_speed_scores(events: DataFrame) -> DataFrame:
    """Score each finish of the timed game by the whole seconds elapsed since the session's first start.

    Elapsed time is taken modulo 24 hours, so a finish logged just before the start scores 0.
    """
    timed_game_events = events.filter("experiment = 3")
    session_starts = (
        timed_game_events.filter("event = 'GameStart'")
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(started="min_by(ts, id)"))
    )
    finishes = timed_game_events.filter(
        "event = 'PlayerWaiting' AND player IS NOT NULL"
    ).selectExpr(*SESSION_KEY, "experiment", "player AS pid", "ts")
    return (
        lookup_join(finishes, session_starts, SESSION_KEY, salt_by=["pid"])
        .withColumn(
            "seconds",
            F.pmod(F.floor(elapsed_time("started", "ts")), SECONDS_PER_UNIT["day"]),
        )
        .filter("seconds IS NOT NULL")
        .selectExpr(
            *PLAYER_SESSION_KEY,
            f"""if(seconds <= {TIME_LIMIT_SECONDS},
                {MAX_SPEED_POINTS} - {POINTS_PER_SECOND} * seconds, 0) AS score""",
        )
    )


def get_final_scores(events: DataFrame) -> DataFrame:
    """Return the distinct scores per player and session across all three games."""
    return append(
        extract_logged_scores(events), compute_speed_scores(events)
    ).distinct()


def compute_player_totals(
    events: DataFrame, dedup_across_sessions: bool = False, main_cycle: Cycle = CYCLE1
) -> DataFrame:
    """Compute each player's paid plays and total points per game and study cycle.

    Scores without a matching login are excluded. With ``dedup_across_sessions``, a player's plays of
    the same game with equal points are counted once.
    """
    plays = (
        append(
            _extract_logins(events).withColumn("started", F.lit(True)),
            get_final_scores(events),
        )
        .groupBy(*PLAYER_SESSION_KEY)
        .agg(*alias_columns(started="max(started)", points="sum(score)"))
        .selectExpr(
            f"{cycle_from_folder_sql(main_cycle)} AS cycle",
            "pid",
            "experiment",
            "points",
            "started",
        )
        .filter("started AND cycle IS NOT NULL AND experiment IS NOT NULL")
    )
    if dedup_across_sessions:
        plays = plays.distinct()
    return plays.groupBy("cycle", "pid").agg(
        *alias_columns(
            **{
                f"plays_exp{experiment}": f"count_if(experiment = {experiment})"
                for experiment in (1, 2)
            },
            **{
                f"points_exp{experiment}": f"coalesce(sum(points) FILTER (WHERE experiment = {experiment}), 0)"
                for experiment in (1, 2, 3)
            },
        )
    )


def _extract_logins(events: DataFrame) -> DataFrame:
    return events.filter("event = 'clientLogIn' AND client_id IS NOT NULL").selectExpr(
        "session", "client_id AS pid", "folder", "experiment"
    )
