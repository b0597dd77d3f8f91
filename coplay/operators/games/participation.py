"""Per-session player participation metrics: login, training, attendance, latency and completion."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import nested_literal, alias_columns
from coplay.functions.text import is_bot
from coplay.functions.times import timestamp_to_seconds, seconds_to_timestamp
from coplay.operators.games.conditions import (
    GROUP_SETTING_FIELDS,
    MIN_PLAYERS,
    NETWORK_SETTING_FIELDS,
    session_conditions,
)
from coplay.operators.games.events import (
    DATE_FROM_SESSION_SQL,
    GAME_FROM_SESSION_SQL,
    QUIZ_EVENTS,
    SESSION_KEY,
    filter_log_rows,
)
from coplay.operators.games.scores import (
    LOGGED_SCORE_FIELDS,
    PLAYER_SESSION_KEY,
    SCORE_FIELDS,
    STARTER_FIELDS,
    extract_logged_scores,
    compute_speed_scores,
    starters,
)
from coplay.operators.relational import append, lookup_join

_DECISION_EVENTS = ("cooperationEvent", "CooperationDecision")

LOGIN_FIELDS = {
    "clientLogIn": ("client_id", "ip_address", "device", "ts"),
    "initStart": ("ts",),
    "StepStart": ("step", "ts"),
    "GameStart": ("ts",),
}
TRAINING_FIELDS = {
    "cooperationEvent": ("pid", "round_label"),
    "ChooseGroup": ("pid",),
    QUIZ_EVENTS: ("pid", "answer"),
    "PlayerWaiting": ("player",),
}
ATTENDANCE_FIELDS = dict.fromkeys(_DECISION_EVENTS, ("pid", "round"))
LATENCY_FIELDS = dict.fromkeys(_DECISION_EVENTS, ("pid", "round", "ts"))

# Summaries include decision latency only if LATENCY_FIELDS are also available.
SUMMARY_FIELDS = (ATTENDANCE_FIELDS, LOGIN_FIELDS, TRAINING_FIELDS, SCORE_FIELDS)
PARTICIPATION_FIELDS = (
    {"cooperationEvent": ("round",)},
    STARTER_FIELDS,
    LOGGED_SCORE_FIELDS,
    NETWORK_SETTING_FIELDS,
    GROUP_SETTING_FIELDS,
)

# Correct answers to the group game's four quiz questions.
QUIZ_ANSWER_KEY = ("randomly", "net_total", "leave_neighborhood", "pay_100_gain_100")

FIRST_PRACTICE_ROUND = "p1"
ROUNDS_PER_MATRIX = 1_000

# 2^14 HyperLogLog registers keep the standard error of a distinct count under 1%.
SKETCH_BITS = 14

_IS_START = """(experiment = 1 AND event = 'initStart')
    OR (experiment = 2 AND event = 'StepStart' AND step = 'initStep')
    OR (experiment = 3 AND event = 'GameStart')"""
_IS_LOGIN = "event = 'clientLogIn' AND client_id IS NOT NULL"
_IS_DECISION = """((experiment = 1 AND event = 'cooperationEvent')
    OR (experiment = 2 AND event = 'CooperationDecision')) AND pid IS NOT NULL AND round IS NOT NULL"""


def get_latest_logins(events: DataFrame) -> DataFrame:
    """Return each player's latest login at or before the session start, compared in whole seconds."""
    timed_events = events.filter("ts IS NOT NULL").withColumn(
        "second", timestamp_to_seconds("ts")
    )
    session_starts = (
        timed_events.filter(_IS_START)
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(start_second="min(second)"))
    )
    logins = timed_events.filter(_IS_LOGIN).selectExpr(
        *SESSION_KEY,
        "experiment",
        "client_id AS pid",
        "id",
        "second",
        "ip_address",
        "device",
    )
    return (
        lookup_join(logins, session_starts, SESSION_KEY, salt_by=["id"])
        .filter("second <= start_second")
        .groupBy(*PLAYER_SESSION_KEY)
        .agg(
            *alias_columns(
                login="max(struct(second, ~id AS earliness, ip_address, device))"
            )
        )
        .select(
            *PLAYER_SESSION_KEY,
            seconds_to_timestamp("login.second").alias("login_ts"),
            "login.ip_address",
            "login.device",
        )
    )


def find_trained_players(
    events: DataFrame, answer_key: Sequence[str] = QUIZ_ANSWER_KEY
) -> DataFrame:
    """Return the players who passed each game's training, with their quiz score for the group game."""
    outcomes = (
        _extract_training_steps(events, answer_key)
        .groupBy(*PLAYER_SESSION_KEY)
        .agg(*_training_outcome_aggregates(answer_key))
    )
    return outcomes.filter("passed_training = 1").drop("passed_training")


def compute_attendance(events: DataFrame) -> DataFrame:
    """Return a ``played`` map from round to decision count for each human player and session.

    The group game has several decisions per round, so its values are 1 or 0 instead of counts. Each
    map has one entry per round of the session, regardless of the number of players or decisions.
    """
    player_rounds = _aggregate_human_rounds(events)
    player_attendance = player_rounds.groupBy(*PLAYER_SESSION_KEY).agg(
        *alias_columns(own="map_from_entries(collect_list(struct(round, played)))")
    )
    session_rounds = player_rounds.groupBy(*SESSION_KEY).agg(
        *alias_columns(held="collect_set(round)")
    )
    return lookup_join(
        player_attendance, session_rounds, SESSION_KEY, salt_by=["pid"]
    ).selectExpr(
        *PLAYER_SESSION_KEY,
        "map_from_arrays(held, transform(held, round -> coalesce(own[round], 0))) AS played",
    )


def pivot_attendance(attendance: DataFrame) -> Iterator[DataFrame]:
    """Pivot the output of :func:`compute_attendance` into one ``r<n>`` column per round.

    Yields one DataFrame per batch of :data:`ROUNDS_PER_MATRIX` rounds, containing the players of the
    sessions that had any round in the batch. A value is null if the session did not have that round.
    """
    distinct_rounds = (
        attendance.selectExpr("explode(map_keys(played)) AS round")
        .distinct()
        .orderBy("round")
    )
    for round_batch in batched(
        (row.round for row in distinct_rounds.toLocalIterator()), ROUNDS_PER_MATRIX
    ):
        players = attendance.filter(
            F.arrays_overlap(
                F.map_keys("played"), nested_literal(round_batch, "array<int>")
            )
        )
        yield players.selectExpr(
            "folder", "session", "pid", *[f"played[{n}] AS r{n}" for n in round_batch]
        )


def decision_latency(events: DataFrame) -> DataFrame:
    """Compute each human player's mean decision latency per session.

    Latency is measured in whole seconds from the first decision of the round, including bot decisions.
    """
    decisions = (
        events.filter(_IS_DECISION)
        .filter("ts IS NOT NULL")
        .select(
            *PLAYER_SESSION_KEY, "round", timestamp_to_seconds("ts").alias("second")
        )
    )
    round_starts = decisions.groupBy(*SESSION_KEY, "round").agg(
        *alias_columns(opening="min(second)")
    )
    human_decisions = decisions.filter(~is_bot("pid"))
    # Deduplicate group game decisions: each click is logged once per target group.
    deduplicated = append(
        human_decisions.filter("experiment = 1"),
        human_decisions.filter("experiment = 2").distinct(),
    )
    return (
        lookup_join(deduplicated, round_starts, [*SESSION_KEY, "round"])
        .groupBy(*PLAYER_SESSION_KEY)
        .agg(
            *alias_columns(
                n_delays="count(*)", secs_to_decision="sum(second - opening) / count(*)"
            )
        )
    )


def build_session_summaries(events: DataFrame, timed_game: bool = True) -> DataFrame:
    """Build one row per session and player with the available login, training, play and score metrics.

    The session start is treated as the start of round 0, so a single join both identifies on-time
    logins and gives decision latency. All inputs are then unioned and aggregated once. Set
    ``timed_game`` to False to skip the speed score join when the events do not include that game.
    """
    events_with_stage = events.withColumns(
        {
            "second": timestamp_to_seconds("ts"),
            "stage": F.expr(f"if({_IS_DECISION}, round, 0)"),
        }
    )
    stage_key = [*SESSION_KEY, "stage"]
    stage_starts = (
        events_with_stage.filter(f"stage > 0 OR {_IS_START}")
        .groupBy(*stage_key)
        .agg(*alias_columns(opening="min(second)"))
    )
    player_events = events_with_stage.filter(
        F.expr(_IS_LOGIN) | (F.expr("stage > 0") & ~is_bot("pid"))
    ).selectExpr(
        *stage_key,
        "experiment",
        "if(stage = 0, client_id, pid) AS pid",
        "id",
        "second",
        "device",
    )
    delays = lookup_join(player_events, stage_starts, stage_key, "left").withColumn(
        "delay", F.expr("second - opening")
    )
    combined = append(
        delays,
        _extract_training_steps(events, QUIZ_ANSWER_KEY),
        extract_logged_scores(events),
    )
    if timed_game:
        combined = append(combined, compute_speed_scores(events))
    aggregated = combined.groupBy(*PLAYER_SESSION_KEY).agg(
        *_training_outcome_aggregates(QUIZ_ANSWER_KEY),
        *alias_columns(
            login="max(struct(delay, ~id AS earliness, device)) FILTER (WHERE stage = 0 AND delay <= 0)",
            turns="collect_set(struct(stage, if(experiment = 2, delay, NULL) AS delay)) FILTER (WHERE stage > 0)",
            mean_delay="avg(delay) FILTER (WHERE stage > 0)",
            end_score="max(score)",
        ),
    )
    # The group game logs each click once per target group, so average the deduplicated delays.
    click_delays_sql = "array_compact(turns.delay)"
    mean_click_delay_sql = f"try_divide(aggregate({click_delays_sql}, 0L, (sum, delay) -> sum + delay), size({click_delays_sql}))"
    has_activity_sql = "login IS NOT NULL OR passed_training = 1 OR size(turns) > 0 OR end_score IS NOT NULL"
    return aggregated.filter(has_activity_sql).selectExpr(
        *PLAYER_SESSION_KEY,
        "if(login IS NULL, NULL, 1) AS logged_in",
        "login.device",
        "passed_training",
        "frac_q_correct",
        "nullif(bigint(size(array_distinct(turns.stage))), 0) AS n_rounds",
        f"if(experiment = 2, {mean_click_delay_sql}, mean_delay) AS secs_to_decision",
        "end_score",
    )


def get_latest_sessions(summaries: DataFrame) -> DataFrame:
    """Return the session count and latest session summary for each player and experiment."""
    latest_sql, summary_fields = _latest_summary_sql(summaries)
    return (
        summaries.groupBy("pid", "experiment")
        .agg(*alias_columns(times_played="count(*)", last=latest_sql))
        .selectExpr(
            "experiment",
            "pid",
            "times_played",
            *[f"last.{name}" for name in summary_fields],
        )
    )


def pivot_latest_sessions(
    summaries: DataFrame, experiments: Sequence[int]
) -> DataFrame:
    """Like :func:`get_latest_sessions`, with one row per player (``bb_id``) and ``exp<n>_<name>`` columns."""
    latest_sql, summary_fields = _latest_summary_sql(summaries)
    aggregates, columns = {}, []
    for experiment in experiments:
        filter_sql = f"FILTER (WHERE experiment = {experiment})"
        aggregates |= {
            f"exp{experiment}_times_played": f"sum(1L) {filter_sql}",
            f"exp{experiment}": f"{latest_sql} {filter_sql}",
        }
        columns += [
            f"exp{experiment}_times_played",
            *[
                f"exp{experiment}.{name} AS exp{experiment}_{name}"
                for name in summary_fields
            ],
        ]
    return (
        summaries.groupBy(*alias_columns(bb_id="pid"))
        .agg(*alias_columns(**aggregates))
        .selectExpr("bb_id", *columns)
    )


def count_final_score_fields(log: DataFrame) -> DataFrame:
    """Count the non-empty ``FinalScore`` fields per session, the study's measure of final session size."""
    score_rows = log.filter(
        "event = 'FinalScore' AND data_name <> '' AND data_value <> ''"
    )
    return (
        filter_log_rows(score_rows)
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(size="count(DISTINCT id, data_name)"))
    )


def count_scored_players(events: DataFrame) -> DataFrame:
    """Count the players with a final score per session; stricter than :func:`count_final_score_fields`."""
    return (
        extract_logged_scores(events)
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(size="count(DISTINCT pid)"))
    )


def summarize_participation(
    events: DataFrame, final_sizes: DataFrame, min_size: int = MIN_PLAYERS
) -> DataFrame:
    """Count starters, finishers and valid sessions per experiment and condition, with ``All`` subtotals."""
    player_counts = (
        append(
            starters(events).withColumn("started", F.lit(True)),
            extract_logged_scores(events),
        )
        .groupBy(*PLAYER_SESSION_KEY)
        .agg(*alias_columns(started="max(started)", finished="count(score) > 0"))
        .filter("started")
        .groupBy(*SESSION_KEY)
        .agg(*alias_columns(started="count(*)", finished="count_if(finished)"))
    )
    valid_sessions = (
        session_conditions(
            events, went_on="max(event = 'cooperationEvent' AND round >= 2)"
        )
        .join(player_counts, SESSION_KEY)
        .join(final_sizes, SESSION_KEY, "left")
        .filter(f"experiment = 3 OR size >= {min_size}")
        .filter("experiment <> 1 OR (condition <> 'Other' AND went_on)")
    )
    per_game = valid_sessions.groupBy(
        "experiment", "condition", *alias_columns(game=GAME_FROM_SESSION_SQL)
    ).agg(
        *alias_columns(
            started="sum(started)", finished="sum(finished)", sessions="count(*)"
        )
    )
    return (
        per_game.groupingSets(
            [["experiment", "condition"], ["experiment"]], "experiment", "condition"
        )
        .agg(
            *alias_columns(
                started="sum(started)",
                finished="sum(finished)",
                total_experiments="sum(sessions)",
                games="array_sort(collect_set(game))",
            )
        )
        .selectExpr(
            "experiment",
            "coalesce(condition, 'All') AS condition",
            "started",
            "if(experiment = 3, NULL, finished) AS finished",
            "total_experiments",
            "if(condition IS NULL, NULL, array_join(games, ', ')) AS experiment_nbrs",
        )
    )


def compute_daily_traffic(logins: DataFrame) -> DataFrame:
    """Count logins and approximate distinct players and IPs per folder and day, with ``All`` subtotals."""
    daily_sketches = (
        logins.filter("client_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("folder", *alias_columns(day="string(date(ts))"))
        .agg(
            *alias_columns(
                logins="count(*)",
                players=f"hll_sketch_agg(client_id, {SKETCH_BITS})",
                addresses=f"hll_sketch_agg(ip_address, {SKETCH_BITS})",
            )
        )
    )
    return (
        daily_sketches.groupingSets([["folder", "day"], ["folder"]], "folder", "day")
        .agg(
            *alias_columns(
                logins="sum(logins)",
                players="hll_sketch_estimate(hll_union_agg(players))",
                addresses="hll_sketch_estimate(hll_union_agg(addresses))",
            )
        )
        .fillna("All", ["day"])
    )


def compute_latency_by_device(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of players' mean decision latency per experiment and device class."""
    return (
        decision_latency(events)
        .join(get_latest_logins(events), PLAYER_SESSION_KEY, "left")
        .groupBy("experiment", *alias_columns(device="coalesce(device, 'Unknown')"))
        .agg(
            *alias_columns(
                n="count(*)",
                marks="percentile_approx(secs_to_decision, array(0.5, 0.9, 0.99))",
            )
        )
        .selectExpr(
            "experiment",
            "device",
            "n",
            "marks[0] AS p50",
            "marks[1] AS p90",
            "marks[2] AS p99",
        )
    )


def _latest_summary_sql(summaries: DataFrame) -> tuple[str, list[str]]:
    """Return a SQL aggregate that selects the latest summary as a struct, and the fields to read from it."""
    summary_fields = [
        "session",
        *(name for name in summaries.columns if name not in PLAYER_SESSION_KEY),
    ]
    return (
        f"max(struct({', '.join([DATE_FROM_SESSION_SQL, GAME_FROM_SESSION_SQL, 'folder', *summary_fields])}))",
        summary_fields,
    )


def _extract_training_steps(events: DataFrame, answer_key: Sequence[str]) -> DataFrame:
    steps = events.select(
        *SESSION_KEY,
        "experiment",
        *alias_columns(
            pid="if(experiment = 3, player, pid)",
            practised=F.expr(
                "experiment = 1 AND event = 'cooperationEvent' "
                f"AND round_label = '{FIRST_PRACTICE_ROUND}'"
            )
            & ~is_bot("pid"),
            chose="experiment = 2 AND event = 'ChooseGroup'",
            quizzed="experiment = 2 AND startswith(event, 'q')",
            finished="experiment = 3 AND event = 'PlayerWaiting'",
            correct=F.col("answer").isin(*answer_key),
        ),
    )
    return steps.filter(
        "pid IS NOT NULL AND (practised OR chose OR quizzed OR finished)"
    )


def _training_outcome_aggregates(answer_key: Sequence[str]) -> list[Column]:
    """Return per-player aggregates over :func:`_extract_training_steps`, both null unless the player passed."""
    chose_and_quizzed_sql = "max(chose) AND max(quizzed)"
    return alias_columns(
        passed_training=f"CASE WHEN max(practised OR finished) OR ({chose_and_quizzed_sql}) THEN 1 END",
        frac_q_correct=f"CASE WHEN {chose_and_quizzed_sql} THEN count_if(quizzed AND correct) / {len(answer_key)} END",
    )


def _aggregate_human_rounds(events: DataFrame) -> DataFrame:
    return (
        events.filter(_IS_DECISION)
        .filter(~is_bot("pid"))
        .groupBy(*PLAYER_SESSION_KEY, "round")
        .agg(*alias_columns(played="if(experiment = 1, count(*), 1)"))
    )
