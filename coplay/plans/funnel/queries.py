"""Jobs that track participants through recruitment and gameplay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators.games import participation
from coplay.operators.games.events import (
    RequiredFields,
    decode_events,
    filter_by_folders,
)
from coplay.operators.games.participation import (
    ATTENDANCE_FIELDS,
    LATENCY_FIELDS,
    LOGIN_FIELDS,
    PARTICIPATION_FIELDS,
    SUMMARY_FIELDS,
    TRAINING_FIELDS,
)
from coplay.operators.people import respondents
from coplay.operators.people.questionnaire import (
    PERSON_KEY,
    get_first_valid_responses,
    with_stop_flags,
)
from coplay.plans.study import ALL_FOLDERS, StudyContext
from coplay.session import run_concurrently
from coplay.sources.csv_files import publish_report, write_csv
from coplay.sources.storage import materialize, resolve_output_folder

_PLAYER_KEY = ("folder", "session", "pid")
_STOP_FLAGS = (
    "stop_prior_to_consent",
    "stop_at_consent",
    "stop_at_other_point",
    "completed_empanelment",
)


def last_login_before_start(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's latest login before the game started, with IP address and device class."""
    logins_df = participation.get_latest_logins(
        StudyContext(spark, source).events(ALL_FOLDERS, LOGIN_FIELDS)
    )
    return logins_df.select(*_PLAYER_KEY, "login_ts", "ip_address", "device")


def training_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return the players who passed each game's training, with the group game's quiz score."""
    events_df = decode_events(StudyContext(spark, source)["game_log"], TRAINING_FIELDS)
    return participation.find_trained_players(events_df).select(
        *_PLAYER_KEY, "experiment", "frac_q_correct"
    )


def rounds_played(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return per-round attendance for each human player, and write it as a wide CSV.

    Rounds beyond the first 1,000 are written to additional reports (``attendance_2`` and so on).
    """
    events_df = decode_events(
        StudyContext(spark, source)["game_log"], ATTENDANCE_FIELDS
    )
    attendance_df = materialize(
        participation.compute_attendance(events_df), "attendance"
    )
    folder = resolve_output_folder(spark, output)
    wide_dfs = participation.pivot_attendance(attendance_df)
    write_csv(next(wide_dfs, attendance_df.select(*_PLAYER_KEY)), folder, "attendance")
    for part_number, wide_df in enumerate(wide_dfs, start=2):
        write_csv(wide_df, folder, f"attendance_{part_number}")
    return attendance_df.selectExpr(*_PLAYER_KEY, "explode(played) AS (round, played)")


def decision_latency(spark: SparkSession, source: str) -> DataFrame:
    """Compute each player's decision latency, measured from the first decision of each round."""
    events_df = StudyContext(spark, source).events(ALL_FOLDERS, LATENCY_FIELDS)
    return participation.decision_latency(events_df).select(
        *_PLAYER_KEY, "n_delays", "secs_to_decision"
    )


def approx_latency_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate median and tail decision latency per experiment and device class."""
    events_df = StudyContext(spark, source).events(
        ALL_FOLDERS, LATENCY_FIELDS, LOGIN_FIELDS
    )
    return participation.compute_latency_by_device(events_df)


def player_game_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the session count and latest session summary per player and experiment."""
    return participation.get_latest_sessions(
        _load_session_summaries(StudyContext(spark, source), LATENCY_FIELDS)
    )


def participation_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    count_players: bool = False,
) -> DataFrame:
    """Count starters, finishers and valid sessions, and write totals and detail reports as CSV.

    Session validity is based on the number of final score fields, or on the number of scored
    players if ``count_players`` is set.
    """
    study = StudyContext(spark, source)
    cycle = study.cycle
    log_df = filter_by_folders(
        study["game_log"], cycle.network_folder, cycle.group_folder, cycle.timed_folder
    )
    events_df = materialize(decode_events(log_df, *PARTICIPATION_FIELDS), "events")
    sizes_df = (
        participation.count_scored_players(events_df)
        if count_players
        else participation.count_final_score_fields(log_df)
    )
    report_df = materialize(
        participation.summarize_participation(events_df, sizes_df), "participation"
    )
    folder = resolve_output_folder(spark, output)
    totals_df = report_df.filter("condition = 'All'").drop(
        "condition", "experiment_nbrs"
    )
    write_csv(totals_df, folder, "participation_totals")
    write_csv(report_df.filter("condition <> 'All'"), folder, "participation_detail")
    return report_df


def signup_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pivot signups to one row per person and one column per time slot."""
    return respondents.build_slot_matrix(StudyContext(spark, source)["signups"])


def survey_funnel_flags(spark: SparkSession, source: str) -> DataFrame:
    """Flag the drop-off point, if any, in each person's first valid intake questionnaire response."""
    flagged_df = _load_flagged_responses(StudyContext(spark, source))
    return flagged_df.select(
        PERSON_KEY, "response_id", "answered", *_STOP_FLAGS, "survey_minutes"
    )


def respondent_master(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return one row per person with their funnel drop-off point.

    Also writes a CSV that adds their answers, time slots, demographics and both game summaries.
    """
    respondents_df = _load_respondents(StudyContext(spark, source), LATENCY_FIELDS)
    return publish_report(
        respondents_df, resolve_output_folder(spark, output), "respondents"
    ).select(
        PERSON_KEY,
        "source",
        "response_id",
        "bb_id",
        "days_with_panel",
        "survey_minutes",
        *_STOP_FLAGS,
        *[
            f"nbr_experiment_{step}"
            for step in ("signups", "login", "complete", "dropped")
        ],
        "exp1_dropped",
        "exp2_dropped",
    )


def response_funnel_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the people at each funnel step from panel to game completion, per country and overall."""
    return respondents.compute_funnel_by_country(
        _load_respondents(StudyContext(spark, source))
    )


def _load_flagged_responses(study: StudyContext) -> DataFrame:
    return with_stop_flags(get_first_valid_responses(study["intake_survey"]))


def _load_session_summaries(study: StudyContext, *also: RequiredFields) -> DataFrame:
    events_df = study.events(study.analysed_games, *SUMMARY_FIELDS, *also)
    return participation.build_session_summaries(events_df, timed_game=False)


def _load_respondents(study: StudyContext, *also: RequiredFields) -> DataFrame:
    """Build the respondent table, overlapping its inputs' file listing and query planning with log decoding."""
    games_df, *person_dfs = run_concurrently(
        study.spark,
        lambda: participation.pivot_latest_sessions(
            _load_session_summaries(study, *also), respondents.FUNNEL_GAMES
        ),
        lambda: _load_flagged_responses(study),
        lambda: respondents.build_panel_profiles(study["panel_members"]),
        lambda: study.crosswalk,
        lambda: respondents.build_slot_matrix(study["signups"]),
    )
    return respondents.build_respondent_table(*person_dfs, games_df)
