"""Jobs that process the raw game logs across all folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators.games import conditions, events, participation
from coplay.operators.games.validation import validate_log
from coplay.operators.relational import append
from coplay.plans.study import StudyContext
from coplay.session import run_concurrently
from coplay.sources.log_files import LogStore
from coplay.sources.storage import Folder, resolve_output_folder


def game_log_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest folders of per-session CSV logs into one typed table and return the manifest.

    For this job, ``source`` contains the platform's downloads, in one subfolder per experiment or in
    its ``data`` folder. Malformed lines, non-log files and files with missing columns are quarantined.
    Rerun the job to resume an interrupted load or to ingest new files.
    """
    store = LogStore(resolve_output_folder(spark, output))
    store.load(Folder(spark, str(source)))
    return store.manifest()


def log_events(spark: SparkSession, source: str) -> DataFrame:
    """Return one typed row per logged event, merging events that span multiple rows or files."""
    return events.summarize_events(StudyContext(spark, source)["game_log"])


def log_validation_report(spark: SparkSession, source: str) -> DataFrame:
    """Count unexpected files, duplicates, unparseable timestamps and incomplete events per folder."""
    return validate_log(StudyContext(spark, source)["game_log"])


def session_conditions(spark: SparkSession, source: str) -> DataFrame:
    """Return the settings and derived experimental condition for each session of the three games."""
    study = StudyContext(spark, source)
    log_df, cycle = study["game_log"], study.cycle
    cycle_log_df = events.filter_by_folders(
        log_df, cycle.network_folder, cycle.group_folder, cycle.timed_folder
    )
    settings_df = events.decode_events(
        log_df.filter(study.analysed_games),
        conditions.NETWORK_SETTING_FIELDS,
        conditions.GROUP_SETTING_FIELDS,
    )
    return conditions.session_conditions(
        settings_df, conditions.list_logged_sessions(cycle_log_df)
    ).select(
        "experiment",
        "session",
        "k",
        *conditions.GROUP_SETTINGS,
        "condition",
        "fluid_dummy",
        "biased",
        "identities",
    )


def session_exclusions(spark: SparkSession, source: str) -> DataFrame:
    """Return the sessions excluded from the analysis because of their condition, size or length."""
    study = StudyContext(spark, source)
    network, group = study.network, study.group
    exclusion_dfs = run_concurrently(
        spark, lambda: network.exclusions, lambda: group.exclusions
    )
    return append(*exclusion_dfs).select(
        "experiment", "session", "size", "n_rounds", "reason"
    )


def approx_daily_players(spark: SparkSession, source: str) -> DataFrame:
    """Count daily logins and approximate distinct players and IP addresses, for low-cost monitoring."""
    log_df = StudyContext(spark, source)["game_log"]
    logins_df = events.decode_events(
        log_df, {"clientLogIn": ("client_id", "ip_address", "ts")}
    )
    return participation.compute_daily_traffic(logins_df)
