"""Data quality checks on raw game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.functions.times import log_timestamp
from coplay.operators.games.events import (
    IS_LOG_FILE_SQL,
    ID_BUCKET_SQL,
    SESSION_KEY,
    SESSION_FROM_FILE_SQL,
    pivot_events,
    filter_log_rows,
)
from coplay.operators.lanes import KeySalter, preaggregate_batches
from coplay.operators.relational import append, require_columns

LOG_COLUMNS = (
    "file_name",
    "folder",
    "id",
    "event",
    "datetime",
    "data_name",
    "data_value",
)

RULES = ("stray_file", "repeated_row", "bad_time", "missing_field", "repeated_decision")

REQUIRED_FIELDS = {
    "clientLogIn": ("clientId",),
    "Connected": ("playerId1", "playerId2"),
    "Disconnected": ("playerId1", "playerId2"),
    "cooperationEvent": ("pid", "round", "action"),
    "rewiringEvent": ("pid", "nid", "round", "action"),
    "CooperationDecision": ("pid", "curRound", "group", "cooperation"),
}


def validate_log(log: DataFrame) -> DataFrame:
    """Count violations and affected sessions per folder and rule."""
    require_columns(log, LOG_COLUMNS, "the game log")
    session_violations = append(_find_row_violations(log), _find_event_violations(log))
    return (
        session_violations.unpivot(SESSION_KEY, list(RULES), "rule", "faults")
        .groupBy("folder", "rule")
        .agg(
            *alias_columns(
                violations="coalesce(sum(faults), 0)",
                sessions="count(session) FILTER (WHERE faults > 0)",
            )
        )
    )


def _find_row_violations(log: DataFrame) -> DataFrame:
    """Count row-level violations per session. Rows from non-log files have a null session."""
    rows = log.select(
        *LOG_COLUMNS[:4],
        *alias_columns(**{name: f"coalesce({name}, '')" for name in LOG_COLUMNS[4:]}),
    )
    partial_counts = preaggregate_batches(
        rows.withColumn("copies", F.lit(1)), copies="sum"
    )
    salted = KeySalter.of(log, "file_name").deal(
        partial_counts, [F.expr(ID_BUCKET_SQL)]
    )
    row_counts = salted.groupBy("lane", *LOG_COLUMNS).agg(
        *alias_columns(copies="sum(copies)")
    )
    return (
        row_counts.select(
            "folder",
            "copies",
            *alias_columns(
                session=f"CASE WHEN {IS_LOG_FILE_SQL} THEN {SESSION_FROM_FILE_SQL} END",
                unreadable=log_timestamp("datetime").isNull(),
            ),
        )
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                stray_file="sum(copies) FILTER (WHERE session IS NULL)",
                repeated_row="sum(copies - 1) FILTER (WHERE session IS NOT NULL)",
                bad_time="sum(copies) FILTER (WHERE session IS NOT NULL AND unreadable)",
            )
        )
    )


def _find_event_violations(log: DataFrame) -> DataFrame:
    """Count event-level violations (missing fields and duplicate decisions) per session."""
    field_names = sorted(
        {name for fields in REQUIRED_FIELDS.values() for name in fields}
    )
    field_bits = {name: 1 << position for position, name in enumerate(field_names)}
    required_mask_cases = " ".join(
        f"WHEN '{event_type}' THEN {sum(field_bits[name] for name in fields)}"
        for event_type, fields in REQUIRED_FIELDS.items()
    )
    events = pivot_events(
        filter_log_rows(log.filter(F.col("event").isin(*REQUIRED_FIELDS))),
        ["pid", "round"],
        marked=field_names,
    ).selectExpr(
        *SESSION_KEY,
        "pid",
        "round",
        f"(CASE event {required_mask_cases} END & ~marks) <> 0 AS incomplete",
        "event = 'cooperationEvent' AND pid IS NOT NULL AND round IS NOT NULL AS decides",
    )
    return (
        events.filter("incomplete OR decides")
        .groupBy(*SESSION_KEY, "pid", "round")
        .agg(
            *alias_columns(
                incomplete="count_if(incomplete)", decisions="count_if(decides)"
            )
        )
        .groupBy(*SESSION_KEY)
        .agg(
            *alias_columns(
                missing_field="sum(incomplete)",
                repeated_decision="sum(greatest(decisions - 1, 0))",
            )
        )
    )
