"""Derive each session's experimental condition from its settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.games.events import (
    ANY_EVENT,
    EXPERIMENT_FROM_FOLDER_SQL,
    SESSION_KEY,
    filter_log_rows,
)
from coplay.operators.relational import append

GROUP_SETTINGS = ("m", "same_connectivity", "diff_connectivity")

NETWORK_SETTING_FIELDS = {"initParameters": ("k",)}
GROUP_SETTING_FIELDS = {ANY_EVENT: GROUP_SETTINGS}

# Minimum number of players for a session to be eligible for analysis.
MIN_PLAYERS = 8

_SETTING_FILTERS = {
    "k": "experiment = 1 AND event = 'initParameters'",
    **dict.fromkeys(GROUP_SETTINGS, "experiment = 2"),
}

# k is the fraction of ties eligible for rewiring per round; m is the number of groups.
_CONDITION_SQL = """CASE
    WHEN experiment = 1 AND (k = 1 OR contains(session, 'random')) THEN 'Random'
    WHEN k = 0 THEN 'Static'
    WHEN k = 0.1D THEN 'Viscous'
    WHEN k = 0.3D THEN 'Fluid'
    WHEN m IN (2, 4) AND same_connectivity > diff_connectivity THEN concat('Biased-', int(m))
    WHEN m IN (2, 4) AND same_connectivity = diff_connectivity THEN concat('Unbiased-', int(m))
    WHEN experiment = 3 THEN 'Coloring'
    ELSE 'Other' END"""


def list_logged_sessions(log: DataFrame) -> DataFrame:
    """Return one session row per log file, regardless of the file's contents."""
    files = log.select("folder", "file_name").distinct()
    return filter_log_rows(files).selectExpr(
        *SESSION_KEY, f"{EXPERIMENT_FROM_FOLDER_SQL} AS experiment"
    )


def session_conditions(
    events: DataFrame, *extra_dfs: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Return one row per session with its settings, condition and condition dummy variables.

    Settings that were not decoded are null. ``extra_dfs`` add sessions without events, and
    ``extra_aggs`` are additional SQL aggregates to compute over each session's rows in the same pass.
    """
    setting_aggs = {
        name: (
            f"max({name}) FILTER (WHERE {predicate})"
            if name in events.columns
            else "double(NULL)"
        )
        for name, predicate in _SETTING_FILTERS.items()
    }
    return (
        append(events, *extra_dfs)
        .groupBy(*SESSION_KEY, "experiment")
        .agg(*alias_columns(**setting_aggs, **extra_aggs))
        .withColumn("condition", F.expr(_CONDITION_SQL))
        .selectExpr(
            "*",
            "int(condition = 'Fluid') AS fluid_dummy",
            "int(condition IN ('Biased-2', 'Biased-4')) AS biased",
            "int(condition IN ('Biased-4', 'Unbiased-4')) AS identities",
        )
    )
