"""Jobs for the network game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.functions.expressions import alias_columns
from coplay.operators.games import network_players, network_ties
from coplay.operators.games.events import RequiredFields, decode_events
from coplay.operators.games.network_players import DECISION_FIELDS
from coplay.operators.games.network_ties import REQUEST_FIELDS, INITIAL_TIE_FIELDS
from coplay.operators.graph.structure import compute_reciprocity
from coplay.operators.people.crosswalk import with_panel_id
from coplay.plans.study import StudyContext
from coplay.sources.csv_files import publish_report
from coplay.sources.storage import resolve_output_folder

COOPERATION_ORDER = ("session", "round", "pid")
REWIRE_ORDER = ("round", "playerid")


def linked_cooperation(study: StudyContext) -> DataFrame:
    """Return the cooperation table joined with each player's panel id."""
    return with_panel_id(study.network.cooperation, study.crosswalk, "pid")


def linked_rewiring(study: StudyContext) -> DataFrame:
    """Return the rewiring table joined with both players' panel ids."""
    rewiring_df = study.network.rewiring
    for role in ("player", "alter"):
        rewiring_df = with_panel_id(
            rewiring_df, study.crosswalk, f"{role}id", f"{role}_empanel_id"
        )
    return rewiring_df


def network_decisions(spark: SparkSession, source: str) -> DataFrame:
    """Return every scored decision with its round size and the player's previous decision."""
    events_df = _load_events(spark, source, DECISION_FIELDS)
    return network_players.build_decision_panel(
        network_players.extract_scored_decisions(events_df)
    )


def rewiring_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Match each request to make, keep or break a tie with its reciprocal request and resolve the outcome."""
    return network_ties.resolve_requests(_load_tie_requests(spark, source)).drop(
        "either_makes"
    )


def request_reciprocity(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of connection requests per session that were reciprocated in any round."""
    endpoint_exprs = "if(from_u, u, v) AS pid", "if(from_u, v, u) AS other"
    return compute_reciprocity(
        _load_tie_requests(spark, source)
        .filter("move > 0")
        .selectExpr("session", *endpoint_exprs)
    )


def network_dropouts(spark: SparkSession, source: str) -> DataFrame:
    """Find each starting player's first missed round and whether they returned."""
    events_df = _load_events(spark, source, DECISION_FIELDS)
    return network_players.find_dropouts(
        network_players.extract_scored_decisions(events_df)
    )


def dropout_tie_losses(spark: SparkSession, source: str) -> DataFrame:
    """Count the ties each remaining player lost per round because a neighbour dropped out."""
    losses_df = StudyContext(spark, source).network.losses
    return losses_df.groupBy("session", "round", "pid").agg(
        *alias_columns(lost="count(*)")
    )


def network_degree_by_round(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each player's degree per round from rewiring events and dropouts."""
    return StudyContext(spark, source).network.degrees


def network_edge_snapshots(spark: SparkSession, source: str) -> DataFrame:
    """Return each rewiring session's edge history as the round intervals in which each edge is active."""
    events_df = _load_events(spark, source, REQUEST_FIELDS, INITIAL_TIE_FIELDS)
    return network_ties.build_edge_intervals(
        network_ties.resolve_requests(network_ties.extract_tie_requests(events_df)),
        network_ties.extract_initial_ties(events_df),
        network_players.build_session_metadata(events_df),
    )


def network_cooperation_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the analysis table of cooperation decisions from eligible sessions and write it as CSV."""
    cooperation_df = linked_cooperation(StudyContext(spark, source))
    return publish_report(
        cooperation_df,
        resolve_output_folder(spark, output),
        "network_cooperation",
        COOPERATION_ORDER,
    )


def network_rewire_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the analysis table of rewiring decisions from eligible sessions and write it as CSV."""
    rewiring_df = linked_rewiring(StudyContext(spark, source))
    return publish_report(
        rewiring_df,
        resolve_output_folder(spark, output),
        "network_rewire",
        REWIRE_ORDER,
    )


def _load_events(spark: SparkSession, source: str, *needs: RequiredFields) -> DataFrame:
    study = StudyContext(spark, source)
    return study.events(study.network_logs, *needs)


def _load_tie_requests(spark: SparkSession, source: str) -> DataFrame:
    study = StudyContext(spark, source)
    return network_ties.extract_tie_requests(
        decode_events(study["game_log"].filter(study.network_logs), REQUEST_FIELDS)
    )
