"""Jobs for the group game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators.analysis.screens import (
    IDENTITY_RATINGS,
    IDENTITY_VARIABLES,
    identity_screen,
)
from coplay.operators.games import groups
from coplay.operators.games.events import RequiredFields
from coplay.operators.games.group_game import GRAPH_FIELDS, GroupGame
from coplay.operators.ordering import build_dense_codes
from coplay.operators.people.crosswalk import with_panel_id
from coplay.operators.stats.correlation import compute_correlations
from coplay.operators.stats.descriptive import (
    compute_histogram,
    unpivot_numeric,
    summarize,
)
from coplay.plans.study import StudyContext
from coplay.sources.csv_files import publish_report, write_csv
from coplay.sources.storage import resolve_output_folder

TABLE_ORDER = ("round_num", "playerid")


def linked_cooperation(study: StudyContext) -> DataFrame:
    """Return the cooperation table joined with each player's panel id."""
    return with_panel_id(study.group.cooperation, study.crosswalk, "playerid")


def linked_rewiring(study: StudyContext) -> DataFrame:
    """Return the rewiring table joined with each player's panel id."""
    return with_panel_id(study.group.rewiring, study.crosswalk, "playerid")


def group_membership_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each active player's group choices and the round in which each takes effect."""
    return groups.build_membership_history(
        _load_events(spark, source, groups.MEMBERSHIP_FIELDS)
    )


def group_round_epochs(spark: SparkSession, source: str) -> DataFrame:
    """Assign each played round to its group membership epoch."""
    return groups.assign_round_epochs(_load_events(spark, source, groups.EPOCH_FIELDS))


def group_cooperation_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the analysis table of group cooperation decisions and write it as CSV."""
    cooperation_df = linked_cooperation(StudyContext(spark, source))
    return publish_report(
        cooperation_df,
        resolve_output_folder(spark, output),
        "group_cooperation",
        TABLE_ORDER,
    )


def group_rewire_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the analysis table of connection decisions and write it as CSV."""
    rewiring_df = linked_rewiring(StudyContext(spark, source, groups.REWIRING_FIELDS))
    return publish_report(
        rewiring_df, resolve_output_folder(spark, output), "group_rewire", TABLE_ORDER
    )


def group_player_codes(spark: SparkSession, source: str) -> DataFrame:
    """Assign a 1-based code to each player in the cooperation table, for tools that need integer ids."""
    return build_dense_codes(StudyContext(spark, source).group.cooperation, "playerid")


def group_final_edges(spark: SparkSession, source: str) -> DataFrame:
    """Return the edges that remain at the end of each session."""
    events_df = _load_events(spark, source, groups.TIE_FIELDS)
    return groups.get_final_edges(groups.extract_tie_events(events_df))


def group_graph_players(spark: SparkSession, source: str) -> DataFrame:
    """Return the vertices of each final network, with cooperation rate, score, last group and degree."""
    return _load_group_game(spark, source).vertices.drop("neighbors")


def group_graph_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute the density, reciprocity, transitivity and degree assortativity of each final network."""
    return _load_group_game(spark, source).graph_metrics


def group_graph_diameter(spark: SparkSession, source: str) -> DataFrame:
    """Compute the diameter and number of connected vertex pairs of each final network."""
    return _load_group_game(spark, source).diameters


def group_eigen_centrality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each player's eigenvector centrality within their session's final network."""
    return _load_group_game(spark, source).centralities


def pooled_eigen_centrality(spark: SparkSession, source: str) -> DataFrame:
    """Compute each player's degree and centrality across all final networks, merged by player id."""
    return _load_group_game(spark, source).pooled_centralities


def identity_feature_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join group identity ratings with each rater's gameplay and network features, and write them as CSV."""
    features_df = _load_group_game(spark, source).identity_features
    return publish_report(
        features_df, resolve_output_folder(spark, output), "identity_features"
    )


def identity_rating_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the range, quartiles, mean and missing value count of the two identity ratings."""
    return summarize(_load_group_game(spark, source).ratings, IDENTITY_RATINGS)


def identity_rating_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of the two identity ratings, binned by Sturges' rule."""
    values_df = unpivot_numeric(
        _load_group_game(spark, source).ratings, IDENTITY_RATINGS
    )
    return compute_histogram(values_df, "value", ["variable"])


def identity_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute correlations among the identity ratings, cooperation, score and network metrics."""
    return compute_correlations(
        _load_group_game(spark, source).identity_features, IDENTITY_VARIABLES
    )


def identity_regression_screen(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Regress each identity rating on each of the other variables, and write one CSV report per rating."""
    slopes_df = identity_screen(_load_group_game(spark, source).identity_features)
    write_csv(
        slopes_df.coalesce(1),
        resolve_output_folder(spark, output),
        "identity_screen",
        split_by="outcome",
    )
    return slopes_df


def _load_events(spark: SparkSession, source: str, *needs: RequiredFields) -> DataFrame:
    study = StudyContext(spark, source)
    return study.events(study.group_logs, *needs)


def _load_group_game(spark: SparkSession, source: str) -> GroupGame:
    return StudyContext(spark, source, GRAPH_FIELDS).group
