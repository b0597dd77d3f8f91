"""End-to-end pipeline for the group identity study, from raw logs to regressions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.operators.analysis.screens import (
    IDENTITY_RATINGS,
    IDENTITY_VARIABLES,
    identity_screen,
)
from coplay.operators.games import groups
from coplay.operators.games.group_game import GRAPH_FIELDS, compute_study_wide_features
from coplay.operators.relational import append
from coplay.operators.stats.correlation import compute_correlations
from coplay.operators.stats.descriptive import (
    compute_histogram,
    unpivot_numeric,
    summarize,
)
from coplay.plans.study import StudyContext
from coplay.session import run_concurrently
from coplay.sources.csv_files import write_csv
from coplay.sources.stages import StageStore
from coplay.sources.storage import (
    Folder,
    VersionedFolder,
    resolve_output_folder,
    scratch_scope,
)

SCOPES = ("session", "study")
SCOPE_STAGES = (
    "identity_feature_table",
    "identity_rating_summary",
    "identity_correlations",
    "identity_regression_screen",
)


def identity_study_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    scopes: str = ",".join(SCOPES),
) -> DataFrame:
    """Analyse identity ratings against gameplay and network position, and return row counts per stage.

    The ``session`` scope computes a rater's features within their session. The ``study`` scope keeps
    only the longest sessions and computes a rater's features across all their sessions. A rerun
    replaces the entire output, but only after it completes.
    """
    selected_scopes = list(dict.fromkeys(scopes.split(",")))
    if not set(selected_scopes) <= set(SCOPES):
        raise ValueError(
            f"unknown scope in {scopes!r}; choose from {', '.join(SCOPES)}"
        )
    game = StudyContext(spark, source, GRAPH_FIELDS).group
    with VersionedFolder(
        resolve_output_folder(spark, output) / "identity_study"
    ).adding() as run_folder, scratch_scope():
        shared_store = StageStore(run_folder / "shared")
        vertices_df = game.vertices
        graph_stages = {
            "pooled_eigen_centrality": lambda: game.pooled_centralities,
            "group_eigen_centrality": lambda: game.centralities,
            "group_graph_metrics": lambda: game.graph_metrics,
            "group_graph_diameter": lambda: game.diameters,
            "group_graph_players": lambda: vertices_df.drop("neighbors"),
            "group_final_edges": lambda: groups.get_final_edges(
                groups.extract_tie_events(game.events)
            ),
        }
        run_concurrently(
            spark,
            *[
                partial(shared_store.run, name, build)
                for name, build in graph_stages.items()
            ],
        )

        per_session_df = game.features_from(
            shared_store["group_graph_metrics"], shared_store["group_graph_diameter"]
        )
        pooled_df = compute_study_wide_features(
            per_session_df, game.cooperation, shared_store["pooled_eigen_centrality"]
        )
        features = {"session": per_session_df, "study": pooled_df}
        scope_counts = run_concurrently(
            spark,
            *[
                partial(_analyse_scope, features[scope], run_folder / scope)
                for scope in selected_scopes
            ],
        )
    row_counts = {
        "shared": shared_store.row_counts(list(graph_stages)),
        **dict(zip(selected_scopes, scope_counts, strict=True)),
    }
    return append(
        *[
            df.select(F.lit(scope).alias("scope"), "stage", "n_rows")
            for scope, df in row_counts.items()
        ]
    )


def _analyse_scope(features: DataFrame, folder: Folder) -> DataFrame:
    """Write one scope's features, analyse the stored copy, and return row counts per stage."""
    store = StageStore(folder)
    feature_stage, summary_stage, correlation_stage, screen_stage = SCOPE_STAGES
    stored_df = store.run(
        feature_stage,
        lambda: features,
        partial(write_csv, output=folder, name="identity_features"),
    )
    histogram_df = compute_histogram(
        unpivot_numeric(stored_df, IDENTITY_RATINGS), "value", ["variable"]
    )
    write_report = partial(
        write_csv, output=folder, name="identity_screen", split_by="outcome"
    )
    run_concurrently(
        folder.spark,
        lambda: store.run(
            screen_stage, lambda: identity_screen(stored_df).coalesce(1), write_report
        ),
        lambda: store.run(
            summary_stage, lambda: summarize(stored_df, IDENTITY_RATINGS)
        ),
        lambda: store.run(
            correlation_stage,
            lambda: compute_correlations(stored_df, IDENTITY_VARIABLES),
        ),
        lambda: write_csv(histogram_df, folder, "identity_rating_histograms"),
    )
    return store.row_counts(SCOPE_STAGES)
