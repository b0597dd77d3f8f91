"""Jobs that score the intake questionnaire and relate its traits to in-game behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.functions.casts import blank_to_null
from coplay.operators.analysis import charts
from coplay.operators.analysis.screens import screen_traits
from coplay.operators.people import respondents
from coplay.operators.people.crosswalk import with_panel_id
from coplay.operators.people.questionnaire import (
    CONTINUOUS_TRAITS,
    PERSON_KEY,
    SCALE_NAMES,
    Codebook,
)
from coplay.operators.stats.correlation import compute_correlations_by_group
from coplay.operators.stats.density import Densities
from coplay.operators.stats.descriptive import unpivot_numeric
from coplay.plans.group import queries as group
from coplay.plans.network import queries as network
from coplay.plans.study import StudyContext
from coplay.sources.csv_files import write_csv
from coplay.sources.storage import Folder, resolve_output_folder


def get_scale_scores(study: StudyContext) -> DataFrame:
    """Select the ID columns and scale scores of each response."""
    response_id = blank_to_null("response_id").alias("response_id")
    return study.scored_responses.select(response_id, PERSON_KEY, *SCALE_NAMES)


def write_scored_responses(study: StudyContext, folder: Folder) -> None:
    """Write all answers with descriptive column names, plus reverse-coded items and scale scores."""
    codebook = Codebook.of(study["codebook"], study["intake_survey"].columns)
    write_csv(codebook.rename(study.scored_responses), folder, "scored_responses")


def survey_scale_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score each response on the eleven psychological scales, and write the cleaned answers as CSV."""
    study = StudyContext(spark, source)
    write_scored_responses(study, resolve_output_folder(spark, output))
    return get_scale_scores(study)


def person_cooperation_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each person's overall cooperation rate per game, joined to each of their responses."""
    return _players(StudyContext(spark, source)).selectExpr(
        "experiment",
        "response_id",
        "empanel_id",
        "n_sessions",
        "n_decisions",
        "prob_cooperate",
        "q11 AS age",
        "comm_orient_scale",
    )


def trait_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations between players' continuous traits for each game."""
    return compute_correlations_by_group(
        _players(StudyContext(spark, source)), CONTINUOUS_TRAITS, "experiment", [1, 2]
    )


def cooperation_boxes_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute notched box plot statistics of per-person cooperation rates, by answer to nine questions."""
    study = StudyContext(spark, source)
    return charts.boxplot_stats_by_category(_players(study), study["codebook"])


def trait_density_curves(spark: SparkSession, source: str) -> DataFrame:
    """Estimate density curves of each scale for players and non-players."""
    return _build_scale_densities(StudyContext(spark, source)).curves()


def trait_distribution_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Compute the overlap between the player and non-player distributions of each scale."""
    return _build_scale_densities(StudyContext(spark, source)).overlap(
        "player", "other"
    )


def network_predictor_screen(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Screen each of 26 traits as a predictor of network game cooperation, and write the results as CSV."""
    study = StudyContext(spark, source)
    results = screen_traits(
        network.linked_cooperation(study), study.scored_responses, "pid", "action"
    )
    write_csv(
        results.coalesce(1),
        resolve_output_folder(spark, output),
        "network_predictor_screen",
    )
    return results


def group_predictor_screen(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Screen each of 26 traits as a predictor of group game cooperation, and write the results as CSV."""
    study = StudyContext(spark, source)
    decisions = group.linked_cooperation(study)
    results = screen_traits(
        decisions, study.scored_responses, "playerid", "decision0d1c"
    )
    write_csv(
        results.coalesce(1),
        resolve_output_folder(spark, output),
        "group_predictor_screen",
    )
    return results


def _players(study: StudyContext) -> DataFrame:
    decisions = charts.union_decisions(*study.cooperation_tables())
    cooperation_rates = respondents.compute_person_cooperation_rates(
        with_panel_id(decisions, study.crosswalk, "pid")
    )
    return respondents.with_responses(cooperation_rates, study.scored_responses)


def _build_scale_densities(study: StudyContext) -> Densities:
    responses_with_cohort = respondents.with_cohort(
        study.scored_responses, study.crosswalk, study.starters()
    )
    return Densities(
        unpivot_numeric(responses_with_cohort, SCALE_NAMES, "scale", ["cohort"]),
        "value",
        "scale",
        "cohort",
    )
