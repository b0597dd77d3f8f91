"""Jobs that compute descriptive statistics for the analysis tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay import DEFAULT_SEED
from coplay.operators.analysis import charts
from coplay.operators.games.groups import REWIRING_FIELDS
from coplay.plans.study import StudyContext


def cooperation_rate_by_round(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cooperation rate per round and condition for both games."""
    return charts.cooperation_rates_by_round(_decisions(StudyContext(spark, source)))


def study_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count sessions, players, linked respondents and decisions per condition."""
    study = StudyContext(spark, source)
    return charts.study_counts(_decisions(study), study.crosswalk)


def session_sizes(spark: SparkSession, source: str) -> DataFrame:
    """Return each analysed session's condition, length and decision count."""
    return charts.session_sizes(_decisions(StudyContext(spark, source)))


def session_size_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a histogram of initial session sizes per condition."""
    return charts.session_size_histogram(_decisions(StudyContext(spark, source)))


def round_box_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for session cooperation rates and degree, per condition and round."""
    return charts.boxplot_stats_by_round(
        *StudyContext(spark, source).cooperation_tables()
    )


def cooperation_by_degree(spark: SparkSession, source: str) -> DataFrame:
    """Compute cooperation rates by degree across each condition's sessions."""
    return charts.cooperation_rates_by_degree(
        StudyContext(spark, source).network.cooperation
    )


def degree_by_cooperation_status(spark: SparkSession, source: str) -> DataFrame:
    """Compare the degrees of cooperators and defectors under fast rewiring."""
    return charts.degree_by_status(StudyContext(spark, source).network.cooperation)


def degree_variance_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for session degree variance, per condition."""
    return charts.degree_variance_boxes(StudyContext(spark, source).network.cooperation)


def ingroup_session_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute in-group and out-group cooperation and connection rates per group game session."""
    game = StudyContext(spark, source, REWIRING_FIELDS).group
    return charts.ingroup_rates(game.cooperation, game.rewiring)


def ingroup_rate_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for in-group bias by condition, pairing type and number of groups."""
    return charts.ingroup_boxplot_stats(ingroup_session_rates(spark, source))


def tie_contingency_tables(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate broken ties by pair behaviour, and accepted connections by in-group status."""
    study = StudyContext(spark, source, REWIRING_FIELDS)
    return charts.tie_tables(*study.rewiring_tables())


def analysis_row_sample(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample five random rows from each of the four analysis tables."""
    study = StudyContext(spark, source, REWIRING_FIELDS)
    return charts.sample_for_inspection(
        *study.cooperation_tables(), *study.rewiring_tables(), seed
    )


def _decisions(study: StudyContext) -> DataFrame:
    return charts.union_decisions(*study.cooperation_tables())
