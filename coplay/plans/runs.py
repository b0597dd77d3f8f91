"""Jobs that orchestrate multi-step pipelines from a single entry point."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay import DEFAULT_SEED
from coplay.operators.analysis import charts, hypotheses
from coplay.operators.analysis.prediction import (
    CrossStudyEvaluator,
    predicted_effect_curves,
    predicted_effect_overlap,
)
from coplay.operators.analysis.screens import screen_traits
from coplay.operators.games.groups import REWIRING_FIELDS
from coplay.operators.people.questionnaire import (
    CATEGORICAL_TRAITS,
    CONTINUOUS_TRAITS,
    PERSON_KEY,
)
from coplay.operators.relational import append
from coplay.plans.group import queries as group
from coplay.plans.network import queries as network
from coplay.plans.study import StudyContext
from coplay.plans.traits.queries import get_scale_scores, write_scored_responses
from coplay.session import run_concurrently
from coplay.sources.csv_files import publish_report, write_csv
from coplay.sources.stages import StageStore
from coplay.sources.storage import materialize, resolve_output_folder, scratch_scope

STAGES = (
    "survey_scale_scores",
    "network_cooperation_table",
    "network_rewire_table",
    "group_cooperation_table",
    "group_rewire_table",
    "network_predictor_screen",
    "network_hypothesis_tests",
    "degree_heterogeneity_test",
    "network_bayes_posteriors",
    "group_predictor_screen",
    "group_hypothesis_tests",
    "group_bayes_posteriors",
)


def study_master_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the full study pipeline, persist each stage under ``output``, and return row counts per stage.

    Each stage is also written as CSV. Analyses read the tables persisted by this run. A rerun skips
    completed stages and recomputes any that were only partially written.
    """
    study = StudyContext(spark, source, REWIRING_FIELDS)
    folder = resolve_output_folder(spark, output)
    stages = StageStore(folder, source=repr(study.source), seed=seed)

    def run_stage(
        name: str, builder: Callable[[], DataFrame], sort_cols: Sequence[str] = ()
    ) -> None:
        stages.run(name, builder, lambda df: write_csv(df, folder, name, sort_cols))

    def prepare_responses() -> None:
        stages.run(
            "survey_scale_scores",
            lambda: get_scale_scores(study),
            lambda _: write_scored_responses(study, folder),
        )
        stages.run(
            "traits",
            lambda: study.scored_responses.select(
                PERSON_KEY, *CONTINUOUS_TRAITS, *CATEGORICAL_TRAITS
            ),
        )

    def prepare_network_game() -> None:
        build_cooperation = partial(network.linked_cooperation, study)
        run_stage(
            "network_cooperation_table", build_cooperation, network.COOPERATION_ORDER
        )
        run_stage(
            "network_rewire_table",
            partial(network.linked_rewiring, study),
            network.REWIRE_ORDER,
        )

    def prepare_group_game() -> None:
        run_stage(
            "group_cooperation_table",
            partial(group.linked_cooperation, study),
            group.TABLE_ORDER,
        )
        run_stage(
            "group_rewire_table",
            partial(group.linked_rewiring, study),
            group.TABLE_ORDER,
        )

    with scratch_scope():
        run_concurrently(
            spark, prepare_responses, prepare_network_game, prepare_group_game
        )
    with scratch_scope():
        run_concurrently(
            spark,
            *[
                partial(run_stage, name, builder)
                for name, builder in _get_analysis_builders(stages, seed).items()
            ],
        )
    return stages.row_counts(STAGES)


def study_report_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write all of the study's report tables as CSV, with one subfolder per report.

    Each table is named after the standalone job that produces it. The shared analysis tables are built
    only once. The result contains every row serialized as JSON, with its report and table name.
    """
    folder = resolve_output_folder(spark, output)

    def publish_table(
        report: str, name: str, builder: Callable[[], DataFrame]
    ) -> DataFrame:
        return publish_report(builder(), folder / report, name).select(
            F.lit(report).alias("report"),
            F.lit(name).alias("table_name"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"),
        )

    report_builders = _get_report_builders(
        StudyContext(spark, source, REWIRING_FIELDS), seed
    )
    steps = [
        partial(publish_table, report, name, builder)
        for report, table_builders in report_builders.items()
        for name, builder in table_builders.items()
    ]
    return append(*run_concurrently(spark, *steps))


def _get_analysis_builders(
    stages: StageStore, seed: int
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each analysis of the persisted tables, ordered slowest first."""
    cooperation = hypotheses.validate_cooperation_table(
        stages["network_cooperation_table"]
    )
    model_input = hypotheses.build_network_model_input(
        cooperation, stages["network_rewire_table"]
    )
    group_cooperation = stages["group_cooperation_table"]
    group_rewiring = stages["group_rewire_table"]
    traits = stages["traits"]
    return {
        "network_predictor_screen": lambda: screen_traits(
            cooperation, traits, "pid", "action"
        ),
        "group_predictor_screen": lambda: screen_traits(
            group_cooperation, traits, "playerid", "decision0d1c"
        ),
        "group_bayes_posteriors": lambda: hypotheses.sample_group_posteriors(
            group_cooperation, group_rewiring, seed
        ),
        "group_hypothesis_tests": lambda: hypotheses.run_group_tests(
            group_cooperation, group_rewiring
        ),
        "network_hypothesis_tests": lambda: hypotheses.run_network_tests(model_input),
        "degree_heterogeneity_test": lambda: hypotheses.run_heterogeneity_test(
            cooperation
        ),
        "network_bayes_posteriors": lambda: hypotheses.sample_network_posteriors(
            model_input, seed
        ),
    }


def _get_report_builders(
    study: StudyContext, seed: int
) -> dict[str, dict[str, Callable[[], DataFrame]]]:
    """Compute the shared inputs and return a builder for each table, keyed by report and table name."""
    (cooperation, rewiring), (group_cooperation, group_rewiring) = run_concurrently(
        study.spark,
        lambda: (
            materialize(study.network.cooperation),
            materialize(study.network.rewiring),
        ),
        lambda: (
            materialize(study.group.cooperation),
            materialize(study.group.rewiring),
        ),
    )
    decisions = charts.union_decisions(cooperation, group_cooperation)
    ingroup_rates = charts.ingroup_rates(group_cooperation, group_rewiring)
    evaluator = CrossStudyEvaluator(study["earlier_study"], cooperation)
    network_tests, heterogeneity_test, group_tests, auc_scores = run_concurrently(
        study.spark,
        lambda: hypotheses.run_network_tests(
            hypotheses.build_network_model_input(cooperation, rewiring)
        ),
        lambda: hypotheses.run_heterogeneity_test(cooperation),
        lambda: hypotheses.run_group_tests(group_cooperation, group_rewiring),
        lambda: evaluator.areas,
    )
    return {
        "prediction_scoring": {
            "prior_posterior_overlap": lambda: predicted_effect_overlap(
                cooperation, seed
            ),
            "prior_posterior_density_curves": lambda: predicted_effect_curves(
                cooperation, seed
            ),
            "cross_study_predictions": lambda: evaluator.predictions,
            "cross_study_auc": lambda: auc_scores,
            "cross_study_roc_curves": lambda: evaluator.curves,
            "auc_comparison_tests": lambda: evaluator.comparisons,
        },
        "both_games": {
            "study_counts": lambda: charts.study_counts(decisions, study.crosswalk),
            "analysis_row_sample": lambda: charts.sample_for_inspection(
                cooperation, group_cooperation, rewiring, group_rewiring, seed
            ),
            "session_sizes": lambda: charts.session_sizes(decisions),
            "session_size_histogram": lambda: charts.session_size_histogram(decisions),
            "cooperation_rate_by_round": lambda: charts.cooperation_rates_by_round(
                decisions
            ),
            "round_box_statistics": lambda: charts.boxplot_stats_by_round(
                cooperation, group_cooperation
            ),
            "tie_contingency_tables": lambda: charts.tie_tables(
                rewiring, group_rewiring
            ),
            "hypothesis_scorecard": lambda: hypotheses.build_scorecard(
                network_tests, heterogeneity_test, group_tests
            ),
        },
        "network_game": {
            "cooperation_by_degree": lambda: charts.cooperation_rates_by_degree(
                cooperation
            ),
            "degree_by_cooperation_status": lambda: charts.degree_by_status(
                cooperation
            ),
            "degree_variance_boxes": lambda: charts.degree_variance_boxes(cooperation),
            "degree_heterogeneity_test": lambda: heterogeneity_test,
            "network_hypothesis_tests": lambda: network_tests,
        },
        "group_game": {
            "ingroup_session_rates": lambda: ingroup_rates,
            "ingroup_rate_boxes": lambda: charts.ingroup_boxplot_stats(ingroup_rates),
            "group_hypothesis_tests": lambda: group_tests,
        },
    }
