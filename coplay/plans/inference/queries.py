"""Jobs that test the registered hypotheses and evaluate the earlier study's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay import DEFAULT_SEED
from coplay.operators.analysis import hypotheses
from coplay.operators.analysis.prediction import (
    CrossStudyEvaluator,
    predicted_effect_curves,
    predicted_effect_overlap,
)
from coplay.operators.games.groups import REWIRING_FIELDS
from coplay.operators.games.network_game import NetworkGame
from coplay.plans.study import StudyContext
from coplay.session import run_concurrently
from coplay.sources.storage import materialize


def network_hypothesis_tests(spark: SparkSession, source: str) -> DataFrame:
    """Fit the network game's seven confirmatory logits, with standard errors clustered by session and player."""
    return _run_network_tests(StudyContext(spark, source).network)


def degree_heterogeneity_test(spark: SparkSession, source: str) -> DataFrame:
    """Run a rank-sum test of whether fast rewiring changes degree heterogeneity."""
    return hypotheses.run_heterogeneity_test(
        StudyContext(spark, source).network.cooperation
    )


def group_hypothesis_tests(spark: SparkSession, source: str) -> DataFrame:
    """Fit the group game's five confirmatory logits, with a random intercept per player."""
    game = StudyContext(spark, source, REWIRING_FIELDS).group
    return hypotheses.run_group_tests(game.cooperation, game.rewiring)


def group_model_fit_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute log-likelihood, deviance, AIC, BIC and scaled residuals for the group game's five mixed logits."""
    game = StudyContext(spark, source, REWIRING_FIELDS).group
    return hypotheses.group_fit_statistics(game.cooperation, game.rewiring)


def group_player_effects(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each player's random effect and its uncertainty in each cooperation or connection mixed logit."""
    game = StudyContext(spark, source, REWIRING_FIELDS).group
    return hypotheses.estimate_player_effects(game.cooperation, game.rewiring)


def hypothesis_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report all thirteen hypothesis tests with their expected effects and corrected significance levels."""
    study = StudyContext(spark, source, REWIRING_FIELDS)
    network, group = study.network, study.group
    network_results, group_results = run_concurrently(
        spark,
        lambda: (
            _run_network_tests(network),
            hypotheses.run_heterogeneity_test(network.cooperation),
        ),
        lambda: hypotheses.run_group_tests(group.cooperation, group.rewiring),
    )
    return hypotheses.build_scorecard(*network_results, group_results)


def network_bayes_posteriors(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample posteriors for the network game's logits, under weak priors and priors from the earlier study."""
    game = StudyContext(spark, source).network
    model_input_df = hypotheses.build_network_model_input(
        game.cooperation, game.rewiring
    )
    return hypotheses.sample_network_posteriors(model_input_df, seed)


def group_bayes_posteriors(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample posteriors for the group game's mixed logits, under weak priors and expected-effect priors."""
    game = StudyContext(spark, source, REWIRING_FIELDS).group
    return hypotheses.sample_group_posteriors(game.cooperation, game.rewiring, seed)


def cross_study_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Fit the cooperation model on the earlier and current studies, and score both datasets with each fit."""
    return _load_cross_study(spark, source).predictions


def cross_study_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the AUC of each study's cooperation model on each study and on the pooled data."""
    return _load_cross_study(spark, source).areas


def cross_study_roc_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute sensitivity and specificity at every threshold, for both models on each dataset."""
    return _load_cross_study(spark, source).curves


def auc_comparison_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test whether the earlier model's AUC generalises, and whether the current model outperforms it."""
    return _load_cross_study(spark, source).comparisons


def prior_posterior_overlap(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the overlap between the earlier study's predicted effect and the current posterior."""
    return predicted_effect_overlap(
        StudyContext(spark, source).network.cooperation, seed
    )


def prior_posterior_density_curves(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate the densities of the predicted effect and the current posterior on a common grid."""
    return predicted_effect_curves(
        StudyContext(spark, source).network.cooperation, seed
    )


def _run_network_tests(game: NetworkGame) -> DataFrame:
    model_input_df = hypotheses.build_network_model_input(
        game.cooperation, game.rewiring
    )
    return hypotheses.run_network_tests(materialize(model_input_df, "model-rows"))


def _load_cross_study(spark: SparkSession, source: str) -> CrossStudyEvaluator:
    study = StudyContext(spark, source)
    return CrossStudyEvaluator(study["earlier_study"], study.network.cooperation)
