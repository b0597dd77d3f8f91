"""Models, expected effects, priors and tests for the thirteen registered hypotheses."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay import DEFAULT_SEED
from coplay.operators.relational import append, require_columns, create_local_dataframe
from coplay.operators.stats.bayes import Posterior, Prior, sample_posteriors
from coplay.operators.stats.models import (
    COEFFICIENT_COLUMNS,
    FitResult,
    Model,
    Term,
    interaction_terms,
    linear_term,
)
from coplay.operators.stats.random_effects import (
    compute_fit_statistics,
    estimate_subject_effects,
)
from coplay.operators.stats.ranks import rank_sum_test, compute_integer_variances
from coplay.operators.stats.regression import fit_logits, fit_mixed_logits
from coplay.sources.storage import materialize

# Family-wise error rate, split equally among each experiment's hypotheses (Bonferroni correction).
FAMILY_ALPHA = 0.05

INFORMATIVE_PRIOR_DOF = 7
WEAK_INTERCEPT_SD = 10.0
WEAK_SLOPE_SD = 2.5


@dataclass(frozen=True)
class Hypothesis:
    """A model, the expected odds ratio of its last term, and the corresponding informative prior."""

    model: Model
    expected: float
    informed: Prior

    @property
    def priors(self) -> dict[str, Prior]:
        n_slopes = len(self.model.slopes)
        weak_prior = Prior(
            (0.0,) * (n_slopes + 1), (WEAK_INTERCEPT_SD, *[WEAK_SLOPE_SD] * n_slopes)
        )
        return {"weak": weak_prior, "informed": self.informed}


def _prior_from_earlier_study(*terms: tuple[float, float]) -> Prior:
    locations, scales = zip(*terms, strict=True)
    return Prior(locations, scales, (INFORMATIVE_PRIOR_DOF,) * len(terms))


def _build_group_hypothesis(
    name: str, outcome: str, slopes: tuple[Term, ...], expected_odds_ratio: float
) -> Hypothesis:
    informative_prior = Prior(
        (*[0.0] * len(slopes), math.log(expected_odds_ratio)),
        (WEAK_INTERCEPT_SD, *[WEAK_SLOPE_SD] * len(slopes)),
        (math.inf, *[INFORMATIVE_PRIOR_DOF] * len(slopes)),
    )
    return Hypothesis(
        Model(name, outcome, slopes), expected_odds_ratio, informative_prior
    )


_TWO_WAY_CLUSTERS = ("session", "pid")

# Informative priors use the earlier study's estimates and standard errors, intercept first.
FLUID_BY_ROUND_HYPOTHESIS = Hypothesis(
    Model(
        "1.4",
        "action",
        interaction_terms("fluid_dummy", "round"),
        clusters=_TWO_WAY_CLUSTERS,
    ),
    1.15,
    _prior_from_earlier_study(
        (0.700, 0.122), (-0.161, 0.230), (-0.171, 0.031), (0.135, 0.050)
    ),
)
NETWORK_HYPOTHESES = (
    Hypothesis(
        Model(
            "1.1",
            "action",
            linear_term("round"),
            "condition = 'Static'",
            _TWO_WAY_CLUSTERS,
        ),
        0.83,
        _prior_from_earlier_study((0.662, 0.196), (-0.186, 0.036)),
    ),
    Hypothesis(
        Model(
            "1.2",
            "action",
            linear_term("round"),
            "condition = 'Random'",
            _TWO_WAY_CLUSTERS,
        ),
        0.89,
        _prior_from_earlier_study((0.455, 0.140), (-0.113, 0.025)),
    ),
    Hypothesis(
        Model("1.3", "action", linear_term("round"), "condition = 'Viscous'", ("pid",)),
        0.8,
        _prior_from_earlier_study((1.044, 0.303), (-0.220, 0.088)),
    ),
    FLUID_BY_ROUND_HYPOTHESIS,
    Hypothesis(
        Model(
            "2.2", "break_tie", linear_term("cc"), "state <> 'DD'", _TWO_WAY_CLUSTERS
        ),
        0.1,
        _prior_from_earlier_study((-0.287, 0.085), (-2.295, 0.276)),
    ),
    Hypothesis(
        Model(
            "2.3",
            "break_tie",
            linear_term("cc"),
            "state IN ('CC', 'DD')",
            _TWO_WAY_CLUSTERS,
        ),
        0.05,
        _prior_from_earlier_study((0.362, 0.173), (-2.943, 0.499)),
    ),
    Hypothesis(
        Model(
            "2.4",
            "action",
            linear_term("num_neighbors"),
            "condition = 'Fluid'",
            _TWO_WAY_CLUSTERS,
        ),
        1.19,
        _prior_from_earlier_study((-0.017, 0.265), (0.053, 0.023)),
    ),
)

# Name and expected z-score of the only network game hypothesis that uses a rank-sum test.
HETEROGENEITY_HYPOTHESIS = ("2.1", -4.6)

GROUP_HYPOTHESES = (
    _build_group_hypothesis("1.1", "connect", linear_term("ingroup"), 1.5),
    _build_group_hypothesis(
        "1.2", "decision0d1c", linear_term("round_num"), 1.5 ** (1 / 15)
    ),
    _build_group_hypothesis(
        "2.1", "decision0d1c", interaction_terms("ingroup", "biased"), 1.25
    ),
    _build_group_hypothesis(
        "3.1", "connect", interaction_terms("ingroup", "identities"), 1.5
    ),
    _build_group_hypothesis(
        "3.2", "decision0d1c", interaction_terms("ingroup", "identities"), 1.25
    ),
)


def validate_cooperation_table(cooperation: DataFrame) -> DataFrame:
    """Raise if the network game's cooperation table lacks a column required by every test."""
    return require_columns(
        cooperation, ["session", "condition", "action"], "the cooperation table"
    )


def build_network_model_input(cooperation: DataFrame, rewiring: DataFrame) -> DataFrame:
    """Union the cooperation and rewiring rows used by the network models.

    Each model's outcome is null in rows that come from the other table.
    """
    return append(
        validate_cooperation_table(cooperation).select(
            "session",
            "pid",
            "condition",
            "fluid_dummy",
            "round",
            "num_neighbors",
            "action",
        ),
        rewiring.filter("previouslytie = 1").selectExpr(
            "session", "playerid AS pid", "state", "cc", "break_tie"
        ),
    )


def run_network_tests(model_input: DataFrame) -> DataFrame:
    """Fit the network game's logits on :func:`build_network_model_input`, with clustered errors."""
    fits = fit_logits(
        model_input, [hypothesis.model for hypothesis in NETWORK_HYPOTHESES]
    )
    return create_local_dataframe(
        model_input.sparkSession,
        [
            (fit.model.name, term, fit.n, *stats)
            for fit in fits
            for term, *stats in fit.coefficients()
        ],
        f"hypothesis string, term string, n bigint, {COEFFICIENT_COLUMNS}",
    )


def run_heterogeneity_test(cooperation: DataFrame) -> DataFrame:
    """Compare degree variance between Fluid sessions and all others with a rank-sum test."""
    variances = compute_integer_variances(
        cooperation, "num_neighbors", ["session", "fluid_dummy"]
    )
    test_result = rank_sum_test(variances, "variance", "fluid_dummy = 1")
    return test_result.withColumnsRenamed({"n_first": "n_fluid", "n_second": "n_other"})


def run_group_tests(cooperation: DataFrame, rewiring: DataFrame) -> DataFrame:
    """Fit the group game's logits with a random intercept per player."""
    return create_local_dataframe(
        cooperation.sparkSession,
        [
            (fit.model.name, term, fit.n, fit.n_groups, fit.sigma, *stats)
            for fit in _fit_group_models(append(cooperation, rewiring))
            for term, *stats in fit.coefficients()
        ],
        "hypothesis string, term string, n bigint, n_players bigint, sigma double, "
        + COEFFICIENT_COLUMNS,
    )


def group_fit_statistics(cooperation: DataFrame, rewiring: DataFrame) -> DataFrame:
    """Compute goodness-of-fit statistics for each of the group game's mixed logits."""
    model_input = materialize(append(cooperation, rewiring), "model-rows")
    statistics = compute_fit_statistics(
        model_input, _fit_group_models(model_input), "playerid"
    )
    return statistics.withColumnsRenamed(
        {"model": "hypothesis", "n_subjects": "n_players"}
    )


def estimate_player_effects(cooperation: DataFrame, rewiring: DataFrame) -> DataFrame:
    """Estimate each player's random intercept in each of the group game's mixed logits."""
    model_input = materialize(append(cooperation, rewiring), "model-rows")
    effects = estimate_subject_effects(
        model_input, _fit_group_models(model_input), "playerid"
    )
    return effects.withColumnsRenamed({"model": "hypothesis", "subject": "playerid"})


def sample_network_posteriors(
    model_input: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample and summarize the network logits' posteriors on :func:`build_network_model_input`."""
    priors = {hypothesis.model: hypothesis.priors for hypothesis in NETWORK_HYPOTHESES}
    return _summarize_posteriors(
        model_input, sample_posteriors(model_input, priors, seed=seed)
    )


def sample_group_posteriors(
    cooperation: DataFrame, rewiring: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample and summarize the posteriors of the group game's mixed logits."""
    model_input = append(cooperation, rewiring)
    priors = {hypothesis.model: hypothesis.priors for hypothesis in GROUP_HYPOTHESES}
    return _summarize_posteriors(
        model_input, sample_posteriors(model_input, priors, "playerid", seed)
    )


def build_scorecard(
    network: DataFrame, heterogeneity: DataFrame, group: DataFrame
) -> DataFrame:
    """Report each hypothesis's observed and expected effect, with Bonferroni-corrected significance."""
    expectations = {
        experiment: [
            (h.model.name, h.model.slopes[-1].name, h.expected) for h in hypotheses
        ]
        for experiment, hypotheses in ((1, NETWORK_HYPOTHESES), (2, GROUP_HYPOTHESES))
    }
    rank_test_name, expected_z = HETEROGENEITY_HYPOTHESIS
    expectations[1].append((rank_test_name, "z", expected_z))
    expected_df = create_local_dataframe(
        network.sparkSession,
        [
            (experiment, *entry, FAMILY_ALPHA / len(family))
            for experiment, family in expectations.items()
            for entry in sorted(family)
        ],
        "experiment int, hypothesis string, term string, expected double, alpha double",
    )
    odds_ratio_exprs = ["hypothesis", "term", "exp(estimate) AS observed", "p_value"]
    observed_df = append(
        network.selectExpr("1 AS experiment", *odds_ratio_exprs),
        heterogeneity.selectExpr(
            "1 AS experiment",
            f"'{rank_test_name}' AS hypothesis",
            "'z' AS term",
            "z AS observed",
            "p_value",
        ),
        group.selectExpr("2 AS experiment", *odds_ratio_exprs),
    )
    join_keys = ["experiment", "hypothesis", "term"]
    return (
        expected_df.join(observed_df, join_keys, "left")
        .select(*join_keys, "expected", "observed", "alpha", "p_value")
        .withColumn("significant", F.expr("p_value < alpha"))
        .withColumn(
            "p_text",
            F.expr(
                "if(p_value < 0.001, '<0.001', string(CAST(p_value AS decimal(4,3))))"
            ),
        )
    )


def _fit_group_models(model_input: DataFrame) -> list[FitResult]:
    return fit_mixed_logits(
        model_input, [hypothesis.model for hypothesis in GROUP_HYPOTHESES], "playerid"
    )


def _summarize_posteriors(
    model_input: DataFrame, posteriors: Sequence[Posterior]
) -> DataFrame:
    return create_local_dataframe(
        model_input.sparkSession,
        [
            (
                posterior.model.name,
                posterior.prior,
                term,
                posterior.n,
                *posterior.marginal(term)[1:],
            )
            for posterior in posteriors
            for term in posterior.terms
        ],
        "hypothesis string, prior string, term string, n bigint, "
        "mean double, sd double, q025 double, median double, q975 double",
    )
