"""Exploratory screening with one univariate regression per candidate predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coplay.functions.expressions import alias_columns
from coplay.operators.people.questionnaire import (
    CATEGORICAL_TRAITS,
    CONTINUOUS_TRAITS,
    PERSON_KEY,
)
from coplay.operators.people.respondents import with_responses
from coplay.operators.relational import append, create_local_dataframe
from coplay.operators.stats.categorical import fit_categorical_logits
from coplay.operators.stats.models import COEFFICIENT_COLUMNS
from coplay.operators.stats.regression import (
    fit_least_squares,
    fit_logits,
    build_screening_models,
)
from coplay.session import run_concurrently
from coplay.sources.storage import materialize

IDENTITY_RATINGS = ("distance_scale", "overlap_scale")
IDENTITY_VARIABLES = (
    *IDENTITY_RATINGS,
    "prob_cooperate",
    "score",
    "av_coop",
    "edge_density",
    "transitivity",
    "diameter",
    "assortativity",
    "degree",
    "eigen_centrality",
)

_CLUSTER_COLUMNS = ("session", "pid")


def screen_traits(
    cooperation: DataFrame,
    scored_responses: DataFrame,
    player_col: str,
    decision_col: str,
) -> DataFrame:
    """Estimate each questionnaire trait's effect on the log-odds of cooperating, with clustered errors.

    Traits do not change between rounds, so decisions are pre-aggregated to counts per player and
    session before the join with the responses.
    """
    decision_counts = (
        cooperation.dropna(subset=[decision_col, "empanel_id"])
        .groupBy(
            "session",
            "empanel_id",
            *alias_columns(pid=player_col, decision=decision_col),
        )
        .agg(*alias_columns(times="count(*)"))
    )
    traits = scored_responses.select(
        PERSON_KEY, *CONTINUOUS_TRAITS, *CATEGORICAL_TRAITS
    )
    model_input = materialize(with_responses(decision_counts, traits), "trait-rows")

    def screen_continuous_traits() -> DataFrame:
        fits = fit_logits(
            model_input,
            build_screening_models("decision", CONTINUOUS_TRAITS, _CLUSTER_COLUMNS),
            weight="times",
        )
        return create_local_dataframe(
            model_input.sparkSession,
            [
                (fit.model.name, term, fit.n, *stats)
                for fit in fits
                for term, *stats in list(fit.coefficients())[1:]
            ],
            f"predictor string, term string, n bigint, {COEFFICIENT_COLUMNS}",
        )

    def screen_categorical_traits() -> DataFrame:
        results = fit_categorical_logits(
            model_input,
            "decision",
            CATEGORICAL_TRAITS,
            _CLUSTER_COLUMNS,
            weight="times",
        )
        return materialize(
            results.selectExpr("*", "concat(predictor, '=', code) AS term").drop(
                "code"
            ),
            "tests",
        )

    return append(
        *run_concurrently(
            model_input.sparkSession,
            screen_continuous_traits,
            screen_categorical_traits,
        )
    )


def identity_screen(features: DataFrame) -> DataFrame:
    """Regress each identity rating on each other variable and return slopes with clustered errors."""
    model_input = materialize(
        features.select(*_CLUSTER_COLUMNS, *IDENTITY_VARIABLES), "identity-rows"
    )
    models = [
        model
        for rating in IDENTITY_RATINGS
        for model in build_screening_models(
            rating, IDENTITY_VARIABLES, _CLUSTER_COLUMNS
        )
    ]
    return create_local_dataframe(
        model_input.sparkSession,
        [
            (fit.model.outcome, term, fit.n, *stats)
            for fit in fit_least_squares(model_input, models)
            for term, *stats in list(fit.coefficients())[1:]
        ],
        f"outcome string, predictor string, n bigint, {COEFFICIENT_COLUMNS}",
    )
