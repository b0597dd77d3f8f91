"""Evaluate how well an earlier study of the network game predicts the current one."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay import DEFAULT_SEED
from coplay.functions.expressions import alias_columns
from coplay.operators.analysis.hypotheses import FLUID_BY_ROUND_HYPOTHESIS
from coplay.operators.relational import append, create_local_dataframe
from coplay.operators.stats import roc
from coplay.operators.stats.bayes import Posterior, sample_posteriors
from coplay.operators.stats.regression import fit_logits
from coplay.sources.storage import materialize

STUDIES = ("earlier", "current")

# The earlier study's estimate of the fluid-by-round effect, and its standard error.
PREDICTED_EFFECT = 0.135445
PREDICTED_EFFECT_SD = 0.049747

# Number of grid points per density curve, and the grid's extent in standard deviations from each mean.
CURVE_POINTS, CURVE_REACH = 512, 5

_EFFECT_TERM = FLUID_BY_ROUND_HYPOTHESIS.model.slopes[-1].name
_CURVE_KEY = ["model", "dataset"]


class CrossStudyEvaluator:
    """Fit the cooperation model on each of two studies and evaluate each fit on both.

    Scores depend only on condition and round, so both studies are pre-aggregated to counts.
    """

    def __init__(self, earlier: DataFrame, current: DataFrame) -> None:
        labelled_dfs = [
            study.select(F.lit(name).alias("dataset"), "fluid_dummy", "round", "action")
            for name, study in zip(STUDIES, (earlier, current), strict=True)
        ]
        valid_df = append(*labelled_dfs).filter("action IN (0, 1)").dropna()
        self._counts = materialize(
            valid_df.groupBy(*valid_df.columns).agg(*alias_columns(n="count(*)")),
            "counts",
        )

    @cached_property
    def predictions(self) -> DataFrame:
        """Each fitted model's predicted log-odds and probability per study, Fluid flag and round."""
        return (
            self._scored(self._counts)
            .groupBy(*_CURVE_KEY, "fluid_dummy", "round")
            .agg(
                *alias_columns(
                    n="sum(n)", cooperations="sum(n * action)", log_odds="max(score)"
                )
            )
            .withColumn("probability", F.expr("1 / (1 + exp(-log_odds))"))
        )

    @cached_property
    def areas(self) -> DataFrame:
        return roc.areas(self._placements, _CURVE_KEY)

    @cached_property
    def curves(self) -> DataFrame:
        return roc.compute_roc_curves(self._placements, _CURVE_KEY)

    @cached_property
    def comparisons(self) -> DataFrame:
        """Unpaired and paired AUC comparisons.

        The unpaired test compares the earlier model's AUC between the two studies. The paired test
        compares the earlier and current models on the combined dataset.
        """
        auc_by_key = {(row.model, row.dataset): row for row in self.areas.collect()}
        unpaired = roc.compare_unpaired(
            *(auc_by_key.get(("earlier", study)) for study in STUDIES)
        )
        combined_auc_rows = [auc_by_key.get((model, "combined")) for model in STUDIES]
        if all(combined_auc_rows):
            combined_placements = self._placements.filter("dataset = 'combined'")
            score_cols = alias_columns(
                score_a=self._scores["earlier"], score_b=self._scores["current"]
            )
            paired = roc.compare_paired(
                _with_outcome_counts(self._counts).select("*", *score_cols),
                *(
                    combined_placements.filter(F.col("model") == model)
                    for model in STUDIES
                ),
            )
        else:
            paired = roc.AucComparison(
                *(auc_row and auc_row.auc for auc_row in combined_auc_rows)
            )
        return create_local_dataframe(
            self._counts.sparkSession,
            [("unpaired", *unpaired), ("paired", *paired)],
            "test string, auc_a double, auc_b double, statistic double, df double, p_value double",
        )

    @cached_property
    def _scores(self) -> dict[str, str]:
        """SQL expression for each model's log-odds, which is null if the model could not be fitted."""
        models = [
            replace(
                FLUID_BY_ROUND_HYPOTHESIS.model,
                name=study,
                where=f"dataset = '{study}'",
                clusters=(),
            )
            for study in STUDIES
        ]
        return {
            fit.model.name: (
                "double(NULL)" if fit.estimate is None else fit.linear_predictor
            )
            for fit in fit_logits(self._counts, models, weight="n")
        }

    @cached_property
    def _placements(self) -> DataFrame:
        pooled_counts = self._counts.withColumn(
            "dataset", F.expr("explode(array(dataset, 'combined'))")
        )
        return roc.compute_placement_values(
            self._scored(_with_outcome_counts(pooled_counts)), _CURVE_KEY
        )

    def _scored(self, counts: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{model}', {score}" for model, score in self._scores.items()
        )
        stacked_df = counts.selectExpr(
            "*", f"stack({len(self._scores)}, {stack_args}) AS (model, score)"
        )
        return stacked_df.filter("score IS NOT NULL")


def predicted_effect_overlap(
    cooperation: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure the overlap of the earlier study's prediction with the current posterior, per prior."""
    rows = []
    for posterior in _sample_effect_posteriors(cooperation, seed):
        marginal = posterior.marginal(_EFFECT_TERM)
        agreement = posterior.agreement(
            _EFFECT_TERM, PREDICTED_EFFECT, PREDICTED_EFFECT_SD
        )
        rows.append(
            (posterior.prior, posterior.n, marginal.mean, marginal.sd, *agreement)
        )
    schema = "prior string, n bigint, mean double, sd double, overlap double, within_pct double"
    return create_local_dataframe(cooperation.sparkSession, rows, schema)


def predicted_effect_curves(
    cooperation: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate the densities of the prediction and each posterior on a grid that covers both."""
    prediction = NormalDist(PREDICTED_EFFECT, PREDICTED_EFFECT_SD)
    rows = []
    for posterior in filter(
        lambda p: p.n, _sample_effect_posteriors(cooperation, seed)
    ):
        marginal = posterior.marginal(_EFFECT_TERM)
        means, sds = np.array(
            [[marginal.mean, prediction.mean], [marginal.sd, prediction.stdev]]
        )
        grid = np.linspace(
            min(means - CURVE_REACH * sds), max(means + CURVE_REACH * sds), CURVE_POINTS
        )
        curves = zip(
            grid,
            map(prediction.pdf, grid),
            posterior.density(_EFFECT_TERM, grid),
            strict=True,
        )
        rows += [
            (posterior.prior, i, x, *densities, min(densities))
            for i, (x, *densities) in enumerate(curves)
        ]
    density_schema = ", ".join(
        f"{name}_density double" for name in ("prediction", "posterior", "shared")
    )
    return create_local_dataframe(
        cooperation.sparkSession,
        rows,
        f"prior string, point int, x double, {density_schema}",
    )


def _sample_effect_posteriors(cooperation: DataFrame, seed: int) -> list[Posterior]:
    return sample_posteriors(
        cooperation,
        {FLUID_BY_ROUND_HYPOTHESIS.model: FLUID_BY_ROUND_HYPOTHESIS.priors},
        "pid",
        seed,
    )


def _with_outcome_counts(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*", "n * action AS positives", "n * (1 - action) AS negatives"
    )
