"""Least squares, logistic regression and random-intercept logits, fitted in batches that share scans.

A model that cannot be fitted is returned without an estimate and does not affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row

from coplay.functions.expressions import alias_columns
from coplay.operators.stats.likelihood import (
    DesignStats,
    TaylorExpansion,
    build_logit_likelihood,
    maximize_likelihood,
    build_mixed_likelihood,
    maximize_plain_logits,
)
from coplay.operators.stats.models import (
    FitResult,
    Model,
    stack_design_matrices,
    linear_term,
)
from coplay.operators.stats.sandwich import with_clustered_errors

_NEGLIGIBLE_SIGMA = 1e-6


def fit_logits(
    df: DataFrame, models: Sequence[Model], weight: str = "1"
) -> list[FitResult]:
    """Fit logits to 0/1 outcomes by maximum likelihood. ``weight`` is SQL for a row's frequency weight."""
    designs, maxima = maximize_plain_logits(
        build_logit_likelihood(df, models, weight), models
    )
    fits = [
        _build_fit_result(models[d.position], d, maxima.get(d.position))
        for d in designs
    ]
    return with_clustered_errors(df, fits, weight)


def fit_mixed_logits(
    df: DataFrame, models: Sequence[Model], subject: str
) -> list[FitResult]:
    """Fit logits with a normal random intercept per ``subject``, using the Laplace approximation.

    The pooled model (no random intercept) is fitted first. It rules out models whose predictors
    separate the outcomes, provides starting values, and is the fallback if the random intercept
    does not improve the likelihood.
    """
    mixed_likelihood, pooled_likelihood = build_mixed_likelihood(df, models, subject)
    designs, pooled_maxima = maximize_plain_logits(pooled_likelihood, models)
    starts = {
        position: np.append(maximum.point, 1.0)
        for position, maximum in pooled_maxima.items()
    }
    mixed_maxima, _ = maximize_likelihood(mixed_likelihood, designs, starts)
    subject_counts = dict(
        mixed_likelihood.histories.groupBy("model").sum("copies").collect()
    )

    fits = []
    for position, (model, design) in enumerate(zip(models, designs, strict=True)):
        maximum = mixed_maxima.get(position)
        sigma = maximum and abs(float(maximum.point[-1]))
        if maximum and (
            sigma < _NEGLIGIBLE_SIGMA or maximum.value < pooled_maxima[position].value
        ):
            maximum, sigma = pooled_maxima[position], 0.0
        fit = _build_fit_result(model, design, maximum)
        fits.append(replace(fit, sigma=sigma, n_groups=subject_counts.get(position, 0)))
    return fits


def fit_least_squares(df: DataFrame, models: Sequence[Model]) -> list[FitResult]:
    """Fit ordinary least squares models from a single aggregation of centred moments."""
    design, slope_cols = stack_design_matrices(df, models)
    columns = ["y", *slope_cols]
    covariances = (f"covar_pop({a}, {b})" for a, b in product(columns, repeat=2))
    moments = design.groupBy("model").agg(
        *alias_columns(
            n="count(*)",
            lows=f"array({', '.join(f'min({name})' for name in columns)})",
            highs=f"array({', '.join(f'max({name})' for name in columns)})",
            means=f"array({', '.join(f'avg({name})' for name in columns)})",
            covariances=f"array({', '.join(covariances)})",
        )
    )
    moments_by_model = {row.model: row for row in moments.collect()}
    fits = [
        _solve_least_squares(model, moments_by_model.get(position))
        for position, model in enumerate(models)
    ]
    return with_clustered_errors(df, fits)


def build_screening_models(
    outcome: str, predictors: Sequence[str], clusters: tuple[str, ...] = ()
) -> list[Model]:
    """Build one univariate model per numeric predictor, named after that predictor."""
    return [
        Model(name, outcome, linear_term(name), clusters=clusters)
        for name in predictors
        if name != outcome
    ]


def _build_fit_result(
    model: Model, design: DesignStats, maximum: TaylorExpansion | None
) -> FitResult:
    if maximum is None:
        return FitResult(model, design.n)
    n_terms, basis = len(model.terms), design.basis
    covariance = basis @ np.linalg.inv(-maximum.hessian)[:n_terms, :n_terms] @ basis.T
    estimate = basis @ maximum.point[:n_terms]
    return FitResult(
        model,
        design.n,
        True,
        estimate,
        covariance,
        np.diag(covariance),
        log_likelihood=float(maximum.value),
    )


def _solve_least_squares(model: Model, moments: Row | None) -> FitResult:
    n_terms = len(model.terms)
    unfitted = FitResult(model, moments.n if moments else 0, logistic=False)
    if unfitted.n <= n_terms:
        return unfitted
    has_variance = np.less(moments.lows, moments.highs)[:n_terms]
    means = np.where(has_variance, moments.means[:n_terms], moments.lows[:n_terms])
    data_cov = np.reshape(moments.covariances, (len(moments.means), -1))[
        :n_terms, :n_terms
    ]
    data_cov = data_cov * np.outer(has_variance, has_variance)
    std = np.sqrt(np.diag(data_cov)[1:])
    if (
        not std.all()
        or (np.linalg.eigvalsh(data_cov[1:, 1:] / np.outer(std, std)) < 1e-12).any()
    ):
        return unfitted

    inverse_cov = np.linalg.inv(data_cov[1:, 1:])
    slopes = inverse_cov @ data_cov[1:, 0]
    uncentre = np.vstack([-means[1:], np.eye(n_terms - 1)])
    covariance = uncentre @ inverse_cov @ uncentre.T / moments.n
    covariance[0, 0] += 1 / moments.n
    residual_variance = (
        (data_cov[0, 0] - slopes @ data_cov[1:, 0]) * moments.n / (moments.n - n_terms)
    )
    return replace(
        unfitted,
        estimate=np.append(means[0] - slopes @ means[1:], slopes),
        covariance=covariance,
        variances=residual_variance * np.diag(covariance),
        dispersion=data_cov[0, 0],
    )
