"""Per-subject random effects and goodness-of-fit statistics for fitted mixed logits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coplay.functions.expressions import (
    double_literal,
    alias_columns,
    quoted,
    text_literal,
)
from coplay.operators.ordering import with_running_totals
from coplay.operators.relational import create_local_dataframe
from coplay.operators.stats import kernels
from coplay.operators.stats.descriptive import QUARTILES, quantile_sql
from coplay.operators.stats.models import FitResult
from coplay.session import ship_to_executors
from coplay.sources.storage import materialize


def estimate_subject_effects(
    df: DataFrame, fits: Sequence[FitResult], subject: str
) -> DataFrame:
    """Estimate the random intercept, its standard deviation and the fitted rate per model and subject.

    The intercept is the conditional mode. All three are null for a model without an estimate.
    """

    def sum_cells_sql(expr: str) -> str:
        return f"aggregate(cells, 0D, (sum, cell) -> sum + {expr})"

    information = sum_cells_sql("cell.trials / (2 + 2 * cosh(cell.log_odds))")
    return _build_fitted_histories(df, fits, subject).selectExpr(
        "model",
        "subject",
        f"bigint({sum_cells_sql('cell.trials')}) AS n_rows",
        f"bigint({sum_cells_sql('cell.successes')}) AS n_yes",
        "effect",
        f"sigma / sqrt(1 + sigma * sigma * {information}) AS effect_sd",
        f"{sum_cells_sql('cell.trials / (1 + exp(-cell.log_odds))')} / {sum_cells_sql('cell.trials')} AS fitted_rate",
    )


def compute_fit_statistics(
    df: DataFrame, fits: Sequence[FitResult], subject: str
) -> DataFrame:
    """Compute each model's size, log-likelihood, information criteria and Pearson residual quantiles."""
    residuals_sql = "stack(2, exp(-log_odds / 2), successes, -exp(log_odds / 2), trials - successes) AS (value, n)"
    residuals = (
        _build_fitted_histories(df, fits, subject)
        .selectExpr("model", "inline(cells)")
        .selectExpr("model", residuals_sql)
        .filter("n > 0 AND value IS NOT NULL")
        .groupBy("model", "value")
        .agg(*alias_columns(n="bigint(sum(n))"))
    )
    quartiles = {
        f"resid_{name}": quantile_sql(probability)
        for name, probability in QUARTILES.items()
    }
    residual_summary = (
        with_running_totals(
            materialize(residuals, "residuals"), ["model"], ["value"], {"n": "n"}
        )
        .groupBy("model")
        .agg(
            *alias_columns(resid_min="min(value)", **quartiles, resid_max="max(value)")
        )
    )
    schema = (
        "model string, n bigint, n_subjects bigint, n_parameters int, df_resid bigint, "
        "log_likelihood double, deviance double, aic double, bic double"
    )
    return create_local_dataframe(
        df.sparkSession, map(_compute_fit_criteria, fits), schema
    ).join(residual_summary, "model", "left")


def _compute_fit_criteria(fit: FitResult) -> tuple:
    n_params = len(fit.model.terms) + 1
    counts = (fit.model.name, fit.n, fit.n_groups, n_params, fit.n - n_params)
    if fit.log_likelihood is None:
        return *counts, None, None, None, None
    deviance = -2 * fit.log_likelihood
    return (
        *counts,
        fit.log_likelihood,
        deviance,
        deviance + 2 * n_params,
        deviance + n_params * math.log(fit.n),
    )


def _build_fitted_histories(
    df: DataFrame, fits: Sequence[FitResult], subject: str
) -> DataFrame:
    """Return each subject's ``effect``, and ``cells`` of trials and successes per fitted ``log_odds``.

    Rows are first aggregated by the fixed-effects linear predictor, so a high-volume subject does
    not produce an oversized history.
    """

    def stack_args_sql(fit: FitResult) -> str:
        is_fitted = fit.estimate is not None
        fixed_sql, sigma_sql = (
            (fit.linear_predictor, double_literal(fit.sigma))
            if is_fitted
            else ("0D", "double(NULL)")
        )
        return f"{text_literal(fit.model.name)}, {sigma_sql}, {fit.model.response}, {fixed_sql}"

    stack_sql = f"stack({len(fits)}, {', '.join(map(stack_args_sql, fits))}) AS (model, sigma, y, fixed)"
    histories = (
        df.selectExpr(f"{quoted(subject)} AS subject", stack_sql)
        .filter("y IS NOT NULL")
        .groupBy("subject", "model", "sigma", "fixed")
        .agg(*alias_columns(trials="double(count(*))", successes="sum(y)"))
        .groupBy("subject", "model", "sigma")
        .agg(
            *alias_columns(
                cells="sort_array(collect_list(array(trials, successes, fixed)))",
                copies="1L",
            )
        )
    )
    schema = ", ".join([*map(" ".join, histories.dtypes), "mode double"])
    cell_sql = "struct(cell[0] AS trials, cell[1] AS successes, cell[2] + sigma * mode AS log_odds)"
    return histories.mapInArrow(
        ship_to_executors(kernels.append_modes), schema
    ).selectExpr(
        "model",
        "subject",
        "sigma",
        "sigma * mode AS effect",
        f"transform(cells, cell -> {cell_sql}) AS cells",
    )
