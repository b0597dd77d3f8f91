"""Regression model specifications and fit results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from coplay.functions.expressions import double_literal, quoted
from coplay.operators.stats.distributions import normal_p, student_p


class Term(NamedTuple):
    """A design matrix column: its display name and the SQL expression that computes it."""

    name: str
    sql: str


INTERCEPT = Term("intercept", "1D")


def linear_term(column: str) -> tuple[Term]:
    """Return the term for a numeric predictor."""
    return (Term(column, f"double({quoted(column)})"),)


def interaction_terms(first: str, second: str) -> tuple[Term, ...]:
    """Return the main effects and interaction term for two numeric predictors."""
    (a,), (b,) = linear_term(first), linear_term(second)
    return a, b, Term(f"{first}:{second}", f"({a.sql} * {b.sql})")


def dummy_terms(column: str, codes: Iterable[int]) -> tuple[Term, ...]:
    """Dummy-encode a categorical predictor, omitting the smallest code as the reference level."""
    return tuple(
        Term(f"{column}={code}", f"double({quoted(column)} = {int(code)})")
        for code in sorted(codes)[1:]
    )


@dataclass(frozen=True)
class Model:
    """A regression with an intercept, fitted on rows matching ``where`` with no null outcome or predictor."""

    name: str
    outcome: str
    slopes: tuple[Term, ...]
    where: str = "true"
    clusters: tuple[str, ...] = ()

    @property
    def terms(self) -> tuple[Term, ...]:
        return (INTERCEPT, *self.slopes)

    @property
    def response(self) -> str:
        """SQL expression for the outcome, null for rows excluded from the model."""
        not_null_checks = [f"{term.sql} IS NOT NULL" for term in self.slopes]
        return f"if({' AND '.join([f'({self.where})', *not_null_checks])}, double({quoted(self.outcome)}), NULL)"


class Coefficient(NamedTuple):
    """A term's estimate and Wald test. Undefined values are None."""

    term: str
    estimate: float | None = None
    std_error: float | None = None
    statistic: float | None = None
    p_value: float | None = None


COEFFICIENT_COLUMNS = (
    "estimate double, std_error double, statistic double, p_value double"
)


@dataclass(frozen=True)
class FitResult:
    """A fitted model. ``estimate`` is None if no finite, unique solution exists.

    ``covariance`` is the model-based covariance at unit ``dispersion``. ``variances`` holds the
    coefficient variances used for Wald tests, with NaN where undefined.
    """

    model: Model
    n: int
    logistic: bool = True
    estimate: np.ndarray | None = None
    covariance: np.ndarray | None = None
    variances: np.ndarray | None = None
    dispersion: float = 1.0
    sigma: float | None = None
    n_groups: int | None = None
    log_likelihood: float | None = None

    @property
    def linear_predictor(self) -> str:
        """SQL expression that scores any table containing the predictors (in log-odds for a logit)."""
        pairs = zip(self.estimate, self.model.terms, strict=True)
        return (
            "("
            + " + ".join(f"{double_literal(coef)} * {term.sql}" for coef, term in pairs)
            + ")"
        )

    @property
    def prediction(self) -> str:
        """SQL expression for the expected outcome."""
        score = self.linear_predictor
        return f"(1 / (1 + exp(-{score})))" if self.logistic else score

    def coefficients(self) -> Iterator[Coefficient]:
        """Yield each term's estimate with a z-test for a logit or a t-test for least squares."""
        for index, term in enumerate(self.model.terms):
            if self.estimate is None:
                yield Coefficient(term.name)
                continue
            estimate = float(self.estimate[index])
            if not self.variances[index] > 0:
                yield Coefficient(term.name, estimate)
                continue
            std_error = math.sqrt(self.variances[index])
            statistic = estimate / std_error
            df = self.n - len(self.model.terms)
            p_value = normal_p(statistic) if self.logistic else student_p(statistic, df)
            yield Coefficient(term.name, estimate, std_error, statistic, p_value)


def stack_design_matrices(
    df: DataFrame, models: Sequence[Model], **extra_columns: str
) -> tuple[DataFrame, list[str]]:
    """Stack the design matrices of several models so that they share a single scan.

    Returns the stacked DataFrame and the names of its slope columns. The DataFrame contains the
    ``extra_columns`` expressions, ``model`` (the model's position), the outcome ``y`` and the slope
    columns, zero-padded to the widest model.
    """
    max_slopes = max(len(model.slopes) for model in models)
    slope_cols = [f"x{index}" for index in range(1, max_slopes + 1)]
    stack_args = []
    for position, model in enumerate(models):
        padding = ["0D"] * (max_slopes - len(model.slopes))
        stack_args += [
            str(position),
            model.response,
            *(term.sql for term in model.slopes),
            *padding,
        ]
    stacked = df.selectExpr(
        *[f"{sql} AS {name}" for name, sql in extra_columns.items()],
        f"stack({len(models)}, {', '.join(stack_args)}) AS ({', '.join(['model', 'y', *slope_cols])})",
    )
    return stacked.filter("y IS NOT NULL"), slope_cols
