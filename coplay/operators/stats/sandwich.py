"""Multi-way cluster-robust variance estimation (Cameron, Gelbach and Miller, 2011)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Row

from coplay.functions.expressions import double_literal, alias_columns
from coplay.operators.stats.models import FitResult


def with_clustered_errors(
    df: DataFrame, fits: Sequence[FitResult], weight: str = "1"
) -> list[FitResult]:
    """Compute cluster-robust variances for every fit with cluster columns, in one pass over the data.

    Scores are summed per cluster for every combination of cluster columns, then their squared
    influence on each coefficient is summed across clusters. Both sums use partial aggregation
    before the shuffle, so skewed cluster sizes are not a problem.
    """
    clustered_fits = {
        f"m{index}": fit
        for index, fit in enumerate(fits)
        if fit.estimate is not None and fit.model.clusters
    }
    if not clustered_fits:
        return list(fits)
    cluster_cols = sorted(
        {name for fit in clustered_fits.values() for name in fit.model.clusters}
    )
    groupings = sorted(
        {
            cols
            for fit in clustered_fits.values()
            for cols in iter_cluster_combinations(fit.model.clusters)
        }
    )

    residual_exprs, score_exprs, total_exprs = [], {}, {}
    for label, fit in clustered_fits.items():
        residual_exprs.append(
            f"({weight}) * ({fit.model.response} - {fit.prediction}) AS _{label}"
        )
        fit_scores = {
            f"{label}_{i}": f"_{label} * {term.sql}"
            for i, term in enumerate(fit.model.terms)
        }
        influences = [
            " + ".join(
                f"{double_literal(b)} * {score}"
                for b, score in zip(row, fit_scores, strict=True)
            )
            for row in fit.covariance
        ]
        squared_sums = ", ".join(
            f"sum(pow({influence}, 2))" for influence in influences
        )
        score_exprs |= fit_scores
        total_exprs[label] = f"array(double(count({label}_0)), {squared_sums})"

    totals_df = (
        df.selectExpr("*", *residual_exprs)
        .selectExpr(
            *cluster_cols,
            *[f"{score} AS {name}" for name, score in score_exprs.items()],
        )
        .groupingSets([list(cols) for cols in groupings], *cluster_cols)
        .agg(
            *alias_columns(
                way="grouping_id()", **{name: f"sum({name})" for name in score_exprs}
            )
        )
        .groupBy("way")
        .agg(*alias_columns(**total_exprs))
    )
    totals_by_grouping = {
        _decode_grouping_id(row.way, cluster_cols): row for row in totals_df.collect()
    }
    return [
        (
            replace(
                fit,
                variances=_combine_cluster_variances(
                    fit, f"m{index}", totals_by_grouping
                ),
            )
            if f"m{index}" in clustered_fits
            else fit
        )
        for index, fit in enumerate(fits)
    ]


def iter_cluster_combinations(cluster_cols: Sequence[str]) -> Iterator[tuple[str, ...]]:
    """Yield every non-empty combination of the cluster columns."""
    for size in range(1, len(cluster_cols) + 1):
        yield from combinations(sorted(cluster_cols), size)


def _decode_grouping_id(grouping_id: int, columns: Sequence[str]) -> tuple[str, ...]:
    bits = format(grouping_id, f"0{len(columns)}b")
    return tuple(name for name, bit in zip(columns, bits, strict=True) if bit == "0")


def _combine_cluster_variances(
    fit: FitResult, label: str, totals_by_grouping: dict[tuple[str, ...], Row]
) -> np.ndarray:
    """Combine the variance components by inclusion-exclusion, applying a small-sample correction to each."""
    n_terms = len(fit.model.terms)
    components = []
    for cols in iter_cluster_combinations(fit.model.clusters):
        n_clusters, *squared_sums = totals_by_grouping[cols][label]
        if n_clusters < 2 or fit.n <= n_terms:
            return np.full(n_terms, np.nan)
        correction = n_clusters / (n_clusters - 1) * (fit.n - 1) / (fit.n - n_terms)
        components.append((-1) ** (len(cols) + 1) * correction * np.array(squared_sums))
    variances = np.sum(components, axis=0)
    # Floating-point error can make a theoretically zero variance slightly positive or negative.
    tolerance = 1e-12 * np.abs(components).sum(
        axis=0
    ) + 1e-18 * fit.dispersion * np.diag(fit.covariance)
    return np.where(variances > tolerance, variances, np.nan)
