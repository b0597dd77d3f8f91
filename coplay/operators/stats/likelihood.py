"""Distributed log-likelihood evaluation and batched Newton optimisation of multiple models."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns, quoted
from coplay.operators.lanes import preaggregate_batches
from coplay.operators.stats import kernels
from coplay.operators.stats.kernels import Kernel, EvaluationRequest
from coplay.operators.stats.models import Model, stack_design_matrices
from coplay.session import ship_to_executors
from coplay.sources.storage import materialize

# Contingency tables up to this many cells are collected to the driver to avoid a scan per iteration.
MAX_FETCHED_CELLS = 10_000

# A generous limit: even a model with no maximum is detected within a few dozen iterations.
MAX_NEWTON_STEPS = 1_000
STEP_TOLERANCE = 1e-8

# Curvature below this fraction of the initial curvature is indistinguishable from rounding error.
FLATNESS = 1e-13


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches the iteration limit without converging, leaving no reliable result."""


class TaylorExpansion(NamedTuple):
    """A function's value, gradient and Hessian at a point."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


@dataclass(frozen=True)
class DesignStats:
    """Row count, centre and scale of a model's design matrix, used to standardise it for fitting."""

    name: str
    position: int
    n: int
    centre: np.ndarray
    spread: np.ndarray
    full_rank: bool = False

    @property
    def basis(self) -> np.ndarray:
        """Matrix that standardises the design (``X @ basis``) and unstandardises coefficients."""
        basis = np.diag(1 / self.spread)
        basis[0] -= self.centre / self.spread
        return basis

    def refocused(self, at: TaylorExpansion) -> tuple[DesignStats, np.ndarray]:
        """Restandardise the design, weighting rows by their Fisher information at a point.

        Returns the updated statistics and the point in the new coordinates.
        """
        moments = at.hessian / at.hessian[0, 0]
        shift = np.append(0, moments[0, 1:])
        scale = np.sqrt(np.maximum(np.diag(moments) - shift**2, FLATNESS))
        design = replace(
            self, centre=self.centre + shift * self.spread, spread=self.spread * scale
        )
        return design, np.append(moments[0] @ at.point, (at.point * scale)[1:])


@dataclass(frozen=True)
class Likelihood:
    """Log-likelihood of several models. Each call evaluates all its requests in one pass over the data."""

    histories: DataFrame | pa.Table
    kernel: Kernel

    def values(
        self, design_points: Sequence[tuple[DesignStats, np.ndarray]]
    ) -> list[np.ndarray]:
        """Evaluate each model's log-likelihood at every row of a matrix of standardised points."""
        if not design_points:
            return []
        requests = [
            EvaluationRequest(design.position, design.basis, points)
            for design, points in design_points
        ]
        end_offsets = np.cumsum([request.size for request in requests])
        if isinstance(self.histories, pa.Table):
            totals = kernels.sum_kernel_results(
                self.histories.to_batches(), self.kernel, requests
            )
        else:
            map_fn = partial(
                ship_to_executors(kernels.emit_parts),
                kernel=self.kernel,
                requests=requests,
            )
            partial_sums = self.histories.mapInArrow(
                map_fn, kernels.PARTIAL_SUMS_SCHEMA
            )
            sums = (
                partial_sums.groupBy("slot").agg(F.sum("part").alias("total")).toArrow()
            )
            totals = np.zeros(end_offsets[-1])
            totals[sums["slot"].to_numpy()] = sums["total"].to_numpy()
        return np.split(totals, end_offsets[:-1])

    def expansions(
        self, design_points: Sequence[tuple[DesignStats, np.ndarray]]
    ) -> list[TaylorExpansion]:
        """Evaluate each model's log-likelihood, gradient and Hessian at one standardised point."""
        results = []
        for (_, point), packed in zip(
            design_points, self.values(design_points), strict=True
        ):
            n_params = len(point)
            hessian = packed[n_params + 1 :].reshape(n_params, n_params)
            results.append(
                TaylorExpansion(point, packed[0], packed[1 : n_params + 1], hessian)
            )
        return results


def build_logit_likelihood(
    rows: DataFrame, models: Sequence[Model], weight: str = "1"
) -> Likelihood:
    """Build the logit likelihood from trial and success counts per distinct design row."""
    design, slope_cols = stack_design_matrices(rows, models, trials=weight)
    return _build_pooled_likelihood(
        design.withColumn("successes", F.expr("trials * y")), slope_cols
    )


def build_mixed_likelihood(
    rows: DataFrame, models: Sequence[Model], subject: str
) -> tuple[Likelihood, Likelihood]:
    """Build the logit likelihoods with and without a random intercept per subject.

    Each subject's rows are aggregated per distinct design row before ``collect_list``, so a hot key
    (such as a bot in every session) does not produce an oversized history. Identical histories are
    deduplicated and counted in ``copies``.
    """
    design, slope_cols = stack_design_matrices(rows, models, subject=quoted(subject))
    outcomes = design.selectExpr(
        "subject", "model", *slope_cols, "1 AS trials", "y AS successes"
    )
    # Repartition by subject so that the sums and collect_list share a single shuffle.
    histories = (
        preaggregate_batches(outcomes, trials="sum", successes="sum")
        .repartition("subject")
        .groupBy("subject", "model", *slope_cols)
        .agg(*alias_columns(trials="sum(trials)", successes="sum(successes)"))
        .groupBy("subject", "model")
        .agg(
            *alias_columns(
                cells=f"sort_array(collect_list({_cell_array_sql(slope_cols)}))"
            )
        )
        .groupBy("model", "cells")
        .agg(*alias_columns(copies="count(*)"))
    )
    materialized = _repartition_and_materialize(histories)
    cells = materialized.selectExpr(
        "model", "copies", "explode(cells) AS cell"
    ).selectExpr(
        "model",
        "copies * cell[0] AS trials",
        "copies * cell[1] AS successes",
        *[
            f"cell[{index}] AS {column}"
            for index, column in enumerate(slope_cols, start=3)
        ],
    )
    return Likelihood(materialized, kernels.mixed_logit), _build_pooled_likelihood(
        cells, slope_cols
    )


def describe_designs(plain: Likelihood, models: Sequence[Model]) -> list[DesignStats]:
    """Compute each model's design statistics, using the fact that a logit's Hessian at zero is -X'X / 4."""

    def compute_gram_matrices(centres: Sequence[np.ndarray]) -> list[np.ndarray]:
        design_points = [
            (
                DesignStats("", position, 0, centre, np.ones_like(centre)),
                np.zeros_like(centre),
            )
            for position, centre in enumerate(centres)
        ]
        return [-4 * expansion.hessian for expansion in plain.expansions(design_points)]

    uncentred_grams = compute_gram_matrices(
        [np.zeros(len(model.terms)) for model in models]
    )
    centres = [
        np.append(0, gram[0, 1:] / max(gram[0, 0], 1)) for gram in uncentred_grams
    ]
    designs = []
    for position, (centre, gram) in enumerate(
        zip(centres, compute_gram_matrices(centres), strict=True)
    ):
        n = round(gram[0, 0])
        std = np.sqrt(np.diag(gram) / max(n, 1))
        std[std <= 1e-12 * np.abs(centre)] = 1
        min_eigenvalue = np.linalg.eigvalsh(gram / np.outer(std, std))[0]
        designs.append(
            DesignStats(
                models[position].name,
                position,
                n,
                centre,
                std,
                bool(min_eigenvalue > 1e-12 * n),
            )
        )
    return designs


def maximize(
    objective: Callable[[Mapping[Hashable, np.ndarray]], Sequence[TaylorExpansion]],
    starts: Mapping[Hashable, np.ndarray],
    get_name: Callable[[Hashable], str],
) -> tuple[dict[Hashable, TaylorExpansion], dict[Hashable, TaylorExpansion]]:
    """Maximise several functions by Newton's method, with one ``objective`` call per iteration.

    Returns the maxima, and the last accepted iterate of each function that failed. A function fails
    when its curvature vanishes in some direction while the steps do not, as under perfect separation.
    """
    candidates = dict(starts)
    accepted = {}
    curvature_floors = {}
    maxima = {}
    for _ in range(MAX_NEWTON_STEPS):
        if not candidates:
            break
        evaluated = dict(zip(candidates, objective(candidates), strict=True))
        candidates = {}
        for key, current in evaluated.items():
            last = accepted.get(key)
            if last and not current.value >= last.value - 1e-11 * (1 + abs(last.value)):
                candidates[key] = (current.point + last.point) / 2
                continue
            accepted[key] = current
            eigenvalues, eigenvectors = np.linalg.eigh(-current.hessian)
            if np.abs(eigenvalues).min() <= curvature_floors.setdefault(
                key, FLATNESS * np.abs(eigenvalues).max()
            ):
                continue
            step = eigenvectors @ (
                eigenvectors.T @ current.gradient / np.abs(eigenvalues)
            )
            step_size = np.abs(step).max()
            scale = 1 + np.abs(current.point).max()
            if step_size > STEP_TOLERANCE * scale or not _is_curvature_stable(
                current, last
            ):
                candidates[key] = current.point + step / max(1, step_size / (2 * scale))
            elif eigenvalues[0] > 0:
                maxima[key] = current._replace(point=current.point + step)
    if candidates:
        raise ConvergenceError(
            f"model {get_name(next(iter(candidates)))} still moves after {MAX_NEWTON_STEPS} steps"
        )
    return maxima, {key: last for key, last in accepted.items() if key not in maxima}


def maximize_likelihood(
    likelihood: Likelihood,
    designs: Sequence[DesignStats],
    starts: Mapping[int, np.ndarray] | None = None,
) -> tuple[dict[int, TaylorExpansion], dict[int, TaylorExpansion]]:
    """Run :func:`maximize` keyed by model position. By default, start every full-rank model at zero."""
    if starts is None:
        starts = {d.position: np.zeros_like(d.centre) for d in designs if d.full_rank}
    return maximize(
        lambda points: likelihood.expansions(
            [(designs[position], point) for position, point in points.items()]
        ),
        starts,
        lambda position: designs[position].name,
    )


def maximize_plain_logits(
    plain: Likelihood, models: Sequence[Model]
) -> tuple[list[DesignStats], dict[int, TaylorExpansion]]:
    """Return each logit's design statistics, and its maximum if a finite, unique one exists.

    An extreme outlier in a predictor compresses the other standardised values, which mimics
    separation. Failed models are therefore retried once, restandardised on the rows whose fitted
    probabilities have not saturated.
    """
    designs = describe_designs(plain, models)
    maxima, failed = maximize_likelihood(plain, designs)
    starts = {}
    for position, last in failed.items():
        designs[position], starts[position] = designs[position].refocused(last)
    retry_maxima, _ = maximize_likelihood(plain, designs, starts)
    return designs, maxima | retry_maxima


def _is_curvature_stable(
    current: TaylorExpansion, last: TaylorExpansion | None
) -> bool:
    """Check that the Hessian's log-determinant barely changed since the last iterate.

    Step size alone is not enough: a rare category that separates the outcomes produces tiny steps
    while the curvature keeps shrinking.
    """
    if last is None:
        return False
    last_logdet, current_logdet = (
        np.linalg.slogdet(expansion.hessian).logabsdet for expansion in (last, current)
    )
    return bool(abs(current_logdet - last_logdet) < 0.1)


def _cell_array_sql(slope_cols: Sequence[str]) -> str:
    return f"array({', '.join(['double(trials)', 'double(successes)', '1D', *slope_cols])})"


def _build_pooled_likelihood(cells: DataFrame, slope_cols: Sequence[str]) -> Likelihood:
    contingency_table = (
        cells.groupBy("model", *slope_cols)
        .agg(*alias_columns(trials="sum(trials)", successes="sum(successes)"))
        .selectExpr(
            "model", f"array({_cell_array_sql(slope_cols)}) AS cells", "1L AS copies"
        )
    )
    materialized = materialize(contingency_table, "cells")
    if materialized.count() <= MAX_FETCHED_CELLS:
        return Likelihood(materialized.toArrow().combine_chunks(), kernels.plain_logit)
    return Likelihood(_repartition_and_materialize(materialized), kernels.plain_logit)


def _repartition_and_materialize(histories: DataFrame) -> DataFrame:
    """Materialise a table for repeated scans, with one file per core because evaluation is CPU-bound."""
    num_partitions = histories.sparkSession.sparkContext.defaultParallelism
    return materialize(histories.repartition(num_partitions, "cells"), "histories")
