"""Bayesian logistic regression, with or without a random intercept.

MCMC needs thousands of sequential passes over the data. Instead, a few Newton iterations find each
posterior's mode, and one more pass evaluates probe points around it. For large samples the
posterior is approximately normal, with a slight skew that is estimated from the probes. Otherwise
it is importance-sampled, with thousands of points per pass, until the effective sample size is
large enough. A posterior that fails to converge raises ``ConvergenceError``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from coplay import DEFAULT_SEED
from coplay.operators.stats.distributions import normal_cdf
from coplay.operators.stats.likelihood import (
    ConvergenceError,
    DesignStats,
    TaylorExpansion,
    Likelihood,
    describe_designs,
    build_logit_likelihood,
    maximize,
    maximize_likelihood,
    build_mixed_likelihood,
)
from coplay.operators.stats.models import Model

N_PROBE_POINTS = 128
NORMAL_DRAWS = 32_768
DRAWS_PER_PASS = 4_096
MIN_EFFECTIVE_DRAWS = 4_000
MAX_SAMPLING_PASSES = 100

# Without a random intercept the likelihood is cheap to evaluate, so many more points are drawn.
PLAIN_DRAWS_FACTOR = 6

_PROPOSAL_DF = 3

# A normal log density drops by 12.5 at this many standard deviations from the mode. The normal
# approximation is only used if the log posterior drops by a comparable amount.
_TAIL_DISTANCE = 5
_MIN_TAIL_DROP = 8.5


@dataclass(frozen=True)
class Prior:
    """Independent Student-t priors on the coefficients, intercept first; infinite ``df`` is normal.

    The intercept's prior applies with all predictors at their means. A random intercept's standard
    deviation always has an exponential prior with mean 1.
    """

    locations: tuple[float, ...]
    scales: tuple[float, ...]
    df: tuple[float, ...] | float = math.inf

    def log_density(
        self, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unnormalised log density and its first two derivatives for each coefficient."""
        scales = np.array(self.scales)
        df = np.minimum(self.df, 1e15)
        z = (coefficients - self.locations) / scales
        t_weight = (df + 1) / (df + z * z)
        curvature = -t_weight * (df - z * z) / (df + z * z) / scales**2
        return -(df + 1) / 2 * np.log1p(z * z / df), -t_weight * z / scales, curvature


class MarginalPosterior(NamedTuple):
    """Posterior summary for one term. The statistics are ``None`` if there is no data."""

    term: str
    mean: float | None = None
    sd: float | None = None
    q025: float | None = None
    median: float | None = None
    q975: float | None = None


@dataclass(frozen=True)
class Posterior:
    """Weighted posterior draws, with one column per term."""

    model: Model
    prior: str
    n: int
    terms: tuple[str, ...]
    draws: np.ndarray | None = None
    weights: np.ndarray | None = None

    @property
    def effective_draws(self) -> float:
        """The effective sample size of the weighted draws."""
        return 0.0 if self.weights is None else _effective_sample_size(self.weights)

    def marginal(self, term: str) -> MarginalPosterior:
        """Summarise a term, rounding to about a thousandth of its SD to drop Monte Carlo noise."""
        if self.draws is None:
            return MarginalPosterior(term)
        values = self.draws[:, self.terms.index(term)]
        mean = self.weights @ values
        sd = math.sqrt(self.weights @ (values - mean) ** 2)
        digits = 3 - math.floor(math.log10(sd))
        stats = [mean, sd, *self._quantiles(values, [0.025, 0.5, 0.975])]
        return MarginalPosterior(term, *(round(float(stat), digits) for stat in stats))

    def agreement(
        self, term: str, mean: float, sd: float
    ) -> tuple[float | None, float | None]:
        """Return the overlap with a normal prediction and the percentage of mass in its 95% interval."""
        if self.draws is None:
            return None, None
        values = self.draws[:, self.terms.index(term)]
        low, high = self._quantiles(values, [1e-4, 1 - 1e-4])
        edges = np.linspace(*np.clip([low, high], mean - 5 * sd, mean + 5 * sd), 49)
        posterior_mass, _ = np.histogram(values, edges, weights=self.weights)
        predicted_mass = np.diff([normal_cdf((edge - mean) / sd) for edge in edges])
        coverage = self.weights @ (np.abs(values - mean) < 1.96 * sd)
        return round(float(np.minimum(posterior_mass, predicted_mass).sum()), 4), round(
            float(100 * coverage), 2
        )

    def density(self, term: str, grid: np.ndarray) -> np.ndarray:
        """Estimate a term's density on a uniform grid, smoothing sampling noise with a 0.1 SD bandwidth."""
        step = grid[1] - grid[0]
        edges = np.append(grid, grid[-1] + step) - step / 2
        bin_mass, _ = np.histogram(
            self.draws[:, self.terms.index(term)], edges, weights=self.weights
        )
        kernel = np.exp(
            -np.square((grid[:, None] - grid) / (self.marginal(term).sd / 10)) / 2
        )
        return kernel / kernel.sum(axis=0) @ bin_mass / step

    def _quantiles(
        self, values: np.ndarray, probabilities: Sequence[float]
    ) -> np.ndarray:
        order = np.argsort(values)
        return np.interp(
            probabilities,
            np.cumsum(self.weights[order]) - self.weights[order] / 2,
            values[order],
        )


def sample_posteriors(
    rows: DataFrame,
    priors: Mapping[Model, Mapping[str, Prior]],
    subject: str | None = None,
    seed: int = DEFAULT_SEED,
) -> list[Posterior]:
    """Sample each model's posterior under each of its named priors.

    ``subject`` is the grouping column for the random intercept, if any.
    """
    if subject is None:
        plain = build_logit_likelihood(rows, list(priors))
        return _sample_targets(plain, plain, priors, seed)
    return _sample_targets(
        *build_mixed_likelihood(rows, list(priors), subject), priors, seed
    )


@dataclass(frozen=True, eq=False)
class _TargetDensity:
    """A posterior over standardised coefficients, followed by log sigma if it is ``mixed``."""

    model: Model
    design: DesignStats
    label: str
    prior: Prior
    mixed: bool

    @property
    def name(self) -> str:
        return f"{self.model.name} under the {self.label} prior"

    def request(self, points: np.ndarray) -> tuple[DesignStats, np.ndarray]:
        """Build a likelihood request, converting log sigma to the sigma that the likelihood expects."""
        n_terms = len(self.model.terms)
        return self.design, np.concatenate(
            [points[..., :n_terms], _to_sigma(points[..., n_terms:])], -1
        )

    def log_posterior(
        self, points: np.ndarray, log_likelihood: np.ndarray
    ) -> np.ndarray:
        n_terms = len(self.model.terms)
        log_prior, _, _ = self.prior.log_density(
            points[..., :n_terms] / self.design.spread
        )
        log_sigma = points[..., n_terms:]
        return (
            log_likelihood
            + log_prior.sum(-1)
            + (log_sigma - _to_sigma(log_sigma)).sum(-1)
        )

    def expansion(
        self, point: np.ndarray, likelihood: TaylorExpansion
    ) -> TaylorExpansion:
        n_terms = len(self.model.terms)
        scale = self.design.spread
        _, prior_gradient, prior_curvature = self.prior.log_density(
            point[:n_terms] / scale
        )
        sigma = _to_sigma(point[n_terms:])
        jacobian = np.append(np.ones(n_terms), sigma)
        gradient = likelihood.gradient * jacobian + np.append(
            prior_gradient / scale, 1 - sigma
        )
        diagonal = np.append(
            prior_curvature / scale**2, sigma * (likelihood.gradient[n_terms:] - 1)
        )
        hessian = likelihood.hessian * np.outer(jacobian, jacobian) + np.diag(diagonal)
        return TaylorExpansion(
            point, self.log_posterior(point, likelihood.value), gradient, hessian
        )

    def starts(self, pooled_fit: TaylorExpansion | None) -> Iterator[np.ndarray]:
        """Yield starting points for the mode search.

        A heavy-tailed prior that conflicts with the data can make the posterior bimodal.
        """
        log_sigma = [0.0] if self.mixed else []
        is_prior_informative = pooled_fit is None or np.any(
            np.square(self.prior.scales * self.design.spread)
            < np.diag(np.linalg.inv(-pooled_fit.hessian))
        )
        yield np.append(
            pooled_fit.point if pooled_fit else np.zeros_like(self.design.centre),
            log_sigma,
        )
        if is_prior_informative:
            yield np.append(self.prior.locations * self.design.spread, log_sigma)

    def posterior(self, sample: tuple[np.ndarray, np.ndarray] | None) -> Posterior:
        n_terms = len(self.model.terms)
        terms = (
            *(term.name for term in self.model.terms),
            *(["sigma"] if self.mixed else []),
        )
        if sample is None:
            return Posterior(self.model, self.label, self.design.n, terms)
        points, weights = sample
        draws = np.hstack(
            [points[:, :n_terms] @ self.design.basis.T, _to_sigma(points[:, n_terms:])]
        )
        return Posterior(self.model, self.label, self.design.n, terms, draws, weights)


class _LocationScale(NamedTuple):
    """A location vector and the Cholesky factor that maps standardised coordinates to offsets from it."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def at_mode(cls, mode: TaylorExpansion) -> _LocationScale:
        return cls(mode.point, np.linalg.cholesky(np.linalg.inv(-mode.hessian)))

    def place(self, z: np.ndarray) -> np.ndarray:
        return self.centre + z @ self.axes.T

    def tails(self) -> np.ndarray:
        """Return the highest-density point at +/- ``_TAIL_DISTANCE`` SDs in each coordinate."""
        tail_offsets = (
            _TAIL_DISTANCE
            * self.axes
            / np.linalg.norm(self.axes, axis=1, keepdims=True)
        )
        return self.place(np.vstack([tail_offsets, -tail_offsets]))

    def student_log_density(self, points: np.ndarray) -> np.ndarray:
        mahalanobis_sq = np.square(
            np.linalg.solve(self.axes, (points - self.centre).T)
        ).sum(0)
        exponent = (_PROPOSAL_DF + len(self.centre)) / 2
        return (
            -exponent * np.log1p(mahalanobis_sq / _PROPOSAL_DF)
            - np.log(np.diag(self.axes)).sum()
        )


def _sample_targets(
    likelihood: Likelihood,
    plain: Likelihood,
    priors: Mapping[Model, Mapping[str, Prior]],
    seed: int,
) -> list[Posterior]:
    designs = describe_designs(plain, list(priors))
    pooled_fits, _ = maximize_likelihood(plain, designs)
    targets = [
        _TargetDensity(model, design, label, prior, mixed=likelihood is not plain)
        for design, (model, named_priors) in zip(designs, priors.items(), strict=True)
        for label, prior in named_priors.items()
    ]
    modes = _find_modes(
        likelihood, [target for target in targets if target.design.n], pooled_fits
    )
    samples = _sample_normal_approximation(likelihood, modes, seed)
    non_normal_modes = {
        target: target_modes
        for target, target_modes in modes.items()
        if target not in samples
    }
    samples |= _sample_by_importance(likelihood, non_normal_modes, seed)
    return [target.posterior(samples.get(target)) for target in targets]


def _find_modes(
    likelihood: Likelihood,
    targets: Sequence[_TargetDensity],
    pooled_fits: Mapping[int, TaylorExpansion],
) -> dict[_TargetDensity, list[_LocationScale]]:
    def objective(
        points: Mapping[tuple[_TargetDensity, int], np.ndarray],
    ) -> list[TaylorExpansion]:
        batch = [(target, point) for (target, _), point in points.items()]
        results = likelihood.expansions(
            [target.request(point) for target, point in batch]
        )
        return [
            target.expansion(point, result)
            for (target, point), result in zip(batch, results, strict=True)
        ]

    start_points = {
        (target, attempt): start
        for target in targets
        for attempt, start in enumerate(
            target.starts(pooled_fits.get(target.design.position))
        )
    }
    maxima, _ = maximize(objective, start_points, lambda key: key[0].name)
    modes: dict[_TargetDensity, list[_LocationScale]] = {}
    for key in filter(maxima.__contains__, start_points):
        target_modes = modes.setdefault(key[0], [])
        if not any(
            np.allclose(maxima[key].point, mode.centre, atol=1e-5)
            for mode in target_modes
        ):
            target_modes.append(_LocationScale.at_mode(maxima[key]))
    for target in targets:
        if target not in modes:
            raise ConvergenceError(f"found no posterior mode for model {target.name}")
    return modes


def _sample_normal_approximation(
    likelihood: Likelihood,
    modes: Mapping[_TargetDensity, Sequence[_LocationScale]],
    seed: int,
) -> dict[_TargetDensity, tuple[np.ndarray, np.ndarray]]:
    """Sample the posteriors that are well approximated by a normal with a small cubic correction."""
    unimodal = {
        target: target_modes[0]
        for target, target_modes in modes.items()
        if len(target_modes) == 1
    }
    probe_z = {
        target: 1.2
        * _draw_antithetic_normal(
            np.random.default_rng(seed), N_PROBE_POINTS, len(mode.centre)
        )
        for target, mode in unimodal.items()
    }
    probes = {
        target: np.vstack([mode.centre, mode.place(probe_z[target]), mode.tails()])
        for target, mode in unimodal.items()
    }
    samples = {}
    for target, log_posteriors in _evaluate_log_posteriors(likelihood, probes).items():
        z = probe_z[target]
        bulk_log_ratios, tail_log_ratios = np.split(
            log_posteriors[1:] - log_posteriors[0], [N_PROBE_POINTS]
        )
        residuals = bulk_log_ratios + np.square(z).sum(1) / 2
        skew = np.linalg.lstsq(_build_cubic_terms(z), residuals, rcond=None)[0]
        is_good_fit = (
            residuals.std() < 0.5
            and (residuals - _build_cubic_terms(z) @ skew).std() < 0.08
        )
        if is_good_fit and tail_log_ratios.max() < -_MIN_TAIL_DROP:
            z = _draw_antithetic_normal(
                np.random.default_rng(seed), NORMAL_DRAWS, z.shape[1]
            )
            samples[target] = unimodal[target].place(z), _normalise_log_weights(
                _build_cubic_terms(z) @ skew
            )
    return samples


def _sample_by_importance(
    likelihood: Likelihood,
    modes: Mapping[_TargetDensity, Sequence[_LocationScale]],
    seed: int,
) -> dict[_TargetDensity, tuple[np.ndarray, np.ndarray]]:
    """Importance-sample the remaining posteriors as a batch, sharing each pass over the data."""
    samplers = {
        target: _ImportanceSampler(
            target_modes, seed, 1 if target.mixed else PLAIN_DRAWS_FACTOR
        )
        for target, target_modes in modes.items()
    }
    active = dict(samplers)
    for _ in range(MAX_SAMPLING_PASSES):
        proposed_points = {
            target: sampler.propose() for target, sampler in active.items()
        }
        for target, log_posteriors in _evaluate_log_posteriors(
            likelihood, proposed_points
        ).items():
            if active[target].absorb(proposed_points[target], log_posteriors):
                del active[target]
    for target, sampler in active.items():
        effective_draws = _effective_sample_size(sampler.weights)
        raise ConvergenceError(
            f"model {target.name} has only {effective_draws:.0f} effective draws"
        )
    return {
        target: (sampler.points, sampler.weights)
        for target, sampler in samplers.items()
    }


class _ImportanceSampler:
    """Adaptive multiple importance sampling (Cornuet et al., 2012) with Student-t proposals."""

    def __init__(
        self, modes: Sequence[_LocationScale], seed: int, draws_factor: int
    ) -> None:
        self._random = np.random.default_rng(seed)
        self._per_pass = draws_factor * DRAWS_PER_PASS
        self._needed = draws_factor * MIN_EFFECTIVE_DRAWS
        self._upcoming, self._used = list(modes), []
        self._heights = self.weights = np.empty(0)
        self.points = np.empty((0, len(modes[0].centre)))

    def propose(self) -> np.ndarray:
        z = _draw_antithetic_normal(self._random, self._per_pass, self.points.shape[1])
        t_scale = np.sqrt(
            _PROPOSAL_DF / self._random.chisquare(_PROPOSAL_DF, (self._per_pass, 1))
        )
        return np.vstack([proposal.place(z * t_scale) for proposal in self._upcoming])

    def absorb(self, points: np.ndarray, log_posteriors: np.ndarray) -> bool:
        """Add new draws, reweight all draws and refit the proposal.

        Return whether the required effective sample size has been reached.
        """
        self._used += self._upcoming
        self.points = np.vstack([self.points, points])
        self._heights = np.append(self._heights, log_posteriors)
        log_mixture = reduce(
            np.logaddexp,
            (proposal.student_log_density(self.points) for proposal in self._used),
        )
        self.weights = _normalise_log_weights(self._heights - log_mixture)
        mean = self.weights @ self.points
        offsets = self.points - mean
        initial_cholesky = self._used[0].axes
        covariance = (
            offsets.T * self.weights
        ) @ offsets + 0.05 * initial_cholesky @ initial_cholesky.T
        self._upcoming = [_LocationScale(mean, np.linalg.cholesky(covariance))]
        return _effective_sample_size(self.weights) >= self._needed


def _evaluate_log_posteriors(
    likelihood: Likelihood, points: Mapping[_TargetDensity, np.ndarray]
) -> dict[_TargetDensity, np.ndarray]:
    log_likelihoods = likelihood.values(
        [target.request(batch) for target, batch in points.items()]
    )
    return {
        target: target.log_posterior(batch, log_likelihood)
        for (target, batch), log_likelihood in zip(
            points.items(), log_likelihoods, strict=True
        )
    }


def _to_sigma(log_sigma: np.ndarray) -> np.ndarray:
    # The cap only prevents overflow; the prior has negligible mass beyond it.
    return np.exp(np.minimum(log_sigma, 8))


def _draw_antithetic_normal(
    rng: np.random.Generator, n_draws: int, size: int
) -> np.ndarray:
    z = rng.standard_normal((n_draws // 2, size))
    return np.vstack([z, -z])


def _build_cubic_terms(z: np.ndarray) -> np.ndarray:
    triples = combinations_with_replacement(z.T, 3)
    return np.column_stack([a * b * c for a, b, c in triples])


def _normalise_log_weights(log_weights: np.ndarray) -> np.ndarray:
    weights = np.exp(log_weights - log_weights.max())
    return weights / weights.sum()


def _effective_sample_size(weights: np.ndarray) -> float:
    return float(1 / np.square(weights).sum())
