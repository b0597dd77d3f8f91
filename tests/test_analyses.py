"""Test jobs with no SQL equivalent against in-memory reference computations on DuckDB's analysis tables."""

from __future__ import annotations

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from coplay.cli import JOBS
from coplay.operators.analysis.screens import IDENTITY_RATINGS, IDENTITY_VARIABLES
from coplay.operators.people.questionnaire import CATEGORICAL_TRAITS, CONTINUOUS_TRAITS
from coplay.plans.group import queries as group
from coplay.plans.identity_run import identity_study_run
from coplay.plans.traits import queries as traits
from tests import brute_force
from tests.support import assert_same_rows, read_csv_rows, rows

FLUID_TERMS = ["fluid_dummy", "round", "fluid_dummy:round"]

# The registered priors, as (location, scale) with the intercept first, and the expected effects.
NETWORK_PRIORS = {
    "1.1": [(0.662, 0.196), (-0.186, 0.036)],
    "1.2": [(0.455, 0.140), (-0.113, 0.025)],
    "1.3": [(1.044, 0.303), (-0.220, 0.088)],
    "1.4": [(0.700, 0.122), (-0.161, 0.230), (-0.171, 0.031), (0.135, 0.050)],
    "2.2": [(-0.287, 0.085), (-2.295, 0.276)],
    "2.3": [(0.362, 0.173), (-2.943, 0.499)],
    "2.4": [(-0.017, 0.265), (0.053, 0.023)],
}
EXPECTED_EFFECTS = {
    1: {
        "1.1": 0.83,
        "1.2": 0.89,
        "1.3": 0.8,
        "1.4": 1.15,
        "2.1": -4.6,
        "2.2": 0.1,
        "2.3": 0.05,
        "2.4": 1.19,
    },
    2: {"1.1": 1.5, "1.2": 1.5 ** (1 / 15), "2.1": 1.25, "3.1": 1.5, "3.2": 1.25},
}

CHECKED_JOBS = (
    "network_hypothesis_tests",
    "group_hypothesis_tests",
    "group_model_fit_statistics",
    "group_player_effects",
    "degree_heterogeneity_test",
    "hypothesis_scorecard",
    "network_bayes_posteriors",
    "group_bayes_posteriors",
    "prior_posterior_overlap",
    "prior_posterior_density_curves",
    "trait_correlations",
    "group_eigen_centrality",
    "pooled_eigen_centrality",
    "identity_feature_table",
    "identity_correlations",
    "cross_study_predictions",
    "cross_study_auc",
    "cross_study_roc_curves",
    "auc_comparison_tests",
    "analysis_row_sample",
    "approx_daily_players",
    "approx_latency_quantiles",
)


@pytest.fixture(scope="module")
def result(spark, study):
    """Look up a job's result by name. Jobs run in the background while the reference results are computed."""
    pool = ThreadPoolExecutor(2)
    futures = {name: pool.submit(JOBS[name], spark, study) for name in CHECKED_JOBS}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def network_models(sql):
    """Return the input rows, outcome and terms for each network hypothesis."""
    table = sql["network_cooperation_table"].to_pandas()
    ties = sql["network_rewire_table"].to_pandas().query("previouslytie == 1")
    ties = ties.rename(columns={"playerid": "pid"})
    return {
        "1.1": (table[table.condition == "Static"], "action", ["round"]),
        "1.2": (table[table.condition == "Random"], "action", ["round"]),
        "1.3": (table[table.condition == "Viscous"], "action", ["round"]),
        "1.4": (table, "action", FLUID_TERMS),
        "2.2": (ties[ties.state != "DD"], "break_tie", ["cc"]),
        "2.3": (ties[ties.state.isin(["CC", "DD"])], "break_tie", ["cc"]),
        "2.4": (table[table.condition == "Fluid"], "action", ["num_neighbors"]),
    }


@pytest.fixture(scope="module")
def group_models(sql):
    """Return the input rows, terms, design matrix and log-likelihood function for each group hypothesis."""
    table = sql["group_cooperation_table"].to_pandas()
    ties = sql["group_rewire_table"].to_pandas()
    models = {}
    for name, pdf, outcome, terms in [
        ("1.1", ties, "connect", ["ingroup"]),
        ("1.2", table, "decision0d1c", ["round_num"]),
        ("2.1", table, "decision0d1c", ["ingroup", "biased", "ingroup:biased"]),
        ("3.1", ties, "connect", ["ingroup", "identities", "ingroup:identities"]),
        ("3.2", table, "decision0d1c", ["ingroup", "identities", "ingroup:identities"]),
    ]:
        data = pdf.dropna(subset=[outcome, terms[0]])
        x = brute_force.design(data, terms)
        log_likelihood = brute_force.make_laplace_log_likelihood(
            x, data[outcome].to_numpy(), data.playerid
        )
        models[name] = (data, ["intercept", *terms], x, log_likelihood)
    return models


@pytest.fixture(scope="module")
def responses(sql):
    join_query = "SELECT * FROM survey_scale_scores JOIN intake_survey USING (response_id, external_data_reference)"
    pdf = sql.query(join_query, "survey_scale_scores").to_pandas()
    return pdf.rename(columns={"external_data_reference": "empanel_id"})


@pytest.fixture(scope="module")
def centralities(sql):
    edges = sql["group_graph_arcs"].to_pandas().query("pid < other")
    by_session = {
        session: brute_force.compute_graph_metrics(
            [(u, v, 1) for _, u, v in session_edges.to_numpy()]
        )[2]
        for session, session_edges in edges.groupby("session")
    }
    players = rows(sql["group_graph_players"], "session", "pid")
    return [
        (session, pid, by_session[session].get(pid, 0.0))
        for session, pid in players
        if session in by_session
    ]


@pytest.fixture(scope="module")
def pooled(sql):
    edges = sql["group_graph_arcs"].to_pandas().query("pid < other")
    centrality_by_pid = brute_force.compute_graph_metrics(
        [(u, v, 1) for _, u, v in edges.to_numpy()]
    )[2]
    players = sql["group_graph_players"].to_pandas().groupby("pid").degree
    return [
        (pid, len(degrees), int(degrees.sum()), centrality_by_pid.get(pid, 0.0))
        for pid, degrees in players
    ]


@pytest.fixture(scope="module")
def features(sql, centralities):
    joined = sql["identity_features_without_centrality"]
    lookup = {(session, pid): value for session, pid, value in centralities}
    values = [lookup[row["session"], row["pid"]] for row in joined.to_pylist()]
    return joined.append_column("eigen_centrality", [values])


@pytest.fixture(scope="module")
def scored_studies(sql):
    """Score every dataset with each model, keyed by (model, dataset)."""
    columns = ["fluid_dummy", "round", "action"]
    earlier = sql.query(
        "SELECT * FROM earlier_study WHERE action IN (0, 1)"
    ).to_pandas()
    datasets = {
        "earlier": earlier[columns].dropna().astype(int),
        "current": sql["network_cooperation_table"].to_pandas()[columns],
    }
    betas = {
        name: brute_force.fit_logit(
            brute_force.design(pdf, FLUID_TERMS), pdf.action.to_numpy()
        )
        for name, pdf in datasets.items()
    }
    datasets["combined"] = pd.concat(datasets.values())
    return {
        (model, name): pdf.assign(
            score=(brute_force.design(pdf, FLUID_TERMS) * beta).sum(1)
        )
        for model, beta in betas.items()
        for name, pdf in datasets.items()
    }


@pytest.fixture(scope="module")
def placements(scored_studies):
    return {
        key: brute_force.compute_roc_placements(
            pdf.score.to_numpy(), pdf.action.to_numpy()
        )
        for key, pdf in scored_studies.items()
    }


@pytest.fixture(scope="module")
def network_tests(result):
    return result("network_hypothesis_tests")


@pytest.fixture(scope="module")
def group_tests(result):
    return result("group_hypothesis_tests")


def get_network_prior(name: str, prior_type: str) -> tuple:
    """Return the locations, scales and degrees of freedom of a network hypothesis's prior."""
    locations, scales = np.transpose(NETWORK_PRIORS[name])
    return (
        (locations, scales, 7)
        if prior_type == "informed"
        else (0, [10] + [2.5] * (len(scales) - 1), np.inf)
    )


def assert_summary_matches_draws(
    summary: pd.DataFrame, draws: np.ndarray, weights: np.ndarray | None = None
):
    for (_, row), values in zip(summary.iterrows(), draws.T, strict=True):
        mean = np.average(values, weights=weights)
        sd = math.sqrt(np.average((values - mean) ** 2, weights=weights))
        quantiles = np.quantile(
            values, [0.025, 0.5, 0.975], weights=weights, method="inverted_cdf"
        )
        assert row["sd"] == pytest.approx(sd, rel=0.1)
        actual = [row[name] for name in ("mean", "q025", "median", "q975")]
        assert actual == pytest.approx([mean, *quantiles], abs=0.25 * sd)


def sample_mixed_posterior(log_likelihood, x, locations, scales, dof):
    """Return weighted draws of (coefficients, sigma) using adaptive importance sampling from a wide proposal."""
    rng = np.random.default_rng(0)
    mean = np.append(np.zeros(x.shape[1]), 0.8)
    covariance = np.diag(np.append(np.zeros(x.shape[1]), 0.2))
    covariance[:-1, :-1] = 100 * np.linalg.inv(x.T @ x + np.eye(x.shape[1]))
    for n_draws, power in [(600, 0.05), (600, 0.2), (600, 0.5), (1000, 1), (5000, 1)]:
        z = rng.standard_t(6, (n_draws, len(mean)))
        draws = mean + 1.1 * z @ np.linalg.cholesky(covariance).T
        log_prior = (
            brute_force.log_prior(draws[:, :-1], x, locations, scales, dof)
            - draws[:, -1]
        )
        log_weights = power * (log_likelihood(draws) + log_prior) + 3.5 * np.log1p(
            z * z / 6
        ).sum(1)
        log_weights[draws[:, -1] < 0] = -np.inf
        weights = np.exp(log_weights - log_weights.max())
        mean = np.average(draws, 0, weights)
        covariance = np.cov(draws.T, aweights=weights)
    return draws, weights


def test_network_hypothesis_tests(network_tests, network_models):
    expected = []
    for name, (data, outcome, terms) in network_models.items():
        clusters = data[["pid"] if name == "1.3" else ["session", "pid"]]
        x = brute_force.design(data, terms)
        tests = brute_force.logit_wald_tests(x, data[outcome].to_numpy(), clusters)
        term_tests = zip(["intercept", *terms], tests, strict=True)
        expected += [(name, term, len(data), *test) for term, test in term_tests]
    assert_same_rows(network_tests, expected, tolerance=1e-6)


def test_group_hypothesis_tests(group_tests, group_models):
    actual = group_tests.toPandas().set_index(["hypothesis", "term"])
    for name, (data, terms, _, log_likelihood) in group_models.items():
        fit = actual.loc[name].loc[terms]
        assert set(zip(fit.n, fit.n_players, strict=True)) == {
            (len(data), data.playerid.nunique())
        }
        gradient, hessian = brute_force.numerical_derivatives(
            log_likelihood, np.append(fit.estimate, fit.sigma.max())
        )
        assert np.abs(gradient).max() < 1e-4 and np.linalg.eigvalsh(hessian).max() < 0
        std_errors = np.sqrt(np.diag(np.linalg.inv(-hessian)))[:-1]
        assert fit.std_error.to_numpy() == pytest.approx(std_errors, rel=1e-3)


def test_fit_statistics_and_player_effects(result, group_tests, group_models):
    fits = group_tests.toPandas().set_index(["hypothesis", "term"])
    statistics, effects = [], []
    for name, (data, terms, x, log_likelihood) in group_models.items():
        fit, n = fits.loc[name].loc[terms], len(data)
        sigma, n_params = fit.sigma.max(), len(terms) + 1
        y = data["connect" if "connect" in data else "decision0d1c"].to_numpy()
        p = np.empty(n)
        for player, idx in data.groupby("playerid").indices.items():
            low, high = -50.0, 50.0
            for _ in range(60):
                effect = (low + high) / 2
                p[idx] = brute_force.expit(x[idx] @ fit.estimate + effect)
                low, high = (
                    (effect, high)
                    if sigma**2 * (y[idx] - p[idx]).sum() > effect
                    else (low, effect)
                )
            sd = sigma and (1 / sigma**2 + p[idx] @ (1 - p[idx])) ** -0.5
            effects.append(
                (
                    name,
                    player,
                    len(idx),
                    int(y[idx].sum()),
                    effect,
                    float(sd),
                    float(p[idx].mean()),
                )
            )
        deviance = float(-2 * log_likelihood(np.append(fit.estimate, sigma)[None])[0])
        criteria = (
            -deviance / 2,
            deviance,
            deviance + 2 * n_params,
            deviance + n_params * math.log(n),
        )
        residuals = np.quantile(
            (y - p) / np.sqrt(p * (1 - p)), [0, 0.25, 0.5, 0.75, 1]
        ).tolist()
        statistics.append(
            (
                name,
                n,
                data.playerid.nunique(),
                n_params,
                n - n_params,
                *criteria,
                *residuals,
            )
        )
    assert_same_rows(result("group_model_fit_statistics"), statistics, tolerance=1e-5)
    assert_same_rows(result("group_player_effects"), effects, tolerance=1e-5)


def test_degree_heterogeneity(result, sql):
    sessions = (
        sql["network_cooperation_table"].to_pandas().groupby(["fluid_dummy", "session"])
    )
    variances = sessions.num_neighbors.var()
    n_fluid = len(variances[1])
    n_other = len(variances[0])
    w = float(variances.rank()[1].sum() - n_fluid * (n_fluid + 1) / 2)
    centered_w = w - n_fluid * n_other / 2
    sd = math.sqrt(n_fluid * n_other / (n_fluid + n_other) * variances.rank().var())
    method = "exact" if max(n_fluid, n_other) < 50 and variances.is_unique else "normal"
    actual = result("degree_heterogeneity_test").drop("p_value")
    assert_same_rows(
        actual,
        [(n_fluid, n_other, w, (centered_w - np.sign(centered_w) / 2) / sd, method)],
    )


def test_scorecard(result, network_tests, group_tests):
    scorecard = result("hypothesis_scorecard").collect()
    tests = {
        (experiment, row.hypothesis, row.term): row
        for experiment, df in ((1, network_tests), (2, group_tests))
        for row in df.collect()
    }
    assert Counter(row.alpha for row in scorecard) == {0.05 / 8: 8, 0.05 / 5: 5}
    for row in scorecard:
        assert row.expected == pytest.approx(
            EXPECTED_EFFECTS[row.experiment][row.hypothesis]
        )
        if row.term == "z":
            rank_sum_test = result("degree_heterogeneity_test").first()
            assert (row.observed, row.p_value) == pytest.approx(
                (rank_sum_test.z, rank_sum_test.p_value)
            )
        else:
            test = tests[row[:3]]
            expected = (test.estimate and math.exp(test.estimate), test.p_value)
            assert (row.observed, row.p_value) == pytest.approx(expected)
        if row.p_value is None:
            assert (row.significant, row.p_text) == (None, None)
        else:
            assert row.significant == (row.p_value < row.alpha)
            assert row.p_text == (
                "<0.001" if row.p_value < 0.001 else f"{row.p_value:.3f}"
            )


def test_network_posteriors(result, network_models):
    actual = result("network_bayes_posteriors").toPandas()
    for name, (data, outcome, terms) in network_models.items():
        x = brute_force.design(data, terms)
        unique_rows, counts = np.unique(
            np.column_stack([x, data[outcome]]), axis=0, return_counts=True
        )
        for prior_type in ("weak", "informed"):
            prior = get_network_prior(name, prior_type)

            def log_posterior(
                betas, x=x, unique_rows=unique_rows, counts=counts, prior=prior
            ):
                log_odds = betas @ unique_rows[:, :-1].T
                log_prior = brute_force.log_prior(betas, x, *prior)
                return (
                    unique_rows[:, -1] * log_odds - np.logaddexp(0, log_odds)
                ) @ counts + log_prior

            summary = actual[(actual.hypothesis == name) & (actual.prior == prior_type)]
            assert list(summary.term) == ["intercept", *terms] and set(summary.n) == {
                len(data)
            }
            assert_summary_matches_draws(
                summary,
                brute_force.sample_metropolis(log_posterior, np.zeros(len(x.T)), 2000),
            )


def test_group_posteriors(result, group_models):
    actual = result("group_bayes_posteriors").toPandas()
    assert len(actual) == 42 and not actual.isna().any(axis=None)
    for (name, prior_type), summary in actual.groupby(["hypothesis", "prior"]):
        _, terms, x, log_likelihood = group_models[name]
        assert list(summary.term) == [*terms, "sigma"]
        n_slopes = len(terms) - 1
        locations = [0] * n_slopes + [math.log(EXPECTED_EFFECTS[2][name])]
        dof = [np.inf] + [7] * n_slopes
        if prior_type == "weak":
            locations, dof = 0, np.inf
        assert_summary_matches_draws(
            summary,
            *sample_mixed_posterior(
                log_likelihood, x, locations, [10] + [2.5] * n_slopes, dof
            ),
        )


def test_prior_posterior_overlap_and_density_curves(
    spark, study, result, network_models
):
    data = network_models["1.4"][0]
    x = brute_force.design(data, FLUID_TERMS)
    log_likelihood = brute_force.make_laplace_log_likelihood(
        x, data.action.to_numpy(), data.pid
    )
    actual = result("prior_posterior_overlap").collect()
    assert actual == JOBS["prior_posterior_overlap"](spark, study).collect()
    for row in actual:
        draws, weights = sample_mixed_posterior(
            log_likelihood, x, *get_network_prior("1.4", row.prior)
        )
        effect, grid = draws[:, 3], np.linspace(-0.2, 0.5, 701)
        mean = np.average(effect, weights=weights)
        sd = math.sqrt(np.cov(effect, aweights=weights))
        posterior = np.average(
            np.exp(-(((grid[:, None] - effect) / (sd / 5)) ** 2) / 2), 1, weights
        ) / (sd / 5)
        predicted = np.exp(-(((grid - 0.135445) / 0.049747) ** 2) / 2) / 0.049747
        overlap = np.trapezoid(np.minimum(posterior, predicted), grid) / math.sqrt(
            2 * math.pi
        )
        within_pct = 100 * np.average(
            np.abs(effect - 0.135445) < 1.96 * 0.049747, weights=weights
        )
        assert row.n == len(data)
        assert (row.mean, row.sd) == pytest.approx((mean, sd), abs=0.1 * sd)
        assert (100 * row.overlap, row.within_pct) == pytest.approx(
            (100 * overlap, within_pct), abs=4
        )

        curve = (
            result("prior_posterior_density_curves")
            .where(f"prior = '{row.prior}'")
            .toPandas()
        )
        step, low, high = curve.x[1] - curve.x[0], curve.x[0], curve.x[511]
        assert list(curve.point) == list(range(512)) and np.diff(
            curve.x
        ) == pytest.approx(step)
        assert low < min(mean - 3 * sd, -0.014) and high > max(mean + 3 * sd, 0.285)
        expected_cdf = [
            np.average(effect < point + step / 2, weights=weights) for point in curve.x
        ]
        assert list(curve.posterior_density.cumsum() * step) == pytest.approx(
            expected_cdf, abs=0.05
        )
        assert curve.prediction_density @ curve.x * step == pytest.approx(
            0.135445, abs=1e-5
        )
        assert curve.shared_density.sum() * step == pytest.approx(overlap, abs=0.04)


@pytest.mark.parametrize(
    ("job", "table", "player", "outcome"),
    [
        (traits.network_predictor_screen, "network_cooperation_table", "pid", "action"),
        (
            traits.group_predictor_screen,
            "group_cooperation_table",
            "playerid",
            "decision0d1c",
        ),
    ],
)
def test_trait_screens(
    spark, study, sql, responses, tmp_path, job, table, player, outcome
):
    joined = (
        sql[table].to_pandas().dropna(subset=[outcome, "empanel_id"]).merge(responses)
    )
    expected = []
    for name in CONTINUOUS_TRAITS + CATEGORICAL_TRAITS:
        data = joined.dropna(subset=name)
        predictors = data[[name]]
        if name in CATEGORICAL_TRAITS:
            predictors = pd.get_dummies(
                data[name].astype(int), name, "=", drop_first=True
            )
        x = brute_force.design(predictors, predictors.columns)
        tests = brute_force.logit_wald_tests(
            x, data[outcome].to_numpy(), data[["session", player]]
        )
        term_tests = zip(predictors.columns, tests[1:], strict=True)
        expected += [(name, term, len(data), *test) for term, test in term_tests]
    assert_same_rows(job(spark, study, tmp_path), expected, tolerance=1e-5)
    assert len(read_csv_rows(tmp_path)) == len(expected)


def test_trait_correlations(result, sql, responses):
    players = (
        sql["person_cooperation_rates"]
        .to_pandas()[["experiment", "response_id"]]
        .merge(responses)
    )
    expected = [
        (experiment, *pair)
        for experiment, experiment_players in players.groupby("experiment")
        for pair in brute_force.compute_correlations(
            experiment_players[list(CONTINUOUS_TRAITS)]
        )
    ]
    assert_same_rows(result("trait_correlations"), expected)


def test_eigen_centrality(result, centralities):
    assert_same_rows(result("group_eigen_centrality"), centralities)


def test_pooled_centrality(result, pooled):
    assert_same_rows(result("pooled_eigen_centrality"), pooled, tolerance=1e-7)


def test_identity_study_run_in_session_and_study_scopes(
    spark, study, sql, features, pooled, tmp_path
):
    decisions = sql["group_cooperation_table"].to_pandas()
    longest_sessions = set(
        decisions.session[decisions.round_num == decisions.round_num.max()]
    )
    rates = decisions.groupby("playerid").decision0d1c.mean()
    metrics_by_pid = {row[0]: row[2:] for row in pooled}
    study_rows = [
        row
        for row in rows(features, "session", "id", "pid")
        if row[0] in longest_sessions
    ]
    assert 0 < len(study_rows) < features.num_rows

    tables = (
        "group_final_edges",
        "group_graph_players",
        "group_graph_metrics",
        "group_graph_diameter",
    )
    counts = {
        row[:2]: row[2] for row in rows(identity_study_run(spark, study, tmp_path))
    }
    assert len(counts) == 14 and all(
        counts["shared", name] == sql[name].num_rows for name in tables
    )
    assert [
        counts[scope, "identity_feature_table"] for scope in ("session", "study")
    ] == [len(features), len(study_rows)]
    assert [
        counts["study", f"identity_{name}"]
        for name in ("correlations", "regression_screen")
    ] == [55, 20]

    (output_dir,) = tmp_path.glob("identity_study/*/study/identity_features")
    measures = ("prob_cooperate", "degree", "eigen_centrality")
    actual = [
        (row["session"], int(row["id"]), *(float(row[name]) for name in measures))
        for row in read_csv_rows(output_dir)
    ]
    expected = [
        (session, id_, float(rates[pid]), *map(float, metrics_by_pid[pid]))
        for session, id_, pid in study_rows
    ]
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_identity_features(result, features):
    assert_same_rows(result("identity_feature_table"), features)


def test_identity_correlations(result, features):
    expected = brute_force.compute_correlations(
        features.select(IDENTITY_VARIABLES).to_pandas()
    )
    assert_same_rows(result("identity_correlations"), expected)


def test_identity_regression_screen(spark, study, features, tmp_path):
    expected = []
    for outcome in IDENTITY_RATINGS:
        for predictor in set(IDENTITY_VARIABLES) - {outcome}:
            data = features.to_pandas().dropna(subset=[outcome, predictor])
            x = brute_force.design(data, [predictor])
            y = data[outcome].to_numpy()
            n = len(data)
            beta = np.linalg.lstsq(x, y, rcond=None)[0]
            _, std_error = brute_force.clustered_standard_errors(
                x, y - x @ beta, np.ones(n), data[["session", "pid"]]
            )
            t = std_error and float(beta[1] / std_error)
            test = (
                float(beta[1]),
                std_error,
                t,
                t and brute_force.student_t_p_value(t, n - 2),
            )
            expected.append((outcome, predictor, n, *test))
    assert_same_rows(
        group.identity_regression_screen(spark, study, tmp_path), expected, 1e-6
    )
    assert (
        len(read_csv_rows(tmp_path / "identity_screen", "for_outcome=overlap_scale"))
        == 10
    )


def test_cross_study_predictions(result, scored_studies):
    expected = [
        (
            *key,
            fluid,
            round_num,
            len(cell),
            cell.action.sum(),
            float(score),
            brute_force.expit(score),
        )
        for key, pdf in scored_studies.items()
        if key[1] != "combined"
        for (fluid, round_num, score), cell in pdf.groupby(
            ["fluid_dummy", "round", "score"]
        )
    ]
    assert_same_rows(result("cross_study_predictions"), expected)


def test_cross_study_auc(result, placements):
    expected = [
        (
            *key,
            len(pos),
            len(neg),
            direction,
            float(pos.mean()),
            brute_force.auc_variance(pos, neg),
        )
        for key, (direction, pos, neg) in placements.items()
    ]
    assert_same_rows(result("cross_study_auc"), expected)


def test_cross_study_roc_curves(result, scored_studies, placements):
    expected = []
    for key, pdf in scored_studies.items():
        score = pdf.score if placements[key][0] == "<" else -pdf.score
        positive = score[pdf.action == 1]
        negative = score[pdf.action == 0]
        for step, threshold in enumerate(sorted(set(score), reverse=True), start=1):
            expected.append(
                (
                    *key,
                    step,
                    threshold,
                    (positive >= threshold).mean(),
                    (negative < threshold).mean(),
                )
            )
    assert_same_rows(result("cross_study_roc_curves"), expected)


def test_auc_comparisons(result, placements):
    a, b = (placements["earlier", name][1:] for name in ("earlier", "current"))
    variances = [brute_force.auc_variance(*sample) for sample in (a, b)]
    sizes = [len(pos) + len(neg) for pos, neg in (a, b)]
    t = (a[0].mean() - b[0].mean()) / math.sqrt(sum(variances))
    dof = sum(variances) ** 2 / sum(
        v * v / (n - 1) for v, n in zip(variances, sizes, strict=True)
    )
    c, d = (placements[name, "combined"][1:] for name in ("earlier", "current"))
    z = (c[0] - d[0]).mean() / math.sqrt(
        brute_force.auc_variance(c[0] - d[0], c[1] - d[1])
    )
    assert_same_rows(
        result("auc_comparison_tests"),
        [
            (
                "unpaired",
                a[0].mean(),
                b[0].mean(),
                t,
                dof,
                brute_force.student_t_p_value(t, dof),
            ),
            (
                "paired",
                c[0].mean(),
                d[0].mean(),
                z,
                None,
                math.erfc(abs(z) / math.sqrt(2)),
            ),
        ],
        tolerance=1e-7,
    )


def test_sampled_rows_are_subset_of_source_tables(result, sql):
    sampled_rows = rows(result("analysis_row_sample"))
    for name, *columns in [
        ("network_cooperation_table", "round", "pid", "action"),
        ("network_rewire_table", "round", "playerid", "break_tie"),
        ("group_cooperation_table", "round_num", "playerid", "decision0d1c"),
        ("group_rewire_table", "round_num", "playerid", "connect"),
    ]:
        source_rows = rows(sql[name], "session", *columns)
        sample_counts = Counter(row for row in sampled_rows if row[0] == name)
        assert sample_counts.total() == 5 and sample_counts <= Counter(
            (name, len(source_rows), *row) for row in source_rows
        )


def test_approx_daily_players(result, sql):
    exact = sql["exact_daily_players"]
    for actual, expected in zip(
        rows(result("approx_daily_players")), rows(exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_latency_quantiles(result, sql):
    latencies = sql["latencies_by_device"]
    actual = rows(result("approx_latency_quantiles"))
    for row, (*key, seconds) in zip(actual, rows(latencies), strict=True):
        assert row[:3] == (*key, len(seconds))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert (
                np.less(seconds, estimate).sum()
                <= (quantile + 0.005) * len(seconds) + 1
            )
            assert (
                np.less_equal(seconds, estimate).sum()
                >= (quantile - 0.005) * len(seconds) - 1
            )
