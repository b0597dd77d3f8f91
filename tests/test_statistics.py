"""Test statistical operators on small tables against closed-form results and dense reference implementations."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from coplay.operators.relational import create_local_dataframe
from coplay.operators.stats import (
    bayes,
    descriptive,
    distributions,
    likelihood,
    ranks,
    regression,
    roc,
)
from coplay.operators.stats.bayes import Prior, sample_posteriors
from coplay.operators.stats.categorical import fit_categorical_logits
from coplay.operators.stats.correlation import compute_correlations
from coplay.operators.stats.density import Densities
from coplay.operators.stats.models import (
    Model,
    interaction_terms,
    dummy_terms,
    linear_term,
)
from tests import brute_force
from tests.support import assert_same_rows, rows

SLOPE_MODEL = Model("slope", "y", linear_term("x"))


def simulate_mixed_logit_data(
    n_subjects: int, rows_per_subject: int, sigma: float, seed: int = 0
) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    subject_ids = np.repeat(np.arange(n_subjects), rows_per_subject)
    pdf = pd.DataFrame(
        {
            "who": subject_ids,
            "room": rng.integers(0, 6, len(subject_ids)),
            "x": rng.integers(1, 5, len(subject_ids)),
            "z": rng.integers(0, 2, len(subject_ids)),
        }
    )
    log_odds = (
        0.8
        - 0.3 * pdf.x
        + 0.2 * pdf.x * pdf.z
        + sigma * rng.normal(size=n_subjects)[subject_ids]
    )
    return pdf.assign(
        y=(rng.random(len(subject_ids)) < brute_force.expit(log_odds)).astype(int)
    )


def assert_close_to_draws(posterior, draws):
    for term, values in zip(posterior.terms, draws.T, strict=True):
        _, mean, sd, *quantiles = posterior.marginal(term)
        assert sd == pytest.approx(values.std(), rel=0.08), term
        expected = [values.mean(), *np.quantile(values, [0.025, 0.5, 0.975])]
        assert [mean, *quantiles] == pytest.approx(
            expected, abs=0.22 * values.std()
        ), term


@pytest.mark.parametrize("df", [1, 2, 7, 30.5, 400])
@pytest.mark.parametrize("t", [0, 0.01, -1.7, 1.8, 6])
def test_student_t_p_value_matches_reference(t, df):
    assert distributions.student_p(t, df) == pytest.approx(
        brute_force.student_t_p_value(t, df), rel=1e-9
    )


@pytest.mark.parametrize("t", [0.5, 1.73, 1.75, 5])
def test_student_t_p_value_is_continuous_at_method_threshold(t):
    assert distributions.student_p(t, 1e6) == pytest.approx(
        distributions.student_p(t, 1e6 + 1)
    )


def test_exact_rank_sum_p_value_matches_enumeration():
    rank_sums = np.array([sum(subset) - 6 for subset in combinations(range(11), 4)])
    for w in (0, 5, 14, 25):
        expected = min(1, 2 * min((rank_sums <= w).mean(), (rank_sums >= w).mean()))
        assert distributions.exact_rank_sum_p(w, 4, 7) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ([1, 2, 3], [4, 5, 6], (0.0, -4 / math.sqrt(5.25), "exact", 0.1)),
        (
            [1, 2, 2],
            [2, 3],
            (1.0, -1.5 / math.sqrt(2.4), "normal", math.erfc(1.5 / math.sqrt(4.8))),
        ),
        ([1, 1], [1], (1.0, None, "normal", None)),
        ([], [1], (None, None, None, None)),
    ],
)
def test_rank_sum(spark, first, second, expected):
    values = [(value, True) for value in first] + [(value, False) for value in second]
    df = create_local_dataframe(spark, values, "value int, chosen boolean")
    result_df = ranks.rank_sum_test(df, "value", "chosen")
    assert_same_rows(result_df, [(len(first), len(second), *expected)])


def test_mathematically_equal_variances_compare_equal(spark):
    samples = {
        "a": [0, 0, 1],
        "b": [10**9, 10**9 + 1, 10**9 + 1],
        "c": [5, 5, 6, 6],
        "d": [1],
    }
    values = [(name, value) for name, sample in samples.items() for value in sample]
    df = create_local_dataframe(spark, values, "name string, value bigint")
    actual = rows(ranks.compute_integer_variances(df, "value", ["name"]))
    assert actual == [("a", 1 / 3), ("b", 1 / 3), ("c", 1 / 3), ("d", None)]


def test_value_on_tukey_fence_is_not_an_outlier(spark):
    df = create_local_dataframe(
        spark, [(None, v) for v in (-9, 2, 3, 4, 7, None)], "group string, value int"
    )
    notch = 1.58 * 2 / math.sqrt(5)
    assert_same_rows(
        descriptive.compute_box_statistics(df, "value", ["group"]),
        [(None, 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1, 3 - notch, 3 + notch)],
    )


def test_summary_includes_all_null_column(spark):
    df = create_local_dataframe(
        spark, [(1, None), (None, None), (4, None)], "a int, b double"
    )
    assert rows(descriptive.summarize(df, ["a", "b"])) == [
        ("a", 2, 1, 1.0, 1.75, 2.5, 2.5, 3.25, 4.0),
        ("b", 0, 3, *[None] * 6),
    ]


def test_correlations_of_constant_and_collinear_columns(spark):
    df = spark.range(40).selectExpr("id * 0.1D AS a", "7 - id * 0.3D AS b", "0.1D AS c")
    assert rows(compute_correlations(df, ["c", "b", "a"])) == [
        ("a", "b", 40, -1.0, 0.0),
        ("a", "c", 40, None, None),
        ("b", "c", 40, None, None),
    ]


def test_identical_cohorts_have_full_density_overlap(spark):
    df = spark.range(20).selectExpr(
        "'s' AS scale", "id % 7 AS x", "explode(array('a', 'b')) AS side"
    )
    overlap_df = Densities(df, "x", "scale", "side").overlap("a", "b")
    assert_same_rows(overlap_df, [("s", 20, 20, 1.0, 100.0)])


@pytest.mark.parametrize(
    ("sign", "direction", "expected"),
    [(1, "auto", ("<", 0.875)), (-1, "auto", (">", 0.875)), (-1, "<", ("<", 0.125))],
)
def test_auc_gives_tied_scores_half_weight(spark, sign, direction, expected):
    score_rows = [
        ("all", sign * s, y, 1 - y) for s, y in [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)]
    ]
    schema = "data string, score double, positives int, negatives int"
    df = create_local_dataframe(spark, [*score_rows, ("one-sided", 1, 1, 0)], schema)
    placements_df = roc.compute_placement_values(df, ["data"], direction)
    assert rows(roc.areas(placements_df, ["data"]), "direction", "auc") == [expected]


def test_failed_logit_fits_do_not_affect_other_models(spark):
    cells = [(0, 1, 1), (0, 0, 3), (1, 1, 3), (1, 0, 1), (2, 1, 5), (None, 1, 9)]
    df = create_local_dataframe(spark, cells, "x int, y int, times int").selectExpr(
        "*", "'only' AS room"
    )
    models = [
        Model("known", "y", linear_term("x"), "x < 2"),
        Model("one cluster", "y", linear_term("x"), "x < 2", ("room",)),
        Model("separated", "y", dummy_terms("x", [0, 1, 2])),
        Model("one outcome", "y", linear_term("x"), "y = 1"),
        Model("constant", "y", linear_term("x"), "x = 1"),
        Model("empty", "y", linear_term("x"), "false"),
    ]
    known_fit, single_cluster_fit, *failed_fits = regression.fit_logits(
        df, models, weight="times"
    )
    assert known_fit.estimate == pytest.approx([-math.log(3), 2 * math.log(3)])
    assert known_fit.variances == pytest.approx([4 / 3, 8 / 3])
    assert [coef.std_error for coef in single_cluster_fit.coefficients()] == [
        None,
        None,
    ]
    assert [(fit.n, fit.estimate) for fit in failed_fits] == [
        (13, None),
        (9, None),
        (4, None),
        (0, None),
    ]


def test_extreme_outlier_is_not_flagged_as_separation(spark):
    cells = [(0, 1, 1), (0, 0, 3), (1, 1, 3), (1, 0, 1), (999_999_999, 1, 1)]
    df = create_local_dataframe(spark, cells, "x int, y int, times int")
    (fit,) = regression.fit_logits(df, [SLOPE_MODEL], weight="times")
    assert fit.estimate == pytest.approx([-math.log(3), 2 * math.log(3)])
    assert fit.variances == pytest.approx([4 / 3, 8 / 3])


@pytest.mark.parametrize("common", [10**3, 10**9])
def test_detects_separation_in_rare_category(spark, common):
    cells = [*[(x, y, common + x + y) for x in (0, 1) for y in (0, 1)], (2, 0, 2)]
    df = create_local_dataframe(spark, cells, "x int, y int, times bigint")
    (fit,) = regression.fit_logits(
        df, [Model("m", "y", dummy_terms("x", [0, 1, 2]))], weight="times"
    )
    assert fit.estimate is None


@pytest.mark.parametrize("fetched_cells", [likelihood.MAX_FETCHED_CELLS, 2])
def test_clustered_logit_matches_reference_with_collected_or_distributed_cells(
    spark, monkeypatch, fetched_cells
):
    monkeypatch.setattr(likelihood, "MAX_FETCHED_CELLS", fetched_cells)
    data = simulate_mixed_logit_data(40, 8, sigma=1)
    model = Model("m", "y", interaction_terms("x", "z"), clusters=("who", "room"))
    (fit,) = regression.fit_logits(spark.createDataFrame(data), [model])
    x = brute_force.design(data, ["x", "z", "x:z"])
    expected = brute_force.logit_wald_tests(x, data.y.to_numpy(), data[["who", "room"]])
    assert [coef[1:] for coef in fit.coefficients()] == [
        pytest.approx(row) for row in expected
    ]


def test_high_cardinality_predictor_is_fitted_without_affecting_others(spark):
    data = simulate_mixed_logit_data(200, 25, sigma=1).assign(
        y=lambda pdf: pdf.index % 2, many=lambda pdf: pdf.index // 2
    )
    data = data.assign(
        some=np.random.default_rng(1).permutation(len(data)) % 200,
        lone=data.index.isin([7]) * 1,
    )
    predictors = ["x", "some", "many", "lone"]
    clusters = ["who", "room"]
    result = fit_categorical_logits(
        spark.createDataFrame(data), "y", predictors, clusters
    ).toArrow()
    by_predictor = {
        name: [row[1:] for row in rows(result) if row[0] == name] for name in predictors
    }
    for name in ("x", "some"):
        codes = sorted(set(data[name]))[1:]
        x = np.column_stack([np.ones(len(data)), data[[name]].to_numpy() == codes])
        wald_tests = brute_force.logit_wald_tests(x, data.y.to_numpy(), data[clusters])[
            1:
        ]
        expected = [
            (code, 5000, *wald_test)
            for code, wald_test in zip(codes, wald_tests, strict=True)
        ]
        assert_same_rows(by_predictor[name], expected, tolerance=1e-6)
    assert [row[:3] for row in by_predictor["many"]] == [
        (code, 5000, 0.0) for code in range(1, 2500)
    ]
    assert by_predictor["lone"] == [(1, 5000, None, None, None, None)]


@pytest.mark.parametrize(
    ("module", "budget", "complaint"),
    [
        (
            bayes,
            {"MAX_SAMPLING_PASSES": 1, "DRAWS_PER_PASS": 16},
            "slope under the weak prior has only",
        ),
        (likelihood, {"MAX_NEWTON_STEPS": 2}, "model slope still moves"),
        (
            likelihood,
            {"FLATNESS": 1},
            "no posterior mode for model slope under the weak prior",
        ),
    ],
)
def test_unconverged_posterior_raises_error_with_model_name(
    spark, monkeypatch, module, budget, complaint
):
    for name, value in budget.items():
        monkeypatch.setattr(module, name, value)
    df = create_local_dataframe(spark, [(0, 0), (0, 0), (1, 1)], "x int, y int")
    with pytest.raises(likelihood.ConvergenceError, match=complaint):
        sample_posteriors(df, {SLOPE_MODEL: {"weak": Prior((0, 0), (10, 2.5))}})


def test_least_squares(spark):
    data = simulate_mixed_logit_data(30, 4, sigma=1).assign(
        line=lambda pdf: 0.1 * pdf.x + 0.7, flat=0.1
    )
    clusters = ("who", "room")
    full_fit, exact_fit, constant_outcome_fit, constant_predictor_fit = (
        regression.fit_least_squares(
            spark.createDataFrame(data),
            [
                Model("full", "y", interaction_terms("x", "z"), clusters=clusters),
                Model("exact", "line", linear_term("x"), clusters=clusters),
                Model("level", "flat", linear_term("x"), clusters=clusters),
                Model("constant", "y", linear_term("flat"), clusters=clusters),
            ],
        )
    )
    x = brute_force.design(data, ["x", "z", "x:z"])
    beta = np.linalg.lstsq(x, data.y, rcond=None)[0]
    residuals = data.y.to_numpy() - x @ beta
    std_errors = brute_force.clustered_standard_errors(
        x, residuals, np.ones(len(x)), data[list(clusters)]
    )
    assert full_fit.estimate == pytest.approx(beta)
    assert [coef.std_error for coef in full_fit.coefficients()] == pytest.approx(
        std_errors
    )
    assert list(exact_fit.coefficients())[1][1:3] == (pytest.approx(0.1), None)
    assert list(constant_outcome_fit.coefficients())[1][1:3] == (0, None)
    assert constant_predictor_fit.estimate is None


def test_mixed_logit_maximizes_laplace_likelihood(spark):
    data = simulate_mixed_logit_data(60, 8, sigma=1.5)
    data.loc[::3, "who"] = -1
    model = Model("m", "y", interaction_terms("x", "z"))
    (fit,) = regression.fit_mixed_logits(spark.createDataFrame(data), [model], "who")
    x = brute_force.design(data, ["x", "z", "x:z"])
    log_likelihood = brute_force.make_laplace_log_likelihood(
        x, data.y.to_numpy(), data.who
    )
    gradient, hessian = brute_force.numerical_derivatives(
        log_likelihood, np.append(fit.estimate, fit.sigma)
    )
    assert (fit.n, fit.n_groups) == (480, 61) and fit.sigma > 0.5
    assert gradient == pytest.approx(np.zeros(5), abs=1e-5)
    assert fit.variances == pytest.approx(
        np.diag(np.linalg.inv(-hessian))[:4], rel=1e-4
    )


def test_mixed_logit_estimates_zero_sigma_for_identical_subjects(spark):
    cells = [(0, 1), (0, 0), (0, 0), (1, 1), (1, 0)]
    df = create_local_dataframe(
        spark,
        [(subject_id, *c) for subject_id in range(9) for c in cells],
        "who int, x int, y int",
    )
    separated_model = Model("separated", "x", linear_term("x"))
    fit, failed_fit = regression.fit_mixed_logits(
        df, [SLOPE_MODEL, separated_model], "who"
    )
    assert fit.sigma == 0 and fit.estimate == pytest.approx([-math.log(2), math.log(2)])
    assert (failed_fit.estimate, failed_fit.sigma, failed_fit.n_groups) == (
        None,
        None,
        9,
    )


@pytest.mark.parametrize(
    ("cells", "prior"),
    [
        (
            [(1, 1, 300), (1, 0, 200), (3, 1, 150), (3, 0, 350)],
            Prior((0, 0), (10, 2.5)),
        ),
        ([(0, 0, 6), (1, 1, 4)], Prior((0, 0), (10, 2.5))),
        ([(2, 0, 6), (2, 1, 4)], Prior((0.5, -0.2), (0.2, 0.05), 7)),
        (
            [(0, 1, 12), (0, 0, 38), (1, 1, 33), (1, 0, 17)],
            Prior((0, -0.1), (0.2, 0.06), 3),
        ),
    ],
    ids=["nearly normal", "separated", "constant predictor", "two modes"],
)
def test_posterior_matches_mcmc(spark, cells, prior):
    data = pd.DataFrame(
        [(x, y) for x, y, count in cells for _ in range(count)], columns=["x", "y"]
    )
    (posterior,) = sample_posteriors(
        spark.createDataFrame(data), {SLOPE_MODEL: {"only": prior}}
    )
    x, (levels, outcomes, counts) = brute_force.design(data, ["x"]), np.transpose(cells)

    def log_posterior(params):
        log_odds = params[:, :1] + params[:, 1:] * levels
        log_prior = brute_force.log_prior(
            params, x, prior.locations, prior.scales, prior.df
        )
        return (outcomes * log_odds - np.logaddexp(0, log_odds)) @ counts + log_prior

    assert posterior.effective_draws > 3000
    assert_close_to_draws(
        posterior, brute_force.sample_metropolis(log_posterior, np.zeros(2), steps=9000)
    )


def test_mixed_posterior_matches_mcmc(spark):
    data = simulate_mixed_logit_data(12, 5, sigma=1)
    prior = Prior((0, 0), (10, 2.5))
    (posterior,) = sample_posteriors(
        spark.createDataFrame(data), {SLOPE_MODEL: {"weak": prior}}, "who"
    )
    x = brute_force.design(data, ["x"])
    log_likelihood = brute_force.make_laplace_log_likelihood(
        x, data.y.to_numpy(), data.who
    )

    def log_posterior(params):
        log_prior = brute_force.log_prior(
            params[:, :2], x, prior.locations, prior.scales, prior.df
        )
        return log_likelihood(params) + log_prior - np.abs(params[:, 2])

    draws = brute_force.sample_metropolis(
        log_posterior, np.array([0, 0, 1.0]), steps=900
    )
    assert_close_to_draws(
        posterior, np.column_stack([draws[:, :2], np.abs(draws[:, 2])])
    )


def test_posterior_is_null_for_empty_input(spark):
    empty_df = create_local_dataframe(spark, [], "who int, x int, y int")
    (posterior,) = sample_posteriors(
        empty_df, {SLOPE_MODEL: {"weak": Prior((0, 0), (10, 2.5))}}, "who"
    )
    assert posterior.n == 0 and posterior.marginal("sigma") == ("sigma", *[None] * 5)
