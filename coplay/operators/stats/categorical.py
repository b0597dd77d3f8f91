"""Logistic regression on a single categorical predictor of any cardinality.

The model is saturated: each category's fitted rate equals its observed rate. Estimates and
cluster-robust standard errors therefore follow from per-category sums, with no design matrix, no
iteration and nothing collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns, quoted
from coplay.operators.lanes import KeySalter, estimate_partition_count
from coplay.operators.relational import append, lookup_join
from coplay.operators.stats.distributions import normal_p
from coplay.operators.stats.sandwich import iter_cluster_combinations
from coplay.session import ship_to_executors
from coplay.sources.storage import materialize

_TERM_KEY = ["predictor", "code"]
# Each window partition is one model and holds one row per parameter.
_OVER_PREDICTOR = "OVER (PARTITION BY predictor)"


def fit_categorical_logits(
    df: DataFrame,
    outcome: str,
    predictors: Sequence[str],
    cluster_columns: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Fit one model per predictor and return a row per ``code``, except the smallest (the baseline).

    Each row holds the model's ``n`` and the code's ``estimate``, ``std_error``, ``statistic`` and
    ``p_value``. If any code has only one outcome value (separation), the model has no finite maximum
    likelihood estimate and all four are null. ``weight`` is a SQL expression for the frequency weight.
    """
    counts = (
        df.dropna(subset=[outcome])
        .groupBy(*cluster_columns, *predictors)
        .agg(*alias_columns(w=f"sum({weight})", y=f"sum({weight} * {quoted(outcome)})"))
    )
    counts = materialize(counts, "category-counts")
    long_df = _unpivot_predictors(counts, predictors)
    code_stats = (
        long_df.groupBy(*_TERM_KEY)
        .agg(*alias_columns(trials="sum(w)", yes="double(sum(y))"))
        .selectExpr(
            *_TERM_KEY,
            "trials",
            "yes / trials AS rate",
            "ln(try_divide(yes, trials - yes)) AS log_odds",
            "try_divide(trials, yes * (trials - yes)) AS leverage",
        )
    )
    terms = code_stats.selectExpr(
        "*",
        f"sum(trials) {_OVER_PREDICTOR} AS n",
        f"count(*) {_OVER_PREDICTOR} AS n_terms",
        f"min(code) {_OVER_PREDICTOR} AS baseline",
        f"if(every(log_odds IS NOT NULL) {_OVER_PREDICTOR}, min_by(log_odds, code) {_OVER_PREDICTOR}, NULL) AS intercept",
    )
    terms = materialize(terms, "category-terms")
    variances = _compute_clustered_variances(
        counts, terms.where("intercept IS NOT NULL"), predictors, cluster_columns
    )
    estimates = (
        terms.where("code > baseline")
        .join(variances, _TERM_KEY, "left")
        .selectExpr(
            *_TERM_KEY,
            "n",
            "log_odds - intercept AS estimate",
            "sqrt(variance) AS std_error",
        )
        .withColumn("statistic", F.expr("estimate / std_error"))
    )
    p_value_fn = ship_to_executors(normal_p)

    def compute_p_values(statistics: pd.Series) -> pd.Series:
        return statistics.map(p_value_fn, na_action="ignore")

    return estimates.withColumn(
        "p_value", F.pandas_udf(compute_p_values, "double")("statistic")
    )


def _unpivot_predictors(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null predictor. Unlike ``unpivot``, this preserves the partitioning."""
    terms = [
        F.struct(F.lit(name).alias("predictor"), F.col(quoted(name)).alias("code"))
        for name in predictors
    ]
    id_columns = [quoted(name) for name in df.columns if name not in predictors]
    return df.select(*id_columns, F.inline(F.array(*terms))).dropna(subset=["code"])


def _compute_clustered_variances(
    counts: DataFrame,
    terms: DataFrame,
    predictors: Sequence[str],
    cluster_columns: Sequence[str],
) -> DataFrame:
    """Compute the multiway cluster-robust variance of each term.

    If a cluster's influence is u on a code's log odds and b on the baseline's, its influence on the
    term is u - b. The sum of (u - b)^2 over all clusters equals the sum of u (u - 2b) over the
    clusters that contain the code, plus the sum of b^2 over all clusters, which is the same for
    every code.

    Non-skewed clusters are repartitioned by cluster while still in wide format. Skewed clusters are
    partially aggregated per term within their existing partitions.
    """
    groupings = list(iter_cluster_combinations(cluster_columns))
    cluster_keys = (
        f"struct({index} AS way, {(-1) ** (len(grouping) + 1)} AS sign, "
        + ", ".join(
            f"if({name in grouping}, {quoted(name)}, NULL) AS {quoted(name)}"
            for name in cluster_columns
        )
        + ")"
        for index, grouping in enumerate(groupings)
    )
    over_cluster = "OVER (PARTITION BY predictor, cluster)"
    over_grouping = "OVER (PARTITION BY predictor, way)"

    def compute_influences(df: DataFrame) -> DataFrame:
        return (
            lookup_join(_unpivot_predictors(df, predictors), terms, _TERM_KEY)
            .groupBy(*_TERM_KEY, "baseline", "cluster")
            .agg(*alias_columns(u="sum((y - w * rate) * leverage)"))
            .selectExpr(
                "*",
                f"sum(if(code = baseline, u, 0)) {over_cluster} AS b",
                f"min(code) {over_cluster} AS first",
            )
        )

    salters = {name: KeySalter.of(counts, name) for name in cluster_columns}
    skew_flags = [
        F.array_min(F.array(*[salters[name].is_crowded for name in grouping]))
        for grouping in groupings
    ]
    clustered_df = counts.withColumn(
        "cluster", F.expr(f"explode(array({', '.join(cluster_keys)}))")
    ).select(
        "cluster",
        "w",
        "y",
        *map(quoted, predictors),
        F.array(*skew_flags)[F.col("cluster.way")].alias("crowded"),
    )
    n_partitions = estimate_partition_count(
        counts, salters[cluster_columns[0]].n_rows * len(groupings) * len(predictors)
    )
    non_skewed_df = clustered_df.where("NOT crowded").repartition(
        n_partitions, "cluster"
    )
    influences = append(
        compute_influences(non_skewed_df),
        compute_influences(clustered_df.where("crowded")),
    )
    sums = influences.groupBy(*_TERM_KEY, "cluster.way", "cluster.sign").agg(
        *alias_columns(
            own="sum(u * (u - 2 * b))",
            common="sum(if(code = first, b * b, 0))",
            n_clusters="count_if(code = first)",
        )
    )
    totals = sums.withColumns(
        {
            name: F.expr(f"sum({name}) {over_grouping}")
            for name in ("common", "n_clusters")
        }
    )
    correction = (
        "try_divide(n_clusters, n_clusters - 1) * try_divide(n - 1, n - n_terms)"
    )
    variances = (
        totals.join(terms, _TERM_KEY)
        .groupBy(*_TERM_KEY)
        .agg(
            *alias_columns(
                variance=f"if(min(n_clusters) > 1, sum(sign * {correction} * (own + common)), NULL)",
                # Floating-point error can make a true variance of zero slightly positive or negative.
                noise=f"1e-12 * sum({correction} * (abs(own) + common)) + 1e-18 * max(leverage)",
            )
        )
    )
    return variances.where("variance > noise").drop("noise")
