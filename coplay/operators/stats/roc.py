"""ROC curves, AUC, and the tests of DeLong et al. (1988) for comparing AUCs.

Inputs have a ``score`` column with counts of ``positives`` and ``negatives``; a single observation
is a row with counts 1 and 0. All metrics are derived from cumulative counts over the distinct
scores, which avoids a pairwise join of observations.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.ordering import with_running_totals
from coplay.operators.relational import lookup_join
from coplay.operators.stats.descriptive import quantile_sql
from coplay.operators.stats.distributions import normal_p, student_p
from coplay.sources.storage import materialize

DIRECTIONS = ("auto", "<", ">")


class AucComparison(NamedTuple):
    """Two AUCs and the test of their difference. Undefined values are None."""

    auc_a: float | None
    auc_b: float | None
    statistic: float | None = None
    df: float | None = None
    p_value: float | None = None


def compute_placement_values(
    scored: DataFrame, by: Sequence[str], direction: str = "auto"
) -> DataFrame:
    """Compute DeLong placement values for each distinct score in each group that has both classes.

    ``direction`` is ``<`` if negatives are expected to score lower and ``>`` if higher; ``auto``
    compares the class medians. The result is materialised because every metric below reads it.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {', '.join(DIRECTIONS)}")
    counts = scored.groupBy(*by, "score").agg(
        *alias_columns(pos="sum(positives)", neg="sum(negatives)")
    )
    ranked = with_running_totals(
        counts, by, ["score"], {"pos": "pos", "neg": "neg", "scores": "1"}
    )
    ranked = ranked.filter("pos_total > 0 AND neg_total > 0")
    if direction == "auto":
        medians = [
            quantile_sql(0.5, "score", count_col) for count_col in ("neg", "pos")
        ]
        group_directions = ranked.groupBy(*by).agg(
            *alias_columns(upward=" <= ".join(medians))
        )
        with_direction = lookup_join(ranked, group_directions, by, salt_by=["score"])
    else:
        with_direction = ranked.withColumn("upward", F.lit(direction == "<"))
    placements = with_direction.selectExpr(
        *by,
        "score",
        "pos",
        "neg",
        "pos_total",
        "neg_total",
        "if(upward, '<', '>') AS direction",
        "if(upward, scores_total - scores_before, scores_before + 1) AS step",
        "if(upward, neg_before, neg_total - neg_before - neg) AS neg_below",
        "if(upward, pos_total - pos_before - pos, pos_before) AS pos_above",
    ).selectExpr(
        "*",
        "(neg_below + neg / 2) / neg_total AS pos_placement",
        "(pos_above + pos / 2) / pos_total AS neg_placement",
    )
    return materialize(placements, "placements")


def compute_roc_curves(placements: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute sensitivity and specificity using each distinct score as the threshold."""
    return placements.selectExpr(
        *by,
        "step",
        "if(direction = '<', score, -score) AS threshold",
        "(pos_above + pos) / pos_total AS sensitivity",
        "neg_below / neg_total AS specificity",
    )


def areas(placements: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each curve's AUC, counting ties as one half, and its sampling variance."""
    curves = placements.groupBy(
        *by, *alias_columns(n_positive="pos_total", n_negative="neg_total"), "direction"
    )
    return curves.agg(
        *alias_columns(
            auc="sum(pos * pos_placement) / sum(pos)",
            auc_variance=_auc_variance_sql("pos_placement", "neg_placement"),
        )
    )


def compare_unpaired(a: Row | None, b: Row | None) -> AucComparison:
    """Compare two :func:`areas` rows from independent samples using Welch's t-test."""
    untested = AucComparison(a and a.auc, b and b.auc)
    if not a or not b or None in (a.auc_variance, b.auc_variance):
        return untested
    variance = a.auc_variance + b.auc_variance
    if not variance:
        return untested
    statistic = (a.auc - b.auc) / math.sqrt(variance)
    df = variance**2 / sum(
        row.auc_variance**2 / (row.n_positive + row.n_negative - 1) for row in (a, b)
    )
    return AucComparison(a.auc, b.auc, statistic, df, student_p(statistic, df))


def compare_paired(
    scored: DataFrame, placements_a: DataFrame, placements_b: DataFrame
) -> AucComparison:
    """Compare the AUCs of ``score_a`` and ``score_b`` on the same observations using DeLong's test."""
    for suffix, placements in (("a", placements_a), ("b", placements_b)):
        columns = {"score": "score", "pos": "pos_placement", "neg": "neg_placement"}
        lookup = placements.selectExpr(
            *[f"{source} AS {alias}_{suffix}" for alias, source in columns.items()]
        )
        scored = lookup_join(scored, lookup, [f"score_{suffix}"])
    auc_a, auc_b, variance = (
        scored.withColumnsRenamed({"positives": "pos", "negatives": "neg"})
        .agg(
            *alias_columns(
                auc_a="sum(pos * pos_a) / sum(pos)",
                auc_b="sum(pos * pos_b) / sum(pos)",
                variance=_auc_variance_sql("(pos_a - pos_b)", "(neg_a - neg_b)"),
            )
        )
        .first()
    )
    if not variance or variance < 0:
        return AucComparison(auc_a, auc_b)
    statistic = (auc_a - auc_b) / math.sqrt(variance)
    return AucComparison(auc_a, auc_b, statistic, None, normal_p(statistic))


def _auc_variance_sql(pos_expr: str, neg_expr: str) -> str:
    def variance_of_mean(value: str, count: str) -> str:
        filter_clause = f"FILTER (WHERE {count} > 0)"
        sum_of_squares = f"""if(min({value}) {filter_clause} = max({value}) {filter_clause}, 0,
            sum({count} * {value} * {value}) - pow(sum({count} * {value}), 2) / sum({count}))"""
        return (
            f"try_divide({sum_of_squares}, double(sum({count})) * (sum({count}) - 1))"
        )

    return f"{variance_of_mean(pos_expr, 'pos')} + {variance_of_mean(neg_expr, 'neg')}"
