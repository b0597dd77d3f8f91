"""Pairwise-complete Pearson correlations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns, quoted
from coplay.operators.relational import create_local_dataframe
from coplay.operators.stats.distributions import student_p

_SCHEMA = "var_a string, var_b string, n bigint, r double, p_value double"


def compute_correlations(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the count of complete rows, the correlation and its p-value for each pair of variables."""
    return compute_correlations_by_group(
        df.withColumn("_all", F.lit(0)), variables, "_all", [0]
    ).drop("_all")


def compute_correlations_by_group(
    df: DataFrame, variables: Sequence[str], group_column: str, groups: Sequence[object]
) -> DataFrame:
    """Apply :func:`compute_correlations` to each listed value of ``group_column`` in a single pass.

    Each pair's moments are partially aggregated map-side, so only the moments are shuffled.
    """
    names = sorted(variables)
    values_sql = ", ".join(f"double({quoted(name)})" for name in names)
    moments = (
        df.filter(F.col(group_column).isin(*groups))
        .selectExpr(f"{quoted(group_column)} AS label", f"array({values_sql}) AS row")
        .selectExpr("*", "posexplode(row) AS (first, a)")
        .filter("a IS NOT NULL")
        .selectExpr("label", "first", "a", "posexplode(row) AS (second, b)")
        .filter("first < second AND b IS NOT NULL")
        .groupBy("label", "first", "second")
        .agg(
            *alias_columns(
                n="count(*)",
                varies="min(a) < max(a) AND min(b) < max(b)",
                r="try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))",
            )
        )
    )
    stats_by_pair = {
        (row.label, row.first, row.second): row for row in moments.collect()
    }
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                label,
                names[i],
                names[j],
                *_test_correlation(stats_by_pair.get((label, i, j))),
            )
            for label in groups
            for i, j in combinations(range(len(names)), 2)
        ],
        f"{quoted(group_column)} {df.schema[group_column].dataType.simpleString()}, {_SCHEMA}",
    )


def _test_correlation(stats: Row | None) -> tuple[int, float | None, float | None]:
    if stats is None:
        return 0, None, None
    if stats.n < 3 or not stats.varies or stats.r is None:
        return stats.n, None, None
    if abs(stats.r) > 1 - 1e-14:
        return stats.n, math.copysign(1.0, stats.r), 0.0
    t = stats.r * math.sqrt((stats.n - 2) / (1 - stats.r**2))
    return stats.n, stats.r, student_p(t, stats.n - 2)
