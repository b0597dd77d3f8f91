"""The Wilcoxon rank-sum test, and sample variances computed precisely enough to rank."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from coplay.functions.expressions import alias_columns
from coplay.operators.ordering import with_running_totals
from coplay.operators.relational import create_local_dataframe
from coplay.operators.stats.distributions import exact_rank_sum_p, normal_p

# Use the exact test when there are no ties and both groups are smaller than this.
EXACT_TEST_THRESHOLD = 50

_SCHEMA = (
    "n_first bigint, n_second bigint, w double, z double, method string, p_value double"
)


def compute_integer_variances(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the sample ``variance`` of an integer column for each group.

    The variance is a ratio of exact decimal sums, so mathematically equal variances tie when ranked.
    """
    decimal_value = f"CAST({value_col} AS decimal(19,0))"
    return (
        df.groupBy(*by)
        .agg(
            *alias_columns(
                above=f"count({value_col}) * sum({decimal_value} * {value_col}) - sum({decimal_value}) * sum({decimal_value})",
                below=f"nullif(CAST(count({value_col}) AS decimal(19,0)) * (count({value_col}) - 1), 0)",
            )
        )
        .selectExpr(
            *by, "above DIV below + double(above % below) / double(below) AS variance"
        )
    )


def rank_sum_test(df: DataFrame, value_col: str, group_condition: str) -> DataFrame:
    """Run a two-sided rank-sum test of the rows matching the SQL ``group_condition`` against the rest."""
    counts = (
        df.filter(f"{value_col} IS NOT NULL AND ({group_condition}) IS NOT NULL")
        .groupBy(*alias_columns(value=value_col))
        .agg(
            *alias_columns(
                first=f"count_if({group_condition})",
                second=f"count_if(NOT ({group_condition}))",
            )
        )
    )
    n_first, n_second, w, tie_correction, n_distinct = (
        with_running_totals(counts, [], ["value"], {"second": "second"})
        .agg(
            *alias_columns(
                first="coalesce(sum(first), 0)",
                second="coalesce(sum(second), 0)",
                w="sum(first * (second_before + second / 2))",
                ties="sum(pow(first + second, 3) - (first + second))",
                distinct="count(*)",
            )
        )
        .first()
    )
    if not n_first or not n_second:
        result = (None, None, None, None)
    elif n_distinct == 1:
        result = (w, None, "normal", None)
    else:
        n_total = n_first + n_second
        std = math.sqrt(
            n_first
            * n_second
            / 12
            * (n_total + 1 - tie_correction / (n_total * (n_total - 1)))
        )
        deviation = w - n_first * n_second / 2
        z = math.copysign(max(abs(deviation) - 0.5, 0), deviation) / std + 0.0
        if not tie_correction and max(n_first, n_second) < EXACT_TEST_THRESHOLD:
            result = (w, z, "exact", exact_rank_sum_p(w, n_first, n_second))
        else:
            result = (w, z, "normal", normal_p(z))
    return create_local_dataframe(
        df.sparkSession, [(n_first, n_second, *result)], _SCHEMA
    )
