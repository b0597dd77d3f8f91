"""Descriptive statistics for charts: rates, exact quantiles, box plots, histograms and contingency tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns, quoted
from coplay.operators.ordering import with_running_totals
from coplay.operators.relational import lookup_join, create_local_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

WHISKER_IQR_MULTIPLIER = 1.5
NOTCH_WIDTH = 1.58

# Prevents floating-point error from flagging a value exactly on a Tukey fence as an outlier.
_FENCE_TOLERANCE = "1e-9"


def compute_rates(df: DataFrame, outcome: str, by: Sequence[str]) -> DataFrame:
    """Compute the mean outcome per group. ``rate`` ignores nulls; ``strict_rate`` propagates them."""
    return df.groupBy(*by).agg(
        *alias_columns(
            n_rows="count(*)",
            n_known=f"count({outcome})",
            total=f"sum({outcome})",
            rate=f"avg({outcome})",
            strict_rate=f"if(count({outcome}) = count(*), avg({outcome}), NULL)",
        )
    )


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    name: str = "variable",
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns to long format, with a ``name`` column and a double ``value`` column."""
    numeric_df = df.selectExpr(
        *id_columns, *[f"double({quoted(c)}) AS {quoted(c)}" for c in columns]
    )
    return numeric_df.unpivot(list(id_columns), list(columns), name, "value")


def rank_distinct_values(
    df: DataFrame, value: str, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return each group's distinct values with non-null counts: ``n``, ``n_before`` and ``n_total``.

    ``extra_aggs`` are additional SQL aggregates per value. Rows are aggregated before ranking, and
    ranking is range-partitioned, so this scales to groups of any size and cardinality.
    """
    counts = df.groupBy(*by, *alias_columns(value=f"double({quoted(value)})")).agg(
        *alias_columns(n=f"count({quoted(value)})", **extra_aggs)
    )
    return with_running_totals(counts, by, ["value"], {"n": "n"})


def quantile_sql(probability: float, value: str = "value", count: str = "n") -> str:
    """Build a SQL aggregate over ranked counts that gives the exact, linearly interpolated quantile."""
    position = f"({count}_total - 1) * {probability}D"
    low, high = (
        f"max({value}) FILTER (WHERE {count} > 0 AND {count}_before <= {rounding}({position}))"
        for rounding in ("floor", "ceil")
    )
    return f"{low} + max({position} % 1) * ({high} - {low})"


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its non-null and null counts, range, quartiles and mean."""
    long_df = unpivot_numeric(df, columns)
    summary_df = (
        rank_distinct_values(
            long_df, "value", ["variable"], n_null="count_if(value IS NULL)"
        )
        .groupBy("variable")
        .agg(
            *alias_columns(
                n="sum(n)",
                n_null="sum(n_null)",
                minimum="min(value)",
                q1=quantile_sql(0.25),
                median=quantile_sql(0.5),
                mean="try_divide(sum(value * n), sum(n))",
                q3=quantile_sql(0.75),
                maximum="max(value)",
            )
        )
    )
    variables_df = create_local_dataframe(
        df.sparkSession, [[name] for name in columns], "variable string"
    )
    return variables_df.join(summary_df, "variable", "left").fillna(0, ["n", "n_null"])


def compute_box_statistics(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: exact quartiles, whiskers, outlier count and notch bounds."""
    ranked_df = rank_distinct_values(df.filter(F.col(value).isNotNull()), value, by)
    quartiles_df = ranked_df.groupBy(F.struct(*by).alias("_group")).agg(
        *alias_columns(
            **{
                name: quantile_sql(probability)
                for name, probability in QUARTILES.items()
            }
        )
    )
    fence_distance = f"({WHISKER_IQR_MULTIPLIER}D * (q3 - q1) + {_FENCE_TOLERANCE})"
    notch_half_width = f"{NOTCH_WIDTH}D * (q3 - q1) / sqrt(n)"
    value_counts = ranked_df.select(*by, F.struct(*by).alias("_group"), "value", "n")
    return (
        lookup_join(value_counts, quartiles_df, ["_group"])
        .withColumn(
            "outlier",
            F.expr(f"q1 - value > {fence_distance} OR value - q3 > {fence_distance}"),
        )
        .groupBy(*by)
        .agg(
            *alias_columns(
                n="sum(n)",
                **{name: f"max({name})" for name in QUARTILES},
                whisker_low="min(value) FILTER (WHERE NOT outlier)",
                whisker_high="max(value) FILTER (WHERE NOT outlier)",
                n_outliers="sum(if(outlier, n, 0))",
            )
        )
        .selectExpr(
            "*",
            f"median - {notch_half_width} AS notch_low",
            f"median + {notch_half_width} AS notch_high",
        )
    )


def compute_histogram(
    df: DataFrame,
    value: str,
    scale_by: Sequence[str],
    split_by: Sequence[str] = (),
    bins: int | None = None,
) -> DataFrame:
    """Count values (``n``) in equal-width, right-closed bins. The first bin includes the minimum.

    Each ``scale_by`` group has its own range, which its ``split_by`` subgroups share. If ``bins``
    is not given, the number of bins follows Sturges' rule.
    """
    counts = df.groupBy(
        *scale_by, *split_by, *alias_columns(x=f"double({quoted(value)})")
    ).count()
    counts = counts.filter("x IS NOT NULL")
    ranges = counts.groupBy(*scale_by).agg(
        *alias_columns(
            lo="min(x)",
            hi="max(x)",
            bins=str(bins) if bins else "ceil(log2(sum(count)) + 1)",
        )
    )
    bin_index_sql = "if(x = lo, 1, int(least(ceil(bins * (x - lo) / (hi - lo)), bins)))"
    return (
        lookup_join(counts, ranges, scale_by, salt_by=["x"])
        .withColumn("bin", F.expr(bin_index_sql))
        .groupBy(
            *scale_by,
            *split_by,
            "bin",
            *alias_columns(
                bin_low="lo + (bin - 1) * (hi - lo) / bins",
                bin_high="lo + bin * (hi - lo) / bins",
            ),
        )
        .agg(*alias_columns(n="sum(count)"))
    )


def build_contingency_table(
    df: DataFrame, outcome: str, by: Sequence[str]
) -> DataFrame:
    """Return the count and proportion of each value of a binary outcome per category."""
    return (
        compute_rates(df.filter(F.col(outcome).isNotNull()), outcome, by)
        .selectExpr(
            *by, "n_rows", "stack(2, 0, n_rows - total, 1, total) AS (outcome, n)"
        )
        .selectExpr(*by, "outcome", "n", "n / n_rows AS share")
    )
