"""Row numbering, running totals and random sampling that scale to groups of any size.

A window function processes each window partition in a single task. Here, groups are first range-partitioned
by sort order. Each range is summed in its own task, and only the per-range totals are combined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns, quoted
from coplay.sources.storage import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each weight, a non-null SQL expression.

    ``<name>_before`` sums the weight over the group's preceding rows, and ``<name>_total`` over all its rows.
    ``order_by`` must uniquely identify rows within a group.
    """
    partitioned = df.repartitionByRange(*by, *order_by).select(
        "*",
        # Wrap the group key in a struct so the join is null-safe and works without grouping columns.
        F.struct(F.lit(0).alias("_all"), *by).alias("_group"),
        F.spark_partition_id().alias("_range"),
    )
    partitioned = materialize(partitioned, "ranged")

    range_totals = partitioned.groupBy("_group", "_range").agg(
        *alias_columns(
            **{f"_{name}": f"sum({weight})" for name, weight in weights.items()}
        )
    )
    offsets = range_totals.selectExpr(
        "_group",
        "_range",
        *[
            f"sum(_{name}) OVER (PARTITION BY _group ORDER BY _range) - _{name} AS _{name}_offset"
            for name in weights
        ],
        *[
            f"sum(_{name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in weights
        ],
    )
    window_clause = (
        f"OVER (PARTITION BY _group, _range ORDER BY {', '.join(map(quoted, order_by))} "
        "ROWS UNBOUNDED PRECEDING)"
    )
    return partitioned.join(offsets, ["_group", "_range"], "left").selectExpr(
        *map(quoted, df.columns),
        *[
            f"_{name}_offset + sum({weight}) {window_clause} - ({weight}) AS {name}_before"
            for name, weight in weights.items()
        ],
        *[f"{name}_total" for name in weights],
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, zero-based ``position`` within each group, and the group size as ``group_rows``."""
    numbered = with_running_totals(df, by, order_by, {"rows": "1"})
    return numbered.withColumnsRenamed(
        {"rows_before": "position", "rows_total": "group_rows"}
    )


def with_random_row_numbers(
    df: DataFrame, key_cols: Sequence[str], seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`with_row_numbers` in a random order determined by the seed and each row's unique key."""
    hashed = df.withColumn("_draw", F.xxhash64(F.lit(seed), *key_cols))
    return with_row_numbers(hashed, ["_draw", *key_cols], by).drop("_draw")


def build_dense_codes(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's distinct non-null values with a one-based ``code`` assigned in sort order."""
    distinct_values = df.select(*by, column).dropna(subset=column).distinct()
    numbered = with_row_numbers(materialize(distinct_values, "values"), [column], by)
    return numbered.select(*by, column, (F.col("position") + 1).alias("code"))


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement and add the input row count as ``source_rows``.

    The sample depends on the seed and row values, never on row order. Each row gets an exponentially
    distributed sort key and the smallest keys are selected. Duplicate rows need independent keys, so the
    order statistics of ``c`` duplicates are built from their spacings, which have rates c, c - 1, and so on.
    """
    columns = [quoted(name) for name in df.columns]
    distinct_rows = materialize(
        df.groupBy(*columns).agg(*alias_columns(_copies="count(*)")), "distinct-rows"
    )
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    uniform_sql = "(shiftrightunsigned(xxhash64(_identity, step), 11) + 1) / pow(2, 53)"
    sort_key_sql = f"aggregate(sequence(0, _copy), 0D, (sum, step) -> sum - ln({uniform_sql}) / (_copies - step))"
    candidates = distinct_rows.selectExpr(
        "*",
        f"xxhash64({int(seed)}L, {hash_inputs}) AS _identity",
        f"explode(sequence(0, least(_copies, {max(size, 1)}) - 1)) AS _copy",
    ).withColumn("_wait", F.expr(sort_key_sql))
    total_rows = distinct_rows.agg(F.sum("_copies")).scalar()
    return (
        candidates.orderBy("_wait")
        .limit(size)
        .select(*columns, total_rows.alias("source_rows"))
    )
