"""Join, union and validation helpers shared by the domain operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from coplay.functions.expressions import quoted

SALT_BUCKETS = 16


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if any required column is missing."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required column(s): {', '.join(missing)}"
        )
    return df


def blanks_to_null(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings with null in all string columns except those in ``keep``."""
    return df.selectExpr(
        *[
            (
                f"nullif({quoted(field.name)}, '') AS {quoted(field.name)}"
                if isinstance(field.dataType, StringType) and field.name not in keep
                else quoted(field.name)
            )
            for field in df.schema
        ]
    )


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix`` to all column names except those in ``keep``."""
    return df.toDF(*[name if name in keep else prefix + name for name in df.columns])


def append(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the first row per key. Spark prunes before the shuffle, so hot keys cause no skew."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join a fact table with potentially skewed keys to a lookup table.

    An extra, derived join key forces a dedicated shuffle on each side and keeps downstream stages
    from inheriting the skewed partitioning. This is the only plan shape in which adaptive query
    execution (AQE) splits a skewed partition. Whether to broadcast the lookup is left to Spark's
    own size check.

    ``salt_by`` also salts every key across several partitions up front, using a hash of those fact
    columns. This replicates the lookup once per salt bucket, so it suits lookups with one row per
    session.
    """
    if salt_by:
        fact_salt = F.expr(
            f"pmod(hash({', '.join(map(quoted, salt_by))}), {SALT_BUCKETS})"
        )
        lookup_salt = F.expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
    else:
        fact_salt = lookup_salt = _hash_join_key(on)
    facts = facts.withColumn("_salt", fact_salt)
    lookup = lookup.withColumn("_salt", lookup_salt)
    if how == "inner":
        return _inner_join_via_left_join(facts, lookup, ["_salt", *on]).drop("_salt")
    return facts.join(lookup, ["_salt", *on], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two tables that may both be skewed, using the same derived key as :func:`lookup_join`."""
    left, right = (df.withColumn("_salt", _hash_join_key(on)) for df in (left, right))
    return left.join(right, ["_salt", *on]).drop("_salt")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as column headers, raising ``ValueError`` above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of constants or model results as a local relation embedded in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _hash_join_key(on: Sequence[str]) -> Column:
    """Hash the join keys to just 16 bits, since the hash is shuffled with every row and does not compress."""
    return F.hash(*on).bitwiseAND(0xFFFF)


def _inner_join_via_left_join(
    facts: DataFrame, lookup: DataFrame, on: list[str]
) -> DataFrame:
    """Inner join so that only the lookup can be broadcast. The first join key must not be null.

    The fact table compresses so well that Spark can mistake it for the small side and broadcast it,
    which a left join rules out. Lookup columns are wrapped in the match condition, since otherwise
    a downstream filter on one of them would let the optimizer convert the join back to an inner join.
    """
    is_matched = f"_found <=> {on[0]}"
    fact_columns = [quoted(name) for name in dict.fromkeys([*on, *facts.columns])]
    lookup_columns = [quoted(name) for name in lookup.columns if name not in on]
    return (
        facts.join(lookup.selectExpr("*", f"{on[0]} AS _found"), on, "left")
        .where(is_matched)
        .selectExpr(
            *fact_columns,
            *[f"if({is_matched}, {name}, NULL) AS {name}" for name in lookup_columns],
        )
    )
