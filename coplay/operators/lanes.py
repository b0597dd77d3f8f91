"""Skew-aware shuffles that co-locate each session's rows and salt only the hot sessions.

Hashing on a row-level key scatters a session across all partitions. Its rows then compress poorly,
both in the shuffle and on disk, and downstream aggregations gain nothing from map-side combining.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coplay.functions.expressions import is_in_strings, quoted
from coplay.operators.relational import (
    append,
    lookup_join,
    many_to_many_join,
    prefix_columns,
)

CROWDED_ROWS = 100_000
HOT_KEY_SALT_BUCKETS = 4096
MIN_TASK_ROWS = 20_000
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class JoinSpec:
    """One join for :meth:`KeySalter.match`. ``on`` and ``take`` map fact column names to ``table`` column names.

    Set ``optional`` for a left join. Set ``repeats`` if a join key may also be hot in ``table`` (many-to-many).
    """

    table: DataFrame
    on: Mapping[str, str]
    take: Mapping[str, str]
    optional: bool = False
    repeats: bool = False


@dataclass(frozen=True)
class KeySalter:
    """Partition and join rows by ``column``, salting only the hot keys listed in ``crowded``."""

    column: str
    crowded: Sequence[str]
    n_rows: int
    tasks: int

    @classmethod
    def of(cls, rows: DataFrame, column: str = "session") -> KeySalter:
        """Detect hot keys with a single count, collecting at most one key per :data:`CROWDED_ROWS` rows."""
        key_counts = rows.groupBy(column).count()
        hot_key = F.when(F.col("count") > CROWDED_ROWS, F.col(column).cast("string"))
        row_counts = dict(key_counts.groupBy(hot_key).sum("count").collect())
        n_rows = sum(row_counts.values())
        return cls(
            column,
            sorted(row_counts.keys() - {None}),
            n_rows,
            estimate_partition_count(rows, n_rows),
        )

    def deal(self, rows: DataFrame, salt_cols: Sequence[Column | str]) -> DataFrame:
        """Repartition by a new salted key, ``lane``, shared by rows with equal :attr:`column` and ``salt_cols``.

        Aggregations and windows that include ``lane`` in their keys then need no further shuffle.
        """
        return rows.withColumn(
            "lane", F.xxhash64(self.column, self._branch(salt_cols))
        ).repartition(self.tasks, "lane")

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted join on :attr:`column`. Only hot-key lookup rows are replicated, once per salt bucket."""
        max_salt = F.when(self.is_crowded, HOT_KEY_SALT_BUCKETS - 1).otherwise(0)
        replicated_lookup = lookup.withColumn(
            "_branch", F.explode(F.sequence(F.lit(0), max_salt))
        )
        salted_facts = facts.withColumn("_branch", self._branch(salt_cols))
        return lookup_join(
            salted_facts, replicated_lookup, [self.column, "_branch"], how
        ).drop("_branch")

    def match(self, facts: DataFrame, *specs: JoinSpec) -> DataFrame:
        """Join a sequence of tables that scale with the fact table, each on :attr:`column` and additional keys.

        Regular joins would reshuffle the facts once per table that is too large to broadcast. Here, non-hot
        keys need one shuffle for all joins, regardless of table size. Only hot keys use a separate join per table.
        """
        if not self.crowded:
            return self._match_in_lanes(facts, specs)
        non_hot_joined = self._match_in_lanes(facts.filter(~self.is_crowded), specs)
        return non_hot_joined.unionByName(
            self._match_by_key(facts.filter(self.is_crowded), specs)
        )

    @property
    def is_crowded(self) -> Column:
        """Whether a row has a hot key. Null keys count as hot because their row count is unbounded."""
        return F.col(self.column).isNull() | is_in_strings(
            f"string({quoted(self.column)})", self.crowded
        )

    def _branch(self, salt_cols: Sequence[Column | str]) -> Column:
        return F.when(
            self.is_crowded, F.pmod(F.hash(*salt_cols), HOT_KEY_SALT_BUCKETS)
        ).otherwise(0)

    def _match_in_lanes(self, facts: DataFrame, specs: Sequence[JoinSpec]) -> DataFrame:
        """Union the tables with the facts, shuffle once, and resolve each join with a window over its keys."""
        prefixes = {spec.table: f"_{index}_" for index, spec in enumerate(specs)}
        tables = (
            prefix_columns(
                table.filter(~self.is_crowded), prefixes[table], [self.column]
            )
            for table in prefixes
        )
        rows = self.deal(
            append(facts.withColumn("_fact", F.lit(True)), *tables), list(specs[0].on)
        )
        for spec in specs:
            table_cols = {
                name: quoted(prefixes[spec.table] + name) for name in spec.table.columns
            }
            keys = [
                F.coalesce(quoted(fact_col), table_cols[name])
                for fact_col, name in spec.on.items()
            ]
            has_key = F.expr(
                " AND ".join(
                    f"{table_cols[name]} IS NOT NULL" for name in spec.on.values()
                )
            )
            payload = F.struct(
                *[
                    F.col(table_cols[name]).alias(fact_col)
                    for fact_col, name in spec.take.items()
                ]
            )
            matches = F.collect_list(F.when(has_key, payload)).over(
                Window.partitionBy("lane", self.column, *keys)
            )
            rows = rows.withColumn("_found", matches)
            rows = rows.withColumn(
                "_found", F.expr("explode_outer(if(_fact, _found, NULL))")
            )
            if not spec.optional:
                rows = rows.filter("_fact IS NULL OR _found IS NOT NULL")
            rows = rows.select("*", "_found.*").drop("_found")
        added_cols = [name for spec in specs for name in spec.take]
        return rows.filter("_fact").select(*map(quoted, [*facts.columns, *added_cols]))

    def _match_by_key(self, facts: DataFrame, specs: Sequence[JoinSpec]) -> DataFrame:
        for spec in specs:
            aliased_cols = [
                F.col(quoted(name)).alias(fact_col)
                for fact_col, name in {**spec.on, **spec.take}.items()
            ]
            table = spec.table.filter(self.is_crowded).select(
                self.column, *aliased_cols
            )
            keys = [self.column, *spec.on]
            if spec.optional:
                facts = lookup_join(facts, table, keys, "left")
            else:
                facts = (many_to_many_join if spec.repeats else lookup_join)(
                    facts, table, keys
                )
        return facts


def estimate_partition_count(rows: DataFrame, n_rows: int) -> int:
    """Return enough partitions to use the available cores and sort each in memory, regardless of compression."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(min(cores, n_rows // MIN_TASK_ROWS + 1), math.ceil(n_rows / TASK_ROWS))


def preaggregate_batches(rows: DataFrame, **aggregations: str) -> DataFrame:
    """Aggregate columns with ``min``, ``max`` or ``sum`` within each Arrow batch, grouping by all other columns.

    This reduces a hot key's row count before the shuffle. Unlike a partial aggregate over the whole
    task, it never spills and does not constrain the shuffle key.
    """
    keys = [name for name in rows.columns if name not in aggregations]
    output_cols = [*keys, *aggregations]
    arrow_cols = [*keys, *map("_".join, aggregations.items())]
    types = dict(rows.dtypes)
    types |= {
        name: "bigint"
        for name, func in aggregations.items()
        if func == "sum" and types[name] != "double"
    }

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(list(aggregations.items()))
            )
            yield from aggregated.select(arrow_cols).rename_columns(
                output_cols
            ).to_batches()

    return rows.mapInArrow(
        aggregate_batches,
        ", ".join(f"{quoted(name)} {types[name]}" for name in output_cols),
    )
