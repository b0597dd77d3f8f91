"""Sharding by extendible hashing (Fagin et al., 1979), implemented with DataFrame functions only.

A bucket contains the rows whose hashes start with its prefix, and is split on the next bit only if
it exceeds the byte limit. As the corpus grows, shards within the limit keep their ids and rows.

A bucket id is a leading 1 bit followed by the prefix. The root is 1, and b splits into 2b and 2b + 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.llm.columns import broadcast_if_small, unpack_rows, pack_row
from coplay.operators.relational import append, lookup_join
from coplay.sources.storage import Folder, materialize, materialize_result

SHARD_BYTES = 64 << 20
HASH_BITS = 62
# Number of additional hash bits examined per pass for buckets that are still oversized.
BITS_PER_PASS = 8


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key_columns: Sequence[str] = ("doc_id", "text"),
    row_size: Column | None = None,
) -> DataFrame:
    """Assign rows to shards, adding ``n_bytes``, ``shard`` and ``depth`` (the shard's prefix length).

    ``row_size`` defaults to the UTF-8 byte length of ``text``. Every row counts as at least one byte,
    including null and empty texts. No shard exceeds ``max_bytes``, except that a single oversized
    row gets its own shard. Rows with equal ``key_columns``, which may contain nulls, share a shard
    unless their total size exceeds the limit, in which case they are salted across shards. Other
    columns are preserved, except those replaced by the three added. Empty input gives empty output.
    """
    n_bytes = F.greatest(
        (F.octet_length("text") if row_size is None else row_size).cast("long"),
        F.lit(1),
    )
    rows = docs.select(
        _hash_columns(*key_columns), n_bytes.alias("n_bytes"), pack_row(docs)
    )
    rows, key_sizes = _salt_skewed_keys(rows, max_bytes)
    total_bytes = key_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    slot_depth = math.ceil(math.log2(max(total_bytes / max_bytes, 1))) + 1
    directory = materialize_result(
        docs.sparkSession,
        lambda: _build_shard_directory(key_sizes, max_bytes, slot_depth),
        "directory",
    )

    rows_with_slot = rows.withColumn("slot", _bucket_at_depth(F.lit(slot_depth)))
    shard = F.filter(
        "shards", lambda bucket: bucket == _bucket_at_depth(_bucket_depth(bucket))
    )[0]
    sharded_rows = lookup_join(
        rows_with_slot, broadcast_if_small(directory), ["slot"], "left"
    ).withColumn("shard", shard)
    return unpack_rows(
        sharded_rows.withColumn("depth", _bucket_depth(F.col("shard"))),
        "n_bytes",
        "shard",
        "depth",
    )


def write_shards(sharded_docs: DataFrame, output_dir: Folder) -> DataFrame:
    """Write one Parquet file per shard to a new directory, under ``shard=<number>/``, and read them back."""
    sharded_docs.repartition("shard").write.partitionBy("shard").parquet(
        output_dir.path
    )
    return output_dir.spark.read.schema(sharded_docs.schema).parquet(output_dir.path)


def _hash_columns(*columns: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS).alias("hash")


def _bucket_at_depth(depth: Column) -> Column:
    """Return the id of the bucket at ``depth`` that contains the row's ``hash``."""
    return F.call_function(
        "shiftright", F.col("hash") + (1 << HASH_BITS), HASH_BITS - depth
    )


def _bucket_depth(bucket: Column) -> Column:
    return F.length(F.bin(bucket)) - 1


def _salt_skewed_keys(rows: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Salt the hashes of keys that would overflow a shard. Return the rows and the total bytes per hash."""
    key_sizes = materialize(
        rows.groupBy("hash").agg(
            *alias_columns(n_bytes="sum(n_bytes)", n_rows="count(*)")
        ),
        "keys",
    )
    is_skewed = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
    skewed_keys = key_sizes.filter(is_skewed).select("hash")
    if skewed_keys.isEmpty():
        return rows, key_sizes
    skewed_keys = broadcast_if_small(skewed_keys)
    salted_rows = lookup_join(rows, skewed_keys, ["hash"], "left_semi").select(
        _hash_columns("hash", F.monotonically_increasing_id()), "n_bytes", "row"
    )
    # The salt is nondeterministic, so materialize it to give later stages and task retries the same hashes.
    salted_rows = materialize(salted_rows, "scattered")
    unsalted_rows = lookup_join(rows, skewed_keys, ["hash"], "left_anti")
    return append(unsalted_rows, salted_rows), append(
        key_sizes.filter(~is_skewed), salted_rows.drop("row")
    )


def _find_oversized_buckets(
    key_sizes: DataFrame, max_bytes: int, initial_depth: int
) -> DataFrame:
    """Return the buckets that must be split. Each later pass reads only keys in buckets still oversized."""
    oversized = []
    min_depth = 0
    max_depth = initial_depth
    while True:
        leaf_sizes = key_sizes.groupBy(
            _bucket_at_depth(F.lit(max_depth)).alias("cell")
        ).agg(*alias_columns(n_bytes="sum(n_bytes)", n_keys="count(*)"))
        ancestors = f"explode(transform(sequence(0, {max_depth - min_depth}), up -> shiftright(cell, up))) AS bucket"
        must_split = f"sum(n_bytes) > {max_bytes} AND sum(n_keys) > 1 AND bucket < {1 << HASH_BITS}"
        buckets = (
            leaf_sizes.selectExpr(ancestors, "n_bytes", "n_keys")
            .groupBy("bucket")
            .agg(*alias_columns(split=must_split))
        )
        oversized.append(
            materialize(buckets.filter("split").select("bucket"), "oversized")
        )
        oversized_leaves = oversized[-1].filter(F.col("bucket") >= 1 << max_depth)
        if oversized_leaves.isEmpty():
            return append(*oversized)
        key_sizes = key_sizes.withColumn("bucket", _bucket_at_depth(F.lit(max_depth)))
        key_sizes = materialize(
            lookup_join(
                key_sizes, broadcast_if_small(oversized_leaves), ["bucket"], "left_semi"
            ),
            "keys",
        )
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)


def _build_shard_directory(
    key_sizes: DataFrame, max_bytes: int, slot_depth: int
) -> DataFrame:
    """Map each ``slot`` (a hash prefix of ``slot_depth`` bits) to the ``shards`` that contain its rows.

    Multiple slots point to the same shallow shard. The rare shards deeper than ``slot_depth``, such as
    those around a very large row, are listed under their shared slot. This avoids doubling the
    directory for each additional bit, as standard extendible hashing does.
    """
    split_buckets = _find_oversized_buckets(key_sizes, max_bytes, slot_depth)
    root = key_sizes.sparkSession.range(1, 2, numPartitions=1).toDF("bucket")
    children = split_buckets.selectExpr(
        "explode(array(2 * bucket, 2 * bucket + 1)) AS bucket"
    )
    shards = append(root, children).join(split_buckets, "bucket", "left_anti")
    slots_expr = """if(
        spare < 0,
        array(shiftright(bucket, -spare)),
        sequence(shiftleft(bucket, spare), shiftleft(bucket + 1, spare) - 1))"""
    shards_with_shift = shards.withColumn(
        "spare", slot_depth - _bucket_depth(F.col("bucket"))
    )
    entries = shards_with_shift.selectExpr("bucket", f"explode({slots_expr}) AS slot")
    return entries.groupBy("slot").agg(F.collect_list("bucket").alias("shards"))
