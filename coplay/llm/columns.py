"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import quoted

MAX_BROADCAST_ROWS = 500_000


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a per-element lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def cumulative_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers.

    Each step combines the array with a shifted copy of itself, doubling the offset each time.
    This takes O(n log n) time, whereas appending to an accumulator would copy it for every element.
    """

    def step(acc: Column, exponent: Column) -> Column:
        padding = F.array_repeat(F.lit(0), F.pow(F.lit(2), exponent).cast("int"))
        return F.zip_with(acc, F.slice(F.concat(padding, acc), 1, F.size(acc)), combine)

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, step)

    return bind_once(values.cast("array<int>"), scan)


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def logit(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in field_names], *extra_cols
    )


def sample_by_hash(df: DataFrame, size: int, key: str, seed: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes.

    Rows are pre-filtered by hash so that each task does not have to emit ``size`` candidates.
    """
    normalised_hash = F.xxhash64(F.lit(seed), key) / 2.0**64 + 0.5
    fraction = (size + 10 * math.sqrt(size) + 10) / max(df.count(), 1)
    return (
        df.filter(normalised_hash <= fraction)
        .orderBy(normalised_hash, *df.columns)
        .limit(size)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Expects a materialised DataFrame with narrow rows. Larger inputs fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df
