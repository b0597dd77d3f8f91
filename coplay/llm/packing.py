"""Pack document pieces into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so planning only needs a histogram of piece lengths.
The histogram has at most one entry per token of capacity regardless of corpus size, so the whole
corpus can be solved as a single bin-packing problem. Spark then assigns each piece to a slot based
on its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import nested_literal, alias_columns
from coplay.llm.columns import broadcast_if_small, unpack_rows, pack_row
from coplay.operators.relational import create_local_dataframe
from coplay.sources.storage import materialize

SEQUENCE_TOKENS = 2048
# Maximum size of a salt bucket, as a multiple of its size under an even distribution.
MAX_SALT_BUCKET_LOAD = 16
SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and each piece's ``offset`` within its sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``. Other
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    Duplicate rows each get their own slot, and empty input returns an empty result.
    """
    salt_cols = alias_columns(
        draw=F.xxhash64("doc_id", "piece"), serial=F.monotonically_increasing_id()
    )
    pieces_df = materialize(
        pieces.select(F.col("length").cast("long"), *salt_cols, pack_row(pieces)),
        "pieces",
    )
    histogram = dict(pieces_df.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    # Each combination at least halves the remaining count of one length, so there are only a few thousand.
    slots_df = create_local_dataframe(
        pieces.sparkSession, _allocate_slots(histogram, capacity), SLOT_SCHEMA
    )
    joined_df = _with_rank(pieces_df, histogram).join(F.broadcast(slots_df), "length")
    assigned_df = joined_df.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )
    return unpack_rows(assigned_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_parts_sql = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed_df.groupBy("sequence_id")
        .agg(*alias_columns(n_tokens="sum(length)", parts=sorted_parts_sql))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each combination of piece lengths with the number of sequences that use it.

    Each sequence starts with the longest remaining piece, which is the hardest to place, and is
    filled as tightly as the remaining pieces allow. That combination stays optimal until one of its
    lengths runs out, so all of its repetitions are allocated in one step.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        combination = Counter(
            [longest, *solve_subset_sum(remaining, capacity - longest)]
        )
        remaining[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield combination, n_sequences


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> list[int]:
    """Return the available lengths with the largest sum up to ``capacity``, preferring earlier entries.

    ``reachable`` is a bitset: bit s is set if some subset of the pieces seen so far sums to s.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        if length <= capacity:
            for _ in range(min(count, capacity // length)):
                steps.append((length, reachable))
                reachable |= (reachable << length) & capacity_mask
    total, selected = reachable.bit_length() - 1, []
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> total) & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _allocate_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield :data:`SLOT_SCHEMA` rows that assign a range of piece ranks to each length in each combination."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for combination, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in combination.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, first_sequence, count, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences


def _with_rank(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the n pieces of each length using sqrt(n) salt buckets, keeping window partitions to about sqrt(n) rows.

    The salt is a hash of the piece id, which makes the packing independent of row order. If a
    heavily duplicated id overloads a bucket, it falls back to a hash of the materialized row id.
    """
    n_buckets = [
        math.isqrt(histogram.get(length, 1))
        for length in range(max(histogram, default=0) + 1)
    ]
    n_buckets_col = nested_literal(n_buckets, "array<long>")[
        F.col("length").cast("int")
    ]
    for salt in (F.col("draw"), F.xxhash64("serial")):
        salted_df = pieces.withColumn("lane", F.pmod(salt, n_buckets_col))
        start = F.expr("sum(count) OVER (PARTITION BY length ORDER BY lane) - count")
        buckets_df = materialize(
            salted_df.groupBy("length", "lane").count().withColumn("start", start),
            "lanes",
        )
        if buckets_df.filter(
            F.col("count") > MAX_SALT_BUCKET_LOAD * n_buckets_col
        ).isEmpty():
            break
    rank = F.expr(
        "start + row_number() OVER (PARTITION BY length, lane ORDER BY draw) - 1"
    )
    return salted_df.join(
        broadcast_if_small(buckets_df), ["length", "lane"], "left"
    ).withColumn("rank", rank)
