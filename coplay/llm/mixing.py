"""Temperature-based source mixing: large sources are downsampled and small ones upsampled.

A source with share p of the tokens gets a weight proportional to p ** exponent, which sets its quota
of the token budget. Its documents are hashed into blocks, and each epoch visits the blocks in a
new order. The last epoch stops at the document that exhausts the quota. Selection only needs that
one cutoff per source, so the texts are never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay import DEFAULT_SEED
from coplay.functions.expressions import alias_columns
from coplay.llm.columns import broadcast_if_small, unpack_rows, pack_row
from coplay.llm.words import text_or_empty, split_words
from coplay.operators.relational import lookup_join
from coplay.sources.storage import materialize, materialize_result

# The default target entropy lies this fraction of the way from the corpus's entropy to that of uniform weights.
DEFAULT_BALANCE = 0.75
BISECTION_STEPS = 50


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    budget: int | None = None,
    token_count: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``epoch``, ``position`` and ``source_weight``.

    The weights have an entropy of ``target_entropy`` bits, or as close as possible without any source
    being read more than ``max_epochs`` times. ``budget`` is the target number of tokens and defaults to
    the corpus total. ``token_count`` gives a document's tokens and defaults to its word count. No source
    exceeds its quota or falls short by more than the next document. Sorting by ``position``, which
    ranges from 0 to about 1, interleaves the sources evenly.

    A null source is treated like any other. Null and empty texts count as zero tokens, and a source
    without tokens gets no weight and no rows. Rows with the same id and text are kept or dropped together.
    Other columns pass through, unless they share a name with one of the three added. An empty table gives
    an empty result.
    """
    token_count = (
        F.size(split_words(text_or_empty())) if token_count is None else token_count
    )
    keyed = docs.select(
        F.xxhash64("source").alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
        pack_row(docs),
    )

    def compute_cutoffs() -> DataFrame:
        doc_sizes = materialize(keyed.drop("row"), "token-counts")
        return _with_cutoffs(
            _compute_quotas(doc_sizes, target_entropy, max_epochs, budget),
            doc_sizes,
            seed,
        )

    cutoffs = broadcast_if_small(
        materialize_result(docs.sparkSession, compute_cutoffs, "mixture")
    )
    in_last_epoch = _document_sort_key(F.col("whole_epochs"), seed) < F.col("cut")
    n_copies = F.col("whole_epochs") + in_last_epoch.cast("int")
    sampled = lookup_join(keyed.drop("tokens"), cutoffs, ["source_key"]).filter(
        n_copies > 0
    )
    sampled = sampled.withColumn("epoch", F.explode(F.sequence(F.lit(0), n_copies - 1)))
    position = (
        F.col("epoch") + _block_sort_key(F.col("epoch"), seed) / 2.0**64 + 0.5
    ) / F.col("epochs")
    return unpack_rows(
        sampled.withColumn("position", position), "epoch", "position", "source_weight"
    )


def solve_exponent(
    size_histogram: Mapping[int, int],
    budget: int,
    target_entropy: float | None,
    max_epochs: float,
) -> float:
    """Return the exponent in [0, 1] that meets the target entropy, raised as needed to respect ``max_epochs``.

    ``size_histogram`` maps each positive token count to the number of sources of that size. Both the
    entropy and the smallest source's epochs decrease as the exponent rises, so each is solved by bisection.
    """
    token_counts, source_counts = np.array(sorted(size_histogram.items()), float).T

    def weights(exponent: float) -> np.ndarray:
        return token_counts**exponent / (source_counts @ token_counts**exponent)

    def entropy(exponent: float) -> float:
        return -source_counts @ (weights(exponent) * np.log2(weights(exponent)))

    if budget > max_epochs * (source_counts @ token_counts):
        raise ValueError(
            f"a budget of {budget} tokens needs more than {max_epochs} epochs of the corpus"
        )
    if target_entropy is None:
        target_entropy = entropy(1) + DEFAULT_BALANCE * (entropy(0) - entropy(1))
    return max(
        _find_min_exponent(lambda exponent: entropy(exponent) <= target_entropy),
        _find_min_exponent(
            lambda exponent: budget * weights(exponent)[0]
            <= max_epochs * token_counts[0]
        ),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_quotas(
    doc_sizes: DataFrame,
    target_entropy: float | None,
    max_epochs: float,
    budget: int | None,
) -> DataFrame:
    """Compute each source's weight and quota. Using sqrt(n) blocks of sqrt(n) documents keeps both counts small."""
    totals = doc_sizes.groupBy("source_key").agg(
        *alias_columns(total="sum(tokens)", n_blocks="ceil(sqrt(count(*)))")
    )
    totals = materialize(totals.filter("total > 0"), "source-totals")
    # Safe to collect: sources with T tokens in total have fewer than sqrt(2 T) distinct sizes.
    size_histogram = dict(totals.groupBy("total").count().collect())
    if budget is None:
        budget = sum(total * n for total, n in size_histogram.items())
    exponent = (
        solve_exponent(size_histogram, budget, target_entropy, max_epochs)
        if size_histogram
        else 1.0
    )
    normalizer = math.fsum(n * total**exponent for total, n in size_histogram.items())
    weighted = totals.withColumn(
        "source_weight", F.try_divide(F.pow("total", exponent), F.lit(normalizer))
    )
    return weighted.withColumn(
        "quota", F.round(F.col("source_weight") * budget).cast("long")
    ).selectExpr(
        "source_key",
        "source_weight",
        "n_blocks",
        "greatest(quota, 1) / total AS epochs",
        "int(quota DIV total) AS whole_epochs",
        "quota % total AS allowance",
    )


def _with_cutoffs(quotas: DataFrame, doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``cut``, the sort key of the first document in the last epoch that exceeds the quota."""
    keyed = lookup_join(doc_sizes, broadcast_if_small(quotas), ["source_key"]).select(
        "source_key",
        "tokens",
        "allowance",
        "draw",
        _block_sort_key(F.col("whole_epochs"), seed).alias("turn"),
    )
    last_blocks = broadcast_if_small(
        materialize(_find_first_over_quota(keyed, "turn"), "last-blocks")
    )
    last_block_docs = lookup_join(
        keyed.drop("allowance"), last_blocks, ["source_key", "turn"]
    )
    cutoffs = _find_first_over_quota(
        last_block_docs.withColumn("cut", F.struct("turn", "draw")), "cut"
    )
    return quotas.drop("allowance").join(cutoffs.drop("allowance"), "source_key")


def _find_first_over_quota(df: DataFrame, order_col: str) -> DataFrame:
    """Return, per source, the first ``order_col`` value whose tokens exceed the remaining ``allowance``."""
    totals = df.groupBy("source_key", "allowance", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    remaining_sql = f"allowance + tokens - sum(tokens) OVER (PARTITION BY source_key ORDER BY {order_col})"
    totals = totals.withColumn("allowance", F.expr(remaining_sql))
    return totals.filter("allowance >= 0 AND allowance < tokens").drop("tokens")


def _block_sort_key(epoch: Column, seed: int) -> Column:
    """Return the sort key of a document's block within its source for the given epoch."""
    return F.xxhash64(F.lit(seed), "source_key", epoch, F.pmod("draw", "n_blocks"))


def _document_sort_key(epoch: Column, seed: int) -> Column:
    return F.struct(_block_sort_key(epoch, seed).alias("turn"), "draw")
