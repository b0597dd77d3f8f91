"""Word splitting and hashing. Words are delimited by ASCII whitespace, and a null text has no words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def select_texts_for_udf(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, the only columns sent to Python workers.

    Spark's default Arrow batch size of 10,000 rows suits short rows, but documents can use hundreds
    of megabytes per task. This also sets the session's batch size limit in bytes, unless already set.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def iter_utf8_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """Iterate over a batch's ``text`` column as raw bytes, so splitting and lowercasing are ASCII-only."""
    return (text.as_py() or b"" for text in batch["text"].cast(pa.large_binary()))


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word after ASCII lowercasing."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` word hashes."""
    window_hashes = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += hashes[offset : offset + len(window_hashes)]
    return splitmix64_mix(window_hashes)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
