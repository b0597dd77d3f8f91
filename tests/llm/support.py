"""Helpers for building small test corpora. All texts, addresses and credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from coplay.operators.relational import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "root",
    "group",
    "key",
    "draw",
    "hash",
    "kept",
    "rank",
    "Tokens",
    "_salt",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "no break spaces\x1cstay\x85inside",
    "ÉTÉ été İstanbul ΟΔΟΣ 😀 é ́ <|endoftext|> it's 'S",
    "\n\nline\r\nline\r\n\nline\n",
    "x" * 30_000,
    "again " * 6_000,
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is", "that", "with"])
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))

    sentences = (
        " ".join(generate_word() for _ in range(min(10, n_words - offset)))
        for offset in range(0, n_words, 10)
    )
    return "\n".join(sentence.capitalize() + "." for sentence in sentences)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    corruptions = (
        lambda: " ".join(word + "$$$" for word in words),
        lambda: " | ".join(word for word in words if len(word) > 4),
        lambda: " ".join(word.upper() + "!!" for word in words),
        lambda: " ".join(words[:3] * 40),
    )
    return corruptions[seed % len(corruptions)]()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` random words with seed-specific variants that appear in no other text."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] += "".join(
            string.ascii_lowercase[int(digit)] for digit in f"0{seed}"
        )
    return " ".join(words)


def assign_doc_ids(
    texts: Iterable[str | None], first: int = 0
) -> list[tuple[int | None, str | None]]:
    return list(enumerate(texts, first))


def with_edge_case_rows(records: Sequence[tuple]) -> list[tuple]:
    """Append the edge-case texts, a duplicate of the first row and a row with a null id."""
    return [
        *records,
        *assign_doc_ids(EDGE_CASE_TEXTS, 1 << 40),
        records[0],
        (None, prose(-1)),
    ]


def make_documents_df(
    spark: SparkSession, records: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    rows = [
        (doc_id, text, "en", *(source or [None]), text and len(text) or None)
        for doc_id, text, *source in records
    ]
    if not clashing:
        return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    extra_schema = "".join(f", `{name}` string" for name in CONFLICTING_COLUMNS)
    return create_local_dataframe(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        DOCUMENTS_SCHEMA + extra_schema,
    )


def write_source_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def hash_spans(spans: Iterable[tuple[str, int, int]], kinds: Sequence[str]) -> str:
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    return hashlib.sha256(
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans).encode()
    ).hexdigest()


def parse_spans(serialized: str) -> list[tuple[str, int, int]]:
    return [
        (kind, int(start), int(end))
        for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", serialized)
    ]
