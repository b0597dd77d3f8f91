"""Predefined jobs that each apply one corpus operator to a full table in a source directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``). Two of the
jobs need ``labels.parquet`` (``doc_id``, ``quality``) or ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.llm import neighbours, personal_data, secret_scan
from coplay.llm.language_model import score_documents, train_language_model
from coplay.llm.mixing import mix_sources
from coplay.llm.near_duplicates import near_duplicate_components
from coplay.llm.packing import SEQUENCE_TOKENS, pack_pieces
from coplay.llm.quality_classifier import classify_quality
from coplay.llm.quality_rules import apply_quality_rules
from coplay.llm.sharding import SHARD_BYTES, assign_shards, write_shards
from coplay.llm.spans import format_spans
from coplay.llm.tokens import tokenize_and_split
from coplay.sources.storage import (
    Folder,
    VersionedFolder,
    materialize,
    resolve_output_folder,
)


def packed_pieces(
    spark: SparkSession,
    source: str,
    *,
    max_tokens: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible and return each piece's position."""
    pieces = tokenize_and_split(
        _read_table(spark, source, "documents"), max_tokens, tokenizer_file
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability that each document is good from its text, source and language."""
    return classify_quality(
        _read_table(spark, source, "documents"), _read_table(spark, source, "labels")
    )


def quality_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with the quality rules, weighted by their agreement across the corpus."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = apply_quality_rules(_read_table(spark, source, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def source_mixture(
    spark: SparkSession, source: str, *, max_epochs: float = 4.0
) -> DataFrame:
    """Resample the corpus at the same size with more balanced sources, returning one row per document occurrence."""
    mixture_df = mix_sources(
        _read_table(spark, source, "documents"), max_epochs=max_epochs
    )
    return mixture_df.select("doc_id", "source", "epoch", "position", "source_weight")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents that share 75% of their five-word shingles, and keep one per group."""
    return near_duplicate_components(_read_table(spark, source, "documents"))


def document_shards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment."""
    assigned_df = assign_shards(_read_table(spark, source, "documents"), max_bytes)
    with VersionedFolder(
        resolve_output_folder(spark, output) / "shards"
    ).adding() as folder:
        return write_shards(assigned_df, folder).select(
            "doc_id", "shard", "depth", "n_bytes"
        )


def language_model_scores(
    spark: SparkSession, source: str, *, order: int = 2
) -> DataFrame:
    """Train an n-gram model with one seventh of the documents held out, then score all documents."""
    docs = _read_table(spark, source, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model = train_language_model(docs.filter(~held_out), order)
    train_tokens = (
        F.lit(model.scorer.smoothing.n_tokens).cast("long").alias("train_tokens")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Locate the emails, IP addresses, card and phone numbers in each document."""
    spans_df = personal_data.find_personal_data(
        _read_table(spark, source, "documents").select("doc_id", "text")
    )
    return _build_span_report(spans_df, personal_data.PII_KINDS)


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Locate the passwords, tokens and keys in each document."""
    spans_df = secret_scan.find_secrets(
        _read_table(spark, source, "documents").select("doc_id", "text")
    )
    return _build_span_report(spans_df, secret_scan.SECRET_KINDS)


def nearest_neighbours(
    spark: SparkSession, source: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours, by inner product, of embeddings whose id is a multiple of ``query_every``.

    ``measured_recall`` is the fraction of true neighbours retrieved for a sample of the queries.
    """
    index = neighbours.build_index(
        materialize(
            neighbours.select_valid_vectors(_read_table(spark, source, "embeddings"))
        )
    )
    queries_df = index.rows.filter(F.col("vec_id") % query_every == 0)
    recall_curve = index.recall_curve(queries_df, k)
    n_probes = neighbours.probes_for_recall(recall_curve)
    return index.search(queries_df, k, n_probes).withColumn(
        "measured_recall", F.lit(float(recall_curve[n_probes - 1]))
    )


def _read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, str(source)) / f"{name}.parquet").path)


def _build_span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a SHA-256 digest of the rule-matched spans, plus all spans formatted as text."""
    spans_df = found.select("doc_id", F.explode(F.array("spans")).alias("spans"))
    counts = {
        f"n_{kind}": f"bigint(size(filter(spans, s -> s.by_rule AND s.kind = '{kind}')))"
        for kind in kinds
    }
    digest = F.sha2(format_spans(F.filter("spans", lambda span: span.by_rule)), 256)
    return spans_df.select(
        "doc_id",
        *alias_columns(
            **counts, base_sha256=digest, spans=format_spans(spans_df.spans)
        ),
    )
