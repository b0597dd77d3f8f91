"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that deduplication cannot keep a low-quality copy. PII is masked
before source mixing upsamples any document, and tokens are counted only once the text is final.

    spark-submit corpus_pipeline.py SOURCE OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.functions.expressions import quoted
from coplay.llm.mixing import mix_sources
from coplay.llm.near_duplicates import drop_near_duplicates
from coplay.llm.packing import SEQUENCE_TOKENS, pack_pieces
from coplay.llm.personal_data import redact_personal_data
from coplay.llm.quality_rules import drop_low_quality
from coplay.llm.tokens import tokenize_and_split
from coplay.session import build_session
from coplay.sources.storage import (
    Folder,
    VersionedFolder,
    resolve_output_folder,
    scratch_scope,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the document with the smallest id."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every text and recompute ``n_chars`` if present. Null text stays null."""
    redacted = redact_personal_data(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per use of a document."""
    original_row = F.struct(*map(quoted, docs.columns)).alias("original")
    return mix_sources(docs.select("doc_id", "text", "source", original_row)).select(
        "original.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its pieces, each with its token ``ids``, into training sequences."""
    pieces = tokenize_and_split(docs, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    metadata_columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    )
    return pack_pieces(pieces).select(*metadata_columns, "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the packed pieces.

    Each stage is checkpointed as Parquet under ``output``, or in scratch space, and read back by
    the next stage. An interrupted run resumes after the last completed stage in that folder.
    """
    docs = spark.read.parquet((Folder(spark, str(sf_dir)) / "documents.parquet").path)
    output_root = resolve_output_folder(spark, output)
    for name, stage in STAGES:
        checkpoint = VersionedFolder(output_root / name)
        if not checkpoint.finished():
            with checkpoint.adding() as folder, scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(folder.path)
        docs = spark.read.parquet(checkpoint.latest().path)
    return docs


if __name__ == "__main__":
    source_folder, output_path = sys.argv[1:]
    run(build_session(), source_folder, output_path)
