"""Detect and redact emails, IP addresses, card and phone numbers using only DataFrame functions.

Candidate generators produce many false positives. Candidates that pass a strict rule, such as the
Luhn check, are always accepted. Boosted trees classify the rest by format and surrounding words,
which catches spelled-out addresses, IPv6, national phone formats and mistyped cards while rejecting
dates, prices and order numbers. The scan is a single projection with no Python UDFs or shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import nested_literal, alias_columns
from coplay.llm.boosting import BoostedTrees, fit_boosted_trees, threshold_for_precision
from coplay.llm.columns import unpack_rows, pack_row
from coplay.llm.personal_data_candidates import PII_KINDS, generate_candidate_spans
from coplay.llm.personal_data_examples import generate_labeled_examples
from coplay.llm.spans import mask_spans, drop_nested_spans
from coplay.llm.words import text_or_empty

# One in N_FOLDS labelled texts is held out to calibrate the model.
N_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees and the minimum probability for accepting a span of each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def train_span_model(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Train a model on ``text`` and ground-truth ``spans``, an array of ``kind``, ``start`` and ``end``.

    A candidate is labelled positive if it exactly matches a ground-truth span. The model is fitted on
    a deterministic sample of at most ``max_candidates`` candidates. Those from held-out texts are used
    to calibrate it and to pick the lowest threshold per kind that meets the target ``precision``.
    """
    candidates_df = examples.select(
        F.col("spans").alias("truth"),
        F.xxhash64("text").alias("draw"),
        F.inline(generate_candidate_spans(text_or_empty())),
    )
    sample_df = candidates_df.orderBy(F.xxhash64("draw", "start", "end", "kind")).limit(
        max_candidates
    )
    label_sql = "coalesce(exists(truth, t -> (t.kind, t.start, t.end) = (kind, start, end)), false)"
    rows = sample_df.select(
        "kind",
        "features",
        *alias_columns(label=label_sql, held_out=f"draw % {N_FOLDS} = 0"),
    ).collect()

    feature_names = candidates_df.schema["features"].dataType.names
    features = np.array([row.features for row in rows], float).reshape(
        -1, len(feature_names)
    )
    kinds = np.array([row.kind for row in rows], str)
    labels, held_out = (
        np.array([row[name] for row in rows], bool) for name in ("label", "held_out")
    )
    trees = fit_boosted_trees(feature_names, features[~held_out], labels[~held_out])
    trees = trees.calibrated(features[held_out], labels[held_out])

    def select_threshold(kind: str) -> float:
        mask = held_out & (kinds == kind)
        return threshold_for_precision(
            trees.probabilities(features[mask]), labels[mask], precision
        )

    return SpanModel(trees, {kind: select_threshold(kind) for kind in PII_KINDS})


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add ``spans``: an array of ``kind``, ``start``, ``end``, ``by_rule`` and ``probability``.

    Spans are sorted by start, then by kind in :data:`PII_KINDS` order. Null or empty text has no spans.
    Rows are scanned independently, so ids and duplicates have no effect, and empty input returns an
    empty result. Other columns are preserved, except that an existing ``spans`` column is replaced.
    If ``model`` is omitted, one is trained on :func:`generate_labeled_examples`.
    """
    return unpack_rows(_detect_spans(docs, model), "spans")


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span in ``text`` with a mask such as ``[EMAIL]``, leaving everything else unchanged."""
    redacted_row = F.col("row").withField(
        "text", mask_spans(F.col("row.text"), F.col("spans"))
    )
    return _detect_spans(docs, model).select(F.inline(F.array(redacted_row)))


def _detect_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    model = model or train_span_model(generate_labeled_examples(docs.sparkSession))
    thresholds = nested_literal(dict(model.thresholds), "map<string, double>")

    def is_accepted(span: Column) -> Column:
        return span.by_rule | (span.probability >= thresholds[span.kind])

    probability_sql = (
        f"1 / (1 + exp(-({model.trees.sql('p.features.')}))) AS probability"
    )
    scored_spans = F.expr(
        f"transform(proposals, p -> struct(p.kind, p.start, p.end, p.by_rule, {probability_sql}))"
    )
    candidates_df = docs.select(
        pack_row(docs), generate_candidate_spans(text_or_empty()).alias("proposals")
    )
    return candidates_df.select(
        "row",
        drop_nested_spans(F.filter(scored_spans, is_accepted), PII_KINDS).alias(
            "spans"
        ),
    )
