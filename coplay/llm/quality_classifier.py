"""Classify document quality from text features and a hierarchical empirical Bayes prior on the site.

Boosted trees map text statistics to a log-likelihood ratio, which updates a prior: the fraction of
good documents under the same path. That fraction is shrunk towards the host's, and the host's towards
the corpus mean, with the amount of shrinkage estimated from how similar the sites are. A site with
three pages therefore stays close to its parent's estimate, while one with a million relies on its own data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay import DEFAULT_SEED
from coplay.functions.expressions import ColumnOrName, column, alias_columns
from coplay.llm.boosting import fit_boosted_trees
from coplay.llm.columns import broadcast_if_small, sample_by_hash, logit, sigmoid
from coplay.llm.text_statistics import RATIOS, ratio_columns, text_statistics
from coplay.llm.words import text_or_empty
from coplay.operators.relational import lookup_join
from coplay.sources.storage import materialize, materialize_result

FEATURES = ("n_words", *RATIOS)
# One in N_FOLDS labelled documents is held out to calibrate the classifier.
N_FOLDS = 5
# Bounds on the weight of the parent-level prior, as a pseudo-count of the site's own documents.
PRIOR_STRENGTH_RANGE = (1.0, 1e6)


def parse_url_levels(url: ColumnOrName) -> tuple[Column, Column]:
    """Return the host, without ``www.`` or ``m.``, and the first path directory; null for invalid URLs."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"\A(?:www|m)\.", ""
    )
    return host, F.regexp_extract(
        F.try_parse_url(url, F.lit("PATH")), r"\A/([^/]*)/", 1
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[ColumnOrName] = ("source", "lang"),
    min_probability: float = 0.5,
    max_training_rows: int = 50_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``doc_id``, ``text_quality``, ``site_quality``, ``quality`` and ``kept`` for each input row.

    ``levels`` defines the site hierarchy from the top down, e.g. the output of :func:`parse_url_levels`.
    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1; null labels and ids with conflicting labels are
    ignored. The classifier is fitted on a deterministic sample of at most ``max_training_rows`` labelled
    documents, while site statistics use all documents.

    A null level is treated as a regular site. Null or empty text is scored but never kept. Ids may be
    null or duplicated, and other columns are not read. With no labels, all probabilities are 0.5.
    Empty input returns an empty result.
    """
    level_cols = [
        F.coalesce(F.concat(F.lit("="), column(level).cast("string")), F.lit(""))
        for level in levels
    ]
    site_keys = F.array(
        *[F.xxhash64(*level_cols[: depth + 1]) for depth in range(len(level_cols))]
    ).cast("array<long>")

    def score_texts() -> DataFrame:
        stats_df = docs.select(
            "doc_id", site_keys.alias("sites"), text_statistics(text_or_empty())
        )
        features_df = stats_df.withColumns(ratio_columns()).select(
            "doc_id", "sites", *FEATURES
        )
        features_df = materialize(
            features_df.fillna(0.0, list(RATIOS)), "text-features"
        )
        log_odds, prior_log_odds = _fit_classifier(
            features_df, labels, max_training_rows, seed
        )
        scored_df = features_df.withColumn("log_odds", log_odds)
        scores = alias_columns(
            text_quality=sigmoid(scored_df.log_odds),
            evidence=scored_df.log_odds - prior_log_odds,
        )
        return scored_df.select("doc_id", "sites", "n_words", *scores)

    scored_df = with_site_quality(
        materialize_result(docs.sparkSession, score_texts, "text-quality"),
        len(level_cols),
    )
    quality = sigmoid(F.col("evidence") + logit(F.col("site_quality")))
    is_kept = (quality >= min_probability) & (F.col("n_words") > 0)
    return scored_df.select(
        "doc_id",
        "text_quality",
        "site_quality",
        *alias_columns(quality=quality, kept=is_kept),
    )


def with_site_quality(scored_df: DataFrame, n_levels: int) -> DataFrame:
    """Add ``site_quality``: the posterior fraction of good documents at the deepest level of ``sites``.

    Each level is a beta-binomial model whose prior mean comes from its parent level. Site sums exclude
    the document's own ``text_quality`` (leave-one-out), since it is already counted as evidence.
    """
    quality_sum, n_docs = scored_df.agg(F.sum("text_quality"), F.count("*")).first()
    scored_df = scored_df.withColumn(
        "site_quality", F.lit(((quality_sum or 0.0) + 1) / (n_docs + 2))
    )
    for level in range(n_levels):
        scored_df = scored_df.withColumn("site", F.col("sites")[level])
        aggregations = alias_columns(
            n="count(*)",
            good="sum(text_quality)",
            spread="var_pop(text_quality) * count(*)",
            expected="avg(site_quality)",
        )
        site_stats_df = materialize(
            scored_df.groupBy("site").agg(*aggregations), "sites"
        )
        prior_strength = _estimate_prior_strength(site_stats_df)
        leave_one_out_sum = F.col("good") - F.col("text_quality")
        posterior = (leave_one_out_sum + prior_strength * F.col("site_quality")) / (
            F.col("n") - 1 + prior_strength
        )
        scored_df = lookup_join(
            scored_df,
            broadcast_if_small(site_stats_df.select("site", "n", "good")),
            ["site"],
            "left",
        )
        clipped = F.least(F.greatest(posterior, F.lit(1e-9)), F.lit(1 - 1e-9))
        scored_df = scored_df.withColumn("site_quality", clipped).drop(
            "site", "n", "good"
        )
    return scored_df


def _estimate_prior_strength(site_stats_df: DataFrame) -> float:
    """Estimate the beta prior's strength, as a document pseudo-count, by the method of moments.

    Sites deviate from their parents by more than within-site variance explains. The larger this
    excess is relative to its maximum possible value, the weaker the parent's prior.
    """
    ss_between, ss_within, ss_max, n_sites, n_docs = site_stats_df.selectExpr(
        "sum(n * pow(good / n - expected, 2))",
        "sum(spread)",
        "sum(n * expected * (1 - expected))",
        "count(*)",
        "coalesce(sum(n), 0)",
    ).first()
    ss_excess = (
        ss_between - n_sites * ss_within / (n_docs - n_sites)
        if n_docs > n_sites
        else 0.0
    )
    return float(
        np.clip(
            ss_max / ss_excess - 1 if ss_excess > 0 else math.inf, *PRIOR_STRENGTH_RANGE
        )
    )


def _fit_classifier(
    features_df: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> tuple[Column, float]:
    """Fit the classifier and return the log odds that a text is good, and the label prior included in them."""
    valid_df = labels.select("doc_id", F.col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample_df = sample_by_hash(
        lookup_join(features_df.drop("sites"), consistent_df, ["doc_id"]),
        max_rows,
        "doc_id",
        seed,
    )
    table = sample_df.select(
        "label", F.pmod(F.hash("doc_id"), N_FOLDS), *FEATURES
    ).toArrow()
    targets, fold, *feature_arrays = (
        values.to_numpy().astype(float) for values in table.columns
    )
    features = np.column_stack(feature_arrays)
    held_out = fold == 0
    trees = fit_boosted_trees(
        FEATURES, features[~held_out], targets[~held_out], n_trees=30, depth=3
    )
    prior_log_odds = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    return (
        F.expr(trees.calibrated(features[held_out], targets[held_out]).sql()),
        prior_log_odds,
    )
