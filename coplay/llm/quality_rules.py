"""Filter documents by quality with weak supervision, using only DataFrame functions.

Each rule votes for or against a document, or abstains. No labels are required: rule accuracies are
learned by expectation-maximisation from how the rules agree across the whole corpus (Dawid and
Skene, 1979; Ratner et al., 2016). A good document can therefore fail one rule and still be kept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.llm.columns import broadcast_if_small, sigmoid
from coplay.llm.text_statistics import ratio_columns, text_statistics
from coplay.llm.words import text_or_empty
from coplay.sources.storage import materialize, materialize_result

# Prior for both rule accuracy and the fraction of good documents: 8 out of 10 pseudo-observations.
PRIOR_SHARE, PRIOR_WEIGHT = 0.8, 10.0
# Clip accuracies so that a rule's weight is never negative and no single rule can override all the others.
ACCURACY_RANGE = (0.5, 0.995)
TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A labelling function defined by SQL predicates on text counts and ratios. Abstains if neither matches."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


QUALITY_RULES = (
    QualityRule("length", bad="n_words < 50"),
    QualityRule("word_length", bad="word_length NOT BETWEEN 2.5 AND 12"),
    QualityRule("symbols", bad="symbols_per_word > 0.1"),
    QualityRule("capitals", bad="capital_share > 0.4"),
    QualityRule("repeated_words", bad="repeat_share > 0.4"),
    QualityRule("repeated_lines", bad="dup_line_share > 0.3"),
    QualityRule(
        "stop_words", bad="stop_word_share < 0.05", good="stop_word_share > 0.12"
    ),
    QualityRule("letters", bad="letter_share < 0.87", good="letter_share > 0.92"),
    QualityRule(
        "sentences", bad="ended_line_share < 0.3", good="ended_line_share > 0.9"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and the accuracy of each rule when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        """Return the posterior log odds that a document is good, given a vote pattern or a column of them."""
        weighted_votes = (
            votes[rule_idx] * _logit(accuracy)
            for rule_idx, accuracy in enumerate(self.accuracies)
        )
        return sum(weighted_votes, _logit(self.good_share))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count for each vote pattern."""
    model = LabelModel(PRIOR_SHARE, (PRIOR_SHARE,) * n_rules)
    while True:
        updated = _run_em_step(model, pattern_counts)
        delta = math.dist(
            (model.good_share, *model.accuracies),
            (updated.good_share, *updated.accuracies),
        )
        if delta < TOLERANCE:
            return updated
        model = updated


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return the text statistics, ``votes``, ``quality`` and ``kept`` flag for each input row.

    ``base_failed`` flags texts that are rejected regardless of votes for being too short or repetitive,
    including null and empty ones. Other texts are ``kept`` if ``quality``, the posterior probability
    of being good, is at least ``min_probability``. The decision depends only on the text, identified
    by ``text_hash``, so ids may be null or duplicated. Only ``doc_id`` and ``text`` are read, and
    empty input returns an empty result.
    """
    hashed_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        text_statistics(text_or_empty()),
    )
    stats_df = materialize(hashed_df, "text-statistics")
    votes = F.array(*[rule.vote() for rule in rules]).alias("votes")
    votes_df = stats_df.withColumns(ratio_columns()).select(*stats_df.columns, votes)
    # Safe to collect: there are at most 3 ** len(rules) vote patterns, regardless of corpus size.
    pattern_counts = {
        tuple(row.votes): row["count"]
        for row in sorted(votes_df.groupBy("votes").count().collect())
    }
    quality = sigmoid(
        fit_label_model(pattern_counts, len(rules)).log_odds(F.col("votes"))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return votes_df.withColumns(
        {
            "quality": quality,
            "base_failed": base_failed,
            "kept": ~base_failed & (quality >= min_probability),
        }
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`apply_quality_rules` keeps, with all columns unchanged."""

    def find_rejected_keys() -> DataFrame:
        return (
            apply_quality_rules(docs, **options)
            .filter("NOT kept")
            .select("text_hash", "doc_id")
            .distinct()
        )

    rejected_df = broadcast_if_small(
        materialize_result(docs.sparkSession, find_rejected_keys, "rejected")
    )
    same_text = F.xxhash64(docs["text"]) == rejected_df["text_hash"]
    return docs.join(
        rejected_df,
        same_text & docs["doc_id"].eqNullSafe(rejected_df["doc_id"]),
        "left_anti",
    )


def _run_em_step(
    model: LabelModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> LabelModel:
    expected_good = {
        votes: n / (1 + math.exp(-model.log_odds(votes)))
        for votes, n in pattern_counts.items()
    }

    def estimate_accuracy(rule_idx: int) -> float:
        covered = {votes: n for votes, n in pattern_counts.items() if votes[rule_idx]}
        n_correct = sum(
            expected_good[votes] if votes[rule_idx] > 0 else n - expected_good[votes]
            for votes, n in covered.items()
        )
        return min(
            max(_smoothed_rate(n_correct, sum(covered.values())), ACCURACY_RANGE[0]),
            ACCURACY_RANGE[1],
        )

    good_share = _smoothed_rate(
        sum(expected_good.values()), sum(pattern_counts.values())
    )
    return LabelModel(
        good_share, tuple(map(estimate_accuracy, range(len(model.accuracies))))
    )


def _smoothed_rate(successes: float, trials: float) -> float:
    return (successes + PRIOR_SHARE * PRIOR_WEIGHT) / (trials + PRIOR_WEIGHT)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
