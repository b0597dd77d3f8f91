"""Intake questionnaire schema, psychological scale scoring and drop-off flags."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.rows import count_non_null, reverse_code, row_mean, row_sum
from coplay.functions.times import elapsed_time
from coplay.operators.relational import collect_bounded, keep_first, require_columns

PERSON_KEY = "external_data_reference"


def _build_item_names(name: str, numbers: Iterable[int]) -> tuple[str, ...]:
    return tuple(f"{name}_{number}" for number in numbers)


CONSENT_ITEM = "q3"
CLOSING_ITEM = "q39"
SCALE_ITEMS = (
    *_build_item_names("q6", range(1, 11)),
    *_build_item_names("q7", range(1, 17)),
    *_build_item_names("q8", range(1, 15)),
    *_build_item_names("q9", range(1, 17)),
)
BACKGROUND_ITEMS = (
    *(f"q{number}" for number in range(11, 32)),
    *_build_item_names("q32", range(1, 4)),
    *(f"q{number}" for number in range(33, 39)),
)
FUNNEL_ITEMS = SCALE_ITEMS + BACKGROUND_ITEMS
QUESTIONS = (CONSENT_ITEM, *FUNNEL_ITEMS, CLOSING_ITEM)


@dataclass(frozen=True)
class Scale:
    """A scale scored as the sum or mean of its ``items`` and reverse-coded ``reversed_items``."""

    name: str
    items: tuple[str, ...]
    reversed_items: tuple[str, ...] = ()
    averaged: bool = False
    top: int = 7


# The scoring keys of the published instruments: the ten-item personality inventory, social
# dominance orientation, communal orientation, and individualism and collectivism.
SCALES = (
    Scale("tipi_extraversion", ("q6_1",), ("q6_6",), averaged=True),
    Scale("tipi_agreeableness", ("q6_7",), ("q6_2",), averaged=True),
    Scale("tipi_conscientiousness", ("q6_3",), ("q6_8",), averaged=True),
    Scale("tipi_emot_stability", ("q6_9",), ("q6_4",), averaged=True),
    Scale("tipi_open_experiences", ("q6_5",), ("q6_10",), averaged=True),
    Scale(
        "soc_dom_orient",
        _build_item_names("q7", range(1, 9)),
        _build_item_names("q7", range(9, 17)),
        averaged=True,
    ),
    Scale(
        "comm_orient_scale",
        _build_item_names("q8", (1, 2, 5, 7, 8, 11, 14)),
        _build_item_names("q8", (3, 4, 6, 9, 10, 12, 13)),
    ),
    Scale("horiz_indiv", _build_item_names("q9", range(1, 5))),
    Scale("vert_indiv", _build_item_names("q9", range(5, 9))),
    Scale("horiz_collect", _build_item_names("q9", range(9, 13))),
    Scale("vert_collect", _build_item_names("q9", range(13, 17))),
)
SCALE_NAMES = tuple(scale.name for scale in SCALES)

# The traits that are screened as predictors of cooperation.
CONTINUOUS_TRAITS = ("q11", "q25", "q26", "q34", "q35", "q37", *SCALE_NAMES)
CATEGORICAL_TRAITS = ("q12", "q13", "q14", "q17", "q22", "q23", "q24", "q27", "q29")


@dataclass(frozen=True)
class Codebook:
    """Verbose names and answer texts by question label. An answer's code is its one-based position."""

    verbose_names: dict[str, str]
    answers: dict[str, list[str | None]]

    @classmethod
    def of(cls, codebook_df: DataFrame, labels: Sequence[str]) -> Codebook:
        """Collect the entries for the given questions to the driver, expecting at most one per question."""
        filtered = codebook_df.filter(F.col("label").isin(*labels))
        entries = collect_bounded(filtered, len(labels), "codebook entries")
        return cls(
            {entry.label: entry.verbose_name for entry in entries},
            {
                entry.label: entry.answers
                for entry in entries
                if entry.answers is not None
            },
        )

    def codes(self, label: str) -> dict[str, int] | None:
        """Map each of a question's answer texts to its first code, or return None for a free-form question."""
        if label not in self.answers:
            return None
        return {
            text: self.answers[label].index(text) + 1
            for text in self.answers[label]
            if text
        }

    def rename(self, responses: DataFrame) -> DataFrame:
        """Rename question columns to their verbose names, leaving other columns unchanged."""
        return responses.toDF(
            *[self.verbose_names.get(name, name) for name in responses.columns]
        )


def score_scales(responses: DataFrame, scales: Sequence[Scale] = SCALES) -> DataFrame:
    """Add scale scores and reverse-coded ``<item>_rev`` columns. A score is null if any of its items is null."""
    items = [item for scale in scales for item in scale.items + scale.reversed_items]
    require_columns(responses, items, "the questionnaire")
    reverse_coded = {
        f"{item}_rev": reverse_code(item, scale.top)
        for scale in scales
        for item in scale.reversed_items
    }
    scores = {
        scale.name: (row_mean if scale.averaged else row_sum)(
            [*scale.items, *(f"{item}_rev" for item in scale.reversed_items)]
        )
        for scale in scales
    }
    return responses.withColumns(reverse_coded).withColumns(scores)


def get_first_valid_responses(responses: DataFrame) -> DataFrame:
    """Return each person's first response with its duration, dropping people whose first response was a test."""
    responses_with_id = responses.filter(F.col(PERSON_KEY).isNotNull())
    return (
        keep_first(
            responses_with_id,
            [PERSON_KEY],
            [F.asc_nulls_last("start_date"), "response_id"],
        )
        .filter("status = 0")
        .withColumn("survey_minutes", elapsed_time("start_date", "end_date", "minute"))
    )


def with_stop_flags(
    responses: DataFrame, completion_threshold: float = 0.9
) -> DataFrame:
    """Flag the stage where each respondent dropped off. A flag is null if its stage was never reached."""
    first_item = FUNNEL_ITEMS[0]
    min_answered = completion_threshold * len(FUNNEL_ITEMS)
    return responses.withColumn("answered", count_non_null(FUNNEL_ITEMS)).selectExpr(
        "*",
        f"int({CONSENT_ITEM} IS NULL) AS stop_prior_to_consent",
        f"if({CONSENT_ITEM} IS NULL, NULL, int({first_item} IS NULL)) AS stop_at_consent",
        f"if({first_item} IS NULL, NULL, int(answered < {min_answered})) AS stop_at_other_point",
        f"int({CLOSING_ITEM} IS NOT NULL) AS completed_empanelment",
    )
