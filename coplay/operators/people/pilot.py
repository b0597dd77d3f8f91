"""Pilot study transformations. Responses come from separate exports and are linked to players by name."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.casts import number, whole_number
from coplay.functions.expressions import nested_literal, alias_columns
from coplay.functions.text import clean_id, split_name
from coplay.functions.times import days_since_gregorian_second, parse_export_timestamp
from coplay.operators.games.participation import pivot_latest_sessions
from coplay.operators.people.questionnaire import (
    QUESTIONS,
    SCALE_ITEMS,
    Codebook,
    score_scales,
    with_stop_flags,
)
from coplay.operators.relational import append, keep_first, lookup_join
from coplay.sources.exports import LINE_KEY, read_records
from coplay.sources.storage import materialize

PILOT_PERSON_KEY = "external_reference"
RESPONSE_EXPORT_TYPES = ("completes", "breakoffs")
ALL_EXPORT_TYPES = (*RESPONSE_EXPORT_TYPES, "schedule", "roster", "extra", "panel")

# Maps each agreement flag column to the label of its evening time slot.
SLOT_LABELS = {"agreed_exp1": "8pm", "agreed_exp2": "9pm", "agreed_exp3": "10pm"}

PILOT_END = datetime(2017, 7, 12)
PILOT_COMPLETE_SHARE = 0.95
PILOT_GAMES = (1, 2, 3)

_NAME_KEY = ["last_name", "first_name"]
_COLUMNS = (
    "response_id external_reference email start_date end_date finished status last_name first_name "
    "name userid q1 demo_gender demo_age membership_start"
).split()


def parse_pilot_records(
    lines: DataFrame, export_types: Sequence[str], with_answers: bool = False
) -> DataFrame:
    """Parse records of the given export types and materialize them for reuse downstream."""
    records = read_records(
        lines, export_types, _COLUMNS, QUESTIONS if with_answers else ()
    )
    return materialize(records, "pilot-records")


def harmonize_responses(
    records: DataFrame, codebook: Codebook | None = None
) -> DataFrame:
    """Normalize complete and partial responses to a common schema.

    If a codebook is given, add a column of answer codes per question. Complete responses store answer
    text that must be encoded, while partial responses already store codes.
    """
    is_complete = F.col("kind") == "completes"
    last_name, first_name = split_name("name")
    metadata_cols = alias_columns(
        source=F.when(is_complete, "complete").otherwise("partial"),
        response_id="response_id",
        external_reference=PILOT_PERSON_KEY,
        email="email",
        start_date=parse_export_timestamp("start_date"),
        end_date=parse_export_timestamp("end_date"),
        finished=whole_number("finished"),
        status=F.when(is_complete, whole_number("status")),
        last_name=F.when(is_complete, F.col("last_name")).otherwise(last_name),
        first_name=F.when(is_complete, F.col("first_name")).otherwise(first_name),
    )
    responses = records.filter(F.col("kind").isin(*RESPONSE_EXPORT_TYPES))
    if codebook is None:
        return responses.select(*LINE_KEY, *metadata_cols)

    def encode_answer(text: Column, code_map: Column) -> Column:
        return F.when(is_complete & code_map.isNotNull(), code_map[text]).otherwise(
            whole_number(text)
        )

    code_maps = nested_literal(
        [codebook.codes(label) for label in QUESTIONS], "array<map<string, int>>"
    )
    encoded = responses.select(
        *LINE_KEY,
        *metadata_cols,
        F.zip_with("answers", code_maps, encode_answer).alias("codes"),
    )
    question_cols = [
        f"codes[{index}] AS {label}" for index, label in enumerate(QUESTIONS)
    ]
    return encoded.selectExpr("*", *question_cols).drop("codes")


def apply_codebook_labels(responses: DataFrame, codebook: Codebook) -> DataFrame:
    """Decode answers to text, except for scale items, and rename questions to their verbose names."""
    labels = [
        label
        for label in QUESTIONS
        if label in codebook.answers and label not in SCALE_ITEMS
    ]
    choices = nested_literal(
        [codebook.answers[label] for label in labels], "array<array<string>>"
    )
    answer_texts = {
        label: F.expr(f"get(_choices[{index}], {label} - 1)")
        for index, label in enumerate(labels)
    }
    decoded = (
        responses.withColumn("_choices", choices)
        .withColumns(answer_texts)
        .drop("_choices")
    )
    return codebook.rename(decoded)


def link_by_name(responses: DataFrame, records: DataFrame) -> DataFrame:
    """Left join responses to the roster by name, producing one row per matching player id (``bb_id``)."""
    roster = (
        records.filter("kind = 'roster'")
        .select(*_NAME_KEY, clean_id("userid").alias("bb_id"))
        .dropna()
        .distinct()
    )
    match_counts = roster.groupBy(*_NAME_KEY).agg(*alias_columns(n_matches="count(*)"))
    responses_with_counts = lookup_join(
        responses, match_counts, _NAME_KEY, "left"
    ).fillna(0, ["n_matches"])
    return lookup_join(responses_with_counts, roster, _NAME_KEY, "left")


def extract_slot_answers(records: DataFrame) -> DataFrame:
    """Return each scheduling response with flags for whether it was answered and which slots were selected."""
    selected_slots = F.col("q1")
    return records.filter("kind = 'schedule'").select(
        *alias_columns(
            external_reference=PILOT_PERSON_KEY,
            schedule_response_id="response_id",
            completed_experiment_survey=selected_slots.isNotNull().cast("int"),
            **{
                flag: selected_slots.contains(label).cast("int")
                for flag, label in SLOT_LABELS.items()
            },
        )
    )


def join_slot_answers(records: DataFrame) -> DataFrame:
    """Left join complete responses to the same person's scheduling answers."""
    completed = (
        harmonize_responses(records)
        .filter("source = 'complete'")
        .select("response_id", PILOT_PERSON_KEY)
    )
    slot_answers = extract_slot_answers(records)
    return lookup_join(completed, slot_answers, [PILOT_PERSON_KEY], "left").select(
        "response_id", *slot_answers.columns
    )


def build_attrition_table(
    records: DataFrame, codebook: Codebook, summaries: DataFrame
) -> DataFrame:
    """Build a wide table of linked responses, non-responding invitees and panel members, and unlinked players.

    ``summaries`` has one row per pilot session and player. Human player ids start with a digit.
    """
    responses = with_stop_flags(
        score_scales(harmonize_responses(records, codebook)), PILOT_COMPLETE_SHARE
    )
    linked_responses = link_by_name(responses, records).drop("n_matches")
    person_attributes = _build_person_attributes(records)
    player_totals = summaries.groupBy(F.col("pid").alias("bb_id")).agg(
        *alias_columns(n_logins="count(logged_in)", best_score="max(end_score)")
    )
    players = player_totals.join(pivot_latest_sessions(summaries, PILOT_GAMES), "bb_id")

    non_respondents = person_attributes.filter("listed_as IS NOT NULL").join(
        harmonize_responses(records).select(PILOT_PERSON_KEY).distinct(),
        PILOT_PERSON_KEY,
        "left_anti",
    )
    unlinked_players = player_totals.filter(F.col("bb_id").rlike("^[0-9]")).join(
        linked_responses.select("bb_id").distinct(), "bb_id", "left_anti"
    )
    population = append(
        linked_responses,
        non_respondents.selectExpr(PILOT_PERSON_KEY, "listed_as AS source"),
        unlinked_players.selectExpr("bb_id", "'bb' AS source"),
    )
    enriched = lookup_join(population, person_attributes, [PILOT_PERSON_KEY], "left")
    return (
        lookup_join(enriched, players, ["bb_id"], "left")
        .withColumns(
            {
                "sample_allocation": F.expr("if(listed_as = 'dist1k', 1, 2)"),
                "n_logins": F.expr("coalesce(n_logins, 0)"),
            }
        )
        .drop("listed_as")
    )


def _build_person_attributes(records: DataFrame) -> DataFrame:
    """Merge the invitation list, panel records and scheduling answers into one row per person."""
    invitees = records.filter("kind = 'extra'").selectExpr(
        PILOT_PERSON_KEY, "'dist1k' AS listed_as"
    )
    panel = records.filter("kind = 'panel'").select(
        *alias_columns(
            external_reference=PILOT_PERSON_KEY,
            listed_as="'panel'",
            panel_demo_gender="demo_gender",
            panel_demo_age=whole_number("demo_age"),
            days_with_panel=days_since_gregorian_second(
                number("membership_start"), PILOT_END
            ),
        )
    )
    earliest_memberships = keep_first(
        panel,
        [PILOT_PERSON_KEY],
        [F.desc_nulls_last("days_with_panel"), "panel_demo_gender", "panel_demo_age"],
    )
    combined = append(
        invitees,
        earliest_memberships,
        extract_slot_answers(records).drop("schedule_response_id"),
    )
    attribute_cols = [
        name for name in combined.columns if name not in (PILOT_PERSON_KEY, "listed_as")
    ]
    return (
        combined.filter(F.col(PILOT_PERSON_KEY).isNotNull())
        .groupBy(PILOT_PERSON_KEY)
        .agg(
            *alias_columns(
                listed_as="min(listed_as)",
                **{name: f"max({name})" for name in attribute_cols},
            )
        )
    )
