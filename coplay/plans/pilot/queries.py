"""Jobs that process the raw pilot exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.cycles import PILOT
from coplay.functions.rows import count_non_null
from coplay.operators.games.events import cycle_filter_sql
from coplay.operators.games.participation import (
    LATENCY_FIELDS,
    SUMMARY_FIELDS,
    build_session_summaries,
)
from coplay.operators.people import pilot
from coplay.operators.people.questionnaire import FUNNEL_ITEMS, QUESTIONS, Codebook
from coplay.plans.study import StudyContext
from coplay.session import run_concurrently
from coplay.sources import exports
from coplay.sources.csv_files import publish_report, write_csv
from coplay.sources.storage import materialize, resolve_output_folder

# One question per coding scheme, which is enough to spot-check a harmonized response.
SPOT_CHECK_QUESTIONS = ("q3", "q6_1", "q9_1", "q11", "q22", "q39")


def pilot_file_cells(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse all exports into a long-format table with one row per cell.

    Malformed lines are quarantined, and exports missing the end-of-metadata marker are reported.
    """
    lines = StudyContext(spark, source)["pilot_files"]
    layouts = materialize(exports.infer_file_layouts(lines), "layouts")
    parsed_lines = exports.parse_data_lines(lines, layouts)
    folder = resolve_output_folder(spark, output)
    write_csv(exports.get_rejected_lines(parsed_lines), folder, "refused_lines")
    write_csv(
        exports.find_files_missing_marker(layouts), folder, "exports_without_marker"
    )
    return exports.explode_cells(parsed_lines)


def pilot_survey_harmonized(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Harmonize complete and partial responses into one schema, and write all answers as CSV."""
    study = StudyContext(spark, source)
    codebook = Codebook.of(study["codebook"], QUESTIONS)
    records = pilot.parse_pilot_records(
        study["pilot_files"], pilot.RESPONSE_EXPORT_TYPES, with_answers=True
    )
    responses = materialize(
        pilot.harmonize_responses(records, codebook), "pilot-responses"
    )
    write_csv(
        pilot.apply_codebook_labels(responses, codebook),
        resolve_output_folder(spark, output),
        "pilot_responses",
    )
    metadata_cols = [
        name for name in responses.columns if name not in ("start_date", *QUESTIONS)
    ]
    return responses.select(
        *metadata_cols,
        *SPOT_CHECK_QUESTIONS,
        count_non_null(FUNNEL_ITEMS).alias("n_answered"),
    )


def pilot_name_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    """Join responses to player IDs by name, with a match count to identify ambiguous names."""
    records = pilot.parse_pilot_records(
        StudyContext(spark, source)["pilot_files"],
        [*pilot.RESPONSE_EXPORT_TYPES, "roster"],
    )
    linked_responses = pilot.link_by_name(pilot.harmonize_responses(records), records)
    return linked_responses.select(*exports.LINE_KEY, "bb_id", "n_matches")


def pilot_slot_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Report which respondents answered the scheduling survey and which time slots they accepted."""
    records = pilot.parse_pilot_records(
        StudyContext(spark, source)["pilot_files"], ["completes", "schedule"]
    )
    return pilot.join_slot_answers(records)


def pilot_respondent_master(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the pilot attrition table of respondents, other invitees, panel members and unmatched players.

    The CSV output also includes answers, scales, time slots, demographics and game summaries.
    """
    study = StudyContext(spark, source)
    records, codebook, game_summaries = run_concurrently(
        spark,
        lambda: pilot.parse_pilot_records(
            study["pilot_files"], pilot.ALL_EXPORT_TYPES, with_answers=True
        ),
        lambda: Codebook.of(study["codebook"], QUESTIONS),
        lambda: _build_game_summaries(study),
    )
    attrition = codebook.rename(
        pilot.build_attrition_table(records, codebook, game_summaries)
    )
    return publish_report(
        attrition, resolve_output_folder(spark, output), "pilot_respondents"
    ).select(
        "source",
        "response_id",
        pilot.PILOT_PERSON_KEY,
        "bb_id",
        "sample_allocation",
        "days_with_panel",
        "stop_at_other_point",
        "completed_empanelment",
        "n_logins",
        "best_score",
    )


def _build_game_summaries(study: StudyContext) -> DataFrame:
    events = study.events(cycle_filter_sql(PILOT), *SUMMARY_FIELDS, LATENCY_FIELDS)
    return materialize(build_session_summaries(events), "pilot-games")
