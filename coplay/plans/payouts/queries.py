"""Jobs that compute participant payouts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay import DEFAULT_SEED
from coplay.cycles import CYCLE1, PILOT, Cycle
from coplay.functions.expressions import text_literal
from coplay.functions.text import country_of
from coplay.operators.games import scores
from coplay.operators.games.events import cycle_from_folder_sql
from coplay.operators.people import ledger, pilot
from coplay.operators.people.ledger import BATCH_SIZE, EXCHANGE_RATES, PayoutRates
from coplay.operators.people.questionnaire import PERSON_KEY
from coplay.operators.relational import lookup_join
from coplay.plans.study import ALL_FOLDERS, StudyContext
from coplay.session import run_concurrently
from coplay.sources.csv_files import publish_report
from coplay.sources.exports import LINE_KEY
from coplay.sources.ledger_files import LedgerFiles
from coplay.sources.storage import resolve_output_folder

ACTIONS = ("create", "update")


def final_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each player's final score per session. The timed game is scored by speed."""
    events = StudyContext(spark, source).events(ALL_FOLDERS, scores.SCORE_FIELDS)
    return scores.get_final_scores(events).select(
        "folder", "session", "pid", "score", "experiment"
    )


def player_game_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate paid plays and points by player and game across all sessions of a study cycle."""
    return _compute_player_totals(StudyContext(spark, source))


def valid_survey_completes(spark: SparkSession, source: str) -> DataFrame:
    """Return the survey responses eligible for payment, with corrected panel IDs and country."""
    study = StudyContext(spark, source)
    return ledger.filter_payable_responses(
        study["intake_survey"], study["staff_edits"], study.cycle
    )


def payout_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    action: str = "create",
    convert_currency: bool = True,
    rates: str = "",
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create the cycle's payout files in ``output``, or apply staff corrections to existing ones.

    ``rates`` overrides the dollar rate for ``questionnaire``, ``network_play``, ``group_play``, ``point``
    or ``extra_play``, e.g. ``questionnaire=3,point=0.002``.
    """
    if action not in ACTIONS:
        raise ValueError(
            f"unknown action {action!r}; choose one of {', '.join(ACTIONS)}"
        )
    study = StudyContext(spark, source)
    cycle = study.cycle
    if cycle.name == PILOT.name:
        if action == "update":
            raise ValueError("the pilot's ledger takes no corrections")
        return pilot_payout_ledger(
            spark, source, output, rates=rates, batch_size=batch_size, seed=seed
        )

    payable_responses = ledger.filter_payable_responses(
        study["intake_survey"], study["staff_edits"], cycle
    )
    ledger_files = LedgerFiles(resolve_output_folder(spark, output), cycle)
    if action == "update":
        return ledger_files.save(
            ledger.with_extra_plays(
                ledger_files.load(), study["staff_edits"], cycle, _parse_rates(rates)
            )
        )
    payees = ledger.aggregate_payees(
        payable_responses, study.crosswalk, _compute_player_totals(study, cycle)
    )
    payments = ledger.compute_payments(
        payees, cycle, EXCHANGE_RATES if convert_currency else None, _parse_rates(rates)
    )
    batched_payments = ledger.assign_batches(
        payments, [PERSON_KEY], seed, cycle, size=batch_size
    )
    return ledger_files.save(
        ledger.format_for_payout(batched_payments).select(
            *ledger.get_payout_columns(cycle)
        )
    )


def payout_ledger_create(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each participant's payout in their currency and write batch files per country."""
    return payout_ledger(spark, source, output, action="create")


def payout_ledger_update(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Merge staff-granted extra plays into the stored ledger, creating the ledger if it is missing."""
    folder = resolve_output_folder(spark, output)
    if not LedgerFiles(folder, CYCLE1).exists():
        payout_ledger(spark, source, folder.path, action="create")
    return payout_ledger(spark, source, folder.path, action="update")


def pilot_payout_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rates: str = "",
    batch_size: int = BATCH_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute payouts for pilot respondents, joined to players by name, and write them as CSV."""
    study = StudyContext(spark, source)
    cycle = study.cycle if study.cycle.name == PILOT.name else PILOT
    records, player_totals = run_concurrently(
        spark,
        lambda: pilot.parse_pilot_records(
            study["pilot_files"], [*pilot.RESPONSE_EXPORT_TYPES, "roster"]
        ),
        lambda: _compute_player_totals(study, cycle),
    )
    payable_responses = (
        pilot.harmonize_responses(records)
        .filter(ledger.is_payable(cycle) & F.col(pilot.PILOT_PERSON_KEY).isNotNull())
        .withColumnsRenamed(
            {pilot.PILOT_PERSON_KEY: PERSON_KEY, "email": "receiver_email"}
        )
        .withColumn("country", country_of(PERSON_KEY))
    )
    linked_responses = pilot.link_by_name(payable_responses, records)
    payees = lookup_join(
        linked_responses,
        player_totals.withColumnRenamed("pid", "bb_id"),
        ["bb_id"],
        "left",
    )
    payments = ledger.compute_payments(payees, cycle, rates=_parse_rates(rates))
    batched_payments = ledger.assign_batches(
        payments, [*LINE_KEY, "bb_id"], seed, cycle, per_country=False, size=batch_size
    )
    payouts = ledger.format_for_payout(batched_payments).select(
        *ledger.get_payout_columns(cycle), "bb_id"
    )
    return publish_report(
        payouts, resolve_output_folder(spark, output), "ledger_pilot"
    ).select(
        F.col(PERSON_KEY).alias(pilot.PILOT_PERSON_KEY),
        "bb_id",
        "receiver_email",
        *cycle.components,
        "value",
        "batch_id",
        "item_id",
    )


def _compute_player_totals(study: StudyContext, only: Cycle | None = None) -> DataFrame:
    main_cycle = CYCLE1 if study.cycle == PILOT else study.cycle
    folder_filter = (
        f"{cycle_from_folder_sql(main_cycle)} = {text_literal(only.name)}"
        if only
        else ALL_FOLDERS
    )
    events = study.events(folder_filter, scores.STARTER_FIELDS, scores.SCORE_FIELDS)
    return scores.compute_player_totals(
        events, study.source.dedup_across_sessions, main_cycle
    )


def _parse_rates(overrides: str) -> PayoutRates:
    pairs = (setting.split("=") for setting in overrides.split(",") if setting)
    return PayoutRates(**{name.strip(): Decimal(amount) for name, amount in pairs})
