"""Jobs that build contact lists and measure invitation uptake."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from coplay import DEFAULT_SEED
from coplay.functions.casts import blank_to_null
from coplay.operators.games.events import cycle_filter_sql
from coplay.operators.people import recruitment
from coplay.operators.people.questionnaire import PERSON_KEY
from coplay.operators.relational import lookup_join
from coplay.plans.study import StudyContext
from coplay.session import run_concurrently
from coplay.sources.csv_files import publish_report, read_csv, write_csv
from coplay.sources.stages import StageStore
from coplay.sources.storage import (
    Folder,
    VersionedFolder,
    materialize,
    resolve_output_folder,
)

MASTER_LIST = "master.csv"
SMS_LIST = "sms.csv"
RECONTACT_LINKS = "recontact_links.csv"

PLACEHOLDER_PREFIX = "PH_24oct2017_"

_PHONE_LIST = "recontact_phones"
_PHONE_LIST_SCHEMA = f"first_name string, last_name string, email string, {PERSON_KEY} string, sms_phone_clean string"


def player_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    """Map each player ID to its panel ID, with the number of people who were sent the same link."""
    return StudyContext(spark, source).crosswalk


def invite_eligibility(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rule: str | None = None,
    deduct_nonstarts: bool = True,
) -> DataFrame:
    """Evaluate whether each person who signed up can be invited again, and write one CSV per rule.

    ``rule`` is ``loose`` or ``strict``. If omitted, both rules are applied.
    """
    rules = (
        recruitment.ELIGIBILITY_RULES
        if rule is None
        else [recruitment.validate_rule(rule)]
    )
    status = materialize(
        _compute_eligibility(StudyContext(spark, source), deduct_nonstarts),
        "eligibility",
    )
    folder = resolve_output_folder(spark, output)
    for rule_name in rules:
        _write_eligibility(status, folder, rule_name)
    return status.drop(
        *[
            rule_name
            for rule_name in recruitment.ELIGIBILITY_RULES
            if rule_name not in rules
        ]
    )


def eligible_contact_list(
    spark: SparkSession, source: str, output: str | None = None, *, rule: str = "strict"
) -> DataFrame:
    """Filter the master list to contacts eligible for email, and write the result as CSV."""
    study = StudyContext(spark, source)
    contacts = _get_eligible_contacts(study, _compute_eligibility(study), rule)
    return publish_report(
        contacts, resolve_output_folder(spark, output), "contact_list"
    )


def randomize_invites(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    stratify: bool = True,
) -> DataFrame:
    """Randomize the master list evenly into control and treatment arms, and write each arm's contacts.

    If ``stratify`` is set, assignment is stratified by whether the contact is reachable by SMS.
    """
    contacts = StudyContext(spark, source).contact_list(MASTER_LIST)
    arms = recruitment.assign_arms(
        recruitment.deduplicate_invitees(contacts), seed, ["sms"] if stratify else []
    )
    _write_arm_contacts(
        contacts,
        arms,
        resolve_output_folder(spark, output),
        seed=seed,
        stratify=stratify,
    )
    return arms


def invitation_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rule: str = "loose",
    run_name: str = "game-night",
    randomize: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a game night's eligibility table, contact list and arm assignments, and return arm sizes.

    Rerunning with the same ``run_name`` reuses completed stages, so arm assignments do not change.
    If ``randomize`` is false, there is no incentive trial and everyone is assigned to the control arm.
    """
    recruitment.validate_rule(rule)
    if not re.fullmatch(r"\w[\w.-]*", run_name):
        raise ValueError("a run name consists of letters, digits, '_', '.' and '-'")
    study = StudyContext(spark, source)
    folder = resolve_output_folder(spark, output) / run_name
    stages = StageStore(
        folder, source=str(source), rule=rule, randomize=randomize, seed=seed
    )

    status = stages.run(
        "eligibility",
        lambda: _compute_eligibility(study),
        lambda df: _write_eligibility(df, folder, rule),
    )
    contacts = stages.run(
        "contact_list",
        lambda: _get_eligible_contacts(study, status, rule),
        lambda df: write_csv(df, folder, "contact_list"),
    )

    def build_arm_assignments() -> DataFrame:
        invitees = recruitment.deduplicate_invitees(contacts)
        if randomize:
            return recruitment.assign_arms(invitees, seed, ["sms"])
        return invitees.selectExpr("*", "'control' AS arm")

    arms = stages.run(
        "arms",
        build_arm_assignments,
        lambda df: _write_arm_contacts(contacts, df, folder, seed=seed),
    )
    return recruitment.compute_arm_sizes(arms)


def not_yet_played_lists(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build email and SMS reminder lists of contacts who have not played, and write both as CSV."""
    study = StudyContext(spark, source)
    email_contacts, sms_contacts = recruitment.exclude_past_players(
        study.contact_list(MASTER_LIST),
        study.contact_list(SMS_LIST).select(PERSON_KEY, "sms_consent", "sms_number"),
        materialize(
            study.starters(cycle_filter_sql(study.cycle)).select("pid").distinct(),
            "past-players",
        ),
    )
    folder = resolve_output_folder(spark, output)
    email_reminders, sms_reminders = run_concurrently(
        spark,
        lambda: publish_report(email_contacts, folder, "reminder_emails"),
        lambda: publish_report(sms_contacts, folder, "reminder_sms"),
    )
    return email_reminders.selectExpr(
        "'email' AS channel", PERSON_KEY, "email AS address"
    ).union(sms_reminders.selectExpr("'sms'", PERSON_KEY, "sms_number"))


def recontact_phone_list(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    id_prefix: str = PLACEHOLDER_PREFIX,
    blocked: str = "",
) -> DataFrame:
    """Build a mobile contact list from a poll's phone numbers, and write it and the rejected rows as CSV.

    ``blocked`` is a comma-separated list of do-not-contact numbers, without country codes.
    """
    phone_numbers = recruitment.normalize_mobile_numbers(
        StudyContext(spark, source)["recontacts"],
        blocked=re.findall(r"[^,\s]+", blocked),
    )
    contacts = recruitment.build_placeholder_contacts(phone_numbers, id_prefix)
    folder = resolve_output_folder(spark, output)
    write_csv(
        phone_numbers.filter("NOT valid").drop("valid"), folder, "rejected_phones"
    )
    write_csv(contacts.drop("row_id"), folder, _PHONE_LIST)
    return contacts


def recontact_link_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    phone_list: str | None = None,
) -> DataFrame:
    """Join the issued questionnaire links to the phone list, and write the result as CSV.

    ``phone_list`` is the path of the CSV that the links were issued for. If omitted, the list is rebuilt.
    """
    folder = resolve_output_folder(spark, output)
    if phone_list is None:
        recontact_phone_list(spark, source, folder.path)
    phone_list_path = (
        Folder(spark, phone_list)
        if phone_list
        else VersionedFolder(folder / _PHONE_LIST).latest()
    )
    contacts_with_links = recruitment.with_questionnaire_links(
        read_csv(phone_list_path, _PHONE_LIST_SCHEMA),
        StudyContext(spark, source).contact_list(RECONTACT_LINKS),
    )
    return publish_report(contacts_with_links, folder, "recontact_links")


def survey_router_stitch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join survey responses to personal game links. The CSV output includes all columns."""
    study = StudyContext(spark, source)
    responses_with_links = recruitment.with_game_links(
        study["intake_survey"], study["router_links"]
    )
    write_csv(
        responses_with_links, resolve_output_folder(spark, output), "invitation_master"
    )
    response_id = blank_to_null("response_id").alias("response_id")
    return responses_with_links.select(
        response_id, PERSON_KEY, "first_name", "last_name", "email", "router_url"
    )


def incentive_uptake(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report who logged in through an incentive mailing link, by game and arm, and write it as CSV.

    Mailings whose file name does not identify an arm are reported separately.
    """
    study = StudyContext(spark, source)
    invitations = recruitment.extract_mailed_invitations(study["contact_lists"])
    folder = resolve_output_folder(spark, output)
    unassigned_mailings = (
        invitations.filter("treat_status IS NULL").groupBy("mailing").count()
    )
    write_csv(unassigned_mailings, folder, "mailings_without_arm")
    return publish_report(
        recruitment.join_invitations_to_logins(
            invitations, study.starters(cycle_filter_sql(study.cycle))
        ),
        folder,
        "uptake",
    )


def _compute_eligibility(
    study: StudyContext, deduct_nonstarts: bool = True
) -> DataFrame:
    nonstarts = None
    if deduct_nonstarts:
        nonstarts = (
            study["staff_edits"]
            .filter("edit_kind = 'nonstart'")
            .selectExpr("bbid AS pid")
        )
    return recruitment.evaluate_eligibility(
        study["signups"],
        study.crosswalk,
        study.starters(study.analysed_games),
        nonstarts,
    )


def _get_eligible_contacts(
    study: StudyContext, status: DataFrame, rule: str
) -> DataFrame:
    opt_outs = recruitment.get_current_opt_outs(study["opt_outs"])
    return recruitment.filter_contactable(
        study.contact_list(MASTER_LIST), status, opt_outs, rule
    )


def _write_eligibility(status: DataFrame, folder: Folder, rule: str) -> None:
    eligibility = status.selectExpr("*", f"{rule} AS eligibility").drop(
        *recruitment.ELIGIBILITY_RULES
    )
    write_csv(eligibility, folder, f"eligibility_{rule}")


def _write_arm_contacts(
    contacts: DataFrame, arms: DataFrame, folder: Folder, **settings: object
) -> None:
    contacts_with_arm = lookup_join(
        contacts, arms.select(PERSON_KEY, "arm"), [PERSON_KEY]
    )
    write_csv(
        contacts_with_arm, folder, "invitations", split_by="arm", settings=settings
    )
