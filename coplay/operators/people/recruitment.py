"""Game recruitment: invitation eligibility, email and SMS contact lists, and trial arm assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.functions.text import url_tail
from coplay.operators.games.events import GAME_FROM_SESSION_SQL
from coplay.operators.ordering import with_row_numbers, with_random_row_numbers
from coplay.operators.people.questionnaire import PERSON_KEY
from coplay.operators.relational import append, lookup_join

ELIGIBILITY_RULES = ("loose", "strict")
ARMS = ("control", "treatment")

# The earlier poll's sentinel for a missing phone number, and the landline prefix after the country code.
NO_PHONE_PREFIX = "999"
LANDLINE_PREFIX = "02"


def validate_rule(rule: str) -> str:
    """Return the eligibility rule, or raise ``ValueError`` if it is unknown."""
    if rule not in ELIGIBILITY_RULES:
        raise ValueError(
            f"unknown eligibility rule {rule!r}; choose one of {', '.join(ELIGIBILITY_RULES)}"
        )
    return rule


def evaluate_eligibility(
    signups: DataFrame,
    crosswalk: DataFrame,
    starters: DataFrame,
    nonstarts: DataFrame | None = None,
) -> DataFrame:
    """Evaluate both eligibility rules for each person who signed up.

    The loose rule requires at most one game played. The strict rule additionally requires people in the
    latest invitation batch to have either no games, or exactly one signup and one game. One game is
    subtracted from the count of anyone with a player id (``pid``) in ``nonstarts``.
    """
    plays = starters.selectExpr("pid", "1 AS game", "0 AS forgiven")
    if nonstarts is not None:
        plays = append(plays, nonstarts.selectExpr("pid", "0 AS game", "1 AS forgiven"))
    play_counts = (
        plays.groupBy("pid")
        .agg(*alias_columns(games="sum(game)", forgiven="max(forgiven)"))
        .join(crosswalk, "pid")
        .groupBy(F.col("empanel_id").alias(PERSON_KEY))
        .agg(*alias_columns(experiments="sum(games) - max(forgiven)"))
    )
    signup_summary = (
        signups.filter("employee_key_value IS NOT NULL")
        .groupBy(F.col("employee_key_value").alias(PERSON_KEY))
        .agg(
            *alias_columns(
                contact_ok="int(every(email_contact_approved IS DISTINCT FROM 'N'))",
                signups="count(*)",
                last_batch="max(batch)",
            )
        )
    )
    passes_loose = F.expr("experiments <= 1")
    passes_strict = F.when(
        F.col("last_batch") == signups.agg(F.max("batch")).scalar(),
        F.expr("experiments = 0 OR (signups = 1 AND experiments = 1)"),
    ).otherwise(passes_loose)
    eligibility_cols = {
        rule: F.when(condition, "eligible").otherwise("ineligible")
        for rule, condition in zip(
            ELIGIBILITY_RULES, (passes_loose, passes_strict), strict=True
        )
    }
    participation = signup_summary.join(play_counts, PERSON_KEY, "left").fillna(
        0, ["experiments"]
    )
    return participation.withColumns(eligibility_cols).drop("last_batch")


def get_current_opt_outs(opt_outs: DataFrame) -> DataFrame:
    """Return the people who opted out in the latest snapshot, the one whose file name sorts last."""
    latest_file = opt_outs.agg(F.max("file_name")).scalar()
    return (
        opt_outs.filter(
            (F.col("file_name") == latest_file)
            & (F.col("email_contact_approved") == "N")
        )
        .select(F.col("employee_key_value").alias(PERSON_KEY))
        .distinct()
    )


def filter_contactable(
    master_list: DataFrame, eligibility: DataFrame, opt_outs: DataFrame, rule: str
) -> DataFrame:
    """Remove ineligible and opted-out people from the master list. Unmatched people are kept."""
    exclusion_sql = f"{validate_rule(rule)} = 'ineligible' OR contact_ok = 0 AS barred"
    contact_status = (
        append(
            eligibility.selectExpr(PERSON_KEY, "signups", "experiments", exclusion_sql),
            opt_outs.selectExpr(PERSON_KEY, "true AS barred"),
        )
        .groupBy(PERSON_KEY)
        .agg(
            *alias_columns(
                signups="max(signups)",
                experiments="max(experiments)",
                barred="max(barred)",
            )
        )
    )
    return (
        lookup_join(master_list, contact_status, [PERSON_KEY], "left")
        .filter("barred IS NOT TRUE")
        .drop("barred")
    )


def deduplicate_invitees(contacts: DataFrame) -> DataFrame:
    """Return one row per person, with ``sms`` set if any of their rows has SMS consent and a valid-length number."""
    reachable_sql = "(sms_consent = 1 AND length(sms_number) IN (10, 11)) IS TRUE"
    contacts_with_id = contacts.filter(F.col(PERSON_KEY).isNotNull())
    return contacts_with_id.groupBy(PERSON_KEY).agg(
        *alias_columns(sms=f"max({reachable_sql})")
    )


def assign_arms(people: DataFrame, seed: int, strata: Sequence[str] = ()) -> DataFrame:
    """Randomly assign half of each stratum, rounded down, to control and the rest to treatment."""
    return with_random_row_numbers(people, [PERSON_KEY], seed, by=strata).selectExpr(
        *people.columns,
        "group_rows AS stratum_size",
        "if(position < group_rows DIV 2, 'control', 'treatment') AS arm",
    )


def compute_arm_sizes(assignments: DataFrame) -> DataFrame:
    """Count the people in each SMS stratum and arm, including empty combinations."""
    all_combinations = assignments.sparkSession.sql(
        "SELECT explode(array(true, false)) AS sms"
    ).withColumn("arm", F.explode(F.lit(list(ARMS))))
    return (
        append(assignments, all_combinations)
        .groupBy("sms", "arm")
        .agg(F.count(PERSON_KEY).alias("people"))
    )


def exclude_past_players(
    emails: DataFrame, phones: DataFrame, starters: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove people who have already played from the email and SMS lists.

    Only the email list contains game links, so it also determines who is removed from the SMS list.
    """
    played_pids = starters.select("pid").distinct()
    emails_with_pid = emails.withColumn("pid", url_tail("router_url"))
    past_players = (
        lookup_join(emails_with_pid, played_pids, ["pid"], "left_semi")
        .select(PERSON_KEY)
        .distinct()
    )
    return (
        lookup_join(emails_with_pid, played_pids, ["pid"], "left_anti").select(
            *emails.columns
        ),
        lookup_join(phones, past_players, [PERSON_KEY], "left_anti").select(
            *phones.columns
        ),
    )


def normalize_mobile_numbers(
    recontacts: DataFrame, blocked: Sequence[str] = ()
) -> DataFrame:
    """Strip country codes, drop missing, landline and blocked numbers, and flag ten-digit numbers as ``valid``."""
    national_number = F.col("sms_phone_clean")
    return (
        recontacts.filter(~F.col("phone").startswith(NO_PHONE_PREFIX))
        .selectExpr("row_id", "phone", "substr(phone, 3) AS sms_phone_clean")
        .filter(
            ~national_number.startswith(LANDLINE_PREFIX)
            & ~national_number.isin(list(blocked))
        )
        .withColumn("valid", national_number.rlike(r"^[0-9]{10}\z"))
    )


def build_placeholder_contacts(phones: DataFrame, id_prefix: str) -> DataFrame:
    """Build one contact per distinct valid number, with placeholder names and consecutive ids in file order."""
    distinct_phones = (
        phones.filter("valid")
        .groupBy("sms_phone_clean")
        .agg(*alias_columns(row_id="min(row_id)"))
    )
    return with_row_numbers(distinct_phones, ["row_id"]).select(
        "row_id",
        *alias_columns(
            first_name="'Unknown'",
            last_name="'Name'",
            email="concat('fake_', position, '@example.invalid')",
            external_data_reference=F.concat(F.lit(id_prefix), "position"),
        ),
        "sms_phone_clean",
    )


def with_questionnaire_links(contacts: DataFrame, links: DataFrame) -> DataFrame:
    """Join placeholder contacts to the questionnaire links issued for their ids."""
    return contacts.join(
        links.selectExpr(PERSON_KEY, "router_url AS link"), PERSON_KEY
    ).select(PERSON_KEY, "email", "sms_phone_clean", "link")


def with_game_links(responses: DataFrame, links: DataFrame) -> DataFrame:
    """Join responses to each person's game links and rename recipient columns as mailing tools expect."""
    column_renames = {
        f"recipient_{name}": name for name in ("first_name", "last_name", "email")
    }
    links_by_person = links.selectExpr(
        f"employee_key_value AS {PERSON_KEY}", "router_url"
    )
    return responses.withColumnsRenamed(column_renames).join(
        links_by_person, PERSON_KEY
    )


def extract_mailed_invitations(contact_lists: DataFrame) -> DataFrame:
    """Extract player ids from the links in incentive mailings, with the trial arm parsed from the file name."""
    file_name = F.col("file_name")
    return contact_lists.filter(file_name.startswith("mailing_")).select(
        *alias_columns(
            pid=url_tail("router_url"),
            treat_status=F.coalesce(
                *[F.when(file_name.contains(arm), arm) for arm in ARMS]
            ),
            mailing=file_name,
        )
    )


def join_invitations_to_logins(
    invitations: DataFrame, starters: DataFrame
) -> DataFrame:
    """Join invitations that have a trial arm to their logins, producing one row per invitation and session."""
    return starters.join(
        invitations.filter("treat_status IS NOT NULL"), "pid"
    ).selectExpr(
        "pid AS id",
        f"{GAME_FROM_SESSION_SQL} AS experiment",
        "treat_status",
        "session",
        "mailing",
    )
