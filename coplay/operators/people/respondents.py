"""Build the recruitment funnel: panel member, respondent, signup, login and completed game."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.casts import whole_number
from coplay.functions.expressions import alias_columns
from coplay.functions.rows import count_non_null
from coplay.functions.text import country_of
from coplay.functions.times import month_first_date
from coplay.operators.people.questionnaire import PERSON_KEY
from coplay.operators.relational import (
    append,
    keep_first,
    lookup_join,
    many_to_many_join,
    prefix_columns,
)

SLOTS = (1, 2, 3, 4, 5, 6)
FUNNEL_GAMES = (1, 2)

# Panel tenure is counted up to the end of fieldwork.
FIELDWORK_END = date(2017, 10, 12)

FUNNEL_STEPS = {
    "began": "source = 'empanelment'",
    "consented": "stop_prior_to_consent = 0",
    "completed": "completed_empanelment = 1",
    "signed_up": "nbr_experiment_signups > 0",
    "logged_in": "nbr_experiment_login > 0",
    "finished": "nbr_experiment_complete > 0",
}


def build_slot_matrix(signups: DataFrame, slots: Sequence[int] = SLOTS) -> DataFrame:
    """Pivot signups to one row per person, with a 0/1 flag per time slot and a distinct slot count."""
    return (
        signups.select(
            *alias_columns(
                **{PERSON_KEY: "employee_key_value"}, slot=whole_number("experiment_id")
            )
        )
        .dropna()
        .distinct()
        .groupBy(PERSON_KEY)
        .agg(
            *alias_columns(
                **{f"exp{slot}": f"max(int(slot = {slot}))" for slot in slots},
                n_signups="count(*)",
            )
        )
    )


def build_panel_profiles(members: DataFrame, as_of: date = FIELDWORK_END) -> DataFrame:
    """Return each panel member's earliest record, prefixed with ``panel_``, and their tenure in days."""
    tenure_days = F.datediff(
        F.lit(as_of.isoformat()), month_first_date("membership_start_date")
    )
    tiebreakers = [
        F.asc_nulls_last(name) for name in members.columns if name != PERSON_KEY
    ]
    earliest_records = keep_first(
        members.dropna(subset=PERSON_KEY).withColumn("days_with_panel", tenure_days),
        [PERSON_KEY],
        [F.desc_nulls_last("days_with_panel"), *tiebreakers],
    )
    return prefix_columns(
        earliest_records, "panel_", keep=[PERSON_KEY, "days_with_panel"]
    )


def build_respondent_table(
    responses: DataFrame,
    profiles: DataFrame,
    crosswalk: DataFrame,
    slots: DataFrame,
    games: DataFrame,
) -> DataFrame:
    """Build a wide table with one row per respondent or panel member, covering every funnel step.

    Each input has been reduced to one row per person or player, so the joins do not fan out.
    """
    player_ids = crosswalk.groupBy(F.col("empanel_id").alias(PERSON_KEY)).agg(
        *alias_columns(bb_id="min(pid)")
    )
    people = (
        responses.withColumn("source", F.lit("empanelment"))
        .join(profiles, PERSON_KEY, "full")
        .join(player_ids, PERSON_KEY, "left")
        .join(slots, PERSON_KEY, "left")
    )
    login_count = count_non_null([f"exp{game}_logged_in" for game in FUNNEL_GAMES])
    completion_count = count_non_null([f"exp{game}_end_score" for game in FUNNEL_GAMES])
    dropout_flags = {
        f"exp{game}_dropped": F.expr(
            f"exp{game}_logged_in * int(exp{game}_end_score IS NULL)"
        )
        for game in FUNNEL_GAMES
    }
    return (
        lookup_join(people, games, ["bb_id"], "left")
        .withColumns(
            {
                "source": F.expr("coalesce(source, 'panel')"),
                "nbr_experiment_signups": F.expr("coalesce(n_signups, 0)"),
                "nbr_experiment_login": login_count,
                "nbr_experiment_complete": completion_count,
                "nbr_experiment_dropped": login_count - completion_count,
                **dropout_flags,
            }
        )
        .drop("n_signups")
    )


def compute_funnel_by_country(people: DataFrame) -> DataFrame:
    """Count the people who reached each funnel step, per country and in an ``All`` total row."""
    count_columns = ["people", *FUNNEL_STEPS]
    country_counts = people.groupBy(country_of(PERSON_KEY).alias("country")).agg(
        *alias_columns(
            people="count(*)",
            **{
                step: f"count_if({condition})"
                for step, condition in FUNNEL_STEPS.items()
            },
            days="sum(days_with_panel)",
            dated="count(days_with_panel)",
        )
    )
    # Every country also rolls up into "All", which must appear even when the input is empty.
    placeholder_total = people.sparkSession.sql("SELECT 'All' AS country")
    return (
        append(
            country_counts.withColumn(
                "country", F.expr("explode(array(country, 'All'))")
            ),
            placeholder_total,
        )
        .groupBy("country")
        .agg(
            *alias_columns(
                **{name: f"coalesce(sum({name}), 0)" for name in count_columns},
                mean_days_with_panel="try_divide(sum(days), sum(dated))",
            )
        )
    )


def compute_person_cooperation_rates(decisions: DataFrame) -> DataFrame:
    """Compute each person's cooperation rate per experiment, across all their player IDs and sessions."""
    return (
        decisions.filter("empanel_id IS NOT NULL")
        .groupBy("empanel_id", "experiment")
        .agg(
            *alias_columns(
                n_sessions="count(DISTINCT session)",
                n_decisions="count(decision)",
                prob_cooperate="avg(decision)",
            )
        )
    )


def with_responses(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Inner join each row to all of that person's responses on ``empanel_id``."""
    return many_to_many_join(
        df, responses.withColumnRenamed(PERSON_KEY, "empanel_id"), ["empanel_id"]
    )


def with_cohort(
    responses: DataFrame, crosswalk: DataFrame, logins: DataFrame
) -> DataFrame:
    """Add a ``cohort`` column: ``player`` if the respondent ever logged in to a game, else ``other``."""
    players = (
        crosswalk.join(logins.select("pid").distinct(), "pid", "left_semi")
        .selectExpr(f"empanel_id AS {PERSON_KEY}", "'player' AS cohort")
        .distinct()
    )
    return lookup_join(responses, players, [PERSON_KEY], "left").fillna(
        "other", ["cohort"]
    )
