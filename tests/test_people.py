"""Tests for questionnaire scoring, invitations and payouts, including the jobs' output files."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from coplay.cycles import CYCLE1, PILOT, resolve_cycle
from coplay.operators.people import ledger, recruitment
from coplay.operators.people.ledger import EXCHANGE_RATES
from coplay.operators.people.questionnaire import (
    PERSON_KEY,
    SCALE_ITEMS,
    SCALE_NAMES,
    score_scales,
)
from coplay.operators.relational import create_local_dataframe
from coplay.plans.funnel import queries as funnel
from coplay.plans.payouts import queries as payouts
from coplay.plans.recruitment import queries as invitations
from coplay.plans.study import SourceConfig
from coplay.plans.traits import queries as traits
from coplay.sources.ledger_files import LedgerFiles
from coplay.sources.storage import Folder
from tests.support import (
    GameLogBuilder,
    assert_same_rows,
    read_csv_rows,
    rows,
    stopped_before_finishing,
)
from tests.worked_study import write_tables


def validate_and_get_batch_sizes(df) -> dict[str, list[int]]:
    """Validate batch and item IDs and return the batch sizes for each country."""
    items_by_batch = defaultdict(list)
    for country, batch_id, item_id in rows(df, "country", "batch_id", "item_id"):
        items_by_batch[country, batch_id].append(item_id)
    assert len({batch_id for _, batch_id in items_by_batch}) == len(items_by_batch)
    batch_sizes = defaultdict(list)
    for (country, batch_id), item_ids in sorted(
        items_by_batch.items(), key=lambda entry: len(entry[1])
    ):
        assert re.fullmatch("[a-z0-9]{6}", batch_id)
        assert sorted(item_ids) == sorted(
            f"{batch_id}_{i}" for i in range(len(item_ids))
        )
        batch_sizes[country].append(len(item_ids))
    return batch_sizes


def test_missing_item_nulls_only_its_own_scale(spark):
    # Each answer is the square of the item number, so reverse-scored items become |square - 7| + 1.
    answers = [int(item.split("_")[1]) ** 2 for item in SCALE_ITEMS]
    responses_df = create_local_dataframe(
        spark,
        [answers, [None, *answers[1:]]],
        ", ".join(f"{item} int" for item in SCALE_ITEMS),
    )
    personality_scores = ((49 + 4) / 2, (9 + 58) / 2, (81 + 10) / 2, (25 + 94) / 2)
    unaffected_scores = (
        *personality_scores,
        (1496 - 8 * 6) / 16,
        460 + 3 + 546 - 6 * 6,
        30,
        174,
        446,
        846,
    )
    assert rows(score_scales(responses_df), *SCALE_NAMES) == [
        (None, *unaffected_scores),
        ((1 + 30) / 2, *unaffected_scores),
    ]
    with pytest.raises(ValueError, match="q8_14"):
        score_scales(responses_df.drop("q8_14"))


def test_scored_responses_are_written_with_verbose_column_names(spark, study, tmp_path):
    scores_df = traits.survey_scale_scores(spark, study, tmp_path)
    written_rows = read_csv_rows(tmp_path)
    assert len(written_rows) == scores_df.count()
    assert {"response_id", "q11_age", "q6_2_rev", *SCALE_NAMES} <= set(written_rows[0])


def test_attendance_matrix_is_blank_for_rounds_missing_from_session(
    spark, study, tmp_path
):
    attendance_rows = rows(funnel.rounds_played(spark, study, tmp_path))
    cells = [
        (
            record["folder"],
            record["session"],
            record["pid"],
            int(column[1:]),
            int(value),
        )
        for record in read_csv_rows(tmp_path)
        for column, value in list(record.items())[3:]
        if value
    ]
    assert sorted(cells) == attendance_rows


def test_attendance_matrix_is_split_above_10000_rounds(spark, tmp_path):
    log = GameLogBuilder()
    for round_num in range(1, 10_002):
        log.add("cooperationEvent", pid="a", round=round_num)
    assert (
        funnel.rounds_played(
            spark, write_tables(tmp_path, game_log=log.rows), tmp_path
        ).count()
        == 10_001
    )
    cells = [
        cell for record in read_csv_rows(tmp_path) for cell in list(record.items())[3:]
    ]
    assert sorted(cells) == sorted(
        (f"r{round_num}", "1") for round_num in range(1, 10_002)
    )


def test_scored_player_count_does_not_exceed_score_field_count(
    spark, study, sql, tmp_path
):
    player_counts_df = funnel.participation_report(
        spark, study, tmp_path, count_players=True
    )
    default_counts = {row[:2]: row[4] for row in rows(sql["participation_report"])}
    assert all(row[4] <= default_counts[row[:2]] for row in rows(player_counts_df))
    assert len(read_csv_rows(tmp_path / "participation_totals")) == 3


def test_payment_amounts_are_exact_in_every_currency(spark):
    participants_df = create_local_dataframe(
        spark,
        [
            *[(country, 1, 0, 1500, 0, 2580) for country in ledger.COUNTRIES],
            ("US", *[None] * 5),
        ],
        "country string, plays_exp1 bigint, plays_exp2 bigint, "
        "points_exp1 bigint, points_exp2 bigint, points_exp3 bigint",
    )
    expected = [("MA", "43.75"), ("PH", "218.75"), ("US", "2.33"), ("US", "8.75")]
    converted_df = ledger.compute_payments(participants_df, CYCLE1, EXCHANGE_RATES)
    assert rows(converted_df, "country", "value") == [
        (country, Decimal(amount)) for country, amount in expected
    ]
    assert set(rows(ledger.compute_payments(participants_df, PILOT), "value")) == {
        (Decimal("2.33"),),
        (Decimal("6.17"),),
    }


def test_each_country_has_at_most_one_partial_batch(spark):
    participants_df = spark.range(760).selectExpr(
        "id", "if(id < 501, 'US', if(id < 751, 'PH', 'MA')) AS country"
    )
    batched_df = ledger.assign_batches(participants_df, ["id"], seed=1)
    assert validate_and_get_batch_sizes(batched_df) == {
        "US": [1, 250, 250],
        "PH": [250],
        "MA": [9],
    }
    assert rows(
        ledger.assign_batches(participants_df.repartition(5), ["id"], seed=1)
    ) == rows(batched_df)


def test_batch_and_item_ids_are_unique_across_cycles_regardless_of_seed(spark):
    participants_df = spark.range(900).selectExpr(
        "id", "element_at(array('US', 'PH', 'MA'), int(id % 3) + 1) AS country"
    )
    ledger_dfs = [
        ledger.assign_batches(
            participants_df, ["id"], 1, PILOT, per_country=False, size=3
        ),
        ledger.assign_batches(participants_df, ["id"], 1, CYCLE1, size=3),
        ledger.assign_batches(
            participants_df, ["id"], 2, resolve_cycle("Cycle2"), size=3
        ),
    ]
    batch_ids, item_ids = zip(
        *(row for df in ledger_dfs for row in rows(df, "batch_id", "item_id")),
        strict=True,
    )
    assert (len(set(batch_ids)), len(set(item_ids))) == (900, 2700)
    with pytest.raises(ValueError, match="needs a number"):
        ledger.assign_batches(participants_df, ["id"], 1, resolve_cycle("Spring"))


def test_ledger_is_created_then_updated_atomically_and_idempotently(
    spark, study, sql, tmp_path
):
    expected_amounts = sql["payout_amounts"]
    created_df = payouts.payout_ledger_create(spark, study, tmp_path)
    assert_same_rows(
        created_df.select(expected_amounts.column_names[:-1]),
        expected_amounts.drop("partic_extra"),
    )
    assert set(validate_and_get_batch_sizes(created_df)) == set(ledger.COUNTRIES)
    assert list(
        read_csv_rows(tmp_path, "for_country=PH")[0]
    ) == ledger.get_payout_columns(CYCLE1)

    with stopped_before_finishing("version-00000002"):
        payouts.payout_ledger_update(spark, study, tmp_path)
    assert rows(LedgerFiles(Folder(spark, str(tmp_path)), CYCLE1).load()) == rows(
        created_df
    )

    updated_df = payouts.payout_ledger_update(spark, study, tmp_path)
    assert rows(updated_df, PERSON_KEY, "partic_extra") == rows(
        expected_amounts, PERSON_KEY, "partic_extra"
    )
    reverted_df = updated_df.withColumn(
        "value", updated_df.value - updated_df.partic_extra
    ).drop("partic_extra")
    assert rows(reverted_df) == rows(created_df)
    assert rows(payouts.payout_ledger_update(spark, study, tmp_path)) == rows(
        updated_df
    )
    assert rows(payouts.payout_ledger_create(spark, study, tmp_path)) == rows(
        created_df
    )


def test_pilot_ledger_has_expected_amounts_batches_and_columns(
    spark, study, sql, tmp_path
):
    ledger_df = payouts.payout_ledger(spark, SourceConfig(study, PILOT), tmp_path)
    assert_same_rows(ledger_df.drop("batch_id", "item_id"), sql["pilot_payout_amounts"])
    assert validate_and_get_batch_sizes(
        ledger_df.selectExpr("*", "'all' AS country")
    ) == {"all": [ledger_df.count()]}
    assert list(read_csv_rows(tmp_path)[0]) == [
        *ledger.get_payout_columns(PILOT),
        "bb_id",
    ]


@pytest.mark.parametrize(
    ("job", "options", "complaint"),
    [
        (payouts.payout_ledger, {"action": "pay"}, "unknown action"),
        (payouts.payout_ledger, {}, "unknown cycle"),
        (invitations.invite_eligibility, {"rule": "lax"}, "unknown eligibility rule"),
        (invitations.invitation_run, {"run_name": "../elsewhere"}, "run name"),
    ],
)
def test_invalid_options_raise_value_error(spark, study, job, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        job(spark, SourceConfig(study, resolve_cycle("Cycle2")), **options)


def test_eligibility_supports_single_rule_and_counting_nonstarts(
    spark, study, sql, tmp_path
):
    eligibility_df = invitations.invite_eligibility(
        spark, study, tmp_path, rule="loose", deduct_nonstarts=False
    )
    assert [path.name for path in tmp_path.iterdir()] == ["eligibility_loose"]
    default_counts = dict(rows(sql["invite_eligibility"], PERSON_KEY, "experiments"))
    assert {
        n_games - default_counts[person_id]
        for person_id, n_games in rows(eligibility_df, PERSON_KEY, "experiments")
    } == {0, 1}


def test_arm_assignment_is_balanced_and_independent_of_row_order_and_ids(spark):
    participants_df = spark.range(2001).selectExpr(
        f"string(id) AS {PERSON_KEY}", "id % 4 = 0 AS sms"
    )
    assignments = rows(
        recruitment.assign_arms(participants_df, 1, ["sms"]), PERSON_KEY, "sms", "arm"
    )
    assert Counter(row[1:] for row in assignments) == {
        **{(True, "control"): 250, (True, "treatment"): 251},
        **{(False, "control"): 750, (False, "treatment"): 750},
    }
    assert (
        450
        < sum(
            arm == "control"
            for person_id, _, arm in assignments
            if int(person_id) < 1000
        )
        < 550
    )
    assert (
        rows(
            recruitment.assign_arms(participants_df.repartition(7), 1, ["sms"]),
            PERSON_KEY,
            "sms",
            "arm",
        )
        == assignments
    )
    reseeded_assignments = rows(
        recruitment.assign_arms(participants_df, 2, ["sms"]), PERSON_KEY, "sms", "arm"
    )
    assert 900 < len(set(reseeded_assignments) & set(assignments)) < 1100


def test_randomize_invites_writes_contacts_per_arm_and_records_seed(
    spark, study, sql, tmp_path
):
    arm_by_person = dict(
        rows(
            invitations.randomize_invites(spark, study, tmp_path, seed=7),
            PERSON_KEY,
            "arm",
        )
    )
    master_contacts = [
        row
        for row in sql["contacts"].to_pylist()
        if row["file_name"] == "master.csv" and row[PERSON_KEY]
    ]
    for arm in recruitment.ARMS:
        written_rows = read_csv_rows(tmp_path / "invitations", f"for_arm={arm}")
        expected = [
            (row[PERSON_KEY], row["email"] or "")
            for row in master_contacts
            if arm_by_person[row[PERSON_KEY]] == arm
        ]
        assert sorted(
            (row[PERSON_KEY], row["email"]) for row in written_rows
        ) == sorted(expected)
    (settings_path,) = tmp_path.rglob("_settings.json")
    assert json.loads(settings_path.read_text())["seed"] == 7


def test_interrupted_invitation_run_reuses_completed_stages(
    spark, study, sql, tmp_path
):
    with stopped_before_finishing("stages/arms"):
        invitations.invitation_run(spark, study, tmp_path, run_name="friday")
    completed_paths = sorted((tmp_path / "friday" / "contact_list").iterdir())
    counts_df = invitations.invitation_run(spark, study, tmp_path, run_name="friday")
    assert_same_rows(counts_df, sql["invitation_run"])
    assert sorted((tmp_path / "friday" / "contact_list").iterdir()) == completed_paths
    with pytest.raises(ValueError, match="holds a run with"):
        invitations.invitation_run(spark, study, tmp_path, run_name="friday", seed=1)


def test_phone_numbers_are_normalized_and_assigned_contiguous_ids(spark):
    # Synthetic numbers covering duplicate, null, landline, too-short and blocked cases.
    phones = [
        "639000000001",
        "009000000001",
        "999000000002",
        "630200000003",
        "639",
        "639000000004",
    ]
    phones_df = create_local_dataframe(
        spark, enumerate([*phones, None, "639000000005"]), "row_id bigint, phone string"
    )
    normalized_df = recruitment.normalize_mobile_numbers(
        phones_df, blocked=["9000000004"]
    )
    assert rows(normalized_df.filter("NOT valid"), "phone") == [("639",)]
    contacts_df = recruitment.build_placeholder_contacts(normalized_df, "X_")
    assert rows(contacts_df, "row_id", PERSON_KEY) == [(0, "X_0"), (7, "X_1")]
