"""Test jobs on the ``worked_study`` dataset against hand-computed expected rows."""

from __future__ import annotations

import csv
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from itertools import groupby
from statistics import NormalDist

import pytest

from coplay import cli
from coplay.operators.people.questionnaire import QUESTIONS
from coplay.plans.cycle_run import study_cycle_run
from tests.support import assert_same_rows, read_csv_rows, rows
from tests.worked_study import ANN, BO, CY, OTHER_TABLES, game_log, write_tables

NETWORK_SESSION = ("Cycle1-Experiment1", "e1_mon")
GROUP_SESSION = ("Cycle1-Experiment2", "e2_tue")
TIMED_SESSION = ("Cycle1-Experiment3", "e3_wed")
BIASED_SESSION = ("Biased-4", "e2_tue")
DATA_QUALITY_RULES = (
    "stray_file",
    "repeated_row",
    "bad_time",
    "missing_field",
    "repeated_decision",
)
CYCLE_OUTPUTS = [
    ("network_cooperation_table", 10, 1, Decimal(9)),
    ("network_rewire_table", 0, 0, Decimal(0)),
    ("group_cooperation_table", 10, 1, Decimal(8)),
    ("group_rewire_table", 1, 1, Decimal(1)),
    ("ledger", 3, 3, Decimal("7.12") + 5 * Decimal("7.87") + 25 * Decimal("2.33")),
]


def parse_timestamp(value: str) -> datetime:
    return datetime.fromisoformat(f"2017-{value}")


# Expected rows per job. A tuple key also specifies the columns to compare and an optional row filter.
EXPECTED = {
    "session_conditions": [
        (1, "e1_mon", 0.0, None, None, None, "Static", 0, 0, 0),
        (2, "e2_tue", None, 4.0, 0.6, 0.2, "Biased-4", 0, 1, 1),
        (3, "e3_wed", None, None, None, None, "Coloring", 0, 0, 0),
    ],
    ("log_validation_report", "rule violations sessions", "violations > 0"): [
        *zip(DATA_QUALITY_RULES, (1, 1, 2, 1, 1), (0, 1, 1, 1, 1), strict=True)
    ],
    ("group_membership_history", "event pid from_round own_group"): [
        *[("ChooseGroup", pid, 1, 1) for pid in ["a2", *"cdefg", "dummy1"]],
        *[
            ("ChooseGroup", "b", 1, 2),
            ("ChangeGroup", "b", 2, 3),
            ("ChangeGroup", "c", 2, 1),
        ],
    ],
    # a2 selected no group for round 2, so both of its decisions in that round are dropped.
    "group_cooperation_table": [
        *[
            (pid, 1, 1, 1, 1, *BIASED_SESSION, 1, 1, 1, None)
            for pid in [*"defg", "dummy1"]
        ],
        ("a2", 1, 1, 1, 1, *BIASED_SESSION, 1, 1, 1, ANN),
        ("b", 1, 1, 0, 2, *BIASED_SESSION, 0, 1, 1, BO),
        ("b", 2, 3, 1, 3, *BIASED_SESSION, 1, 1, 1, BO),
        ("c", 1, 1, 1, 1, *BIASED_SESSION, 1, 1, 1, CY),
        ("c", 2, 1, None, 1, *BIASED_SESSION, 1, 1, 1, CY),
    ],
    # b and c changed group while a2 and b rewired; joining on rank would incorrectly match b with a2.
    "group_rewire_table": [("b", 3, 1, 3, 1, *BIASED_SESSION, 1, 1, 1, BO)],
    "group_player_codes": [
        *zip(["a2", "b", "c", "d", "dummy1", "e", "f", "g"], range(1, 9), strict=True)
    ],
    "pooled_eigen_centrality": [
        ("a2", 1, 1, 0.5**0.5),
        ("b", 1, 2, 1.0),
        ("c", 1, 1, 0.5**0.5),
        ("d", 1, 0, 0.0),
    ],
    "last_login_before_start": [
        (
            *NETWORK_SESSION,
            "a",
            parse_timestamp("09-14 20:00"),
            "10.0.0.6",
            "iPad/iPhone",
        ),
        (*NETWORK_SESSION, "b", parse_timestamp("09-14 19:58"), "10.0.0.3", "Linux"),
        (*GROUP_SESSION, "a2", parse_timestamp("09-14 19:59"), None, "Other"),
        (*GROUP_SESSION, "b", parse_timestamp("09-14 19:59"), None, "Android"),
        (*TIMED_SESSION, "c", parse_timestamp("09-14 20:00"), None, "Other"),
        *[
            (
                "Pilot-Experiment1",
                "e1_mon",
                pid,
                parse_timestamp("09-14 20:00"),
                None,
                "Other",
            )
            for pid in ("1001", "1003", "tester")
        ],
    ],
    "training_outcomes": [
        (*NETWORK_SESSION, "a", 1, None),
        (*GROUP_SESSION, "b", 2, 0.75),
        (*TIMED_SESSION, "c", 3, None),
    ],
    "decision_latency": [
        *[
            (*NETWORK_SESSION, "a", 2, 2.0),
            (*NETWORK_SESSION, "b", 2, 2.5),
            *[(*NETWORK_SESSION, pid, 1, 2.0) for pid in "cdefg"],
        ],
        *[
            (*GROUP_SESSION, "a2", 2, 0.0),
            (*GROUP_SESSION, "b", 2, 3.5),
            (*GROUP_SESSION, "c", 2, 2.5),
        ],
        *[(*GROUP_SESSION, pid, 1, 0.0) for pid in "defg"],
    ],
    "player_game_summary": [
        (1, "a", 1, "e1_mon", 1, "iPad/iPhone", 1, None, 2, 2.0, 100),
        (1, "b", 1, "e1_mon", 1, "Linux", None, None, 2, 2.5, None),
        (1, "c", 1, "e1_mon", None, None, None, None, 1, 2.0, 300),
        *[(1, pid, 1, "e1_mon", None, None, None, None, 1, 2.0, 50) for pid in "defg"],
        *[(1, pid, 1, "e1_mon", *[None] * 6, 50) for pid in ("h", "dummy1")],
        (2, "a2", 1, "e2_tue", 1, "Other", None, None, 2, 0.0, 20),
        (2, "b", 1, "e2_tue", 1, "Android", 1, 0.75, 2, 3.5, 10),
        (2, "c", 1, "e2_tue", None, None, None, None, 2, 2.5, 30),
        *[
            (
                2,
                pid,
                1,
                "e2_tue",
                None,
                None,
                None,
                None,
                1,
                0.0,
                40 if pid == "d" else None,
            )
            for pid in "defg"
        ],
    ],
    "participation_report": [
        *[
            (1, "Static", 3, 2, 1, "e1"),
            (2, "Biased-4", 2, 2, 1, "e2"),
            (3, "Coloring", 1, None, 1, "e3"),
        ],
        *[
            (1, "All", 3, 2, 1, None),
            (2, "All", 2, 2, 1, None),
            (3, "All", 1, None, 1, None),
        ],
    ],
    "signup_matrix": [(ANN, 1, 0, 1, 0, 0, 0, 2), (CY, 0, 1, 0, 0, 0, 0, 2)],
    # Free-text fields never count as funnel items, filled or blank; 78 of 86 meets the 90% threshold and 77 does not.
    "survey_funnel_flags": [
        (ANN, "r1", 78, 0, 0, 0, 1, 30.0),
        (BO, "r3", 77, 0, 0, 1, 0, 1.5),
        (CY, "r4", 0, 0, 1, None, 0, -2.0),
        ("fay", "r8", 0, 1, None, None, 0, None),
    ],
    # b logged in to the network game but has no score for it, so counts as a dropout.
    "respondent_master": [
        (ANN, "empanelment", "r1", "a", 10, 30.0, 0, 0, 0, 1, 2, 1, 1, 0, 0, None),
        (BO, "empanelment", "r3", "b", None, 1.5, 0, 0, 1, 0, 0, 2, 1, 1, 1, 0),
        (
            CY,
            "empanelment",
            "r4",
            "c",
            None,
            -2.0,
            0,
            1,
            None,
            0,
            2,
            0,
            2,
            -2,
            None,
            None,
        ),
        (
            "fay",
            "empanelment",
            "r8",
            None,
            None,
            None,
            1,
            None,
            None,
            0,
            0,
            0,
            0,
            0,
            None,
            None,
        ),
        ("eve", "panel", None, None, 30, *[None] * 5, 0, 0, 0, 0, None, None),
    ],
    "response_funnel_report": [
        ("US", 3, 2, 1, 1, 1, 1, 1, 20.0),
        ("PH", 1, 1, 1, 0, 0, 1, 1, None),
        ("MA", 1, 1, 1, 0, 1, 0, 1, None),
        ("All", 5, 4, 3, 1, 2, 2, 3, 20.0),
    ],
    "pilot_name_crosswalk": [
        *[
            ("completes_1.csv", 3, "1001", 2),
            ("completes_1.csv", 3, "1002", 2),
            ("breakoffs_1.csv", 3, "1004", 1),
        ],
        *[("completes_1.csv", 4, None, 0), ("completes_1.csv", 5, None, 0)],
    ],
    "pilot_slot_agreement": [
        ("p1", "P1", "s1", 1, 1, 0, 1),
        ("p2", "P2", "s2", 0, None, None, None),
        ("p3", "P3", *[None] * 5),
    ],
    "pilot_respondent_master": [
        ("complete", "p1", "P1", "1001", 2, 1.5, 1, 1, 1, 70),
        ("complete", "p1", "P1", "1002", 2, 1.5, 1, 1, 0, None),
        ("complete", "p2", "P2", None, 1, None, None, 0, 0, None),
        ("complete", "p3", "P3", None, 2, None, None, 0, 0, None),
        ("partial", "p4", "P4", "1004", 2, None, None, 0, 0, None),
        ("dist1k", None, "P5", None, 1, None, None, None, 0, None),
        ("panel", None, "P6", None, 2, None, None, None, 0, None),
        ("bb", None, None, "1003", 2, None, None, None, 1, None),
    ],
    "player_crosswalk": [("a", ANN, 1), ("a2", ANN, 1), ("b", BO, 2), ("c", CY, 1)],
    "invite_eligibility": [
        (ANN, 1, 2, 1, "eligible", "eligible"),
        (BO, 1, 1, 2, "ineligible", "ineligible"),
        (CY, 1, 3, 1, "eligible", "ineligible"),
        ("dee", 0, 1, 0, "eligible", "eligible"),
    ],
    ("eligible_contact_list", "external_data_reference email signups experiments"): [
        *[
            (ANN, "a@example.com", 2, 1),
            ("fay", "f@example.com", None, None),
            (None, "n@example.com", None, None),
        ]
    ],
    "not_yet_played_lists": [
        *[
            ("email", person_id, f"{(person_id or 'n')[0]}@example.com")
            for person_id in ("dee", "fay", "gus", None)
        ],
        ("sms", "fay", "5550002"),
    ],
    "incentive_uptake": [
        ("a", "e1", "control", "e1_mon", "mailing_1_control.csv"),
        ("c", "e1", "treatment", "e1_mon", "mailing_1_treatment.csv"),
        ("c", "e3", "treatment", "e3_wed", "mailing_1_treatment.csv"),
    ],
    "recontact_link_merge": [
        ("PH_24oct2017_1", "fake_1@example.invalid", "9170000001", "link/1")
    ],
    ("survey_router_stitch", "response_id router_url"): [
        *[
            (response_id, link)
            for response_id in ("r1", "r2")
            for link in ("x/a", "x/a2")
        ],
        *[
            (response_id, link)
            for response_id in ("r5", "r6")
            for link in ("y/b", "x/")
        ],
        *[("r3", "x/b"), ("r4", "c")],
    ],
    "valid_survey_completes": [
        ("r1", ANN, "US", parse_timestamp("08-01 10:30"), "jo-ann", "r1@example.com"),
        ("r4", CY, "MA", parse_timestamp("07-17 00:00"), "jo-ann", "r4@example.com"),
        (
            "r7",
            "zed_PH_9",
            "PH",
            parse_timestamp("08-03 11:00"),
            "jo-ann",
            "r7@example.com",
        ),
    ],
    "session_sizes": [
        (1, "e1_mon", "Static", 8, 10, 2),
        (2, "e2_tue", "Biased-4", 8, 10, 2),
    ],
    "cooperation_rate_by_round": [
        *[(1, "Static", 1, 8, 7, 0.875), (1, "Static", 2, 2, 2, 1.0)],
        *[(2, "Biased-4", 1, 8, 7, 0.875), (2, "Biased-4", 2, 1, 1, 1.0)],
    ],
    "study_counts": [
        (*cell, 1, 8, 3, 8, 10)
        for cell in [(1, "Static"), (1, "All"), (2, "Biased-4"), (2, "All")]
    ],
    "session_size_histogram": [
        (1, "Static", 1, 8.0, 8.0, 1),
        (2, "Biased-4", 1, 8.0, 8.0, 1),
    ],
    (
        "ingroup_session_rates",
        "outcome ingroup round_num n_rows n_known rate strict_rate",
    ): [
        *[("cooperate", 1, 1, 7, 7, 1.0, 1.0), ("cooperate", 1, 2, 2, 1, 1.0, None)],
        *[("cooperate", 1, 0, 9, 8, 1.0, None), ("cooperate", 0, 1, 1, 1, 0.0, 0.0)],
        *[
            ("cooperate", 0, 0, 1, 1, 0.0, 0.0),
            ("connect", 1, 1, 1, 1, 1.0, 1.0),
            ("connect", 1, 0, 1, 1, 1.0, 1.0),
        ],
    ],
    "tie_contingency_tables": [
        ("connections", "Ingroup", 0, 0, 0.0),
        ("connections", "Ingroup", 1, 1, 1.0),
    ],
    # Node degrees are 1, 2, 1 and five zeros in round 1, then 1 and 1 in round 2.
    "cooperation_by_degree": [
        *[
            ("Static", 0, 5, 1, 1.0, 1.0, 1.0),
            ("Static", 1, 4, 1, 1.0, 1.0, 1.0),
            ("Static", 2, 1, 1, 0.0, 0.0, 0.0),
        ]
    ],
    "round_box_statistics": [
        *[
            ("network_rate", "Static", 1, 1, *[0.875] * 5, 0),
            ("network_rate", "Static", 2, 1, *[1.0] * 5, 0),
        ],
        *[
            ("group_rate", "Biased-4", 1, 1, *[0.875] * 5, 0),
            ("group_rate", "Biased-4", 2, 1, *[1.0] * 5, 0),
        ],
        *[
            ("neighbors", "Static", 1, 8, 0.0, 0.0, 1.0, 0.0, 2.0, 0),
            ("neighbors", "Static", 2, 2, *[1.0] * 5, 0),
        ],
    ],
    "degree_variance_boxes": [("Static", 1, *[(8 - 6**2 / 10) / 9] * 5, 0)],
    (
        "ingroup_rate_boxes",
        "outcome level ingroup n median",
        "facet = 'pairing' AND round_num = 0",
    ): [
        *[
            ("cooperate", "Biased", 1, 1, 1.0),
            ("cooperate", "Biased", 0, 1, 0.0),
            ("connect", "Biased", 1, 1, 1.0),
        ]
    ],
    ("identity_rating_histograms", "variable bin n"): [
        *[("distance_scale", 1, 1), ("distance_scale", 2, 1), ("distance_scale", 3, 1)],
        *[("overlap_scale", 1, 2), ("overlap_scale", 3, 1)],
    ],
    "study_cycle_run": [
        *[("Cycle1", *output) for output in CYCLE_OUTPUTS],
        *[("Pilot", output, 0, 0, Decimal(0)) for output, *_ in CYCLE_OUTPUTS],
    ],
}


def job_of(case: str | tuple) -> str:
    return case if isinstance(case, str) else case[0]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    source = write_tables(
        tmp_path_factory.mktemp("worked"), game_log=game_log(), **OTHER_TABLES
    )
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "case" in item.fixturenames
    ]

    def run_job(name: str, columns: str = "*", condition: str = "true") -> list[tuple]:
        return rows(cli.JOBS[name](spark, source).filter(condition), *columns.split())

    with ThreadPoolExecutor(4) as pool:
        yield {
            case: pool.submit(run_job, *([case] if isinstance(case, str) else case))
            for case in selected_cases
        }


@pytest.mark.parametrize("case", EXPECTED, ids=job_of)
def test_job_output_matches_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXPECTED[case])


def test_kernel_density_of_two_responses_is_mean_of_two_normals(spark, tmp_path):
    def make_response(answer: int) -> tuple:
        answers = [
            answer if question in ("q9_1", "q9_2", "q9_3", "q9_4") else None
            for question in QUESTIONS
        ]
        return f"r{answer}", *[None] * 8, *answers

    survey = {"intake_survey": [make_response(1), make_response(2)]}
    source = write_tables(tmp_path, game_log=game_log(), **OTHER_TABLES | survey)
    # The scale totals are 4 and 8, so the interquartile range is 2.
    bandwidth = 0.9 * 2 / 1.34 * 2**-0.2
    grid = [3 + 6 * point / 511 for point in range(512)]
    densities = [
        (NormalDist(4, bandwidth).pdf(x) + NormalDist(8, bandwidth).pdf(x)) / 2
        for x in grid
    ]
    expected = [
        ("horiz_indiv", "other", point, grid[point], bandwidth, densities[point])
        for point in range(512)
    ]
    assert_same_rows(cli.JOBS["trait_density_curves"](spark, source), expected)


def test_new_cycle_runs_with_cli_options_only(spark, tmp_path):
    source = write_tables(tmp_path, game_log=game_log("Cycle2"), **OTHER_TABLES)
    common_args = [
        "--source",
        source,
        "--output",
        str(tmp_path / "out"),
        "--cycle",
        "Cycle2",
        "--show",
        "0",
    ]
    cli.main(["network_decisions", *common_args])
    assert len(read_csv_rows(tmp_path / "out" / "network_decisions")) == 10
    cli.main(
        [
            "payout_ledger",
            *common_args,
            "--opens",
            "2017-08-01",
            "--closes",
            "2017-08-02",
            "--rates",
            "point=0.01",
        ]
    )
    (payment,) = read_csv_rows(tmp_path / "out" / "ledger_cycle2")
    assert (payment["first_name"], payment["score_exp1"], payment["value"]) == (
        "Jo-Ann",
        "1.000",
        "8.200",
    )


def test_cycle_run_processes_new_cycle_from_csv_logs_in_data_folders(spark, tmp_path):
    source = write_tables(tmp_path, **OTHER_TABLES)
    for (file_name, folder), log_rows in groupby(
        sorted(game_log("Cycle2"), key=lambda row: row[:2]), lambda row: row[:2]
    ):
        (tmp_path / folder / "data").mkdir(parents=True, exist_ok=True)
        with (tmp_path / folder / "data" / file_name).open("w", newline="") as file:
            file.write("id,event,datetime,data name,data value\r\n")
            csv.writer(file).writerows(row[2:] for row in log_rows)
    settings = json.dumps({"Cycle2": {"opens": "2017-07-17", "closes": "2017-09-15"}})
    summary_df = study_cycle_run(
        spark, source, tmp_path / "out", cycles="Cycle2", cycle_settings=settings
    )
    assert_same_rows(summary_df, [("Cycle2", *output) for output in CYCLE_OUTPUTS])
    assert (
        len(read_csv_rows(tmp_path / "out" / "cycle-Cycle2")) == 24
        and not (tmp_path / "out" / "cycle-Pilot").exists()
    )


def test_rejects_cycle_without_logs(spark, study):
    with pytest.raises(ValueError, match="'cycle1' has no logs"):
        study_cycle_run(spark, study, cycles="Pilot,cycle1")
