"""Synthetic study dataset with one session of each game, small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coplay.operators.people.questionnaire import FUNNEL_ITEMS
from coplay.sources.tables import TABLES
from tests.support import GameLogBuilder

ANN, BO, CY = "ann", "bo_PH_1", "cy_MA_2"


def build_network_session_log(cycle: str) -> GameLogBuilder:
    """Build an eight-player static network with edges a-b and b-c; c logs in late and b has no score."""
    log = (
        GameLogBuilder(f"{cycle}-Experiment1", "e1_mon")
        .add("initParameters", k=0)
        .add("initStart")
    )
    for pid, event_time, user_agent in [
        ("a", "19:59:00", "Windows"),
        ("a", "20:00:00,900", "iPhone"),
        ("b", "19:58:00", "X11"),
    ]:
        log.add(
            "clientLogIn",
            event_time,
            clientId=pid,
            userAgent=user_agent,
            ipAddress=f"10.0.0.{len(user_agent)}",
        )
    log.add("clientLogIn", "20:00:01", clientId="c")
    log.add("Connected", playerId1="a", playerId2="b").add(
        "Connected", playerId1="c", playerId2="b"
    )
    for pid, round_num, event_time, action in [
        *[("a", "p1", "20:00:10", "defect"), ("dummy1", "p1", "20:00:10", "defect")],
        *[
            ("dummy1", 1, "20:01:00", "cooperate"),
            ("a", 1, "20:01:04", "cooperate"),
            ("b", 1, "20:01:02", "defect"),
        ],
        *[(pid, 1, "20:01:02,999", "cooperate") for pid in "cdefg"],
        *[("a", 2, "20:02:00", "cooperate"), ("b", 2, "20:02:03", "cooperate")],
    ]:
        log.add("cooperationEvent", event_time, pid=pid, round=round_num, action=action)
    return log.add(
        "FinalScore", a=100, c=300, **dict.fromkeys([*"defgh", "dummy1"], 50)
    )


def build_group_session_log(cycle: str) -> GameLogBuilder:
    """Build a session where groups change after round 1; only b and c log a new group, and a2 rewires without one."""
    log = GameLogBuilder(f"{cycle}-Experiment2", "e2_tue")
    log.add("Settings", M=4, sameGroupConnectivity=0.6, diffGroupConnectivity=0.2).add(
        "StepStart", step="initStep"
    )
    log.add("clientLogIn", "19:59:00", clientId="b", userAgent="Android; Linux")
    log.add("clientLogIn", "19:59:00", clientId="a2")
    for question, answer in [
        ("q1", "randomly"),
        ("q2", "Net_total"),
        ("q1", "randomly"),
        ("q3", "net_total"),
    ]:
        log.add(question, pid="b", answer=answer)
    log.add("ChooseGroup", pid="b", curRound=1, group=2).add(
        "ChooseGroup", pid="idle", curRound=1, group=2
    )
    log.add(
        "CooperationDecision", "20:01:06", pid="b", curRound=1, group=1, cooperation=0
    )
    for pid in ["a2", *"cdefg", "dummy1"]:
        log.add("ChooseGroup", pid=pid, curRound=1, group=1)
        log.add(
            "CooperationDecision",
            "20:01:00",
            pid=pid,
            curRound=1,
            group=1,
            cooperation=1,
        )
    log.add("GroupChangeRoll", roll=0.1)
    log.add("ChangeGroup", pid="b", curRound=1, group=3).add(
        "ChangeGroup", pid="c", curRound=1, group=1
    )
    log.add("RewiringDecision", pid="a2", curRound=1, group=2, decision=0)
    log.add("RewiringDecision", pid="b", curRound=1, group=3, decision=1)
    for pid, seconds, target_group, choice in [
        ("a2", "00", 1, 1),
        ("a2", "00", 2, 1),
        ("b", "01", 3, 1),
        ("c", "05", "_1", 7),
    ]:
        log.add(
            "CooperationDecision",
            f"20:02:{seconds}",
            pid=pid,
            curRound=2,
            group=target_group,
            cooperation=choice,
        )
    log.add("Connected", playerId1="a2", playerId2="b").add(
        "Connected", playerId1="b", playerId2="c"
    )
    for pid, score in {"b": 10, "a2": 20, "c": 30, "d": 40}.items():
        log.add("FinalScore", pid=pid, score=score)
    for pid, distance, overlap in [
        ("b", 10, 20),
        ("b", 30, 20),
        ("c", 50, 80),
        ("a2", 99, 99),
    ]:
        log.add("DIFI", pid=pid, distanceScale=distance, overlapScale=overlap)
    return log


def game_log(cycle: str = "Cycle1") -> list[tuple]:
    timed_log = (
        GameLogBuilder(f"{cycle}-Experiment3", "e3_wed")
        .add("clientLogIn", clientId="c")
        .add("GameStart")
    )
    timed_log.add("PlayerWaiting", "20:00:10", player="c")
    invalid_log = GameLogBuilder(f"{cycle}-Overflow1", "e1_odd").add(
        "Connected", "noon", playerId1="a"
    )
    for action in ("cooperate", "defect"):
        invalid_log.add("cooperationEvent", pid="dummy2", round=1, action=action)
    invalid_log.rows += [
        invalid_log.rows[0],
        ("test_e1_odd_1.csv", *invalid_log.rows[1][1:]),
    ]
    pilot_log = (
        GameLogBuilder("Pilot-Experiment1", "e1_mon")
        .add("initStart")
        .add("FinalScore", **{"1001": 70})
    )
    for pid in ("1001", "1003", "tester"):
        pilot_log.add("clientLogIn", clientId=pid)
    return [
        row
        for log in (
            build_network_session_log(cycle),
            build_group_session_log(cycle),
            timed_log,
            invalid_log,
            pilot_log,
        )
        for row in log.rows
    ]


def _make_survey_response(
    name,
    person_id,
    start,
    end,
    status=0,
    finished=1,
    n_items=0,
    consent=1,
    closing=None,
) -> tuple:
    timestamps = [ts and datetime.fromisoformat(f"2017-{ts}") for ts in (start, end)]
    items = [1] * n_items + [None] * (len(FUNNEL_ITEMS) - n_items)
    return (
        name,
        person_id,
        *timestamps,
        status,
        finished,
        "jo-ann",
        "Lee",
        f"{name}@example.com",
        consent,
        *items,
        closing,
    )


PILOT_FILES = {
    "completes": [
        "response_id,external_reference,last_name,first_name,q3,q6_1,q39",
        *[
            "{,,,,,,",
            "p1,P1,Lee,Al,Yes,Low,Done",
            "p2,P2,Ng,Bea,Yes,,",
            "p3,P3,lee,Al,,,",
        ],
    ],
    "breakoffs": ["response_id;external_reference;name;q3", ";;;", "p4;P4;Ng, Cy;1"],
    "roster": [
        "last_name,first_name,userid",
        "Lee,Al,1001.0",
        "Lee,Al,1002",
        "Ng,Bea,nan",
        "Ng,Cy,1004",
    ],
    "schedule": [
        "response_id,external_reference,q1",
        "{,,",
        's1,P1,"8pm, 10pm"',
        "s2,P2,",
        "s4,P4,9pm",
    ],
    "extra": ["response_id,external_reference,status", "x1,P2,0", "x2,P5,0"],
    "panel": ["external_reference,membership_start", "P1,13719067200", "P6,unknown"],
}

OTHER_TABLES = {
    "intake_survey": [
        _make_survey_response(
            "r1", ANN, "08-01 10:00", "08-01 10:30", n_items=78, closing=1
        ),
        _make_survey_response("r2", ANN, "09-14 23:00", "09-15 00:00:01"),
        _make_survey_response(
            "r3", BO, "08-01 10:00", "08-01 10:01:30", finished=0, n_items=77
        ),
        _make_survey_response("r4", CY, "07-17 00:02", "07-17 00:00"),
        _make_survey_response("r5", "dee", "08-01 10:00", "08-01 11:00", status=1),
        _make_survey_response("r6", "dee", "08-02 10:00", "08-02 11:00", finished=0),
        _make_survey_response("r7", "", "08-03 10:00", "08-03 11:00"),
        _make_survey_response("r8", "fay", None, None, consent=None),
    ],
    "router_links": [
        (ANN, "x/a"),
        (ANN, "x/a2"),
        (BO, "x/b"),
        (CY, "c"),
        ("dee", "y/b"),
        ("dee", "x/"),
        (None, "x/z"),
    ],
    "panel_members": [
        (ANN, 30, "10/2/2017"),
        (ANN, 31, "10/11/2017"),
        (CY, 40, "soon"),
        ("eve", 50, "9/12/2017"),
    ],
    "signups": [
        *[
            (ANN, "1", 1, "Y"),
            (ANN, "3.0", 1, "Y"),
            (BO, "nu", 2, "Y"),
            ("dee", "nu", 1, "N"),
            (None, "1", 1, "Y"),
        ],
        *[(CY, "2", 2, "n"), (CY, "2", 1, "Y"), (CY, "9", 1, None)],
    ],
    "opt_outs": [
        (ANN, "N", "day1.csv"),
        ("gus", "N", "day2.csv"),
        ("fay", "n", "day2.csv"),
    ],
    "contact_lists": [
        *[
            (person_id, "master.csv", None, f"{pid}@example.com", f"x/{pid}", 0, None)
            for person_id, pid in [
                (ANN, "a"),
                (BO, "b"),
                ("dee", "d"),
                ("fay", "f"),
                ("gus", "g"),
                (None, "n"),
            ]
        ],
        (ANN, "sms.csv", None, None, None, 1, "5550001"),
        ("fay", "sms.csv", None, None, None, 1, "5550002"),
        *[
            (None, f"mailing_1_{arm}.csv", None, None, f"x/{pid}", None, None)
            for arm, pid in [("control", "a"), ("treatment", "c"), ("test", "b")]
        ],
        *[
            (
                f"PH_24oct2017_{n}",
                "recontact_links.csv",
                None,
                None,
                f"link/{n}",
                None,
                None,
            )
            for n in (1, 7)
        ],
    ],
    "recontacts": [(5, "639170000001"), (2, "639170000002"), (3, "630212345678")],
    "staff_edits": [
        ("nonstart", None, None, "a2", None),
        ("id_fix", "zed_PH_9", None, None, "r7@example.com"),
    ],
    "codebook": [
        ("q3", "consent", ["Yes"]),
        ("q6_1", "outgoing", ["Low", "High"]),
        ("q39", "closing", ["Done"]),
    ],
    "pilot_files": [
        (f"{kind}_1.csv", *line)
        for kind in PILOT_FILES
        for line in enumerate(PILOT_FILES[kind], 1)
    ],
}


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLES[name].schema))
        arrow_table = pa.table(list(zip(*rows, strict=True)), schema=schema)
        if name == "intake_survey":
            arrow_table = arrow_table.append_column("q18_text", [["typed"] * len(rows)])
            arrow_table = arrow_table.append_column("q23_text", [[""] * len(rows)])
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
