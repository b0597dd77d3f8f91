"""Generate a deliberately corrupted copy of the study tables. All injected values are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coplay.sources.tables import TABLES

DIRTY_VALUES = (
    *(
        None,
        "",
        " ",
        "_2",
        "3.0",
        "03",
        "3.5",
        " 3",
        "3\n",
        "-0",
        "-1",
        "1e-2",
        "0",
        "1",
        "p1",
    ),
    *("1234567890", "٣", "é", "é", "Ａ", "𝒳", "dummy1", "cooperate", "makeConnection"),
)
DIRTY_TIMESTAMPS = (
    *(None, "", "2017-02-30 10:00:00", "2017-09-14 24:00:00", "2017-09-14T20:00:00"),
    *("2017-03-12 02:30:00", "2017-11-05 01:30:00,5", "2017-09-14 20:00:00,1234567"),
)
DIRTY_TEXT = (
    None,
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
)
DIRTY_LINE_SUFFIXES = ('"', ',"open', '"closed"after', ",", ";", "\t")

UNIQUE_COLUMNS = {"response_id", "row_id"}
NON_NULL_COLUMNS = {
    "intake_survey": {"status", "finished"},
    "panel_members": {"external_data_reference"},
    "opt_outs": {"file_name"},
    "contact_lists": {"file_name"},
    "staff_edits": {"edit_kind"},
    "earlier_study": {"session_id", "pid"},
}


def write_dirty_copy(
    source: Path, target: Path, seed: int = 1, rate: float = 0.01
) -> Path:
    """Copy the tables, corrupting about ``rate`` of the values in every way their constraints allow."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "game_log":
            rows = _corrupt_log(rows, rng, rate)
        elif name == "pilot_files":
            rows = _corrupt_lines(rows, rng, 5 * rate)
        elif name != "codebook":
            rows = _corrupt_cells(name, rows, rng, 2 * rate)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return target


def _corrupt_log(rows: list[dict], rng: random.Random, rate: float) -> list[dict]:
    values_by_field: dict[tuple, list] = {}
    for row in rows:
        values_by_field.setdefault((row["file_name"], row["data_name"]), []).append(
            row["data_value"]
        )
    events_to_duplicate = {
        (row["file_name"], row["id"]) for row in rows if rng.random() < rate
    }
    result = []
    for row in rows:
        mutations = [
            {"data_value": rng.choice(DIRTY_VALUES)},
            {
                "data_value": rng.choice(
                    values_by_field[row["file_name"], row["data_name"]]
                )
            },
            {"datetime": rng.choice(DIRTY_TIMESTAMPS)},
            {
                "data_name": rng.choice(
                    [None, "", "round", "curRound", "pid", "score", "k", "M"]
                )
            },
            {"id": row["id"] + 1},
            {
                "folder": rng.choice(
                    ["", "Cycle1-Notes", "Pilot-Overflow1", "Cycle1-Experiment2"]
                )
            },
            {
                "file_name": rng.choice(
                    ["e1_1.csv", "e1_a_b_2.csv", "e1 +%_x_3.csv", "E1_a_1.csv"]
                )
            },
            {"file_name": rng.choice(["", "_e1_a_1.csv", "e1:/_a_1.csv"])},
            {"event": rng.choice(["", "Q1", "quit", "Connected", "FinalScore"])},
        ]
        random_value = rng.random()
        if random_value > rate:
            result.append(row)
        if random_value < 3 * rate:
            result.append(row | rng.choice(mutations))
        if (row["file_name"], row["id"]) in events_to_duplicate:
            result.append(row | {"id": -row["id"]})
    return result


def _corrupt_lines(rows: list[dict], rng: random.Random, rate: float) -> list[dict]:
    return [
        row
        | {"line_no": 3 * row["line_no"]}
        | (
            {
                "line": rng.choice(
                    [row["line"] + rng.choice(DIRTY_LINE_SUFFIXES), "", ",,"]
                )
            }
            if row["line_no"] > 3 and rng.random() < rate
            else {}
        )
        for row in rows
    ]


def _corrupt_cells(
    name: str, rows: list[dict], rng: random.Random, rate: float
) -> list[dict]:
    def maybe_corrupt(column: str, value: object) -> object:
        column_rate = rate / 10 if column.startswith("q") else rate
        if column in UNIQUE_COLUMNS or rng.random() > 2 * column_rate:
            return value
        if column in NON_NULL_COLUMNS.get(name, ()):
            return "" if isinstance(value, str) else value
        dirty_value = rng.choice(DIRTY_TEXT) if isinstance(value, str) else None
        if isinstance(value, int):
            dirty_value = rng.choice([None, 0, -1, value + 1])
        return rng.choice([dirty_value, rng.choice(rows)[column]])

    result = [
        {column: maybe_corrupt(column, value) for column, value in row.items()}
        for row in rows
    ]
    if UNIQUE_COLUMNS.isdisjoint(rows[0]):
        result += [row for row in result if rng.random() < rate]
    return result
