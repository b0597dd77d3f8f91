"""Tests for ingesting source files and writing output without data loss or duplication.

All file contents are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import csv
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coplay.operators.people import pilot
from coplay.operators.people.questionnaire import Codebook
from coplay.operators.relational import create_local_dataframe
from coplay.sources import delimited, exports, storage
from coplay.sources.csv_files import read_csv, write_csv
from coplay.sources.delimited import MAX_TASK_BYTES, DelimitedFiles
from coplay.sources.log_files import LogStore
from coplay.sources.storage import Folder
from coplay.sources.tables import TABLES, read_table
from tests.support import read_csv_rows, sort_rows, rows, stopped_before_finishing

HEADER = ["id", "event", "datetime", "data name", "data value"]
EDGE_CASE_VALUES = [
    "plain",
    'say "hi"',
    "a,b;c\td",
    "two\nlines",
    '"\n\n"',
    " padded ",
    "c\\d",
    "🙂",
    "#1",
]
LOG_ROWS = [
    (n, "Feedback", "2017-09-14 20:01:02,345", "comment", v)
    for n, v in enumerate(EDGE_CASE_VALUES)
]
LOG_COLUMNS = ("id", "event", "datetime", "data_name", "data_value")


def write_delimited_file(path: Path, records: list, **dialect: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **{"lineterminator": "\n", **dialect}).writerows(records)


def make_export_lines_df(spark, **files: list[str]):
    numbered_lines = [
        (f"{name}.csv", 2 * n, line)
        for name in files
        for n, line in enumerate(files[name])
    ]
    return create_local_dataframe(spark, numbered_lines, TABLES["pilot_files"].schema)


@pytest.mark.parametrize(
    "max_task_bytes", [MAX_TASK_BYTES, 0], ids=["whole files", "in blocks"]
)
def test_logs_load_with_any_delimiter_and_column_order(spark, tmp_path, max_task_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "90")
    game_dir = tmp_path / "in" / "Cycle1-Experiment1"
    write_delimited_file(game_dir / "e1_a_1.csv", [HEADER, *LOG_ROWS])
    write_delimited_file(
        game_dir / "e1_b +%[_1.csv",
        [HEADER, *LOG_ROWS],
        delimiter=";",
        lineterminator="\r\n",
    )
    write_delimited_file(
        game_dir / "e1_é_1.csv",
        [row[::-1] for row in [HEADER, *LOG_ROWS]],
        delimiter="\t",
    )

    store = LogStore(Folder(session, str(tmp_path)))
    store.load(Folder(session, str(tmp_path / "in")), max_task_bytes=max_task_bytes)
    expected = [
        (name, *row) for name in ("e1_a", "e1_b +%[", "e1_é") for row in LOG_ROWS
    ]
    assert rows(store.rows(), "session", *LOG_COLUMNS) == expected
    assert rows(store.rows().select("experiment", "ts").distinct()) == [
        (1, datetime(2017, 9, 14, 20, 1, 2, 345_000))
    ]
    assert read_table(Folder(session, str(tmp_path)), "game_log").count() == len(
        expected
    )


def parse_with_reference_scanner(
    body: str, n_columns: int, max_chars: int
) -> list[tuple]:
    """Parse the text after the header into ``(flaw, text, cells)`` records, one character at a time."""
    records, state, text, cells, is_valid = [], "start", "", [""], True
    for position, char in enumerate(body + "\n"):
        if char == "\n" and (state != "wrapped" or position == len(body)):
            if not is_valid or state == "wrapped" or len(text) > max_chars:
                records += [("bad_quoting", line, None) for line in text.split("\n")]
            elif len(cells) > n_columns:
                records += [("extra_cells", line, None) for line in text.split("\n")]
            else:
                records.append((None, text, "|".join(cells)))
            state, text, cells, is_valid = "start", "", [""], True
            continue
        text += char
        if char == '"' and state != "plain":
            cells[-1] += '"' * (state == "closed")
            state = "closed" if state == "wrapped" else "wrapped"
        elif char == "," and state != "wrapped":
            state, cells = "start", [*cells, ""]
        else:
            is_valid &= state != "closed"
            state, cells[-1] = "wrapped" if state == "wrapped" else "plain", cells[
                -1
            ] + char
    return [record for record in records if record[1]]


@pytest.mark.parametrize(
    "max_task_bytes", [MAX_TASK_BYTES, 0], ids=["whole files", "in blocks"]
)
def test_quote_parsing_matches_reference_at_any_file_size(
    spark, tmp_path, monkeypatch, max_task_bytes
):
    monkeypatch.setattr(delimited, "MAX_RECORD_CHARS", 25)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    rng = random.Random(1)
    tokens = [
        "a",
        '5" wide',
        '"',
        '""',
        ',"',
        '",',
        '"\n',
        ',"x\ny"',
        ",",
        "\n",
        "\n",
        "\n",
    ]
    bodies = ["".join(rng.choices(tokens, k=900)) for _ in range(4)]
    bodies += [
        '1,my 5" screen\n' * 100,
        '1,"never closed\n' + "2,b\n" * 300,
        '"a\n\n\n\n\n\n\n\nb",c\n' * 100,
    ]
    for index, body in enumerate(bodies):
        (tmp_path / str(index)).write_text(
            f"\ufeffOne,Two,Three\n{body}", encoding="utf-8"
        )
    records_df = DelimitedFiles(
        Folder(session, str(tmp_path)), max_task_bytes
    ).records()
    actual_df = records_df.filter(
        "NOT is_header AND header = array('one', 'two', 'three')"
    ).selectExpr(
        "int(right(file_path, 1))", "flaw", "text", "array_join(cells, '|', '')"
    )
    expected = [
        (index, *record)
        for index, body in enumerate(bodies)
        for record in parse_with_reference_scanner(body, 3, 25)
    ]
    assert rows(actual_df) == sort_rows(expected)
    assert expected.count((4, None, '1,my 5" screen', '1|my 5" screen')) == 100


def test_batch_reads_only_its_own_files(spark, tmp_path):
    for name in ("a[1] {x}*.csv", "b.csv", "c.csv"):
        write_delimited_file(tmp_path / name, [["name"], [name]])
    files = DelimitedFiles(Folder(spark, str(tmp_path)))
    for batch in files.in_batches(files.listing, 2):
        records_df = files.records(batch)
        assert len(records_df.inputFiles()) == len(batch)
        assert rows(records_df.filter("NOT is_header"), "text") == sorted(
            (Path(file.path).name,) for file in batch
        )


def test_rejected_files_and_rows_are_quarantined_with_reason(spark, tmp_path):
    game_dir = tmp_path / "in" / "Cycle1-Overflow2"
    write_delimited_file(
        game_dir / "e2_a_1.csv", [HEADER, LOG_ROWS[0], ("x7", "q1", "20:01", "", "")]
    )
    write_delimited_file(game_dir / "e2_a_1 (1).csv", [HEADER, LOG_ROWS[0]])
    write_delimited_file(game_dir / "e2_b_1.csv", [HEADER[:2]])
    write_delimited_file(game_dir / "data" / "e2_c_1.csv", [HEADER])
    write_delimited_file(game_dir / "data" / "_e2_d_1.csv", [HEADER])
    write_delimited_file(game_dir / ".e2 e_1.csv", [HEADER])
    write_delimited_file(game_dir / "_SUCCESS", [])
    write_delimited_file(
        tmp_path / "in" / "Notes" / "e2_a_1.csv", [HEADER, LOG_ROWS[0]]
    )

    store = LogStore(Folder(spark, str(tmp_path)))
    store.load(Folder(spark, str(tmp_path / "in")))
    assert rows(store.manifest(), "status", "file_name", "n_rows", "n_bad_times") == [
        ("bad_folder", "e2_a_1.csv", 1, 0),
        ("bad_header", "e2_b_1.csv", 1, 1),
        ("bad_name", "e2_a_1 (1).csv", 1, 0),
        ("hidden", ".e2 e_1.csv", 0, 0),
        ("hidden", "_e2_d_1.csv", 0, 0),
        ("loaded", "e2_a_1.csv", 2, 1),
        ("loaded", "e2_c_1.csv", 0, 0),
    ]
    assert rows(store.quarantine(), "reason", "raw_text") == [
        *[
            ("bad_folder", None),
            ("bad_header", "id,event"),
            ("bad_name", None),
            ("bad_row", "x7,q1,20:01,,"),
        ]
    ]
    assert store.rows().count() == 1


def test_interrupted_load_resumes_idempotently(spark, tmp_path):
    for day in "abc":
        write_delimited_file(
            tmp_path / "in" / "Pilot-Experiment1" / f"e1_{day}_1.csv",
            [HEADER, *LOG_ROWS],
        )
    store = LogStore(Folder(spark, str(tmp_path)))
    source = Folder(spark, str(tmp_path / "in"))
    with stopped_before_finishing("batch-00000002"):
        store.load(source, files_per_batch=2)
    assert store.manifest().count() == 2
    store.load(source)
    store.load(source)
    assert rows(store.rows().groupBy("session").count()) == [
        (f"e1_{day}", 9) for day in "abc"
    ]


def test_small_logs_are_coalesced_into_few_output_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.files.openCostInBytes")
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    for day in range(60):
        write_delimited_file(
            tmp_path / "in" / "Pilot-Experiment1" / f"e1_{day}_1.csv",
            [HEADER, *LOG_ROWS],
        )
    store = LogStore(Folder(session, str(tmp_path)))
    store.load(Folder(session, str(tmp_path / "in")), files_per_batch=60)
    assert store.rows().count() == 60 * len(LOG_ROWS)
    assert len(store.rows().inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_large_file_records_span_blocks_and_arrow_batches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    write_delimited_file(tmp_path / "e1_a_1.csv", [HEADER, *LOG_ROWS * 5])
    records_df = DelimitedFiles(
        Folder(session, str(tmp_path)), max_task_bytes=0
    ).records()
    values_df = records_df.filter("NOT is_header").select(
        delimited.get_cell_by_header("data_value")
    )
    assert rows(values_df) == sort_rows((value,) for value in EDGE_CASE_VALUES * 5)


def test_read_table_supports_csv_folder_with_mixed_schemas(spark, tmp_path):
    folder = tmp_path / "recontacts.csv"
    write_delimited_file(
        folder / "a.csv", [["Row.Id", "Phone"], ["1.0", "0917"], ["x", ""]]
    )
    write_delimited_file(
        folder / "b.csv", [["phone", "note", "row id"], [7, "a,b", 3]], delimiter=";"
    )
    df = read_table(Folder(spark, str(tmp_path)), "recontacts")
    assert rows(df, "row_id", "phone", "note") == [
        (None,) * 3,
        (1, "0917", None),
        (3, "7", "a,b"),
    ]
    with pytest.raises(FileNotFoundError, match="signups"):
        read_table(Folder(spark, str(tmp_path)), "signups")
    (folder / "c.csv").write_text('row id,phone\n4,"0917\n')
    with pytest.raises(ValueError, match="c.csv has a line with bad_quoting"):
        read_table(Folder(spark, str(tmp_path)), "recontacts")


def test_sorted_report_splits_skewed_key_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(3000).selectExpr(
        "if(id % 10 = 0, string(id), 'dummy1') AS playerid",
        "1 + int(id % 7 = 0) AS round_num",
        "id AS session",
    )
    write_csv(
        df, Folder(session, str(tmp_path)), "decisions", ("round_num", "playerid")
    )
    assert sum("dummy1,1," in part.read_text() for part in tmp_path.rglob("*.csv")) >= 3
    written_rows = [
        (int(row["round_num"]), row["playerid"]) for row in read_csv_rows(tmp_path)
    ]
    assert written_rows == rows(df, "round_num", "playerid")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(alphabet='a ,;"\\\t\n\r#é🙂', min_size=1), min_size=20))
def test_csv_report_round_trips(spark, tmp_path_factory, texts):
    data = [(text, None, text) for text in texts]
    df = create_local_dataframe(spark, data, "first string, gap int, last string")
    report = write_csv(
        df, Folder(spark, str(tmp_path_factory.mktemp("report"))), "texts"
    )
    assert rows(read_csv(report, df.schema)) == sort_rows(data)


def test_rerun_publishes_report_atomically_and_keeps_old_versions(spark, tmp_path):
    output = Folder(spark, str(tmp_path))
    write_csv(spark.range(3), output, "numbers")
    paths_before = set(tmp_path.rglob("*"))
    with stopped_before_finishing("numbers"):
        write_csv(spark.range(2), output, "numbers")
    assert len(read_csv_rows(tmp_path)) == 3
    write_csv(spark.range(1), output, "numbers")
    assert rows(
        read_csv(storage.VersionedFolder(output / "numbers").latest(), "id bigint")
    ) == [(0,)]
    assert paths_before < set(tmp_path.rglob("*"))


def test_export_lines_are_parsed_strictly(spark):
    long_cell = 'x""' * 20_000
    malformed = ['"open;;', '"shut"x;;', "too;few"]
    lines_df = make_export_lines_df(
        spark,
        roster_1=[
            "a;b,c;a",
            '"x;""y""";5" wide; ',
            ';;"z"',
            *malformed,
            f'"{long_cell}";;',
        ],
        completes_1=["a", "caption", '"{""id""}"', "{kept}"],
        breakoffs_1=["a\tb", "caption", "1\t"],
        schedule_1=["a", "no marker follows"],
    )
    layouts_df = exports.infer_file_layouts(lines_df)
    parsed_df = exports.parse_data_lines(lines_df, layouts_df)
    assert rows(
        exports.explode_cells(parsed_df),
        "kind",
        "line_no",
        "position",
        "column_name",
        "value",
    ) == [
        ("breakoffs", 4, 1, "a", "1"),
        ("completes", 6, 1, "a", "{kept}"),
        *[
            ("roster", 2, 1, "a", 'x;"y"'),
            ("roster", 2, 2, "b,c", '5" wide'),
            ("roster", 2, 3, "a", " "),
        ],
        *[("roster", 4, 3, "a", "z"), ("roster", 12, 1, "a", 'x"' * 20_000)],
    ]
    assert rows(exports.get_rejected_lines(parsed_df), "line_no", "reason") == [
        *[(6, "bad_quoting"), (8, "bad_quoting"), (10, "wrong_cell_count")]
    ]
    assert rows(exports.find_files_missing_marker(layouts_df), "file_name") == [
        ("schedule_1.csv",)
    ]
    leftmost_df = (
        exports.read_records(lines_df, ["roster"], ["a"])
        .filter("line_no < 6")
        .select("a")
    )
    assert rows(leftmost_df) == [('x;"y"',), ("z",)]


def test_pilot_answers_are_encoded_and_decoded_with_codebook(spark):
    codebook = Codebook(
        {"q12": "q12_gender"}, {"q6_1": ["Low", "High"], "q12": ["Woman", "Man"]}
    )
    lines_df = make_export_lines_df(
        spark,
        completes_1=["q6_1,q12,q11", "{,,", "High,Man,41.0", "2,man,old"],
        breakoffs_1=["q11,q12,q6_1", ",,", "30,1,7", "31,0,"],
    )
    encoded_df = pilot.harmonize_responses(
        pilot.parse_pilot_records(
            lines_df, pilot.RESPONSE_EXPORT_TYPES, with_answers=True
        ),
        codebook,
    )
    assert rows(
        pilot.apply_codebook_labels(encoded_df, codebook), "q11", "q6_1", "q12_gender"
    ) == [*[(None, None, None), (30, 7, "Woman"), (31, None, None), (41, 2, "Man")]]


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    def list_input_files(*dfs):
        return [
            Path(name.removeprefix("file://")) for df in dfs for name in df.inputFiles()
        ]

    outer_files = list_input_files(storage.materialize(spark.range(3)))
    with storage.scratch_scope():
        inner_files = list_input_files(
            *storage.materialize_all(one=spark.range(3), other=spark.range(4))
        )
        assert all(path.exists() for path in inner_files)
    assert all(path.exists() for path in outer_files) and not any(
        path.exists() for path in inner_files
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_contents(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone-elses").mkdir()
    with storage.scratch_scope():
        assert all(
            str(tmp_path) in name
            for name in storage.materialize(session.range(3)).inputFiles()
        )
    assert (tmp_path / "someone-elses").exists() and not list(tmp_path.glob("*/*"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "table"
        )
