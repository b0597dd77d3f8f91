"""End-to-end tests for pipeline runs and the CLI."""

from __future__ import annotations

import json
import shutil

import pyarrow.parquet as pq
import pytest

from coplay import cli
from coplay.operators.analysis import hypotheses
from coplay.plans import runs
from coplay.plans.traits import queries as traits
from coplay.sources.storage import Folder, VersionedFolder
from tests.support import (
    assert_same_rows,
    read_csv_rows,
    rows,
    stopped_before_finishing,
)


def test_interrupted_study_run_resumes(spark, study, sql, tmp_path):
    stages_dir = tmp_path / "stages"
    source_dir = shutil.copytree(study, tmp_path / "source")

    def read_stage(stage):
        return spark.read.parquet(
            VersionedFolder(Folder(spark, str(stages_dir / stage))).latest().path
        )

    with stopped_before_finishing("stages/network_rewire_table"):
        runs.study_master_run(spark, source_dir, tmp_path)
    completed_paths = sorted((stages_dir / "network_cooperation_table").iterdir())
    # Changes to the source responses after their stage is persisted must not affect downstream analyses.
    pq.write_table(
        pq.read_table(source_dir / "intake_survey.parquet").slice(0, 0),
        source_dir / "intake_survey.parquet",
    )

    stage_counts = rows(
        runs.study_master_run(spark, source_dir, tmp_path),
        "position",
        "stage",
        "n_rows",
    )
    assert [row[:2] for row in stage_counts] == list(enumerate(runs.STAGES, start=1))
    assert (
        sorted((stages_dir / "network_cooperation_table").iterdir()) == completed_paths
    )
    for _, stage, n_rows in stage_counts:
        stage_df = read_stage(stage)
        assert stage_df.count() == n_rows > 0
        if stage in sql.statements:
            assert_same_rows(stage_df, sql[stage])
    screening_df = read_stage("group_predictor_screen")
    assert_same_rows(
        screening_df, traits.group_predictor_screen(spark, study), tolerance=1e-6
    )
    assert (
        rows(
            runs.study_master_run(spark, source_dir, tmp_path),
            "position",
            "stage",
            "n_rows",
        )
        == stage_counts
    )


def test_network_model_input_requires_condition_column(spark, sql):
    df = spark.createDataFrame(sql["network_cooperation_table"].drop("condition"))
    with pytest.raises(ValueError, match="cooperation table lacks.*condition"):
        hypotheses.build_network_model_input(df, df)


def test_report_tables_are_written_and_returned(spark, study, sql, tmp_path):
    tables: dict[tuple, list] = {}
    for report, name, row_json in rows(
        runs.study_report_tables(spark, study, tmp_path)
    ):
        tables.setdefault((report, name), []).append(
            tuple(json.loads(row_json).values())
        )
    assert len(tables) == 22
    for (report, name), table_rows in tables.items():
        assert len(read_csv_rows(tmp_path / report / name)) == len(table_rows)
        assert name in cli.JOBS
        if name in sql.statements:
            assert_same_rows(table_rows, rows(sql[name]))


def test_cli_writes_sorted_table_and_overwrites_on_rerun(spark, study, sql, tmp_path):
    for _ in range(2):
        cli.main(
            ["network_cooperation_table", "--source", study, "--output", str(tmp_path)]
        )
    written_rows = read_csv_rows(tmp_path / "network_cooperation")
    sort_keys = [
        (row["session"], int(row["round"]), row["pid"]) for row in written_rows
    ]
    assert sort_keys == rows(
        sql["network_cooperation_table"], "session", "round", "pid"
    )
    assert list(written_rows[0]) == sql["network_cooperation_table"].column_names
    assert "" in {row["previous_decision"] for row in written_rows}


def test_cli_saves_result_when_job_writes_no_files(spark, study, tmp_path, capsys):
    cli.main(
        ["signup_matrix", "--source", study, "--output", str(tmp_path), "--show", "2"]
    )
    assert "n_signups" in capsys.readouterr().out
    assert read_csv_rows(tmp_path / "signup_matrix")


def test_job_parameters_are_exposed_as_cli_options():
    cli_args = "payout_ledger --source a --output b --action update --no-convert-currency --seed 3"
    options = cli.build_parser().parse_args(cli_args.split())
    assert (options.action, options.cycle, options.convert_currency, options.seed) == (
        *("update", "Cycle1", False, 3),
    )
