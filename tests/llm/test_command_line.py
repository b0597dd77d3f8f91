"""Tests for the corpus job CLI."""

from __future__ import annotations

from coplay.llm.__main__ import JOBS, main
from tests.llm.support import make_documents_df, write_source_tables
from tests.support import rows


def test_job_accepts_options_and_writes_parquet(spark, tmp_path, capsys):
    source_dir = write_source_tables(
        tmp_path, documents=make_documents_df(spark, [(1, "a b c d")])
    )
    main(
        [
            "packed_pieces",
            "--source",
            source_dir,
            "--output",
            str(tmp_path / "out"),
            "--max-tokens",
            "3",
        ]
    )
    assert rows(
        spark.read.parquet(capsys.readouterr().out.strip()), "piece", "length"
    ) == [(0, 3), (1, 2)]
    assert len(JOBS) == 10
