"""Test that incrementally updated tables match batch results regardless of arrival order or restarts."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coplay.operators.games.events import GROUP_FOLDER
from coplay.plans.study import StudyContext
from coplay.sources.storage import Folder
from coplay.streaming.participation import PlayerParticipation
from coplay.streaming.refresh import CooperationRefresh
from tests.support import (
    GameLogBuilder,
    assert_same_rows,
    make_log_df,
    rows,
    stopped_before_finishing,
)


@pytest.fixture(scope="module")
def arrivals(study, tmp_path_factory) -> str:
    """Split the shuffled log into three files so that most events span multiple files."""
    input_dir = tmp_path_factory.mktemp("arrivals")
    log = pq.read_table(Path(study) / "game_log.parquet")
    for part in range(3):
        pq.write_table(
            log.take(list(range(part, log.num_rows, 3))), input_dir / f"{part}.parquet"
        )
    return str(input_dir)


def test_running_stream_ingests_new_files_and_deduplicates_sessions(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    job = PlayerParticipation(Folder(spark, str(tmp_path)))
    query = job.start(Folder(spark, str(input_dir)), every="200 milliseconds")
    try:
        for session in ("e1_mon", "e1_tue", "e1_mon"):
            login = GameLogBuilder(session=session).add("clientLogIn", clientId="a")
            login.frame(spark).write.parquet(str(input_dir), "append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "pid", "sessions_exp1", "sessions_exp2") == [("a", 2, 0)]


def test_incremental_refresh_matches_full_rebuild(spark, study, sql, tmp_path):
    context = StudyContext(spark, study)
    refresh = CooperationRefresh(Folder(spark, str(tmp_path)))
    late_filter = "id > 200 AND hash(file_name) > 0"
    initial_df = context["game_log"].filter(f"NOT ({late_filter})")
    late_df = context["game_log"].filter(late_filter)
    refresh.apply(1, initial_df, context.crosswalk)
    with stopped_before_finishing("cooperation/change-00000002"):
        refresh.apply(2, late_df, context.crosswalk)
    with pytest.raises(ValueError, match="delivery 2 was interrupted"):
        refresh.apply(3, late_df, context.crosswalk)
    for delivery_id, delivery_df in [(2, late_df), (2, late_df), (1, initial_df)]:
        refresh.apply(delivery_id, delivery_df, context.crosswalk)

    assert_same_rows(
        refresh.table.read().drop("last_delivery"), sql["network_cooperation_table"]
    )
    assert set(rows(refresh.summary(), "last_delivery")) == {(1,), (2,)}


def test_single_session_delivery_reads_and_writes_only_its_bucket(
    spark, study, tmp_path
):
    def build_session_rows(name: str, rounds: range) -> list[tuple]:
        log = GameLogBuilder(session=name).add("initParameters", k=0)
        for round_num in range(1, rounds.stop):
            for pid in "abcdefgh":
                log.add(
                    "cooperationEvent", pid=pid, round=round_num, action="cooperate"
                )
        return log.rows[-24 * len(rounds) - 1 :]

    refresh = CooperationRefresh(Folder(spark, str(tmp_path)))
    crosswalk = StudyContext(spark, study).crosswalk
    history = [
        row for day in range(12) for row in build_session_rows(f"e1_{day}", range(1, 3))
    ]
    refresh.apply(1, make_log_df(spark, history), crosswalk)
    (session_file,) = refresh.deliveries.read(
        touched=spark.sql("SELECT 'e1_0' AS session")
    ).inputFiles()
    bucket = Path(session_file).parent.name
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("*.parquet")
        if path.parent.name != bucket
    }
    # Temporarily corrupt the other buckets so that the delivery fails if it reads them.
    for path in other_files:
        path.write_bytes(b"unreadable")
    refresh.apply(
        2, make_log_df(spark, build_session_rows("e1_0", range(3, 4))), crosswalk
    )
    for path, content in other_files.items():
        path.write_bytes(content)
    assert {
        path.parent.name for path in tmp_path.glob("*/change-00000002/**/*.parquet")
    } == {bucket}
    assert other_files and rows(refresh.summary(), "n_rows", "last_delivery") == [
        *[(16, 1)] * 11,
        (24, 2),
    ]


def test_late_arriving_setting_removes_session(spark, study, tmp_path):
    log = GameLogBuilder().add("initParameters", k=0)
    for round_num in (1, 2):
        for pid in "abcdefgh":
            log.add("cooperationEvent", pid=pid, round=round_num, action="cooperate")
    refresh = CooperationRefresh(Folder(spark, str(tmp_path)))
    crosswalk = StudyContext(spark, study).crosswalk
    refresh.apply(1, log.frame(spark), crosswalk)
    assert rows(refresh.summary()) == [("e1_day", 16, 16, 0, 0, 1)]
    refresh.apply(
        2, GameLogBuilder().add("initParameters", k=0.5).frame(spark), crosswalk
    )
    assert refresh.summary().isEmpty()
