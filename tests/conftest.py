"""Shared fixtures: a Spark session and a small, heavily corrupted study dataset."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from coplay.session import build_session
from tests.dirty_tables import write_dirty_copy
from tests.support import DuckDbReference


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to check that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study(data_folder, tmp_path_factory) -> str:
    return str(
        write_dirty_copy(data_folder / "sf0.001", tmp_path_factory.mktemp("study"))
    )


@pytest.fixture(scope="session")
def sql(study) -> DuckDbReference:
    return DuckDbReference(study)
