"""Helpers for building small test inputs and comparing tables."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from coplay.operators.games.events import NETWORK_FOLDER
from coplay.operators.relational import create_local_dataframe
from coplay.sources.storage import DONE_MARKER, Folder
from coplay.sources.tables import TABLES
from coplay.sql_statements import PACKAGE_FOLDER, SqlStatements


class GameLogBuilder:
    """Builds a game log event by event."""

    def __init__(self, folder: str = NETWORK_FOLDER, session: str = "e1_day") -> None:
        self.folder, self.session = folder, session
        self.rows: list[tuple] = []
        self._last_id = 0

    def add(self, event: str, at: str = "20:00:00", **fields: object) -> GameLogBuilder:
        self._last_id += 1
        common_values = (
            f"{self.session}_1.csv",
            self.folder,
            self._last_id,
            event,
            f"2017-09-14 {at}",
        )
        field_pairs = [(name, str(value)) for name, value in fields.items()] or [
            (None, None)
        ]
        self.rows += [(*common_values, *pair) for pair in field_pairs]
        return self

    def frame(self, spark: SparkSession) -> DataFrame:
        return make_log_df(spark, self.rows)


def make_log_df(spark: SparkSession, log_rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, log_rows, TABLES["game_log"].schema)


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def read_csv_rows(folder: Path, subdir: str = "") -> list[dict[str, str]]:
    """Read the latest committed version of each report under ``folder`` using Python's ``csv`` module."""
    latest_versions = {
        marker.parents[1]: marker.parent for marker in sorted(folder.rglob(DONE_MARKER))
    }
    records = []
    for part_file in sorted(
        path
        for version in latest_versions.values()
        for path in (version / subdir).rglob("*.csv")
    ):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_finishing(part_of_path: str) -> Iterator[None]:
    """Inject a crash just before a matching folder is marked as done, and assert that the enclosed job fails."""
    original_mark_done = Folder.mark_done

    def crash_on_matching_path(folder: Folder) -> None:
        if part_of_path in folder.path:
            raise SimulatedCrash("stopped on purpose")
        original_mark_done(folder)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "mark_done", crash_on_matching_path)
        yield


class DuckDbReference:
    """Computes reference results by running the package's SQL statements in DuckDB over a folder of raw tables."""

    def __init__(
        self, folder: str | Path, statements: SqlStatements | None = None
    ) -> None:
        self.statements = statements or SqlStatements(PACKAGE_FOLDER)
        self._database = duckdb.connect()
        for name in TABLES:
            path = Path(folder) / f"{name}.parquet"
            self._database.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        """Materialize the statements named in ``dependencies``, then run ad hoc SQL over them and the raw tables."""
        for name in filter(self.statements.__contains__, dependencies):
            for table_name in [*self.statements.inputs(name), name]:
                self._database.execute(
                    f"CREATE TABLE IF NOT EXISTS {table_name} AS {self.statements[table_name]}"
                )
        return pa.table(self._database.sql(sql))


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a table's rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    elif columns:
        table = table.select(columns)
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return non_float_key, [
            round(v, 7) if isinstance(v, float) else -math.inf for v in row
        ]

    return sorted(records, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | list[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names
        expected_rows = rows(expected)
    else:
        expected_rows = sort_rows(expected)
    actual_rows = sort_rows(actual) if isinstance(actual, list) else rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"{actual_row} is not {expected_row}, among {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-2
        )
    return actual == expected
