"""Every job that has a SQL statement returns exactly what DuckDB computes from it."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from coplay.cli import JOBS
from coplay.sources import storage
from coplay.sql_statements import PACKAGE_FOLDER, SqlStatements
from tests.support import assert_same_rows, get_query_plan

STATEMENTS = SqlStatements(PACKAGE_FOLDER)


def assert_efficient_plan(frame):
    """No table of a job, final or intermediate, may pair all rows or call Python row by row."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(frame)
    )
    return frame


@pytest.fixture(scope="module")
def results(request, spark, study):
    """Start all selected jobs at once, since each alone leaves most cores idle."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_job_matches_its_statement.__name__
    ]
    write_and_read = storage._write_and_read

    def run(name):
        return assert_efficient_plan(JOBS[name](spark, study)).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(3) as pool:
        patch.setattr(
            storage,
            "_write_and_read",
            lambda frame, to: write_and_read(assert_efficient_plan(frame), to),
        )
        yield {name: pool.submit(run, name) for name in selected}


@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
def test_job_matches_its_statement(results, sql, name):
    assert sql[name].num_rows > 0
    assert_same_rows(results[name].result(), sql[name])


def test_a_standalone_statement_needs_only_the_raw_tables(sql):
    name = "network_rewire_table"
    assert_same_rows(sql.query(STATEMENTS.standalone(name)), sql[name])


def test_filters_and_column_choice_reach_the_scan_of_the_log(spark, study):
    plan = get_query_plan(JOBS["rewiring_resolution"](spark, study))
    assert (
        "EqualTo(folder,Cycle1-Experiment1)" in plan
        and "EqualTo(event,rewiringEvent)" in plan
    )
    assert "In(data_name" in plan and "datetime" not in plan
