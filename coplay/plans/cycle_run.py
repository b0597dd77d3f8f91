"""Pipeline that builds the analysis tables and payouts for each study cycle independently."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.cycles import Cycle, resolve_cycle
from coplay.functions.expressions import alias_columns
from coplay.operators.games.groups import REWIRING_FIELDS
from coplay.operators.relational import append, collect_bounded, create_local_dataframe
from coplay.plans.group import queries as group
from coplay.plans.network import queries as network
from coplay.plans.payouts import queries as payouts
from coplay.plans.study import SourceConfig, StudyContext
from coplay.session import run_concurrently
from coplay.sources.csv_files import publish_report
from coplay.sources.log_files import LogStore
from coplay.sources.storage import Folder, resolve_output_folder, scratch_scope

MAX_FOLDERS = 100_000

_SUMMARY_SCHEMA = (
    "cycle string, output string, n_rows bigint, n_groups bigint, total decimal(28,3)"
)
# One mapping per game: table name -> (builder, output sort columns, column totalled in the summary).
_GAME_TABLES = (
    {
        "network_cooperation_table": (
            network.linked_cooperation,
            network.COOPERATION_ORDER,
            "action",
        ),
        "network_rewire_table": (
            network.linked_rewiring,
            network.REWIRE_ORDER,
            "break_tie",
        ),
    },
    {
        "group_cooperation_table": (
            group.linked_cooperation,
            group.TABLE_ORDER,
            "decision0d1c",
        ),
        "group_rewire_table": (group.linked_rewiring, group.TABLE_ORDER, "connect"),
    },
)


def study_cycle_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cycles: str = "",
    cycle_settings: str = "{}",
) -> DataFrame:
    """Write each cycle's four analysis tables and ledger as CSV, and return a summary row per output.

    ``cycles`` is a comma-separated list of cycle names; by default all cycles with logs are processed.
    ``cycle_settings`` is JSON that overrides a cycle's folders or sets its payment window, for example
    ``{"Cycle2": {"group_folder": "Rerun-Experiment2", "opens": "2018-01-08", "closes": "2018-03-01"}}``.
    Only cycles with a payment window get a ledger. If ``source`` has no game log, the CSV logs in its
    experiment folders are ingested first. Rerunning a cycle overwrites only that cycle's outputs.
    """
    folder = resolve_output_folder(spark, output)
    source = _with_game_log(spark, SourceConfig.of(source), folder)
    selected_cycles = _select_cycles(
        StudyContext(spark, source), cycles, json.loads(cycle_settings)
    )
    tasks = [
        partial(_close_cycle, replace(source, cycle=cycle), folder)
        for cycle in selected_cycles
    ]
    return create_local_dataframe(
        spark,
        [row for rows in run_concurrently(spark, *tasks) for row in rows],
        _SUMMARY_SCHEMA,
    )


def _with_game_log(
    spark: SparkSession, source: SourceConfig, output: Folder
) -> SourceConfig:
    root = Folder(spark, str(source))
    names = root.names()
    if source.log_path or {"game_log", "game_log.parquet", "game_log.csv"}.intersection(
        names
    ):
        return source
    for name in filter(re.compile("Experiment[123]|Overflow[12]").search, names):
        LogStore(output).load(root / name)
    return replace(source, log_path=output.path)


def _select_cycles(
    study: StudyContext, requested: str, settings: dict[str, dict]
) -> list[Cycle]:
    folder_rows = collect_bounded(
        study["game_log"].select("folder").dropna().distinct(),
        MAX_FOLDERS,
        "log folders",
    )
    folders = {row.folder for row in folder_rows}
    matches = (
        re.fullmatch("(.+)-Experiment[12]", folder, re.DOTALL) for folder in folders
    )
    names = (
        requested.split(",")
        if requested
        else sorted({match[1] for match in matches if match} | settings.keys())
    )
    configured = {study.cycle.name: study.cycle} | {
        name: resolve_cycle(name, **overrides) for name, overrides in settings.items()
    }
    cycles = [
        configured.get(name) or resolve_cycle(name) for name in dict.fromkeys(names)
    ]
    for cycle in cycles:
        if not folders & {cycle.network_folder, cycle.group_folder}:
            raise ValueError(
                f"cycle {cycle.name!r} has no logs in {cycle.network_folder} or {cycle.group_folder}"
            )
    paid_cycle_numbers = [cycle.number for cycle in cycles if cycle.pays]
    if len(set(paid_cycle_numbers)) < len(paid_cycle_numbers):
        raise ValueError("each cycle that pays needs a number of its own")
    return cycles


def _close_cycle(source: SourceConfig, output: Folder) -> list[tuple]:
    spark = output.spark
    cycle_name = source.cycle.name
    study = StudyContext(spark, source, REWIRING_FIELDS)
    folder = output / f"cycle-{quote(cycle_name, safe='')}"

    def publish_game_tables(tables: dict[str, tuple]) -> DataFrame:
        summaries = (
            _summarize_output(
                table,
                publish_report(build(study), folder, table, sort_cols),
                "session",
                measure_col,
            )
            for table, (build, sort_cols, measure_col) in tables.items()
        )
        return append(*summaries)

    def publish_ledger() -> DataFrame:
        return _summarize_output(
            "ledger",
            payouts.payout_ledger(spark, source, folder.path),
            "batch_id",
            "value",
        )

    tasks = [partial(publish_game_tables, tables) for tables in _GAME_TABLES] + [
        publish_ledger
    ] * source.cycle.pays
    with scratch_scope():
        return [
            (cycle_name, *row)
            for row in append(*run_concurrently(spark, *tasks)).collect()
        ]


def _summarize_output(
    output: str, df: DataFrame, group_col: str, measure_col: str
) -> DataFrame:
    total_expr = f"CAST(coalesce(sum({measure_col}), 0) AS decimal(28,3))"
    return df.agg(
        *alias_columns(
            output=F.lit(output),
            n_rows="count(*)",
            n_groups=f"count(DISTINCT {group_col})",
            total=total_expr,
        )
    )
