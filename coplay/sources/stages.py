"""Checkpoint the stages of a long-running job so that an interrupted run can resume."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.relational import append, create_local_dataframe
from coplay.sources.storage import SETTINGS_FILE, Folder, VersionedFolder


class StageStore:
    """Checkpoint store for the stages of a single run, each written once."""

    def __init__(self, folder: Folder, **settings: object) -> None:
        """Start or resume a run, raising ``ValueError`` if it was started with different ``settings``."""
        self._folder = folder / "stages"
        self._stored: dict[str, DataFrame] = {}
        settings_versions = VersionedFolder(self._folder, "start")
        if not settings_versions.finished():
            with settings_versions.adding() as settings_dir:
                (settings_dir / SETTINGS_FILE).write_text(json.dumps(settings))
        saved_settings = json.loads(
            (settings_versions.latest() / SETTINGS_FILE).read_text()
        )
        if saved_settings != settings:
            raise ValueError(
                f"{folder.path} holds a run with {saved_settings}; use another folder for {settings}"
            )

    def __getitem__(self, name: str) -> DataFrame:
        """Return the checkpointed output of a completed stage."""
        if name not in self._stored:
            stage_dir = VersionedFolder(self._folder / name).latest()
            self._stored[name] = stage_dir.spark.read.parquet(stage_dir.path)
        return self._stored[name]

    def run(
        self,
        name: str,
        build: Callable[[], DataFrame],
        export: Callable[[DataFrame], object] = lambda df: None,
    ) -> DataFrame:
        """Return a stage's output, building and exporting it first unless it has already completed."""
        versions = VersionedFolder(self._folder / name)
        if not versions.finished():
            with versions.adding() as stage_dir:
                df = build()
                df.write.parquet(stage_dir.path)
                self._stored[name] = stage_dir.spark.read.schema(df.schema).parquet(
                    stage_dir.path
                )
                export(self._stored[name])
        return self[name]

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return the 1-based position and row count of each named stage."""
        position_rows = [
            (name, position, 0) for position, name in enumerate(names, start=1)
        ]
        positions_df = create_local_dataframe(
            self._folder.spark, position_rows, "stage string, position int, one bigint"
        )
        stage_dfs = [
            self[name].select(*alias_columns(stage=F.lit(name), one="1L"))
            for name in names
        ]
        agg_exprs = alias_columns(position="max(position)", n_rows="sum(one)")
        return (
            append(positions_df, *stage_dfs)
            .groupBy("stage")
            .agg(*agg_exprs)
            .orderBy("position")
        )
