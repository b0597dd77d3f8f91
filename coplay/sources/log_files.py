"""Ingest the game platform's per-session CSV logs into a single typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.functions.times import log_timestamp
from coplay.operators.games.events import (
    EXPERIMENT_FROM_FOLDER_SQL,
    IS_LOG_FILE_SQL,
    SESSION_FROM_FILE_SQL,
)
from coplay.operators.relational import append, create_local_dataframe
from coplay.session import default_settings
from coplay.sources.delimited import (
    FILES_PER_BATCH,
    MAX_TASK_BYTES,
    DelimitedFiles,
    get_cell_by_header,
)
from coplay.sources.storage import Folder, VersionedFolder, scratch_scope

REQUIRED_COLUMNS = ("id", "event", "datetime", "data_name", "data_value")
# Logs are stored either directly in the experiment directory or in this subdirectory.
DATA_FOLDER = "data"

# Spark's default 4 MB file open cost would create a task and an output file for every few small logs.
FILE_COST_BYTES = 128 * 1024

_FILE_KEY = ["folder", "in_data_folder", "file_name"]
_LOADED_SCHEMA = (
    "file_name string, folder string, id bigint, event string, datetime string, "
    "data_name string, data_value string, ts timestamp_ntz, experiment int, session string"
)
_QUARANTINE_SCHEMA = (
    f"{_LOADED_SCHEMA}, reason string, raw_text string, in_data_folder boolean"
)
_MANIFEST_SCHEMA = (
    "folder string, file_name string, experiment int, session string, status string, "
    "n_rows bigint, n_ids bigint, n_bad_times bigint, value_chars bigint"
)


class LogStore:
    """Storage for ingested log rows, quarantined rows and a file manifest, written in batches.

    Each batch commits its rows and manifest atomically, and files already in the manifest are
    skipped. Loading is therefore idempotent: an interrupted load can be rerun without duplicates.
    """

    def __init__(self, output: Folder) -> None:
        self._spark = output.spark
        self._batches = VersionedFolder(output / "game_log", "batch")

    def exists(self) -> bool:
        return self._batches.last() is not None

    def manifest(self) -> DataFrame:
        """Return one row per processed file, with its status and content statistics."""
        return self._read("manifest", _MANIFEST_SCHEMA)

    def rows(self) -> DataFrame:
        """Return the valid rows, typed and tagged with their experiment and session."""
        return self._read("rows/kept=true", _LOADED_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return rows of rejected files, malformed lines and rows missing an id or event, with the reason."""
        return self._read("rows/kept=false", _QUARANTINE_SCHEMA)

    def load(
        self,
        source: Folder,
        files_per_batch: int = FILES_PER_BATCH,
        max_task_bytes: int = MAX_TASK_BYTES,
    ) -> None:
        """Ingest every file under ``source`` that is not yet in the manifest.

        Spark cannot read files whose names start with ``_`` or ``.``. Such files are recorded as
        ``hidden`` unless they are empty, and can be loaded once they are renamed.
        """
        # By default, Spark launches one listing task for each file in a batch.
        listing_parallelism = self._spark.sparkContext.defaultParallelism
        spark_conf = {
            "spark.sql.files.openCostInBytes": str(FILE_COST_BYTES),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_parallelism
            ),
        }
        with default_settings(self._spark, spark_conf):
            self._load(source, DelimitedFiles(source, max_task_bytes), files_per_batch)

    def _load(
        self, source: Folder, reader: DelimitedFiles, files_per_batch: int
    ) -> None:
        hidden_files_df = create_local_dataframe(
            self._spark,
            [[uri] for uri in source.hidden_files(depth=3)],
            "file_path string",
        )
        manifest_df = self._read(
            "manifest", f"{_MANIFEST_SCHEMA}, in_data_folder boolean"
        )
        pending_df = _with_path_columns(append(reader.listing, hidden_files_df)).join(
            manifest_df, _FILE_KEY, "left_anti"
        )
        for batch in reader.in_batches(pending_df, files_per_batch):
            readable_files = [file for file in batch if file.path]
            # Reading the whole directory is faster than passing every file path explicitly.
            is_full_load = len(batch) < files_per_batch and not self.exists()
            with scratch_scope(), self._batches.adding() as batch_dir:
                records_df = (
                    reader.records(None if is_full_load else readable_files)
                    if readable_files
                    else None
                )
                self._store(batch, records_df, batch_dir)

    def _store(
        self, batch: Sequence[Row], records_df: DataFrame | None, batch_dir: Folder
    ) -> None:
        file_rows = [(file.file_path, file.path is None) for file in batch]
        files_df = _with_rejection_reason(
            _with_path_columns(
                create_local_dataframe(
                    self._spark, file_rows, "file_path string, hidden boolean"
                )
            )
        )
        stored_df = create_local_dataframe(self._spark, [], _QUARANTINE_SCHEMA)
        if records_df is not None:
            # The file list is bounded by the batch size, so it is safe to broadcast.
            typed_df = _cast_log_records(
                records_df.join(F.broadcast(files_df), "file_path")
            )
            typed_df.write.partitionBy("kept").parquet((batch_dir / "rows").path)
            stored_df = self._spark.read.schema(_QUARANTINE_SCHEMA).parquet(
                (batch_dir / "rows").path
            )
        _build_manifest(files_df, stored_df).write.parquet(
            (batch_dir / "manifest").path
        )

    def _read(self, subpath: str, schema: str) -> DataFrame:
        directories = (
            batch_dir / subpath for batch_dir in self._batches.finished().values()
        )
        paths = [directory.path for directory in directories if directory.exists()]
        if not paths:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)


def _with_path_columns(files_df: DataFrame) -> DataFrame:
    file_name_sql, parent_sql, grandparent_sql = (
        f"url_decode(replace(split_part(file_path, '/', {-position}), '+', '%2B'))"
        for position in (1, 2, 3)
    )
    in_data_folder_sql = f"{parent_sql} = '{DATA_FOLDER}'"
    return files_df.select(
        "*",
        *alias_columns(
            folder=f"if({in_data_folder_sql}, {grandparent_sql}, {parent_sql})",
            in_data_folder=in_data_folder_sql,
            file_name=file_name_sql,
        ),
    )


def _with_rejection_reason(files_df: DataFrame) -> DataFrame:
    """Derive the experiment, session and any rejection reason from each file's folder and name."""
    return files_df.selectExpr(
        "*",
        f"{EXPERIMENT_FROM_FOLDER_SQL} AS experiment",
        f"CASE WHEN {IS_LOG_FILE_SQL} THEN {SESSION_FROM_FILE_SQL} END AS session",
    ).selectExpr(
        "*",
        """CASE WHEN hidden THEN 'hidden' WHEN experiment IS NULL THEN 'bad_folder'
            WHEN session IS NULL THEN 'bad_name' END AS refusal""",
    )


def _cast_log_records(records_df: DataFrame) -> DataFrame:
    """Cast records to the log schema. Files missing a required column stay as raw text, header included."""
    has_required_columns_sql = " AND ".join(
        f"array_position(header, '{name}') > 0" for name in REQUIRED_COLUMNS
    )
    reason_sql = """coalesce(refusal, if(readable, flaw, 'bad_header'),
        CASE WHEN event_id IS NULL OR event IS NULL THEN 'bad_row' END)"""
    return (
        records_df.withColumn("readable", F.expr(has_required_columns_sql))
        .filter("NOT (is_header AND readable)")
        .withColumns(
            {
                name: F.when(F.col("readable"), get_cell_by_header(name))
                for name in REQUIRED_COLUMNS
            }
        )
        .withColumns(
            {
                "event_id": F.expr("try_cast(id AS bigint)"),
                "ts": log_timestamp("datetime"),
            }
        )
        .withColumn("reason", F.expr(reason_sql))
        .selectExpr(
            *_FILE_KEY,
            "event_id AS id",
            *REQUIRED_COLUMNS[1:],
            "ts",
            "experiment",
            "session",
            "reason",
            "if(event_id IS NULL, text, NULL) AS raw_text",
            "reason IS NULL AS kept",
        )
    )


def _build_manifest(files_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    metrics = {
        "n_rows": "count(*)",
        "n_ids": "count(DISTINCT id)",
        "n_bad_times": "count_if(ts IS NULL)",
        "value_chars": "sum(length(data_value))",
    }
    file_stats_df = rows_df.groupBy(*_FILE_KEY).agg(
        *alias_columns(bad_header="max(reason = 'bad_header')", **metrics)
    )
    status_sql = "coalesce(refusal, if(bad_header, 'bad_header', 'loaded')) AS status"
    manifest_df = files_df.join(file_stats_df, _FILE_KEY, "left").selectExpr(
        *_FILE_KEY, "experiment", "session", status_sql, *metrics
    )
    return manifest_df.fillna(0, list(metrics))
