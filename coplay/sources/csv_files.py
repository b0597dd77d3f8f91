"""CSV report I/O: header row, quotes escaped by doubling, nulls as empty fields, whitespace preserved."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coplay.functions.expressions import quoted
from coplay.sources.storage import SETTINGS_FILE, Folder, VersionedFolder, materialize

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(
    frame: DataFrame,
    output: Folder,
    name: str,
    order: Sequence[str] = (),
    split_by: str | None = None,
    settings: Mapping[str, object] | None = None,
) -> Folder:
    """Write a new version of the report ``name``, replacing the previous one once the write completes.

    If ``order`` is given, rows are globally sorted across part files. The remaining columns act as
    tiebreakers, so a skewed sort key is still spread over multiple files. If ``split_by`` is given,
    the output is partitioned into ``for_<column>=<value>`` subfolders whose files retain all
    columns. ``settings``, such as a seed, are saved as JSON alongside the data files.
    """
    if order:
        frame = frame.orderBy(
            *[
                F.asc_nulls_last(quoted(key))
                for key in dict.fromkeys([*order, *frame.columns])
            ]
        )
    if split_by:
        writer = frame.withColumn(f"for_{split_by}", F.col(split_by)).write
        writer = writer.partitionBy(f"for_{split_by}")
    else:
        writer = frame.write
    with VersionedFolder(output / name).adding() as report_dir:
        writer.options(**CSV_OPTIONS).csv(report_dir.path)
        if settings:
            (report_dir / SETTINGS_FILE).write_text(json.dumps(settings))
    return report_dir


def publish_report(
    frame: DataFrame, output: Folder, name: str, order: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame, write it as the report ``name``, and return it for reuse."""
    materialized_df = materialize(frame, name)
    write_csv(materialized_df, output, name, order)
    return materialized_df


def read_csv(report_dir: Folder, schema: StructType | str) -> DataFrame:
    """Read a report with an explicit schema, failing fast on a mismatched header or malformed value."""
    return (
        _reader(report_dir)
        .schema(schema)
        .csv(report_dir.path, enforceSchema=False, mode="FAILFAST")
    )


def read_csv_header(report_dir: Folder) -> list[str]:
    """Return a report's column names, or an empty list if a partitioned write produced no data files."""
    if all(name.startswith(("_", ".")) for name in report_dir.names()):
        return []
    return _reader(report_dir).csv(report_dir.path).columns


def _reader(report_dir: Folder):
    return report_dir.spark.read.options(
        **CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
