"""Schemas and readers for the study's raw tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructField, StructType

from coplay.functions.expressions import quoted
from coplay.operators.people.questionnaire import QUESTIONS
from coplay.operators.relational import blanks_to_null, require_columns
from coplay.sources.delimited import DelimitedFiles, get_cell_by_header
from coplay.sources.log_files import LogStore
from coplay.sources.storage import Folder, materialize


@dataclass(frozen=True)
class TableSpec:
    """A raw table's schema. Empty strings are converted to null, except in the ``filled`` columns."""

    schema: str
    filled: tuple[str, ...] = ()


TABLES = {
    "game_log": TableSpec(
        "file_name string, folder string, id bigint, event string, datetime string, "
        "data_name string, data_value string",
        # The log operators handle empty strings themselves so their filters are pushed down to the scan.
        ("file_name", "folder", "event", "datetime", "data_name", "data_value"),
    ),
    "intake_survey": TableSpec(
        "response_id string, external_data_reference string, start_date timestamp_ntz, "
        "end_date timestamp_ntz, status int, finished int, recipient_first_name string, "
        "recipient_last_name string, recipient_email string, "
        + ", ".join(f"{question} int" for question in QUESTIONS),
        ("response_id",),
    ),
    "codebook": TableSpec(
        "label string, verbose_name string, answers array<string>",
        ("label", "verbose_name"),
    ),
    "pilot_files": TableSpec(
        "file_name string, line_no bigint, line string", ("file_name", "line")
    ),
    "router_links": TableSpec("employee_key_value string, router_url string"),
    "panel_members": TableSpec(
        "external_data_reference string, demo_age int, membership_start_date string"
    ),
    "signups": TableSpec(
        "employee_key_value string, experiment_id string, batch int, email_contact_approved string"
    ),
    "opt_outs": TableSpec(
        "employee_key_value string, email_contact_approved string, file_name string",
        ("file_name",),
    ),
    "contact_lists": TableSpec(
        "external_data_reference string, file_name string, first_name string, email string, "
        "router_url string, sms_consent int, sms_number string",
        ("file_name",),
    ),
    "recontacts": TableSpec("row_id bigint, phone string"),
    "staff_edits": TableSpec(
        "edit_kind string, empanelment_id string, experiment_nbr int, bbid string, email string",
        ("edit_kind",),
    ),
    "earlier_study": TableSpec(
        "session_id bigint, pid bigint, action int, round int, fluid_dummy int"
    ),
}


def read_table(source: Folder, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to ``<name>.csv``. Either may be a file or a directory.

    The game log can also be read from the output of a previous ingest into ``source``. Extra
    columns are preserved, and a missing column raises an error.
    """
    schema = StructType.fromDDL(TABLES[name].schema)
    parquet_path = source / f"{name}.parquet"
    csv_path = source / f"{name}.csv"
    if parquet_path.exists():
        df = source.spark.read.parquet(parquet_path.path)
    elif csv_path.exists():
        df = _read_raw_csv(csv_path, schema)
    elif name == "game_log" and LogStore(source).exists():
        df = LogStore(source).rows().select(*schema.names)
    else:
        raise FileNotFoundError(
            f"found neither {parquet_path.path} nor {csv_path.path}"
        )
    return blanks_to_null(require_columns(df, schema.names, name), TABLES[name].filled)


def _read_raw_csv(location: Folder, schema: StructType) -> DataFrame:
    """Read a raw CSV table. There is no quarantine, so malformed lines raise instead of being dropped."""
    records_df = materialize(DelimitedFiles(location).records(), "records")
    if malformed_row := records_df.filter("flaw IS NOT NULL").first():
        raise ValueError(
            f"{malformed_row.file_path} has a line with {malformed_row.flaw}: {malformed_row.text[:200]!r}"
        )
    headers_df = (
        records_df.filter("is_header")
        .selectExpr("posexplode(header) AS (place, name)")
        .dropna()
    )
    column_rows = (
        headers_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
        .collect()
    )
    if not column_rows:
        raise FileNotFoundError(f"{location.path} holds no file with a header")
    df = records_df.filter("NOT is_header").select(
        *[get_cell_by_header(row.name).alias(row.name) for row in column_rows]
    )
    return df.withColumns(
        {field.name: _cast_field(field) for field in schema if field.name in df.columns}
    )


def _cast_field(field: StructField) -> Column:
    string_col = F.col(quoted(field.name))
    if isinstance(field.dataType, ArrayType):
        return F.from_json(string_col, field.dataType)
    if isinstance(field.dataType, IntegralType):
        string_col = F.regexp_replace(string_col, r"\.0\z", "")
    return string_col.try_cast(field.dataType)
