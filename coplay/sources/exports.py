"""Parse questionnaire exports stored as numbered lines, with per-file delimiters and columns.

Lines are split within their partition and joined to just one small layout row per file, so parsing
scales with both the number of files and their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import nested_literal, alias_columns, quoted
from coplay.operators.relational import lookup_join

DELIMITERS = (",", ";", "\t")

# In these exports, column metadata ends with a marker line that starts with a brace.
KINDS_WITH_MARKER = ("completes", "schedule")
# In these exports, column metadata is a single caption row after the header.
KINDS_WITH_CAPTION_ROW = ("breakoffs",)

LINE_KEY = ["file_name", "line_no"]

_FILE_KIND_EXPR = "substring_index(file_name, '_', 1)"


def detect_delimiter(header_col: str) -> Column:
    """Return the most frequent delimiter in a header line, breaking ties by ``DELIMITERS`` order."""
    candidates = [
        F.struct(
            F.regexp_count(header_col, F.lit(delimiter)).alias("uses"),
            F.lit(-rank).alias("preference"),
            F.lit(delimiter).alias("mark"),
        )
        for rank, delimiter in enumerate(DELIMITERS)
    ]
    return F.greatest(*candidates)["mark"]


def split_into_cells(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Split ``input_col`` on each row's ``delimiter`` into an array of cells, preserving quotes.

    The array is null if a quoted cell is not closed or has text after its closing quote.
    """
    cells_by_delimiter = [
        F.when(
            F.col("delimiter") == delimiter,
            F.regexp_extract_all(
                F.concat(input_col, "delimiter"),
                F.lit(rf'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^{delimiter}]*+){delimiter}'),
            ),
        )
        for delimiter in DELIMITERS
    ]
    cells_sql = f"CASE WHEN array_join(_raw, delimiter) = {input_col} THEN _raw END"
    split_df = df.withColumn("_raw", F.coalesce(*cells_by_delimiter))
    # Exploding a single-element array stops pushed-down filters from re-evaluating the split.
    return split_df.withColumn(output_col, F.expr(f"explode(array({cells_sql}))")).drop(
        "_raw"
    )


def filter_by_file_kind(lines_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Filter lines by file kind, which is the file name up to the first underscore."""
    return lines_df.filter(F.expr(_FILE_KIND_EXPR).isin(*kinds))


def infer_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Infer each file's kind, delimiter, column names and the last line number before its data."""
    headers_df = lines_df.groupBy("file_name").agg(
        *alias_columns(
            header_line="min_by(line, line_no)",
            header_no="min(line_no)",
            marker_no="""min(line_no) FILTER (WHERE startswith(line, '{') OR startswith(line, '"{'))""",
        )
    )
    captions_df = (
        filter_by_file_kind(lines_df, KINDS_WITH_CAPTION_ROW)
        .selectExpr(
            *LINE_KEY,
            "row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS nth",
        )
        .filter("nth = 2")
        .selectExpr("file_name", "line_no AS caption_no")
    )
    kind = F.expr(_FILE_KIND_EXPR)
    layouts_df = headers_df.join(captions_df, "file_name", "left").withColumns(
        {
            "kind": kind,
            "delimiter": detect_delimiter("header_line"),
            "data_after": F.when(
                kind.isin(*KINDS_WITH_MARKER), F.col("marker_no")
            ).otherwise(F.coalesce("caption_no", "header_no")),
        }
    )
    return split_into_cells(layouts_df, "header_line", "header").selectExpr(
        "file_name",
        "kind",
        "delimiter",
        f"transform(header, cell -> {unquote_cell_sql('cell')}) AS header",
        "data_after",
    )


def find_files_missing_marker(layouts_df: DataFrame) -> DataFrame:
    """Return exports that lack their end-of-metadata marker and therefore yield no data lines."""
    return layouts_df.filter("data_after IS NULL").select("file_name", "kind")


def parse_data_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return each data line with its layout, its ``cells`` and a rejection ``reason`` if invalid."""
    data_df = lookup_join(lines_df, layouts_df, ["file_name"]).filter(
        "line_no > data_after"
    )
    return split_into_cells(data_df, "line", "cells").selectExpr(
        "*",
        """CASE WHEN header IS NULL THEN 'bad_header' WHEN cells IS NULL THEN 'bad_quoting'
            WHEN size(cells) <> size(header) THEN 'wrong_cell_count' END AS reason""",
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, with their rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(*LINE_KEY, "reason", "line")


def explode_cells(parsed_df: DataFrame) -> DataFrame:
    """Explode valid lines into one row per non-empty cell."""
    return (
        parsed_df.filter("reason IS NULL")
        .selectExpr(*LINE_KEY, "kind", "header", "posexplode(cells) AS (index, cell)")
        .filter(_is_non_empty_sql("cell"))
        .selectExpr(
            *LINE_KEY,
            "index + 1 AS position",
            "kind",
            "header[index] AS column_name",
            f"{unquote_cell_sql('cell')} AS value",
        )
    )


def read_records(
    lines_df: DataFrame,
    kinds: Sequence[str],
    columns: Sequence[str],
    questions: Sequence[str] = (),
) -> DataFrame:
    """Parse the valid, non-empty lines of the given file kinds, selecting cells by column name.

    Each of ``columns`` becomes a column, and ``questions`` become the ``answers`` array. For
    duplicate column names, the leftmost non-empty cell is used. Column indices are resolved once
    per file, or per line in files with duplicate column names.
    """
    filtered_df = filter_by_file_kind(lines_df, kinds)
    indices_template = (
        "transform(headings, heading -> int(array_position({header}, heading)) - 1)"
    )
    layouts_df = (
        infer_file_layouts(filtered_df)
        .withColumn("headings", nested_literal([*columns, *questions], "array<string>"))
        .selectExpr(
            "*",
            f"if(header = array_distinct(header), {indices_template.format(header='header')}, NULL) AS places",
        )
    )
    masked_header_sql = f"zip_with(header, cells, (name, cell) -> if({_is_non_empty_sql('cell')}, name, NULL))"
    values_sql = f"""transform(coalesce(places, {indices_template.format(header=masked_header_sql)}),
        place -> {unquote_cell_sql("get(cells, place)")})"""
    # Splitting costs far more than a shuffle, so repartition first to balance the load.
    return (
        parse_data_lines(filtered_df.repartition(*LINE_KEY), layouts_df)
        .filter(
            f"reason IS NULL AND exists(cells, cell -> {_is_non_empty_sql('cell')})"
        )
        .selectExpr(*LINE_KEY, "kind", f"{values_sql} AS found")
        .selectExpr(
            *LINE_KEY,
            "kind",
            *[
                f"found[{index}] AS {quoted(name)}"
                for index, name in enumerate(columns)
            ],
            f"slice(found, {len(columns) + 1}, {len(questions)}) AS answers",
        )
    )


def _is_non_empty_sql(cell: str) -> str:
    return f"""({cell} <> '' AND {cell} <> '""')"""


def unquote_cell_sql(cell: str) -> str:
    """Build a SQL expression that unquotes a cell and returns null if it is empty."""
    return f"""CASE WHEN NOT startswith({cell}, '"') THEN if({cell} = '', NULL, {cell})
        WHEN {cell} <> '""' THEN replace(substr({cell}, 2, length({cell}) - 2), '""', '"') END"""
