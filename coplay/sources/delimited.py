"""Read directories of CSV files with varying delimiters and column order.

The same parsing rules apply regardless of file size. A file's first line is its header. A quote
starts a quoted cell only at the beginning of the cell and is literal anywhere else in an unquoted
cell. A quoted cell escapes quotes by doubling them and may contain delimiters and line breaks. A
record with an unclosed quote, or with text after a closing quote, is returned line by line and
flagged as malformed, so no line is dropped.

Small files are read in a single pass by one task, including the header. Larger files are read in
blocks by multiple tasks, and record boundaries are then resolved across blocks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.relational import append, lookup_join
from coplay.sources.exports import (
    DELIMITERS,
    unquote_cell_sql,
    detect_delimiter,
    split_into_cells,
)
from coplay.sources.storage import Folder, materialize

FILES_PER_BATCH = 20_000
MAX_TASK_BYTES = 16 * 1024**2
# Records longer than this are assumed to result from a stray quote and are treated as malformed.
MAX_RECORD_CHARS = 4 * 1024**2

_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|deflate|lz4|snappy|zst)\z"
_OPEN_QUOTED_CELL_PATTERN = '"[^"]*+(?:""[^"]*+)*+'


class DelimitedFiles:
    """Reader for a single delimited file or all files under a directory."""

    def __init__(self, location: Folder, max_task_bytes: int = MAX_TASK_BYTES) -> None:
        self._location = location
        self._in_blocks = (F.col("_metadata.file_size") > max_task_bytes) | F.col(
            "_metadata.file_name"
        ).rlike(_COMPRESSED_SUFFIX_PATTERN)

    @cached_property
    def listing(self) -> DataFrame:
        """One row per file with its URI (``file_path``), unencoded ``path`` and ``in_blocks`` flag."""
        files_df = self._reader().format("binaryFile").load(self._location.path)
        return files_df.select(
            "_metadata.file_path", "path", self._in_blocks.alias("in_blocks")
        )

    @staticmethod
    def in_batches(
        files_df: DataFrame, size: int = FILES_PER_BATCH
    ) -> Iterator[Sequence[Row]]:
        """Iterate over rows from :attr:`listing` in batches of at most ``size``."""
        return batched(files_df.hint("rebalance").toLocalIterator(), size)

    def records(self, batch: Sequence[Row] | None = None) -> DataFrame:
        """Parse the records in a batch of files, or in all files if no batch is given.

        Each row includes ``file_path``, ``header`` and ``is_header``. ``header`` holds the column
        names, lowercased and with spaces and dots replaced by underscores. ``text`` is the raw
        record. Use :func:`get_cell_by_header` to read ``cells``, which is null if ``flaw`` is set.
        """
        if batch is None:
            whole_file_paths = [self._location.path]
            block_file_paths = (
                [] if self.listing.filter("in_blocks").isEmpty() else whole_file_paths
            )
        else:
            whole_file_paths, block_file_paths = (
                [
                    _escape_glob(file.path)
                    for file in batch
                    if file.in_blocks == in_blocks
                ]
                for in_blocks in (0, 1)
            )
        record_dfs = []
        if whole_file_paths:
            record_dfs.append(
                _split_texts_into_records(
                    self._reader()
                    .text(whole_file_paths, wholetext=True)
                    .filter(~self._in_blocks)
                )
            )
        if block_file_paths:
            record_dfs.append(
                _group_lines_into_records(
                    self._reader()
                    .text(block_file_paths, lineSep="\n")
                    .filter(self._in_blocks)
                )
            )
        return _parse_records(append(*record_dfs))

    def _reader(self):
        return self._location.spark.read.option("recursiveFileLookup", True)


def get_cell_by_header(name: str) -> Column:
    """Return the value of the first column called ``name``, or null if it is empty or missing."""
    position = F.array_position("header", name).cast("int")
    return F.get("cells", position - 1)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark interprets paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _dispatch_on_delimiter(build_expr: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("delimiter") == delimiter, build_expr(delimiter))
            for delimiter in DELIMITERS
        ]
    )


def _parse_header(files_df: DataFrame) -> DataFrame:
    """Parse ``first_line`` into ``delimiter`` and ``header``. A malformed header becomes an empty array."""
    trimmed_df = files_df.withColumn(
        "first_line", F.regexp_replace("first_line", r"\A\uFEFF|\r\z", "")
    )
    split_df = split_into_cells(
        trimmed_df.withColumn("delimiter", detect_delimiter("first_line")),
        "first_line",
        "header",
    )
    normalized_names_sql = f"transform(header, cell -> translate(lower(trim({unquote_cell_sql('cell')})), ' .', '__'))"
    return split_df.withColumn(
        "header", F.expr(f"coalesce({normalized_names_sql}, array())")
    ).drop("first_line")


def _split_texts_into_records(files_df: DataFrame) -> DataFrame:
    def extract_records(delimiter: str) -> Column:
        cell_pattern = rf'(?:{_OPEN_QUOTED_CELL_PATTERN}"?+)?+[^{delimiter}\n]*+'
        return F.regexp_extract_all(
            "value",
            F.lit(
                rf"(\A[^\n]*+|{cell_pattern}(?:{delimiter}{cell_pattern})*+)(?:\n|\z)"
            ),
        )

    with_first_line_df = files_df.select(
        "_metadata.file_path",
        "value",
        F.substring_index("value", "\n", 1).alias("first_line"),
    )
    records_df = _parse_header(with_first_line_df).select(
        "file_path",
        "delimiter",
        "header",
        F.posexplode(_dispatch_on_delimiter(extract_records)).alias("record", "text"),
    )
    return records_df.withColumn("too_long", F.length("text") > MAX_RECORD_CHARS)


def _group_lines_into_records(lines_df: DataFrame) -> DataFrame:
    """Group lines into records, numbering them per block and offsetting by the preceding blocks.

    Each block is scanned for both possible initial states: outside and inside a quoted cell. The
    states at the end of each block then determine the actual initial state of the next. Lines are
    scanned within their input partition, and only lines of multiline records are shuffled.
    """

    def ends_inside_quotes(text: Column) -> Column:
        format_closed_cells_pattern = '(?:(?:{cell}"|(?!"))[^{mark}]*+{mark})*+'.format
        return _dispatch_on_delimiter(
            lambda delimiter: text.rlike(
                rf"\A{format_closed_cells_pattern(cell=_OPEN_QUOTED_CELL_PATTERN, mark=delimiter)}{_OPEN_QUOTED_CELL_PATTERN}\z"
            )
        )

    position_exprs = [
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    ]
    first_blocks_df = lines_df.filter("_metadata.file_block_start = 0").selectExpr(
        *position_exprs, "value"
    )
    first_lines_df = first_blocks_df.groupBy("file_path").agg(
        *alias_columns(first_line="min_by(value, place)")
    )
    headers_df = materialize(_parse_header(first_lines_df), "headers")
    # A broadcast join avoids a shuffle, keeping each block's lines contiguous and in order.
    with_delimiter_df = lines_df.selectExpr(*position_exprs, "value").join(
        F.broadcast(headers_df.drop("header")), "file_path"
    )
    transitions = {
        "if_closed": ends_inside_quotes(F.col("value")),
        "if_open": ends_inside_quotes(F.concat(F.lit('"'), "value")),
    }
    scanned_df = materialize(
        _scan_block_quote_states(
            with_delimiter_df.withColumns(transitions).drop("delimiter")
        ),
        "traced-lines",
    )

    window_sql = "OVER (PARTITION BY file_path ORDER BY block)"
    record_count_sql = "if(starts_open, ended_if_open, ended_if_closed)"
    final_state_aggs = (
        F.max_by(name, "place").alias(name)
        for name in scanned_df.columns
        if "if_" in name
    )
    block_starts_df = (
        _compose_state_transitions(
            scanned_df.groupBy("file_path", "block").agg(*final_state_aggs), window_sql
        )
        .withColumn("starts_open", F.expr(f"lag(if_closed, 1, false) {window_sql}"))
        .selectExpr(
            "file_path",
            "block",
            "starts_open",
            f"sum({record_count_sql}) {window_sql} - {record_count_sql} AS ended_before",
        )
    )
    record_index = F.expr(
        f"ended_before + {record_count_sql} - int(NOT if(starts_open, if_open, if_closed))"
    )
    blocks_df = materialize(block_starts_df.join(headers_df, "file_path"), "blocks")
    numbered_df = lookup_join(scanned_df, blocks_df, ["file_path", "block"]).withColumn(
        "record", record_index
    )
    is_single_line = F.expr("if(starts_open, alone_if_open, alone_if_closed)")
    single_line_df = numbered_df.filter(is_single_line).selectExpr(
        "file_path",
        "record",
        "delimiter",
        "header",
        f"length(value) > {MAX_RECORD_CHARS} AS too_long",
        "value AS text",
    )
    return append(
        single_line_df, _concat_record_lines(numbered_df.filter(~is_single_line))
    )


def _scan_block_quote_states(steps: DataFrame) -> DataFrame:
    """Apply the logic of :func:`_compose_state_transitions` to each block's lines in a single pass.

    For both initial states of the block, also add the running count of completed records
    (``ended_if_*``) and whether the line is a single-line record (``alone_if_*``).
    """

    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        file_ids = batch["file_path"].dictionary_encode().indices.to_numpy()
        block_offsets = batch["block"].to_numpy()
        start_indices = np.flatnonzero(
            np.diff(file_ids, prepend=-1) | np.diff(block_offsets, prepend=-1)
        )
        return (
            batch[start:end] for start, end in pairwise([*start_indices, len(batch)])
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block_key, running_states = None, {}
        for lines in (
            block_slice for batch in batches for block_slice in split_by_block(batch)
        ):
            columns = dict(zip(lines.schema.names, lines.columns, strict=True))
            if_closed, if_open = (
                columns[name].to_numpy(False, writable=True)
                for name in ("if_closed", "if_open")
            )
            path = lines["file_path"][0].as_py()
            block = lines["block"][0].as_py()
            if (path, block) != current_block_key:
                current_block_key = (path, block)
                running_states = {"closed": (False, 0), "open": (True, 0)}
                if block == 0:
                    if_closed[0] = if_open[0] = False
            toggle_parity = np.logical_xor.accumulate(if_closed & ~if_open)
            last_reset_index = np.maximum.accumulate(
                np.where(if_closed == if_open, np.arange(len(lines)), -1)
            )
            for initial_state, (was_open, prev_record_count) in running_states.items():
                is_open = (
                    np.where(
                        last_reset_index < 0,
                        was_open,
                        (if_closed ^ toggle_parity)[last_reset_index],
                    )
                    ^ toggle_parity
                )
                record_counts = prev_record_count + np.cumsum(~is_open)
                is_single_line = ~(is_open | np.append(was_open, is_open[:-1]))
                columns |= {
                    f"if_{initial_state}": is_open,
                    f"ended_if_{initial_state}": record_counts,
                    f"alone_if_{initial_state}": is_single_line,
                }
                running_states[initial_state] = is_open[-1], record_counts[-1]
            yield pa.record_batch(columns)

    added_fields = [
        f"ended_if_{initial_state} bigint, alone_if_{initial_state} boolean"
        for initial_state in ("closed", "open")
    ]
    return steps.mapInArrow(
        scan_partition, ", ".join([*map(" ".join, steps.dtypes), *added_fields])
    )


def _compose_state_transitions(steps: DataFrame, window_sql: str) -> DataFrame:
    """Compose per-step transitions into cumulative transitions from the window's initial state.

    A step preserves the state, toggles it or resets it to a constant, so only the toggles since the
    last reset matter.
    """
    with_parity_df = steps.withColumn(
        "flipped", F.expr(f"count_if(if_closed AND NOT if_open) {window_sql} % 2 = 1")
    )
    last_reset = F.expr(
        f"last(if(if_closed = if_open, if_closed <> flipped, NULL), true) {window_sql}"
    )
    transitions = {
        "if_closed": F.expr("coalesce(setting, false) <> flipped"),
        "if_open": F.expr("coalesce(setting, true) <> flipped"),
    }
    return (
        with_parity_df.withColumn("setting", last_reset)
        .withColumns(transitions)
        .drop("flipped", "setting")
    )


def _concat_record_lines(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into records. The lines of an oversized record stay as separate rows."""
    record_key = ["file_path", "record"]
    length_flags_df = lines_df.groupBy(*record_key).agg(
        *alias_columns(too_long=f"sum(length(value) + 1) - 1 > {MAX_RECORD_CHARS}")
    )
    flagged_df = lookup_join(
        lines_df, length_flags_df.filter("too_long"), record_key, "left"
    ).fillna({"too_long": False})
    text_sql = (
        "array_join(sort_array(collect_list(struct(block, place, value))).value, '\\n')"
    )
    oversized_line_key = alias_columns(apart="if(too_long, place, NULL)")
    return (
        flagged_df.groupBy(
            *record_key, "delimiter", "header", "too_long", *oversized_line_key
        )
        .agg(*alias_columns(text=text_sql))
        .drop("apart")
    )


def _parse_records(records_df: DataFrame) -> DataFrame:
    def strip_trailing_cr_sql(text_sql: str) -> str:
        return f"if(endswith({text_sql}, '\\r'), left({text_sql}, length({text_sql}) - 1), {text_sql})"

    without_bom_sql = "if(record = 0, trim(LEADING '\\uFEFF' FROM text), text)"
    split_df = split_into_cells(
        records_df.withColumn("text", F.expr(strip_trailing_cr_sql(without_bom_sql))),
        "text",
        "cells",
    )
    parse_error_sql = """CASE WHEN too_long OR cells IS NULL THEN 'bad_quoting'
        WHEN size(cells) > size(header) THEN 'extra_cells' END"""
    lines_sql = f"if(flaw IS NULL, array(text), transform(split(text, '\\n'), line -> {strip_trailing_cr_sql('line')}))"
    return (
        split_df.withColumn("flaw", F.expr(parse_error_sql))
        .selectExpr(
            "file_path",
            "header",
            "record = 0 AS is_header",
            "flaw",
            f"if(flaw IS NULL, transform(cells, cell -> {unquote_cell_sql('cell')}), NULL) AS cells",
            f"explode({lines_sql}) AS text",
        )
        .filter("text <> ''")
    )
