"""Parse game logs into typed, deduplicated events.

The platform logs one row per event field. Rows with the same folder, session, id and event type
belong to one event, even if they were exported repeatedly or in different files. When duplicates of
a field conflict, the maximum value is kept, so the result never depends on row order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coplay.cycles import CYCLE1, PILOT, Cycle
from coplay.functions.casts import number, round_number, whole_number, zero_or_one
from coplay.functions.expressions import alias_columns, text_literal
from coplay.functions.text import device_class
from coplay.functions.times import log_timestamp
from coplay.operators.lanes import KeySalter, preaggregate_batches

NETWORK_FOLDER = CYCLE1.network_folder
GROUP_FOLDER = CYCLE1.group_folder
TIMED_FOLDER = CYCLE1.timed_folder

SESSION_KEY = ["session", "folder"]
EVENT_KEY = ["session", "id", "event", "folder"]

# Events of a skewed session are salted in buckets of consecutive ids.
ID_BUCKET_SQL = "shiftright(id, 10)"

# Maps each event type to the columns that an operator requires from the log.
# Valid columns are "ts" (the event's earliest parseable timestamp) and the keys of EVENT_FIELDS.
RequiredFields = Mapping[str, Sequence[str]]

# A trailing "*" is a wildcard that matches every event type with that prefix.
QUIZ_EVENTS = "q*"
ANY_EVENT = "*"

# SQL expressions that parse file and folder names. Duplicate downloads and dry runs do not count as logs.
IS_LOG_FILE_SQL = (
    "startswith(file_name, 'e') AND ("
    + " OR ".join(f"endswith(file_name, '{digit}.csv')" for digit in range(10))
    + ") AND substring_index(file_name, '_', 2) <> file_name"
)
SESSION_FROM_FILE_SQL = "substring_index(file_name, '_', 2)"
GAME_FROM_SESSION_SQL = "substring_index(session, '_', 1)"
DATE_FROM_SESSION_SQL = "substring_index(session, '_', -1)"
EXPERIMENT_FROM_FOLDER_SQL = """CASE
    WHEN contains(folder, 'Experiment1') OR contains(folder, 'Overflow1') THEN 1
    WHEN contains(folder, 'Experiment2') OR contains(folder, 'Overflow2') THEN 2
    WHEN contains(folder, 'Experiment3') THEN 3 END"""


@dataclass(frozen=True)
class EventField:
    """A typed event column, built by coalescing the source fields ``names`` and applying ``parse``."""

    names: tuple[str, ...]
    parse: Callable[[Column], Column] = lambda text: text


EVENT_FIELDS = {
    "pid": EventField(("pid",)),
    "nid": EventField(("nid",)),
    "action": EventField(("action",)),
    "round": EventField(("round", "curRound"), round_number),
    "round_label": EventField(("round",)),
    "player": EventField(("player",)),
    "player1": EventField(("playerId1",)),
    "player2": EventField(("playerId2",)),
    "client_id": EventField(("clientId",)),
    "ip_address": EventField(("ipAddress",)),
    "device": EventField(("userAgent",), device_class),
    "step": EventField(("step",)),
    "answer": EventField(("answer",)),
    "group_number": EventField(("group",), whole_number),
    "cooperation": EventField(("cooperation",), zero_or_one),
    "decision": EventField(("decision",), zero_or_one),
    "roll": EventField(("roll",), number),
    "score": EventField(("score",), whole_number),
    "distance_scale": EventField(("distanceScale",), number),
    "overlap_scale": EventField(("overlapScale",), number),
    "k": EventField(("k",), number),
    "m": EventField(("M",), number),
    "same_connectivity": EventField(("sameGroupConnectivity",), number),
    "diff_connectivity": EventField(("diffGroupConnectivity",), number),
}

# The timestamp can come from any row of an event, and a roll counts even if its value is missing.
_FIELDS_REQUIRING_ALL_ROWS = {"ts", "roll"}


def folder_filter_sql(*folders: str) -> str:
    """Return a SQL predicate that matches rows in any of the given folders."""
    return f"folder IN ({', '.join(map(text_literal, folders))})"


def cycle_filter_sql(cycle: Cycle) -> str:
    """Return a SQL predicate for a cycle's folders and any containing its name, such as overflows."""
    folder_predicate = folder_filter_sql(
        cycle.network_folder, cycle.group_folder, cycle.timed_folder
    )
    return f"(contains(folder, {text_literal(cycle.name)}) OR {folder_predicate})"


def cycle_from_folder_sql(main_cycle: Cycle = CYCLE1) -> str:
    """Return a SQL expression for a folder's cycle name, checking the main cycle before the pilot."""
    cases = (
        f"WHEN {cycle_filter_sql(cycle)} THEN {text_literal(cycle.name)}"
        for cycle in (main_cycle, PILOT)
    )
    return f"CASE {' '.join(cases)} END"


def filter_by_folders(log: DataFrame, *folders: str) -> DataFrame:
    """Filter the log to the given folders."""
    filtered_df = log.filter(F.col("folder").isin(*folders))
    # Replace a single folder with a literal so the optimizer can drop it from sort and shuffle keys.
    return (
        filtered_df.withColumn("folder", F.lit(folders[0]))
        if len(folders) == 1
        else filtered_df
    )


def filter_log_rows(log: DataFrame) -> DataFrame:
    """Keep rows from valid log files and add the ``session`` column."""
    return log.filter(IS_LOG_FILE_SQL).withColumn(
        "session", F.expr(SESSION_FROM_FILE_SQL)
    )


def pivot_events(
    log_rows: DataFrame,
    columns: Sequence[str],
    key_cols: Sequence[str] = tuple(EVENT_KEY),
    marked: Sequence[str] = (),
) -> DataFrame:
    """Pivot key/value rows into one row per event, with typed ``columns`` from :data:`EVENT_FIELDS`.

    The ``ts`` column is the event's earliest parseable timestamp. If ``marked`` lists field names,
    the ``marks`` column is a bitmask in which bit n is set if the event has the n-th field.

    Batch input is pre-aggregated before the shuffle and salted with :class:`KeySalter`, so neither a
    very large session nor a heavily duplicated row causes task skew. Streaming input is shuffled by
    the event key without salting.
    """
    fields = {name: EVENT_FIELDS[name] for name in columns if name != "ts"}
    source_names = _get_source_field_names(list(fields))
    field_indices = {
        name: index
        for index, name in enumerate(dict.fromkeys([*marked, *source_names]))
    }
    when_clauses = " ".join(
        f"WHEN data_name = '{name}' THEN {index}"
        for name, index in field_indices.items()
    )
    indexed_df = log_rows.withColumn(
        "_slot",
        F.expr(f"CASE WHEN coalesce(data_value, '') = '' THEN NULL {when_clauses} END"),
    )

    input_exprs = {
        f"_{field_indices[name]}": f"if(_slot = {field_indices[name]}, data_value, NULL)"
        for name in source_names
    }
    agg_funcs, extra_cols = dict.fromkeys(input_exprs, "max"), []
    if "ts" in columns:
        input_exprs["ts"], agg_funcs["ts"] = log_timestamp("datetime"), "min"
        extra_cols.append("ts")
    agg_exprs = {name: f"{agg_func}({name})" for name, agg_func in agg_funcs.items()}
    if marked:
        flags = {f"_has_{index}": f"_slot <=> {index}" for index in range(len(marked))}
        input_exprs, agg_funcs = input_exprs | flags, agg_funcs | dict.fromkeys(
            flags, "max"
        )
        bitmask_sql = " | ".join(
            f"shiftleft(bigint({flag}), {index})" for index, flag in enumerate(flags)
        )
        agg_exprs["marks"] = f"bit_or({bitmask_sql})"
        extra_cols.append("marks")

    wide_df = indexed_df.select(*key_cols, *alias_columns(**input_exprs))
    if log_rows.isStreaming:
        grouped = wide_df.groupBy(*key_cols)
    else:
        grouped = (
            KeySalter.of(log_rows)
            .deal(preaggregate_batches(wide_df, **agg_funcs), [F.expr(ID_BUCKET_SQL)])
            .groupBy("lane", *key_cols)
        )

    def parse_field(field: EventField) -> Column:
        coalesce_args = ", ".join(f"_{field_indices[name]}" for name in field.names)
        return field.parse(F.expr(f"coalesce({coalesce_args})"))

    pivoted_df = grouped.agg(*alias_columns(**agg_exprs))
    return pivoted_df.select(
        *key_cols,
        *extra_cols,
        *[parse_field(field).alias(name) for name, field in fields.items()],
    )


def decode_events(log: DataFrame, *requirements: RequiredFields) -> DataFrame:
    """Decode the fields required by several operators in a single scan.

    Returns one typed row per event, with its ``experiment``. Rows for unused fields are filtered out
    at the scan. Both log formats for final scores are normalized to ``pid`` and ``score`` columns.
    """
    columns_by_type: dict[str, list[str]] = {}
    for requirement in requirements:
        for event_type, columns in requirement.items():
            columns_by_type.setdefault(event_type, []).extend(columns)
    log_rows = filter_log_rows(
        log.filter(
            " OR ".join(_field_filter_sql(*entry) for entry in columns_by_type.items())
        )
    )
    columns = list(
        dict.fromkeys(name for names in columns_by_type.values() for name in names)
    )

    needs_ts_sql = " OR ".join(
        _event_type_filter_sql(event_type)
        for event_type, names in columns_by_type.items()
        if "ts" in names
    )
    if needs_ts_sql:
        log_rows = log_rows.withColumn(
            "datetime", F.expr(f"if({needs_ts_sql}, datetime, NULL)")
        )
    if "FinalScore" in columns_by_type:
        events = pivot_events(
            _split_player_score_events(log_rows), columns, [*EVENT_KEY, "_scorer"]
        )
        events = events.withColumn("pid", F.coalesce("_scorer", "pid")).drop("_scorer")
    else:
        events = pivot_events(log_rows, columns)
    return events.withColumn("experiment", F.expr(EXPERIMENT_FROM_FOLDER_SQL))


def summarize_events(log: DataFrame) -> DataFrame:
    """Return one row per event with its timestamp, field count, acting player, round and action.

    Known field names are counted using a bitmask built during the pivot. Only the rare unknown
    names, such as the player ids in a list of scores, need a separate distinct count.
    """
    log_rows = filter_log_rows(log)
    known_fields = _get_source_field_names(list(EVENT_FIELDS))
    events = pivot_events(
        log_rows, ["ts", "pid", "round", "action"], marked=known_fields
    )
    other_field_counts = (
        log_rows.filter(~F.col("data_name").isin("", *known_fields))
        .filter("data_value <> ''")
        .groupBy(*EVENT_KEY)
        .agg(*alias_columns(other_fields="count(DISTINCT data_name)"))
    )
    return events.join(other_field_counts, EVENT_KEY, "left").selectExpr(
        "folder",
        "session",
        "id",
        "event",
        "ts",
        "int(bit_count(marks) + coalesce(other_fields, 0)) AS n_fields",
        "pid",
        "round",
        "action",
    )


def _event_type_filter_sql(event_type: str) -> str:
    return (
        f"event LIKE '{event_type[:-1]}%'"
        if event_type.endswith("*")
        else f"event = '{event_type}'"
    )


def _field_filter_sql(event_type: str, columns: Sequence[str]) -> str:
    if event_type == "FinalScore" or _FIELDS_REQUIRING_ALL_ROWS.intersection(columns):
        return _event_type_filter_sql(event_type)
    names = ", ".join(f"'{name}'" for name in _get_source_field_names(columns))
    return f"({_event_type_filter_sql(event_type)} AND data_name IN ({names}))"


def _get_source_field_names(columns: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(name for column in columns for name in EVENT_FIELDS[column].names)
    )


def _split_player_score_events(log_rows: DataFrame) -> DataFrame:
    """Split the network game's final scores, logged as ``player id = score``, into per-player events."""
    is_network_score_sql = f"event = 'FinalScore' AND {EXPERIMENT_FROM_FOLDER_SQL} = 1"
    return log_rows.withColumns(
        {
            "_scorer": F.expr(
                f"CASE WHEN {is_network_score_sql} AND data_name <> '' THEN data_name END"
            ),
            "data_name": F.expr(f"if({is_network_score_sql}, 'score', data_name)"),
        }
    )
