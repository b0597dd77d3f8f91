"""Maintain the group game's current ties (edges) from a stream of connect and disconnect events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coplay.cycles import CYCLE1, Cycle
from coplay.operators.games.events import decode_events, filter_by_folders
from coplay.operators.games.groups import (
    TIE_FIELDS,
    get_final_edges,
    extract_tie_events,
)
from coplay.operators.games.network_ties import PAIR_KEY
from coplay.operators.graph.structure import with_degree
from coplay.operators.relational import append, lookup_join
from coplay.sources.keyed_table import BUCKETS, KeyedTable
from coplay.sources.storage import Folder
from coplay.streaming.log_stream import LogStreamJob

_EVENT_KEY = ["session", "id", "event"]
_EVENT_SCHEMA = (
    "session string, id bigint, event string, player1 string, player2 string"
)
_TIE_SCHEMA = "session string, u string, v string, copies bigint, first_id bigint"


class GroupTies(LogStreamJob):
    """Maintains the ``ties`` table.

    Each batch replays the events of only the affected player pairs, ordered by event id. This
    handles out-of-order events: a disconnect that arrives before its connect still removes the tie.
    """

    def __init__(
        self, output: Folder, cycle: Cycle = CYCLE1, buckets: int = BUCKETS
    ) -> None:
        self.events = KeyedTable(
            output / "events", _EVENT_SCHEMA, _EVENT_KEY, buckets=buckets
        )
        self.ties = KeyedTable(output / "ties", _TIE_SCHEMA, PAIR_KEY, buckets=buckets)
        super().__init__(output, self.events, cycle)

    def updates(self, log: DataFrame) -> DataFrame:
        return decode_events(
            filter_by_folders(log, self.cycle.group_folder), TIE_FIELDS
        )

    def propagate(self, changes: DataFrame, batch_id: int) -> None:
        superseded = self.events.read(
            before=batch_id, touched=changes.select(*_EVENT_KEY)
        )
        affected_pairs = (
            extract_tie_events(append(changes, superseded)).select(*PAIR_KEY).distinct()
        )
        session_events = self.events.read(
            before=batch_id + 1, touched=changes.select("session").distinct()
        )
        pair_events = lookup_join(
            extract_tie_events(session_events), affected_pairs, PAIR_KEY, "left_semi"
        )
        self.ties.apply(batch_id, get_final_edges(pair_events), cleared=affected_pairs)

    def result(self) -> DataFrame:
        """Return the current degree and distinct neighbours of every player in any tie event."""
        endpoints = extract_tie_events(self.events.read()).selectExpr(
            "session", "explode(array(u, v)) AS pid"
        )
        return with_degree(endpoints.distinct(), self.ties.read())
