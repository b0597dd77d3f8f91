"""Incremental refresh of the network game's cooperation table, one log delivery at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.cycles import CYCLE1, Cycle
from coplay.functions.expressions import alias_columns
from coplay.operators.games.events import (
    IS_LOG_FILE_SQL,
    SESSION_FROM_FILE_SQL,
    filter_by_folders,
)
from coplay.operators.games.network_game import NetworkGame
from coplay.operators.lanes import estimate_partition_count
from coplay.operators.people.crosswalk import with_panel_id
from coplay.sources.keyed_table import BUCKETS, BucketedTable, KeyedTable
from coplay.sources.storage import Folder, materialize, scratch_scope
from coplay.sources.tables import TABLES

_RAW_SCHEMA = f"{TABLES['game_log'].schema}, session string"
_COOPERATION_SCHEMA = (
    "round int, pid string, action int, group_size bigint, previous_decision int, "
    "num_neighbors bigint, session string, condition string, fluid_dummy int, empanel_id string, "
    "last_delivery int"
)


class CooperationRefresh:
    """Incrementally maintains the cooperation table to match a full rebuild over all delivered rows.

    A late-arriving row can change its whole session's neighbour counts or eligibility for analysis,
    but never affects another session. Only the sessions present in a delivery are therefore
    recomputed, and reads of earlier deliveries are pruned to those sessions' buckets.
    """

    def __init__(
        self, output: Folder, cycle: Cycle = CYCLE1, buckets: int = BUCKETS
    ) -> None:
        self._folder = cycle.network_folder
        self.deliveries = BucketedTable(
            output / "raw", _RAW_SCHEMA, "session", ["folder", "session", "id"], buckets
        )
        self.table = KeyedTable(
            output / "cooperation",
            _COOPERATION_SCHEMA,
            ["session"],
            unique=False,
            buckets=buckets,
        )

    def apply(self, delivery_id: int, log: DataFrame, crosswalk: DataFrame) -> None:
        """Ingest a delivery. Ids must increase; an already committed delivery is skipped."""
        if self.table.has(delivery_id):
            return
        last_id = self.deliveries.last_change()
        if last_id not in (None, delivery_id) and not self.table.has(last_id):
            raise ValueError(
                f"delivery {last_id} was interrupted; apply it again first"
            )
        if delivery_id < (last_id or 0):
            raise ValueError(
                f"delivery {delivery_id} cannot follow delivery {last_id or 0}"
            )

        session = F.expr(
            f"CASE WHEN {IS_LOG_FILE_SQL} THEN {SESSION_FROM_FILE_SQL} END"
        )
        delivered = self.deliveries.append(
            delivery_id,
            log.withColumn("session", session),
            estimate_partition_count(log, log.count()),
        )
        with scratch_scope():
            # Materialize the session list so its size is known and filtering by it can avoid shuffling the log.
            affected_sessions = materialize(
                filter_by_folders(delivered, self._folder)
                .select("session")
                .dropna()
                .distinct(),
                "touched",
            )
            game = NetworkGame(
                self.deliveries.read(touched=affected_sessions), self._folder
            )
            rebuilt = with_panel_id(game.cooperation, crosswalk, "pid")
            self.table.apply(
                delivery_id,
                rebuilt.withColumn("last_delivery", F.lit(delivery_id)),
                cleared=affected_sessions,
            )

    def summary(self) -> DataFrame:
        """Return per-session totals for reconciliation against other copies of the table."""
        return (
            self.table.read()
            .groupBy("session")
            .agg(
                *alias_columns(
                    n_rows="count(*)",
                    cooperations="sum(action)",
                    neighbor_sum="sum(num_neighbors)",
                    linked_rows="count(empanel_id)",
                    last_delivery="max(last_delivery)",
                )
            )
        )
