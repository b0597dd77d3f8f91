"""Incremental per-player session counts, so eligibility checks avoid rescanning all logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.cycles import CYCLE1, Cycle
from coplay.functions.expressions import alias_columns
from coplay.functions.times import log_timestamp
from coplay.operators.games.events import filter_by_folders, filter_log_rows
from coplay.operators.relational import append
from coplay.sources.keyed_table import BUCKETS, KeyedTable
from coplay.sources.storage import Folder
from coplay.streaming.log_stream import LogStreamJob

_PLAYERS_SCHEMA = (
    "pid string, sessions_exp1 bigint, sessions_exp2 bigint, "
    "first_login timestamp_ntz, last_login timestamp_ntz"
)


class PlayerParticipation(LogStreamJob):
    """Maintains the ``players`` table: distinct session count per game, and first and last login.

    State is one row per player and one key per (player, session) rather than an unbounded set, so
    a bot that logs in to every session costs no more per batch than any other player.
    """

    def __init__(
        self, output: Folder, cycle: Cycle = CYCLE1, buckets: int = BUCKETS
    ) -> None:
        self.players = KeyedTable(
            output / "players", _PLAYERS_SCHEMA, ["pid"], buckets=buckets
        )
        super().__init__(output, self.players, cycle)

    def updates(self, log: DataFrame) -> DataFrame:
        logins = (
            filter_log_rows(
                filter_by_folders(
                    log, self.cycle.network_folder, self.cycle.group_folder
                )
            )
            .filter(
                "event = 'clientLogIn' AND data_name = 'clientId' AND data_value <> ''"
            )
            .withColumnRenamed("data_value", "pid")
        )
        new_sessions = logins.select("pid", "session", "folder").dropDuplicates()
        login_times = logins.select("pid", log_timestamp("datetime").alias("ts"))
        return (
            append(new_sessions, login_times)
            .groupBy("pid")
            .agg(
                *alias_columns(
                    sessions_exp1=F.count_if(
                        F.col("folder") == self.cycle.network_folder
                    ),
                    sessions_exp2=F.count_if(
                        F.col("folder") == self.cycle.group_folder
                    ),
                    first_login="min(ts)",
                    last_login="max(ts)",
                )
            )
        )

    def result(self) -> DataFrame:
        return self.players.read()
