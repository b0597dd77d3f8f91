"""Access to a study's raw tables and the intermediate results that several jobs depend on."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coplay.cycles import CYCLE1, Cycle
from coplay.operators.games.events import (
    RequiredFields,
    decode_events,
    folder_filter_sql,
)
from coplay.operators.games.group_game import GroupGame
from coplay.operators.games.network_game import NetworkGame
from coplay.operators.games.scores import STARTER_FIELDS, starters
from coplay.operators.people.crosswalk import build_player_crosswalk
from coplay.operators.people.questionnaire import score_scales
from coplay.session import run_concurrently
from coplay.sources.storage import Folder, materialize
from coplay.sources.tables import read_table

# Jobs filter the game log with SQL predicates on its folder column. This one matches every row.
ALL_FOLDERS = "true"


@dataclass(frozen=True)
class SourceConfig:
    """Location of the raw tables and options for reading them. Every job accepts this in place of a path.

    - ``cycle``: the study cycle to analyze and compute payouts for.
    - ``count_redundant``: count a tie break twice if it is the later of two reciprocal requests.
    - ``common_final_round``: take final groups from the last round across all sessions, not per session.
    - ``dedup_across_sessions``: pay only once for plays of the same game that ended with equal points.
    - ``log_path``: the folder containing the game log, if it is not under ``path``.
    """

    path: str
    cycle: Cycle = CYCLE1
    count_redundant: bool = True
    common_final_round: bool = False
    dedup_across_sessions: bool = False
    log_path: str | None = None

    @classmethod
    def of(cls, source: SourceConfig | str) -> SourceConfig:
        return source if isinstance(source, cls) else cls(str(source))

    def __str__(self) -> str:
        return str(self.path)


class StudyContext:
    """Job-scoped access to a study's raw tables. No state is shared between jobs."""

    def __init__(
        self,
        spark: SparkSession,
        source: SourceConfig | str,
        *extra_group_fields: RequiredFields,
    ) -> None:
        """``extra_group_fields`` are the group game fields required beyond those for its cooperation table."""
        self.spark = spark
        self.source = SourceConfig.of(source)
        self.cycle = self.source.cycle
        self.network_logs = folder_filter_sql(self.cycle.network_folder)
        self.group_logs = folder_filter_sql(self.cycle.group_folder)
        self.analysed_games = folder_filter_sql(
            self.cycle.network_folder, self.cycle.group_folder
        )
        self._group_needs = extra_group_fields
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            path_override = self.source.log_path if name == "game_log" else None
            self._tables[name] = read_table(
                Folder(self.spark, path_override or str(self.source)), name
            )
        return self._tables[name]

    def contact_list(self, file_name: str) -> DataFrame:
        """Return the contact list with the given file name."""
        return (
            self["contact_lists"]
            .filter(F.col("file_name") == file_name)
            .drop("file_name")
        )

    def events(self, folder_filter: str, *required_fields: RequiredFields) -> DataFrame:
        """Decode and materialize events so that a job can reuse them without rescanning the log."""
        return materialize(
            decode_events(self["game_log"].filter(folder_filter), *required_fields),
            "events",
        )

    def starters(self, folder_filter: str = ALL_FOLDERS) -> DataFrame:
        """Return the players who logged in to each session."""
        return starters(
            decode_events(self["game_log"].filter(folder_filter), STARTER_FIELDS)
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        return build_player_crosswalk(self["router_links"])

    @cached_property
    def scored_responses(self) -> DataFrame:
        return score_scales(self["intake_survey"])

    @cached_property
    def network(self) -> NetworkGame:
        return NetworkGame(
            self["game_log"],
            self.cycle.network_folder,
            count_redundant=self.source.count_redundant,
        )

    @cached_property
    def group(self) -> GroupGame:
        common_final_round = self.source.common_final_round
        return GroupGame(
            self["game_log"],
            self._group_needs,
            self.cycle.group_folder,
            common_final_round=common_final_round,
        )

    def cooperation_tables(self) -> list[DataFrame]:
        """Build the cooperation tables for the network and group games concurrently."""
        network, group = self.network, self.group
        return run_concurrently(
            self.spark, lambda: network.cooperation, lambda: group.cooperation
        )

    def rewiring_tables(self) -> list[DataFrame]:
        """Build the rewiring tables for the network and group games concurrently."""
        network, group = self.network, self.group
        return run_concurrently(
            self.spark, lambda: network.rewiring, lambda: group.rewiring
        )
