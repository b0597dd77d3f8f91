"""Pipeline that builds the network game's analysis tables from the event log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from coplay.operators.games import network_players as players
from coplay.operators.games import network_ties as ties
from coplay.operators.games.conditions import (
    MIN_PLAYERS,
    NETWORK_SETTING_FIELDS,
    list_logged_sessions,
    session_conditions,
)
from coplay.operators.games.events import (
    NETWORK_FOLDER,
    decode_events,
    filter_by_folders,
)
from coplay.operators.lanes import KeySalter
from coplay.session import run_concurrently
from coplay.sources.storage import materialize

NETWORK_GAME_FIELDS = (
    players.DECISION_FIELDS,
    ties.REQUEST_FIELDS,
    ties.INITIAL_TIE_FIELDS,
    NETWORK_SETTING_FIELDS,
)

REWIRE_COLUMNS = (
    "session round playerid alterid previouslytie nowtie playeraction alteraction other_d "
    "action_num break_tie make_tie state cc dd"
).split()


class NetworkGame:
    """Analysis tables for the game where players cooperate or defect, then rewire ties in some conditions.

    The log is scanned once. Tables are built lazily, and those with several consumers are
    materialized to scratch storage.
    """

    def __init__(
        self,
        log: DataFrame,
        folder: str = NETWORK_FOLDER,
        min_players: int = MIN_PLAYERS,
        count_redundant: bool = True,
    ) -> None:
        self._log = filter_by_folders(log, folder)
        self._min_players = min_players
        self._count_redundant = count_redundant

    @cached_property
    def events(self) -> DataFrame:
        return materialize(
            decode_events(self._log, *NETWORK_GAME_FIELDS), "network-events"
        )

    @cached_property
    def decisions(self) -> DataFrame:
        return players.extract_scored_decisions(self.events)

    @cached_property
    def requests(self) -> DataFrame:
        """Resolved rewiring requests, deduplicated to each player's first per pair and round."""
        return materialize(
            ties.resolve_requests(ties.extract_tie_requests(self.events), self._lanes),
            "requests",
        )

    @cached_property
    def leavers(self) -> DataFrame:
        return materialize(players.leavers(self._players), "leavers")

    @cached_property
    def losses(self) -> DataFrame:
        """One row per tie lost because a player dropped out."""
        return ties.compute_dropout_losses(
            self.requests, self._start_ties, self.leavers, self._lanes
        )

    @cached_property
    def degrees(self) -> DataFrame:
        return players.fill_degree_by_round(
            players.with_neighbour_counts(self._timeline, self._rounds, self._lanes)
        )

    @cached_property
    def exclusions(self) -> DataFrame:
        """Sessions excluded from analysis, including those with no game events."""
        sessions = session_conditions(self.events, list_logged_sessions(self._log))
        sessions_with_reason = players.with_exclusion_reason(
            sessions, self.events, self._min_players
        )
        return sessions_with_reason.filter("reason IS NOT NULL")

    @cached_property
    def cooperation(self) -> DataFrame:
        """One row per decision to cooperate or defect."""
        return players.build_cooperation_panel(
            self._timeline, self._rounds, self._lanes, self._min_players
        )

    @cached_property
    def rewiring(self) -> DataFrame:
        """One row per tie decision, with both players' actions in that round."""
        sessions_with_reason = players.with_exclusion_reason(
            session_conditions(self.events), self.events, self._min_players
        )
        valid_sessions = materialize(
            sessions_with_reason.filter("reason IS NULL").select("session"),
            "fit-sessions",
        )
        tie_decisions = ties.build_tie_decisions(
            self.requests, self._start_ties, self._lanes
        )
        valid_tie_decisions = self._lanes.join(
            tie_decisions, valid_sessions, ["playerid", "alterid"], "left_semi"
        )
        return ties.with_dyad_state(
            valid_tie_decisions, self.decisions, self._lanes
        ).select(*REWIRE_COLUMNS)

    @cached_property
    def _start_ties(self) -> DataFrame:
        return ties.extract_initial_ties(self.events)

    @cached_property
    def _lanes(self) -> KeySalter:
        return KeySalter.of(self.events)

    @cached_property
    def _sessions(self) -> DataFrame:
        return materialize(players.build_session_metadata(self.events), "sessions")

    @cached_property
    def _players(self) -> DataFrame:
        last_rounds = self._sessions.select("session", "last_round", "last_rewiring")
        return materialize(
            players.collect_player_rounds(self.decisions, last_rounds, self._lanes),
            "players",
        )

    @cached_property
    def _timeline(self) -> DataFrame:
        salter = self._lanes
        requests, dropouts = run_concurrently(
            self._log.sparkSession, lambda: self.requests, lambda: self.leavers
        )
        degree_changes = players.compute_degree_changes(
            requests, self._start_ties, dropouts, self.losses, self._count_redundant
        )
        active_neighbours = players.find_active_neighbours(
            self._start_ties, self._players, salter
        )
        timeline = players.build_degree_timeline(
            self.decisions, degree_changes, active_neighbours, self._sessions, salter
        )
        return materialize(timeline, "degree-timeline")

    @cached_property
    def _rounds(self) -> DataFrame:
        return materialize(players.summarize_rounds(self._timeline), "rounds")
