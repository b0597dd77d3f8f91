"""Pipeline that builds the group game's analysis tables and final networks from the event log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.operators.games import groups
from coplay.operators.games.conditions import (
    GROUP_SETTING_FIELDS,
    MIN_PLAYERS,
    list_logged_sessions,
    session_conditions,
)
from coplay.operators.games.events import (
    GROUP_FOLDER,
    RequiredFields,
    decode_events,
    filter_by_folders,
)
from coplay.operators.games.groups import COOPERATION_FIELDS, REWIRING_FIELDS
from coplay.operators.games.scores import LOGGED_SCORE_FIELDS, extract_logged_scores
from coplay.operators.graph import connectivity, structure
from coplay.operators.lanes import KeySalter
from coplay.operators.relational import lookup_join
from coplay.session import run_concurrently
from coplay.sources.storage import materialize

GRAPH_FIELDS = groups.TIE_FIELDS | groups.RATING_FIELDS | LOGGED_SCORE_FIELDS

FEATURE_COLUMNS = (
    "session id pid distance_scale overlap_scale prob_cooperate score final_group av_coop degree "
    "edge_density reciprocity transitivity assortativity diameter eigen_centrality"
).split()


class GroupGame:
    """Analysis tables for the game where players pick a group, then connect and cooperate in or outside it.

    The log is scanned once, decoding the cooperation fields and any extra fields listed in ``also``.
    Tables are built lazily, and those with several consumers are materialized to scratch storage.
    """

    def __init__(
        self,
        log: DataFrame,
        also: Sequence[RequiredFields] = (REWIRING_FIELDS, GRAPH_FIELDS),
        folder: str = GROUP_FOLDER,
        min_players: int = MIN_PLAYERS,
        common_final_round: bool = False,
    ) -> None:
        self._log = filter_by_folders(log, folder)
        self._also = also
        self._min_players = min_players
        self._common_final_round = common_final_round

    @cached_property
    def events(self) -> DataFrame:
        decoded = decode_events(
            self._log, COOPERATION_FIELDS, *self._also, GROUP_SETTING_FIELDS
        )
        return materialize(decoded, "group-events")

    @cached_property
    def exclusions(self) -> DataFrame:
        """Sessions excluded from analysis, including those with no game events."""
        return groups.find_undersized_sessions(
            list_logged_sessions(self._log), self._decisions, self._min_players
        )

    @cached_property
    def cooperation(self) -> DataFrame:
        """One row per decision to cooperate with a group."""
        return groups.filter_to_valid_sessions(
            self._decisions, self._fit_sessions, self._lanes
        )

    @cached_property
    def rewiring(self) -> DataFrame:
        """One row per decision to connect with a member of a group."""
        connections = groups.join_connections_to_groups(
            self._events_for(REWIRING_FIELDS), self._lanes
        )
        return groups.filter_to_valid_sessions(
            connections, self._fit_sessions, self._lanes
        )

    @cached_property
    def edges(self) -> DataFrame:
        """Edges of each session's final network, restricted to players who finished the session."""
        final_edges = groups.get_final_edges(
            groups.extract_tie_events(self._events_for(GRAPH_FIELDS))
        )
        return materialize(
            structure.filter_induced_edges(final_edges, self._finishers), "edges"
        )

    @cached_property
    def vertices(self) -> DataFrame:
        """Players who finished their session, with their cooperation rate, score and degree."""
        return materialize(
            structure.with_degree(self._finishers, self.edges), "vertices"
        )

    @cached_property
    def graph_metrics(self) -> DataFrame:
        return structure.graph_metrics(self.vertices, self.edges)

    @cached_property
    def diameters(self) -> DataFrame:
        return connectivity.compute_session_diameters(self.edges)

    @cached_property
    def centralities(self) -> DataFrame:
        players = self._finishers.select(*structure.VERTEX_KEY)
        return connectivity.with_eigen_centrality(players, self._loadings)

    @cached_property
    def pooled_centralities(self) -> DataFrame:
        """Each player's degree and centrality in the pooled graph, which merges all sessions by player id."""
        players = self.vertices.groupBy("pid").agg(
            *alias_columns(
                session=F.lit(structure.POOLED_SESSION),
                n_sessions="count(*)",
                degree="sum(degree)",
            )
        )
        loadings = connectivity.compute_eigenvector_loadings(
            materialize(structure.merge_session_graphs(self.edges), "pooled-edges")
        )
        return connectivity.with_eigen_centrality(players, loadings).drop("session")

    @cached_property
    def ratings(self) -> DataFrame:
        """The identity ratings in :attr:`identity_features`, without computing its expensive graph metrics."""
        final_round_players = self._finishers.dropna(subset="final_group")
        player_ratings = lookup_join(
            groups.extract_identity_ratings(self.events),
            final_round_players,
            structure.VERTEX_KEY,
            "left_semi",
        )
        sessions_with_edges = self.edges.select("session").distinct()
        return lookup_join(
            player_ratings,
            sessions_with_edges,
            ["session"],
            "left_semi",
            salt_by=["id"],
        )

    @cached_property
    def identity_features(self) -> DataFrame:
        """Identity ratings joined with the rater's cooperation rate, score and network metrics."""
        metrics, diameters, _ = run_concurrently(
            self.edges.sparkSession,
            lambda: materialize(self.graph_metrics, "graph-metrics"),
            lambda: materialize(self.diameters, "diameters"),
            lambda: self._loadings,
        )
        return self.features_from(metrics, diameters)

    def features_from(self, metrics: DataFrame, diameters: DataFrame) -> DataFrame:
        """Build :attr:`identity_features` from materialized per-session metrics and diameters."""
        players = connectivity.with_eigen_centrality(
            self.vertices.dropna(subset="final_group"), self._loadings
        )
        player_ratings = lookup_join(
            groups.extract_identity_ratings(self.events), players, structure.VERTEX_KEY
        )
        session_metrics = metrics.join(diameters, "session")
        return lookup_join(
            player_ratings, session_metrics, ["session"], salt_by=["id"]
        ).select(*FEATURE_COLUMNS)

    @cached_property
    def _lanes(self) -> KeySalter:
        return KeySalter.of(self.events)

    @cached_property
    def _decisions(self) -> DataFrame:
        decisions = groups.join_decisions_to_groups(self.events, self._lanes)
        return materialize(decisions, "group-decisions")

    @cached_property
    def _large_sessions(self) -> DataFrame:
        return groups.count_session_players_and_rounds(self._decisions).filter(
            f"size >= {self._min_players}"
        )

    @cached_property
    def _fit_decisions(self) -> DataFrame:
        return lookup_join(
            self._decisions,
            self._large_sessions,
            ["session"],
            "left_semi",
            salt_by=["playerid"],
        )

    @cached_property
    def _fit_sessions(self) -> DataFrame:
        valid_sessions = session_conditions(self.events).join(
            self._large_sessions, "session", "left_semi"
        )
        return materialize(valid_sessions, "fit-sessions")

    @cached_property
    def _finishers(self) -> DataFrame:
        scores = extract_logged_scores(self._events_for(GRAPH_FIELDS))
        scored_players = groups.summarize_scored_players(
            self._fit_decisions, scores, self._common_final_round
        )
        return materialize(scored_players, "finishers")

    @cached_property
    def _loadings(self) -> DataFrame:
        return connectivity.compute_eigenvector_loadings(self.edges)

    def _events_for(self, required_fields: RequiredFields) -> DataFrame:
        if required_fields not in self._also:
            raise ValueError(
                f"this table also needs the event type(s) {', '.join(required_fields)}"
            )
        return self.events


def compute_study_wide_features(
    features: DataFrame, cooperation: DataFrame, pooled_centralities: DataFrame
) -> DataFrame:
    """Return identity features for the sessions that reached the study's last round, with pooled metrics.

    Each rater's cooperation rate, degree and centrality are replaced by their values across all sessions.
    """
    last_round = cooperation.agg(F.max("round_num")).scalar()
    longest_sessions = (
        cooperation.filter(F.col("round_num") == last_round)
        .select("session")
        .distinct()
    )
    cooperation_rates = cooperation.groupBy(F.col("playerid").alias("pid")).agg(
        *alias_columns(prob_cooperate="avg(decision0d1c)")
    )
    player_metrics = cooperation_rates.join(
        pooled_centralities.select("pid", "degree", "eigen_centrality"), "pid"
    )
    player_ratings = lookup_join(
        features.drop(*player_metrics.columns[1:]),
        longest_sessions,
        ["session"],
        "left_semi",
        salt_by=["id"],
    )
    return lookup_join(player_ratings, player_metrics, ["pid"]).select(*FEATURE_COLUMNS)
