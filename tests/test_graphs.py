"""Test single-task and iterative-join graph metrics against dense-matrix reference results."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from coplay.operators.games.events import GROUP_FOLDER
from coplay.operators.graph import connectivity, large_graphs, small_graphs, structure
from coplay.operators.relational import create_local_dataframe
from coplay.plans.group import queries as group
from tests import brute_force
from tests.support import GameLogBuilder, assert_same_rows, rows
from tests.worked_study import write_tables

EDGE_SCHEMA = "session string, u string, v string, copies bigint"


def parse_edges(pairs: str) -> list[tuple[str, str, int]]:
    return [(u, v, 1) for u, v in pairs.split()]


def make_random_edges(
    n_vertices: int, max_edges: int, seed: int
) -> list[tuple[str, str, int]]:
    rng = random.Random(seed)
    vertex_ids = [f"p{i}" for i in range(n_vertices)]
    pairs = {tuple(sorted(rng.sample(vertex_ids, 2))) for _ in range(max_edges)}
    return [(u, v, rng.choice([1, 1, 2])) for u, v in sorted(pairs)]


GRAPHS = {
    "one edge": parse_edges("ab"),
    "path": parse_edges("ab bc"),
    "triangle with tail": parse_edges("ab ac bc cd"),
    "equal eigenvalues": parse_edges("ab ac bc de ef fg dg hi hj hk hl xy"),
    "sparse": make_random_edges(30, 24, seed=1),
    "dense": make_random_edges(12, 60, seed=2),
}


def make_edges_df(spark, graph_names):
    return create_local_dataframe(
        spark,
        [(name, *edge) for name in graph_names for edge in GRAPHS[name]],
        EDGE_SCHEMA,
    )


def assert_graph_metrics_match(spark, graph_names, max_task_edges):
    edges_df = make_edges_df(spark, graph_names)
    loadings_df = connectivity.compute_eigenvector_loadings(edges_df, max_task_edges)
    expected = {
        name: brute_force.compute_graph_metrics(GRAPHS[name]) for name in graph_names
    }
    assert_same_rows(
        connectivity.compute_session_diameters(edges_df, max_task_edges),
        [(name, *expected[name][:2]) for name in graph_names],
    )
    vertices_df = edges_df.selectExpr(
        "session", "explode(array(u, v, 'loner')) AS pid"
    ).distinct()
    assert_same_rows(
        connectivity.with_eigen_centrality(vertices_df, loadings_df),
        [
            (name, *entry)
            for name in graph_names
            for entry in (expected[name][2] | {"loner": 0}).items()
        ],
        tolerance=1e-8,
    )


def test_small_graph_metrics_are_computed_within_tasks(spark):
    assert_graph_metrics_match(spark, list(GRAPHS), connectivity.MAX_TASK_EDGES)


def test_oversized_graphs_are_split_and_fall_back_to_iterative_joins(spark):
    assert_graph_metrics_match(
        spark, ["path", "triangle with tail", "equal eigenvalues"], max_task_edges=3
    )


@pytest.mark.parametrize("seed", range(6))
def test_sharded_bfs_and_sparse_eigenvectors_match_dense_reference(monkeypatch, seed):
    monkeypatch.setattr(small_graphs, "SOURCES_AT_ONCE", 70 if seed % 2 else 3)
    monkeypatch.setattr(small_graphs, "MAX_DENSE_VERTICES", 1)
    edges = make_random_edges(150, 100 + 40 * seed, seed)
    diameter, connected_pairs, centrality = brute_force.compute_graph_metrics(edges)

    def make_shard_table(shard: int) -> pa.Table:
        shuffled_edges = random.Random(shard).sample(edges, len(edges))
        columns = ["session", "u", "v", "copies", "share", "n_shares"]
        return pa.table(
            list(
                zip(*[("s", *edge, shard, 2) for edge in shuffled_edges], strict=True)
            ),
            names=columns,
        )

    actual = pa.concat_tables(
        small_graphs.shared_graph_extent(make_shard_table(shard)) for shard in range(2)
    ).to_pydict()
    assert (max(actual["diameter"]), sum(actual["connected_pairs"])) == (
        diameter,
        connected_pairs,
    )
    loadings_pdf = (
        small_graphs.graph_loadings(make_shard_table(0)).to_pandas().set_index("pid")
    )
    principal_vector = loadings_pdf.loading.where(
        loadings_pdf.eigenvalue > loadings_pdf.eigenvalue.max() - 1e-9, 0
    )
    assert dict(principal_vector / principal_vector.max()) == pytest.approx(
        centrality, abs=1e-9
    )


def test_metrics_are_exact_for_long_path_and_large_session(spark, tmp_path):
    graphs = {
        "e2_chain": [(f"p{n}", f"p{n + 1}", 1) for n in range(2500)],
        "e2_mass": make_random_edges(2500, 51_000, seed=1),
    }
    logs = [GameLogBuilder(GROUP_FOLDER, session) for session in graphs]
    for log, edges in zip(logs, graphs.values(), strict=True):
        for pid in {vertex for edge in edges for vertex in edge[:2]}:
            log.add("ChooseGroup", pid=pid, curRound=1).add(
                "CooperationDecision", pid=pid, curRound=1
            )
            log.add("FinalScore", pid=pid, score=1)
        for u, v, _ in edges:
            log.add("Connected", playerId1=u, playerId2=v)
    source = write_tables(tmp_path, game_log=[row for log in logs for row in log.rows])

    matrix = np.eye(2500, dtype=np.float32)
    for u, v, _ in graphs["e2_mass"]:
        matrix[int(u[1:]), int(v[1:])] = matrix[int(v[1:]), int(u[1:])] = 1
    assert not (matrix @ matrix).all() and (matrix @ matrix @ matrix).all()
    expected_diameters = [("e2_chain", 2500, 2501 * 1250), ("e2_mass", 3, 2499 * 1250)]
    assert rows(group.group_graph_diameter(spark, source)) == expected_diameters

    vector, matrix = np.ones(2500), matrix.astype(float)
    for _ in range(30):
        vector = matrix @ vector / 42
    expected = [
        ("e2_chain", f"p{n}", math.sin(math.pi * (n + 1) / 2502)) for n in range(2501)
    ]
    expected += [
        ("e2_mass", f"p{n}", value)
        for n, value in enumerate((vector / vector.max()).tolist())
    ]
    assert_same_rows(
        group.group_eigen_centrality(spark, source), expected, tolerance=1e-7
    )


def test_eigenvalues_within_rounding_error_are_treated_as_equal(spark):
    loading_rows = [
        ("s", "a", 2.000000004999999, 1.0),
        ("s", "b", 2.000000005000001, 0.5),
        ("s", "c", 1.9999999, 1.0),
    ]
    loadings_df = create_local_dataframe(
        spark, loading_rows, small_graphs.LOADING_SCHEMA
    )
    centrality_df = connectivity.with_eigen_centrality(
        loadings_df.select("session", "pid"), loadings_df
    )
    assert rows(centrality_df) == [("s", "a", 1.0), ("s", "b", 0.5), ("s", "c", 0.0)]


def test_long_shuffled_path_is_one_connected_component(spark):
    vertex_ids = [f"p{i:03d}" for i in range(60)]
    random.Random(3).shuffle(vertex_ids)
    edges = [("s", *sorted(pair), 1) for pair in [*pairwise(vertex_ids), ("x", "y")]]
    components_df = large_graphs.label_components(
        create_local_dataframe(spark, edges, EDGE_SCHEMA)
    )
    assert rows(components_df.groupBy("component").count()) == [("p000", 59), ("x", 1)]


def test_diameter_is_exact_across_multiple_bfs_sweeps(spark):
    edges_df = make_edges_df(spark, ["dense"]).selectExpr("*", "'p0' AS component")
    diameter, _, centrality = brute_force.compute_graph_metrics(GRAPHS["dense"])
    diameters_df = large_graphs.diameters(edges_df, sources_per_sweep=2)
    assert rows(diameters_df, "diameter", "size") == [(diameter, len(centrality))]


def test_structural_metrics_of_known_graphs(spark):
    edges_df = make_edges_df(spark, ["one edge", "triangle with tail"])
    vertices_df = structure.with_degree(
        structure.to_directed_edges(edges_df).select("session", "pid").distinct(),
        edges_df,
    )
    assert_same_rows(
        structure.graph_metrics(vertices_df, edges_df),
        [
            ("one edge", 2, 1, 1.0, 1.0, 0, None, None),
            ("triangle with tail", 4, 4, 2 / 3, 1.0, 1, 3 / 5, -5 / 7),
        ],
    )


def test_reciprocity_of_directed_edges(spark):
    directed_edges = [("s", *pair) for pair in ("ab", "ab", "ba", "ac", "da", "aa")]
    edges_df = create_local_dataframe(
        spark, directed_edges, "session string, pid string, other string"
    )
    assert rows(structure.compute_reciprocity(edges_df)) == [("s", 4, 0.5)]


@pytest.mark.parametrize("name", ["All", "everyone"])
def test_merging_session_graphs_sums_edge_counts(spark, name):
    merged_df = structure.merge_session_graphs(
        make_edges_df(spark, ["one edge", "path"]), name
    )
    assert rows(merged_df) == [(name, "a", "b", 2), (name, "b", "c", 1)]
