"""DBSCAN equals a brute-force implementation; connected components are exact."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from brute import dbscan_brute
from tabulon.operators.clustering import dbscan
from tabulon.operators.graph import connected_components


def _run(spark, ids, X, eps, min_points, **options):
    pdf = pd.DataFrame({"id": ids, "a": X[:, 0], "b": X[:, 1], "c": X[:, 2]})
    out = dbscan(spark.createDataFrame(pdf), "id", ["a", "b", "c"], eps, min_points, **options).collect()
    return {r["id"]: (r["cluster"], r["is_core"]) for r in out}


def test_five_identical_points_and_a_far_one(spark):
    X = np.array([[0, 0, 0]] * 5 + [[10, 10, 10]], dtype=float)
    got = _run(spark, np.arange(6), X, 0.3, 5)
    assert [got[i] for i in range(6)] == [(0, True)] * 5 + [(-1, False)]


def test_border_point_between_two_clusters_takes_the_lower(spark):
    # Each group is core; the middle point sees one point of each group and
    # itself only, so it is a border point of both and the groups stay apart.
    left = np.array([[0.0, 0, 0]] + [[-0.1, 0, 0]] * 4, dtype=float)
    right = np.array([[0.58, 0, 0]] + [[0.68, 0, 0]] * 4, dtype=float)
    middle = np.array([[0.29, 0, 0]], dtype=float)
    X = np.vstack([right, left, middle])
    ids = np.arange(11)
    got = _run(spark, ids, X, 0.3, 5)
    # Clusters are numbered by smallest core id: the right group (ids 0-4) is 0.
    assert {got[i][0] for i in range(5)} == {0}
    assert {got[i][0] for i in range(5, 10)} == {1}
    assert got[10] == (0, False)


def test_random_blobs_match_brute_force(spark):
    rng = np.random.default_rng(7)
    blobs = [rng.normal(c, 0.15, size=(150, 3)) for c in ([0, 0, 0], [1.5, 0, 0], [0, 2, 1])]
    noise = rng.uniform(-2, 3, size=(120, 3))
    X = np.vstack(blobs + [noise, np.repeat(noise[:3], 4, axis=0)])
    ids = rng.permutation(len(X)) + 1000
    got = _run(spark, ids, X, 0.3, 5)
    assert got == dbscan_brute(ids, X, 0.3, 5)


def test_crowded_cells_are_halved_until_it_is_clear_which_touch(spark):
    rng = np.random.default_rng(3)
    # Slabs of points: the second begins just within eps of the first, the third just beyond it from the second.
    starts = [0.0, 0.17 + 0.2995, 0.17 * 2 + 0.2995 + 0.3005]
    slabs = [np.column_stack([np.append(rng.uniform(0, 0.17, 248), [0, 0.17]) + x,
                              np.append(rng.uniform(0, 0.17, 248), [0.1, 0.1]),
                              np.append(rng.uniform(0, 0.17, 248), [0.1, 0.1])]) for x in starts]
    X = np.vstack(slabs)
    got = _run(spark, np.arange(len(X)), X, 0.3, 5, comparisons=20)
    assert got == dbscan_brute(np.arange(len(X)), X, 0.3, 5)
    assert {c for c, _ in got.values()} == {0, 1}


def test_two_crowded_cells_need_no_comparison_of_all_points(spark):
    rng = np.random.default_rng(4)
    flat = np.zeros(60_000)
    left, right = rng.uniform(0, 0.17, (60_000, 2)), rng.uniform(0, 0.17, (60_000, 2)) + [0.4705, 0]
    X = np.vstack([np.column_stack([left, flat]), np.column_stack([right, flat])])
    got = _run(spark, np.arange(len(X)), X, 0.3, 5)
    assert {got[i] for i in range(60_000)} == {(0, True)}
    assert {got[i] for i in range(60_000, 120_000)} == {(1, True)}


def test_rows_find_their_cluster_without_being_moved(spark, capsys):
    rows = spark.range(500).select("id", (F.col("id") % 7).cast("double").alias("a"))
    dbscan(rows, "id", ["a"], 0.3, 5).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_connected_components_chain_and_islands(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)]
    nodes = list(range(41)) + [100, 101, 102, 200]
    e = spark.createDataFrame(edges, "src long, dst long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component"] for r in connected_components(e.union(n.selectExpr("node", "node"))).collect()}
    assert all(got[i] == 0 for i in range(41))
    assert got[100] == got[101] == got[102] == 100
    assert got[200] == 200
