"""Clusters and hard negatives against full scans, on vectors made up for the tests."""

import hashlib

import numpy as np
import pytest

from chatcost.llm.centroids import cluster_vectors
from chatcost.llm.hard_negatives import cover_tree, lift, mine_hard_negatives

ODD = [(2001, None), (2100, [None] * 8), (2200, [float("nan")] * 8), (2300, [float("inf")] * 8)]


def made_up(seed, rows=400, width=8):
    rng = np.random.default_rng(seed)
    points = rng.normal(0, 1, (6, width))[rng.integers(0, 6, rows)] + rng.normal(0, 0.2, (rows, width))
    points[7] = points[100]
    return points


def test_clusters_equal_plain_rounds(spark):
    points = made_up(1)
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)] + [(i, v, "x") for i, v in ODD] + [(2400, [1.0] * 7, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string")
    got = {r.vec_id: r for r in cluster_vectors(table, clusters=9, dimensions=8).collect()}
    whole = np.floor(points * 256).astype(int)
    centres = whole[np.argsort([hashlib.sha256(f"2:{i}".encode()).hexdigest() for i in range(400)])[:9]]
    for _ in range(6):
        distance = ((whole[:, None] - centres) ** 2).sum(2)
        cluster, used = distance.argmin(1), centres
        centres = np.array([whole[cluster == k].sum(0) // (cluster == k).sum() if (cluster == k).any() else centres[k] for k in range(9)])
    assert set(got) == set(range(400))
    for i, k in enumerate(cluster):
        assert (got[i].cluster, got[i].distance, got[i].inertia) == (k, distance[i, k], distance.min(1).sum())
        assert got[i].centroid_sha256 == hashlib.sha256(",".join(map(str, used[k])).encode()).hexdigest()
        assert got[i].cluster_inertia == distance.min(1)[cluster == k].sum()
    assert cluster_vectors(table.limit(0)).count() == 0
    assert cluster_vectors(table.where("vec_id < 3"), dimensions=8).count() == 3


def test_cover_tree_nodes_cover_their_rows():
    points = (made_up(2) * 100).astype(int)
    longest = (points ** 2).sum(1).max()
    order, levels = cover_tree(points, longest)
    assert sorted(order) == list(range(400)) and len(levels) > 2
    full = lift(points[order], longest)
    for starts, centres, radii in levels:
        for start, end, centre, radius in zip(starts, [*starts[1:], 400], centres, radii):
            assert start <= centre < end and np.linalg.norm(full[start:end] - full[centre], axis=1).max() <= radius + 1e-6


@pytest.mark.parametrize("block_bytes", [16 << 20, 400])
def test_negatives_equal_a_full_scan(spark, block_bytes):
    points = made_up(3)
    labels = np.arange(400) // 7 % 3
    rows = [(i, [float(x) for x in p], int(k)) for i, (p, k) in enumerate(zip(points, labels))] + [(i, v, 1) for i, v in ODD] + [(2500, [1.0] * 8, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {tuple(r) for r in mine_hard_negatives(table, anchor_every=20, tree_rows=64, block_bytes=block_bytes).collect()}
    whole, ids, want = np.floor(points * 256).astype(int), np.arange(400), set()
    for a in range(0, 400, 20):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [n for n in order if labels[n] != labels[a] and 80 * score[p] <= 100 * score[n] <= 100 * score[p]]
            want |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fit[:5], 1)}
    assert got == want and len(want) > 100
    assert mine_hard_negatives(table.limit(0)).count() == 0
    assert mine_hard_negatives(table.where("vec_id = 20")).count() == 0
