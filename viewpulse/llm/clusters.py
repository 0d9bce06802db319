"""Clusters of vectors around centroids, in exact integer arithmetic.

Every round builds a vantage-point tree over the centroids and sends it to the
tasks, where each vector searches it best first: the branch with the smallest
lower bound comes next, and a branch is given up only if its bound exceeds the
best distance, so that ties are always seen. Tasks return sums for each centroid,
never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.session import stored

#: A tree's leaf holds at most this many centroids.
LEAF = 4
#: Vectors are searched for in blocks of this many, which bounds a task's memory.
BLOCK = 2048
#: Larger components are left out: squared distances between them might not fit 64 bits.
LARGEST = 1 << 27


@dataclass
class Tree:
    """A vantage-point tree: node 0 is the root; inner nodes have two children and leaves have members."""

    points: np.ndarray  # the centroids
    vantage: np.ndarray  # by node, the centroid that its children's distances are taken from
    children: np.ndarray  # by node, two others; -1 in leaves
    ranges: np.ndarray  # by node and child, the smallest and largest distance from the vantage point
    members: np.ndarray  # by leaf, its centroids in ascending order; -1 fills up


def vantage_tree(points: np.ndarray) -> Tree:
    """Split the points at the median distance from a point far out, again and again."""
    nodes: list[tuple[int, list[int], list[list[float]], np.ndarray]] = []

    def grow(own: np.ndarray) -> int:
        at = len(nodes)
        nodes.append((0, [-1, -1], [[0, 0], [0, 0]], own))
        apart = squared(points[own], points[own[:1]])
        vantage = own[apart.argmax()]
        away = np.sqrt(squared(points[own], points[[vantage]]))
        near = away <= np.median(away)
        if len(own) <= LEAF or near.all():
            return at
        ranges = [[away[side].min(), away[side].max()] for side in (near, ~near)]
        nodes[at] = (int(vantage), [grow(own[near]), grow(own[~near])], ranges, own[:0])
        return at

    grow(np.arange(len(points)))
    vantage, children, ranges, members = zip(*nodes, strict=True)
    table = np.full((len(nodes), max(map(len, members))), -1)
    for row, own in zip(table, members, strict=True):
        row[: len(own)] = own
    return Tree(points, np.array(vantage), np.array(children), np.array(ranges), table)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of whole numbers."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def nearest(tree: Tree, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every row, the smaller number in a tie, and the squared distance to it."""
    best, label = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), -1)
    rows, nodes, bounds = np.arange(len(x)), np.zeros((len(x), 1), int), np.zeros((len(x), 1))
    while len(rows):
        # each row takes its open node with the smallest bound; a row without one that may still win is done
        at = bounds.argmin(axis=1)[:, None]
        low, node = np.take_along_axis(bounds, at, 1)[:, 0], np.take_along_axis(nodes, at, 1)[:, 0]
        live = low <= np.sqrt(best[rows])
        rows, nodes, bounds, at, low, node = (v[live] for v in (rows, nodes, bounds, at, low, node))
        np.put_along_axis(bounds, at, np.inf, 1)
        leaf = tree.children[node, 0] < 0
        for member in tree.members[node[leaf]].T:
            own, member = rows[leaf][member >= 0], member[member >= 0]
            away = squared(x[own], tree.points[member])
            wins = (away < best[own]) | ((away == best[own]) & (member < label[own]))
            best[own[wins]], label[own[wins]] = away[wins], member[wins]
        away = np.sqrt(squared(x[rows], tree.points[tree.vantage[node]]))[:, None]
        ranges = tree.ranges[node]
        slack = 1e-9 * (1 + away + ranges[:, :, 1])  # roots are rounded; a bound must never be too high
        below = np.maximum(low[:, None], np.maximum(ranges[:, :, 0] - away, away - ranges[:, :, 1]) - slack)
        bounds = np.hstack([bounds, np.where(leaf[:, None], np.inf, below)])
        nodes = np.hstack([nodes, tree.children[node]])
        open_ = np.isfinite(bounds).any(axis=1)
        rows, nodes, bounds = rows[open_], nodes[open_], bounds[open_]
    return label, best


def blocks(batches: Iterator[pa.RecordBatch], tree: Tree) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            x = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
            yield part, x, *nearest(tree, x)


def sums(vectors: DataFrame, tree: Tree) -> dict[int, tuple[int, list[int]]]:
    """By cluster: how many vectors it has, and their sum. Tasks send one row for each cluster and component."""
    n, dims = tree.points.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(n, np.int64), np.zeros((n, dims), np.int64)
        for _, x, label, _ in blocks(batches, tree):
            order = np.argsort(label, kind="stable")
            heads = np.flatnonzero(np.diff(label[order], prepend=-1))
            totals[label[order][heads]] += np.add.reduceat(x[order], heads, axis=0)
            counts += np.bincount(label, minlength=n)
        cluster = np.flatnonzero(counts)
        columns = [np.repeat(cluster, dims), np.tile(np.arange(dims), len(cluster)), np.repeat(counts[cluster], dims), totals[cluster].ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "n", "total"])

    parts = vectors.mapInArrow(run, "cluster long, place long, n long, total long")
    whole = parts.groupBy("cluster", "place").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "total")))
    found: dict[int, tuple[int, list[int]]] = {}
    for r in whole.orderBy("cluster", "place").collect():
        found.setdefault(r["cluster"], (int(r["n"]), []))[1].append(int(r["total"]))
    return found


def clusters(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 8, rounds: int = 10,
    dims: int = 64, scale: int = 1024, seed: str = "3",
) -> DataFrame:
    """One row (id, cluster, distance, cluster_inertia, inertia, centroid) for each vector.

    A component x counts as floor(scale * x). The first centroids are the vectors whose
    seed and id have the smallest SHA-256. A round gives every vector to its nearest
    centroid, the smaller number in a tie, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. distance is squared; the inertias are its sums
    over the cluster and over all.

    Vectors of another length than dims, and those with null, non-finite or very large
    components (see LARGEST), are left out. Repeated rows each count. With fewer vectors than
    count, each starts a cluster. An empty table gives an empty one; other columns are not read.
    """
    value = F.col(vector_col).cast("array<double>")
    whole = F.transform("v", lambda x: F.floor(x * scale))
    fits = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), value.alias("v")).where(F.size("v") == dims).where(fits)
    rows = stored(rows.select("id", whole.alias("v")), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "v").limit(count).collect()
    points = np.array([r["v"] for r in first], np.int64).reshape(-1, dims)
    if not len(points):
        return rows.select("id", *(F.lit(0).cast("long").alias(c) for c in ("cluster", "distance", "cluster_inertia", "inertia")), F.col("v").alias("centroid"))
    for _ in range(rounds):
        points = points.copy()
        for cluster, (n, total) in sums(rows, vantage_tree(points)).items():
            points[cluster] = [t // n for t in total]
    tree = vantage_tree(points)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, label, best in blocks(batches, tree):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(label), pa.array(best)], ["id", "cluster", "distance"])

    found = stored(rows.mapInArrow(assign, "id long, cluster long, distance long"), "clusters")
    inertia = {r["cluster"]: int(r["n"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("n")).collect()}
    about = [(c, n, sum(inertia.values()), points[c].tolist()) for c, n in inertia.items()]
    about = rows.sparkSession.createDataFrame(about, "cluster long, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")  # one row a cluster
