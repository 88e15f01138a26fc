"""Clustering of embeddings around centroids, with a vector-approximation file."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import materialize
from chatcost.llm.vectors import matrix, products, whole_vectors

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


class Cells:
    """A grid that gives each component a cell of few bits, and bounds distances by the cells alone."""

    def __init__(self, low: np.ndarray, high: np.ndarray, bits: int):
        self.low, self.count = low, 1 << bits
        self.width = (high - low) // self.count + 1

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.low) // self.width).astype(np.uint8)

    def lookup(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each dimension, cell and centroid: the least and greatest squared difference within the cell."""
        first = (self.low + np.arange(self.count)[:, None] * self.width).T[:, :, None] - centroids.T[:, None, :]
        last = first + (self.width - 1)[:, None, None]
        least = np.where((first <= 0) & (last >= 0), 0, np.minimum(first ** 2, last ** 2))
        return least, np.maximum(first ** 2, last ** 2)


def nearest(vectors: np.ndarray, cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, ties to the smaller number.

    The tables give an interval for each squared distance. Where one interval lies below all others it decides;
    only the other vectors are compared with the centroids themselves.
    """
    least, most = np.zeros((2, len(cells), len(centroids)), np.int64)
    for dimension, cell in enumerate(cells.T):
        least += tables[0][dimension][cell]
        most += tables[1][dimension][cell]
    possible = least <= most.min(1)[:, None]
    found = possible.argmax(1)
    overlap = np.flatnonzero(possible.sum(1) > 1)
    distance = (centroids ** 2).sum(1) - 2 * products(vectors[overlap], centroids)
    found[overlap] = np.where(possible[overlap], distance, np.iinfo(np.int64).max).argmin(1)
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2, bits: int = 6) -> DataFrame:
    """Assign each vector to one of ``clusters`` centroids after ``rounds`` rounds of moving them to their vectors' mean.

    Vectors of ``dimensions`` finite components take part, as whole numbers floor(scale * x). Centroids start as the vectors whose id hashes lowest with the seed
    (all vectors, if fewer). An empty cluster keeps its centroid. Means are exact floors, so the result doesn't depend on how rows are dealt to tasks.
    A vector's cells stand beside it in one stored table: every round sums all vectors anyway, so
    the cells save comparisons and not reading. Each round is one scan that returns at most ``clusters`` sums. Result: vec_id, cluster,
    squared distance, its sum over the cluster and over all, and the SHA-256 of the final centroid. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    base = materialize(whole_vectors(vectors.where(F.size("embedding") == dimensions), scale), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = matrix(base.orderBy(draw).limit(clusters).select("v").toArrow()["v"].combine_chunks(), dimensions)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    spans = base.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.min("x"), F.max("x")).orderBy("at").collect()
    grid = Cells(np.array([r[1] for r in spans]), np.array([r[2] for r in spans]), bits)

    def encode(batches):
        for batch in batches:
            cells = grid.encode(matrix(batch.column(1), dimensions))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in cells], pa.binary())], names=["vec_id", "v", "cells"])

    stored = materialize(base.mapInArrow(encode, "vec_id long, v array<int>, cells binary"), "cells")

    def assigned(batches, centres):
        tables = grid.lookup(centres)
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch.column("v"), dimensions)
                cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(points.shape)
                yield batch, points, nearest(points, cells, tables, centres)

    def totals(centres):
        def run(batches):
            sums = np.zeros((len(centres), dimensions + 1), np.int64)  # the last column counts
            for _, points, cluster in assigned(batches, centres):
                order = np.argsort(cluster, kind="stable")
                numbers, starts = np.unique(cluster[order], return_index=True)
                sums[numbers] += np.add.reduceat(np.column_stack([points, np.ones(len(points), np.int64)])[order], starts)
            cluster, part = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(part), pa.array(sums[cluster, part])], names=["cluster", "part", "total"])
        return run

    for _ in range(rounds):
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        parts = stored.select("v", "cells").mapInArrow(totals(centroids), "cluster long, part long, total long")
        for row in parts.groupBy("cluster", "part").agg(F.sum("total").alias("total")).collect():
            sums[row.cluster, row.part] = row.total
        filled = sums[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]

    def measure(batches):
        for batch, points, cluster in assigned(batches, centroids):
            distance = ((points - centroids[cluster]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    final = materialize(stored.mapInArrow(measure, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r.cluster: r.total for r in final.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
