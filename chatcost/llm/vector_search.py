"""Exact search for the largest inner products with a pivot-distance index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatcost.llm.common import materialize

LARGEST = 1 << 20  # components up to this size keep all sums exact


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Vectors as floor(scale * x): vec_id, v. Nulls, and vectors with a null or non-finite component, are left out.

    A finite component over 2^20 after scaling raises an error, as its products wouldn't be exact.

    Of rows that share a vec_id the largest vector, compared component by component, stays.
    """
    def floor(batches):
        for batch in batches:
            lists = batch.column(1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            flat = pc.cast(lists.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
            with np.errstate(invalid="ignore", over="ignore"):
                values = np.floor(flat * scale)
            bad = ~np.isfinite(flat)
            row = np.repeat(np.arange(len(sizes)), sizes)
            good = (np.bincount(row, bad, len(sizes)) == 0) & lists.is_valid().to_numpy(zero_copy_only=False) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            if (np.abs(values[good[row]]) > LARGEST).any():
                raise ValueError(f"an embedding has a component over {LARGEST / scale:g} in size; scale the vectors down to search them exactly")
            offsets = np.concatenate([[0], np.cumsum(sizes[good])]).astype(np.int32)
            out = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[good[row]].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)).cast(pa.int64()), out], names=["vec_id", "v"])

    return vectors.select("vec_id", "embedding").mapInArrow(floor, "vec_id long, v array<int>").groupBy("vec_id").agg(F.max("v").alias("v"))


def choose_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Rows of the sample, each the farthest from those chosen before it."""
    chosen, distance = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(pivots, len(sample)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of a matrix, shorter vectors filled up with zeros."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray):
    """(row, id, score) of each row's k highest scores of at least ``least``, ties to smaller ids."""
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], ids[column[keep]], scores[row[keep], column[keep]]


def top_inner_products(vectors: DataFrame, k: int = 20, query_every: int = 20, pivots: int = 64, sample: int = 4096, block_rows: int = 2048) -> DataFrame:
    """The k highest integer inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Queries are the rows whose vec_id is divisible by ``query_every``. Vectors are keyed by their nearest pivot and the
    distance to it, and sorted; a run of the order is an annulus around a pivot. A query first searches its own annulus, which gives
    a score to beat. By the triangle inequality an annulus is no nearer than the gap between its distances and the
    query's, which bounds its scores through |q-x|^2 = |q|^2 + |x|^2 - 2qx. Only annuli that can reach the score
    are searched, so the result is exact. Pivots come from a bounded ``sample``; they affect the time alone.
    An empty table, or one vector, gives an empty result.
    """
    spark = vectors.sparkSession
    base = materialize(quantise(vectors), "vectors")
    rows, width = base.agg(F.count("*"), F.max(F.size("v"))).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    block_rows = max(block_rows, rows >> 16)  # at most about 65,536 annuli and one for each pivot and task: their bounds go to all tasks
    drawn = base.orderBy(F.xxhash64("vec_id")).limit(sample).select("v").toArrow()["v"].combine_chunks()
    centres = spark.sparkContext.broadcast(choose_pivots(_matrix(drawn, width), pivots))

    def key(batches):
        for batch in batches:
            distance = _distances(_matrix(batch.column(1), width), centres.value)
            near = distance.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)), pa.array(distance[np.arange(len(near)), near])], names=["vec_id", "v", "pivot", "distance"])

    def pack(batches):
        held = None
        for batch in [*batches, None]:
            if batch is not None:
                held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if held is None:
            return
        held = held.combine_chunks()
        pivot = held["pivot"].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)]])
        for start, end in ((s, min(s + block_rows, b)) for a, b in zip(edges[:-1], edges[1:]) for s in range(a, b, block_rows)):
            part = held.slice(start, end - start)
            matrix = _matrix(part["v"].combine_chunks(), width)
            distance, norm = part["distance"].to_numpy(), np.sqrt((matrix * matrix).sum(1))
            yield pa.RecordBatch.from_pylist([{"pivot": int(pivot[start]), "low": float(distance[0]), "high": float(distance[-1]), "norm": float(norm.max()),
                                               "ids": part["vec_id"].to_numpy().tobytes(), "matrix": matrix.astype(np.int32).tobytes()}], pa.schema(
                [("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64()), ("norm", pa.float64()), ("ids", pa.binary()), ("matrix", pa.binary())]))

    keyed = base.mapInArrow(key, "vec_id long, v array<int>, pivot int, distance double")
    packed = keyed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance", "vec_id").mapInArrow(
        pack, "pivot int, low double, high double, norm double, ids binary, matrix binary")
    annuli = materialize(packed.withColumn("annulus", F.monotonically_increasing_id()), "annuli")
    bounds = spark.sparkContext.broadcast(annuli.select("annulus", "pivot", "low", "high", "norm").toArrow().to_pandas())

    def unpack(ids, matrix):
        ids = np.frombuffer(ids, np.int64)
        return ids, np.frombuffer(matrix, np.int32).reshape(len(ids), width).astype(np.float64)

    def scores_of(query_ids, queries, ids, matrix):
        scores = queries @ matrix.T
        scores[query_ids[:, None] == ids] = -np.inf
        return scores

    def probe(batches):
        table = bounds.value
        for batch in batches:
            for raw_ids, raw_matrix in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, matrix = unpack(raw_ids, raw_matrix)
                asked = ids % query_every == 0
                if not asked.any():
                    continue
                query_ids, queries = ids[asked], matrix[asked]
                scores = scores_of(query_ids, queries, ids, matrix)
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(query_ids), -np.inf)
                to_pivot, norm = _distances(queries, centres.value)[:, table["pivot"]], np.sqrt((queries * queries).sum(1))[:, None]
                gap = np.maximum(np.maximum(table["low"].to_numpy() - to_pivot, to_pivot - table["high"].to_numpy()) - 1e-6, 0)
                reach = np.minimum((norm ** 2 + table["norm"].to_numpy() ** 2 - gap ** 2) / 2, norm * table["norm"].to_numpy()) + 1e-3
                hit = reach >= least[:, None]
                use = np.flatnonzero(hit.any(0))
                yield pa.RecordBatch.from_arrays([
                    pa.array(table["annulus"].to_numpy()[use]), pa.array([query_ids[hit[:, j]].tobytes() for j in use], pa.binary()),
                    pa.array([queries[hit[:, j]].astype(np.int32).tobytes() for j in use], pa.binary()),
                    pa.array([least[hit[:, j]].tobytes() for j in use], pa.binary())], names=["annulus", "query_ids", "queries", "least"])

    def search(batches):
        for batch in batches:
            for raw_query_ids, raw_queries, least, raw_ids, raw_matrix in zip(*(c.to_pylist() for c in batch.columns)):
                (query_ids, queries), (ids, matrix) = unpack(raw_query_ids, raw_queries), unpack(raw_ids, raw_matrix)
                least = np.maximum(np.frombuffer(least), -1e300)  # the query itself scores minus infinity
                row, found, score = _best(scores_of(query_ids, queries, ids, matrix), ids, k, least)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[row]), pa.array(found), pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"])

    probes = annuli.select("ids", "matrix").mapInArrow(probe, "annulus long, query_ids binary, queries binary, least binary")
    found = probes.join(annuli.select("annulus", "ids", "matrix"), "annulus").select("query_ids", "queries", "least", "ids", "matrix").mapInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
