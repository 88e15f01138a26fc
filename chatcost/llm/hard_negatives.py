"""Hard negatives for contrastive training: other-label vectors that score nearly as high as an anchor's positives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatcost.llm.common import materialize
from chatcost.llm.vector_search import choose_pivots
from chatcost.llm.vectors import matrix, products, whole_vectors

NONE = np.iinfo(np.int64).min  # the score of a place that no vector has taken
TREE = "label long, ids binary, points binary, starts array<array<int>>, centres array<array<int>>, radii array<array<double>>"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def lift(points: np.ndarray, longest: float) -> np.ndarray:
    """Add a component that gives all points one norm, so that the nearest point to a query has the highest product."""
    return np.column_stack([points, np.sqrt(np.maximum(longest - (points.astype(float) ** 2).sum(1), 0))])


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def cover_tree(points: np.ndarray, longest: float, leaf_rows: int = 16):
    """The order of rows in a cover tree, and for each level its nodes' first rows, centres (rows) and covering radii.

    Centres are taken farthest first, so those taken while the gap exceeded half of the level above lie that far
    apart and cover the rest within it. Every centre stays one on the levels below. A node is a run of rows in the order.
    """
    full = lift(points, longest)
    centre = [int(np.linalg.norm(full - full.mean(0), axis=1).argmin())]
    gap, owner, gaps = np.linalg.norm(full - full[centre[0]], axis=1), np.zeros(len(full), int), [np.inf]
    while len(centre) < len(full) // leaf_rows and gap.max() > 0:
        far = int(gap.argmax())
        gaps.append(gap[far])
        new = np.linalg.norm(full - full[far], axis=1)
        owner[new < gap] = len(centre)
        gap = np.minimum(gap, new)
        centre.append(far)
    sizes, reach = [1], gaps[min(1, len(gaps) - 1)]
    while sizes[-1] < len(centre):
        reach /= 2
        sizes.append(max(sizes[-1], int((np.array(gaps) > reach).sum())))
    sizes = sorted(set(sizes))
    above = [owner]
    for upper, lower in zip(sizes[-2::-1], sizes[:0:-1]):
        parent = _distance(full[centre[:lower]], full[centre[:upper]]).argmin(1)
        parent[:upper] = np.arange(upper)
        above.insert(0, parent[above[0]])
    order = np.lexsort(above[::-1])
    place = np.argsort(order)
    levels = []
    for nodes in above:
        nodes = nodes[order]
        starts = np.concatenate([[0], np.flatnonzero(np.diff(nodes)) + 1])
        middle = np.array(centre)[nodes]
        radii = np.maximum.reduceat(np.linalg.norm(full[order] - full[middle], axis=1), starts)
        levels.append((starts, place[middle[starts]], radii))
    return order, levels


@dataclass
class Anchors:
    """Anchors, and for each some windows of scores: rows between ``low`` and ``high`` are wanted."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Found:
    """The best rows found so far for each anchor and window, ties to smaller ids."""

    def __init__(self, anchors: Anchors, keep: int):
        self.anchors, self.keep = anchors, keep
        self.scores = np.full((*anchors.low.shape, keep), NONE)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def least(self, rows: np.ndarray) -> np.ndarray:
        """What a row must score to be of use to each window."""
        return np.maximum(self.anchors.low[rows], self.scores[rows, :, -1])

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(self.anchors.ids[rows][:, None] == ids, NONE, scores)
        least, high = self.least(rows), self.anchors.high[rows]
        for window in range(least.shape[1]):
            fit = np.where((scores >= least[:, window, None]) & (scores <= high[:, window, None]), scores, NONE)
            some = np.flatnonzero(fit.max(1) > NONE)
            if not len(some):
                continue
            at = rows[some]
            every = np.concatenate([self.scores[at, window], fit[some]], axis=1)
            names = np.concatenate([self.ids[at, window], np.broadcast_to(ids, (len(some), len(ids)))], axis=1)
            row, column = np.nonzero((every >= np.partition(every, -self.keep, axis=1)[:, -self.keep, None]) & (every > NONE))
            order = np.lexsort((names[row, column], -every[row, column], row))
            row, column = row[order], column[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            row, column, rank = row[rank < self.keep], column[rank < self.keep], rank[rank < self.keep]
            self.scores[at[row], window, rank], self.ids[at[row], window, rank] = every[row, column], names[row, column]


def descend(found: Found, rows: np.ndarray, ids: np.ndarray, points: np.ndarray, levels: list, longest: float, step: int = 512) -> None:
    """Search one tree for some anchors: skip nodes outside their windows, then verify leaves, the most promising first."""
    queries = found.anchors.points[rows]
    square = (queries.astype(float) ** 2).sum(1)[:, None]

    def bounds(centres, radii):
        """The least and greatest product that each query can have with a row of each node."""
        score = products(queries, points[centres]).astype(float)
        away, slack = np.sqrt(np.maximum(square + longest - 2 * score, 0)), 1 + 1e-9 * (square + longest)
        high = np.minimum(score + np.sqrt(square) * radii, (square + longest - np.maximum(away - radii, 0) ** 2) / 2)
        return np.maximum(score - np.sqrt(square) * radii, (square + longest - (away + radii) ** 2) / 2) - slack, high + slack

    def useful(low, high):
        least, most = found.least(rows), found.anchors.high[rows]
        return np.logical_or.reduce([(high >= least[:, w, None]) & (low <= most[:, w, None]) for w in range(least.shape[1])])

    begin, end = np.array([0]), np.array([len(ids)])
    for starts, centres, radii in levels:
        inside = np.searchsorted(begin, starts, side="right") - 1
        node = np.flatnonzero((inside >= 0) & (starts < end[inside]))
        low, high = bounds(centres[node], radii[node])
        node_open = useful(low, high)
        keep = node_open.any(0)
        begin, end = starts[node[keep]], np.append(starts, len(ids))[node[keep] + 1]
        if not len(begin):
            return
    low, high = low[:, keep], high[:, keep]
    best = np.argsort(-np.where(node_open[:, keep], high, -np.inf).max(0), kind="stable")
    turn = np.cumsum((end - begin)[best]) // step
    for leaves in np.split(best, np.flatnonzero(np.diff(turn)) + 1):
        still = useful(low[:, leaves], high[:, leaves])
        asked, leaves = np.flatnonzero(still.any(1)), leaves[still.any(0)]
        if len(leaves):
            members = np.concatenate([np.arange(begin[i], end[i]) for i in leaves])
            found.add(rows[asked], ids[members], products(queries[asked], points[members]))


def search(trees: DataFrame, anchors: Anchors, same_label: bool, keep: int, width: int, longest: float, together: int = 1024) -> DataFrame:
    """The best rows for each anchor and window: anchor, window (both as positions), vec_id, score; ``keep`` at most from each task.

    Trees of the anchor's own label are searched, or all others. What a task found in one tree narrows its search in the next.
    """
    shared = trees.sparkSession.sparkContext.broadcast(anchors)

    def run(batches):
        found = Found(shared.value, keep)
        for batch in batches:
            for label, ids, points, *levels in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, np.int64)
                points = np.frombuffer(points, np.int32).reshape(len(ids), width).astype(np.int64)
                levels = [tuple(map(np.array, level)) for level in zip(*levels)]
                asked = np.flatnonzero((shared.value.labels == label) == same_label)
                for start in range(0, len(asked), together):
                    descend(found, asked[start:start + together], ids, points, levels, longest)
        anchor, window, rank = np.nonzero(found.scores > NONE)
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(window), pa.array(found.ids[anchor, window, rank]), pa.array(found.scores[anchor, window, rank])],
                                         names=["anchor", "window", "vec_id", "score"])

    return trees.mapInArrow(run, "anchor long, window long, vec_id long, score long")


def best_of(found: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` highest scores for each anchor and window over all tasks, ranked, ties to smaller ids."""
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def plant_trees(base: DataFrame, rows: int, width: int, longest: float, tree_rows: int, pivots: int = 64, sample: int = 4096) -> DataFrame:
    """Cover trees over all vectors: one row for each, with up to ``tree_rows`` vectors of one label and near one pivot."""
    spark = base.sparkSession
    drawn = base.orderBy(F.xxhash64("vec_id")).limit(sample).select("v").toArrow()["v"].combine_chunks()
    centres = choose_pivots(lift(matrix(drawn, width), longest), pivots)

    def key(batches):
        for batch in batches:
            away = _distance(lift(matrix(batch.column("v"), width), longest), centres)
            near = away.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near), pa.array(away[np.arange(len(near)), near])], names=["vec_id", "label", "v", "pivot", "away"])

    def plant(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        label, pivot = table["label"].to_numpy(), table["pivot"].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero((np.diff(label) != 0) | (np.diff(pivot) != 0)) + 1, [len(label)]])
        for first, last in zip(edges[:-1], edges[1:]):
            for start in range(first, last, tree_rows):
                part = table.slice(start, min(tree_rows, last - start))
                points = matrix(part["v"].combine_chunks(), width)
                order, levels = cover_tree(points, longest)
                starts, middles, radii = ([x.tolist() for x in column] for column in zip(*levels))
                yield pa.RecordBatch.from_pylist([{"label": int(label[start]), "ids": part["vec_id"].to_numpy()[order].tobytes(), "points": points[order].astype(np.int32).tobytes(),
                                                   "starts": starts, "centres": middles, "radii": radii}],
                                                 pa.schema([("label", pa.int64()), ("ids", pa.binary()), ("points", pa.binary()), ("starts", pa.list_(pa.list_(pa.int32()))),
                                                            ("centres", pa.list_(pa.list_(pa.int32()))), ("radii", pa.list_(pa.list_(pa.float64())))]))

    tasks = max(spark.sparkContext.defaultParallelism, rows >> 16)
    keyed = base.mapInArrow(key, "vec_id long, label long, v array<int>, pivot long, away double")
    by = ["label", "pivot", "away", "vec_id"]
    return materialize(keyed.repartitionByRange(tasks, *by).sortWithinPartitions(*by).mapInArrow(plant, TREE), "trees")


def mine_hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, scale: int = 256, least_percent: int = 80,
                        most_percent: int = 100, tree_rows: int = 2048, block_bytes: int = 16 << 20) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring vectors of other labels within a window below the positive.

    ``vectors`` has vec_id, embedding and an integer label; rows that lack one take no part, nor do vectors with a null or non-finite component. Scores are
    inner products of floor(scale * x). Anchors are the rows whose vec_id is divisible by ``anchor_every``; their positives are the best other
    rows of their label. A negative scores between ``least_percent`` and ``most_percent`` of the positive's score.

    All vectors lie in cover trees. Anchors go to all tasks in blocks of at most about ``block_bytes``, and each block searches the trees twice: for
    positives, then for negatives. Anchors without a positive or negative have no rows; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    base = materialize(whole_vectors(vectors.where("label is not null"), scale, "label").select("vec_id", F.col("label").cast("long").alias("label"), "v"), "vectors")
    square = F.aggregate("v", F.lit(0.0).cast("double"), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows, width, longest = base.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
    if not rows:
        return spark.createDataFrame([], RESULT)
    width = max(width, 1)
    trees = plant_trees(base, rows, width, longest, tree_rows)
    asked = base.where(F.col("vec_id") % anchor_every == 0)
    blocks = 1 + asked.count() * width * 8 // block_bytes
    result = spark.createDataFrame([], RESULT)
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        count = chosen.num_rows
        if not count:
            continue
        anchors = Anchors(chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), matrix(chosen["v"].combine_chunks(), width), np.full((count, 1), NONE + 1), np.full((count, 1), -(NONE + 1)))
        best = best_of(search(trees, anchors, True, positives, width, longest), positives).toArrow()
        anchor, place = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
        score, partner = np.zeros((2, count, positives), np.int64)
        score[anchor, place], partner[anchor, place] = best["score"].to_numpy(), best["vec_id"].to_numpy()
        low, high = np.ones((count, positives), np.int64), np.zeros((count, positives), np.int64)  # an empty window where a positive is missing
        low[anchor, place], high[anchor, place] = -(-least_percent * score[anchor, place] // 100), most_percent * score[anchor, place] // 100
        windows = Anchors(anchors.ids, anchors.labels, anchors.points, low, high)
        names = spark.createDataFrame(pa.table({"anchor": anchor, "window": place.astype(np.int64), "anchor_id": anchors.ids[anchor], "positive_id": partner[anchor, place],
                                                "positive_score": score[anchor, place]}))
        mined = best_of(search(trees, windows, False, negatives, width, longest), negatives).join(F.broadcast(names), ["anchor", "window"])
        result = result.union(mined.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
