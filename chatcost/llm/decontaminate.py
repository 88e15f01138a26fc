"""Find benchmark passages in documents by the q-gram lemma, allowing for a few edits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import with_text_columns

Q = 12
BASE = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = 22


@dataclass
class PassageIndex:
    """Passages as code points with their edit budgets, and their q-grams sorted by hash."""

    items: list[int]
    texts: list[np.ndarray]
    edits: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    position: np.ndarray
    table: np.ndarray


def normalised(texts: pa.Array) -> pa.Array:
    """Lower case, white space as single spaces, none at the ends."""
    return pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts), r"\s+", " "))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(points: np.ndarray) -> np.ndarray:
    """A hash of each run of Q code points, built from runs of 1, 2, 4 and 8."""
    with np.errstate(over="ignore"):
        runs, size, power = points.astype(np.uint64) + np.uint64(1), 1, BASE
        kept = {1: (runs, power)}
        while size * 2 <= Q:
            runs = runs[:-size] * power + runs[size:] if len(runs) > size else runs[:0]
            size, power = size * 2, power * power
            kept[size] = (runs, power)
        out, done = None, 0
        for size in sorted(kept, reverse=True):
            if done + size <= Q:
                part, power = kept[size]
                n = len(points) - Q + 1
                piece = part[done:done + max(n, 0)]
                out = piece if out is None else out * power + piece
                done += size
        return out ^ (out >> np.uint64(31))


def index_passages(passages: list[tuple[int, str]], edit_share: float = 0.06) -> PassageIndex:
    """Index passages by their q-grams. A passage may differ in ``edit_share`` of its characters.

    The budget is lowered where a passage is so short that no shared q-gram would be
    certain. Passages under Q characters hold too little to prove a leak and are left out, as are nulls.
    """
    unique: dict[str, int] = {}
    for item, text in sorted((i, t) for i, t in passages if i is not None and t is not None):
        unique.setdefault(normalised(pa.array([text]))[0].as_py(), item)
    kept = [(i, code_points(t)) for t, i in unique.items() if len(t) >= Q]
    edits = np.array([min(int(edit_share * len(t)), (len(t) - Q) // Q) for _, t in kept], np.int64)
    hashes = [gram_hashes(t) for _, t in kept]
    flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
    order = np.argsort(flat, kind="stable")
    table = np.zeros(1 << TABLE_BITS, bool)
    table[(flat >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
    return PassageIndex([i for i, _ in kept], [t for _, t in kept], edits, flat[order],
                        np.repeat(np.arange(len(kept)), [len(h) for h in hashes])[order],
                        np.concatenate([np.zeros(0, np.int64), *(np.arange(len(h)) for h in hashes)])[order], table)


def banded_edits(passage: np.ndarray, region: np.ndarray, limit: int, band: int) -> tuple[int, int, int] | None:
    """Fewest edits that turn ``passage`` into a part of ``region``: (edits, start, end), or None if over ``limit``.

    Alignments stay within ``band`` diagonals of the main one and may start and end anywhere in the band.
    """
    width, far = 2 * band + 1, limit + 1
    padded = np.concatenate([np.zeros(band, np.uint32), region, np.zeros(len(passage) + width, np.uint32)])
    # Column k of row i is the alignment of i passage characters that ends before region character i + k - band.
    cost, start = np.zeros(width, np.int64), np.arange(width) - band
    steps = np.arange(width)
    cost[start < 0] = far
    for i, c in enumerate(passage):
        diagonal = cost + (padded[i:i + width] != c)
        above = np.append(cost[1:], far) + 1
        best, origin = np.where(diagonal <= above, diagonal, above), np.where(diagonal <= above, start, np.append(start[1:], 0))
        run = np.minimum.accumulate(best - steps)
        source = np.maximum.accumulate(np.where(best - steps == run, steps, 0))
        cost, start = run + steps, origin[source]
    ends = len(passage) + np.arange(width) - band
    cost = np.where((ends >= 0) & (ends <= len(region)), cost, far)
    best = int(cost.argmin())
    return (int(cost[best]), int(start[best]), int(ends[best])) if cost[best] <= limit else None


def find_passages(index: PassageIndex, text: str) -> list[tuple[int, int, int, int]]:
    """All (item, start, end, edits) regions of a normalised text that match a passage within its edit budget.

    A passage of n characters with e edits shares at least n - Q + 1 - Q * e q-grams with
    its copy, all within e diagonals. So hits are counted in overlapping diagonal
    bands of 2e + 1, and only bands that reach the bound are aligned.
    """
    if len(text) < Q or not index.items:
        return []
    points = code_points(text)
    hashes = gram_hashes(points)
    at = np.flatnonzero(index.table[(hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
    low, high = np.searchsorted(index.hashes, hashes[at]), np.searchsorted(index.hashes, hashes[at], side="right")
    n = high - low
    if not n.sum():
        return []
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    item, diagonal = index.item[entry], np.repeat(at, n) - index.position[entry]
    order = np.lexsort((diagonal, item))
    item, diagonal = item[order], diagonal[order]
    found = []
    for i in np.unique(item):
        passage, e = index.texts[i], int(index.edits[i])
        own = diagonal[item == i]
        need = max(1, len(passage) - Q + 1 - Q * e)
        reach = np.searchsorted(own, own + 2 * e, side="right") - np.arange(len(own))
        begins, last = own[reach >= need], None
        for d in begins.tolist():
            if last is not None and d <= last:
                continue
            middle = d + e
            exact = next((s for s in (d,) if s >= 0 and np.array_equal(points[s:s + len(passage)], passage)), None)
            if exact is not None:
                match = (0, exact, exact + len(passage))
            else:
                begin = max(middle - 2 * e, 0)
                region = points[begin:middle + 2 * e + len(passage) + 1]
                match = banded_edits(passage, region, e, 4 * e + 1)
                match = match and (match[0], match[1] + begin, match[2] + begin)
            if match:
                found.append((index.items[i], match[1], match[2], match[0]))
                last = match[1] + max(len(passage) // 2, 2 * e)
    return found


def mark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.06, column: str = "leaks",
                  max_passage_chars: int = 50_000_000) -> DataFrame:
    """Append the benchmark passages found in each whole text, as an array of (item_id, start, end, edits).

    Positions count characters of the normalised text. Of passages with equal text the
    smallest item_id is named. The benchmark goes to every task whole, so more than ``max_passage_chars`` are refused.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > max_passage_chars:
        raise ValueError(f"{size} benchmark characters are too many to send to every task; search in parts")
    rows = [(r[0], r[1]) for r in benchmark.select("item_id", "text").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(index_passages(rows, edit_share))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]))

    def search(texts):
        names = ("item_id", "start", "end", "edits")
        return [pa.array([[dict(zip(names, m)) for m in find_passages(shared.value, t)] for t in normalised(texts).to_pylist()], kind)]

    return with_text_columns(docs, f"`{column}` array<struct<item_id long, start long, end long, edits int>>", search)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark passage found in a document: doc_id, item_id, start, end, edits.

    Documents without one, with null or empty text among them, have no row. Repeated rows are searched each.
    """
    marked = mark_passages(docs.select("doc_id", "text"), benchmark)
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
