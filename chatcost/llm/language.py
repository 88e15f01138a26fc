"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import fold, sum_by_text, text_bytes, with_text_columns

ORDER = 3
FLAT_BITS = 8  # what a byte costs without any model
STEP = 1 << 19  # byte positions scored at a time


@dataclass
class ContextTrees:
    """Frozen statistics: one byte context tree for each language, laid out over shared nodes.

    ``symbol`` maps a byte to its class (0: not seen in training). ``node`` gives the
    longest context in the tree for the last three classes, and ``cost`` the
    code length in bits of each class after each context in each language.
    """

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    cost: np.ndarray


def train_context_trees(texts: list[str], languages: list[str], max_nodes: int = 12_000,
                        max_symbols: int = 224, table_bytes: int = 256 << 20) -> ContextTrees:
    """Count bytes after contexts of up to three bytes, and turn the counts into code lengths.

    A byte seen after a context costs -log2(n / (N + D)), with N bytes and D distinct ones seen
    there; another byte pays the escape D / (N + D) and is coded in the next
    shorter context, down to equal shares for all classes. The ``max_nodes`` most
    frequent contexts are kept, or fewer where many languages would need more than ``table_bytes``.
    """
    names = sorted(set(languages))
    raw = [t.encode("utf-8", "replace") for t in texts]
    seen = np.bincount(np.frombuffer(b"".join(raw), np.uint8), minlength=256)
    common = [b for b in np.argsort(-seen, kind="stable")[:max_symbols - 1] if seen[b]]
    symbol = np.zeros(256, np.uint8)
    symbol[common] = np.arange(1, len(common) + 1)
    size = len(common) + 1
    grams, counts = [], []
    for name in names:
        own = [np.concatenate([np.zeros(ORDER, np.int64), symbol[np.frombuffer(r, np.uint8)]])
               for r, lang in zip(raw, languages) if lang == name]
        codes = [((a[:-3] * size + a[1:-2]) * size + a[2:-1]) * size + a[3:] for a in own if len(a) > ORDER]
        values, n = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_counts=True)
        grams.append(values)
        counts.append(n)

    # Nodes of each order: the root, then the most frequent contexts.
    total: dict[int, np.ndarray] = {}
    for order in range(1, ORDER + 1):
        total[order] = np.zeros(size ** order)
        for values, n in zip(grams, counts):
            total[order] += np.bincount(values // size % size ** order, n, minlength=size ** order)
    room = max(1, min(max_nodes, table_bytes // (4 * size * max(len(names), 1))))
    least = np.sort(np.concatenate(list(total.values())))[::-1][:room][-1]
    where = np.zeros(1, np.int64)  # node of each context of the order before
    levels, first = [(0, np.zeros(1, np.int64), None)], 1  # order, contexts, and their nodes in the order before
    for order in total:
        contexts = np.flatnonzero(total[order] >= max(least, 1))
        levels.append((order, contexts, where[contexts % size ** (order - 1)]))
        here = np.tile(where, size)
        here[contexts] = first + np.arange(len(contexts))
        where, first = here, first + len(contexts)
    cost = np.empty((first, size, len(names)), np.float32)
    for i, (values, n) in enumerate(zip(grams, counts)):
        own = np.empty((first, size))
        at = 0
        for order, contexts, shorter in levels:
            before = np.full((1, size), np.log2(size)) if shorter is None else own[shorter]
            own[at:at + len(contexts)] = _code_lengths(_tally(values, n, contexts, order, size), before)
            at += len(contexts)
        cost[:, :, i] = own
    return ContextTrees(names, symbol, where.astype(np.int32), cost)


def _tally(values, n, contexts, order, size):
    """How often each class follows each context in one language."""
    context = values // size % size ** order
    at = np.minimum(np.searchsorted(contexts, context), max(len(contexts) - 1, 0))
    ok = contexts[at] == context if len(contexts) else np.zeros(len(values), bool)
    return np.bincount(at[ok] * size + values[ok] % size, n[ok], minlength=len(contexts) * size).reshape(-1, size)


def _code_lengths(seen, shorter):
    """Bits for each class: from its own count where there is one, else an escape and the shorter context's bits."""
    total, distinct = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0)
        return np.where(seen > 0, -np.log2(seen / (total + distinct)), escape + shorter)


def code_lengths(trees: ContextTrees, texts: pa.Array) -> np.ndarray:
    """Bits that each language's tree needs for each whole text."""
    raw, ends = text_bytes(texts)
    size, total = trees.cost.shape[1], np.zeros((len(texts), len(trees.languages)))
    row_starts = np.unique(ends[:-1][np.diff(ends) > 0])
    for start in range(0, len(raw), STEP):
        part = trees.symbol[raw[max(start - ORDER, 0):start + STEP]].astype(np.int32)
        part = np.concatenate([np.zeros(max(ORDER - start, 0), np.int32), part])
        n = len(part) - ORDER
        context = np.zeros(n, np.int32)
        begins = row_starts[np.searchsorted(row_starts, start - ORDER):np.searchsorted(row_starts, start + n)] - start
        for back in range(ORDER, 0, -1):
            last = part[ORDER - back:ORDER - back + n].copy()
            for ahead in range(back):  # bytes of the text before count as class 0
                at = begins + ahead
                last[at[(at >= 0) & (at < n)]] = 0
            context = context * size + last
        bits = trees.cost[trees.node[context], part[ORDER:]]
        r0, r1 = np.searchsorted(ends, start, side="right") - 1, np.searchsorted(ends, start + n, side="left")
        total[r0:r1] += sum_by_text(bits, np.clip(ends[r0:r1 + 1] - start, 0, n))
    return total


def training_sample(docs: DataFrame, per_language: int = 800, max_chars: int = 20_000, max_texts: int = 16_000) -> list:
    """About ``per_language`` labelled documents of each language, chosen by a hash of the id, and ``max_texts`` in all.

    Of a longer text, an excerpt of ``max_chars`` is learned. Every language takes part: the bounds on texts and their length bound what reaches the driver.
    """
    found = docs.where("lang is not null and text is not null").groupBy("lang").count().collect()
    if not found:
        return []
    wanted = min(per_language, max(1, max_texts // len(found)))
    share = F.create_map(*[x for r in found for x in (F.lit(r["lang"]), F.lit(min(1.0, wanted / r["count"])))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = docs.where((draw < share[F.col("lang")]) & F.col("text").isNotNull())
    return drawn.select(F.substring("text", 1, max_chars).alias("text"), "lang").collect()


def train_language_model(docs: DataFrame, **sample) -> ContextTrees:
    """Context trees learned from a bounded sample of the documents that have a ``lang``."""
    rows = training_sample(docs, **sample)
    return train_context_trees([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, trees: ContextTrees, predicted: str = "lang_pred", score: str = "score") -> DataFrame:
    """Append the language whose tree codes the whole text shortest, and its posterior probability (equal priors).

    Bytes without any model compete too, so a text in no learned language, or in none at all, has a score near 0.
    Null texts, texts without a letter, and all texts if no language was learned get ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(texts):
        model = shared.value
        if not model.languages:
            return [pa.array(["und"] * len(texts)), pa.array(np.zeros(len(texts)))]
        bits = code_lengths(model, texts)
        best = bits.argmin(1)
        flat = FLAT_BITS * np.diff(text_bytes(texts)[1])[:, None]
        every = np.concatenate([bits, flat], axis=1)
        certain = 1 / np.exp2(np.clip(bits.min(1, keepdims=True) - every, -1000, 1000)).sum(1)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        names = np.where(letters, np.array(model.languages, object)[best], "und")
        return [pa.array(names, pa.string()), pa.array(np.where(letters, certain, 0.0))]

    return with_text_columns(docs, f"`{predicted}` string, `{score}` double", predict)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """One row for each document: doc_id, held_out, lang_pred, score.

    The trees learn from the documents outside the held-out quarter (CRC-32 of the
    id modulo 4 is 2). Predictions read the text alone.
    """
    docs = docs.select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 4) == 2)
    trees = train_language_model(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), trees).drop("text")
