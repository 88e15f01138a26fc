"""Score texts with a log-bilinear language model trained by noise-contrastive estimation."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import fold, materialize, split_words, sum_by_text, text_pieces, with_text_columns

COUNT_BYTES = 16 << 20  # texts are counted in larger pieces, which gives fewer partial counts


@dataclass
class Vocabulary:
    """Training counts of frequent words, and the classes that the neural model predicts.

    The first ``own`` words have a class each. Other words share ``shared`` classes by their last two characters;
    the last class is the end of a text.
    """

    words: pa.Array
    log_count: np.ndarray  # log10(count + 1)
    own: int
    shared: int

    @property
    def end(self) -> int:
        return self.own + self.shared

    def classes(self, words: pa.Array, place: np.ndarray) -> np.ndarray:
        endings = pc.utf8_slice_codeunits(pc.utf8_reverse(words), 0, 2).dictionary_encode()
        hashed = np.array([zlib.crc32(e.encode()) % self.shared for e in endings.dictionary.to_pylist()], np.int64)
        late = self.own + (hashed[endings.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.int64))
        return np.where((place >= 0) & (place < self.own), place, late)

    def lookup(self, texts: pa.Array):
        """Codes, distinct words, text offsets, and each distinct word's place in the vocabulary (-1: none) and class."""
        codes, words, ends = split_words(pc.ascii_lower(texts))
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        return codes, words, ends, place, self.classes(words, place)

    def transitions(self, codes, ends, classes):
        """Class before and class of every token, ends of texts included, and the token offsets of the texts."""
        offsets = ends + np.arange(len(ends))
        following = np.full(offsets[-1], self.end)
        inside = np.ones(offsets[-1], bool)
        inside[offsets[1:] - 1] = False
        following[inside] = classes[codes]
        before = np.concatenate([[self.end], following[:-1]]) if len(following) else following
        return before, following, offsets


def count_words(docs: DataFrame) -> DataFrame:
    """How often each lower-cased word occurs: word, n."""
    def count(batches):
        for batch in text_pieces(batches, limit=COUNT_BYTES):
            codes, words, _ = split_words(pc.ascii_lower(pc.fill_null(batch.column(0), "")))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(codes, minlength=len(words)).astype(np.int64))], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, at_most: int) -> tuple[pa.Table, int]:
    """The most frequent words, at most so many, most frequent first; and the count from which on all are among them."""
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("least")).collect(), reverse=True)
    total, least = 0, 1 << 62
    for row in sizes:
        total += row["words"]
        if total > at_most:
            break
        least = row["least"]
    found = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    return found.sort_by([("n", "descending"), ("word", "ascending")]), least


def count_transitions(docs: DataFrame, shared) -> np.ndarray:
    """How often each class follows each class, over all texts."""
    def count(batches):
        vocabulary = shared.value
        size, seen = vocabulary.end + 1, None
        for batch in text_pieces(batches):
            codes, _, ends, _, classes = vocabulary.lookup(pc.fill_null(batch.column(0), ""))
            before, following, _ = vocabulary.transitions(codes, ends, classes)
            n = np.bincount(before * size + following, minlength=size * size)
            seen = n if seen is None else seen + n
        if seen is not None:
            pair = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(seen[pair].astype(np.int64))], names=["pair", "n"])

    size = shared.value.end + 1
    table = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[table["pair"].to_numpy()] = table["n"].to_numpy()
    return out.reshape(size, size)


def train_log_bilinear(follows: np.ndarray, features: int = 32, noise: int = 10, steps: int = 400, seed: int = 7) -> np.ndarray:
    """Normalised log10 probabilities of each class after each class.

    The score of class w after h is (r_h C) . q_w + b_w. Noise-contrastive estimation
    teaches it to tell the corpus from ``noise`` times as many draws by frequency; both
    sides of that objective are taken in full from the counts, without drawing samples.
    """
    rng, size, total = np.random.default_rng(seed), len(follows), max(follows.sum(), 1)
    share = ((follows.sum(0) + 1) / (total + size)).astype(np.float32)
    data = (follows / total).astype(np.float32)
    other = noise * data.sum(1, keepdims=True) * share
    level = np.log(noise * share)
    values = [rng.normal(0, 0.1, (size, features)), np.eye(features), rng.normal(0, 0.1, (size, features)), np.log(share)]
    values = [v.astype(np.float32) for v in values]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for t in range(1, steps + 1):
        r, c, q, b = values
        predicted = r @ c
        is_data = 1 / (1 + np.exp(np.clip(level - (predicted @ q.T + b), -30, 30)))
        slope = (data + other) * is_data - data
        back = slope @ q
        gradients = [back @ c.T, r.T @ back, slope.T @ predicted, slope.sum(0)]
        rate = 0.03 * min(1, 2 * (1 - t / (steps + 1)))
        for v, g, m, s in zip(values, gradients, first, second):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-9)
    r, c, q, b = values
    scores = ((r @ c) @ q.T + b).astype(np.float64)
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def score_texts(docs: DataFrame, folds: int = 7, held_out_fold: int = 2, broadcast_words: int = 400_000, own: int = 640, shared: int = 127) -> DataFrame:
    """One row for each document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from all whole texts outside the held-out fold. Tokens are lower-cased words and one end for each text.
    base_score is the log10 probability under word counts with one added. ``score`` is that
    of the log-bilinear model: the class of each token after the class before it, and within a shared class
    the word by its count with one added. Counts of ``broadcast_words`` frequent words go to all tasks; rarer words are joined.
    Null texts count as empty. Repeated rows are learned and scored each. With nothing to learn from, all words are unknown.
    """
    docs = docs.select("doc_id", "text").withColumn("held_out", fold("doc_id", folds) == held_out_fold)
    learn = docs.where("not held_out")
    counts = materialize(count_words(learn), "word-counts")
    texts = learn.count()
    words, running = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = running + texts, words + (texts > 0)
    top, least = frequent_words(counts, broadcast_words)
    array = top["word"].combine_chunks() if top.num_rows else pa.array([], pa.string())
    vocabulary = Vocabulary(array, np.log10(top["n"].to_numpy() + 1.0), min(own, top.num_rows), shared)
    context = docs.sparkSession.sparkContext
    known = context.broadcast(vocabulary)
    model = train_log_bilinear(count_transitions(learn, known))

    def masses(batches):
        for batch in batches:
            place = pc.fill_null(pc.index_in(batch.column(0), known.value.words[:known.value.own]), -1).to_numpy(zero_copy_only=False)
            group = known.value.classes(batch.column(0), place)
            size = known.value.end + 1
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(np.bincount(group, batch.column(1).to_numpy() + 1.0, size))], names=["class", "mass"])

    mass = np.ones(vocabulary.end + 1)
    for row in counts.select("word", "n").mapInArrow(masses, "class long, mass double").groupBy("class").agg(F.sum("mass")).collect():
        mass[row[0]] += row[1]
    log_mass = np.where(np.arange(len(mass)) >= vocabulary.own, np.log10(mass), 0)
    log_mass[vocabulary.end] = 0
    shared_model = context.broadcast((model, log_mass, float(np.log10(texts + 1)), texts > 0))

    def score(column):
        vocabulary, (model, log_mass, log_end, end_known) = known.value, shared_model.value
        codes, words, ends, place, classes = vocabulary.lookup(column)
        before, following, offsets = vocabulary.transitions(codes, ends, classes)
        frequent = place >= 0
        log_count = np.where(frequent, vocabulary.log_count[place] if len(vocabulary.log_count) else 0.0, 0.0)
        within = np.where(classes >= vocabulary.own, log_count - log_mass[classes], 0)
        rare = ~frequent[codes]
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)])[ends].astype(np.int32)), words.take(pa.array(codes[rare])))
        return [pa.array(np.diff(offsets)), pa.array((sum_by_text(frequent[codes], ends) + end_known).astype(np.int64)),
                pa.array(sum_by_text(log_count[codes], ends) + log_end),
                pa.array(sum_by_text(model[before, following], offsets) + sum_by_text(within[codes], ends)), lists]

    fields = "n_tokens long, n_frequent long, base double, model double, rare array<string>"
    scored = with_text_columns(docs.withColumn("row", F.monotonically_increasing_id()), fields, score).drop("text")
    scored = materialize(scored, "scores")
    seldom = counts.where(F.col("n") < least)
    found = scored.select("row", F.explode("rare").alias("word")).join(seldom, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare"))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + log_rare - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("model") + log_rare).alias("score"))
