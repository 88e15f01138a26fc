"""Toxicity by a classifier chain of linear models over the words present."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import split_words, with_text_columns

TRIM = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())

# Words that mark a labelled toxic text as an example of a category. The labels name no categories themselves.
CATEGORY_WORDS = {
    "insult": ("idiot", "moron", "stupid", "loser", "clown", "fool", "dumb"),
    "contempt": ("pathetic", "worthless", "disgusting", "trash", "scum", "garbage", "filth"),
}


@dataclass
class ToxicityChain:
    """Linear models in chain order: each has weights for words (or their first letters: ``abcd*``) and for the probabilities of earlier categories."""

    words: list[str] = field(default_factory=list)
    categories: list[str] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)


def features_of(words: pa.Array) -> list[pa.Array]:
    """A word's features: itself in lower case without punctuation around it, and its first four and five letters."""
    plain = pc.utf8_trim(pc.utf8_lower(words), TRIM)
    return [plain, *(pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, n), "*", "") for n in (4, 5))]


def feature_presence(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature of the vocabulary) pairs."""
    codes, words, ends = split_words(texts)
    row, size, pairs = np.repeat(np.arange(len(texts)), np.diff(ends)), np.int64(max(len(vocabulary), 1)), []
    for kind in features_of(words):
        feature = pc.fill_null(pc.index_in(kind, vocabulary), -1).to_numpy(zero_copy_only=False)[codes]
        pairs.append(row[feature >= 0] * size + feature[feature >= 0])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // size, pairs % size


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Logistic regression weights, the last one the intercept; ``penalty`` is an L1 penalty that leaves few words."""
    x, y = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32), y.astype(np.float32)
    rate = np.float32(4 / max((x * x).sum(1).mean(), 1))
    w = momentum = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        step = momentum - rate * (x.T @ (_sigmoid(x @ momentum) - y) / len(x))
        step[:-1] = np.sign(step[:-1]) * np.maximum(np.abs(step[:-1]) - rate * penalty, 0)
        momentum, w = (step + k / (k + 3) * (step - w)).astype(np.float32), step
    return w


def _without_near_copies(texts: list[str]) -> list[int]:
    """Indexes of texts that don't share their smallest shingle hash with an earlier one, so copies don't outvote others."""
    seen, kept = [set(), set()], []
    for i, text in enumerate(texts):
        w = text.lower().split()
        grams = [" ".join(w[k:k + 3]) for k in range(max(1, len(w) - 2))]
        marks = [min(xxhash.xxh64_intdigest(g, seed) for g in grams) for seed in (1, 2)]
        if not any(m in s for m, s in zip(marks, seen)):
            kept.append(i)
        for m, s in zip(marks, seen):
            s.add(m)
    return kept


def fit_toxicity_chain(texts: list[str], toxic: list[int], categories: dict[str, tuple] = CATEGORY_WORDS,
                       max_words: int = 400, folds: int = 3) -> ToxicityChain:
    """Fit one model for each category and a last one for ``toxic``, in this order.

    Later models also see the earlier categories' probabilities. In training these come from models
    that didn't see the text (``folds`` parts), so later models learn how far to trust them.
    """
    kept = _without_near_copies(texts)
    texts, toxic = [texts[i] for i in kept], np.array([toxic[i] for i in kept], float)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityChain()
    array = pa.array(texts, pa.string())
    pieces = [(i, array.slice(i, 500)) for i in range(0, len(array), 500)]  # few pairs in memory at a time
    vocabulary = pc.unique(pa.concat_arrays([pc.unique(f) for _, part in pieces for f in features_of(split_words(part)[1])]))
    have, have_toxic = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
    for i, part in pieces:
        row, feature = feature_presence(part, vocabulary)
        have += np.bincount(feature, minlength=len(vocabulary))
        have_toxic += np.bincount(feature, toxic[i + row], len(vocabulary))
    share = toxic.mean()
    lift = (have_toxic - have * share) / np.sqrt(have * share * (1 - share) + 1)
    best = np.argsort(-np.abs(np.where(have >= 5, lift, 0)), kind="stable")[:max_words]
    kept_words = vocabulary.take(pa.array(best))
    x = np.zeros((len(texts), len(best)), np.float32)
    for i, part in pieces:
        row, feature = feature_presence(part, kept_words)
        x[i + row, feature] = 1
    chain = ToxicityChain(kept_words.to_pylist())
    part = np.arange(len(texts)) % folds
    for name, marks in [*categories.items(), ("toxic", None)]:
        target = toxic
        if marks is not None:
            marked = np.zeros(len(texts), bool)
            marked[feature_presence(array, pa.array(marks, pa.string()))[0]] = True
            target = toxic * marked
        unseen = np.zeros(len(texts), np.float32)
        for k in range(folds if marks is not None else 0):
            w = fit_logistic(x[part != k], target[part != k])
            unseen[part == k] = _sigmoid(x[part == k] @ w[:-1] + w[-1])
        chain.categories.append(name)
        chain.weights.append(fit_logistic(x, target))
        x = np.hstack([x, unseen[:, None]])
    return chain


def chain_probabilities(chain: ToxicityChain, texts: pa.Array) -> np.ndarray:
    """Probability of each category for each whole text, each fed to the later ones."""
    row, word = feature_presence(texts, pa.array(chain.words, pa.string()))
    out = np.zeros((len(texts), len(chain.categories)))
    for k, w in enumerate(chain.weights):
        words = np.bincount(row, w[:len(chain.words)][word], len(texts))
        out[:, k] = _sigmoid(words + out[:, :k] @ w[len(chain.words):-1] + w[-1])
    return out


def train_toxicity_chain(docs: DataFrame, labels: DataFrame, sample: int = 8_000, max_chars: int = 20_000) -> ToxicityChain:
    """Fit the chain on about ``sample`` labelled documents of at most ``max_chars``, chosen by a hash of the id."""
    labels = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null")
    share = min(1.0, sample / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit_toxicity_chain([r["text"] for r in rows], [int(r["toxic"] > 0) for r in rows])


def score_toxicity(docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5, prefix: str = "") -> DataFrame:
    """Append a probability for each category and ``is_toxic``: whether the last one is at least ``threshold``.

    Null and empty texts have no words and get the models' base rates. An
    unfitted chain (no labels, or labels of one kind) finds nothing toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = [*CATEGORY_WORDS, "toxic"]

    def score(texts):
        p = chain_probabilities(shared.value, texts) if shared.value.categories else np.zeros((len(texts), len(names)))
        return [pa.array(p[:, -1] >= threshold), *(pa.array(p[:, k]) for k in range(len(names)))]

    return with_text_columns(docs, f"`{prefix}is_toxic` boolean, " + ", ".join(f"`{prefix}p_{n}` double" for n in names), score)


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each document: doc_id, is_toxic, and the probability of each category."""
    return score_toxicity(docs.select("doc_id", "text"), train_toxicity_chain(docs, labels)).drop("text")
