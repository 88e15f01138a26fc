"""Pack tokenised documents into training sequences of fixed length by the sum-of-squares rule."""

from __future__ import annotations

import os
import zlib
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatcost.llm.common import materialize, split_words, with_text_columns

CACHED_WORDS = 250_000


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    Right for tokenizers that ignore case, drop white space and never join text across
    it or across a letter and a full stop or comma: word-level BPE with word ends.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of known and new words in a row, how many each has, and the place of each of ``words`` among them."""
        at = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        at[new] = len(self.sizes) + np.arange(len(new))
        coded = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in new], add_special_tokens=False)]
        sizes = np.concatenate([self.sizes, np.fromiter(map(len, coded), np.int64, len(coded))])
        ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(coded), np.uint32)])
        if len(self.known) < CACHED_WORDS:
            self.known.update((words[i], int(at[i])) for i in new)
            self.ids, self.sizes = ids, sizes
        return ids, sizes, at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids start (one more offset for the end)."""
        apart = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])(\s|$)", r"\1 \2\3")
        codes, words, ends = split_words(apart)
        ids, sizes, at = self._encode_words(words.to_pylist())
        starts, place = np.cumsum(sizes) - sizes, at[codes]
        n = sizes[place]
        offsets = np.concatenate([[0], np.cumsum(n)])
        return ids[np.arange(offsets[-1]) + np.repeat(starts[place] - offsets[:-1], n)], offsets[ends]


def sum_of_squares_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for each size, largest first.

    Each item goes into the open bin that makes the sum, over gaps, of the squared number of open bins
    with that gap smallest. Full bins don't count; of equal choices the smallest gap left wins. A new
    bin is opened only for an item that fits no open one, which leaves fewer bins part-filled.
    """
    count = np.zeros(capacity + 1, np.int64)  # open bins for each gap; gap 0 stays 0
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        # Change of the sum if a bin's gap goes from left + size to left, for every gap left.
        change = 2 * (count[:capacity + 1 - size] - count[size:]) + 2
        change[0] -= 1  # a full bin leaves the sum
        change[count[size:] == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        if count[left + size]:
            gap = left + size
            b = open_bins[gap].pop()
            count[gap] -= 1
        else:
            b, gap, used = used, capacity, used + 1
        bins[i], offsets[i] = b, capacity - gap
        if gap > size:
            open_bins[gap - size].append(b)
            count[gap - size] += 1
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """One row for each piece: doc_id, piece, start, length, ids_crc32.

    A document's ids are its tokens and ``end_id``. Longer ones are cut every ``length`` ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    made: list[WordTokenizer] = []

    def cut(texts):
        if not made:
            made.append(WordTokenizer(definition.value))
        ids, ends = made[0].encode(texts)
        rows = []
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
            rows.append([{"piece": k, "start": s, "length": min(length, len(own) - s), "ids_crc32": zlib.crc32(own[s:s + length].tobytes())}
                         for k, s in enumerate(range(0, len(own), length))])
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        return [pa.array(rows, kind)]

    pieces = with_text_columns(docs.select("doc_id", "text"), "pieces array<struct<piece int, start long, length long, ids_crc32 long>>", cut)
    return pieces.select("doc_id", F.explode("pieces").alias("p")).select("doc_id", "p.*")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 4096, group_pieces: int = 8192) -> DataFrame:
    """One row for each piece of each document: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Pieces are packed without gaps into sequences of at most ``length`` tokens. They are
    dealt at random into groups of about ``group_pieces``, and each
    group is packed by :func:`sum_of_squares_bins`, so no task grows with the table and
    each group leaves a few sequences part-filled. Null and empty texts are one end token. Repeated
    rows are packed as often as they occur. Other columns are ignored; an empty table gives an empty result.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(token_pieces(docs, tokenizer_file, length), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    fields = "doc_id {}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long".format(
        docs.schema["doc_id"].dataType.simpleString())

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "start"], kind="stable")
        bins, offsets = sum_of_squares_bins(rows["length"].to_numpy(), length)
        return rows.drop(columns="part").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("part")
    return pieces.select("*", part).groupBy("part").applyInPandas(pack, fields)
