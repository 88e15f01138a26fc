"""Helpers shared by the corpus operators: written tables and Arrow text handling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.session import new_work_dir

# Rows in an Arrow batch: whole texts are long, so fewer than Spark's default keep batches to a few megabytes.
BATCH_ROWS = 1000

# Texts are worked on in pieces of about this many bytes, which bounds a task's memory.
PIECE_BYTES = 4 << 20


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before, and Spark plans joins on the measured size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str, folds: int):
    """Which of ``folds`` parts a row falls in, by CRC-32 of its id written as text (null ids: part 0)."""
    return F.coalesce(F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def text_pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows into pieces of at most ``limit`` text bytes (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < len(total):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def with_text_columns(df: DataFrame, fields: str, make: Callable[[pa.Array], list[pa.Array]],
                      column: str = "text") -> DataFrame:
    """Append columns computed from whole texts. ``fields`` is their DDL; null texts reach ``make`` as empty."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    added = df.sparkSession.createDataFrame([], fields).schema
    schema = type(df.schema)(df.schema.fields + added.fields)
    at = df.columns.index(column)
    names = df.columns + added.names

    def run(batches):
        for batch in text_pieces(renamed(batches), column=f"c{at}"):
            made = make(pc.fill_null(batch.column(at), ""))
            yield pa.RecordBatch.from_arrays(batch.columns + made, names=names)
        pa.default_memory_pool().release_unused()  # the worker process goes on to other tasks

    def renamed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, names=[f"c{i}" for i in range(batch.num_columns)])

    return df.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more offset for the end)."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Words between ASCII white space: codes into the distinct words, those words, and each text's offsets."""
    lists = pc.ascii_split_whitespace(texts)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    if empty >= 0:
        keep = codes != empty
        ends = np.concatenate([[0], np.cumsum(keep)])[ends]
        codes = codes[keep]
    return codes, words, ends


def sum_by_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum ``values`` (first axis: positions) within each text; texts without positions get 0."""
    out = np.zeros((len(ends) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(np.diff(ends))
    if len(full):
        out[full] = np.add.reduceat(values, ends[full], axis=0, dtype=np.float64)
    return out
