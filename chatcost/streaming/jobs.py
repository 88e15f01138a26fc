"""Structured Streaming jobs: continuous landing and the daily fact load.

Sources are folders of Parquet files, one or more per sync. Messages are landed in file
order (oldest first); the fact is loaded in one micro-batch for each sync day, once the day is marked complete. Every micro-batch is merged into the table store with
the stream's id and its epoch as batch id: the store skips a batch it has already applied, so
a restart after a failure neither loses nor repeats work, and the stream's
checkpoint records which files have been read.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatcost.plans import build as B
from chatcost.plans import reports
from chatcost.plans.backlog import Backlog, BacklogDay
from chatcost.schemas import RAW
from chatcost.sources.ingest import ingest_append_dedup, read_landed
from chatcost.sources.store import TableStore

LANDED_MESSAGES = "landed/raw_messages"
USAGE = "usage_daily_by_model"
SYNC_DAY = "_sync_day"
COMPLETE = "_complete"  # the folder in a feed that has a mark for each complete day
# Tables of a sync, in the order a daily run applies them.
SYNC_TABLES = ["raw_models", "raw_conversations", "raw_messages", "raw_message_reviews"]


def _batch_id(store: TableStore, checkpoint: str, epoch: int) -> str:
    """Id of a micro-batch: the stream's own id, which its checkpoint keeps, and the epoch."""
    return f"{json.loads(store.read_text(f'{checkpoint}/metadata'))['id']}#{epoch:012d}"


def read_stream(spark: SparkSession, source: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over a folder of Parquet files of one raw table."""
    schema = T.StructType(RAW[table].fields + [T.StructField(SYNC_DAY, T.DateType())])
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def land_messages_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Land raw message syncs continuously, upserting each micro-batch into the landed table.

    Runs until the files present at start are read (``availableNow``) and
    returns the landed table.
    """
    def each(batch: DataFrame, epoch: int) -> None:
        ingest_append_dedup(store, LANDED_MESSAGES, batch.drop(SYNC_DAY), _batch_id(store, checkpoint, epoch))

    q = (read_stream(spark, source, "raw_messages", files_per_batch).writeStream
         .foreachBatch(each).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return read_landed(store, LANDED_MESSAGES)


def feed_schema() -> T.StructType:
    """Layout of a sync feed: a table tag, the sync day, then every table's columns prefixed."""
    fields = [T.StructField("_table", T.StringType()), T.StructField(SYNC_DAY, T.DateType())]
    fields += [T.StructField(f"{t}__{f.name}", f.dataType) for t in SYNC_TABLES for f in RAW[t].fields]
    return T.StructType(fields)


def to_sync_feed(tables: dict[str, DataFrame], sync_day) -> DataFrame:
    """Rows of the four synced tables in the feed layout, tagged with their sync day.

    ``sync_day`` maps a table's rows to the day of the sync that delivered
    them (a Column over that table's columns).
    """
    schema = feed_schema()
    parts = []
    for t in SYNC_TABLES:
        df = tables[t]
        cols = [F.lit(t).alias("_table"), sync_day(df).alias(SYNC_DAY)]
        cols += [(F.col(f.name[len(t) + 2:]) if f.name.startswith(f"{t}__") else F.lit(None)).cast(f.dataType)
                 .alias(f.name) for f in schema.fields[2:]]
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mark_complete(spark: SparkSession, feed: str, days: list[dt.date]) -> None:
    """Tell the fact stream that all files of these sync days are in the feed folder: one small file for each day.

    The stream takes marks by their file time, so those written together get times in day order.
    """
    store = TableStore(spark, feed)
    for day in sorted(days):
        store.write_text(f"{feed}/{COMPLETE}/{day}.txt", day.isoformat())
    store.order_files(f"{feed}/{COMPLETE}", [f"{day}.txt" for day in sorted(days)])


def read_syncs(spark: SparkSession, feed: str, through: str) -> DataFrame:
    """The rows of all sync days up to and including one."""
    return spark.read.schema(feed_schema()).parquet(feed).filter(F.col(SYNC_DAY) <= F.lit(through).cast("date"))


class FeedTables:
    """Lazy access to the raw tables of a feed, as all sync days up to and including one delivered them.

    With ``keep_day`` the rows keep their sync day.
    """

    def __init__(self, spark: SparkSession, feed: str, through: str, keep_day: bool = False):
        self.spark, self.feed, self.through = spark, feed, through
        self.also = [SYNC_DAY] if keep_day else []

    def __getitem__(self, table: str) -> DataFrame:
        rows = read_syncs(self.spark, self.feed, self.through).filter(F.col("_table") == table)
        return rows.select(*[F.col(f"{table}__{f.name}").alias(f.name) for f in RAW[table].fields], *self.also)


def refresh_usage(store: TableStore) -> None:
    """Recompute the daily usage rows of the date partitions that changed since the usage table was last stored.

    The usage table records the fact version that it reflects, so a job that stopped between
    the two writes catches up when it starts again.
    """
    after = store.manifest(B.FACT)
    seen = store.properties(USAGE).get("fact_version") if store.exists(USAGE) else None
    old = store.manifest(B.FACT, seen)["partitions"] if seen else {}
    new, reflects = after["partitions"], {"fact_version": after["version"]}
    touched = sorted({k for k in set(old) | set(new) if old.get(k) != new.get(k)})
    if not touched and store.exists(USAGE):
        return
    keys = [int(k) for k in touched if k.isdigit()]
    fact = store.read(B.FACT, only=keys)
    usage = reports.usage_daily_by_model(fact)
    if not store.exists(USAGE):
        store.overwrite(USAGE, usage, partition_by=B.FACT_PART, properties=reflects)
    else:
        store.replace_partitions(USAGE, usage.select(*store.schema(USAGE).fieldNames()), keys, reflects, few_rows=True)  # a row for each day and model


def fact_upsert_stream(spark: SparkSession, feed: str, store: TableStore, checkpoint: str,
                       keep_usage: bool = False) -> DataFrame:
    """Daily fact load as a stream: each complete sync day is a micro-batch that is upserted into the fact.

    The feed has a folder of files for each sync day. A model that a sync leaves out counts as deleted,
    so the stream waits until ``mark_complete`` names a day. The step then reads the feed up to that day: the late-data window's messages, and
    the conversations and reviews that they name. The feed keeps its days, as a message may name an old conversation.

    With ``keep_usage`` the per-day, per-model usage table is kept current
    after each batch, recomputing only the days the merge touched. A step that runs again after a failure changes nothing twice.
    Where several complete days wait, their messages are staged in one pass.
    """
    synced_by = lambda day: FeedTables(spark, feed, day.isoformat())
    waiting = max(store.file_names(f"{feed}/{COMPLETE}"), default="")[:10]
    backlog = None

    def each(batch: DataFrame, epoch: int) -> None:
        nonlocal backlog
        for row in batch.collect():  # one mark
            day = dt.date.fromisoformat(row.day)
            if backlog is None and row.day < waiting:
                backlog = Backlog(store, FeedTables(spark, feed, waiting, keep_day=True), F.col(SYNC_DAY), dt.date.fromisoformat(waiting))
            staged = backlog is not None and day <= backlog.last
            B.sync_step(store, BacklogDay(backlog, synced_by, day) if staged else synced_by(day), _batch_id(store, checkpoint, epoch))
        if keep_usage:
            refresh_usage(store)

    marks = spark.readStream.schema("day string").option("maxFilesPerTrigger", 1).text(f"{feed}/{COMPLETE}")
    q = marks.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        if backlog:
            backlog.close()
    if q.exception():
        raise q.exception()
    return store.read(B.FACT)
