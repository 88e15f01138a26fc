"""Landing synced rows: full refresh of entity lists, append-and-deduplicate of events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatcost.functions.dates import date_key
from chatcost.operators.dedup import latest_per_key
from chatcost.operators.incremental import high_water_mark, merge_upsert
from chatcost.sources.store import TableStore

# Partition column of landed event tables: the day of the event (NULL events
# share one partition). Re-synced copies of a row usually keep their day, so a
# sync rewrites only recent partitions.
LAND_PART = "_land_date_key"


def newest_first(created_at: str = "created_at", extracted_at: str = "_extracted_at") -> list[Column]:
    """Landing order: greatest event time (NULL lowest), then greatest extraction time."""
    return [F.col(created_at).desc_nulls_last(), F.col(extracted_at).desc()]


# Long free texts of a message. Rows of one id that tie on both times compare
# these by their MD5 digest, not by value, so staging can swap the texts for
# their digests before the shuffle and still keep the same row.
DIGESTED_TEXTS = ("user_prompt", "model_answer_text")


def tie_break_all(df: DataFrame, first: Sequence[Column], digested: bool = False) -> list[Column]:
    """Make an ordering total by appending every column; rows still tied are exact copies.

    Long texts are compared by their MD5; with ``digested`` they already hold it.
    """
    def key(c: str) -> Column:
        return F.md5(F.col(c)) if c in DIGESTED_TEXTS and not digested else F.col(c)
    return list(first) + [key(c).desc_nulls_last() for c in df.columns]


def digest_texts(rows: DataFrame) -> DataFrame:
    """Swap the long texts for their MD5 digests.

    NULL stays NULL and an empty text stays present, which is all staging reads
    from them, so a shuffle of the result carries 32 characters per text.
    """
    return rows.withColumns({c: F.md5(F.col(c)) for c in DIGESTED_TEXTS if c in rows.columns})


def land_keyed(rows: DataFrame, key: str = "id", created_at: str = "created_at",
               digested: bool = False, latest=latest_per_key) -> DataFrame:
    """The landed rows that have a key: the newest row per key, as ``latest`` picks it.

    Staging drops rows without a key, so it reads this part alone, which
    stays hash-partitioned by the key for the joins that follow.
    """
    order = tie_break_all(rows, newest_first(created_at), digested)
    return latest(rows.filter(F.col(key).isNotNull()), [key], order)


def land_keyed_for_staging(rows: DataFrame, key: str = "id", created_at: str = "created_at", latest=latest_per_key) -> DataFrame:
    """The keyed landing as staging reads it: same rows, long texts as digests."""
    return land_keyed(digest_texts(rows), key, created_at, digested=True, latest=latest)


def since_event(cutoff: dt.datetime, created_at: str = "created_at", extracted_at: str = "_extracted_at") -> Column:
    """Whether a synced copy's event time (sync time, where it has none) is at or after a cutoff."""
    bound = F.lit(cutoff).cast("timestamp_ntz")
    return (F.col(created_at) >= bound) | (F.col(created_at).isNull() & (F.col(extracted_at) >= bound))


def land_keyed_since(recent: DataFrame, rows: DataFrame, cutoff: dt.datetime, key: str = "id", created_at: str = "created_at",
                     small: bool = False) -> DataFrame:
    """The part of :func:`land_keyed` whose event time is at or after a cutoff.

    ``recent`` holds the copies from the window (see :func:`since_event`), texts as digests, and ``rows`` every copy. Only recent
    copies are ranked. A copy without an event time loses to any dated copy, so the keys and times of older dated copies of such
    ids are ranked with them, and leave again if they win. ``small`` tells that the recent copies may be broadcast.
    """
    bound = F.lit(cutoff).cast("timestamp_ntz")
    undated = recent.filter(F.col(created_at).isNull()).select(key)
    older = rows.filter(F.col(created_at) < bound).select(key, created_at)
    older = older.join(F.broadcast(undated) if small else undated, key, "left_semi")
    stubs = older.select(*[(F.col(f.name) if f.name in (key, created_at) else F.lit(None).cast(f.dataType)).alias(f.name) for f in recent.schema])
    newest = land_keyed(recent.unionByName(stubs), key, created_at, digested=True)
    return newest.filter(F.col(created_at).isNull() | (F.col(created_at) >= bound))


def land_append_dedup(rows: DataFrame, key: str = "id", created_at: str = "created_at") -> DataFrame:
    """Newest row per non-NULL key; rows with a NULL key are all kept unchanged."""
    return land_keyed(rows, key, created_at).unionByName(rows.filter(F.col(key).isNull()))


def newest_sync(df: DataFrame, col: str = "_extracted_at") -> DataFrame:
    """Rows of the newest complete sync: ``col`` equal to its greatest value.

    The greatest value is fetched first, so the filter is a literal that
    reaches the Parquet scan.
    """
    top = high_water_mark(df, col)
    if top is None:
        return df.limit(0)
    return df.filter(F.col(col) == F.lit(top).cast("timestamp_ntz"))


def ingest_full_refresh(store: TableStore, name: str, batch: DataFrame,
                        extracted_at: dt.datetime | None = None) -> dict:
    """Replace a stored entity table with a complete sync, stamped with its time.

    Readers switch to the new table in one step and never see it half written.
    """
    if extracted_at is not None:
        batch = batch.withColumn("_extracted_at", F.lit(extracted_at).cast("timestamp_ntz"))
    return store.overwrite(name, batch, properties={"kind": "full_refresh"})


def batch_property(batch_id: str) -> dict:
    """The table property that records a batch as the last one applied.

    An id may name its source before a ``#`` (a stream's own id): numbers of different sources aren't
    compared, so a stream that starts anew never takes its first batches for old ones.
    """
    source, _, number = batch_id.rpartition("#")
    return {f"last_batch#{source}" if source else "last_batch": number}


def already_applied(store: TableStore, name: str, batch_id: str) -> bool:
    """Whether the table holds this batch, or a later one of the same source."""
    (key, number), = batch_property(batch_id).items()
    last = store.properties(name).get(key) if store.exists(name) else None
    return last is not None and number <= last


def ingest_append_dedup(store: TableStore, name: str, batch: DataFrame, batch_id: str,
                        key: str = "id", created_at: str = "created_at") -> dict | None:
    """Merge one sync into a stored event table, keeping the newest row per key.

    ``batch_id`` names the sync and must sort after the ids of earlier syncs
    of the same source (see :func:`batch_property`). A sync at or before the last
    one applied is skipped, so a rerun changes nothing -- rows with a NULL key,
    which cannot be matched, are not appended twice. Returns the committed
    manifest, or None when skipped.
    """
    if already_applied(store, name, batch_id):
        return None
    tagged = batch.withColumn(LAND_PART, date_key(F.col(created_at)))
    order = tie_break_all(batch, newest_first(created_at))
    return merge_upsert(store, name, tagged, key, LAND_PART, lambda copies: latest_per_key(copies, [key], order), batch_property(batch_id))


def read_landed(store: TableStore, name: str) -> DataFrame:
    """A landed event table without its partition column."""
    return store.read(name).drop(LAND_PART)
