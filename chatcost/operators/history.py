"""Type-2 history (SCD2) with the timestamp strategy and hard deletes.

The history holds one row per version of a key with ``valid_from`` and
``valid_to`` (NULL while open). Applying a sequence of complete syncs of a
source, in time order, follows these rules per key:

* no open version: open one from its ``updated_at``; a key that already has
  closed versions reopens at the greater of ``updated_at`` and its latest
  ``valid_to``, and its version key then hashes that time;
* an open version with a strictly older ``updated_at``: close it at the
  greater of the new ``updated_at`` and its ``valid_from``, and open a new
  version from there;
* otherwise nothing changes, even when other attributes differ;
* a key absent from a sync has its open version closed at the sync's time.

Instead of looping over syncs on the driver, the rules are evaluated for all
new syncs at once. Consecutive syncs a key appears in form a *run*; within a
run a version opens exactly where ``updated_at`` exceeds its running maximum,
and the time a run reopens from is a running maximum over earlier runs. Both
are window functions partitioned by key, ordered by sync sequence number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatcost.functions.keys import version_key

SYNC_COL = "_sync_at"


def scd2_dimension(history: DataFrame, cap, valid_to: str = "valid_to") -> DataFrame:
    """Adds ``is_current`` (open version) and then caps the open end at ``cap``."""
    return (history
            .withColumn("is_current", F.col(valid_to).isNull())
            .withColumn(valid_to, F.coalesce(F.col(valid_to), F.lit(cap).cast("timestamp_ntz"))))


def sync_times(staged: DataFrame, key: str = "id", sync_col: str = SYNC_COL) -> list:
    """Sorted sync times of a batch of syncs; raises on a NULL or repeated key in any sync.

    One grouped aggregate, with one row per sync coming back to the driver.
    """
    stats = (staged.groupBy(sync_col)
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("distinct_keys"),
                  F.count(F.when(F.col(key).isNull(), 1)).alias("null_keys"))
             .collect())
    for r in stats:
        if r["null_keys"] or r["distinct_keys"] != r["n"]:
            kind = "a NULL" if r["null_keys"] else "a repeated"
            raise ValueError(f"sync at {r[sync_col]} has {kind} {key}; it is not applied")
    return sorted(r[sync_col] for r in stats)


def scd2_apply(history: DataFrame | None, staged: DataFrame, key: str = "id",
               updated_at: str = "updated_at", key_col: str = "model_sk",
               sync_col: str = SYNC_COL, syncs: list | None = None) -> DataFrame:
    """Apply new complete syncs (rows tagged with their sync time) to a history.

    ``staged`` holds the staged rows of one or more syncs, all later than any
    sync already applied, with the sync time in ``sync_col``. ``history`` is
    the stored history (None or empty on the first run). Returns the whole new
    history: closed versions unchanged, the open version updated, new
    versions appended, in the history's columns.
    """
    payload = [c for c in staged.columns if c != sync_col]
    out_cols = payload + ["valid_from", "valid_to"]
    spark = staged.sparkSession

    # Sequence numbers of the new syncs: one row per sync, a small literal table.
    if syncs is None:
        syncs = sync_times(staged, key, sync_col)
    n_syncs = len(syncs)
    sync_type = staged.schema[sync_col].dataType
    syncs = F.broadcast(spark.createDataFrame(
        [(t, i + 1) for i, t in enumerate(syncs)],
        T.StructType([T.StructField(sync_col, sync_type), T.StructField("seq", T.IntegerType())])))

    rows = (staged.join(syncs, sync_col)
            .withColumn("u", F.col(updated_at))
            .withColumn("virtual", F.lit(False))
            .withColumn("vf_open", F.lit(None).cast("timestamp_ntz")))

    if history is not None:
        h = history.select(*out_cols)
        closed = h.filter(F.col("valid_to").isNotNull())
        open_ = h.filter(F.col("valid_to").isNull())
        last_closed = closed.groupBy(key).agg(F.max("valid_to").alias("l_closed"))
        # The open version enters the computation as a row at sequence 0.
        virtual = (open_.select(*[F.col(c) for c in payload],
                                F.lit(None).cast("timestamp_ntz").alias(sync_col),
                                F.lit(0).cast("int").alias("seq"),
                                F.col(updated_at).alias("u"),
                                F.lit(True).alias("virtual"),
                                F.col("valid_from").alias("vf_open")))
        rows = rows.select(*virtual.columns).unionByName(virtual)
        rows = rows.join(last_closed, key, "left")
    else:
        closed = None
        rows = rows.withColumn("l_closed", F.lit(None).cast("timestamp_ntz"))

    by_key = Window.partitionBy(key).orderBy("seq")
    prev_seq, next_seq = F.lag("seq").over(by_key), F.lead("seq").over(by_key)
    rows = rows.select("*",
                       (prev_seq.isNull() | (prev_seq != F.col("seq") - 1)).alias("run_start"),
                       (next_seq.isNull() | (next_seq != F.col("seq") + 1)).alias("run_end"))
    rows = rows.select("*", F.sum(F.col("run_start").cast("int")).over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run_id"))
    in_run = Window.partitionBy(key, "run_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", (~F.col("virtual") & (F.col("run_start") | (F.col("u") > F.max("u").over(in_run))))
                       .alias("opens"))

    # A run that ends before the last sync closes at the next sync's time.
    close_at = syncs.select((F.col("seq") - 1).alias("close_seq"), F.col(sync_col).alias("close_t"))
    rows = rows.join(F.broadcast(close_at),
                     F.col("run_end") & (F.col("seq") < F.lit(n_syncs)) & (F.col("seq") == F.col("close_seq")),
                     "left")

    runs = (rows.groupBy(key, "run_id")
            .agg(F.max(F.greatest("u", "vf_open")).alias("run_top"),
                 F.max("close_t").alias("run_close"),
                 F.max("vf_open").alias("run_vf_open"),
                 F.first("l_closed", ignorenulls=True).alias("l_closed")))
    runs_w = Window.partitionBy(key).orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs
            .withColumn("earlier", F.max(F.greatest("run_close", "run_top")).over(runs_w))
            .withColumn("base", F.greatest("l_closed", "earlier", "run_vf_open"))
            .select(key, "run_id", "base", "run_close"))

    versions = (rows.filter(F.col("opens") | F.col("virtual"))
                .join(runs, [key, "run_id"])
                .select("*", F.when(F.col("virtual"), F.col("vf_open"))
                        .otherwise(F.greatest(F.col("u"), F.col("base"))).alias("vf")))
    in_run_versions = Window.partitionBy(key, "run_id").orderBy("seq")
    next_vf = F.lead("vf").over(in_run_versions)
    first_in_run = F.row_number().over(in_run_versions) == 1
    closes = F.when(F.col("run_close").isNotNull(), F.greatest(F.col("run_close"), F.col("vf")))
    # Only a reopening (the key has closed versions, so a base time exists)
    # hashes its start time; a first version keeps its staged key.
    reopens = first_in_run & ~F.col("virtual") & F.col("base").isNotNull()
    new_key = F.when(reopens, version_key(F.col(key), F.col("vf"))).otherwise(F.col(key_col))
    versions = versions.select(*[new_key.alias(c) if c == key_col else F.col(c) for c in payload],
                               F.col("vf").alias("valid_from"), F.coalesce(next_vf, closes).alias("valid_to"))
    result = versions.select(*out_cols)
    if closed is not None:
        result = closed.unionByName(result)
    if n_syncs == 0:
        return history.select(*out_cols) if history is not None else spark.createDataFrame([], result.schema)
    return result


def scd2_apply_one(history: DataFrame, staged: DataFrame, at, key: str = "id", updated_at: str = "updated_at",
                   key_col: str = "model_sk") -> DataFrame:
    """Apply one complete sync, taken at the time ``at``, to a stored history.

    The rules and the result are those of :func:`scd2_apply`. With a single sync each key has one new row at most, so one
    grouping by key replaces the windows over runs of syncs, and a daily run plans faster.
    """
    payload = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    old = F.struct(*history.columns)
    rows = (history.select(F.col(key).alias("_key"), F.when(F.col("valid_to").isNull(), old).alias("open"),
                           F.when(F.col("valid_to").isNotNull(), old).alias("closed"), F.lit(None).alias("new"))
            .unionByName(staged.select(F.col(key).alias("_key"), F.lit(None).alias("open"), F.lit(None).alias("closed"),
                                       F.struct(*payload).alias("new"))))
    x = rows.groupBy("_key").agg(F.first("open", True).alias("open"), F.first("new", True).alias("new"),
                                 F.max("closed.valid_to").alias("last_end"))
    is_open, is_listed = F.col("open").isNotNull(), F.col("new").isNotNull()
    newer = F.col(f"new.{updated_at}") > F.col(f"open.{updated_at}")
    begins = F.greatest(f"new.{updated_at}", "open.valid_from", "last_end")
    ends = F.when(~is_listed, F.greatest(F.lit(at).cast("timestamp_ntz"), "open.valid_from")).when(newer, begins)
    reopens = ~is_open & F.col("last_end").isNotNull()
    new_key = F.when(reopens, version_key("_key", begins)).otherwise(F.col(f"new.{key_col}"))
    kept = F.struct(*[F.col(f"open.{c}") for c in payload], F.col("open.valid_from").alias("valid_from"), ends.alias("valid_to"))
    added = F.struct(*[(new_key if c == key_col else F.col(f"new.{c}")).alias(c) for c in payload], begins.alias("valid_from"),
                     F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    versions = F.array_compact(F.array(F.when(is_open, kept), F.when(is_listed & (~is_open | newer), added)))
    return history.filter(F.col("valid_to").isNotNull()).unionByName(x.select(F.explode(versions).alias("v")).select("v.*"))
