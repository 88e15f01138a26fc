"""Type-2 price history of models, built by replaying syncs of the price list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chatcost import constants as C
from chatcost import schemas as S
from chatcost.operators.history import SYNC_COL, scd2_apply, scd2_apply_one, sync_times
from chatcost.operators.incremental import high_water_mark
from chatcost.operators.joins import BROADCAST_ROW_LIMIT
from chatcost.plans.staging import model_sentinel_values, stage_model_rows
from chatcost.sources.store import TableStore


def staged_syncs(raw_models: DataFrame) -> DataFrame:
    """Every sync of the raw price list staged by the staging rule, sentinel included.

    Each row carries its sync time in ``_sync_at``; the sentinel is added once
    per sync, as staging a single sync would do.
    """
    staged = stage_model_rows(raw_models).withColumn(SYNC_COL, F.col("_extracted_at"))
    sentinel = model_sentinel_values()
    syncs = raw_models.select(F.col("_extracted_at").alias(SYNC_COL)).distinct()
    sentinels = syncs.select(*[F.lit(sentinel[f.name]).cast(f.dataType).alias(f.name)
                               for f in S.STG_MODELS.fields], F.col(SYNC_COL))
    return staged.unionByName(sentinels)


def model_price_history(raw_models: DataFrame) -> DataFrame:
    """History from empty after replaying every sync of raw_models in time order."""
    staged = staged_syncs(raw_models)
    return scd2_apply(None, staged, syncs=sync_times(staged))


def _digest_parts() -> list[Column]:
    return [F.min("_extracted_at"), F.max("_extracted_at"), F.count(F.lit(1)),
            F.sum(F.xxhash64("id", "updated_at").cast("decimal(38,0)")),
            F.countDistinct(F.when(F.col("id") != C.UNKNOWN_MODEL, F.col("id")))]


def _digest(r) -> dict:
    return {"first": r[0], "last": r[1], "digest": f"{r[2]} {r[3]}", "distinct": r[4] == r[2]}


def sync_digest(raw_models: DataFrame) -> dict:
    """The first and last sync time of some rows of the price list, a digest of their ids and update times, and whether all ids are set and differ.

    A sync with the digest of the sync before it opens and closes no version, since only ids and update times decide that.
    """
    return _digest(stage_model_rows(raw_models).agg(*_digest_parts()).first())


def sync_digests(raw_models: DataFrame) -> list[dict]:
    """The digest of each sync (see :func:`sync_digest`) with its ``day``, from rows with their sync's day in ``_day``; one row for each sync."""
    rows = stage_model_rows(raw_models, ["_day"]).filter(F.col("_extracted_at").isNotNull())
    rows = rows.groupBy("_extracted_at").agg(*_digest_parts(), F.max("_day").alias("day")).collect()
    return [_digest(r[1:]) | {"day": r["day"]} for r in rows]


def stored_history(store: TableStore, name: str, through: str | None = None) -> DataFrame:
    """The stored history, marked for broadcast if the row count noted with it is within the limit.

    With ``through`` it is the newest version that holds no sync after that time, since prices may be applied ahead of the fact.
    """
    version = store.latest_version(name)
    if through is not None:
        applied = lambda v: store.manifest(name, v)["properties"].get("applied_through") or ""
        version = next((v for v in reversed(store.versions(name)) if applied(v) <= through), version)
    history, rows = store.read(name, version), store.manifest(name, version)["properties"].get("rows")
    return F.broadcast(history) if rows is not None and rows <= BROADCAST_ROW_LIMIT else history


def apply_model_syncs(store: TableStore, name: str, raw_models: DataFrame, digests: list[dict] | None = None) -> DataFrame:
    """Apply the syncs newer than the stored history and store the result.

    The stored history is never rebuilt: syncs up to ``applied_through`` are
    skipped, so a rerun with the same input changes nothing. A sync with a
    NULL or repeated id is rejected before anything is written. ``digests`` are those of all syncs in the rows, if known.
    """
    stored = store.exists(name)
    through = store.properties(name).get("applied_through") if stored else None
    new, digest, syncs = raw_models, None, None
    if through is not None:
        new = raw_models.filter(F.col("_extracted_at") > F.lit(through).cast("timestamp_ntz"))
        unseen = None if digests is None else [d for d in digests if d["last"].isoformat(sep=" ") > through]
        if unseen == []:
            return stored_history(store, name, max((d["last"].isoformat(sep=" ") for d in digests), default=None))
        sync = unseen[0] if unseen and len(unseen) == 1 else sync_digest(new)
        if sync["last"] is None:
            newest = high_water_mark(raw_models, "_extracted_at")
            return stored_history(store, name, newest and newest.isoformat(sep=" "))
        if sync["first"] == sync["last"] and sync["digest"] == store.properties(name).get("last_sync"):
            store.set_properties(name, {"applied_through": sync["last"].isoformat(sep=" ")})
            return stored_history(store, name)
        if sync["first"] == sync["last"] and sync["distinct"]:  # the usual daily run: one new sync
            digest, syncs = sync["digest"], [sync["last"]]
    staged = staged_syncs(new)
    syncs = syncs or sync_times(staged)
    if syncs:
        if digest is not None:
            result = scd2_apply_one(store.read(name), staged, syncs[0])
        else:
            result = scd2_apply(store.read(name) if stored else None, staged, syncs=syncs)
            last = new.filter(F.col("_extracted_at") == F.lit(syncs[-1]).cast("timestamp_ntz"))
            digest = sync_digest(last)["digest"]
        written = Observation()
        store.overwrite(name, result.select(*S.MODEL_HISTORY.fieldNames()).observe(written, F.count(F.lit(1)).alias("rows")),
                        properties=lambda: {"applied_through": syncs[-1].isoformat(sep=" "), "rows": written.get["rows"], "last_sync": digest})
    elif not stored:
        store.write_empty(name, S.MODEL_HISTORY, {"applied_through": None, "rows": 0})
    return stored_history(store, name)
