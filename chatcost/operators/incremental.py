"""Incremental loading: high-water marks, the late-data lookback, upserts, schema sync."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatcost.operators.joins import BROADCAST_ROW_LIMIT
from chatcost.sources.store import TableStore


def high_water_mark(df: DataFrame, col: str):
    """Greatest value of a column (None for an empty table); one small action."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def lookback_cutoff(high_water: dt.datetime | None, days: int) -> dt.datetime | None:
    """Start of the late-data window, or None for a first run that loads everything."""
    return None if high_water is None else high_water - dt.timedelta(days=days)


def since(col: Column, cutoff: dt.datetime | None) -> Column:
    """``col >= cutoff`` as a literal bound (always true without a cutoff)."""
    return F.lit(True) if cutoff is None else col >= F.lit(cutoff).cast("timestamp_ntz")


def assert_unique_keys(df: DataFrame, key: str, what: str = "batch") -> None:
    """Raise when any key is NULL or repeated; one grouped action."""
    bad = (df.groupBy(key).count()
           .filter(F.col(key).isNull() | (F.col("count") > 1)).limit(1).collect())
    if bad:
        k, n = bad[0][key], bad[0]["count"]
        raise ValueError(f"{what} has {'a NULL' if k is None else 'a repeated'} {key}"
                         f"{'' if k is None else f' {k!r}'} ({n} rows)")


def sync_columns(target: DataFrame, schema: T.StructType) -> DataFrame:
    """Reshape stored rows to a new schema.

    New columns are NULL in old rows, removed columns are dropped and changed
    types are cast; column order follows the new schema.
    """
    have = set(target.columns)
    return target.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in schema.fields])


def schema_change(stored: T.StructType, new: T.StructType) -> str:
    """'same', 'added' (only new nullable columns) or 'rewrite' (drops, retypes, reorders)."""
    old = {f.name: f.dataType for f in stored.fields}
    nw = {f.name: f.dataType for f in new.fields}
    if old == nw and stored.fieldNames() == new.fieldNames():
        return "same"
    if all(n in nw and nw[n] == t for n, t in old.items()):
        return "added"
    return "rewrite"


def in_partitions(partition_by: str, values: list) -> Column:
    """Whether a row lies in one of the partitions, NULL among them; literal values, so Spark reads no others."""
    known = [v for v in values if v is not None]
    cond = F.col(partition_by).isin(known) if known else F.lit(False)
    return cond | F.col(partition_by).isNull() if len(known) < len(values) else cond


def erase_rows(store: TableStore, name: str, keys: DataFrame, column: str, partition_by: str) -> None:
    """Delete the rows of a stored table whose ``column`` is among the keys (one column); NULL matches none.

    Only partitions that hold such rows are rewritten.
    """
    keys = keys.toDF("__erased_key")
    table, matches = store.read(name), F.col(column) == F.col("__erased_key")
    touched = [r[0] for r in table.join(keys, matches, "left_semi").select(partition_by).distinct().collect()]
    if touched:
        rest = table.filter(in_partitions(partition_by, touched)).join(keys, matches, "left_anti")
        store.replace_partitions(name, rest, touched)


def merge_upsert(store: TableStore, name: str, batch: DataFrame, key: str, partition_by: str,
                 resolve: Callable[[DataFrame], DataFrame], properties: dict | None = None) -> dict:
    """Merge a batch into a stored table partitioned by ``partition_by``, with one row per key: the one that ``resolve`` keeps of its copies.

    Rows without a key are added as they are, and no key is deleted. Only partitions that hold batch rows, or stored rows of
    batch keys, are rewritten. The keys alone tell which have several copies, and only the rows of those are dealt by key. All
    others are shuffled once, to the partition where they are written. Returns the manifest committed.
    """
    m = store.manifest(name)
    keys = batch.groupBy(key, partition_by).agg(F.count(F.lit(1)).alias("n")).persist()
    copies = keys.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("n").alias("n")).filter(F.col("n") > 1).select(key)
    try:
        sizes = keys.agg(F.sum("n"), F.collect_set(F.struct(partition_by))).first()
        rows, touched, change = batch, [p[0] for p in sizes[1]], "same"
        if m is not None:
            if not sizes[0]:
                return store.set_properties(name, properties or {})
            target = store.read(name)
            change = schema_change(target.schema, batch.schema)
            if change != "same":
                target = sync_columns(target, batch.schema)
            known = F.broadcast(keys.select(key)) if sizes[0] <= BROADCAST_ROW_LIMIT else keys.select(key)
            old = target.select(key, partition_by).join(known, key, "left_semi")
            touched = list(dict.fromkeys(touched + [r[0] for r in old.select(partition_by).distinct().collect()]))
            copies = old.select(key).union(copies).distinct()
            # Dropped or retyped columns: every stored file must be rewritten.
            stored = target if change == "rewrite" else target.filter(in_partitions(partition_by, touched))
            rows = stored.select(*batch.columns).union(batch)
        copies = copies.persist()
        try:
            if copies.count() <= BROADCAST_ROW_LIMIT:
                several = F.broadcast(copies)
                content = rows.join(several, key, "left_anti").unionByName(resolve(rows.join(several, key, "left_semi")))
            else:
                content = rows.filter(F.col(key).isNull()).unionByName(resolve(rows.filter(F.col(key).isNotNull())))
            content = content.select(*batch.columns)
            if m is None or change == "rewrite":
                return store.overwrite(name, content, partition_by=partition_by, properties=dict((m or {}).get("properties", {}), **(properties or {})))
            return store.replace_partitions(name, content, touched, properties)
        finally:
            copies.unpersist()
    finally:
        keys.unpersist()


def older_partitions(store: TableStore, name: str, keys: DataFrame, partition_by: str, first: int) -> list:
    """Partitions before ``first`` that hold stored rows with one of the keys (one column); reads just keys and partitions."""
    values = [v for v in store.partition_numbers(name) if v is not None and v < first]
    if not values:
        return []
    stored = store.read(name, only=values).select(keys.columns[0], partition_by)
    return [r[0] for r in stored.join(keys, keys.columns[0], "left_semi").select(partition_by).distinct().collect()]


def merge_recent(store: TableStore, name: str, batch: DataFrame, key: str, partition_by: str, first: int | None,
                 older: list, top: str, properties: Callable[[object], dict], few_rows: bool = False) -> dict:
    """Merge a batch that lies in partition ``first`` (a number) or later into a stored table, in one pass.

    Stored rows of the batch's keys are replaced, new keys are inserted and nothing is deleted. Rows of the partitions from
    ``first`` on (None: all) and of the ``older`` ones that may hold a key of the batch are dealt by key together with the batch, where a new row drops
    the stored one. A NULL or repeated key in the batch fails the write, and the stored version stays. ``properties`` gets the
    greatest ``top`` of the rows written and returns what to note in the table. ``few_rows`` tells that the batch and the
    stored rows of these partitions fit one task, which then merges them without a shuffle.
    """
    values = store.partition_numbers(name)
    change = schema_change(store.schema(name), batch.schema)
    touched = values if first is None or change == "rewrite" else [v for v in values if v is None or v >= first or v in older]
    stored = store.read(name, only=touched)
    if change != "same":
        stored = sync_columns(stored, batch.schema)
    columns = batch.columns
    both = batch.select(*columns, F.lit(1).alias("__new")).union(stored.select(*columns, F.lit(0).alias("__new")))
    if few_rows:
        both = both.coalesce(1)
    both = both.select("*", F.sum("__new").over(Window.partitionBy(key)).alias("__copies"))
    wrong = F.raise_error(F.concat(F.lit(f"{name}: a NULL or repeated {key} in the batch: "), F.coalesce(F.col(key).cast("string"), F.lit("NULL")))).cast("boolean")
    content = both.filter(F.when((F.col("__new") == 1) & (F.col(key).isNull() | (F.col("__copies") > 1)), wrong)
                          .otherwise((F.col("__new") == 1) | (F.col("__copies") == 0)))
    seen = Observation()
    content = content.select(*columns).observe(seen, F.max(top).alias("top"))
    return store.replace_partitions(name, content, touched, lambda: properties(seen.get["top"]), few_rows)
