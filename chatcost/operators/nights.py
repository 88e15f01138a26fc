"""Rows with the nights on which a build sees them: from ``visible_from`` until before ``visible_to``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatcost.operators.dedup import latest_per_key

FROM, TO = "visible_from", "visible_to"
NIGHTS = (FROM, TO)


def newest_by_night(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], night: Column, end: dt.date) -> DataFrame:
    """The row of each key that comes first in the order among those synced so far, for every night before ``end``.

    ``night`` is the night of a row's sync. Each night's rows of a key are cut to their first before the windows, so a hot
    key holds one row a night.
    """
    tonight = latest_per_key(rows.withColumn(FROM, night), [*keys, FROM], order)
    by_night = Window.partitionBy(*keys).orderBy(FROM)
    ranked = tonight.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    best = ranked.withColumn("_best", F.min("_place").over(by_night)).filter(F.col("_place") == F.col("_best"))
    return best.withColumn(TO, F.coalesce(F.lead(FROM).over(by_night), F.lit(end))).drop("_place", "_best")


def visible_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, cols: Sequence[str]) -> DataFrame:
    """Each left row with the right rows of its key that are visible on the same nights, and NULLs on nights without any.

    A key of the right side must stay visible once it has appeared, as landed rows do; only nights before that lack it.
    """
    by_key = Window.partitionBy("_key").orderBy("_from", "_to")
    r = right.select(F.col(right_key).alias("_key"), F.col(FROM).alias("_from"), F.col(TO).alias("_to"),
                     F.struct(*cols).alias("_cols"))
    r = r.withColumn("_is_first", F.row_number().over(by_key) == 1)
    x = left.join(r, F.col(left_key) == F.col("_key"), "left")
    found = F.col("_key").isNotNull()
    none = F.lit(None).cast(r.schema["_cols"].dataType)
    both = F.struct(F.greatest(FROM, "_from").alias(FROM), F.least(TO, "_to").alias(TO), F.col("_cols").alias("c"))
    before = F.struct(F.col(FROM).alias(FROM), F.least(TO, "_from").alias(TO), none.alias("c"))
    pieces = F.array_compact(F.array(F.when(found, both), F.when(~found | F.col("_is_first"), before)))
    kept = [c for c in left.columns if c not in NIGHTS]
    x = x.select(*kept, F.explode(pieces).alias("p")).filter(F.col(f"p.{FROM}") < F.col(f"p.{TO}"))
    return x.select(*kept, *[F.col(f"p.c.{c}").alias(c) for c in cols], f"p.{FROM}", f"p.{TO}")
