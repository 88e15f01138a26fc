"""Join operators: size-checked broadcast, point-in-time (as-of interval) joins and the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is ever shipped to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after checking its size.

    The count runs on the dimension alone (a small scan). Above the limit the
    join falls back to a shuffle join, where adaptive execution splits skewed
    partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def point_in_time_join(facts: DataFrame, history: DataFrame, fact_key: str, history_key: str,
                       ts: str, valid_from: str = "valid_from", valid_to: str = "valid_to",
                       broadcast: bool = True) -> DataFrame:
    """Left interval join: same key and ``valid_from <= ts < valid_to``.

    The equality on the key is always kept, so Spark plans a hash join with a
    residual range filter rather than a nested loop. The history is small (one
    row per version of a dimension member) and is broadcast after a size check.
    """
    h = broadcast_if_small(history) if broadcast else history
    cond = ((facts[fact_key] == h[history_key])
            & (h[valid_from] <= facts[ts]) & (facts[ts] < h[valid_to]))
    return facts.join(h, cond, "left")


def resolve_unmatched(matched: Column, value: Column, fallback) -> Column:
    """After a missed interval join, use the fallback instead of the dimension's value."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.when(matched, value).otherwise(fb)


def calendar_join(df: DataFrame, dim_date: DataFrame, ts: str, cols: Sequence[str]) -> DataFrame:
    """Left join to the calendar on the date key of a timestamp column.

    The calendar has one row per day over a fixed span (a few thousand rows),
    so it is broadcast after its size check.
    """
    from chatcost.functions.dates import date_key
    cal = broadcast_if_small(dim_date.select(F.col("date_key").alias("__cal_key"), *cols))
    return df.join(cal, date_key(F.col(ts)) == F.col("__cal_key"), "left").drop("__cal_key")
