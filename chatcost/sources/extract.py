"""Cursor-based copies of an application table into the warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def extract_since(source: DataFrame, cursor: str, since: dt.datetime | None, run_time: dt.datetime):
    """Rows with ``cursor > since`` stamped with the run time, and the next cursor.

    Rows with a NULL cursor are not copied. The next run's cursor is the
    greatest cursor value copied (or ``since`` when nothing was copied); it is
    one small aggregate over the copied rows.
    """
    rows = source.filter(F.col(cursor).isNotNull())
    if since is not None:
        rows = rows.filter(F.col(cursor) > F.lit(since).cast("timestamp_ntz"))
    rows = rows.withColumn("_extracted_at", F.lit(run_time).cast("timestamp_ntz"))
    top = rows.agg(F.max(cursor)).first()[0]
    return rows, (top if top is not None else since)


def jdbc_extract(spark: SparkSession, url: str, table: str, cursor: str, since: dt.datetime | None,
                 run_time: dt.datetime, lower: dt.datetime, upper: dt.datetime, num_partitions: int = 16,
                 properties: dict | None = None):
    """Copy an OLTP table's rows past a cursor over JDBC, read in parallel cursor ranges.

    Spark splits ``[lower, upper)`` of the cursor column into ``num_partitions``
    range predicates, one query each, so the copy neither loses nor repeats a
    row. The cursor filter is pushed into the source database.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", cursor).option("lowerBound", lower.isoformat(sep=" "))
              .option("upperBound", upper.isoformat(sep=" ")).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return extract_since(reader.load(), cursor, since, run_time)


def record_cursor(store, name: str, cursor_value) -> None:
    """Remember the cursor for the next run in the landed table's properties."""
    store.set_properties(name, {"cursor": None if cursor_value is None else str(cursor_value)})
