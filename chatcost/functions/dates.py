"""Calendar expressions: date keys, the date spine and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(col) -> Column:
    """Date or timestamp to a yyyymmdd integer, by arithmetic rather than text."""
    c = _col(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(col) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(col)), "month")


def week_start(col) -> Column:
    """Monday on or before the date of a date or timestamp (ISO weeks)."""
    return F.trunc(F.to_date(_col(col)), "week")


def _micros(col) -> Column:
    return F.unix_micros(_col(col).cast("timestamp"))


def whole_days_between(start, end) -> Column:
    """floor((end - start) / 86,400 s); negative when end precedes start."""
    diff = _micros(end) - _micros(start)
    return F.floor(diff.cast("double") / float(MICROS_PER_DAY)).cast("int")


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end, rounded down."""
    diff = _micros(end) - _micros(start)
    return F.floor(diff.cast("double") / 1_000_000.0).cast("bigint")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day") -> DataFrame:
    """One row per day from start to end, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name))


def calendar_attributes(df: DataFrame, date_col: str = "date_day") -> DataFrame:
    """Adds the calendar parts of a date column, in dimension column order."""
    d = F.col(date_col)
    return df.select(
        date_key(d).alias("date_key"),
        d.alias("date_day"),
        F.dayofmonth(d).alias("day_of_month"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.weekofyear(d).alias("week_of_year"),
        F.trunc(d, "week").alias("week_start_date"),
        F.month(d).alias("month_of_year"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.year(d).alias("year_number"),
    )
