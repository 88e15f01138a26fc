"""Row filters, defaults and flags applied while staging raw tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of the columns."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def keep_allowed(df: DataFrame, col: str, values: Sequence, allow_null: bool = False) -> DataFrame:
    """Case-sensitive allow-list; NULL is kept only when allow_null is set."""
    cond = F.col(col).isin(list(values))
    if allow_null:
        cond = cond | F.col(col).isNull()
    return df.filter(cond)


def keep_in_bounds(df: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Keep rows whose columns satisfy (op, value) bounds; NULL fails.

    Example: ``{"prompt_tokens": (">", 0), "completion_tokens": (">=", 0)}``.
    """
    ops = {">": Column.__gt__, ">=": Column.__ge__, "<": Column.__lt__, "<=": Column.__le__}
    cond = F.lit(True)
    for c, (op, v) in bounds.items():
        cond = cond & ops[op](F.col(c), F.lit(v))
    return df.filter(cond)


def keep_consistent_state(df: DataFrame, error_flag: str, payload_cols: Sequence[str]) -> DataFrame:
    """A success must carry a payload; a failure must carry none. NULL flags fail."""
    has_payload = F.lit(False)
    for c in payload_cols:
        has_payload = has_payload | F.col(c).isNotNull()
    return df.filter(F.col(error_flag).isNotNull() & (F.col(error_flag) != has_payload))


def keep_valid_interval(df: DataFrame, start: str, end: str, fallback: str) -> DataFrame:
    """Keep open intervals and those ending at or after coalesce(start, fallback)."""
    begin = F.coalesce(F.col(start), F.col(fallback))
    return df.filter(F.col(end).isNull() | (F.col(end) >= begin))


def presence_flags(mapping: Mapping[str, str]) -> list[Column]:
    """Boolean columns that are true when the source column is not NULL.

    An empty string counts as present.
    """
    return [F.col(src).isNotNull().alias(flag) for flag, src in mapping.items()]


def normalize_timestamp(col, fallback) -> Column:
    """A missing event time falls back to the extraction time, without a zone."""
    return F.coalesce(_col(col), _col(fallback)).cast("timestamp_ntz")


def recent_rows(df: DataFrame, col: str, as_of: dt.datetime, days: int = 1) -> DataFrame:
    """Rows with ``col >= as_of - days``; the bound is a literal, so it reaches the scan."""
    bound = as_of - dt.timedelta(days=days)
    return df.filter(F.col(col) >= F.lit(bound).cast("timestamp_ntz"))
