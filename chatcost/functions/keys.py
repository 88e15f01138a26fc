"""Hash keys: surrogate keys of entities, foreign keys with a sentinel, version keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a timestamp inside a version key.
VERSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(col) -> Column:
    """Lower-case hex MD5 of the key's text; NULL stays NULL."""
    return F.md5(_col(col).cast("string"))


def foreign_key(col, sentinel: str) -> Column:
    """As surrogate_key, but a NULL key points at the sentinel member's hash.

    A key naming no existing row keeps its own hash, so that relationship
    checks can still see it.
    """
    return F.coalesce(surrogate_key(col), F.md5(F.lit(sentinel)))


def version_key(id_col, ts_col) -> Column:
    """MD5 of ``id - yyyy-MM-dd HH:mm:ss.SSSSSS``; NULL when either part is NULL."""
    return F.md5(F.concat(_col(id_col).cast("string"), F.lit(" - "),
                          F.date_format(_col(ts_col), VERSION_TIME_FORMAT)))
