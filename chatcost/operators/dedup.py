"""Top-1 per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under the given ordering (NULL keys form one group).

    Filtering ``row_number() = 1`` lets Spark plan a partial WindowGroupLimit
    before the shuffle, so each map task sends at most one row per key: a key
    holding a large share of the rows is reduced map-side and cannot swamp a
    single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__row_number"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
