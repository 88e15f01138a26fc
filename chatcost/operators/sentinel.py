"""Synthetic "unknown" members appended to dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sentinel_row(spark: SparkSession, schema: T.StructType, values: Mapping[str, object]) -> DataFrame:
    """One constant row with the schema's column types."""
    cols = [F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols)


def add_sentinel(df: DataFrame, schema: T.StructType, values: Mapping[str, object], also: Sequence[str] = ()) -> DataFrame:
    """UNION ALL of the rows and one sentinel row; no duplicate check.

    Columns in ``also`` are kept besides the schema's; the sentinel has NULL there.
    """
    row = sentinel_row(df.sparkSession, schema, values)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *also).unionByName(row, allowMissingColumns=bool(also))
