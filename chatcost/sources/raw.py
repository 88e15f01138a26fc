"""Scans of the raw tables synced from the app database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatcost.schemas import RAW
from chatcost.session import raw_path

RAW_TABLES = list(RAW)


def source_scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of a folder with its declared schema (no inference)."""
    if name not in RAW:
        raise KeyError(f"unknown raw table {name}")
    return spark.read.schema(RAW[name]).parquet(raw_path(folder, name))


class RawTables:
    """Lazy access to the raw tables of one folder, optionally cut at a sync time.

    ``before`` keeps only rows extracted strictly before that time, which is
    the state of the warehouse right after the syncs up to then.
    """

    def __init__(self, spark: SparkSession, folder: str, before=None):
        self.spark = spark
        self.folder = folder
        self.before = before

    def __getitem__(self, name: str) -> DataFrame:
        df = source_scan(self.spark, self.folder, name)
        if self.before is not None:
            from pyspark.sql import functions as F
            df = df.filter(F.col("_extracted_at") < F.lit(self.before).cast("timestamp_ntz"))
        return df
