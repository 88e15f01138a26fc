"""Comparisons of two builds of the message fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.schemas import FACT_COLUMNS


def compare_facts(candidate: DataFrame, reference: DataFrame, key: str = "message_id") -> DataFrame:
    """Per key: 'extra' (candidate only), 'missing' (reference only) or 'different'.

    ``differing_columns`` lists the unequal columns (NULL equals NULL) in fact
    column order. One full outer join on the key.
    """
    cols = [c for c in FACT_COLUMNS if c != key]
    a = candidate.select(F.col(key).alias("__k"), *[F.col(c).alias(f"a__{c}") for c in cols],
                         F.lit(True).alias("__in_a"))
    b = reference.select(F.col(key).alias("__k2"), *[F.col(c).alias(f"b__{c}") for c in cols],
                         F.lit(True).alias("__in_b"))
    x = a.join(b, F.col("__k") == F.col("__k2"), "full_outer")
    diffs = F.concat_ws(",", *[F.when(~F.col(f"a__{c}").eqNullSafe(F.col(f"b__{c}")), F.lit(c)) for c in cols])
    status = (F.when(F.col("__in_b").isNull(), "extra").when(F.col("__in_a").isNull(), "missing")
              .when(diffs != "", "different"))
    out = x.select(F.coalesce("__k", "__k2").alias(key), status.alias("status"),
                   F.when(status == "different", diffs).alias("differing_columns"))
    return out.filter(F.col("status").isNotNull())
