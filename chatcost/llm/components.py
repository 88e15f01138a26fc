"""Connected components of a link table, as rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost.llm.common import materialize


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """One row (node, root) for each linked node but the roots; root is the component's smallest node.

    ``links`` has two columns of one orderable type. Large-star and small-star
    rounds alternate until the links no longer change. Each round is written
    to the shared work folder. Nulls and self-links are ignored; nodes without links are
    not in the result; an empty table gives an empty result.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct()
    edges = materialize(edges, "links")
    seen = None
    for _ in range(max_rounds):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(smallest, "hi").select(F.explode(F.array(
            F.struct(F.col("hi"), F.col("m").alias("lo")),
            F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")).select("e.*").where(
            "hi != lo").distinct()
        edges = materialize(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        seen = state
    raise RuntimeError(f"components still change after {max_rounds} rounds")
