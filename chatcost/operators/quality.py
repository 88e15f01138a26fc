"""Data-quality checks: failing rows, fused failure counts, grades and freshness.

A :class:`Check` describes one test of one table. ``failing_rows`` returns
the rows an auditor stores (one per offending row, or one per offending value
with its count). ``count_failures`` evaluates many checks in one Spark job,
with two passes at most over a table for its own column checks; assertions
and the parents of relationships are read besides.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Check:
    name: str
    kind: str                 # not_null, unique, accepted_values, relationships, equal_rowcount, expression, assertion
    table: str                # the table or model the check belongs to
    df: DataFrame
    column: str | None = None
    values: list | None = None
    parent: DataFrame | None = None
    parent_column: str | None = None
    other: DataFrame | None = None
    expr: Column | None = None
    warn_if: int | None = None
    error_if: int | None = 1
    layer: str = ""
    extra: dict = field(default_factory=dict)


# -- failing rows --------------------------------------------------------------
def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value held by more than one row, with its count."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """One row per non-NULL value off the list, with its count."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field_: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field_).alias("__parent_key")).distinct()
    return (child.filter(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("__parent_key"), "left_anti"))


def check_equal_rowcount(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with both counts and their absolute difference."""
    ca = a.agg(F.count(F.lit(1)).alias("rows_a"))
    cb = b.agg(F.count(F.lit(1)).alias("rows_b"))
    return ca.join(cb, how="inner").withColumn("difference", F.abs(F.col("rows_a") - F.col("rows_b")))


def check_expression(df: DataFrame, expr: Column) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    return df.filter(~expr)


def failing_rows(c: Check) -> DataFrame:
    if c.kind == "not_null":
        return check_not_null(c.df, c.column)
    if c.kind == "unique":
        return check_unique(c.df, c.column)
    if c.kind == "accepted_values":
        return check_accepted_values(c.df, c.column, c.values)
    if c.kind == "relationships":
        return check_relationships(c.df, c.column, c.parent, c.parent_column)
    if c.kind == "equal_rowcount":
        return check_equal_rowcount(c.df, c.other)
    if c.kind == "expression":
        return check_expression(c.df, c.expr)
    if c.kind == "assertion":
        return c.df
    raise ValueError(c.kind)


# -- fused counting --------------------------------------------------------------
def _named(pairs: list[tuple[str, Column]], value: str) -> Column:
    """One row (check_name, value) for each pair."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), c.alias(value)) for n, c in pairs])).alias("p")


def _row_failures(df: DataFrame, counts: list[tuple[str, Column]]) -> DataFrame:
    """Counts over all rows of a table, in one pass."""
    totals = df.agg(*[c.cast("bigint").alias(f"c{i}") for i, (_, c) in enumerate(counts)])
    return totals.select(_named([(n, F.col(f"c{i}")) for i, (n, _) in enumerate(counts)], "failures")).select("p.*")


def _value_failures(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failures of a table's unique, accepted-values and relationship checks, in one pass.

    Equal values are counted before anything else, so a hot key is one row. The parents' keys then join on the
    columns that the counts are already shuffled by.
    """
    values = [(c.name, F.when(~F.col(c.column).isin(c.values), F.col(c.column)) if c.kind == "accepted_values"
               else F.col(c.column)) for c in checks]
    found = df.select(_named([(n, v.cast("string")) for n, v in values], "value")).select("p.*")
    found = found.filter(F.col("value").isNotNull()).groupBy("check_name", "value").agg(F.count(F.lit(1)).alias("n"))
    names = {kind: [c.name for c in checks if c.kind == kind] for kind in ("unique", "relationships")}
    failures = F.when(F.col("check_name").isin(names["unique"]), (F.col("n") > 1).cast("bigint"))
    related = [c for c in checks if c.kind == "relationships"]
    if related:
        keys = [c.parent.select(F.lit(c.name).alias("check_name"), F.col(c.parent_column).cast("string").alias("value"))
                for c in related]
        parents = reduce(DataFrame.unionByName, keys).distinct().withColumn("is_parent", F.lit(True))
        found = found.join(parents, ["check_name", "value"], "left")
        failures = failures.when(F.col("check_name").isin(names["relationships"]),
                                 F.when(F.col("is_parent").isNull(), F.col("n")).otherwise(0))
    return found.groupBy("check_name").agg(F.sum(failures.otherwise(1)).alias("failures"))


def count_failures(spark: SparkSession, checks: list[Check]) -> DataFrame:
    """(check_name, failures) for every check, planned as one job.

    Each table is read once for its row-level checks and once for those that compare values.
    """
    tables = {id(df): df for c in checks for df in (c.df, c.other) if df is not None}
    row_level: dict[int, list[tuple[str, Column]]] = defaultdict(list)
    by_value: dict[int, list[Check]] = defaultdict(list)
    for c in checks:
        if c.kind == "not_null":
            row_level[id(c.df)].append((c.name, F.count(F.when(F.col(c.column).isNull(), 1))))
        elif c.kind == "expression":
            row_level[id(c.df)].append((c.name, F.count(F.when(~c.expr, 1))))
        elif c.kind == "assertion":
            row_level[id(c.df)].append((c.name, F.count(F.lit(1))))
        elif c.kind == "equal_rowcount":  # the two counts add up to their difference
            row_level[id(c.df)].append((c.name, F.count(F.lit(1))))
            row_level[id(c.other)].append((c.name, -F.count(F.lit(1))))
        else:
            by_value[id(c.df)].append(c)
    parts = [spark.createDataFrame([(c.name, 0) for c in checks], "check_name string, failures bigint")]
    parts += [_row_failures(tables[t], counts) for t, counts in row_level.items()]
    parts += [_value_failures(tables[t], group) for t, group in by_value.items()]
    return reduce(DataFrame.unionByName, parts).groupBy("check_name").agg(F.abs(F.sum("failures")).alias("failures"))


def grade(failures: Column, warn_if: Column, error_if: Column) -> Column:
    """'error' at or over error_if, else 'warn' at or over a set warn_if, else 'pass'."""
    return (F.when(error_if.isNotNull() & (failures >= error_if), F.lit("error"))
            .when(warn_if.isNotNull() & (failures >= warn_if), F.lit("warn"))
            .otherwise(F.lit("pass")))


def grade_checks(spark: SparkSession, checks: list[Check], with_layer: bool = False) -> DataFrame:
    """Failure counts joined to thresholds and graded, one row per check."""
    meta_rows = [(c.name, c.layer, c.warn_if, c.error_if) for c in checks]
    meta = spark.createDataFrame(meta_rows, "check_name string, layer string, warn_if bigint, error_if bigint")
    counts = count_failures(spark, checks)
    x = meta.join(counts, "check_name", "left")
    x = x.withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)).cast("bigint"))
    x = x.withColumn("status", grade(F.col("failures"), F.col("warn_if"), F.col("error_if")))
    cols = ["check_name"] + (["layer"] if with_layer else []) + ["failures", "warn_if", "error_if", "status"]
    return x.select(*cols)


def source_freshness(tables: dict[str, DataFrame], limits: dict[str, tuple[int, int]],
                     as_of: dt.datetime, loaded_at: str = "_extracted_at") -> DataFrame:
    """Age of each table's newest load against its warn and error limits, in hours.

    One aggregate per table, unioned into a single job. Ages strictly over a
    limit grade it; an empty table is an error.
    """
    parts = []
    for name, df in tables.items():
        warn, err = limits[name]
        parts.append(df.agg(F.max(loaded_at).alias("max_loaded_at"))
                     .select(F.lit(name).alias("table_name"), "max_loaded_at",
                             F.lit(warn).cast("int").alias("warn_after_hours"),
                             F.lit(err).cast("int").alias("error_after_hours")))
    x = parts[0]
    for p in parts[1:]:
        x = x.unionByName(p)
    as_of_lit = F.lit(as_of).cast("timestamp_ntz")
    age = ((F.unix_micros(as_of_lit.cast("timestamp")) - F.unix_micros(F.col("max_loaded_at").cast("timestamp")))
           .cast("double") / 3_600_000_000.0)
    x = x.withColumn("age_hours", age)
    status = (F.when(F.col("max_loaded_at").isNull(), "error")
              .when(F.col("age_hours") > F.col("error_after_hours"), "error")
              .when(F.col("age_hours") > F.col("warn_after_hours"), "warn").otherwise("pass"))
    return x.select("table_name", "max_loaded_at", "age_hours", "warn_after_hours", "error_after_hours",
                    status.alias("status"))
