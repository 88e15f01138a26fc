"""Checks fail on corrupted inputs, grades follow thresholds, the gate blocks by lineage.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from chatcost.operators.quality import Check, count_failures, failing_rows, grade_checks, source_freshness
from chatcost.plans import build as B
from chatcost.plans import checks as K

D = dt.datetime


def _counts(spark, checks):
    return {r.check_name: r.failures for r in count_failures(spark, checks).collect()}


def test_each_kind_fails_and_counts_like_its_rows(spark):
    t = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", None, "x"), (None, 4, "bad"), (None, -5, "x")],
                              "k string, n int, v string")
    parent = spark.createDataFrame([("x",), ("y",), ("y",)], "v string")
    checks = [
        Check("not_null:t.k", "not_null", "t", t, column="k"),
        Check("not_null:t.n", "not_null", "t", t, column="n"),
        Check("unique:t.k", "unique", "t", t, column="k"),
        Check("unique:t.v", "unique", "t", t, column="v"),
        Check("accepted_values:t.v", "accepted_values", "t", t, column="v", values=["x", "y"]),
        Check("relationships:t.v->p.v", "relationships", "t", t, column="v", parent=parent, parent_column="v"),
        Check("equal_rowcount:t=p", "equal_rowcount", "t", t, other=parent),
        Check("expression:t.n>=0", "expression", "t", t, expr=F.col("n") >= 0),
        Check("assert_x", "assertion", "t", t.filter("v = 'bad'")),
    ]
    got = _counts(spark, checks)
    assert got == {"not_null:t.k": 2, "not_null:t.n": 1, "unique:t.k": 1, "unique:t.v": 1,
                   "accepted_values:t.v": 1, "relationships:t.v->p.v": 1, "equal_rowcount:t=p": 2,
                   "expression:t.n>=0": 1, "assert_x": 1}
    for c in checks:
        rows = failing_rows(c).count()
        assert rows == (1 if c.kind == "equal_rowcount" else got[c.name]), c.name


def test_grades_follow_thresholds(spark):
    df = spark.range(50).select(F.lit(None).cast("string").alias("k"), F.col("id"))
    checks = [Check(f"not_null:t{i}.k", "assertion", "t", df.limit(n), warn_if=5, error_if=50)
              for i, n in enumerate([4, 5, 49, 50])]
    got = {r.check_name: r.status for r in grade_checks(spark, checks).collect()}
    assert [got[f"not_null:t{i}.k"] for i in range(4)] == ["pass", "warn", "warn", "error"]
    one = [Check("x", "assertion", "t", df.limit(1))]
    assert grade_checks(spark, one).first().status == "error"


def test_unique_counts_values_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "id string")
    assert _counts(spark, [Check("u", "unique", "t", df, column="id")]) == {"u": 1}


def test_total_tokens_off_by_one_passes(spark):
    fact = spark.createDataFrame([("m1", 11, 5, 5), ("m2", 12, 5, 5)],
                                 "message_id string, total_tokens long, prompt_tokens long, completion_tokens long")
    assert [r.message_id for r in K.assert_total_tokens(fact).collect()] == ["m2"]


def test_freshness_strictly_over_limit_and_empty_table(spark):
    as_of = D(2024, 7, 1)
    tables = {"a": spark.createDataFrame([(D(2024, 6, 30),)], "_extracted_at timestamp_ntz"),
              "b": spark.createDataFrame([(D(2024, 6, 29, 0, 0, 0),)], "_extracted_at timestamp_ntz"),
              "c": spark.createDataFrame([], "_extracted_at timestamp_ntz")}
    got = {r.table_name: r.status for r in
           source_freshness(tables, {"a": (24, 48), "b": (24, 48), "c": (24, 48)}, as_of).collect()}
    assert got == {"a": "pass", "b": "warn", "c": "error"}


def test_gate_blocks_through_lineage():
    checks = [Check("not_null:raw_models.id", "not_null", "raw_models", None),
              Check("unique:stg_plans.id", "unique", "stg_plans", None)]
    rows = [{"check_name": "not_null:raw_models.id", "status": "error"},
            {"check_name": "unique:stg_plans.id", "status": "warn"}]
    got = {t: (n, s) for t, n, s in B.gate_decisions(checks, rows)}
    assert got["dim_models"] == (1, "blocked") and got["fct_messages"] == (1, "blocked")
    assert got["dim_users"] == (0, "published") and got["dim_date"] == (0, "published")
