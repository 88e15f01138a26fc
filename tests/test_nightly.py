"""All nights' publications worked out together equal those of builds run night by night."""

import datetime as dt

import pytest
from chatcost.plans.build import gate_decisions

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 6, 30)


def test_counting_tasks_stay_small_as_tables_grow(spark):
    from chatcost.session import shuffles_for
    before = spark.conf.get("spark.sql.shuffle.partitions")
    ids = spark.range(400_000).selectExpr("sha2(string(id), 256) AS id").groupBy("id").count()
    with shuffles_for(spark, 400_000, 10_000):
        tasks = ids.rdd.getNumPartitions()
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 40
    assert tasks >= 4 and spark.conf.get("spark.sql.shuffle.partitions") == before
