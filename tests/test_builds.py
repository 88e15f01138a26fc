"""Stateful jobs: landing laws, incremental runs, schema sync, the nightly build and its gate."""

import datetime as dt

from pyspark.sql import functions as F
from chatcost.operators.incremental import older_partitions
from chatcost.sources.ingest import land_append_dedup
from chatcost.sources.raw import source_scan
from compare import rows_equal

D = dt.datetime


def test_landing_laws(spark, sf001):
    raw = source_scan(spark, sf001, "raw_messages")
    landed = land_append_dedup(raw)
    keyed = landed.filter("id is not null")
    assert keyed.count() == keyed.select("id").distinct().count() == raw.filter("id is not null").select("id").distinct().count()
    assert landed.filter("id is null").count() == raw.filter("id is null").count()
    ok, _, _ = rows_equal(land_append_dedup(landed).collect(), landed.collect())
    assert ok


def test_cursor_extract_split_by_ranges_neither_loses_nor_repeats(spark, sf001):
    from chatcost.sources.extract import extract_since
    raw = source_scan(spark, sf001, "raw_messages")
    since = D(2024, 6, 27)
    whole, cursor = extract_since(raw, "created_at", since, D(2024, 7, 1))
    cuts = [since, D(2024, 6, 28), D(2024, 6, 29, 12), cursor]
    parts = None
    for lo, hi in zip(cuts, cuts[1:]):
        part, _ = extract_since(raw.filter(F.col("created_at") <= hi), "created_at", lo, D(2024, 7, 1))
        parts = part if parts is None else parts.unionByName(part)
    assert rows_equal(parts.collect(), whole.collect())[0]
    assert whole.count() == raw.filter(F.col("created_at") > since).count()
    assert cursor == raw.agg(F.max("created_at")).first()[0]
    assert {r[0] for r in whole.select("_extracted_at").distinct().collect()} == {D(2024, 7, 1)}
