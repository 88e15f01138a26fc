"""Stream jobs: equal to their batch counterparts, and a restart after a failure loses nothing.

The input folder is cut from the tables by the test: the syncs of the first twelve days.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from chatcost.plans import reports
from chatcost.sources.raw import source_scan
from chatcost.streaming import jobs

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 1, 12)
TABLES = ["raw_models", "raw_conversations", "raw_messages", "raw_message_reviews"]


@pytest.fixture(scope="module")
def week(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("week"))
    for t in TABLES:
        df = source_scan(spark, sf001, t).filter(F.col("_extracted_at") < F.lit(dt.datetime(2024, 1, 13)))
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


def _sync_day(df):
    return F.greatest(F.to_date("_extracted_at"), F.lit(FIRST))


def _write_day_files(df, out):
    df.repartition(jobs.SYNC_DAY).write.partitionBy(jobs.SYNC_DAY).parquet(out)
    for name in sorted(os.listdir(out)):
        if name.startswith(jobs.SYNC_DAY + "="):
            day = dt.date.fromisoformat(name.split("=", 1)[1])
            stamp = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc).timestamp()
            for f in os.listdir(os.path.join(out, name)):
                os.utime(os.path.join(out, name, f), (stamp, stamp))
    return out


def _write_feed(df, out):
    """A feed with several files for each sync day, all days complete."""
    df.repartition(3).write.partitionBy(jobs.SYNC_DAY).parquet(out)
    days = sorted(dt.date.fromisoformat(n.split("=")[1]) for n in os.listdir(out) if n.startswith(jobs.SYNC_DAY + "="))
    jobs.mark_complete(df.sparkSession, out, days)
    return out


def test_daily_usage_joins_messages_to_prices_alone(spark, week):
    from chatcost import queries
    read = {os.path.basename(os.path.dirname(f)) for f in queries.usage_daily_by_model(spark, week).inputFiles()}
    assert read == {"raw_messages.parquet", "raw_models.parquet"}


def test_calendar_rollup_by_hand(spark):
    from chatcost.plans.marts import dim_date
    rows = [(20240101, "a", "u", 1, 2), (20240103, "a", "u", 3, 1), (20240103, "b", None, 5, 1), (19990101, "a", "u", 9, 9)]
    fact = spark.createDataFrame(rows, "date_key int, model_id string, user_sk string, total_tokens long, cost int").withColumn(
        "total_cost", F.col("cost").cast("decimal(20,8)"))
    got = {(r[0], str(r[1]), r[2]): tuple(map(int, r[3:])) for r in reports.usage_calendar_rollup(fact, dim_date(spark)).collect()}
    assert got[("day", "2024-01-02", None)] == (0, 0, 0, 0)
    assert got[("week", "2024-01-01", None)] == (3, 1, 9, 4) and got[("week", "2024-01-01", "a")] == (2, 1, 4, 3)
    assert got[("day", "2024-01-03", "b")] == (1, 0, 5, 1) and got[("quarter", "2024-01-01", "b")] == (1, 0, 5, 1)
    assert len(got) == 3 + 3 + 3 * 3
