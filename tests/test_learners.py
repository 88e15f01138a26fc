"""Learner reports against plain Python over the same fact, and an incremental run over a stored fact."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal
from chatcost.plans import learners, reports
from chatcost.plans.marts import UNKNOWN_USER_SK

T = dt.datetime


def _fact(spark):
    """Made-up messages: exact and just exceeded gaps, midnight, equal times, missing and unknown users."""
    rows = [("a", "c1", T(2024, 1, 31, 23, 40)), ("a", "c2", T(2024, 2, 1, 0, 10)), ("a", "c1", T(2024, 2, 1, 0, 10)),
            ("a", "c1", T(2024, 2, 1, 0, 40, 0, 1)), ("a", "c3", T(2024, 4, 2)), ("b", "c4", T(2024, 1, 5)),
            ("b", "c4", T(2024, 1, 5)), ("c", "c5", T(2024, 2, 29, 12)), (None, "c6", T(2024, 1, 1)),
            (UNKNOWN_USER_SK, "c7", T(2024, 1, 1))]
    rows = [(u, c, int(t.strftime("%Y%m%d")), t, i % 2 == 0, i, Decimal(i)) for i, (u, c, t) in enumerate(rows)]
    return spark.createDataFrame(rows, "user_sk string, conversation_sk string, date_key int, created_at timestamp_ntz, "
                                       "is_error boolean, total_tokens bigint, total_cost decimal(20,8)")


def _sessions(rows):
    users, out = defaultdict(list), []
    for r in rows:
        if r.user_sk not in (None, UNKNOWN_USER_SK):
            users[r.user_sk].append(r)
    for user, messages in users.items():
        last = None
        for m in sorted(messages, key=lambda m: m.created_at):
            if last is None or m.created_at - last > dt.timedelta(minutes=30):
                out.append((user, []))
            out[-1][1].append(m)
            last = m.created_at
    return {(u, s[0].created_at, s[-1].created_at, len(s), len({m.conversation_sk for m in s}), sum(bool(m.is_error) for m in s),
             sum(m.total_tokens for m in s), sum(m.total_cost for m in s)) for u, s in out}


def test_retention_by_hand(spark):
    got = {(str(r[0]), *r[1:]) for r in reports.retention_cohorts(_fact(spark)).collect()}
    assert got == {("2024-01-01", 0, 2, 2, 1.0), ("2024-01-01", 1, 2, 1, 0.5), ("2024-01-01", 3, 2, 1, 0.5),
                   ("2024-02-01", 0, 1, 1, 1.0)}


def test_runs_of_failures_join_up_over_days(spark):
    """Made-up calls of two models: a failure over three days, one within a day, and one at the end."""
    flags = {"a": [(1, "ok"), (1, "xx"), (3, "x"), (4, "xxo"), (5, "oxo"), (6, "oox")], "b": [(1, "x"), (2, "o")]}
    rows = [(m, 20240100 + day, f == "x", T(2024, 1, day, 1), f"{m}{day}{i}") for m, days in flags.items() for day, text in days for i, f in enumerate(text.replace("k", "o"))]
    from pyspark.sql import functions as F
    table = spark.createDataFrame(rows, "model string, date_key int, is_error boolean, created_at timestamp_ntz, message_id string")
    table = table.select("model", "date_key", "is_error", F.struct("created_at", "message_id").alias("row"))
    rows.sort(key=lambda r: (r[0], r[3], r[4]))
    want, last = {}, (None, False)
    for r in rows:
        if r[2] and (last[0] != r[0] or not last[1]):
            run = r[4]
            want[run] = [0, None]
        if r[2]:
            want[run][0] += 1
        elif last == (r[0], True):
            want[run][1] = r[4]
        last = (r[0], r[2])
    runs, members = learners.failed_runs(table, "model")
    assert {r.run_id: [r.failed, r.after and r.after.message_id] for r in runs.collect()} == want and len(want) > 3
    assert sorted(r.row.message_id for r in members.collect()) == sorted(r[4] for r in rows if r[2])
