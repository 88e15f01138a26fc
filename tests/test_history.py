"""Type-2 price history against a sync-by-sync replay of the rules."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from brute import replay_history
from chatcost.plans.snapshot import apply_model_syncs, model_price_history
from chatcost.schemas import RAW

D = dt.datetime
COLS = ["id", "model_sk", "provider", "is_active", "updated_at", "valid_from", "valid_to"]


def _norm(rows):
    return sorted(tuple(r[c] for c in COLS) for r in rows)


def _spark_rows(df):
    return [r.asDict() for r in df.collect()]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW["raw_models"])


def test_whole_table_matches_replay(spark, sf001):
    rows = pq.read_table(f"{sf001}/raw_models.parquet").to_pylist()
    expected = replay_history(rows)
    got = _spark_rows(model_price_history(spark.read.parquet(f"{sf001}/raw_models.parquet")))
    assert _norm(got) == _norm(expected)
    assert len(got) == len(expected)


def _m(id_, upd, price, ext, provider="p", active=True):
    return (id_, provider, active, upd, Decimal(price), Decimal(price), 1, ext)


def test_edge_cases(spark):
    # Made-up syncs: a price change without a new update time, a strictly
    # newer update time, a deletion, a return after absence, a NULL update time.
    t = [D(2024, 1, d, 18) for d in (1, 2, 3, 4, 5, 6)]
    rows = [
        _m("a", D(2023, 12, 1), "0.001", t[0]), _m("b", D(2023, 12, 1), "0.002", t[0]),
        _m("c", None, "0.003", t[0]),
        _m("a", D(2023, 12, 1), "0.009", t[1]), _m("b", D(2024, 1, 2, 9), "0.004", t[1]),
        _m("c", None, "0.003", t[1]),
        _m("a", D(2023, 12, 1), "0.009", t[2]),
        _m("a", D(2023, 12, 1), "0.009", t[3]), _m("b", D(2024, 1, 2, 9), "0.004", t[3]),
        _m("b", D(2024, 1, 5, 1), "0.005", t[4]), _m("a", D(2023, 12, 1), "0.009", t[4]),
        _m("a", D(2024, 1, 6, 2), "0.010", t[5]),
    ]
    df = _raw(spark, rows)
    expected = replay_history([dict(zip(RAW["raw_models"].fieldNames(), r)) for r in rows])
    got = _spark_rows(model_price_history(df))
    assert _norm(got) == _norm(expected)
    # b was absent from the sync of Jan 3 and came back on Jan 4 with its old update time
    b = sorted((r for r in got if r["id"] == "b"), key=lambda r: r["valid_from"])
    assert b[-2]["valid_from"] == t[2] and b[-2]["updated_at"] == D(2024, 1, 2, 9)
    # laws: no overlap, at most one open version per id
    for id_ in {r["id"] for r in got}:
        vs = sorted((r for r in got if r["id"] == id_), key=lambda r: r["valid_from"])
        assert sum(v["valid_to"] is None for v in vs) <= 1
        for x, y in zip(vs, vs[1:]):
            assert x["valid_to"] is not None and x["valid_to"] <= y["valid_from"]
