"""Hand-worked cases for the staging models, keys, costs and the calendar.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from chatcost import schemas as S
from chatcost.functions.costs import token_cost
from chatcost.plans import marts, staging

D = dt.datetime
EXT = D(2024, 1, 31, 18)


def _df(spark, name, rows):
    return spark.createDataFrame(rows, S.RAW[name])


def _sub(id_, user, plan, start, end, ext=EXT):
    return (id_, user, plan, start, end, ext)


def test_users_invalid_period_dropped_before_ranking(spark):
    rows = [_sub(1, "u1", "plan_free", D(2024, 1, 1), None),
            _sub(2, "u1", "plan_ultra", D(2024, 2, 1), D(2024, 1, 15)),
            _sub(3, "u2", "plan_basic", D(2024, 1, 5), None), _sub(4, "u2", "plan_free", D(2024, 1, 5), None),
            _sub(5, "u3", "plan_free", None, D(2024, 1, 20)),
            _sub(6, "u4", "plan_basic", D(2023, 1, 1), D(2023, 2, 1)),
            _sub(7, None, "plan_free", D(2024, 1, 1), None)]
    got = {r.user_id: r for r in staging.stg_users(_df(spark, "raw_user_subscriptions", rows)).collect()}
    assert got["u1"].newest_plan_id == "plan_free"
    assert got["u2"].newest_plan_id == "plan_free"
    assert "u3" not in got
    assert got["u4"].end_of_newest_plan == D(2023, 2, 1)
    assert got["unknown_user"].user_sk == "8ae222349ced3bc71a45f20d5caa3830"
    assert got["unknown_user"].end_of_newest_plan == D(9999, 12, 31, 23, 59, 59)
    assert len(got) == 4


def test_users_null_plan_wins_a_tie_and_exact_copies_do_not_matter(spark):
    rows = [_sub(1, "u1", None, D(2024, 1, 5), None), _sub(2, "u1", "plan_ultra", D(2024, 1, 5), None),
            _sub(2, "u1", "plan_ultra", D(2024, 1, 5), None)]
    got = staging.stg_users(_df(spark, "raw_user_subscriptions", rows)).filter("user_id = 'u1'").collect()
    assert [r.newest_plan_id for r in got] == ["unknown_plan"]


def test_plans_allow_list_is_exact(spark):
    rows = [("plan_free", "free", Decimal("0"), EXT), ("plan_legacy", "Legacy", Decimal("1"), EXT),
            ("plan_team", None, Decimal("2"), EXT), ("plan_basic", "Basic", Decimal("3"), EXT),
            ("plan_x", "Free ", Decimal("0"), EXT)]
    got = sorted(tuple(r) for r in staging.stg_plans(_df(spark, "raw_plans", rows)).collect())
    assert got == [("plan_basic", "Basic"), ("unknown_plan", "unknown_plan_type")]


def test_models_defaults_and_sentinel(spark):
    rows = [("m1", None, None, None, None, None, 8, EXT)]
    got = {r.id: r for r in staging.stg_models(_df(spark, "raw_models", rows)).collect()}
    m = got["m1"]
    assert (m.provider, m.is_active, m.updated_at) == ("m1", False, EXT)
    assert m.prompt_price_per_1k == Decimal("0.00000") and m.completion_price_per_1k == Decimal("0.00000")
    assert got["unknown_model"].model_sk == "af1ed7eb4e06007870ab6db5d704072c"


def _msg(id_, p, c, err=False, text="a", file=None, conv="c1", model="m", created=D(2024, 1, 2), prompt="q"):
    return (id_, conv, model, p, c, err, prompt, None, text, file, created, EXT)


def test_messages_token_bounds_and_payload_rule(spark):
    rows = [_msg("t1", 0, 5), _msg("t2", 5, -1), _msg("t3", None, 5), _msg("t4", 5, 0),
            _msg("e1", 5, 5, err=True, text="x"), _msg("e2", 5, 5, err=False, text=None),
            _msg("e3", 5, 5, err=None), _msg("e4", 5, 5, err=False, text=""),
            _msg("e5", 5, 5, err=True, text=None), _msg(None, 5, 5)]
    got = {r.id: r for r in staging.stg_messages(_df(spark, "raw_messages", rows)).collect()}
    assert sorted(got) == ["e4", "e5", "t4"]
    assert got["e4"].is_model_answer_text is True


def test_messages_keys_and_imputed_time(spark):
    rows = [_msg("k1", 5, 5, conv=None, model=None, created=None), _msg("k2", 5, 5, conv="Cnv ", model="Aster-1 ")]
    got = {r.id: r for r in staging.stg_messages(_df(spark, "raw_messages", rows)).collect()}
    assert got["k1"].conversation_sk == "d18bd6e68a5a4258bbd61aca2b6ce25e"
    assert got["k1"].model_id == "unknown_model" and got["k1"].created_at == EXT
    assert got["k2"].model_id == "Aster-1 "


def test_app_reviews_latest_valid_rating(spark):
    rows = [(1, "u1", 5, None, "ios", D(2024, 1, 1), EXT), (2, "u1", None, None, "ios", D(2024, 1, 2), EXT),
            (3, "u1", 9, None, "ios", D(2024, 1, 3), EXT),
            (4, None, 4, None, "web", D(2024, 1, 1), EXT), (5, None, 2, None, "web", D(2024, 1, 2), EXT)]
    got = {r.user_sk: r.latest_rating for r in staging.stg_app_reviews(_df(spark, "raw_app_reviews", rows)).collect()}
    assert len(got) == 2
    assert got[staging._md5("u1")] == 3
    assert got["8ae222349ced3bc71a45f20d5caa3830"] == 2


def test_message_reviews_allowed_pairs_only(spark):
    rows = [(1, "m1", "like", "Speed", None, D(2024, 1, 1), EXT), (2, "m1", "dislike", None, None, D(2024, 1, 2), EXT),
            (3, "m2", " like", "Speed", None, D(2024, 1, 1), EXT), (4, None, "like", "Speed", None, D(2024, 1, 1), EXT)]
    got = [tuple(r) for r in staging.stg_message_reviews(_df(spark, "raw_message_reviews", rows)).collect()]
    assert got == [(1, "m1", "like", "Speed")]


def _history(spark):
    rows = [("m", "m", "p", True, D(2024, 1, 1), Decimal("0.005"), Decimal("0.015"), D(2024, 1, 1),
             D(2024, 1, 1), D(2024, 1, 10)),
            ("m", "m2", "p", True, D(2024, 1, 10), Decimal("0.0025"), Decimal("0.01"), D(2024, 1, 10),
             D(2024, 1, 10), None)]
    return spark.createDataFrame(rows, S.MODEL_HISTORY)


def test_price_in_force_and_exact_costs(spark):
    msgs = spark.createDataFrame([
        ("a", "c", "m", 1200, 300, False, True, False, False, True, D(2024, 1, 9, 23, 59, 59), EXT),
        ("b", "c", "m", 1200, 300, False, True, False, False, True, D(2024, 1, 10), EXT),
        ("z", "c", "m", 1200, 300, False, True, False, False, True, D(2023, 12, 31), EXT),
    ], S.STG_MESSAGES)
    conv = spark.createDataFrame([], S.STG_CONVERSATIONS)
    reviews = spark.createDataFrame([], S.STG_MESSAGE_REVIEWS)
    fact = {r.message_id: r for r in marts.fct_messages(msgs, conv, marts.dim_models(_history(spark)), reviews).collect()}
    assert fact["a"].total_cost == Decimal("0.01050000")
    assert (fact["a"].prompt_cost, fact["a"].completion_cost) == (Decimal("0.00600000"), Decimal("0.00450000"))
    assert fact["b"].total_cost == Decimal("0.00600000") and fact["b"].model_sk == "m2"
    assert fact["z"].model_id == "unknown_model" and fact["z"].total_cost == 0 and fact["z"].total_tokens == 1500
    assert fact["z"].model_sk == "af1ed7eb4e06007870ab6db5d704072c"
    assert fact["a"].user_sk is None and fact["a"].date_key == 20240109


def test_cost_keeps_eight_decimals(spark):
    from pyspark.sql import functions as F
    price = F.lit(Decimal("0.00015")).cast("decimal(10,5)")
    got = spark.range(1).select(token_cost(F.lit(7), price).alias("c")).first().c
    assert got == Decimal("0.00000105")


def test_calendar(spark):
    d = {r.date_key: r for r in marts.dim_date(spark).filter("date_key in (20260811, 20210101)").collect()}
    a = d[20260811]
    assert (a.day_of_week_name_short, a.week_of_year, a.week_start_date, a.month_name_short, a.quarter_of_year) == \
        ("Tue", 33, dt.date(2026, 8, 10), "Aug", 3)
    b = d[20210101]
    assert (b.week_of_year, b.week_start_date, b.year_number) == (53, dt.date(2020, 12, 28), 2021)
    assert marts.dim_date(spark).count() == 4018


def test_rollup_agrees_with_the_fixed_reports(spark, sf001):
    from pyspark.sql import functions as F

    from chatcost import queries as Q
    from chatcost.plans import reports
    from chatcost.plans.warehouse import Warehouse
    w = Warehouse(spark, sf001)
    daily = reports.usage_rollup(w.fact, w.dim_date, "day", "model_id")
    fixed = Q.usage_daily_by_model(spark, sf001)
    a = {(r.period_start.strftime("%Y%m%d"), r.model_id): (r.messages, r.total_cost) for r in daily.collect()}
    b = {(str(r.date_key), r.model_id): (r.messages, r.total_cost) for r in fixed.collect()}
    assert a == b
    weekly = reports.usage_rollup(w.fact, w.dim_date, "week", "provider", dim_models=w.dim_models)
    ref = reports.usage_weekly_by_provider(w.fact, w.dim_models)
    assert sorted((r.period_start, r.provider, r.messages, r.total_cost) for r in weekly.collect()) == \
        sorted((r.week_start_date, r.provider, r.messages, r.total_cost) for r in ref.collect())
    quarterly = reports.usage_rollup(w.fact, w.dim_date, "quarter", "plan_type", dim_users=w.dim_users)
    assert quarterly.agg(F.sum("messages")).first()[0] == w.fact.count()


def test_texts_as_digests_keep_the_same_row_and_flags(spark):
    """Copies of one id tied on both times, differing only in their texts."""
    import hashlib

    from chatcost.sources.ingest import land_append_dedup, land_keyed_for_staging

    t = D(2024, 1, 10, 9)

    def msg(id_, prompt, answer, answer_file):
        return (id_, "c1", "gpt-4o", 10, 5, False, prompt, None, answer, answer_file, t, EXT)

    prompts = ["a", "b", "c", "zz", "", None]
    rows = [msg("m1", p, "answer" if i % 2 else None, None if i % 2 else "f.png") for i, p in enumerate(prompts)]
    rows += [msg("m2", None, "x", None), msg("m2", "", "x", None), msg("m3", "same", "y", None)] * 2
    raw = _df(spark, "raw_messages", rows)

    def digest(p):
        return None if p is None else hashlib.md5(p.encode("utf-8")).hexdigest()

    landed = {r.id: r for r in land_append_dedup(raw).collect()}
    top = max((p for p in prompts if p is not None), key=digest)
    assert landed["m1"].user_prompt == top
    assert landed["m2"].user_prompt == ""
    full = {r.id: r for r in staging.stg_messages(land_append_dedup(raw)).collect()}
    slim = {r.id: r for r in staging.stg_messages(land_keyed_for_staging(raw)).collect()}
    assert slim == full
    assert full["m2"].is_user_prompt and full["m1"].is_user_prompt
    assert set(full) == {"m1", "m2", "m3"}


def test_landed_partition_audit_counts_copies_against_landed_rows(spark):
    from chatcost.plans.reports import landed_partition_audit

    def msg(id_, created, ext):
        return (id_, "c1", "gpt-4o", 10, 5, False, "p", None, "a", None, created, ext)

    d1, d2 = D(2024, 1, 1, 8), D(2024, 1, 2, 8)
    rows = [msg("m1", d1, D(2024, 1, 1, 18)), msg("m1", d1, D(2024, 1, 2, 18)),  # re-synced copy
            msg("m1", d2, D(2024, 1, 3, 18)),                                     # moved to a later day
            msg(None, d1, D(2024, 1, 1, 18)), msg(None, d1, D(2024, 1, 1, 18)),   # no id: all kept
            msg("m2", None, D(2024, 1, 4, 18))]                                   # no event time
    got = {r.event_date_key: r for r in landed_partition_audit({"raw_messages": _df(spark, "raw_messages", rows)})
           .collect()}
    assert set(got) == {20240101, 20240102, None}
    assert got[20240101][2:] == (4, 2, 0, 2, D(2024, 1, 1, 18))
    assert got[20240102][2:] == (1, 1, 1, 0, D(2024, 1, 3, 18))
    assert got[None][2:] == (1, 1, 1, 0, D(2024, 1, 4, 18))
