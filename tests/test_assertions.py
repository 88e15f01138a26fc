"""Business assertions, audits and approximate reports on rows worked out by hand. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

from chatcost import schemas as S
from chatcost.plans import checks as K
from chatcost.plans import reports as R
from chatcost.plans.audits import compare_facts

D = dt.datetime
AS_OF = D(2024, 7, 1)
RECENT, OLD = D(2024, 6, 30, 12), D(2024, 6, 29, 23)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_total_cost_may_be_off_by_the_tolerance(spark):
    half = Decimal("0.5")
    fact = _rows(spark, S.FCT_MESSAGES, [
        {"message_id": m, "prompt_cost": half, "completion_cost": half, "total_cost": Decimal(total)}
        for m, total in {"exact": "1", "edge": "1.00001", "over": "1.00001001", "under": "0.9999"}.items()])
    assert _ids(K.assert_total_cost(fact)) == ["over", "under"]


def test_user_times_imputed_from_recent_syncs(spark):
    users = _rows(spark, S.STG_USERS, [
        {"user_id": "imputed", "start_of_newest_plan": RECENT, "_extracted_at": RECENT},
        {"user_id": "own time", "start_of_newest_plan": OLD, "_extracted_at": RECENT},
        {"user_id": "long ago", "start_of_newest_plan": OLD, "_extracted_at": OLD}])
    assert _ids(K.assert_user_time_fallback(users, AS_OF)) == ["imputed"]


def test_token_bounds_need_both_counts(spark):
    messages = _rows(spark, S.RAW["raw_messages"], [
        {"id": i, "prompt_tokens": p, "completion_tokens": c, "_extracted_at": at} for i, p, c, at in [
            ("good", 1, 0, RECENT), ("no prompt", 0, 5, RECENT), ("negative", 5, -1, RECENT),
            ("one missing", 0, None, RECENT), ("long ago", 0, 5, OLD)]])
    assert _ids(K.assert_token_bounds(messages, AS_OF)) == ["negative", "no prompt"]


def test_unknown_model_stays_inactive_and_unnamed(spark):
    for active, provider, wrong in [(False, "unknown_provider", 0), (True, "unknown_provider", 1), (False, "acme", 1)]:
        models = _rows(spark, S.STG_MODELS, [{"id": "unknown_model", "is_active": active, "provider": provider},
                                             {"id": "m1", "is_active": True, "provider": "acme"}])
        assert K.assert_sentinel_integrity(models).count() == wrong


def test_plans_that_start_after_their_end(spark):
    users = _rows(spark, S.STG_USERS, [
        {"user_id": i, "start_of_newest_plan": a, "end_of_newest_plan": b, "_extracted_at": at} for i, a, b, at in [
            ("backwards", RECENT, OLD, RECENT), ("same time", OLD, OLD, RECENT), ("open", RECENT, None, RECENT), ("long ago", RECENT, OLD, OLD)]])
    assert _ids(K.assert_plan_interval(users, AS_OF)) == ["backwards"]


def test_price_history_overlaps_gaps_and_open_versions(spark):
    def version(model, sk, a, b, current=False):
        return {"model_id": model, "model_sk": sk, "valid_from": D(2024, 1, a), "valid_to": D(2024, 1, b), "is_current": current}
    dim = _rows(spark, S.DIM_MODELS, [
        version("fine", "f1", 1, 5), version("fine", "f2", 5, 9, True),
        version("overlap", "o1", 1, 6), version("overlap", "o2", 5, 9, True),
        version("gap", "g1", 1, 4), version("gap", "g2", 5, 9, True),
        version("open", "p1", 1, 5, True), version("open", "p2", 5, 9, True)])
    got = {(r.model_id, r.model_sk, r.next_model_sk, r.problem) for r in K.scd2_interval_audit(dim).collect()}
    assert got == {("overlap", "o1", "o2", "overlap"), ("gap", "g1", "g2", "gap"), ("open", "p1", "p2", "many_current")}


def test_facts_compared_row_by_row(spark):
    base = {"total_tokens": 5, "message_rating": None, "model_id": "m"}
    replay = _rows(spark, S.FCT_MESSAGES, [{"message_id": "same", **base}, {"message_id": "extra", **base},
                                           {"message_id": "late review", **base}])
    full = _rows(spark, S.FCT_MESSAGES, [{"message_id": "same", **base}, {"message_id": "missing", **base},
                                         {"message_id": "late review", **base, "message_rating": "like", "model_id": "n"}])
    assert sorted(tuple(r) for r in compare_facts(replay, full).collect()) == [
        ("extra", "extra", None), ("late review", "different", "model_id,message_rating"), ("missing", "missing", None)]


def test_estimates_stay_near_the_truth(spark):
    """3,000 messages of 1,000 users on one day, of two models, with 1 to 3,000 tokens."""
    fact = spark.range(3000).selectExpr(
        "20240105 AS date_key", "concat('user ', id % 1000) AS user_sk", "concat('model ', id % 2) AS model_id",
        "id + 1 AS total_tokens", "timestamp_ntz'2024-01-05 10:00:00' AS created_at")
    day = R.approx_daily_active_users(fact).first()
    assert day.messages == 3000 and abs(day.approx_active_users - 1000) <= 50
    for r in R.approx_token_quantiles(fact).collect():
        assert r.messages == 1500
        assert abs(r.p50_tokens - 1500) <= 5 and abs(r.p90_tokens - 2700) <= 5 and abs(r.p99_tokens - 2970) <= 5
    months = R.approx_users_by_model_month(fact).collect()
    assert {(r.month_start_date, r.messages) for r in months} == {(dt.date(2024, 1, 1), 1500)}
    assert all(abs(r.approx_users - 500) <= 25 for r in months)
