"""Named jobs over a folder of raw tables.

Every function takes a SparkSession and the folder holding the raw Parquet
tables and returns a DataFrame. Jobs that keep state between runs (stored
history, landed tables, the incremental fact, stream checkpoints) put it in
a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatcost.plans import learners, reports
from chatcost.plans.warehouse import Warehouse
from chatcost.sources.ingest import newest_sync

# Evaluation time of the freshness grades and the "recently synced" scope of
# the business assertions: the midnight after the last sync.
AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


# -- staging -----------------------------------------------------------------
def stg_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's newest valid subscription, plus the unknown user."""
    return _wh(spark, folder).stg_users


def stg_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Plans whose type is allowed, plus the unknown plan."""
    return _wh(spark, folder).stg_plans


def stg_models(spark: SparkSession, folder: str) -> DataFrame:
    """Newest sync of the price list with defaults and version keys, plus the unknown model."""
    return _wh(spark, folder).stg_models


def stg_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Landed conversations with keys and imputed times, plus the unknown conversation."""
    return _wh(spark, folder).stg_conversations


def stg_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid landed messages with keys, modality flags and imputed times."""
    return _wh(spark, folder).stg_messages


def stg_app_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest valid app rating."""
    return _wh(spark, folder).stg_app_reviews


def stg_message_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's latest review with an allowed rating and category."""
    return _wh(spark, folder).stg_message_reviews


def staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """The staging models as views over the raw tables as they are now, with the number of rows each shows."""
    from chatcost.plans import views
    return views.staging_views(spark, folder)


def dim_models(spark: SparkSession, folder: str) -> DataFrame:
    """One row per price version with a current flag and closed intervals."""
    return _wh(spark, folder).dim_models


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with their newest plan type and latest app rating."""
    return _wh(spark, folder).dim_users


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension."""
    return _wh(spark, folder).dim_date


# -- reports -------------------------------------------------------------------
def usage_daily_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """What each model cost per day, at the price in force when each message was sent."""
    return reports.usage_daily_by_model(_wh(spark, folder).priced_messages)


def usage_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Usage per calendar day, week, month and quarter, in total and per model, quiet periods included."""
    w = _wh(spark, folder)
    return reports.usage_calendar_rollup(w.fact, w.dim_date)


def usage_by_plan_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly usage by the user's newest plan type."""
    w = _wh(spark, folder)
    return reports.usage_by_plan_tier(w.fact, w.dim_users)


def usage_weekly_by_provider(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly usage per model provider."""
    w = _wh(spark, folder)
    return reports.usage_weekly_by_provider(w.fact, w.dim_models)


def usage_quarterly_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly usage per billed model id."""
    return reports.usage_quarterly_by_model(_wh(spark, folder).priced_messages)


def usage_by_plan_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly usage by the plan each user held when the message was sent."""
    w = _wh(spark, folder)
    return reports.usage_by_plan_in_force(w.fact, w.raw["raw_user_subscriptions"])


def cost_per_user_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's monthly messages, conversations, tokens and cost."""
    return reports.cost_per_user_month(_wh(spark, folder).fact)


def top_users_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred users with the highest total cost."""
    w = _wh(spark, folder)
    return reports.top_users_by_cost(w.fact, w.dim_users)


def conversation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per conversation: size, span, tokens, cost, errors and reviews."""
    return reports.conversation_summary(_wh(spark, folder).fact)


def model_error_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily failed-call rate per model id as the client named it."""
    return reports.model_error_rate_daily(_wh(spark, folder).stg_messages)


def modality_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of messages by input and output modality."""
    return reports.modality_mix_daily(_wh(spark, folder).priced_messages)


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily active users, messages and conversations."""
    return reports.daily_active_users(_wh(spark, folder).fact)


def monthly_active_users_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly active users per newest plan type."""
    w = _wh(spark, folder)
    return reports.monthly_active_users_by_plan(w.fact, w.dim_users)


def plan_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly plan-to-plan moves from the subscription history."""
    return reports.plan_transitions(_wh(spark, folder).raw["raw_user_subscriptions"])


def review_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's messages with a valid review."""
    return reports.review_coverage_daily(_wh(spark, folder).fact)


def review_summary_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative reviews per billed model and category."""
    return reports.review_summary_by_model(_wh(spark, folder).fact)


def app_rating_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Users, rated users and average latest rating per newest plan type."""
    return reports.app_rating_by_plan(_wh(spark, folder).dim_users)


def price_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Billed cost versus the cost at current prices, per model."""
    w = _wh(spark, folder)
    return reports.price_change_impact(w.fact, w.dim_models)


def model_version_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage billed under each price version."""
    w = _wh(spark, folder)
    return reports.model_version_usage(w.fact, w.dim_models)


def unpriced_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages billed at zero for lack of a price version, by the model id they named."""
    w = _wh(spark, folder)
    return reports.unpriced_messages(w.fact, w.stg_messages)


def sentinel_usage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that fell back to an unknown member or have no user key."""
    return reports.sentinel_usage_audit(_wh(spark, folder).fact)


def cost_anomaly_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Days where a model's cost is over three standard deviations off its previous 28 days."""
    return reports.cost_anomaly_daily(_wh(spark, folder).priced_messages)


def daily_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day straight-line cost forecast per model."""
    return reports.daily_cost_forecast(_wh(spark, folder).priced_messages)


def study_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each learner's study sessions across conversations: when, how much and at what cost."""
    return reports.study_sessions(_wh(spark, folder).fact)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of learners by the month of their first message."""
    return reports.retention_cohorts(_wh(spark, folder).fact)


def learner_lifetime_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How long learners stay before they stop, recent learners counted as unfinished."""
    return learners.learner_lifetime_curve(_wh(spark, folder).fact)


def free_tier_cap_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What monthly token caps on the free plan would have blocked."""
    wh = _wh(spark, folder)
    return learners.free_tier_cap_impact(wh.fact, wh.raw["raw_user_subscriptions"])


def model_switch_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What each model's messages would have cost on the other models available at the time."""
    wh = _wh(spark, folder)
    return learners.model_switch_costs(wh.priced_messages, wh.dim_models)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated daily active users."""
    return reports.approx_daily_active_users(_wh(spark, folder).fact)


def approx_token_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated token quantiles per model id."""
    return reports.approx_token_quantiles(_wh(spark, folder).priced_messages)


def approx_users_by_model_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per model id and month."""
    return reports.approx_users_by_model_month(_wh(spark, folder).fact)


def review_latency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Days from message to latest valid review."""
    from chatcost.plans.staging import latest_message_reviews
    w = _wh(spark, folder)
    return reports.review_latency_profile(latest_message_reviews(w.raw["raw_message_reviews"]), w.stg_messages)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sync delay distribution per event table."""
    w = _wh(spark, folder)
    return reports.late_arrival_profile({
        "raw_user_subscriptions": (w.raw["raw_user_subscriptions"], "start_time"),
        "raw_conversations": (w.raw["raw_conversations"], "created_at"),
        "raw_messages": (w.raw["raw_messages"], "created_at"),
        "raw_app_reviews": (w.raw["raw_app_reviews"], "created_at"),
        "raw_message_reviews": (w.raw["raw_message_reviews"], "created_at"),
    })



def landed_partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed event table and event day: synced copies, landed rows and ids, newest sync."""
    raw = _wh(spark, folder).raw
    return reports.landed_partition_audit({t: raw[t] for t in ("raw_messages", "raw_conversations",
                                                              "raw_message_reviews")})


# -- checks and audits ---------------------------------------------------------------
def _checks():
    from chatcost.plans import checks
    return checks


def source_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Graded not-null, unique and allowed-value checks on the raw tables' ids."""
    from chatcost.operators.quality import grade_checks
    return grade_checks(spark, _checks().source_check_list(_wh(spark, folder).raw))


def _mart_view(w: Warehouse):
    w.fct_messages = w.fact
    return w


def _assertion(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        w = _wh(spark, folder)
        return _checks().assertion_frames(w, w.raw, AS_OF)[name][1]
    run.__name__ = name
    run.__doc__ = f"Offending rows of the business assertion {name}."
    return run


assert_total_cost = _assertion("assert_total_cost")
assert_total_tokens = _assertion("assert_total_tokens")
assert_message_order = _assertion("assert_message_order")
assert_conversation_time_fallback = _assertion("assert_conversation_time_fallback")
assert_message_time_fallback = _assertion("assert_message_time_fallback")
assert_model_time_fallback = _assertion("assert_model_time_fallback")
assert_user_time_fallback = _assertion("assert_user_time_fallback")
assert_token_bounds = _assertion("assert_token_bounds")
assert_price_range = _assertion("assert_price_range")
assert_sentinel_integrity = _assertion("assert_sentinel_integrity")
assert_plan_interval = _assertion("assert_plan_interval")


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Staleness grade of each synced raw table."""
    from chatcost import constants as C
    from chatcost.operators.quality import source_freshness as fresh
    w = _wh(spark, folder)
    return fresh({t: w.raw[t] for t in C.FRESHNESS_LIMITS}, C.FRESHNESS_LIMITS, AS_OF)


def duplicate_raw_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Id values held by more than one row of each raw table."""
    return _checks().duplicate_raw_ids(_wh(spark, folder).raw)


def fact_rowcount_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows versus staged messages."""
    w = _wh(spark, folder)
    return _checks().fact_rowcount_parity(w.fact, w.stg_messages)


def scd2_interval_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Overlaps, gaps and multiple open versions in the price history."""
    return _checks().scd2_interval_audit(_wh(spark, folder).dim_models)


# -- stateful builds -------------------------------------------------------------------
INCREMENTAL_TARGET_BEFORE = dt.datetime(2024, 6, 20)
SPAN_FIRST = dt.date(2024, 1, 1)
SPAN_LAST = dt.date(2024, 6, 30)


def _build():
    from chatcost.plans import build
    return build


def prepare_incremental_target(spark: SparkSession, store, folder: str) -> None:
    """Store the fact and price history as built from the rows synced before the target cut."""
    from chatcost.sources.raw import RawTables
    b = _build()
    raw = RawTables(spark, folder, before=INCREMENTAL_TARGET_BEFORE)
    history = b.apply_model_syncs(store, b.HISTORY, raw["raw_models"])
    b.full_refresh_fact(store, b.FactInputs(raw, history))


def run_incremental(spark: SparkSession, store, folder: str) -> DataFrame:
    """One incremental fact run over all current rows, against a stored target."""
    from chatcost.sources.raw import RawTables
    b = _build()
    raw = RawTables(spark, folder)
    b.incremental_fact_run(store, raw, lambda: b.apply_model_syncs(store, b.HISTORY, raw["raw_models"]))
    return store.read(b.FACT)


def review_dislike_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each unreviewed message would be disliked, from a model trained on reviewed ones."""
    from chatcost.plans.classifier import score_unreviewed
    return score_unreviewed(_wh(spark, folder).fact)
