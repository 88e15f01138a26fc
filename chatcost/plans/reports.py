"""Usage and cost reports over the star schema.

All are grouped aggregates (partial aggregation before the shuffle, so a hot
group is combined map-side) or small windows over per-model daily series.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatcost import constants as C
from chatcost.functions.costs import token_cost
from chatcost.functions.dates import date_key, month_start, seconds_between, week_start, whole_days_between
from chatcost.operators.dedup import latest_per_key
from chatcost.plans.marts import UNKNOWN_CONVERSATION_SK, UNKNOWN_MODEL_SK, UNKNOWN_USER_SK
from chatcost.functions.keys import surrogate_key
from chatcost.plans.staging import subscription_start, valid_subscriptions
from chatcost.sources.ingest import land_append_dedup

SUM_COST = "decimal(30,8)"


def _count_true(col: str):
    return F.count(F.when(F.col(col), 1)).cast("bigint")


def _real_user():
    return F.col("user_sk").isNotNull() & (F.col("user_sk") != F.lit(UNKNOWN_USER_SK))


def usage_daily_by_model(fact: DataFrame) -> DataFrame:
    """Messages, tokens and exact cost per day and model id."""
    return (fact.groupBy("date_key", "model_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("prompt_tokens").cast("bigint").alias("prompt_tokens"),
                 F.sum("completion_tokens").cast("bigint").alias("completion_tokens"),
                 F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                 F.sum("total_cost").cast(SUM_COST).alias("total_cost")))


def _with_plan_type(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    users = dim_users.select(F.col("user_sk").alias("__u_sk"), F.col("newest_plan_type").alias("plan_type"))
    return fact.join(users, F.col("user_sk") == F.col("__u_sk"), "left")


def usage_by_plan_tier(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Monthly messages, active users, tokens and cost by the user's newest plan type."""
    x = _with_plan_type(fact, dim_users).withColumn("month_start_date", month_start("created_at"))
    return (x.groupBy("month_start_date", "plan_type")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("user_sk").alias("active_users"),
                 F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                 F.sum("total_cost").cast(SUM_COST).alias("total_cost")))


def usage_weekly_by_provider(fact: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Weekly messages, errors, tokens and cost per provider of the billed version."""
    prov = F.broadcast(dim_models.select(F.col("model_sk").alias("__m_sk"), "provider"))
    x = (fact.join(prov, F.col("model_sk") == F.col("__m_sk"), "left")
         .withColumn("provider", F.when(F.col("model_sk") == F.lit(UNKNOWN_MODEL_SK), F.lit(C.UNKNOWN_PROVIDER))
                     .otherwise(F.col("provider")))
         .withColumn("week_start_date", week_start("created_at")))
    return (x.groupBy("week_start_date", "provider")
            .agg(F.count(F.lit(1)).alias("messages"),
                 _count_true("is_error").alias("error_messages"),
                 F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                 F.sum("total_cost").cast(SUM_COST).alias("total_cost")))


def usage_quarterly_by_model(fact: DataFrame) -> DataFrame:
    """Quarterly messages, conversations, tokens and cost per billed model id."""
    x = fact.withColumn("year_number", F.year("created_at")).withColumn("quarter_of_year", F.quarter("created_at"))
    return (x.groupBy("year_number", "quarter_of_year", "model_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("conversation_sk").alias("conversations"),
                 F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                 F.sum("total_cost").cast(SUM_COST).alias("total_cost")))


def plan_periods(raw_user_subscriptions: DataFrame) -> DataFrame:
    """Valid subscription periods keyed like the fact's user key."""
    return valid_subscriptions(raw_user_subscriptions).select(
        surrogate_key("user_id").alias("__p_user_sk"),
        F.coalesce(F.col("plan_id"), F.lit(C.UNKNOWN_PLAN)).alias("__p_plan"),
        F.col("plan_id").alias("__p_plan_raw"),
        F.col("id").alias("__p_id"),
        subscription_start().alias("__p_start"),
        F.col("end_time").alias("__p_end"))


def disjoint_plan_periods(raw_user_subscriptions: DataFrame) -> DataFrame:
    """Each user's plan at any time: periods that don't overlap, each with the newest subscription in force.

    A user's subscriptions are cut at all their starts and ends, and the newest one that covers a piece names its plan.
    """
    periods = plan_periods(raw_user_subscriptions)
    cuts = periods.select("__p_user_sk", F.explode(F.array("__p_start", "__p_end")).alias("plan_from")).where("plan_from is not null").distinct()
    cuts = cuts.withColumn("plan_until", F.lead("plan_from").over(Window.partitionBy("__p_user_sk").orderBy("plan_from")))
    covered = (F.col("__p_start") <= F.col("plan_from")) & (F.col("__p_end").isNull() | (F.col("plan_from") < F.col("__p_end")))
    pieces = latest_per_key(cuts.join(periods, "__p_user_sk").where(covered), ["__p_user_sk", "plan_from"], [
        F.col("__p_start").desc(), F.col("__p_plan_raw").desc_nulls_first(), F.col("__p_id").desc_nulls_last()])
    return pieces.select("__p_user_sk", "plan_from", "plan_until", "__p_plan")


def in_plan_periods(fact: DataFrame, raw_user_subscriptions: DataFrame) -> DataFrame:
    """Fact rows with ``plan_id``, the plan that their user held when they were sent ('no_plan' if none)."""
    inside = ((F.col("user_sk") == F.col("__p_user_sk")) & (F.col("plan_from") <= F.col("created_at"))
              & (F.col("plan_until").isNull() | (F.col("created_at") < F.col("plan_until"))))
    x = fact.join(disjoint_plan_periods(raw_user_subscriptions), inside, "left")
    return x.select(*fact.columns, F.coalesce("__p_plan", F.lit("no_plan")).alias("plan_id"))


def usage_by_plan_in_force(fact: DataFrame, raw_user_subscriptions: DataFrame) -> DataFrame:
    """Monthly usage by the plan each user held when the message was sent."""
    x = in_plan_periods(fact.select("user_sk", "created_at", "total_cost"), raw_user_subscriptions)
    return (x.groupBy(month_start("created_at").alias("month_start_date"), "plan_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("user_sk").alias("users"),
                 F.sum("total_cost").cast(SUM_COST).alias("total_cost")))


def cost_per_user_month(fact: DataFrame) -> DataFrame:
    """Each user's monthly messages, conversations, tokens and cost."""
    x = fact.filter(F.col("user_sk").isNotNull())
    return (x.groupBy("user_sk", month_start("created_at").alias("month_start_date"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("conversation_sk").alias("conversations"),
                 F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                 F.sum("total_cost").cast(SUM_COST).alias("total_cost")))


def top_users_by_cost(fact: DataFrame, dim_users: DataFrame, n: int = 100) -> DataFrame:
    """The n users with the highest total cost (ties by user key).

    Per-user totals are aggregated first; the global top-n is a
    TakeOrderedAndProject, which keeps only n rows per task.
    """
    per_user = (fact.filter(_real_user()).groupBy("user_sk")
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.sum("total_cost").cast(SUM_COST).alias("total_cost")))
    users = dim_users.select(F.col("user_sk").alias("__u_sk"), "user_id")
    x = per_user.join(users, F.col("user_sk") == F.col("__u_sk"), "inner")
    top = x.orderBy(F.col("total_cost").desc(), F.col("user_sk").asc()).limit(n)
    w = Window.orderBy(F.col("total_cost").desc(), F.col("user_sk").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_sk", "user_id",
                      "messages", "total_cost")


def conversation_summary(fact: DataFrame) -> DataFrame:
    """Per conversation: size, time span, tokens, cost, errors and reviews."""
    x = (fact.groupBy("conversation_sk")
         .agg(F.first("user_sk", ignorenulls=True).alias("user_sk"),
              F.count(F.lit(1)).alias("messages"),
              F.min("created_at").alias("first_message_at"),
              F.max("created_at").alias("last_message_at"),
              F.sum("total_tokens").cast("bigint").alias("total_tokens"),
              F.sum("total_cost").cast(SUM_COST).alias("total_cost"),
              _count_true("is_error").alias("error_messages"),
              F.count("message_rating").cast("bigint").alias("reviewed_messages")))
    return x.select("conversation_sk", "user_sk", "messages", "first_message_at", "last_message_at",
                    seconds_between("first_message_at", "last_message_at").alias("duration_seconds"),
                    "total_tokens", "total_cost", "error_messages", "reviewed_messages")


def model_error_rate_daily(stg_messages: DataFrame) -> DataFrame:
    """Daily failed-call rate per model id as the client named it."""
    x = (stg_messages.groupBy(date_key("created_at").alias("date_key"), "model_id")
         .agg(F.count(F.lit(1)).alias("messages"), _count_true("is_error").alias("errors")))
    return x.withColumn("error_rate", (F.col("errors") / F.col("messages")).cast("double"))


def modality_mix_daily(fact: DataFrame) -> DataFrame:
    """Daily counts of messages by input and output modality."""
    return (fact.groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("messages"),
                 _count_true("is_user_prompt").alias("with_prompt_text"),
                 _count_true("is_user_uploaded_file").alias("with_uploaded_file"),
                 _count_true("is_model_answer_file").alias("with_answer_file"),
                 _count_true("is_model_answer_text").alias("with_answer_text"),
                 F.count(F.when(F.col("is_user_uploaded_file") & ~F.col("is_user_prompt"), 1))
                 .cast("bigint").alias("file_only_prompts")))


def daily_active_users(fact: DataFrame) -> DataFrame:
    """Daily active users (real users only), messages and conversations."""
    return (fact.groupBy("date_key")
            .agg(F.countDistinct(F.when(_real_user(), F.col("user_sk"))).alias("active_users"),
                 F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("conversation_sk").alias("conversations")))


def monthly_active_users_by_plan(fact: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Monthly active users per newest plan type."""
    users = (fact.filter(_real_user())
             .select("user_sk", month_start("created_at").alias("month_start_date")).distinct())
    x = _with_plan_type(users, dim_users)
    return x.groupBy("month_start_date", "plan_type").agg(F.count(F.lit(1)).alias("active_users"))


def plan_transitions(raw_user_subscriptions: DataFrame) -> DataFrame:
    """Monthly counts of users moving between plans, from the subscription history."""
    subs = (valid_subscriptions(raw_user_subscriptions).distinct()
            .select("user_id", "id", "plan_id",
                    F.coalesce(F.col("plan_id"), F.lit(C.UNKNOWN_PLAN)).alias("plan"),
                    subscription_start().alias("start")))
    w = Window.partitionBy("user_id").orderBy(F.col("start"), F.col("plan_id").asc_nulls_last(), F.col("id"))
    x = subs.withColumn("from_plan", F.lag("plan").over(w))
    x = x.filter(F.col("from_plan").isNotNull() & (F.col("from_plan") != F.col("plan")))
    return (x.groupBy(month_start("start").alias("month_start_date"), "from_plan", F.col("plan").alias("to_plan"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("user_id").alias("users")))


def review_coverage_daily(fact: DataFrame) -> DataFrame:
    """Share of each day's messages that received a valid review."""
    x = fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("messages"),
                                     F.count("message_rating").cast("bigint").alias("reviewed_messages"))
    return x.withColumn("coverage", (F.col("reviewed_messages") / F.col("messages")).cast("double"))


def review_summary_by_model(fact: DataFrame) -> DataFrame:
    """Positive and negative review counts per billed model and category."""
    x = (fact.filter(F.col("message_rating").isNotNull())
         .groupBy("model_id", "message_review_category")
         .agg(F.count(F.lit(1)).alias("reviews"),
              F.count(F.when(F.col("message_rating").isin(C.POSITIVE_RATINGS), 1)).cast("bigint").alias("positive"),
              F.count(F.when(F.col("message_rating").isin(C.NEGATIVE_RATINGS), 1)).cast("bigint").alias("negative")))
    return x.withColumn("positive_share", (F.col("positive") / F.col("reviews")).cast("double"))


def app_rating_by_plan(dim_users: DataFrame) -> DataFrame:
    """Users, rated users and average latest app rating per newest plan type."""
    return (dim_users.groupBy("newest_plan_type")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count("latest_rating").cast("bigint").alias("rated_users"),
                 F.avg("latest_rating").cast("double").alias("avg_rating")))


def price_change_impact(fact: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Per model: billed cost versus the cost at the current price of the model."""
    current = F.broadcast(dim_models.filter(F.col("is_current"))
                          .select(F.col("model_id").alias("__c_model_id"),
                                  F.col("prompt_price_per_1k").alias("__c_p"),
                                  F.col("completion_price_per_1k").alias("__c_c")))
    x = fact.filter(F.col("model_id") != F.lit(C.UNKNOWN_MODEL))
    x = x.join(current, F.col("model_id") == F.col("__c_model_id"), "left")
    at_current = F.when(F.col("__c_model_id").isNotNull(),
                        token_cost("prompt_tokens", "__c_p") + token_cost("completion_tokens", "__c_c"))
    x = (x.groupBy("model_id")
         .agg(F.count(F.lit(1)).alias("messages"),
              F.sum("total_cost").cast(SUM_COST).alias("actual_cost"),
              F.sum(at_current).cast("decimal(38,8)").alias("current_price_cost"),
              F.max(F.col("__c_model_id").isNotNull().cast("int")).alias("__has_current")))
    x = x.withColumn("current_price_cost",
                     F.when(F.col("__has_current") == 1, F.col("current_price_cost")))
    # Subtract at decimal(36,8) so the result keeps all 8 decimals (a (38,8)
    # operand would force Spark to drop scale).
    diff = F.col("current_price_cost").cast("decimal(36,8)") - F.col("actual_cost").cast("decimal(36,8)")
    return x.select("model_id", "messages", "actual_cost", "current_price_cost",
                    diff.cast("decimal(38,8)").alias("difference"))


def model_version_usage(fact: DataFrame, dim_models: DataFrame) -> DataFrame:
    """Messages, tokens and cost billed under each price version (every version listed)."""
    per_version = (fact.groupBy("model_sk")
                   .agg(F.count(F.lit(1)).alias("messages"),
                        F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                        F.sum("total_cost").cast(SUM_COST).alias("total_cost")))
    per_version = per_version.withColumnRenamed("model_sk", "__f_sk")
    x = dim_models.select("model_sk", "model_id", "valid_from", "valid_to").join(
        per_version, F.col("model_sk") == F.col("__f_sk"), "left")
    return x.select("model_sk", "model_id", "valid_from", "valid_to",
                    F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                    F.coalesce("total_tokens", F.lit(0)).cast("bigint").alias("total_tokens"),
                    F.coalesce("total_cost", F.lit(0)).cast(SUM_COST).alias("total_cost"))


def unpriced_messages(fact: DataFrame, stg_messages: DataFrame) -> DataFrame:
    """Messages billed at zero because no price version was in force, by the id they named."""
    x = fact.filter(F.col("model_sk") == F.lit(UNKNOWN_MODEL_SK)).select("message_id", "date_key", "total_tokens")
    named = stg_messages.select(F.col("id").alias("__s_id"), F.col("model_id").alias("source_model_id"))
    x = x.join(named, F.col("message_id") == F.col("__s_id"), "left")
    return (x.groupBy("date_key", "source_model_id")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("total_tokens").cast("bigint").alias("tokens")))


def sentinel_usage_audit(fact: DataFrame) -> DataFrame:
    """Fact rows that fell back to an unknown member or carry no user key (four rows)."""
    def part(cond):
        return (F.count(F.when(cond, 1)).cast("bigint"),
                F.coalesce(F.sum(F.when(cond, F.col("total_tokens"))), F.lit(0)).cast("bigint"))
    conds = {
        C.UNKNOWN_CONVERSATION: F.col("conversation_sk") == F.lit(UNKNOWN_CONVERSATION_SK),
        C.UNKNOWN_USER: F.col("user_sk") == F.lit(UNKNOWN_USER_SK),
        C.UNKNOWN_MODEL: F.col("model_sk") == F.lit(UNKNOWN_MODEL_SK),
        "no_user": F.col("user_sk").isNull(),
    }
    aggs = []
    for i, cond in enumerate(conds.values()):
        m, t = part(cond)
        aggs += [m.alias(f"m{i}"), t.alias(f"t{i}")]
    one = fact.agg(*aggs)
    stack = ", ".join(f"'{name}', m{i}, t{i}" for i, name in enumerate(conds))
    return one.selectExpr(f"stack({len(conds)}, {stack}) as (sentinel, messages, total_tokens)")


def daily_cost_series(fact: DataFrame, exclude_unknown: bool = False) -> DataFrame:
    """Daily cost per model id as a double, zero on idle days between its first and last day.

    The calendar of each model is generated from its own first and last day
    (one row per model-day), then left-joined to the daily sums.
    """
    x = fact
    if exclude_unknown:
        x = x.filter(F.col("model_id") != F.lit(C.UNKNOWN_MODEL))
    daily = (x.groupBy("model_id", F.to_date("created_at").alias("day"))
             .agg(F.sum("total_cost").alias("cost")))
    span = daily.groupBy("model_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    days = span.select("model_id", "first_day", "last_day",
                       F.explode(F.sequence("first_day", "last_day")).alias("day"))
    series = days.join(daily, ["model_id", "day"], "left")
    return series.select("model_id", "day", "first_day", "last_day",
                         F.datediff("day", "first_day").alias("t"),
                         F.coalesce(F.col("cost").cast("double"), F.lit(0.0)).alias("daily_cost"))


def cost_anomaly_daily(fact: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days where a model's cost is more than three standard deviations off its previous 28 days."""
    s = daily_cost_series(fact)
    w = Window.partitionBy("model_id").orderBy("t").rowsBetween(-window_days, -1)
    s = (s.withColumn("baseline_mean", F.avg("daily_cost").over(w))
         .withColumn("baseline_stddev", F.stddev_pop("daily_cost").over(w)))
    s = s.filter(F.col("t") >= window_days)
    s = s.withColumn("z_score", F.when(F.col("baseline_stddev") != 0,
                                       (F.col("daily_cost") - F.col("baseline_mean")) / F.col("baseline_stddev")))
    s = s.filter(F.abs(F.col("z_score")) > threshold)
    return s.select("model_id", date_key("day").alias("date_key"), "daily_cost", "baseline_mean",
                    "baseline_stddev", "z_score")


def daily_cost_forecast(fact: DataFrame, horizon: int = 7, min_days: int = 28) -> DataFrame:
    """Least-squares straight line through each model's daily cost, forecast for seven days."""
    s = daily_cost_series(fact, exclude_unknown=True)
    fit = (s.groupBy("model_id", "last_day")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("daily_cost").alias("sy"),
                F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("daily_cost")).alias("sty"))
           .filter(F.col("n") >= min_days))
    n, st, sy, stt, sty = (F.col(c).cast("double") for c in ("n", "st", "sy", "stt", "sty"))
    slope = (n * sty - st * sy) / (n * stt - st * st)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (sy - F.col("slope") * st) / n)
    out = fit.select("model_id", "last_day", "n", "intercept", "slope",
                     F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"))
    t = F.col("n") - 1 + F.col("ahead")
    return out.select("model_id", date_key(F.date_add("last_day", F.col("ahead"))).alias("date_key"),
                      "intercept", "slope", (F.col("intercept") + F.col("slope") * t).alias("forecast_cost"))


def approx_daily_active_users(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct real users per day (HyperLogLog++), exact message counts."""
    return (fact.groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct(F.when(_real_user(), F.col("user_sk")), rsd).cast("bigint")
                 .alias("approx_active_users")))


def approx_token_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of tokens per message for each model id."""
    x = (fact.groupBy("model_id")
         .agg(F.count(F.lit(1)).alias("messages"),
              F.percentile_approx("total_tokens", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return x.select("model_id", "messages", F.col("q")[0].cast("bigint").alias("p50_tokens"),
                    F.col("q")[1].cast("bigint").alias("p90_tokens"), F.col("q")[2].cast("bigint").alias("p99_tokens"))


def approx_users_by_model_month(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per model id and month, exact message counts."""
    return (fact.groupBy(month_start("created_at").alias("month_start_date"), "model_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.approx_count_distinct("user_sk", rsd).cast("bigint").alias("approx_users")))


def review_latency_profile(latest_reviews: DataFrame, stg_messages: DataFrame,
                           lookback_days: int = C.LOOKBACK_DAYS) -> DataFrame:
    """Days from a message to its latest valid review, and which fall outside the lookback."""
    msgs = stg_messages.select(F.col("id").alias("__m_id"), F.col("created_at").alias("__m_created"))
    x = latest_reviews.join(msgs, F.col("message_id") == F.col("__m_id"), "inner")
    x = x.withColumn("latency_days", whole_days_between("__m_created", "review_time"))
    return (x.groupBy("latency_days").agg(F.count(F.lit(1)).alias("reviews"))
            .withColumn("beyond_lookback", F.col("latency_days") >= lookback_days))


def late_arrival_profile(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Sync delay in whole days per event table; ``tables`` maps name to (rows, event column)."""
    parts = []
    for name, (df, event_col) in tables.items():
        parts.append(df.filter(F.col(event_col).isNotNull())
                     .select(F.lit(name).alias("table_name"),
                             whole_days_between(event_col, "_extracted_at").alias("lag_days")))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    x = allrows.groupBy("table_name", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("table_name")
    return x.withColumn("rows_over_3_days",
                        F.sum(F.when(F.col("lag_days") >= 3, F.col("rows")).otherwise(0)).over(w).cast("bigint"))


# Calendar column that starts each reporting grain.
GRAINS = {"day": "date_day", "week": "week_start_date", "month": "month_start_date",
          "quarter": "quarter_start_date"}


def usage_rollup(fact: DataFrame, dim_date: DataFrame, grain: str, by: str,
                 dim_users: DataFrame | None = None, dim_models: DataFrame | None = None) -> DataFrame:
    """Messages, users, tokens and exact cost per calendar grain and one breakdown.

    ``grain`` is day, week, month or quarter, read from the calendar through
    the date key; ``by`` is model_id, provider (of the billed version) or
    plan_type (the user's newest plan).
    """
    from chatcost.operators.joins import calendar_join
    cal = dim_date.withColumn("quarter_start_date", F.trunc("date_day", "quarter"))
    x = calendar_join(fact, cal, "created_at", [GRAINS[grain]]).withColumnRenamed(GRAINS[grain], "period_start")
    if by == "provider":
        prov = F.broadcast(dim_models.select(F.col("model_sk").alias("__m_sk"), "provider"))
        x = x.join(prov, F.col("model_sk") == F.col("__m_sk"), "left").withColumn(
            "provider", F.when(F.col("model_sk") == F.lit(UNKNOWN_MODEL_SK), F.lit(C.UNKNOWN_PROVIDER))
            .otherwise(F.col("provider")))
    elif by == "plan_type":
        x = _with_plan_type(x, dim_users)
    elif by != "model_id":
        raise ValueError(f"unknown breakdown {by}")
    return (x.groupBy("period_start", by)
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("user_sk").alias("users"),
                 F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                 F.sum("total_cost").cast(SUM_COST).alias("total_cost")))


def usage_calendar_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Messages, users, tokens and cost per calendar period of each grain: a total row and a row per model.

    Total rows (model_id NULL) cover every period from the first to the last fact day, quiet ones with zeros.
    Usage is summed per day, model and user first, so periods are counted over few rows.
    """
    calendar = dim_date.select("date_key", "date_day")
    user = F.when(_real_user(), F.col("user_sk")).alias("user_sk")
    days = (fact.join(F.broadcast(calendar), "date_key").groupBy("date_day", "model_id", user)
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("total_tokens").alias("total_tokens"),
                 F.sum("total_cost").alias("total_cost")))
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), (F.col("date_day") if g == "day" else F.trunc("date_day", g)).alias("period_start_date"))
                                  for g in GRAINS])).alias("p")
    both = F.explode(F.array(F.struct(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("model_id")),
                             F.struct(F.lit(False).alias("is_total"), F.col("model_id")))).alias("m")
    sums = (days.select("date_day", both, "user_sk", "messages", "total_tokens", "total_cost")
            .select(periods, "m", "user_sk", "messages", "total_tokens", "total_cost")
            .groupBy("p", "m", "user_sk").agg(*[F.sum(c).alias(c) for c in ("messages", "total_tokens", "total_cost")])
            .groupBy("p", "m").agg(F.sum("messages").alias("messages"), F.count("user_sk").alias("active_users"),
                                   F.sum("total_tokens").alias("total_tokens"), F.sum("total_cost").alias("total_cost"))
            .select("p.*", "m.*", "messages", "active_users", "total_tokens", "total_cost"))
    span = fact.join(F.broadcast(calendar), "date_key").agg(F.min("date_day").alias("first"), F.max("date_day").alias("last"))
    spine = calendar.join(F.broadcast(span), F.col("date_day").between(F.col("first"), F.col("last"))).select(periods).distinct().select("p.*")
    keys = ["grain", "period_start_date"]
    totals = spine.join(sums.where("is_total").drop("is_total"), keys, "left")
    rows = totals.unionByName(sums.where("not is_total").drop("is_total"))
    zero = F.lit(0)
    return rows.select(*keys, "model_id", F.coalesce("messages", zero).cast("bigint").alias("messages"),
                       F.coalesce("active_users", zero).cast("bigint").alias("active_users"),
                       F.coalesce("total_tokens", zero).cast("bigint").alias("total_tokens"),
                       F.coalesce(F.col("total_cost").cast(SUM_COST), zero.cast(SUM_COST)).alias("total_cost"))


def landed_partition_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per event table and event day: synced copies against what landing keeps.

    ``synced_rows`` counts every synced copy dated on the day, ``landed_rows``
    the rows landing keeps there, split into ``landed_ids`` and
    ``landed_without_id``, and ``newest_sync`` is the latest extraction among
    them. A day whose synced copies far outnumber its landed rows is being
    re-synced heavily; a recent ``newest_sync`` on an old day is a late sync.

    Which tied copy landing keeps does not move it to another day, so landing
    runs on the id and the two times only. Both sides are unioned and counted
    in one partial aggregation, without a join.
    """
    parts = []
    for name, df in tables.items():
        slim = df.select(F.col("id").cast("string").alias("id"), "created_at", "_extracted_at")
        landed = land_append_dedup(slim)
        parts.append(slim.select(F.lit(name).alias("table_name"), date_key(F.col("created_at")).alias("day"),
                                 F.lit(1).alias("synced"), F.lit(0).alias("kept"), F.lit(None).cast("string").alias("id"),
                                 F.lit(None).cast("timestamp_ntz").alias("ext")))
        parts.append(landed.select(F.lit(name).alias("table_name"), date_key(F.col("created_at")).alias("day"),
                                   F.lit(0).alias("synced"), F.lit(1).alias("kept"), F.col("id"),
                                   F.col("_extracted_at").alias("ext")))
    rows = reduce(DataFrame.unionByName, parts)
    return rows.groupBy("table_name", F.col("day").alias("event_date_key")).agg(
        F.sum("synced").cast("long").alias("synced_rows"),
        F.sum("kept").cast("long").alias("landed_rows"),
        F.count("id").alias("landed_ids"),
        F.sum(F.when((F.col("kept") == 1) & F.col("id").isNull(), 1).otherwise(0)).cast("long")
        .alias("landed_without_id"),
        F.max("ext").alias("newest_sync"))


# -- learners ----------------------------------------------------------------------
def study_sessions(fact: DataFrame) -> DataFrame:
    """Each user's sessions: messages at most 30 minutes apart, whatever their conversation.

    Messages are first joined up within a user's day, so a user who holds a large share of all
    messages is spread over as many tasks as there are days. What is left per day, one row
    per stretch and conversation, is then joined up across midnight.
    """
    x, gap = fact.where(_real_user()), F.expr("interval 30 minutes")
    in_day = Window.partitionBy("user_sk", "date_key").orderBy("created_at")
    breaks = F.col("created_at") > F.lag("created_at").over(in_day) + gap
    x = x.withColumn("breaks", F.coalesce(breaks.cast("int"), F.lit(0)))
    stretches = (x.withColumn("stretch", F.sum("breaks").over(in_day))
                 .groupBy("user_sk", "date_key", "stretch", "conversation_sk")
                 .agg(F.min("created_at").alias("started"), F.max("created_at").alias("ended"),
                      F.count(F.lit(1)).alias("messages"), _count_true("is_error").alias("error_messages"),
                      F.sum("total_tokens").alias("total_tokens"), F.sum("total_cost").alias("total_cost")))
    by_user = Window.partitionBy("user_sk").orderBy("started", "ended", "conversation_sk")
    earlier = F.max("ended").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    stretches = stretches.withColumn("opens", F.coalesce((F.col("started") > earlier + gap).cast("int"), F.lit(0)))
    return (stretches.withColumn("session", F.sum("opens").over(by_user))
            .groupBy("user_sk", "session")
            .agg(F.min("started").alias("session_started_at"), F.max("ended").alias("session_ended_at"),
                 F.sum("messages").cast("bigint").alias("messages"),
                 F.countDistinct("conversation_sk").alias("conversations"),
                 F.sum("error_messages").cast("bigint").alias("error_messages"),
                 F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                 F.sum("total_cost").cast(SUM_COST).alias("total_cost"))
            .drop("session"))


def retention_cohorts(fact: DataFrame) -> DataFrame:
    """Per month of first message and month since: how many of those users wrote again.

    Each user is reduced to the set of their active months, in one shuffle.
    """
    users = (fact.where(_real_user()).groupBy("user_sk")
             .agg(F.collect_set(month_start("created_at")).alias("months"))
             .select(F.array_min("months").alias("cohort_month_start_date"), F.explode("months").alias("month")))
    since_first = F.months_between("month", "cohort_month_start_date").cast("int")
    active = (users.groupBy("cohort_month_start_date", since_first.alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # Every user of a cohort is active in its first month.
    everyone = F.max("active_users").over(Window.partitionBy("cohort_month_start_date"))
    return active.select("cohort_month_start_date", "months_since_first", everyone.alias("cohort_users"), "active_users",
                         (F.col("active_users") / everyone).alias("retention_rate"))
