"""Reports on how learners work: failures and what follows them, concurrency, lifetimes, rolling activity and token caps.

Ordered walks (runs of failures, running totals, open sessions) are done within a day or an hour first. Only a few rows
for each day or hour are then joined up in order, so a key or period with a large share of all rows never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatcost import constants as C
from chatcost.functions.dates import month_start
from chatcost.plans.marts import UNKNOWN_CONVERSATION_SK
from chatcost.plans.reports import SUM_COST, _real_user, in_plan_periods
from chatcost.sources.store import TableStore

DAILY_LEARNERS = "summaries/daily_learners"
SKETCH_BITS = 14  # a sketch of up to 16 KB, off by about 0.8 % (one standard error)
PLAN_CAPS = (5_000, 20_000, 50_000)


# -- runs of failures ----------------------------------------------------------------
def failed_runs(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Longest unbroken runs of failed rows for each key, and the run of each failed row.

    ``rows`` has the key, date_key, is_error and ``row``, a struct that starts with created_at and message_id and gives the
    order. The first result has a row for each run: key, run_id (message_id of the first row), ``first``, ``last`` and ``after`` (the row
    right after it, NULL if none) and ``failed``, its length. The second has run_id and ``row``.
    Runs are found within days; those that reach the edge of a day are joined with the next day that has rows.
    """
    in_day = Window.partitionBy(key, "date_key").orderBy("row.created_at", "row.message_id")
    turned = rows.withColumns({"turn": F.coalesce((F.col("is_error") != F.lag("is_error").over(in_day)).cast("int"), F.lit(0)), "next": F.lead("row").over(in_day)})
    turned = turned.withColumn("run", F.sum("turn").over(in_day))
    runs = turned.groupBy(key, "date_key", "run", "is_error").agg(
        F.min("row").alias("first"), F.max("row").alias("last"), F.max_by("next", "row").alias("after"), F.count(F.lit(1)).alias("failed"))
    at_edge = (F.col("run") == 0) | F.col("after").isNull()
    by_day = Window.partitionBy(key).orderBy("date_key", "run")
    goes_on = (F.col("run") == 0) & F.col("is_error") & F.coalesce(F.lag("is_error").over(by_day), F.lit(False))
    edges = runs.where(at_edge).withColumns({"opens": (~goes_on).cast("int"), "after": F.coalesce("after", F.lead("first").over(by_day))})
    edges = edges.withColumn("chain", F.sum("opens").over(by_day))
    begun = F.min("first").over(Window.partitionBy(key, "chain"))
    pieces = edges.withColumn("run_id", begun["message_id"]).drop("opens", "chain").unionByName(
        runs.where(~at_edge).withColumn("run_id", F.col("first.message_id"))).where("is_error")
    whole = pieces.groupBy(key, "run_id").agg(F.min("first").alias("first"), F.max_by("after", "last").alias("after"),
                                              F.max("last").alias("last"), F.sum("failed").alias("failed"))
    members = turned.where("is_error").select(key, "date_key", "run", "row").join(pieces.select(key, "date_key", "run", "run_id"), [key, "date_key", "run"])
    return whole, members.select("run_id", "row")


def failed_answer_recovery(fact: DataFrame, questions: DataFrame) -> DataFrame:
    """What followed each run of failed answers in a conversation: nothing, the same question again, or another model.

    ``questions`` has message_id and ``question``, a digest of the trimmed prompt (NULL without one).
    """
    x = fact.where(F.col("conversation_sk") != UNKNOWN_CONVERSATION_SK).join(questions, "message_id", "left")
    x = x.select("conversation_sk", "date_key", "is_error", F.struct("created_at", "message_id", "model_id", "question").alias("row"))
    runs, _ = failed_runs(x, "conversation_sk")
    recovered = F.col("after").isNotNull()
    return runs.select(
        F.col("run_id").alias("first_message_id"), "conversation_sk", F.col("first.created_at").alias("failed_at"), F.col("failed").cast("bigint").alias("failed_messages"),
        F.col("after.created_at").alias("recovered_at"), F.when(recovered, F.col("after.model_id") != F.col("last.model_id")).alias("switched_model"),
        F.when(recovered, F.coalesce(F.col("after.question") == F.col("last.question"), F.lit(False))).alias("same_question"))


def trimmed_question(prompt: str) -> Column:
    """A digest of a prompt without the spaces, tabs and line breaks around it."""
    return F.sha2(F.trim(F.col(prompt), F.lit(" \t\r\n")), 256)


# -- open sessions -------------------------------------------------------------------
def count_until(moments: DataFrame, asked: DataFrame) -> DataFrame:
    """How many ``moments`` (one column ``t``) lie at or before each asked time: id, n. ``asked`` has id and t."""
    hour = F.date_trunc("hour", "t").alias("hour")
    events = moments.groupBy("t").agg(F.count(F.lit(1)).alias("n")).select(hour, "t", "n", F.lit(None).cast("string").alias("id"))
    events = events.unionByName(asked.select(hour, "t", F.lit(0).cast("long").alias("n"), "id"))
    hours = events.groupBy("hour").agg(F.sum("n").alias("in_hour"))  # one row for each hour with events
    earlier = F.sum("in_hour").over(Window.partitionBy(F.lit(0)).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("hour", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    inside = events.withColumn("inside", F.sum("n").over(Window.partitionBy("hour").orderBy("t"))).where("id is not null")
    return inside.join(hours, "hour").select("id", (F.col("earlier") + F.col("inside")).alias("n"))


def days_of(started: str, ended: str) -> Column:
    """One row for each calendar day from a start to an end."""
    return F.explode(F.sequence(F.to_date(started), F.to_date(ended), F.expr("interval 1 day")))


def model_outage_impact(fact: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each model's outages (two or more failures in a row), and the study sessions open, hit and ended by them.

    Sessions that overlap an outage are those begun until its end, less those over before its start, so none are paired.
    """
    x = fact.where(F.col("model_id") != C.UNKNOWN_MODEL).select("model_id", "date_key", "is_error", F.struct("created_at", "message_id", "user_sk").alias("row"))
    runs, failed = failed_runs(x, "model_id")
    outages = runs.where("failed >= 2").select("run_id", "model_id", F.col("first.created_at").alias("began"), F.col("last.created_at").alias("ended"), "failed")
    begun = count_until(sessions.select(F.col("session_started_at").alias("t")), outages.select(F.col("run_id").alias("id"), F.col("ended").alias("t")))
    over = count_until(sessions.select(F.col("session_ended_at").alias("t")),
                       outages.select(F.col("run_id").alias("id"), (F.col("began") - F.expr("interval 1 microsecond")).alias("t")))
    by_day = sessions.select("user_sk", "session_started_at", "session_ended_at", days_of("session_started_at", "session_ended_at").alias("day"))
    failed = failed.select("run_id", "row.user_sk", "row.created_at", F.to_date("row.created_at").alias("day"))
    hit = failed.join(by_day, ["user_sk", "day"]).where("created_at between session_started_at and session_ended_at")
    hit = hit.select("run_id", "user_sk", "session_started_at", "session_ended_at").distinct().join(outages.select("run_id", "ended"), "run_id")
    hit = hit.groupBy("run_id").agg(F.count(F.lit(1)).alias("hit"), F.count_if(F.col("session_ended_at") <= F.col("ended")).alias("stopped"))
    x = outages.join(begun.withColumnsRenamed({"id": "run_id", "n": "begun"}), "run_id").join(over.withColumnsRenamed({"id": "run_id", "n": "over"}), "run_id").join(hit, "run_id", "left")
    return x.select(F.col("run_id").alias("first_message_id"), "model_id", F.col("began").alias("outage_started_at"), F.col("ended").alias("outage_ended_at"),
                    F.col("failed").cast("bigint").alias("failed_messages"), (F.col("begun") - F.col("over")).cast("bigint").alias("open_sessions"),
                    F.coalesce("hit", F.lit(0)).cast("bigint").alias("hit_sessions"), F.coalesce("stopped", F.lit(0)).cast("bigint").alias("ended_sessions"))


def peak_concurrent_learners(sessions: DataFrame) -> DataFrame:
    """For each day the most sessions open at one instant, and the first such instant; days without sessions have 0.

    Sessions are cut at full hours. Each hour sweeps over its own starts and ends, those carried in among the starts.
    """
    hour, next_hour = F.col("hour"), F.col("hour") + F.expr("interval 1 hour")
    hours = F.sequence(F.date_trunc("hour", "session_started_at"), F.date_trunc("hour", "session_ended_at"), F.expr("interval 1 hour"))
    cut = sessions.select("session_started_at", "session_ended_at", F.explode(hours).alias("hour"))
    starts = cut.select("hour", F.greatest("session_started_at", hour).alias("t"), F.lit(1).alias("start"), F.lit(0).alias("end"))
    ends = cut.where(F.col("session_ended_at") < next_hour).select("hour", F.col("session_ended_at").alias("t"), F.lit(0).alias("start"), F.lit(1).alias("end"))
    moments = starts.unionByName(ends).groupBy("hour", "t").agg(F.sum("start").alias("start"), F.sum("end").alias("end"))
    in_hour = Window.partitionBy("hour").orderBy("t")
    gone = F.coalesce(F.sum("end").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    swept = moments.select("hour", "t", (F.sum("start").over(in_hour) - gone).alias("n"))
    hourly = swept.groupBy("hour").agg(F.max("n").alias("peak"), F.min_by("t", F.struct(-F.col("n"), "t")).alias("at"))
    daily = hourly.groupBy(F.to_date("hour").alias("activity_date")).agg(F.max("peak").alias("peak_learners"), F.min_by("at", F.struct(-F.col("peak"), "at")).alias("peak_at"))
    span = sessions.agg(F.min("session_started_at").alias("a"), F.max("session_ended_at").alias("b")).where("a is not null")
    return span.select(days_of("a", "b").alias("activity_date")).join(daily, "activity_date", "left").select(
        "activity_date", F.coalesce("peak_learners", F.lit(0)).cast("bigint").alias("peak_learners"), "peak_at")


# -- lifetimes and caps ----------------------------------------------------------------
def learner_lifetime_curve(fact: DataFrame, idle_days: int = 30) -> DataFrame:
    """The share of learners still active after each number of days (Kaplan and Meier's estimate).

    Learners seen within the last ``idle_days`` are unfinished: they count as at risk up to their lifetime and never as stopped.
    """
    users = fact.where(_real_user()).groupBy("user_sk").agg(F.min("created_at").alias("a"), F.max("created_at").alias("b"))
    newest = users.agg(F.max("b").alias("newest"))  # one row
    lifetime = F.floor(F.timestamp_diff("MICROSECOND", F.col("a"), F.col("b")) / (24 * 3600 * 1_000_000)).cast("int")
    stopped = F.col("b") < F.col("newest") - F.expr(f"interval {idle_days} days")
    days = users.join(F.broadcast(newest)).groupBy(lifetime.alias("lifetime_days")).agg(F.count(F.lit(1)).alias("n"), F.count_if(stopped).alias("stopped"))
    whole = Window.partitionBy(F.lit(0))  # one row for each number of days
    at_risk = days.withColumn("at_risk", F.sum("n").over(whole.orderBy(F.desc("lifetime_days")))).where("stopped > 0")
    rate = F.product(1 - F.col("stopped") / F.col("at_risk")).over(whole.orderBy("lifetime_days"))
    return at_risk.select("lifetime_days", "at_risk", "stopped", rate.alias("still_active_rate"))


def free_tier_cap_impact(fact: DataFrame, raw_user_subscriptions: DataFrame, plan: str = "plan_free", caps: tuple[int, ...] = PLAN_CAPS) -> DataFrame:
    """What monthly token caps for one plan would have blocked. The message that reaches the cap still runs."""
    x = in_plan_periods(fact.select("message_id", "user_sk", "date_key", "created_at", "total_tokens", "total_cost"), raw_user_subscriptions).where(F.col("plan_id") == plan)
    x = x.withColumn("month_start_date", month_start("created_at"))
    by_month = Window.partitionBy("user_sk", "month_start_date").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    days = x.groupBy("user_sk", "month_start_date", "date_key").agg(F.sum("total_tokens").alias("day_tokens"))
    days = days.select("user_sk", "date_key", F.coalesce(F.sum("day_tokens").over(by_month), F.lit(0)).alias("carried"))
    in_day = Window.partitionBy("user_sk", "date_key").orderBy("created_at", "message_id").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("today", F.coalesce(F.sum("total_tokens").over(in_day), F.lit(0))).join(days, ["user_sk", "date_key"])
    used = F.col("carried") + F.col("today")
    blocked = [F.struct(F.lit(cap).cast("bigint").alias("cap_tokens"), F.count_if(used >= cap).alias("n"), F.coalesce(F.sum(F.when(used >= cap, F.col("total_tokens"))), F.lit(0)).alias("tokens"),
                        F.coalesce(F.sum(F.when(used >= cap, F.col("total_cost"))), F.lit(0)).cast(SUM_COST).alias("cost")) for cap in caps]
    users = x.groupBy("user_sk", "month_start_date").agg(F.array(*blocked).alias("caps")).select("month_start_date", F.explode("caps").alias("cap"))
    return users.groupBy("month_start_date", F.col("cap.cap_tokens").alias("cap_tokens")).agg(
        F.count(F.lit(1)).alias("learners"), F.count_if(F.col("cap.n") > 0).alias("capped_learners"), F.sum("cap.n").cast("bigint").alias("blocked_messages"),
        F.sum("cap.tokens").cast("bigint").alias("blocked_tokens"), F.sum("cap.cost").cast(SUM_COST).alias("blocked_cost"))


# -- rolling activity --------------------------------------------------------------------
def store_daily_learners(store: TableStore, fact: DataFrame) -> None:
    """Store one summary for each day with messages: their number and a sketch of the day's learners, which can be merged."""
    learner = F.when(_real_user(), F.col("user_sk"))
    store.overwrite(DAILY_LEARNERS, fact.groupBy(F.to_date("created_at").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(learner, SKETCH_BITS).alias("learners")))


def learners_between(store: TableStore, first: dt.date, last: dt.date) -> int:
    """Estimated distinct learners over any range of days, from the stored summaries alone."""
    days = store.read(DAILY_LEARNERS).where(F.col("activity_date").between(F.lit(first), F.lit(last)))
    return days.agg(F.hll_sketch_estimate(F.hll_union_agg("learners"))).first()[0] or 0


def approx_rolling_active_users(store: TableStore, short: int = 7, long: int = 28) -> DataFrame:
    """For every day the messages of the last ``long`` days, and estimated learners over both spans, from the stored summaries."""
    days = store.read(DAILY_LEARNERS)
    span = days.agg(F.min("activity_date").alias("a"), F.max("activity_date").alias("b")).where("a is not null")
    every = span.select(days_of("a", "b").alias("activity_date"))
    reach = days.select("messages", "learners", F.explode(F.sequence(F.lit(0), F.lit(long - 1))).alias("age"), F.col("activity_date").alias("day"))
    reach = reach.select(F.date_add("day", F.col("age")).alias("activity_date"), "age", "messages", "learners")
    merged = reach.groupBy("activity_date").agg(
        F.sum("messages").alias("messages"), F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < short, F.col("learners")))).alias("short"),
        F.hll_sketch_estimate(F.hll_union_agg("learners")).alias("long"))
    return every.join(merged, "activity_date", "left").select("activity_date", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for c, name in (
        ("messages", f"messages_{long}d"), ("short", f"approx_users_{short}d"), ("long", f"approx_users_{long}d"))])


# -- other models' prices --------------------------------------------------------------------
def model_switch_costs(fact: DataFrame, dim_models: DataFrame) -> DataFrame:
    """What each model's messages would have cost on every other model that was available when they were sent.

    Between two price changes all messages have the same alternatives, so usage is summed up for each model and such span
    first. The changes are few (a model's price list), and a message finds its span among those of its day.
    """
    used = fact.where(F.col("model_id") != C.UNKNOWN_MODEL)
    changes = F.array_sort(F.collect_set("t"))
    bounds = dim_models.select(F.explode(F.array("valid_from", "valid_to")).alias("t")).agg(changes.alias("changes"))  # one row
    day = F.to_timestamp_ntz(F.col("date_key").cast("string"), F.lit("yyyyMMdd"))
    days = used.select("date_key").distinct().join(F.broadcast(bounds)).withColumn("day", day)
    begins = F.filter("changes", lambda t: (t > F.col("day")) & (t < F.col("day") + F.expr("interval 1 day")))
    days = days.select("date_key", "changes", F.explode(F.array_union(F.array(F.array_max(F.filter("changes", lambda t: t <= F.col("day")))), begins)).alias("span"))
    until = F.array_min(F.filter("changes", lambda t: t > F.col("span")))
    spans = F.broadcast(days.select(F.col("date_key").alias("span_day"), "span", until.alias("until")))  # days and price changes, one row each
    inside = (F.col("date_key") == F.col("span_day")) & (F.col("span") <= F.col("created_at")) & (F.col("created_at") < F.col("until"))
    totals = used.join(spans, inside).groupBy("model_id", "span").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).cast("decimal(38,8)" if c == "total_cost" else "decimal(20,0)").alias(c) for c in ("total_cost", "prompt_tokens", "completion_tokens")])
    open_ = dim_models.where("is_model_active").join(F.broadcast(bounds)).select(
        F.col("model_id").alias("alternative_model_id"), "prompt_price_per_1k", "completion_price_per_1k",
        F.explode(F.filter("changes", lambda t: (t >= F.col("valid_from")) & (t < F.col("valid_to")))).alias("span"))
    both = totals.join(open_, "span").where("model_id != alternative_model_id")
    cost = (F.col("prompt_tokens") * F.col("prompt_price_per_1k") + F.col("completion_tokens") * F.col("completion_price_per_1k")) * F.lit(0.001).cast("decimal(4,3)")
    x = both.groupBy("model_id", "alternative_model_id").agg(F.sum("n").cast("bigint").alias("messages"), F.sum("total_cost").cast(SUM_COST).alias("actual_cost"),
                                                             F.sum(cost.cast("decimal(38,8)")).cast("decimal(38,8)").alias("alternative_cost"))
    return x.withColumn("saving", (F.col("actual_cost") - F.col("alternative_cost").cast("decimal(36,8)")).cast("decimal(38,8)"))
