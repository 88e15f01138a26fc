"""The check suites of every layer, the business assertions and the graded report.

Checks are declared once, as data, and evaluated together: failure counts of
all checks are planned as one Spark job (see ``operators.quality``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatcost import constants as C
from chatcost.operators.cleanse import recent_rows
from chatcost.operators.quality import Check, grade_checks
from chatcost.sources.ingest import newest_sync

# Declared checks of the staging models: (model, column, tests). A test is a
# kind, or (accepted_values, list), or (relationships, parent model, column).
STAGING_CHECKS = [
    ("stg_users", "user_id", ["not_null", "unique"]),
    ("stg_users", "user_sk", ["not_null", "unique"]),
    ("stg_users", "start_of_newest_plan", ["not_null"]),
    ("stg_users", "newest_plan_id", ["not_null", ("accepted_values", C.STAGED_PLAN_IDS),
                                     ("relationships", "stg_plans", "id")]),
    ("stg_plans", "id", ["not_null", "unique", ("accepted_values", C.STAGED_PLAN_IDS)]),
    ("stg_plans", "plan_type", ["not_null", ("accepted_values", C.STAGED_PLAN_TYPES)]),
    ("stg_models", "id", ["not_null", "unique"]),
    ("stg_models", "model_sk", ["not_null", "unique"]),
    ("stg_models", "provider", ["not_null"]),
    ("stg_models", "prompt_price_per_1k", ["not_null"]),
    ("stg_models", "completion_price_per_1k", ["not_null"]),
    ("stg_models", "is_active", ["not_null"]),
    ("stg_models", "updated_at", ["not_null"]),
    ("stg_conversations", "id", ["not_null", "unique"]),
    ("stg_conversations", "conversation_sk", ["not_null", "unique"]),
    ("stg_conversations", "user_sk", ["not_null", ("relationships", "stg_users", "user_sk")]),
    ("stg_conversations", "created_at", ["not_null"]),
    ("stg_messages", "id", ["not_null", "unique"]),
    ("stg_messages", "conversation_sk", ["not_null", ("relationships", "stg_conversations", "conversation_sk")]),
    ("stg_messages", "created_at", ["not_null"]),
    ("stg_messages", "model_id", ["not_null", ("relationships", "stg_models", "id")]),
    ("stg_messages", "prompt_tokens", ["not_null"]),
    ("stg_messages", "completion_tokens", ["not_null"]),
    ("stg_messages", "is_error", ["not_null"]),
    ("stg_app_reviews", "user_sk", ["not_null", "unique", ("relationships", "stg_users", "user_sk")]),
    ("stg_app_reviews", "latest_rating", ["not_null", ("accepted_values", C.APP_RATINGS)]),
    ("stg_message_reviews", "id", ["not_null", "unique"]),
    ("stg_message_reviews", "message_id", ["not_null", "unique", ("relationships", "stg_messages", "id")]),
    ("stg_message_reviews", "rating", ["not_null", ("accepted_values", C.MESSAGE_RATINGS)]),
    ("stg_message_reviews", "review_category", ["not_null", ("accepted_values", C.REVIEW_CATEGORIES)]),
]

# Declared column checks of the marts, in the same form.
MART_CHECKS = [
    ("dim_users", "user_sk", ["not_null", "unique"]),
    ("dim_users", "user_id", ["not_null", "unique"]),
    ("dim_models", "model_sk", ["not_null", "unique"]),
    ("dim_models", "model_id", ["not_null"]),
    ("fct_messages", "message_id", ["not_null", "unique"]),
    ("fct_messages", "conversation_sk", ["not_null", ("relationships", "stg_conversations", "conversation_sk")]),
    ("fct_messages", "model_sk", ["not_null", ("relationships", "dim_models", "model_sk")]),
    ("fct_messages", "user_sk", ["not_null", ("relationships", "dim_users", "user_sk")]),
    ("fct_messages", "date_key", ["not_null", ("relationships", "dim_date", "date_key")]),
    ("fct_messages", "total_cost", ["not_null"]),
    ("fct_messages", "total_tokens", ["not_null"]),
    ("fct_messages", "created_at", ["not_null"]),
    ("dim_date", "date_key", ["not_null", "unique"]),
]


def _declared(models, spec, layer: str) -> list[Check]:
    out = []
    for model, col, tests in spec:
        df = getattr(models, model)
        for t in tests:
            if t in ("not_null", "unique"):
                out.append(Check(f"{t}:{model}.{col}", t, model, df, column=col, layer=layer))
            elif t[0] == "accepted_values":
                out.append(Check(f"accepted_values:{model}.{col}", "accepted_values", model, df, column=col,
                                 values=list(t[1]), layer=layer))
            else:
                _, parent, pcol = t
                out.append(Check(f"relationships:{model}.{col}->{parent}.{pcol}", "relationships", model, df,
                                 column=col, parent=getattr(models, parent), parent_column=pcol, layer=layer))
    return out


# -- source checks ---------------------------------------------------------------
def source_check_list(raw, newest=newest_sync) -> list[Check]:
    """Not-null and unique id checks on every raw table, plus allowed plan ids (17).

    Of the price list only the sync that ``newest`` picks counts.
    """
    out = []
    for table, (warn, err) in C.SOURCE_THRESHOLDS.items():
        df = raw[table]
        if table == "raw_models":
            df = newest(df)
        for kind in ("not_null", "unique"):
            out.append(Check(f"{kind}:{table}.id", kind, table, df, column="id", warn_if=warn, error_if=err,
                             layer="source"))
        if table == "raw_plans":
            out.append(Check("accepted_values:raw_plans.id", "accepted_values", table, df, column="id",
                             values=list(C.SOURCE_PLAN_IDS), warn_if=warn, error_if=err, layer="source"))
    return out


def staging_check_list(models) -> list[Check]:
    """The 53 declared checks of the staging models."""
    return _declared(models, STAGING_CHECKS, "staging")


def mart_check_list(models) -> list[Check]:
    """The 26 declared checks of the marts."""
    out = _declared(models, MART_CHECKS, "mart")
    out.insert(0, Check("equal_rowcount:dim_users=stg_users", "equal_rowcount", "dim_users", models.dim_users,
                        other=models.stg_users, layer="mart"))
    out.append(Check("equal_rowcount:fct_messages=stg_messages", "equal_rowcount", "fct_messages", models.fact,
                     other=models.stg_messages, layer="mart"))
    out.append(Check("expression:fct_messages.total_cost>=0", "expression", "fct_messages", models.fact,
                     expr=F.col("total_cost") >= 0, layer="mart"))
    out.append(Check("expression:fct_messages.total_tokens>=0", "expression", "fct_messages", models.fact,
                     expr=F.col("total_tokens") >= 0, layer="mart"))
    return out


# -- business assertions ----------------------------------------------------------
def assert_total_cost(fact: DataFrame) -> DataFrame:
    """Fact rows whose total cost differs from the sum of its parts by more than 0.00001."""
    diff = F.abs(F.col("total_cost") - (F.col("prompt_cost") + F.col("completion_cost")))
    return fact.filter(diff > F.lit(C.COST_TOLERANCE)).select("message_id", "total_cost", "prompt_cost",
                                                               "completion_cost")


def assert_total_tokens(fact: DataFrame) -> DataFrame:
    """Fact rows whose total tokens differ from the sum of both counts by more than one."""
    diff = F.abs(F.col("total_tokens") - (F.col("prompt_tokens") + F.col("completion_tokens")))
    return fact.filter(diff > C.TOKEN_TOLERANCE).select("message_id", "total_tokens", "prompt_tokens",
                                                        "completion_tokens")


def assert_message_order(stg_messages: DataFrame, stg_conversations: DataFrame) -> DataFrame:
    """Messages dated before their conversation; the unknown conversation is exempt."""
    conv = (stg_conversations.filter(F.col("id") != F.lit(C.UNKNOWN_CONVERSATION))
            .select(F.col("conversation_sk").alias("__c_sk"), F.col("created_at").alias("__c_created")))
    x = stg_messages.join(conv, F.col("conversation_sk") == F.col("__c_sk"), "inner")
    return x.filter(F.col("created_at") < F.col("__c_created")).select(
        F.col("id").alias("message_id"), "created_at", "_extracted_at")


def _fallback(df: DataFrame, ts: str, as_of: dt.datetime, cols: list[str]) -> DataFrame:
    x = recent_rows(df, "_extracted_at", as_of, C.RECENT_DAYS)
    return x.filter(F.col(ts) == F.col("_extracted_at")).select(*cols)


def assert_conversation_time_fallback(stg_conversations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recently synced conversations whose creation time was imputed."""
    return _fallback(stg_conversations, "created_at", as_of, ["id", "created_at", "_extracted_at"])


def assert_message_time_fallback(stg_messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recently synced messages whose creation time was imputed."""
    return _fallback(stg_messages, "created_at", as_of, ["id", "created_at", "_extracted_at"])


def assert_model_time_fallback(stg_models: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recently synced models whose update time was imputed."""
    return _fallback(stg_models, "updated_at", as_of, ["id", "updated_at", "_extracted_at"])


def assert_user_time_fallback(stg_users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recently synced users whose plan start was imputed."""
    return _fallback(stg_users, "start_of_newest_plan", as_of, ["user_id", "start_of_newest_plan", "_extracted_at"])


def bad_token_counts() -> Column:
    return (F.col("prompt_tokens").isNotNull() & F.col("completion_tokens").isNotNull()
            & ((F.col("prompt_tokens") <= 0) | (F.col("completion_tokens") < 0)))


def price_out_of_range() -> Column:
    return ~F.col("prompt_price_per_1k").between(0, 1) | ~F.col("completion_price_per_1k").between(0, 1)


def altered_unknown_model() -> Column:
    return (F.col("id") == F.lit(C.UNKNOWN_MODEL)) & (F.col("is_active") | (F.col("provider") != F.lit(C.UNKNOWN_PROVIDER)))


def plan_ends_before_start() -> Column:
    return F.col("start_of_newest_plan") > F.col("end_of_newest_plan")


def assert_token_bounds(raw_messages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recently synced raw rows with prompt <= 0 or completion < 0 (both present)."""
    x = recent_rows(raw_messages, "_extracted_at", as_of, C.RECENT_DAYS)
    return x.filter(bad_token_counts()).select("id", "prompt_tokens", "completion_tokens", "_extracted_at")


def assert_price_range(stg_models: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recently synced models with a price below 0 or above 1 per 1,000 tokens."""
    x = recent_rows(stg_models, "_extracted_at", as_of, C.RECENT_DAYS)
    return x.filter(price_out_of_range()).select("id", "prompt_price_per_1k", "completion_price_per_1k", "_extracted_at")


def assert_sentinel_integrity(stg_models: DataFrame) -> DataFrame:
    """Unknown-model rows that are active or name another provider."""
    return stg_models.filter(altered_unknown_model()).select("id", "_extracted_at")


def assert_plan_interval(stg_users: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recently synced users whose newest plan starts after it ends."""
    x = recent_rows(stg_users, "_extracted_at", as_of, C.RECENT_DAYS)
    return x.filter(plan_ends_before_start()).select("user_id", "start_of_newest_plan", "end_of_newest_plan", "_extracted_at")


def assertion_frames(models, raw, as_of: dt.datetime) -> dict[str, tuple[str, DataFrame]]:
    """Each assertion's name mapped to (the table it belongs to, its failing rows)."""
    return {
        "assert_total_cost": ("fct_messages", assert_total_cost(models.fact)),
        "assert_total_tokens": ("fct_messages", assert_total_tokens(models.fact)),
        "assert_message_order": ("stg_messages", assert_message_order(models.stg_messages, models.stg_conversations)),
        "assert_conversation_time_fallback": ("stg_conversations",
                                              assert_conversation_time_fallback(models.stg_conversations, as_of)),
        "assert_message_time_fallback": ("stg_messages", assert_message_time_fallback(models.stg_messages, as_of)),
        "assert_model_time_fallback": ("stg_models", assert_model_time_fallback(models.stg_models, as_of)),
        "assert_user_time_fallback": ("stg_users", assert_user_time_fallback(models.stg_users, as_of)),
        "assert_token_bounds": ("raw_messages", assert_token_bounds(raw["raw_messages"], as_of)),
        "assert_price_range": ("stg_models", assert_price_range(models.stg_models, as_of)),
        "assert_sentinel_integrity": ("stg_models", assert_sentinel_integrity(models.stg_models)),
        "assert_plan_interval": ("stg_users", assert_plan_interval(models.stg_users, as_of)),
    }


def assertion_check_list(models, raw, as_of: dt.datetime) -> list[Check]:
    out = []
    for name, (table, df) in assertion_frames(models, raw, as_of).items():
        warn, err = C.ASSERTION_THRESHOLDS[name]
        out.append(Check(name, "assertion", table, df, warn_if=warn, error_if=err, layer="assertion"))
    return out


def all_checks(models, raw, as_of: dt.datetime) -> list[Check]:
    """All 107 checks: 17 source, 53 staging, 26 mart and 11 assertions."""
    return (source_check_list(raw) + staging_check_list(models) + mart_check_list(models)
            + assertion_check_list(models, raw, as_of))


def check_report(spark: SparkSession, models, raw, as_of: dt.datetime) -> DataFrame:
    """One graded row per check, with its layer."""
    return grade_checks(spark, all_checks(models, raw, as_of), with_layer=True)


# -- audits -------------------------------------------------------------------------
def duplicate_raw_ids(raw) -> DataFrame:
    """Id values held by more than one row of each raw table (newest sync for models)."""
    parts = []
    for table in C.SOURCE_THRESHOLDS:
        df = raw[table]
        if table == "raw_models":
            df = newest_sync(df)
        parts.append(df.filter(F.col("id").isNotNull())
                     .groupBy(F.col("id").cast("string").alias("id"))
                     .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
                     .select(F.lit(table).alias("table_name"), "id", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_fact_keys(fact: DataFrame, stg_conversations: DataFrame, dim_users: DataFrame,
                     dim_models: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose conversation, user, model or date key is NULL or has no dimension row.

    Keys without a dimension row are found among the distinct keys; these are few and mark the fact's rows in a second pass.
    """
    dimensions = {"conversation_sk": stg_conversations, "user_sk": dim_users, "model_sk": dim_models, "date_key": dim_date}

    def key(name: str):
        return F.struct(F.lit(name).alias("key_name"), F.col(name).cast("string").alias("key_value"))

    keys = fact.select("message_id", F.explode(F.array(*map(key, dimensions))).alias("k")).select("message_id", "k.*")
    known = reduce(DataFrame.unionByName, [df.select(key(name).alias("k")).select("k.*") for name, df in dimensions.items()])
    used = keys.filter(F.col("key_value").isNotNull()).select("key_name", "key_value").distinct()
    missing = used.join(known, ["key_name", "key_value"], "left_anti").withColumn("reason", F.lit("missing"))
    found = keys.join(missing, ["key_name", "key_value"], "left")
    reason = F.when(F.col("key_value").isNull(), F.lit("null")).otherwise(F.col("reason"))
    return found.select("message_id", "key_name", "key_value", reason.alias("reason")).filter(F.col("reason").isNotNull())


def fact_rowcount_parity(fact: DataFrame, stg_messages: DataFrame) -> DataFrame:
    """Fact rows versus staged messages, their difference and distinct fact ids."""
    f = fact.agg(F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("message_id").alias("distinct_fact_ids"))
    s = stg_messages.agg(F.count(F.lit(1)).alias("staged_rows"))
    x = f.join(s, how="inner")
    return x.select("fact_rows", "staged_rows", F.abs(F.col("fact_rows") - F.col("staged_rows")).alias("difference"),
                    "distinct_fact_ids")


def scd2_interval_audit(dim_models: DataFrame) -> DataFrame:
    """Overlaps and gaps between consecutive versions, and models with several open versions."""
    w = Window.partitionBy("model_id").orderBy("valid_from", "valid_to", "model_sk")
    x = (dim_models.withColumn("next_model_sk", F.lead("model_sk").over(w))
         .withColumn("next_valid_from", F.lead("valid_from").over(w))
         .filter(F.col("next_model_sk").isNotNull()))
    problem = (F.when(F.col("next_valid_from") < F.col("valid_to"), "overlap")
               .when(F.col("next_valid_from") > F.col("valid_to"), "gap"))
    pairs = (x.withColumn("problem", problem).filter(F.col("problem").isNotNull())
             .select("model_id", "model_sk", "next_model_sk", F.col("valid_to").alias("prev_valid_to"),
                     "next_valid_from", "problem"))
    many = (dim_models.filter(F.col("is_current")).groupBy("model_id")
            .agg(F.count(F.lit(1)).alias("n"), F.min("model_sk").alias("model_sk"),
                 F.max("model_sk").alias("next_model_sk"))
            .filter(F.col("n") > 1)
            .select("model_id", "model_sk", "next_model_sk",
                    F.lit(None).cast("timestamp_ntz").alias("prev_valid_to"),
                    F.lit(None).cast("timestamp_ntz").alias("next_valid_from"),
                    F.lit("many_current").alias("problem")))
    return pairs.unionByName(many)
