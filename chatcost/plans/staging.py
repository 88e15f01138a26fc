"""Staging models: cleansed, keyed projections of the raw (or landed) tables.

Each function takes DataFrames and returns a lazy DataFrame; nothing is
computed until a caller writes or collects it. Columns named in ``also`` are
carried through, and ``latest`` picks the row of each key that counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatcost import constants as C
from chatcost import schemas as S
from chatcost.functions.keys import foreign_key, surrogate_key, version_key
from chatcost.operators.cleanse import (keep_allowed, keep_consistent_state, keep_in_bounds,
                                        keep_valid_interval, normalize_timestamp, presence_flags,
                                        require_not_null)
from chatcost.operators.dedup import latest_per_key
from chatcost.operators.sentinel import add_sentinel

def _zero():
    return F.lit(Decimal("0")).cast("decimal(10,5)")


def subscription_start():
    return normalize_timestamp("start_time", "_extracted_at")


def valid_subscriptions(raw_user_subscriptions: DataFrame) -> DataFrame:
    """Subscription periods with a user and an end not before their start."""
    subs = require_not_null(raw_user_subscriptions, ["user_id"])
    return keep_valid_interval(subs, "start_time", "end_time", "_extracted_at")


def stg_users(raw_user_subscriptions: DataFrame, latest=latest_per_key, also=()) -> DataFrame:
    """Each user's newest valid subscription, plus the unknown user."""
    subs = valid_subscriptions(raw_user_subscriptions).withColumn("_start", subscription_start())
    newest = latest(subs, ["user_id"], [
        F.col("_start").desc(), F.col("plan_id").desc_nulls_first(), F.col("id").desc()])
    users = newest.select(
        F.col("user_id"),
        surrogate_key("user_id").alias("user_sk"),
        F.coalesce(F.col("plan_id"), F.lit(C.UNKNOWN_PLAN)).alias("newest_plan_id"),
        F.col("_start").alias("start_of_newest_plan"),
        F.col("end_time").alias("end_of_newest_plan"),
        F.col("_extracted_at"), *also)
    return add_sentinel(users, S.STG_USERS, {
        "user_id": C.UNKNOWN_USER,
        "user_sk": _md5(C.UNKNOWN_USER),
        "newest_plan_id": C.UNKNOWN_PLAN,
        "start_of_newest_plan": C.SENTINEL_TIME,
        "end_of_newest_plan": C.SENTINEL_PLAN_END,
        "_extracted_at": C.SENTINEL_EXTRACTED}, also)


def stg_plans(raw_plans: DataFrame, also=()) -> DataFrame:
    """Plans with an allowed type, plus the unknown plan."""
    plans = keep_allowed(raw_plans, "plan_type", C.PLAN_TYPES).select("id", "plan_type", *also)
    return add_sentinel(plans, S.STG_PLANS, {"id": C.UNKNOWN_PLAN, "plan_type": C.UNKNOWN_PLAN_TYPE}, also)


def stage_model_rows(raw_models: DataFrame, also=()) -> DataFrame:
    """Defaults and the version key of model price rows (any number of syncs)."""
    updated = normalize_timestamp("updated_at", "_extracted_at")
    return raw_models.select(
        F.col("id"),
        version_key(F.col("id"), updated).alias("model_sk"),
        F.coalesce(F.col("provider"), F.col("id")).alias("provider"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
        updated.alias("updated_at"),
        F.coalesce(F.col("prompt_price_per_1k"), _zero()).cast("decimal(10,5)").alias("prompt_price_per_1k"),
        F.coalesce(F.col("completion_price_per_1k"), _zero()).cast("decimal(10,5)").alias("completion_price_per_1k"),
        F.col("_extracted_at"), *also)


MODEL_SENTINEL = {
    "id": C.UNKNOWN_MODEL,
    "model_sk": None,  # filled below: hash of the id alone
    "provider": C.UNKNOWN_PROVIDER,
    "is_active": False,
    "updated_at": C.SENTINEL_TIME,
    "prompt_price_per_1k": C.ZERO_PRICE,
    "completion_price_per_1k": C.ZERO_PRICE,
    "_extracted_at": C.SENTINEL_EXTRACTED,
}


def model_sentinel_values() -> dict:
    return dict(MODEL_SENTINEL, model_sk=_md5(C.UNKNOWN_MODEL))


def stg_models(raw_models_sync: DataFrame, also=()) -> DataFrame:
    """Staged rows of one sync of the price list, plus the unknown model.

    The caller picks the sync (for the current list, the newest one); there is
    no filter and no dedup.
    """
    return add_sentinel(stage_model_rows(raw_models_sync, also), S.STG_MODELS, model_sentinel_values(), also)


def stg_conversations(landed_conversations: DataFrame, also=()) -> DataFrame:
    """Conversations with keys and imputed times, plus the unknown conversation."""
    conv = require_not_null(landed_conversations, ["id"]).select(
        F.col("id"),
        surrogate_key("id").alias("conversation_sk"),
        foreign_key("user_id", C.UNKNOWN_USER).alias("user_sk"),
        normalize_timestamp("created_at", "_extracted_at").alias("created_at"),
        F.col("_extracted_at"), *also)
    return add_sentinel(conv, S.STG_CONVERSATIONS, {
        "id": C.UNKNOWN_CONVERSATION,
        "conversation_sk": _md5(C.UNKNOWN_CONVERSATION),
        "user_sk": _md5(C.UNKNOWN_USER),
        "created_at": C.SENTINEL_TIME,
        "_extracted_at": C.SENTINEL_EXTRACTED}, also)


def valid_messages(landed_messages: DataFrame) -> DataFrame:
    """Messages with an id and error flag, sane token counts and a consistent payload."""
    msgs = require_not_null(landed_messages, ["id", "is_error"])
    msgs = keep_in_bounds(msgs, {"prompt_tokens": (">", 0), "completion_tokens": (">=", 0)})
    return keep_consistent_state(msgs, "is_error", ["model_answer_text", "model_answer_file_url"])


def stg_messages(landed_messages: DataFrame, also=()) -> DataFrame:
    """Valid messages with keys, modality flags and imputed times (no sentinel)."""
    return valid_messages(landed_messages).select(
        F.col("id"),
        foreign_key("conversation_id", C.UNKNOWN_CONVERSATION).alias("conversation_sk"),
        F.coalesce(F.col("model_id"), F.lit(C.UNKNOWN_MODEL)).alias("model_id"),
        F.col("prompt_tokens"),
        F.col("completion_tokens"),
        F.col("is_error"),
        *presence_flags({
            "is_user_prompt": "user_prompt",
            "is_user_uploaded_file": "user_file_url",
            "is_model_answer_file": "model_answer_file_url",
            "is_model_answer_text": "model_answer_text"}),
        normalize_timestamp("created_at", "_extracted_at").alias("created_at"),
        F.col("_extracted_at"), *also)


def stg_app_reviews(raw_app_reviews: DataFrame, latest=latest_per_key, also=()) -> DataFrame:
    """Each user's latest valid app rating; a missing rating counts as neutral.

    Reviews without a user form one group, keyed to the unknown user.
    """
    reviews = keep_allowed(raw_app_reviews, "rating", C.APP_RATINGS, allow_null=True)
    newest = latest(reviews, ["user_id"], [
        normalize_timestamp("created_at", "_extracted_at").desc(), F.col("id").desc()])
    return newest.select(
        foreign_key("user_id", C.UNKNOWN_USER).alias("user_sk"),
        F.coalesce(F.col("rating"), F.lit(C.NEUTRAL_APP_RATING)).cast("int").alias("latest_rating"), *also)


def valid_message_reviews(raw_message_reviews: DataFrame) -> DataFrame:
    reviews = require_not_null(raw_message_reviews, ["message_id"])
    reviews = keep_allowed(reviews, "rating", C.MESSAGE_RATINGS)
    return keep_allowed(reviews, "category", C.REVIEW_CATEGORIES)


def review_time():
    return normalize_timestamp("created_at", "_extracted_at")


def latest_message_reviews(raw_message_reviews: DataFrame, latest=latest_per_key) -> DataFrame:
    """The latest allowed review row per message, with its review time."""
    newest = latest(valid_message_reviews(raw_message_reviews), ["message_id"], [
        review_time().desc(), F.col("id").desc()])
    return newest.withColumn("review_time", review_time())


def stg_message_reviews(raw_message_reviews: DataFrame, latest=latest_per_key, also=()) -> DataFrame:
    """Each message's latest review with an allowed rating and category."""
    return latest_message_reviews(raw_message_reviews, latest).select(
        "id", "message_id", "rating", F.col("category").alias("review_category"), *also)


def _md5(text: str) -> str:
    import hashlib
    return hashlib.md5(text.encode("utf-8")).hexdigest()
