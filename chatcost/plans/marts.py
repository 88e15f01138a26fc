"""Marts: the model, user and date dimensions and the message fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatcost import constants as C
from chatcost import schemas as S
from chatcost.functions.costs import token_cost, usage_totals
from chatcost.functions.dates import calendar_attributes, date_key, date_spine
from chatcost.operators.history import scd2_dimension
from chatcost.operators.joins import point_in_time_join, resolve_unmatched
from chatcost.plans.staging import _md5


def dim_models(history: DataFrame) -> DataFrame:
    """One row per price version, with a current flag and a closed interval."""
    dim = scd2_dimension(history, C.OPEN_VERSION_END)
    return dim.select(
        "model_sk", F.col("id").alias("model_id"), "provider",
        F.col("is_active").alias("is_model_active"), "updated_at",
        "prompt_price_per_1k", "completion_price_per_1k", "valid_from", "valid_to", "is_current")


def dim_users(stg_users: DataFrame, stg_plans: DataFrame, stg_app_reviews: DataFrame) -> DataFrame:
    """One row per staged user with the newest plan's type and the latest app rating.

    The plan list is tiny and broadcast; ratings are per user and join by a
    shuffle on user_sk, where each side holds one row per key.
    """
    plans = F.broadcast(stg_plans.select(F.col("id").alias("__plan_id"),
                                         F.col("plan_type").alias("newest_plan_type")))
    users = stg_users.join(plans, F.col("newest_plan_id") == F.col("__plan_id"), "left")
    users = users.join(stg_app_reviews, "user_sk", "left")
    return users.select(*S.DIM_USERS.fieldNames())


def dim_date(spark: SparkSession) -> DataFrame:
    """Calendar from 2020-01-01 to 2030-12-31, keyed by yyyymmdd."""
    return calendar_attributes(date_spine(spark, C.CALENDAR_START, C.CALENDAR_END))


UNKNOWN_MODEL_SK = _md5(C.UNKNOWN_MODEL)
UNKNOWN_USER_SK = _md5(C.UNKNOWN_USER)
UNKNOWN_CONVERSATION_SK = _md5(C.UNKNOWN_CONVERSATION)


def fct_messages(stg_messages: DataFrame, stg_conversations: DataFrame, dim_models_df: DataFrame,
                 stg_message_reviews: DataFrame, sized: bool = False) -> DataFrame:
    """One row per staged message: user, price version in force, exact costs, review.

    Join order is chosen for the shuffles: messages arrive hash-partitioned by
    id from landing, so the review join (reviews are ranked per message id)
    reuses that partitioning; the conversation join shuffles once on
    conversation_sk, where adaptive execution splits a hot conversation; the
    price history is small and broadcast after a size check, and matched by
    model id with a residual interval filter. With ``sized`` the caller has checked its size.
    """
    reviews = stg_message_reviews.select(
        F.col("message_id").alias("__review_message_id"),
        F.col("rating").alias("message_rating"),
        F.col("review_category").alias("message_review_category"))
    x = stg_messages.join(reviews, F.col("id") == F.col("__review_message_id"), "left")
    conv = stg_conversations.select(F.col("conversation_sk").alias("__conv_sk"), "user_sk")
    x = x.join(conv, F.col("conversation_sk") == F.col("__conv_sk"), "left")
    return priced_messages(x, dim_models_df, sized).select(*S.FCT_MESSAGES.fieldNames())


def priced_messages(x: DataFrame, dim_models_df: DataFrame, sized: bool = False, also=()) -> DataFrame:
    """Staged messages with the price version in force and exact costs; other columns of the fact, and those in ``also``, pass through if there.

    Reports that read neither users nor reviews start here and save the fact's two large joins.
    """
    also = [*also, *(c for c in ("user_sk", "message_rating", "message_review_category") if c in x.columns)]
    versions = dim_models_df.select(
        F.col("model_id").alias("__v_model_id"), F.col("model_sk").alias("__v_model_sk"),
        F.col("prompt_price_per_1k").alias("__v_prompt_price"),
        F.col("completion_price_per_1k").alias("__v_completion_price"),
        F.col("valid_from").alias("__v_from"), F.col("valid_to").alias("__v_to"))
    x = point_in_time_join(x, versions, "model_id", "__v_model_id", "created_at",
                           valid_from="__v_from", valid_to="__v_to", broadcast=not sized)
    matched = F.col("__v_model_sk").isNotNull()
    prompt_cost = token_cost("prompt_tokens", "__v_prompt_price")
    completion_cost = token_cost("completion_tokens", "__v_completion_price")
    total_tokens, total_cost = usage_totals("prompt_tokens", "completion_tokens", prompt_cost, completion_cost)
    return x.select(
        F.col("id").alias("message_id"),
        date_key("created_at").alias("date_key"),
        "conversation_sk",
        resolve_unmatched(matched, F.col("__v_model_id"), C.UNKNOWN_MODEL).alias("model_id"),
        resolve_unmatched(matched, F.col("__v_model_sk"), UNKNOWN_MODEL_SK).alias("model_sk"),
        "is_error", "is_user_prompt", "is_user_uploaded_file", "is_model_answer_file", "is_model_answer_text",
        "prompt_tokens",
        prompt_cost.alias("prompt_cost"),
        "completion_tokens",
        completion_cost.alias("completion_cost"),
        total_tokens.alias("total_tokens"),
        total_cost.alias("total_cost"),
        *also, "created_at")
