"""Explicit schemas of the raw tables and of every model the engine builds."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
    "boolean": T.BooleanType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _TYPES[name]


def _schema(columns: str) -> T.StructType:
    """Schema from a "name type, name type" list (decimal(p,s) allowed)."""
    parts = re.split(r",\s*(?![^()]*\))", columns)
    return T.StructType([T.StructField(n, _type(t)) for n, t in (p.split() for p in parts)])


# Raw tables as synced from the app database. Every column is nullable; the
# sync stamps each row with _extracted_at.
RAW = {
    "raw_users": _schema(
        "id string, email string, display_name string, country_code string, "
        "signup_at timestamp_ntz, _extracted_at timestamp_ntz"),
    "raw_plans": _schema(
        "id string, plan_type string, monthly_price_usd decimal(8,2), _extracted_at timestamp_ntz"),
    "raw_user_subscriptions": _schema(
        "id bigint, user_id string, plan_id string, start_time timestamp_ntz, "
        "end_time timestamp_ntz, _extracted_at timestamp_ntz"),
    "raw_models": _schema(
        "id string, provider string, is_active boolean, updated_at timestamp_ntz, "
        "prompt_price_per_1k decimal(10,5), completion_price_per_1k decimal(10,5), "
        "context_window int, _extracted_at timestamp_ntz"),
    "raw_conversations": _schema(
        "id string, user_id string, title string, created_at timestamp_ntz, _extracted_at timestamp_ntz"),
    "raw_messages": _schema(
        "id string, conversation_id string, model_id string, prompt_tokens bigint, "
        "completion_tokens bigint, is_error boolean, user_prompt string, user_file_url string, "
        "model_answer_text string, model_answer_file_url string, created_at timestamp_ntz, "
        "_extracted_at timestamp_ntz"),
    "raw_app_reviews": _schema(
        "id bigint, user_id string, rating int, review_text string, platform string, "
        "created_at timestamp_ntz, _extracted_at timestamp_ntz"),
    "raw_message_reviews": _schema(
        "id bigint, message_id string, rating string, category string, comment string, "
        "created_at timestamp_ntz, _extracted_at timestamp_ntz"),
}

STG_USERS = _schema(
    "user_id string, user_sk string, newest_plan_id string, start_of_newest_plan timestamp_ntz, "
    "end_of_newest_plan timestamp_ntz, _extracted_at timestamp_ntz")
STG_PLANS = _schema("id string, plan_type string")
STG_MODELS = _schema(
    "id string, model_sk string, provider string, is_active boolean, updated_at timestamp_ntz, "
    "prompt_price_per_1k decimal(10,5), completion_price_per_1k decimal(10,5), _extracted_at timestamp_ntz")
STG_CONVERSATIONS = _schema(
    "id string, conversation_sk string, user_sk string, created_at timestamp_ntz, _extracted_at timestamp_ntz")
STG_MESSAGES = _schema(
    "id string, conversation_sk string, model_id string, prompt_tokens bigint, completion_tokens bigint, "
    "is_error boolean, is_user_prompt boolean, is_user_uploaded_file boolean, is_model_answer_file boolean, "
    "is_model_answer_text boolean, created_at timestamp_ntz, _extracted_at timestamp_ntz")
STG_APP_REVIEWS = _schema("user_sk string, latest_rating int")
STG_MESSAGE_REVIEWS = _schema("id bigint, message_id string, rating string, review_category string")

MODEL_HISTORY = _schema(
    "id string, model_sk string, provider string, is_active boolean, updated_at timestamp_ntz, "
    "prompt_price_per_1k decimal(10,5), completion_price_per_1k decimal(10,5), _extracted_at timestamp_ntz, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz")
DIM_MODELS = _schema(
    "model_sk string, model_id string, provider string, is_model_active boolean, updated_at timestamp_ntz, "
    "prompt_price_per_1k decimal(10,5), completion_price_per_1k decimal(10,5), valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean")
DIM_USERS = _schema(
    "user_id string, user_sk string, newest_plan_id string, newest_plan_type string, "
    "start_of_newest_plan timestamp_ntz, end_of_newest_plan timestamp_ntz, latest_rating int")
DIM_DATE = _schema(
    "date_key int, date_day date, day_of_month int, day_of_week_name_short string, week_of_year int, "
    "week_start_date date, month_of_year int, month_name_short string, month_start_date date, "
    "month_end_date date, quarter_of_year int, year_number int")
FCT_MESSAGES = _schema(
    "message_id string, date_key int, conversation_sk string, user_sk string, model_id string, "
    "model_sk string, is_error boolean, is_user_prompt boolean, is_user_uploaded_file boolean, "
    "is_model_answer_file boolean, is_model_answer_text boolean, prompt_tokens bigint, "
    "prompt_cost decimal(20,8), completion_tokens bigint, completion_cost decimal(20,8), "
    "total_tokens bigint, total_cost decimal(20,8), message_rating string, "
    "message_review_category string, created_at timestamp_ntz")

CHECK_RESULT = _schema("check_name string, failures bigint, warn_if bigint, error_if bigint, status string")

FACT_COLUMNS = FCT_MESSAGES.fieldNames()
