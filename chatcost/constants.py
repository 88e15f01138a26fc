"""Fixed values the models depend on: sentinel members, allow-lists, limits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Natural keys of the "unknown" members that stand in for missing references.
UNKNOWN_USER = "unknown_user"
UNKNOWN_PLAN = "unknown_plan"
UNKNOWN_PLAN_TYPE = "unknown_plan_type"
UNKNOWN_MODEL = "unknown_model"
UNKNOWN_PROVIDER = "unknown_provider"
UNKNOWN_CONVERSATION = "unknown_conversation"

# Timestamps of the sentinel rows: the event time, and the extraction time one
# second later.
SENTINEL_TIME = dt.datetime(1900, 1, 1, 0, 0, 0)
SENTINEL_EXTRACTED = dt.datetime(1900, 1, 1, 0, 0, 1)
# End of the unknown user's plan period.
SENTINEL_PLAN_END = dt.datetime(9999, 12, 31, 23, 59, 59)
# Cap put on the open end of a price version in the model dimension.
OPEN_VERSION_END = dt.datetime(2100, 12, 31, 23, 59, 59)
ZERO_PRICE = Decimal("0.00000")

# Allow-lists (case and white space significant).
PLAN_TYPES = ["Free", "Basic", "Ultra"]
SOURCE_PLAN_IDS = ["plan_free", "plan_basic", "plan_ultra"]
STAGED_PLAN_IDS = ["plan_free", "plan_basic", "plan_ultra", "unknown_plan"]
STAGED_PLAN_TYPES = ["Free", "Basic", "Ultra", "unknown_plan_type"]
APP_RATINGS = [1, 2, 3, 4, 5]
NEUTRAL_APP_RATING = 3
MESSAGE_RATINGS = ["like", "dislike", "1_star", "5_star"]
REVIEW_CATEGORIES = ["Speed", "Relevance", "Formatting", "Accuracy"]
POSITIVE_RATINGS = ["like", "5_star"]
NEGATIVE_RATINGS = ["dislike", "1_star"]

# Calendar span of the date dimension, both ends included.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Late-data window of the incremental fact load, in days.
LOOKBACK_DAYS = 3
# Window of the "recently synced" scope of the business assertions, in days.
RECENT_DAYS = 1

# Freshness limits in hours (warn, error); tables absent here have freshness off.
FRESHNESS_LIMITS = {
    "raw_users": (96, 192),
    "raw_user_subscriptions": (24, 48),
    "raw_conversations": (24, 48),
    "raw_messages": (24, 48),
    "raw_app_reviews": (96, 192),
    "raw_message_reviews": (96, 192),
}

# Thresholds (warn_if, error_if) of the id checks on each raw table.
SOURCE_THRESHOLDS = {
    "raw_users": (None, 1),
    "raw_plans": (None, 1),
    "raw_user_subscriptions": (None, 1),
    "raw_models": (None, 1),
    "raw_conversations": (1, 25),
    "raw_messages": (10, 100),
    "raw_app_reviews": (1, 100),
    "raw_message_reviews": (1, 100),
}

# Thresholds (warn_if, error_if) of the business assertions.
ASSERTION_THRESHOLDS = {
    "assert_total_cost": (None, 1),
    "assert_total_tokens": (None, 1),
    "assert_message_order": (5, 50),
    "assert_conversation_time_fallback": (5, 50),
    "assert_message_time_fallback": (10, 100),
    "assert_model_time_fallback": (1, 2),
    "assert_user_time_fallback": (10, 100),
    "assert_token_bounds": (5, 10),
    "assert_price_range": (None, 1),
    "assert_sentinel_integrity": (None, 1),
    "assert_plan_interval": (1, 5),
}

# Tolerances of the fact's arithmetic assertions.
COST_TOLERANCE = Decimal("0.00001")
TOKEN_TOLERANCE = 1
