"""Column expressions built from Spark's built-in functions only."""

from chatcost.functions.costs import token_cost, usage_totals
from chatcost.functions.dates import (calendar_attributes, date_key, date_spine, month_start,
                                      seconds_between, week_start, whole_days_between)
from chatcost.functions.keys import foreign_key, surrogate_key, version_key

__all__ = [
    "calendar_attributes", "date_key", "date_spine", "foreign_key", "month_start",
    "seconds_between", "surrogate_key", "token_cost", "usage_totals", "version_key",
    "week_start", "whole_days_between",
]
