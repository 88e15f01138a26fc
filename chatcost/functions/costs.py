"""Exact money arithmetic on token counts and per-1,000-token prices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_TYPE = "decimal(20,8)"
# A price has 5 decimals; dividing by 1,000 as an exact decimal multiply by
# 0.001 keeps all 8 decimals of the cost, where a division would round.
PER_TOKEN = Decimal("0.001")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_cost(tokens, price_per_1k) -> Column:
    """tokens x coalesce(price, 0) / 1000, exact, as decimal(20,8)."""
    price = F.coalesce(_col(price_per_1k), F.lit(Decimal("0")).cast("decimal(10,5)"))
    return (_col(tokens).cast("decimal(20,0)") * price * F.lit(PER_TOKEN)).cast(COST_TYPE)


def usage_totals(prompt_tokens, completion_tokens, prompt_cost, completion_cost) -> tuple[Column, Column]:
    """Total tokens and total cost of one message."""
    total_tokens = (_col(prompt_tokens) + _col(completion_tokens)).cast("bigint")
    total_cost = (_col(prompt_cost) + _col(completion_cost)).cast(COST_TYPE)
    return total_tokens, total_cost
