"""Money conversions: integer cents to decimal yuan without floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YUAN = "decimal(18,2)"


def cents_to_yuan(cents: Column) -> Column:
    """Exact ``cents / 100`` as ``decimal(18,2)``."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(YUAN)


def net_spend_yuan(cents: Column) -> Column:
    """``abs(sum(cents)) / 100``: refunds net off inside the sum before the sign is dropped."""
    return cents_to_yuan(F.abs(F.sum(cents)))


def yuan_sum(amount: Column, zero_if_empty: bool = True) -> Column:
    """Sum of a decimal amount kept at two places; 0.00 instead of null when nothing is known."""
    total = F.sum(amount).cast(YUAN)
    return F.coalesce(total, F.lit(0).cast(YUAN)) if zero_if_empty else total
