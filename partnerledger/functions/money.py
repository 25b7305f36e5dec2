"""Exact decimal arithmetic. Amounts are rounded once, at the end, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
RATE = "decimal(5,2)"
LINE_AMOUNT = "decimal(12,2)"
TOTAL = "decimal(20,2)"


def round_to_cents(amount: Column, data_type: str = TOTAL) -> Column:
    """Round to cents."""
    return amount.cast(data_type)


def percent_of(amount: Column, rate: Column | Decimal) -> Column:
    """Return ``rate`` percent of ``amount``, unrounded. Uses multiplication because division would lose precision."""
    return amount * F.lit(rate).cast(RATE) * F.lit("0.01").cast("decimal(2,2)")


def sum_if(condition: Column, amount_col: str) -> Column:
    """Sum ``amount_col`` over rows matching ``condition``, returning null if there are no values."""
    return round_to_cents(F.sum(F.when(condition, F.col(amount_col))))


def null_to_zero(amount: Column | str) -> Column:
    """Coalesce a null amount to zero and round to cents."""
    return round_to_cents(F.coalesce(amount, F.lit(0)))
