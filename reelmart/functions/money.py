"""Price and sales expressions. Amounts use decimal types so equal totals always tie in rankings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, when

from reelmart.rules import UNIT_PRICE_RANGE
from reelmart.schema import PRICE, SALES


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. ``least`` and ``greatest`` would replace null with a bound."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def to_cents(amount: Column) -> Column:
    """Round half-even to two decimal places and cast to ``PRICE``; return null on overflow."""
    return bround(amount, 2).try_cast(PRICE)


def ticket_total(unit_price: Column, tickets: Column) -> Column:
    """Compute the purchase total. Only the total is rounded, not the clamped unit price."""
    return to_cents(clamp(unit_price, *UNIT_PRICE_RANGE) * tickets)


def sales_sum(amount: str | Column = "total_price") -> Column:
    """Aggregate amounts into an exact sum; return null if all are null."""
    return F.sum(amount).cast(SALES)


def sum_sales_or_zero(amount: str | Column = "total_price") -> Column:
    """Aggregate amounts into an exact sum, treating nulls as 0."""
    return sum_or_zero(amount).cast(SALES)


def sum_or_zero(value: str | Column) -> Column:
    """Aggregate values into a sum; return 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
