"""Exact decimal money arithmetic.

Spark keeps only six decimals when it divides narrow decimals, so a per-row division by
12 followed by a sum drifts. These helpers sum the exact annual value and divide once,
with the denominator widened so the quotient keeps enough digits for a single half-up
rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def annual_value(cycle: Column, price_monthly: Column, price_annual: Column) -> Column:
    """Yearly list value: the annual price for cycle exactly 'annual', else 12 x monthly."""
    return (
        F.when(cycle == F.lit("annual"), price_annual)
        .otherwise(price_monthly * F.lit(12))
        .cast("decimal(12,2)")
    )


def monthly_value(cycle: Column, price_monthly: Column, price_annual: Column) -> Column:
    """A subscription normalised to a month, rounded half-up to cents."""
    return round_money(ratio(annual_value(cycle, price_monthly, price_annual), F.lit(12)), 2, "decimal(12,2)")


def ratio(num: Column, den: Column) -> Column:
    """num / den without precision loss; NULL when den is 0 or NULL.

    The denominator is widened to decimal(20,0) (or decimal(22,2) when it carries
    cents) so Spark's result scale is large enough to round once afterwards.
    """
    return F.try_divide(num.cast("decimal(24,2)"), den.cast("decimal(22,2)"))


def pct(num: Column, den: Column, places: int, out: str) -> Column:
    """num / den x 100, rounded half-up; NULL on a zero base."""
    return round_money(F.try_divide((num * F.lit(100)).cast("decimal(26,2)"), den.cast("decimal(22,2)")), places, out)


def round_money(x: Column, places: int = 2, out: str = "decimal(20,2)") -> Column:
    """Half-up rounding (ties away from zero) to ``places`` and a fixed output type."""
    return F.round(x, places).cast(out)


def mrr_from_annual(annual_sum: Column, out: str = "decimal(20,2)") -> Column:
    """Monthly recurring revenue from an exact sum of annual values."""
    return round_money(ratio(annual_sum, F.lit(12)), 2, out)


def half_up_integer(x: Column) -> Column:
    """Round to an integer with halves toward positive infinity (floor(x + 0.5))."""
    return F.floor(x + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")
