"""UTC calendar helpers. The session time zone must be UTC (see ``session.configure``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def whole_days(start: Column, end: Column) -> Column:
    """Whole elapsed 24-hour periods from start to end, truncated toward zero."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    whole = F.abs(diff) - F.abs(diff) % F.lit(MICROS_PER_DAY)
    # whole is an exact multiple of a day, so the division is exact.
    return (F.signum(diff) * (whole / F.lit(MICROS_PER_DAY))).cast("bigint")


def add_months_keep_time(ts: Column, months: int) -> Column:
    """ts plus whole calendar months, keeping the time of day; 31 Jan + 1 month = end of Feb."""
    return ts + F.make_ym_interval(F.lit(0), F.lit(months))


def add_days(ts: Column, days) -> Column:
    """ts plus a number of 24-hour days (an int or a Column)."""
    n = days if isinstance(days, Column) else F.lit(days)
    return ts + F.make_dt_interval(n)


def days_between_dates(start: Column, end: Column) -> Column:
    """end - start in days for two dates."""
    return F.datediff(end, start)
