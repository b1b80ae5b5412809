"""Column expressions shared by the operators: exact money, UTC calendar arithmetic."""

from ledgerline.functions.dates import (
    add_days,
    add_months_keep_time,
    days_between_dates,
    month_of,
    whole_days,
)
from ledgerline.functions.ids import derived_id
from ledgerline.functions.money import (
    annual_value,
    half_up_integer,
    monthly_value,
    mrr_from_annual,
    pct,
    ratio,
    round_money,
)

__all__ = [
    "add_days",
    "add_months_keep_time",
    "annual_value",
    "days_between_dates",
    "derived_id",
    "half_up_integer",
    "month_of",
    "monthly_value",
    "mrr_from_annual",
    "pct",
    "ratio",
    "round_money",
    "whole_days",
]
