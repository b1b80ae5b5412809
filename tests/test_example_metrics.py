"""Metric values on the hand-made six-subscription example, worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from example_tables import AS_OF, example_tables
from ledgerline.operators import billing, dashboard, metrics


@pytest.fixture(scope="module")
def t(spark):
    return example_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_mrr_summary_sums_exact_annual_values(t):
    # 22966 / 12 = 1913.833..., and ARR is not 12 x the rounded MRR.
    assert rows(metrics.mrr_summary(t)) == [(D("1913.83"), D("22966.00"), 3)]


def test_arpu_has_overall_row_and_no_row_for_plans_without_actives(t):
    assert rows(metrics.arpu(t)) == [
        ("Business", 1, D("999.00")),
        ("Overall", 3, D("637.94")),
        ("Pro", 2, D("457.42")),
    ]


def test_monthly_churn_divides_by_starts_and_drops_months_without_starts(t):
    assert rows(metrics.monthly_churn(t)) == [
        (date(2024, 1, 1), 2, 0, D("0.00")),
        (date(2024, 2, 1), 2, 1, D("50.00")),
        (date(2024, 4, 1), 1, 0, D("0.00")),
        (date(2024, 6, 1), 1, 0, D("0.00")),
    ]


def test_net_revenue_retention_by_subscription_start_month(t):
    assert rows(metrics.net_revenue_retention(t)) == [
        (date(2024, 1, 1), D("664.83"), D("499.00"), D("75.1")),
        (date(2024, 2, 1), D("914.83"), D("415.83"), D("45.5")),
        (date(2024, 4, 1), D("999.00"), D("999.00"), D("100.0")),
        (date(2024, 6, 1), D("199.00"), D("0.00"), D("0.0")),
    ]


def test_mrr_movement_and_running_total(t):
    assert rows(metrics.mrr_movement(t)) == [
        (date(2024, 1, 1), D("664.83"), D("0.00"), D("0.00"), D("0.00"), D("664.83")),
        (date(2024, 2, 1), D("914.83"), D("0.00"), D("0.00"), D("165.83"), D("749.00")),
        (date(2024, 3, 1), D("0.00"), D("300.00"), D("0.00"), D("0.00"), D("300.00")),
        (date(2024, 4, 1), D("0.00"), D("0.00"), D("500.00"), D("0.00"), D("-500.00")),
        (date(2024, 5, 1), D("0.00"), D("0.00"), D("0.00"), D("499.00"), D("-499.00")),
        (date(2024, 6, 1), D("199.00"), D("0.00"), D("0.00"), D("0.00"), D("199.00")),
    ]
    running = [r[1] for r in rows(dashboard.running_mrr(t))]
    # Ends at 913.83, not at the current MRR: the bridge does not reconcile.
    assert running == [D("664.83"), D("1413.83"), D("1713.83"), D("1213.83"), D("714.83"), D("913.83")]


def test_customer_ltv_joins_revenue_on_customer(t):
    got = [(r.name, r.plan, r.status, r.lifetime_revenue, r.total_payments, r.months_as_customer)
           for r in metrics.customer_ltv(t, AS_OF).collect()]
    assert got == [
        ("Cobalt", "Pro", "active", D("9990.00"), 1, D("5.0")),
        ("Birch", "Basic", "cancelled", D("2989.00"), 2, D("1.0")),
        ("Birch", "Business", "active", D("2989.00"), 2, D("2.4")),
        ("Delta", "Pro", "cancelled", D("499.00"), 1, D("3.0")),
        ("Acme", "Pro", "active", D("398.00"), 2, D("5.6")),
        ("Elm", "Basic", "trialing", D("0.00"), 0, D("0.4")),
    ]


def test_cohort_retention_uses_clamped_month_ends(t):
    assert rows(metrics.cohort_retention(t)) == [
        (date(2024, 1, 1), 2, D("50.0"), D("100.0"), D("100.0"), D("100.0")),
        (date(2024, 2, 1), 2, D("100.0"), D("100.0"), D("50.0"), D("50.0")),
        (date(2024, 6, 1), 1, D("100.0"), D("100.0"), D("100.0"), D("100.0")),
    ]


def test_retention_matrix_blanks_horizons_not_reached(t):
    grid = {r.cohort: r for r in dashboard.retention_matrix(t, AS_OF).collect()}
    jan = grid[date(2024, 1, 1)]
    assert (jan.pct_m0, jan.pct_m1, jan.pct_m3, jan.pct_m5, jan.pct_m6) == (D("100.0"), D("50.0"), D("100.0"), D("100.0"), None)
    assert grid[date(2024, 6, 1)].pct_m1 is None


def test_revenue_by_country_counts_succeeded_payments_only(t):
    assert rows(metrics.revenue_by_country(t)) == [
        ("ZA", 2, 3, D("10388.00"), D("3462.67"), D("5194.00")),
        ("US", 1, 2, D("2989.00"), D("1494.50"), D("2989.00")),
        (None, 1, 1, D("499.00"), D("499.00"), D("499.00")),
    ]


def test_dashboard_figures(t):
    assert rows(dashboard.mrr_growth(t)) == [(37, D("27.8"))]
    assert rows(dashboard.run_rate(t)) == [(D("1913.83"), D("22966.00"), D("63.79"))]
    assert rows(dashboard.average_top_ltv(t, AS_OF)) == [(2811,)]
    snap = dashboard.kpi_snapshot(t, AS_OF).collect()[0]
    assert (snap.arpu, snap.churn_pct, snap.renewal_pct, snap.ltv, snap.nrr) == (638, D("0.0"), D("100.0"), 2811, 0)
    assert (snap.mom_growth_pct, snap.total_growth_pct) == (D("27.8"), 37)


def test_billing_rules(t):
    periods = {}
    for r in billing.billing_schedule(t, AS_OF).collect():
        periods[r.subscription_id] = periods.get(r.subscription_id, 0) + 1
    assert periods == {"11": 6, "12": 1, "13": 3, "14": 1, "15": 4, "16": 1}
    settled = {r.invoice_id: r.outcome for r in billing.settle_invoices(t).collect()}
    assert settled["102"] == "paid_on_retry"
    assert settled["107"] == "retries_exhausted"
    assert settled["101"] == "paid_first_attempt"
    assert settled["108"] == "void"
