"""Physical plans of the reports: no row-at-a-time Python, no Cartesian products, filters
and column pruning reaching the Parquet scan, the plan catalogue broadcast."""

from __future__ import annotations

import pytest

from ledgerline import reports

READ_ONLY = [
    "mrr_summary", "monthly_churn", "customer_ltv", "arpu", "net_revenue_retention", "mrr_movement",
    "customer_cohorts", "cohort_retention", "revenue_by_country", "mrr_by_country", "mrr_history",
    "running_mrr", "mrr_growth", "run_rate", "average_top_ltv", "kpi_snapshot", "health_bands",
    "retention_matrix", "retention_cell_bands", "resolve_status", "billing_schedule", "settle_invoices",
    "payments_from_invoices", "classify_churn", "detect_reactivations", "derive_lifecycle_events",
    "classify_plan_changes", "prorate_plan_changes", "plan_change_events", "attribute_events_to_subscriptions",
    "event_metadata", "check_not_null", "check_unique", "check_enums", "check_references", "check_lengths",
    "check_invariants", "reconcile_churn_events", "reconcile_invoice_payments", "check_billing_continuity",
    "customer_360", "monthly_collected_revenue", "dunning_queue", "survival_by_plan", "trial_conversion",
    "plan_change_summary", "revenue_concentration", "renewals_due", "approx_paying_customers_by_month",
    "approx_ltv_quantiles", "revenue_in_reporting_currency",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_and_no_cartesian_product(spark, sf001, name):
    plan = plan_text(getattr(reports, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_status_filter_and_columns_reach_the_scan(spark, sf001):
    df = reports.mrr_summary(spark, sf001)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)" in plan
    assert "ReadSchema: struct<plan_id:string,status:string,billing_cycle:string>" in plan
    assert "BroadcastHashJoin" in plan


def test_payments_are_reduced_before_joining_customers(spark, sf001):
    plan = plan_text(reports.revenue_by_country(spark, sf001))
    # Partial aggregation runs below the first exchange of the payments side.
    assert plan.count("HashAggregate") >= 4
