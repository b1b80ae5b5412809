"""Runnable jobs: one function per report, taking a session and the folder holding the
seven tables (``<location>/<table>.parquet``), and returning a DataFrame.

Read-only reports return a lazy DataFrame. Jobs that write (refreshes, quarantine,
publication, streams) write into a new folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote. All use the data's
"now", ``AS_OF`` (2026-01-01 00:00 UTC).
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ledgerline.model import AS_OF, TABLE_NAMES, Tables
from ledgerline.operators import analytics, billing, cash, churn_model, currency, dashboard, event_checks, graphs, lifecycle, metrics, quality, segments, statements, timelines, violations
from ledgerline.plans import accounts, corrections, pseudonyms, refresh
from ledgerline.session import new_work_dir
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_exchange_rates, load_tables as _load, table_counts, table_path
from ledgerline import streaming
from ledgerline.streaming import payment_loss


def tables(spark: SparkSession, location: str) -> Tables:
    return _load(spark, location)


def work_store(spark: SparkSession, name: str, location: str | None = None) -> TableStore:
    """A fresh store for one run; with ``location`` the source tables are its first version."""
    store = TableStore(spark, new_work_dir(spark, name))
    if location is not None:
        store.seed(location, TABLE_NAMES)
    return store


# Timelines


def subscription_plan_history(spark: SparkSession, location: str) -> DataFrame:
    return timelines.subscription_plan_history(tables(spark, location), AS_OF)


def recognised_revenue(spark: SparkSession, location: str) -> DataFrame:
    return timelines.recognised_revenue(tables(spark, location))


def subscription_lifetime_value(spark: SparkSession, location: str) -> DataFrame:
    return timelines.subscription_lifetime_value(tables(spark, location), AS_OF)


def mrr_forecast(spark: SparkSession, location: str) -> DataFrame:
    return timelines.mrr_forecast(tables(spark, location))


def account_statements(spark: SparkSession, location: str) -> DataFrame:
    return statements.account_statements(tables(spark, location), AS_OF)


def customer_mrr_changes(spark: SparkSession, location: str) -> DataFrame:
    return statements.customer_mrr_changes(tables(spark, location), AS_OF)


def cash_forecast(spark: SparkSession, location: str) -> DataFrame:
    return cash.cash_forecast(tables(spark, location), AS_OF)


def audit_violations(spark: SparkSession, location: str) -> DataFrame:
    return violations.audit_violations(tables(spark, location))


# Metrics


def subscription_monthly_value(spark: SparkSession, location: str) -> DataFrame:
    return metrics.subscription_monthly_value(tables(spark, location))


def mrr_summary(spark: SparkSession, location: str) -> DataFrame:
    return metrics.mrr_summary(tables(spark, location))


def monthly_churn(spark: SparkSession, location: str) -> DataFrame:
    return metrics.monthly_churn(tables(spark, location))


def customer_ltv(spark: SparkSession, location: str) -> DataFrame:
    return metrics.customer_ltv(tables(spark, location), AS_OF)


def arpu(spark: SparkSession, location: str) -> DataFrame:
    return metrics.arpu(tables(spark, location))


def net_revenue_retention(spark: SparkSession, location: str) -> DataFrame:
    return metrics.net_revenue_retention(tables(spark, location))


def mrr_movement(spark: SparkSession, location: str) -> DataFrame:
    return metrics.mrr_movement(tables(spark, location))


def customer_cohorts(spark: SparkSession, location: str) -> DataFrame:
    return metrics.customer_cohorts(tables(spark, location))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return metrics.cohort_retention(tables(spark, location))


def revenue_by_country(spark: SparkSession, location: str) -> DataFrame:
    return metrics.revenue_by_country(tables(spark, location))


def mrr_by_country(spark: SparkSession, location: str) -> DataFrame:
    return metrics.mrr_by_country(tables(spark, location))


def mrr_history(spark: SparkSession, location: str) -> DataFrame:
    return metrics.mrr_history(tables(spark, location))


# Dashboard figures


def running_mrr(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.running_mrr(tables(spark, location))


def mrr_growth(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.mrr_growth(tables(spark, location))


def run_rate(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.run_rate(tables(spark, location))


def average_top_ltv(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.average_top_ltv(tables(spark, location), AS_OF)


def kpi_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.kpi_snapshot(tables(spark, location), AS_OF)


def health_bands(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.health_bands(tables(spark, location))


def retention_matrix(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.retention_matrix(tables(spark, location), AS_OF)


def retention_cell_bands(spark: SparkSession, location: str) -> DataFrame:
    return dashboard.retention_cell_bands(tables(spark, location), AS_OF)


# Billing and lifecycle rules


def resolve_status(spark: SparkSession, location: str) -> DataFrame:
    return billing.resolve_status(tables(spark, location).subscriptions, AS_OF)


def billing_schedule(spark: SparkSession, location: str) -> DataFrame:
    return billing.billing_schedule(tables(spark, location), AS_OF)


def settle_invoices(spark: SparkSession, location: str) -> DataFrame:
    return billing.settle_invoices(tables(spark, location))


def payments_from_invoices(spark: SparkSession, location: str) -> DataFrame:
    return billing.payments_from_invoices(tables(spark, location)).select(
        "invoice_id", "customer_id", "amount", "status", "processed_at")


def classify_churn(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.classify_churn(tables(spark, location), AS_OF)


def detect_reactivations(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.detect_reactivations(tables(spark, location), AS_OF)


def derive_lifecycle_events(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.derive_lifecycle_events(tables(spark, location), AS_OF)


def classify_plan_changes(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.classify_plan_changes(tables(spark, location), AS_OF)


def prorate_plan_changes(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.prorate_plan_changes(tables(spark, location))


def plan_change_events(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.plan_change_events(tables(spark, location))


def attribute_events_to_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.attribute_events_to_subscriptions(tables(spark, location))


def event_metadata(spark: SparkSession, location: str) -> DataFrame:
    return lifecycle.event_metadata(tables(spark, location))


# Quality and reconciliation


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_not_null(tables(spark, location))


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_unique(tables(spark, location))


def check_enums(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_enums(tables(spark, location))


def check_references(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_references(tables(spark, location))


def check_lengths(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_lengths(tables(spark, location))


def check_invariants(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_invariants(tables(spark, location), AS_OF)


def reconcile_churn_events(spark: SparkSession, location: str) -> DataFrame:
    return quality.reconcile_churn_events(tables(spark, location), AS_OF)


def reconcile_invoice_payments(spark: SparkSession, location: str) -> DataFrame:
    return quality.reconcile_invoice_payments(tables(spark, location))


def duplicate_customer_groups(spark: SparkSession, location: str) -> DataFrame:
    return quality.duplicate_customer_groups(tables(spark, location))


def check_billing_continuity(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_billing_continuity(tables(spark, location))


# Further analytics


def customer_360(spark: SparkSession, location: str) -> DataFrame:
    return analytics.customer_360(tables(spark, location), AS_OF)


def monthly_collected_revenue(spark: SparkSession, location: str) -> DataFrame:
    return analytics.monthly_collected_revenue(tables(spark, location))


def payment_method_mix(spark: SparkSession, location: str) -> DataFrame:
    return analytics.payment_method_mix(tables(spark, location))


def invoice_aging_buckets(spark: SparkSession, location: str) -> DataFrame:
    return analytics.invoice_aging_buckets(tables(spark, location), AS_OF)


def customer_health_scores(spark: SparkSession, location: str) -> DataFrame:
    return analytics.customer_health_scores(tables(spark, location), AS_OF)


def dunning_queue(spark: SparkSession, location: str) -> DataFrame:
    return analytics.dunning_queue(tables(spark, location), AS_OF)


def survival_by_plan(spark: SparkSession, location: str) -> DataFrame:
    return analytics.survival_by_plan(tables(spark, location), AS_OF)


def trial_conversion(spark: SparkSession, location: str) -> DataFrame:
    return analytics.trial_conversion(tables(spark, location), AS_OF)


def plan_change_summary(spark: SparkSession, location: str) -> DataFrame:
    return analytics.plan_change_summary(tables(spark, location))


def revenue_concentration(spark: SparkSession, location: str) -> DataFrame:
    return analytics.revenue_concentration(tables(spark, location))


def renewals_due(spark: SparkSession, location: str) -> DataFrame:
    return analytics.renewals_due(tables(spark, location), AS_OF)


def approx_paying_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return analytics.approx_paying_customers_by_month(tables(spark, location))


def approx_ltv_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return analytics.approx_ltv_quantiles(tables(spark, location))


def revenue_in_reporting_currency(spark: SparkSession, location: str) -> DataFrame:
    return currency.revenue_in_reporting_currency(tables(spark, location), load_exchange_rates(spark, location))


def revenue_in_local_currency(spark: SparkSession, location: str) -> DataFrame:
    return currency.revenue_in_local_currency(tables(spark, location), load_exchange_rates(spark, location))


def lifecycle_sequence_errors(spark: SparkSession, location: str) -> DataFrame:
    return event_checks.lifecycle_sequence_errors(tables(spark, location))


def event_payload_inventory(spark: SparkSession, location: str) -> DataFrame:
    return event_checks.event_payload_inventory(tables(spark, location))


def segment_retention(spark: SparkSession, location: str) -> DataFrame:
    """Writes the stored summaries first and combines those."""
    store = work_store(spark, "segment_retention")
    store.replace("segments", segments.segment_summaries(tables(spark, location), AS_OF))
    return segments.segment_retention(store.read("segments", segments.SUMMARY))


def churn_propensity_model(spark: SparkSession, location: str) -> DataFrame:
    return churn_model.churn_propensity_model(tables(spark, location), AS_OF)


def account_clusters(spark: SparkSession, location: str) -> DataFrame:
    return graphs.account_clusters(tables(spark, location))


def reactivation_chains(spark: SparkSession, location: str) -> DataFrame:
    return graphs.reactivation_chains(tables(spark, location), AS_OF)


# Loads and writes


def load_tables(spark: SparkSession, location: str) -> DataFrame:
    """Typed load of the seven tables, registered as SQL views, with rows read."""
    return table_counts(_load(spark, location, register=True))


def apply_plan_changes(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "apply_plan_changes", location)
    return refresh.apply_plan_changes(store, store.tables(tables(spark, location)))


def billing_run(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "billing_run", location)
    return refresh.billing_run(store, store.tables(tables(spark, location)), AS_OF)


def lifecycle_refresh(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "lifecycle_refresh", location)
    return refresh.lifecycle_refresh(store, store.tables(tables(spark, location)), AS_OF)


def merge_duplicate_customers(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "merge_duplicate_customers", location)
    return accounts.merge_duplicate_customers(store, store.tables(tables(spark, location)))


def billing_corrections(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "billing_corrections", location)
    return corrections.correct_billing(store, store.tables(tables(spark, location)), AS_OF)


def pseudonymised_copy(spark: SparkSession, location: str) -> DataFrame:
    """Uses a new secret, which is forgotten afterwards, so nobody can link the copy to the tables."""
    store = work_store(spark, "pseudonymised_copy")
    return pseudonyms.write_pseudonymised_copy(store, tables(spark, location), secrets.token_hex(32))


def publish_metrics(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "publish_metrics")
    return refresh.publish_metrics(store, tables(spark, location), AS_OF)


def validate_and_quarantine(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "validate_and_quarantine")
    return refresh.validate_and_quarantine(store, tables(spark, location))


def clean_snapshot(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "clean_snapshot")
    return refresh.clean_snapshot(store, tables(spark, location))


def daily_refresh(spark: SparkSession, location: str) -> DataFrame:
    store = work_store(spark, "daily_refresh")
    return refresh.daily_refresh(store, location, AS_OF)


# Streams: each runs over every file available now, then its sink table is returned.


def _feed_path(location: str, name: str) -> str:
    """Stream source for a table stored as one file or one folder: a glob matching it,
    since the file source lists folders and globs, not single files."""
    return table_path(location, name) + "*"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_payment_ingest(spark: SparkSession, location: str) -> DataFrame:
    tables(spark, location)
    store = work_store(spark, "stream_payment_ingest")
    _finish(streaming.ingest_payments(spark, _feed_path(location, "payments"), store))
    return store.read("payments_sink")


def stream_revenue_by_country(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    store = work_store(spark, "stream_revenue_by_country")
    _finish(streaming.revenue_by_country_stream(spark, _feed_path(location, "payments"), t.customers, store))
    return store.read(
        "revenue_by_country",
        "country string, customers bigint, total_payments bigint, total_revenue decimal(20,2), "
        "avg_payment decimal(20,2), revenue_per_customer decimal(20,2)",
    )


def stream_event_counts(spark: SparkSession, location: str) -> DataFrame:
    tables(spark, location)
    store = work_store(spark, "stream_event_counts")
    _finish(streaming.event_counts_stream(spark, _feed_path(location, "lifecycle_events"), store))
    return store.read("event_counts", "month date, event_type string, events bigint")


def stream_failed_payment_alerts(spark: SparkSession, location: str) -> DataFrame:
    tables(spark, location)
    store = work_store(spark, "stream_failed_payment_alerts")
    _finish(streaming.failed_payment_alerts_stream(spark, _feed_path(location, "payments"), store))
    return streaming.current_alerts(store)


def stream_involuntary_churn(spark: SparkSession, location: str) -> DataFrame:
    tables(spark, location)
    store = work_store(spark, "stream_involuntary_churn")
    _finish(payment_loss.lost_invoices_stream(spark, _feed_path(location, "payments"), store, AS_OF))
    return payment_loss.current_losses(store)
