"""ledgerline: subscription-revenue analytics on Spark.

The library turns raw exports of a subscription-billing system (plans, customers,
subscriptions, invoices, payments, lifecycle events and plan changes) into recurring
revenue, churn, retention, lifetime value and data-quality results. Every operator is a
function from DataFrames to a lazy DataFrame, so Catalyst plans the whole job and the
work runs on the executors.
"""

from ledgerline.model import AS_OF, Tables
from ledgerline.sources.tables import load_tables

__all__ = ["AS_OF", "Tables", "load_tables"]
