"""A hand-made six-subscription example whose expected metric values are worked out by
hand. All names, ids and amounts are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from ledgerline.model import SCHEMAS, Tables

UTC = timezone.utc
AS_OF = datetime(2024, 7, 1, tzinfo=UTC)


def ts(y, m, d, h=0, mi=0):
    return datetime(y, m, d, h, mi, tzinfo=UTC)


PLANS = [
    ("1", "Basic", "199.00", "1990.00", 3),
    ("2", "Pro", "499.00", "4990.00", 10),
    ("3", "Business", "999.00", "9990.00", 50),
]
CUSTOMERS = [
    ("1", "Acme", "acme@example.test", "ZA", ts(2024, 1, 1)),
    ("2", "Birch", "birch@example.test", "US", ts(2024, 1, 1)),
    ("3", "Cobalt", "cobalt@example.test", "ZA", ts(2024, 1, 1)),
    ("4", "Delta", "delta@example.test", None, ts(2024, 1, 1)),
    ("5", "Elm", "elm@example.test", "GB", ts(2024, 1, 1)),
    ("6", "Fir", "fir@example.test", "GB", ts(2024, 1, 1)),
]
SUBSCRIPTIONS = [
    ("11", "1", "2", "active", "monthly", ts(2024, 1, 15, 10), None, None),
    ("12", "2", "1", "cancelled", "annual", ts(2024, 1, 31, 12), ts(2024, 2, 29, 12), None),
    ("13", "2", "3", "active", "monthly", ts(2024, 4, 20), None, None),
    ("14", "3", "2", "active", "annual", ts(2024, 2, 1), None, None),
    ("15", "4", "2", "cancelled", "monthly", ts(2024, 2, 10, 18), ts(2024, 5, 12, 6), None),
    ("16", "5", "1", "trialing", "monthly", ts(2024, 6, 20), None, ts(2024, 7, 4)),
]
PLAN_CHANGES = [
    ("c1", "11", "1", "1", "2", ts(2024, 3, 10)),
    ("c2", "14", "3", "3", "2", ts(2024, 4, 5)),
]
# (invoice id, subscription, customer, amount, status, period_start, days, attempts)
_INVOICES = [
    ("101", "11", "1", "199.00", "paid", date(2024, 1, 15), 30, [("succeeded", ts(2024, 1, 17))]),
    ("102", "11", "1", "199.00", "paid", date(2024, 2, 14), 30,
     [("failed", ts(2024, 2, 15)), ("succeeded", ts(2024, 2, 22))]),
    ("103", "12", "2", "1990.00", "paid", date(2024, 1, 31), 365, [("succeeded", ts(2024, 2, 2))]),
    ("104", "13", "2", "999.00", "paid", date(2024, 4, 20), 30, [("succeeded", ts(2024, 4, 22))]),
    ("105", "14", "3", "9990.00", "paid", date(2024, 2, 1), 365, [("succeeded", ts(2024, 2, 3))]),
    ("106", "15", "4", "499.00", "paid", date(2024, 2, 10), 30, [("succeeded", ts(2024, 2, 12))]),
    ("107", "15", "4", "499.00", "unpaid", date(2024, 3, 11), 30,
     [("failed", ts(2024, 3, 12)), ("failed", ts(2024, 3, 19))]),
    ("108", "13", "2", "999.00", "void", date(2024, 5, 20), 30, [("refunded", ts(2024, 5, 22))]),
]


def invoice_rows():
    rows = []
    for iid, sub, cust, amount, status, start, days, attempts in _INVOICES:
        paid = [a for s, a in attempts if s == "succeeded"]
        rows.append((iid, sub, cust, amount, "ZAR", status, start, start + timedelta(days=days),
                     paid[0] if status == "paid" else None, datetime.combine(start, datetime.min.time(), UTC)))
    return rows


def payment_rows():
    rows = []
    for iid, _, cust, amount, _, _, _, attempts in _INVOICES:
        for n, (status, at) in enumerate(attempts):
            rows.append((f"p{iid}-{n}", iid, cust, amount, "card", status, at))
    return rows


EVENTS = [
    ("e1", "1", "signup", None, "1", ts(2024, 1, 15, 10), None),
    ("e2", "1", "upgrade", "1", "2", ts(2024, 3, 10), '{"from": "Basic", "to": "Pro", "proration": 200.00}'),
    ("e3", "3", "downgrade", "3", "2", ts(2024, 4, 5), '{"from": "Business", "to": "Pro", "proration": -416.67}'),
    ("e4", "2", "churn", "1", None, ts(2024, 2, 29, 12), '{"reason": "voluntary"}'),
]


def _frame(spark, name, rows):
    schema = SCHEMAS[name]
    money = {f.name for f in schema.fields if f.dataType.typeName() == "decimal"}
    from decimal import Decimal

    fixed = [tuple(Decimal(v) if f.name in money and v is not None else v for f, v in zip(schema.fields, r))
             for r in rows]
    return spark.createDataFrame(fixed, schema)


def example_tables(spark) -> Tables:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(
        plans=_frame(spark, "plans", PLANS),
        customers=_frame(spark, "customers", CUSTOMERS),
        subscriptions=_frame(spark, "subscriptions", SUBSCRIPTIONS),
        invoices=_frame(spark, "invoices", invoice_rows()),
        payments=_frame(spark, "payments", payment_rows()),
        lifecycle_events=_frame(spark, "lifecycle_events", EVENTS),
        plan_changes=_frame(spark, "plan_changes", PLAN_CHANGES),
    )
