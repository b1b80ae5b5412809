"""Table schemas, enumerated domains, declared limits and the ``Tables`` bundle."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The data's "now": history ends at the first instant of 2026 (UTC).
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)

MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "plans": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price_monthly", MONEY),
        T.StructField("price_annual", MONEY),
        T.StructField("max_seats", T.IntegerType()),
    ]),
    "customers": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "subscriptions": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("billing_cycle", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("cancelled_at", T.TimestampType()),
        T.StructField("trial_ends_at", T.TimestampType()),
    ]),
    "invoices": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("paid_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
    ]),
    "payments": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("invoice_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]),
    "lifecycle_events": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("old_plan_id", T.StringType()),
        T.StructField("new_plan_id", T.StringType()),
        T.StructField("occurred_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]),
    "plan_changes": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("subscription_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("old_plan_id", T.StringType()),
        T.StructField("new_plan_id", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
}

TABLE_NAMES = tuple(SCHEMAS)

# Reference data beside the billing tables: the base currency's value of one unit of each other, by day.
EXCHANGE_RATES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate_date", T.DateType()),
    T.StructField("zar_per_unit", T.DecimalType(12, 6)),
    T.StructField("published_at", T.TimestampType()),
])

# Columns the source schema allows to be NULL; every other column is required.
NULLABLE = {
    "customers": {"country"},
    "subscriptions": {"cancelled_at", "trial_ends_at"},
    "invoices": {"paid_at"},
    "payments": {"payment_method"},
    "lifecycle_events": {"old_plan_id", "new_plan_id", "metadata"},
}

# Enumerated domains of the source schema (exact match; NULL passes).
ENUMS = {
    ("subscriptions", "status"): ("active", "cancelled", "paused", "trialing"),
    ("subscriptions", "billing_cycle"): ("monthly", "annual"),
    ("invoices", "status"): ("paid", "unpaid", "void"),
    ("payments", "payment_method"): ("card", "eft", "paypal"),
    ("payments", "status"): ("succeeded", "failed", "refunded"),
    ("lifecycle_events", "event_type"): (
        "signup", "upgrade", "downgrade", "churn", "reactivate", "trial_start", "trial_end",
    ),
}

# Declared string lengths in characters.
LENGTHS = {
    ("customers", "name"): 255,
    ("customers", "email"): 255,
    ("customers", "country"): 2,
    ("plans", "name"): 100,
    ("subscriptions", "status"): 20,
    ("subscriptions", "billing_cycle"): 10,
    ("invoices", "currency"): 3,
    ("invoices", "status"): 10,
    ("payments", "payment_method"): 20,
    ("payments", "status"): 15,
    ("lifecycle_events", "event_type"): 20,
}

# Money columns are NUMERIC(10,2): absolute values must stay below 10^8.
MONEY_COLUMNS = (
    ("plans", "price_monthly"),
    ("plans", "price_annual"),
    ("invoices", "amount"),
    ("payments", "amount"),
)
MONEY_LIMIT = 100_000_000

# Foreign keys: (table, column, referenced table); the referenced column is always id.
REFERENCES = (
    ("subscriptions", "customer_id", "customers"),
    ("subscriptions", "plan_id", "plans"),
    ("invoices", "subscription_id", "subscriptions"),
    ("invoices", "customer_id", "customers"),
    ("payments", "invoice_id", "invoices"),
    ("payments", "customer_id", "customers"),
    ("lifecycle_events", "customer_id", "customers"),
    ("lifecycle_events", "old_plan_id", "plans"),
    ("lifecycle_events", "new_plan_id", "plans"),
    ("plan_changes", "subscription_id", "subscriptions"),
    ("plan_changes", "customer_id", "customers"),
    ("plan_changes", "old_plan_id", "plans"),
    ("plan_changes", "new_plan_id", "plans"),
)

# Unique columns besides every table's id.
UNIQUE = (("customers", "email"), ("plans", "name"))

# Tables delivered with repeated identical rows (equal id means an identical copy).
REPEATED = ("payments", "lifecycle_events", "plan_changes")


class Tables:
    """The seven source tables of one snapshot, as lazy DataFrames.

    A table may be given as a DataFrame or as a zero-argument loader; a loader runs on
    first use only, so a report never lists or checks files of tables it does not read.
    """

    def __init__(self, **frames):
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._sources = frames
        self._cache: dict[str, DataFrame] = {}

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in self._sources:
                raise KeyError(f"table {name} was not given")
            source = self._sources[name]
            self._cache[name] = source() if callable(source) else source
        return self._cache[name]

    plans = property(lambda self: self.get("plans"))
    customers = property(lambda self: self.get("customers"))
    subscriptions = property(lambda self: self.get("subscriptions"))
    invoices = property(lambda self: self.get("invoices"))
    payments = property(lambda self: self.get("payments"))
    lifecycle_events = property(lambda self: self.get("lifecycle_events"))
    plan_changes = property(lambda self: self.get("plan_changes"))

    def names(self) -> list[str]:
        return [n for n in TABLE_NAMES if n in self._sources]

    def items(self):
        return [(name, self.get(name)) for name in self.names()]

    def with_table(self, name: str, df) -> "Tables":
        frames = dict(self._sources)
        frames.update({k: v for k, v in self._cache.items()})
        frames[name] = df
        return Tables(**frames)

    def register(self, prefix: str = "") -> "Tables":
        """Expose every table to SQL as a temporary view named after it."""
        for name, df in self.items():
            df.createOrReplaceTempView(prefix + name)
        return self

    def once(self, name: str, *columns: str) -> DataFrame:
        """One row per id of a table delivered with repeated identical rows, keeping
        ``columns`` (all columns when none are named).

        Rows with equal ids are identical copies, so a distinct over the id and the
        needed columns is the deduplication. It plans as a hash aggregate whose keys
        are those columns: filters on them are pushed below it into the scan, and only
        the named columns are shuffled.
        """
        df = self.get(name)
        cols = ["id", *[c for c in columns if c != "id"]] if columns else df.columns
        return df.select(*cols).distinct()
