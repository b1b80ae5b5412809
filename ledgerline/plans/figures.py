"""Revenue figures per country, kept current from changed rows.

Every active subscription and succeeded payment is a contribution of its customer. A change is a contribution
or customer that was added or removed; an altered row is both. Changes are summed per customer, applied to the
stored sums of only those customers, and what that moves is added to their countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import mrr_from_annual
from ledgerline.functions.money import round_money
from ledgerline.model import Tables
from ledgerline.operators.common import priced
from ledgerline.sources.store import TableStore

SUMS = ("subscriptions", "annual", "payments", "revenue")
TOTALS = "country string, " + ", ".join(f"{when}{s} decimal(28,2)" for when in ("", "old_") for s in SUMS)


def contributions(t: Tables) -> DataFrame:
    """What each row adds to its customer's sums; ``row`` names the row, and customers themselves have a ``country``."""
    zero = F.lit(0).cast("decimal(28,2)")

    def rows(df: DataFrame, kind: str, customer: str, country: Column, **sums: Column) -> DataFrame:
        return df.select(F.concat(F.lit(kind), "id").alias("row"), F.col(customer).alias("customer_id"), country.alias("country"),
                         *[sums.get(s, zero).cast("decimal(28,2)").alias(s) for s in SUMS])

    none, one = F.lit(None).cast("string"), F.lit(1)
    return (
        rows(priced(t.subscriptions.where("status = 'active'"), t.plans), "subscription ", "customer_id", none, subscriptions=one, annual=F.col("annual_value"))
        .union(rows(t.once("payments", "customer_id", "amount", "status").where("status = 'succeeded'"), "payment ", "customer_id", none,
                    payments=one, revenue=F.coalesce("amount", F.lit(0))))
        .union(rows(t.customers.select("id", "country").distinct(), "customer ", "id", F.col("country")))
    )


def changes_between(before: Tables | None, after: Tables) -> DataFrame:
    """Contributions that only one of two versions has, with ``change`` 1 (added) or -1 (removed). Without an earlier version all are added."""
    added = contributions(after).withColumn("change", F.lit(1))
    if before is None:
        return added
    both = contributions(before).withColumn("change", F.lit(-1)).union(added)
    return both.groupBy([c for c in both.columns if c != "change"]).agg(F.sum("change").cast("int").alias("change")).where("change != 0")


def refresh_country_figures(store: TableStore, changes: DataFrame, batch: str) -> DataFrame:
    """Apply a named batch of changes to the stored figures and return them.

    ``customer_sums`` and ``country_sums`` change together with the list of applied batches, so a batch counts once even if it
    is applied again after a stop. Only the parts of ``customer_sums`` with changed customers are written.
    """
    applied = store.read("applied_batches", "batch string") if store.exists("applied_batches") else None
    if applied is not None and not applied.where(F.col("batch") == batch).isEmpty():
        return country_figures(store)

    moved = {s: F.sum(F.col(s) * F.col("change")).alias(f"d_{s}") for s in SUMS}
    is_customer = F.col("row").startswith("customer ")
    per_customer = changes.groupBy(F.col("customer_id").alias("id")).agg(
        *moved.values(), F.max(F.when(is_customer & (F.col("change") > 0), F.struct("country"))).alias("placed"),
        F.coalesce(F.max(is_customer), F.lit(False)).alias("replaced")).where("id is not null")
    store.replace("changed_customers", per_customer)
    per_customer = store.read("changed_customers", per_customer.schema)

    state = f"id string, known boolean, country string, {', '.join(f'{s} decimal(28,2)' for s in SUMS)}"
    held = store.read("customer_sums", state) if store.exists("customer_sums") else store.spark.createDataFrame([], state)
    old = per_customer.join(held, "id", "left")
    new = old.select(
        "id", F.when(F.col("replaced"), F.col("placed").isNotNull()).otherwise(F.coalesce("known", F.lit(False))).alias("known"),
        F.when(F.col("replaced"), F.col("placed.country")).otherwise(F.col("country")).alias("country"),
        *[(F.coalesce(s, F.lit(0)) + F.col(f"d_{s}")).cast("decimal(28,2)").alias(s) for s in SUMS])

    # A customer's old sums leave the old country, the new ones enter the new country.
    left = old.where("known").select("country", *[(-F.col(s)).alias(s) for s in SUMS])
    shift = left.union(new.where("known").select("country", *SUMS))
    before = store.read("country_sums", TOTALS) if store.exists("country_sums") else store.spark.createDataFrame([], TOTALS)
    earlier = before.select("country", *SUMS, *[F.col(s).alias(f"old_{s}") for s in SUMS])
    totals = earlier.unionByName(shift.withColumns({f"old_{s}": F.lit(0).cast("decimal(28,2)") for s in SUMS})).groupBy("country").agg(
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in (*SUMS, *(f"old_{s}" for s in SUMS))])
    listed = totals.where("subscriptions + payments + old_subscriptions + old_payments > 0")

    sums = held.join(per_customer.select("id"), "id", "left_anti").unionByName(new)
    batches = store.spark.createDataFrame([(batch,)], "batch string")
    store.replace_changed({"customer_sums": sums}, {"country_sums": listed, "applied_batches": batches if applied is None else applied.union(batches)})
    return country_figures(store)


def country_figures(store: TableStore) -> DataFrame:
    """The stored figures per country, with what the last batch of changes did to them."""
    mrr, revenue = (lambda old: mrr_from_annual(F.col(f"{old}annual"))), (lambda old: round_money(F.col(f"{old}revenue")))
    return store.read("country_sums", TOTALS).select(
        "country", F.col("subscriptions").cast("bigint").alias("active_subscriptions"), mrr("").alias("mrr"),
        F.col("payments").cast("bigint").alias("total_payments"), revenue("").alias("total_revenue"),
        (mrr("") - mrr("old_")).cast("decimal(20,2)").alias("mrr_change"), (revenue("") - revenue("old_")).cast("decimal(20,2)").alias("revenue_change"))
