"""Merging customer accounts that belong to one mailbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import email_key
from ledgerline.model import Tables
from ledgerline.sources.store import TableStore

# Tables that name the customer who owns a row.
OWNED = ("subscriptions", "invoices", "payments", "lifecycle_events", "plan_changes")


def accounts_to_merge(customers: DataFrame) -> DataFrame:
    """``customer_id`` and ``surviving_customer_id`` of every account that shares its mailbox with an older one.

    The account created first survives, on a tie the one with the smallest id. Accounts without a mailbox are left
    alone. The survivor is a partial aggregate by mailbox, so no group of accounts is gathered.
    """
    keyed = customers.where("id is not null").select("id", email_key(F.col("email")).alias("mailbox"), F.struct("created_at", "id").alias("age")).where(
        "mailbox != ''")
    survivors = keyed.groupBy("mailbox").agg(F.min("age")["id"].alias("surviving_customer_id"))
    merged = keyed.join(survivors, "mailbox").where("id != surviving_customer_id")
    return merged.groupBy(F.col("id").alias("customer_id")).agg(F.min("surviving_customer_id").alias("surviving_customer_id"))


def with_owner(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Rows under the surviving account where ``customer_id`` names a merged one."""
    moved = owners.select(F.col("customer_id").alias("_merged"), F.col("surviving_customer_id").alias("_owner"))
    return rows.join(moved, F.col("customer_id") == F.col("_merged"), "left").withColumn(
        "customer_id", F.coalesce("_owner", "customer_id")).select(rows.columns)


def merge_duplicate_customers(store: TableStore, t: Tables) -> DataFrame:
    """Merge accounts that share a mailbox, and move all they own to the surviving one.

    Returns one row per account that goes, with the subscriptions, invoices and payments it owned. All six tables change
    in one commit, together with the list of merged accounts (``merged_accounts``), so a stop at any point leaves
    every row with its owner. The list is kept: rows of a merged account that arrive later go to its survivor in the next
    run, also if that one has been merged since.
    """
    found = accounts_to_merge(t.customers)
    for table in ("subscriptions", "invoices", "payments"):
        owned = getattr(t, table).select("customer_id", "id").join(found.select("customer_id"), "customer_id", "left_semi").distinct()
        counts = owned.groupBy("customer_id").agg(F.count("id").alias(f"{table}_moved"))
        found = found.join(counts, "customer_id", "left").fillna(0, [f"{table}_moved"])
    store.replace("merge_plan", found)
    plan = store.read("merge_plan", found.schema)

    new = plan.select("customer_id", "surviving_customer_id")
    owners = new
    if store.exists("merged_accounts"):
        before = store.read("merged_accounts", new.schema)
        owners = with_owner(before.toDF("gone", "customer_id"), new).toDF("gone", "surviving_customer_id").withColumnRenamed("gone", "customer_id").union(new)
    changed = {name: with_owner(getattr(t, name), owners) for name in OWNED}
    changed["customers"] = t.customers.join(new.select(F.col("customer_id").alias("id")), "id", "left_anti").select(t.customers.columns)
    store.replace_changed(changed, {"merged_accounts": owners})
    return plan
