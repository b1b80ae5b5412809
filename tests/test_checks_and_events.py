"""Rules that a made-up break of each must trip, events rebuilt by hand, and files of mixed schemas."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from example_tables import AS_OF, example_tables, ts
from ledgerline.operators import quality
from ledgerline.sources.tables import SchemaMismatch, load_tables


def sound_tables(spark):
    """The example with a paying Basic customer and a churn event for each cancellation, so that every rule holds."""
    t = example_tables(spark)
    t = t.with_table("subscriptions", t.subscriptions.withColumn("status", F.regexp_replace("status", "trialing", "active")))
    churn = t.lifecycle_events.where("event_type = 'churn'").withColumn("id", F.lit("e5")).withColumn("customer_id", F.lit("4"))
    return t.with_table("lifecycle_events", t.lifecycle_events.union(churn))


def violations(t):
    return {r.rule: r.violations for r in quality.check_invariants(t, AS_OF).collect() if not r.passed}


def test_sound_tables_break_no_rule(spark):
    assert violations(sound_tables(spark)) == {}


def changed(column, where, value):
    return lambda df: df.withColumn(column, F.when(F.expr(where), F.lit(value)).otherwise(F.col(column)).cast(df.schema[column].dataType))


@pytest.mark.parametrize("table, change, broken", [
    ("subscriptions", changed("plan_id", "id in ('11', '14')", "9"), {"Q6": 2}),
    ("subscriptions", changed("status", "true", "paused"), {"Q7": 1, "Q8": 2, "Q12": 1, "Q13": 1}),
    ("lifecycle_events", lambda df: df.where("id != 'e5'"), {"Q8": 1}),
    ("lifecycle_events", changed("event_type", "id in ('e4', 'e5')", "reactivate"), {"Q8": 2, "Q9": 1}),
    ("subscriptions", changed("cancelled_at", "id = '11'", ts(2024, 8, 1)), {"Q10": 1}),
    ("payments", changed("status", "invoice_id = '101'", None), {"Q11": 1}),
    ("payments", changed("status", "true", "failed"), {"Q11": 1}),
    ("plans", changed("price_monthly", "name = 'Business'", "100.00"), {"Q13": 1}),
])
def test_each_rule_notices_its_break(spark, table, change, broken):
    t = sound_tables(spark)
    assert violations(t.with_table(table, change(getattr(t, table)))) == broken


def test_references_are_counted_per_column(spark):
    t = example_tables(spark)
    t = t.with_table("payments", changed("customer_id", "invoice_id = '102'", "nobody")(t.payments))
    t = t.with_table("plan_changes", changed("old_plan_id", "id = 'c1'", "11")(t.plan_changes))
    orphans = {(r.table_name, r.column_name): r.orphans for r in quality.check_references(t).collect()}
    assert len(orphans) == 13
    assert {k: n for k, n in orphans.items() if n} == {("payments", "customer_id"): 2, ("plan_changes", "old_plan_id"): 1}


@pytest.mark.parametrize("spoil", [lambda df: df.drop("country"), lambda df: df.withColumn("created_at", F.to_date("created_at"))])
def test_one_file_with_another_schema_fails_the_load(spark, spoil):
    folder = tempfile.mkdtemp(prefix="tables-")
    path = os.path.join(folder, "customers.parquet")
    customers = example_tables(spark).customers
    customers.repartition(5).write.parquet(path)
    assert load_tables(spark, folder).customers.count() == 6
    spoil(customers).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="country missing|created_at is date"):
        load_tables(spark, folder).customers
