"""Churn propensity: held-out quality and output shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.model import AS_OF
from ledgerline.operators import churn_model
from ledgerline.sources.tables import load_tables


def test_held_out_auc_at_least_0_6(spark, data_dir):
    t = load_tables(spark, os.path.join(data_dir, "sf0.1"))
    assert churn_model.holdout_auc(t) >= 0.60


def test_scores_every_live_subscription_once(spark, sf001):
    t = load_tables(spark, sf001)
    scores = churn_model.churn_propensity_model(t, AS_OF)
    live = churn_model.live_at(t.subscriptions, AS_OF).count()
    assert scores.count() == scores.select("subscription_id").distinct().count() == live
    bad = scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count()
    assert bad == 0


def test_features_ignore_what_happens_after_the_cutoff(spark, sf001):
    t = load_tables(spark, sf001)
    cutoff = churn_model.TRAINING_CUTOFF
    early = t
    for table, time in (("payments", "processed_at"), ("lifecycle_events", "occurred_at"), ("invoices", "created_at")):
        early = early.with_table(table, t.get(table).filter(F.col(time) < F.lit(cutoff)))
    # Every later change of plan overwrites the subscription's plan.
    early = early.with_table("subscriptions", t.subscriptions.withColumn("plan_id", F.lit("changed later")))
    now, then = (churn_model.churn_features(x, cutoff) for x in (t, early))
    assert now.exceptAll(then).count() == then.exceptAll(now).count() == 0
