"""Churn propensity: which live subscriptions are likely to cancel within six months.

Features describe a subscription and its customer at a cutoff, using only rows dated
before it: price paid and cycle, tenure, the customer's collection history (failed,
succeeded and refunded attempts, recent failures), earlier cancellations and plan
moves. A logistic regression (Spark ML, distributed L-BFGS) is trained on
subscriptions live at the training cutoff, labelled by cancellation before as_of, and
scores the subscriptions live at as_of.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import whole_days
from ledgerline.model import AS_OF, Tables

TRAINING_CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)

FEATURES = [
    "price_monthly",
    "is_annual",
    "tenure_days",
    "log_tenure",
    "failed_90d",
    "failed_all",
    "succeeded_all",
    "refunded_all",
    "failure_ratio",
    "prior_cancellations",
    "other_live",
    "downgrades",
    "upgrades",
    "trial",
    "never_billed",
]


def live_at(subscriptions: DataFrame, at: datetime) -> DataFrame:
    """Subscriptions started before ``at`` and not cancelled by then (status not read)."""
    moment = F.lit(at)
    return subscriptions.filter(
        (F.col("started_at") < moment) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > moment))
    )


# Invoices for shorter periods are proration charges.
REGULAR_DAYS = 30


def monthly_price(invoices: DataFrame, at: datetime) -> DataFrame:
    """Price of 30 days by the latest regular invoice that each subscription got before ``at``.

    A subscription's row holds its current plan, which later changes overwrite; invoices don't change.
    """
    days = F.datediff("period_end", "period_start")
    issued = invoices.filter((F.col("created_at") < F.lit(at)) & (days >= REGULAR_DAYS) & F.col("amount").isNotNull())
    return issued.groupBy(F.col("subscription_id").alias("id")).agg(
        F.max_by(F.col("amount").cast("double") * 30 / days, F.struct("period_start", "created_at", F.col("id"))).alias("price_monthly"))


def churn_features(t: Tables, at: datetime) -> DataFrame:
    """One feature row per subscription live at ``at``, from rows dated before ``at``."""
    moment = F.lit(at)
    live = live_at(t.subscriptions, at)
    st = F.col("status")
    before = t.once("payments", "customer_id", "status", "processed_at").filter(F.col("processed_at") < moment)
    pay = before.groupBy("customer_id").agg(
        F.count_if(st == "failed").alias("failed_all"),
        F.count_if((st == "failed") & (F.col("processed_at") >= moment - F.expr("INTERVAL 90 DAYS"))).alias("failed_90d"),
        F.count_if(st == "succeeded").alias("succeeded_all"),
        F.count_if(st == "refunded").alias("refunded_all"),
    )
    history = t.subscriptions.filter(F.col("started_at") < moment).groupBy("customer_id").agg(
        F.count_if(F.col("cancelled_at") < moment).alias("prior_cancellations"),
        F.count_if(F.col("cancelled_at").isNull() | (F.col("cancelled_at") >= moment)).alias("live_subs"),
    )
    et = F.lower(F.col("event_type"))
    moves = t.once("lifecycle_events", "customer_id", "event_type", "occurred_at").filter(F.col("occurred_at") < moment).groupBy("customer_id").agg(
        F.count_if(et == "downgrade").alias("downgrades"),
        F.count_if(et == "upgrade").alias("upgrades"),
    )
    j = (
        live.join(monthly_price(t.invoices, at), "id", "left")
        .join(pay, "customer_id", "left")
        .join(history, "customer_id", "left")
        .join(moves, "customer_id", "left")
    )
    tenure = whole_days(F.col("started_at"), moment).cast("double")
    zero = F.lit(0.0)
    return j.select(
        F.col("id").alias("subscription_id"),
        F.coalesce(F.col("price_monthly").cast("double"), zero).alias("price_monthly"),
        F.when(F.col("billing_cycle") == "annual", 1.0).otherwise(0.0).alias("is_annual"),
        tenure.alias("tenure_days"),
        F.log1p(F.greatest(tenure, zero)).alias("log_tenure"),
        F.coalesce(F.col("failed_90d").cast("double"), zero).alias("failed_90d"),
        F.coalesce(F.col("failed_all").cast("double"), zero).alias("failed_all"),
        F.coalesce(F.col("succeeded_all").cast("double"), zero).alias("succeeded_all"),
        F.coalesce(F.col("refunded_all").cast("double"), zero).alias("refunded_all"),
        (F.coalesce(F.col("failed_all"), F.lit(0)) / (F.coalesce(F.col("failed_all"), F.lit(0))
                                                         + F.coalesce(F.col("succeeded_all"), F.lit(0)) + 1)).alias("failure_ratio"),
        F.coalesce(F.col("prior_cancellations").cast("double"), zero).alias("prior_cancellations"),
        (F.coalesce(F.col("live_subs"), F.lit(1)) - 1).cast("double").alias("other_live"),
        F.coalesce(F.col("downgrades").cast("double"), zero).alias("downgrades"),
        F.coalesce(F.col("upgrades").cast("double"), zero).alias("upgrades"),
        F.when(F.col("trial_ends_at").isNotNull(), 1.0).otherwise(0.0).alias("trial"),
        F.when(F.col("price_monthly").isNull(), 1.0).otherwise(0.0).alias("never_billed"),
        F.col("cancelled_at"),
    )


def is_held_out(subscription_id) -> F.Column:
    """Evaluation examples never trained on: ids ending in 0, 1 or 2."""
    return F.substring(subscription_id, -1, 1).isin("0", "1", "2")


def training_examples(t: Tables, cutoff: datetime = TRAINING_CUTOFF, as_of: datetime = AS_OF) -> DataFrame:
    """Subscriptions live at the cutoff, labelled 1 when cancelled before as_of."""
    feats = churn_features(t, cutoff)
    label = (F.col("cancelled_at").isNotNull() & (F.col("cancelled_at") < F.lit(as_of))).cast("double")
    return feats.withColumn("label", label).drop("cancelled_at")


def fit_churn_model(examples: DataFrame) -> PipelineModel:
    """Fit an L2-regularised logistic regression, which standardises the features itself, on
    the training examples (held-out ids excluded). L-BFGS is deterministic for given data."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                            maxIter=100, tol=1e-6)
    train = examples.filter(~is_held_out(F.col("subscription_id")))
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "subscription_id",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        *[c for c in ("label",) if c in features.columns],
    )


def churn_propensity_model(t: Tables, as_of: datetime = AS_OF, cutoff: datetime = TRAINING_CUTOFF) -> DataFrame:
    """Probability of cancellation within six months for every subscription live at as_of."""
    model = fit_churn_model(training_examples(t, cutoff, as_of))
    return score(model, churn_features(t, as_of).drop("cancelled_at"))


def holdout_auc(t: Tables, as_of: datetime = AS_OF, cutoff: datetime = TRAINING_CUTOFF) -> float:
    """Area under the ROC curve on the held-out examples at the training cutoff."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    examples = training_examples(t, cutoff, as_of)
    model = fit_churn_model(examples)
    held = model.transform(examples.filter(is_held_out(F.col("subscription_id"))))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return evaluator.evaluate(held)
