"""Amounts in other currencies, at the exchange rate of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_of
from ledgerline.functions.money import round_money
from ledgerline.model import Tables
from ledgerline.operators.metrics import REVENUE_COLUMNS

BASE = "ZAR"
# Markets with a currency of their own; all others are billed and reported in the base currency.
CURRENCY_OF = {"US": "USD", "GB": "GBP", "NG": "NGN", "KE": "KES", "CA": "CAD", "AU": "AUD", "DE": "EUR"}


def normalised_currency(c: Column) -> Column:
    """Currency code trimmed, upper case and without inner spaces ('ZA R' -> 'ZAR')."""
    return F.upper(F.regexp_replace(c, r"\s+", ""))


def daily_rates(rates: DataFrame) -> DataFrame:
    """One rate per currency and date: the one published last, on a tie that with the greatest id."""
    latest = F.max(F.struct("published_at", "id", "zar_per_unit"))
    return rates.groupBy(normalised_currency(F.col("currency")).alias("currency"), "rate_date").agg(latest["zar_per_unit"].alias("zar_per_unit"))


def with_latest(rows: DataFrame, history: DataFrame, key: str, at: str, dated: str) -> DataFrame:
    """As-of join: each row of ``rows`` with the latest row of ``history`` for its ``key`` dated on or before ``at``.

    Both sides are laid on one line of time per key, along which the last row of ``history`` is carried, so no row meets
    more than one other. Each key's line is one task: reduce ``rows`` to one per key and day first.
    """
    carried = [c for c in history.columns if c != key]
    line = rows.withColumn("_found", F.lit(None).cast(history.select(F.struct(*carried).alias("x")).schema["x"].dataType)).unionByName(
        history.select(key, F.col(dated).alias(at), F.struct(*carried).alias("_found")), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(at, F.col("_found").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    marked = line.withColumns({"_own": F.col("_found").isNull(), "_found": F.last("_found", ignorenulls=True).over(so_far)})
    return marked.where("_own").select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in carried])


def revenue_in_local_currency(t: Tables, rates: DataFrame) -> DataFrame:
    """Collected revenue per market and day, in the market's own currency at the latest rate known for that day.

    A correction of a rate counts from its date on, whenever it was published. Markets without a currency of their own
    stay in the base currency; where no rate exists yet, the restated amount is NULL.
    """
    paid = t.once("payments", *REVENUE_COLUMNS, "processed_at").where("status = 'succeeded'").groupBy(
        "customer_id", F.to_date("processed_at").alias("day")).agg(F.sum("amount").alias("revenue_zar"))
    market = F.upper(F.trim("country"))
    own = F.coalesce(*[F.when(F.col("country") == c, F.lit(code)) for c, code in CURRENCY_OF.items()], F.lit(BASE))
    daily = paid.join(t.customers.select(F.col("id").alias("customer_id"), market.alias("country")), "customer_id").groupBy("country", "day").agg(
        F.sum("revenue_zar").cast("decimal(20,2)").alias("revenue_zar")).withColumn("currency", own)
    restated = with_latest(daily, daily_rates(rates), "currency", "day", "rate_date")
    is_base = F.col("currency") == BASE
    return restated.select(
        "country", "day", "currency", "revenue_zar", "rate_date",
        F.when(is_base, F.lit(1)).otherwise(F.col("zar_per_unit")).cast("decimal(12,6)").alias("zar_per_unit"),
        F.when(is_base, F.col("revenue_zar")).otherwise(round_money(F.col("revenue_zar") / F.col("zar_per_unit"))).alias("revenue_local"))


def revenue_in_reporting_currency(t: Tables, rates: DataFrame, reporting: str = "USD") -> DataFrame:
    """Invoiced and collected amounts per month and invoice currency, restated in ``reporting`` day by day.

    Invoices count on the day their period starts, succeeded payments on the day they were processed, in the currency of their
    invoice. An invoice without a currency is in the base currency. Days without a rate for either currency are counted in
    ``days_without_rate`` and missing from the restated amounts.
    """
    currency = F.coalesce(normalised_currency(F.col("currency")), F.lit(BASE)).alias("currency")
    invoices = t.invoices.select(F.col("id").alias("invoice_id"), currency, F.col("period_start").alias("day"), "amount")
    billed = invoices.groupBy("currency", "day").agg(F.sum("amount").alias("invoiced"))
    paid = t.once("payments", "invoice_id", "amount", "status", "processed_at").where("status = 'succeeded'").groupBy(
        "invoice_id", F.to_date("processed_at").alias("day")).agg(F.sum("amount").alias("collected"))
    collected = paid.join(invoices.select("invoice_id", "currency"), "invoice_id").groupBy("currency", "day").agg(F.sum("collected").alias("collected"))
    daily = billed.unionByName(collected, allowMissingColumns=True).groupBy("currency", "day").agg(
        F.coalesce(F.sum("invoiced"), F.lit(0)).alias("invoiced"), F.coalesce(F.sum("collected"), F.lit(0)).alias("collected"))
    known = daily_rates(rates)
    valued = with_latest(daily, known, "currency", "day", "rate_date").drop("rate_date").withColumnRenamed("zar_per_unit", "own")
    both = with_latest(valued.withColumn("to", F.lit(reporting)), known.withColumnRenamed("currency", "to"), "to", "day", "rate_date")
    in_base = F.when(F.col("currency") == BASE, F.lit(1)).otherwise(F.col("own"))
    unit = F.when(F.col("to") == BASE, F.lit(1)).otherwise(F.col("zar_per_unit"))

    def restated(amount: str) -> Column:
        return round_money(F.sum((F.col(amount) * in_base).cast("decimal(28,8)") / unit)).alias(f"{amount}_reporting")

    return both.groupBy(month_of(F.col("day").cast("timestamp")).alias("month"), "currency").agg(
        F.sum("invoiced").cast("decimal(20,2)").alias("invoiced_amount"), F.sum("collected").cast("decimal(20,2)").alias("collected_amount"),
        F.lit(reporting).alias("reporting_currency"), restated("invoiced"), restated("collected"),
        F.count_if(in_base.isNull() | unit.isNull()).alias("days_without_rate"))
