"""Currency restatement, event-log checks, segment sketches and refreshed figures against plain Python."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.model import EXCHANGE_RATES, SCHEMAS
from ledgerline.operators import currency, event_checks, metrics, segments
from ledgerline.plans.figures import changes_between, refresh_country_figures
from ledgerline.sources.store import TableStore
from ledgerline.sources.tables import load_exchange_rates, load_tables
from example_tables import example_tables, ts

# Saturday 2024-02-17 has no rate; Friday's was corrected on Monday. The amounts are made up for this test.
RATES = [("a", "USD", date(2024, 1, 31), "20", ts(2024, 1, 31)), ("b", "usd", date(2024, 2, 16), "10", ts(2024, 2, 16)),
         ("c", "USD", date(2024, 2, 16), "8", ts(2024, 2, 19)), ("d", "USD", date(2024, 2, 16), "7", ts(2024, 2, 19)),
         ("e", "GBP", date(2024, 3, 1), "3", ts(2024, 3, 1))]


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([(i, c, d, Decimal(r), p) for i, c, d, r, p in RATES], EXCHANGE_RATES)


def test_weekends_corrections_and_missing_rates(spark, rates):
    t = example_tables(spark)
    rows = [("p1", "i", "2", "30", "card", "succeeded", ts(2024, 2, 17, 9)), ("p2", "i", "2", "10", "card", "succeeded", ts(2024, 2, 15)),
            ("p3", "i", "2", "10", "card", "succeeded", ts(2024, 1, 30)), ("p4", "i", "5", "10", "card", "succeeded", ts(2024, 3, 9)),
            ("p5", "i", "4", "10", "card", "succeeded", ts(2024, 3, 9)), ("p6", "i", "2", "99", "card", "failed", ts(2024, 3, 9))]
    paid = spark.createDataFrame([(*r[:3], Decimal(r[3]), *r[4:]) for r in rows + rows[:1]], SCHEMAS["payments"])
    found = {(r.country, r.day): (r.currency, r.revenue_zar, r.rate_date, r.zar_per_unit, r.revenue_local)
             for r in currency.revenue_in_local_currency(t.with_table("payments", paid), rates).collect()}
    assert found == {
        ("US", date(2024, 2, 17)): ("USD", 30, date(2024, 2, 16), 7, Decimal("4.29")), ("US", date(2024, 2, 15)): ("USD", 10, date(2024, 1, 31), 20, Decimal("0.50")),
        ("US", date(2024, 1, 30)): ("USD", 10, None, None, None), ("GB", date(2024, 3, 9)): ("GBP", 10, date(2024, 3, 1), 3, Decimal("3.33")),
        (None, date(2024, 3, 9)): ("ZAR", 10, None, 1, 10)}


def test_restated_revenue_adds_up(spark, sf001):
    t, rates = load_tables(spark, sf001), load_exchange_rates(spark, sf001)
    total = metrics.revenue_by_country(t).agg(F.sum("total_revenue")).first()[0]
    assert currency.revenue_in_local_currency(t, rates).agg(F.sum("revenue_zar")).first()[0] == total
    latest = {}
    for r in sorted(rates.where("upper(currency) = 'USD'").collect(), key=lambda r: (r.published_at, r.id)):
        latest[r.rate_date] = r.zar_per_unit
    expected = Counter()
    for r in t.invoices.where("amount is not null").collect():
        day = r.period_start
        while day not in latest:
            day -= timedelta(1)
        expected[r.period_start.replace(day=1)] += r.amount / latest[day]
    found = {r.month: r for r in currency.revenue_in_reporting_currency(t, rates).collect()}
    assert all(abs(found[m].invoiced_reporting - v.quantize(Decimal("0.01"), ROUND_HALF_UP)) <= Decimal("0.01") for m, v in expected.items())


def sequence_errors_by_force(events):
    counts, errors, left = Counter(), set(), {}
    for e in events:
        if e[2] == "churn":
            left[e[1]] = min(left.get(e[1], e[5]), e[5])
    moves = []
    for i, who, kind, old, new, at, _ in events:
        if kind in ("signup", "reactivate", "upgrade", "downgrade"):
            moves.append((at, -1, i, who, new, "not_on_plan"))
        if kind in ("churn", "upgrade", "downgrade"):
            moves.append((at, 1, i, who, old, "not_on_plan"))
        if kind in ("trial_start", "trial_end"):
            moves.append((at, 1 if kind == "trial_end" else -1, i, who, "trial", "no_trial"))
        if kind == "reactivate" and not (who in left and left[who] <= at):
            errors.add((i, "no_earlier_churn"))
    for at, takes, i, who, what, rule in sorted(moves, key=lambda m: m[:3]):
        if takes == 1 and not counts[who, what]:
            errors.add((i, rule))
        else:
            counts[who, what] -= takes
    return errors


def test_impossible_sequences_match_a_replay(spark):
    draw = random.Random(3)
    kinds = ["signup", "churn", "churn", "upgrade", "downgrade", "reactivate", "trial_start", "trial_end", "trial_end", "other"]
    events = [(f"e{i:04d}", draw.choice("abc"), draw.choice(kinds), draw.choice(["1", "2", None]), draw.choice(["1", "2", None]),
               datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=draw.randint(0, 200)), None) for i in range(900)]
    rows = [(*e[:2], f" {e[2].upper()}" if i % 9 == 0 else e[2], *e[3:]) for i, e in enumerate(events)]
    log = spark.createDataFrame(rows + rows[:20] + [("x", None, "churn", None, None, ts(2024, 1, 1), None)], SCHEMAS["lifecycle_events"])
    found = event_checks.lifecycle_sequence_errors(example_tables(spark).with_table("lifecycle_events", log)).collect()
    assert len(found) > 50 and {(r.event_id, r.rule) for r in found} == sequence_errors_by_force(events) and len({r.event_id for r in found}) == len(found)


def test_payload_fields_and_types(spark):
    # The payloads are made up for this test.
    payloads = ['{"a": 1, "b": {"c": [1, "x", {"d": null}]}}', '{"a":"1"}', '[1, 2]', '{"a": 1} and more', "{cut", "null", '{"A": true, "a": 1.5}', None, "{}"]
    rows = [(f"e{i}", "1", " Churn" if i % 2 else "churn", None, None, ts(2024, 1, 1 + i), p) for i, p in enumerate(payloads)]
    t = example_tables(spark).with_table("lifecycle_events", spark.createDataFrame(rows + rows[:2], SCHEMAS["lifecycle_events"]))
    found = {(r.path, r.json_type): (r.events, r.first_seen.day, r.last_seen.day) for r in event_checks.event_payload_inventory(t).collect()}
    assert found == {
        ("$", "object"): (4, 1, 9), ("$", "array"): (1, 3, 3), ("$", "invalid"): (2, 4, 5), ("$", "null"): (1, 6, 6), ("$[]", "number"): (1, 3, 3),
        ("$.a", "number"): (2, 1, 7), ("$.a", "string"): (1, 2, 2), ("$.A", "boolean"): (1, 7, 7), ("$.b", "object"): (1, 1, 1), ("$.b.c", "array"): (1, 1, 1),
        ("$.b.c[]", "number"): (1, 1, 1), ("$.b.c[]", "string"): (1, 1, 1), ("$.b.c[]", "object"): (1, 1, 1), ("$.b.c[].d", "null"): (1, 1, 1)}


def test_segments_match_exact_counts(spark, sf001):
    t, as_of = load_tables(spark, sf001), datetime(2026, 1, 1, tzinfo=timezone.utc)
    found = {(r.trait_a, r.trait_b): (r.customers, r.retained) for r in segments.segment_retention(segments.segment_summaries(t, as_of)).collect()}
    flags = metrics.retention_flags(t.subscriptions, [12]).where("add_months(to_date(first_started_at), 12) < '2026-01-01'")
    kept = {r.customer_id: r.r12 for r in flags.collect()}
    failed = {r.customer_id for r in t.payments.where("status = 'failed'").collect()} & kept.keys()
    annual = {r.customer_id for r in t.subscriptions.where("billing_cycle = 'annual'").collect()} & kept.keys()
    assert found["payment_failed", "payment_failed"] == (len(failed), sum(kept[c] for c in failed))
    assert found["cycle:annual", "payment_failed"] == (len(failed & annual), sum(kept[c] for c in failed & annual))


def test_refreshed_figures_equal_a_full_computation(spark, sf001):
    t, store = load_tables(spark, sf001), TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    ids = F.pmod(F.xxhash64("id"), F.lit(7))
    earlier = t.with_table("payments", t.payments.where(ids != 1)).with_table("customers", t.customers.where(ids != 2)).with_table(
        "subscriptions", t.subscriptions.where(ids != 3))
    moved = t.customers.where(ids != 4).withColumn("country", F.when(ids == 5, "XX").otherwise(F.col("country")))
    dearer = t.plans.withColumn("price_monthly", (F.col("price_monthly") + 1).cast("decimal(10,2)"))
    later = t.with_table("customers", moved).with_table("payments", t.payments.where(ids != 6)).with_table("plans", dearer)

    def full(x):
        mrr = {r.country: (r.subscriptions, r.mrr) for r in metrics.mrr_by_country(x).collect()}
        paid = {r.country: (r.total_payments, r.total_revenue) for r in metrics.revenue_by_country(x).collect()}
        return {c: (*mrr.get(c, (0, 0)), *paid.get(c, (0, 0))) for c in mrr.keys() | paid.keys()}

    refresh_country_figures(store, changes_between(None, earlier), "first")
    changes = changes_between(earlier, later)
    before, after = full(earlier), full(later)
    for _ in range(2):
        found = {r[0]: tuple(r)[1:] for r in refresh_country_figures(store, changes, "second").collect()}
        zero = (0, 0, 0, 0)
        assert found == {c: (*after.get(c, zero), after.get(c, zero)[1] - before.get(c, zero)[1], after.get(c, zero)[3] - before.get(c, zero)[3])
                         for c in before.keys() | after.keys()}
    unchanged = refresh_country_figures(store, changes_between(later, later), "third")
    assert unchanged.where("mrr_change != 0 or revenue_change != 0").isEmpty()
