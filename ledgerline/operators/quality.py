"""Data-quality audits, quarantine, cleaning and reconciliation.

The source database enforced keys, enums, lengths and references on write; the raw
exports do not, so these jobs measure and isolate what the constraints would have
rejected. Each audit is one aggregation per table (or one anti-join per reference),
never a per-row loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import canonical_label, email_key
from ledgerline.model import (
    AS_OF,
    ENUMS,
    LENGTHS,
    MONEY_COLUMNS,
    MONEY_LIMIT,
    NULLABLE,
    REFERENCES,
    SCHEMAS,
    UNIQUE,
    Tables,
)
from ledgerline.operators import metrics
from ledgerline.operators.common import next_in_order, priced, union_all


def required_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE.get(table, set())]


def _unpivot(counts: DataFrame, table: str, columns: list[str], value: str) -> DataFrame:
    """One-row frame of per-column counts -> one row per (table, column)."""
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias(value)) for c in columns])
        ).alias("x")
    ).select(F.lit(table).alias("table_name"), "x.column_name", f"x.{value}")


def check_not_null(t: Tables) -> DataFrame:
    """NULL count of every required column; one aggregation per table."""
    parts = []
    for table, df in t.items():
        cols = required_columns(table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(_unpivot(counts, table, cols, "violations"))
    return union_all(parts)


def check_unique(t: Tables) -> DataFrame:
    """Repeated values of every id, customers.email and plans.name (exact match)."""
    checks = [(table, "id") for table in t.names()] + list(UNIQUE)
    parts = []
    for table, column in checks:
        counts = (
            getattr(t, table)
            .filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1)
        )
        parts.append(
            counts.agg(
                F.count(F.lit(1)).alias("duplicate_values"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("rows_involved"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("duplicate_values").cast("bigint"),
                F.col("rows_involved").cast("bigint"),
            )
        )
    return union_all(parts)


def check_enums(t: Tables) -> DataFrame:
    """Every distinct value outside an enumerated domain, with its row count."""
    parts = []
    for (table, column), domain in ENUMS.items():
        df = getattr(t, table)
        bad = df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*domain))
        parts.append(
            bad.groupBy(F.col(column).alias("bad_value")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "bad_value",
                F.col("rows").cast("bigint"),
            )
        )
    return union_all(parts)


def check_references(t: Tables) -> DataFrame:
    """Rows whose non-NULL foreign key matches no id of the referenced table.

    Each table is read once for all its keys. Rows are counted by referenced table and key, so a hot key is one row per task,
    and the counts meet all known ids in one join.
    """
    used = []
    for table, df in t.items():
        keys = [F.struct(F.lit(i).alias("reference"), F.lit(target).alias("target"), F.col(column).alias("key"))
                for i, (name, column, target) in enumerate(REFERENCES) if name == table]
        if keys:
            used.append(df.select(F.explode(F.array(*keys)).alias("k")).select("k.*").where("key is not null"))
    columns = [f"n{i}" for i in range(len(REFERENCES))]
    counts = union_all(used).groupBy("target", "key").agg(*[F.count_if(F.col("reference") == i).alias(c) for i, c in enumerate(columns)])
    known = union_all([getattr(t, target).select(F.lit(target).alias("target"), F.col("id").alias("key"))
                       for target in sorted({target for _, _, target in REFERENCES})])
    orphans = counts.join(known, ["target", "key"], "left_anti").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(c).cast("bigint").alias("orphans"))
                     for c, (table, column, _) in zip(columns, REFERENCES)])
    return orphans.select(F.inline(rows))


def check_lengths(t: Tables) -> DataFrame:
    """Text longer than its declared length (code points) and money outside NUMERIC(10,2)."""
    checks: dict[str, list] = {}
    for (table, column), limit in LENGTHS.items():
        checks.setdefault(table, []).append((column, F.length(F.col(column)) > limit))
    for table, column in MONEY_COLUMNS:
        checks.setdefault(table, []).append((column, F.abs(F.col(column)) >= MONEY_LIMIT))
    parts = []
    for table, items in checks.items():
        counts = getattr(t, table).agg(*[F.count_if(cond).alias(c) for c, cond in items])
        parts.append(_unpivot(counts, table, [c for c, _ in items], "violations"))
    return union_all(parts)


def check_invariants(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """The business invariants asserted by the billing system's tests, one row per rule."""
    subs = t.subscriptions
    plans_ids = t.plans.select(F.col("id").alias("plan_id"))
    q6 = subs.filter(F.col("status") == "active").join(plans_ids, "plan_id", "left_anti").agg(
        F.count(F.lit(1)).alias("v")
    )
    summary = metrics.mrr_summary(t)
    active = priced(subs.filter(F.col("status") == "active"), t.plans).agg(F.sum("annual_value").alias("a"))
    q7 = summary.unionByName(active, allowMissingColumns=True).agg(
        F.max("mrr").alias("mrr"), F.max("arr").alias("arr"), F.max("a").alias("a")
    ).select(
        F.when((F.col("mrr") > 0) & (F.col("arr") == F.round(F.col("a"), 2)), 0).otherwise(1).alias("v")
    )
    churn_events = t.once("lifecycle_events", "event_type").filter(F.col("event_type") == "churn")
    q8 = union_all([
        subs.filter(F.col("status") == "cancelled").agg(F.count(F.lit(1)).alias("c")),
        churn_events.agg(F.count(F.lit(1)).alias("e")),
    ]).agg(F.abs(F.coalesce(F.max("c"), F.lit(0)) - F.coalesce(F.max("e"), F.lit(0))).alias("v"))
    reactivated = t.once("lifecycle_events", "event_type", "customer_id").filter((F.col("event_type") == "reactivate") & F.col("customer_id").isNotNull()).select(
        "customer_id"
    ).distinct()
    active_customers = subs.filter(F.col("status") == "active").select("customer_id")
    q9 = reactivated.join(active_customers, "customer_id", "left_anti").agg(F.count(F.lit(1)).alias("v"))
    q10 = subs.agg(F.count_if(F.col("cancelled_at") > F.lit(as_of)).alias("v"))
    pays = t.once("payments", "status")
    q11 = pays.agg(
        (F.count_if(F.col("status").isNull()) + F.when(F.count_if(F.col("status") == "succeeded") == 0, 1).otherwise(0))
        .alias("v")
    )
    arpu = metrics.arpu(t)
    overall = arpu.filter(F.col("plan") == "Overall").select(F.col("arpu").alias("o_arpu"), F.col("customers").alias("o_n"))
    q12 = union_all([overall, summary.select("active_subscriptions")]).agg(
        F.when(
            (F.max("o_arpu") > 0) & (F.max("o_n") == F.max("active_subscriptions")), 0
        ).otherwise(1).alias("v")
    )
    q13 = arpu.agg(
        F.when(
            (F.max(F.when(F.col("plan") == "Business", F.col("arpu"))) > F.max(F.when(F.col("plan") == "Basic", F.col("arpu")))),
            0,
        ).otherwise(1).alias("v")
    )
    rules = [("Q6", q6), ("Q7", q7), ("Q8", q8), ("Q9", q9), ("Q10", q10), ("Q11", q11), ("Q12", q12), ("Q13", q13)]
    return union_all([
        df.select(F.lit(rule).alias("rule"), F.col("v").cast("bigint").alias("violations"))
        for rule, df in rules
    ]).withColumn("passed", F.col("violations") == 0)


def reconcile_churn_events(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Customers whose past cancellations and churn events do not balance.

    Both sides become (customer, 1, 0) and (customer, 0, 1) rows of one union, so a
    single aggregation compares them; no full outer join is needed.
    """
    cancels = t.subscriptions.filter(
        F.col("cancelled_at").isNotNull() & (F.col("cancelled_at") <= F.lit(as_of))
    ).select("customer_id", F.lit(1).alias("c"), F.lit(0).alias("e"))
    events = t.once("lifecycle_events", "event_type", "occurred_at", "customer_id").filter(
        (F.col("event_type") == "churn") & (F.col("occurred_at") <= F.lit(as_of)) & F.col("customer_id").isNotNull()
    ).select("customer_id", F.lit(0).alias("c"), F.lit(1).alias("e"))
    per_customer = cancels.unionByName(events).groupBy("customer_id").agg(
        F.sum("c").cast("bigint").alias("cancellations"), F.sum("e").cast("bigint").alias("churn_events")
    )
    return per_customer.filter(F.col("cancellations") != F.col("churn_events"))


def reconcile_invoice_payments(t: Tables) -> DataFrame:
    """Invoices whose status or amount disagrees with their collected payments."""
    collected = (
        t.once("payments", "invoice_id", "amount", "status").filter(F.col("status").isin("succeeded", "refunded"))
        .groupBy("invoice_id")
        .agg(F.sum("amount").alias("collected"), F.count(F.lit(1)).alias("successes"))
    )
    j = t.invoices.join(collected, t.invoices.id == collected.invoice_id, "left")
    n = F.coalesce(F.col("successes"), F.lit(0))
    got = F.coalesce(F.col("collected"), F.lit(0)).cast("decimal(20,2)")
    issues = F.filter(
        F.array(
            F.when((F.col("status") == "paid") & (n == 0), F.lit("paid_without_payment")),
            F.when((F.col("status") == "unpaid") & (n > 0), F.lit("payment_on_unpaid")),
            F.when((n > 0) & (F.col("amount").isNull() | (got != F.col("amount"))), F.lit("amount_mismatch")),
        ),
        lambda x: x.isNotNull(),
    )
    return j.select(F.col("id").alias("invoice_id"), "amount", got.alias("collected"), F.explode(issues).alias("issue")).select(
        "invoice_id", "issue", "amount", "collected"
    )


def duplicate_customer_groups(t: Tables) -> DataFrame:
    """Customer ids sharing one mailbox once case, surrounding spaces and Unicode form
    are ignored.

    Rows are first reduced to one per (key, id), spread over both columns, so the
    per-key step counts and collects plain rows; the id list of a key is the result
    itself and is the only thing gathered per key.
    """
    keyed = t.customers.filter(F.col("email").isNotNull()).select(
        email_key(F.col("email")).alias("email_key"), "id", "created_at"
    )
    members = keyed.filter(F.col("id").isNotNull()).groupBy("email_key", "id").agg(
        F.min("created_at").alias("created_at")
    )
    groups = members.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sort_array(F.collect_list("id")).alias("customer_ids"),
        F.min("created_at").alias("first_created_at"),
    )
    return groups.filter(F.col("customers") >= 2).select(
        "email_key", F.col("customers").cast("bigint"), "customer_ids", "first_created_at"
    )


def check_billing_continuity(t: Tables) -> DataFrame:
    """Gaps and overlaps between consecutive regular (30- or 365-day) billing periods.

    Consecutive periods of a subscription are paired day by day (see
    ``next_in_order``), so a subscription with very many invoices is not one task.
    """
    regular = t.invoices.select("id", "subscription_id", "period_start", "period_end").filter(
        F.datediff(F.col("period_end"), F.col("period_start")).isin(30, 365)
    )
    line = next_in_order(
        regular, "subscription_id", "period_start", ["period_start", "id"], ["id", "period_start"], distinct=True
    )
    pairs = line.select(
        "subscription_id",
        F.col("id").alias("previous_invoice_id"),
        F.col("period_end").alias("previous_end"),
        F.col("next_id").alias("next_invoice_id"),
        F.col("next_period_start").alias("next_start"),
    ).filter(F.col("next_invoice_id").isNotNull())
    return pairs.filter(F.col("next_start") != F.col("previous_end")).select(
        "subscription_id",
        "previous_invoice_id",
        "next_invoice_id",
        F.datediff(F.col("next_start"), F.col("previous_end")).cast("int").alias("gap_days"),
    )


LENGTH_RULES = {
    "customers": {"name": 255, "email": 255, "country": 2},
    "invoices": {"currency": 3},
}


def quarantine_flags(t: Tables) -> dict[str, DataFrame]:
    """Per table: rows (exact repeats kept once) with the array of rules they break.

    Rules: not_null, enum, length, reference and duplicate. Reference checks left-join
    the distinct ids of the referenced table; duplicate checks join the per-key counts.
    """
    once = {name: df.dropDuplicates() for name, df in t.items()}
    out = {}
    for table, df in once.items():
        checks = []
        required = required_columns(table)
        checks.append(("not_null", F.greatest(*[F.col(c).isNull() for c in required]) if len(required) > 1
                       else F.col(required[0]).isNull()))
        enum_conds = [
            F.col(c).isNotNull() & ~F.col(c).isin(*domain) for (tb, c), domain in ENUMS.items() if tb == table
        ]
        if enum_conds:
            checks.append(("enum", F.greatest(*enum_conds) if len(enum_conds) > 1 else enum_conds[0]))
        length_conds = [F.coalesce(F.length(F.col(c)) > n, F.lit(False)) for c, n in LENGTH_RULES.get(table, {}).items()]
        if length_conds:
            checks.append(("length", F.greatest(*length_conds) if len(length_conds) > 1 else length_conds[0]))
        flagged = df
        ref_flags = []
        for i, (tb, column, target) in enumerate(REFERENCES):
            if tb != table:
                continue
            ids = once[target].select(F.col("id").alias(f"_ref{i}")).distinct().withColumn(f"_ok{i}", F.lit(True))
            flagged = flagged.join(ids, flagged[column] == ids[f"_ref{i}"], "left").drop(f"_ref{i}")
            ref_flags.append(F.col(column).isNotNull() & F.col(f"_ok{i}").isNull())
        if ref_flags:
            checks.append(("reference", F.greatest(*ref_flags) if len(ref_flags) > 1 else ref_flags[0]))
        dup_cols = ["id"] + [c for tb, c in UNIQUE if tb == table]
        dup_flags = []
        for column in dup_cols:
            counts = once[table].filter(F.col(column).isNotNull()).groupBy(column).agg(
                F.count(F.lit(1)).alias(f"_n_{column}")
            ).filter(F.col(f"_n_{column}") > 1)
            flagged = flagged.join(counts, column, "left")
            dup_flags.append(F.col(f"_n_{column}").isNotNull())
        checks.append(("duplicate", F.greatest(*dup_flags) if len(dup_flags) > 1 else dup_flags[0]))
        rules = F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
            lambda x: x.isNotNull(),
        )
        out[table] = flagged.select(*df.columns, rules.alias("rules"))
    return out


def quarantine_summary(flags: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule) with the number of rows breaking it."""
    return union_all([
        df.select(F.explode("rules").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .select(F.lit(table).alias("table_name"), "rule", "rows")
        for table, df in flags.items()
    ])


CLEAN_TABLES = ("customers", "subscriptions", "invoices", "payments", "lifecycle_events", "plan_changes")


def _norm_enum(c: F.Column, synonyms: dict[str, str] | None = None) -> F.Column:
    return canonical_label(c, synonyms)


NORMALISERS = {
    "customers": {
        "email": lambda c: F.lower(F.trim(c)),
        "country": lambda c: F.upper(F.trim(c)),
    },
    "subscriptions": {
        "status": lambda c: _norm_enum(c, {"canceled": "cancelled"}),
        "billing_cycle": _norm_enum,
    },
    "invoices": {
        "status": _norm_enum,
        "currency": lambda c: F.upper(F.regexp_replace(c, r"\s+", "")),
    },
    "payments": {
        "status": _norm_enum,
        "payment_method": lambda c: _norm_enum(c, {"credit_card": "card"}),
    },
    "lifecycle_events": {"event_type": _norm_enum},
    "plan_changes": {},
}


def clean_tables(t: Tables) -> dict[str, DataFrame]:
    """Deduplicated, normalised copies of the raw tables, with a ``_changed`` flag."""
    out = {}
    for table in CLEAN_TABLES:
        df = getattr(t, table).dropDuplicates(["id"])
        rules = NORMALISERS[table]
        changed = [~F.col(c).eqNullSafe(fn(F.col(c))) for c, fn in rules.items()]
        flag = F.greatest(*changed) if len(changed) > 1 else (changed[0] if changed else F.lit(False))
        out[table] = df.select(
            *[rules[c](F.col(c)).alias(c) if c in rules else F.col(c) for c in df.columns],
            flag.alias("_changed"),
        )
    return out


def clean_report(t: Tables, cleaned: dict[str, DataFrame]) -> DataFrame:
    """rows_in, rows_out, repeated_removed and values_changed per cleaned table."""
    parts = []
    for table, df in cleaned.items():
        rows_in = getattr(t, table).agg(F.count(F.lit(1)).alias("rows_in"))
        out = df.agg(F.count(F.lit(1)).alias("rows_out"), F.count_if("_changed").alias("values_changed"))
        parts.append(
            union_all([rows_in, out]).agg(
                F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out"),
                F.max("values_changed").alias("values_changed"),
            ).select(
                F.lit(table).alias("table_name"),
                F.col("rows_in").cast("bigint"),
                F.col("rows_out").cast("bigint"),
                (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("repeated_removed"),
                F.col("values_changed").cast("bigint"),
            )
        )
    return union_all(parts)
