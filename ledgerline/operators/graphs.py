"""Graph jobs: account clusters (connected components) and reactivation journeys (forest roots).

Both iterate joins until a fixed point. Every iteration is a distributed join and
aggregation; the driver only reads one count per iteration to test convergence. Lineage
is cut with reliable checkpoints in the session's shared checkpoint folder, so a lost
executor never replays the whole loop.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import email_key, name_key
from ledgerline.model import AS_OF, Tables
from ledgerline.operators.common import running_max_before
from ledgerline.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def star_edges(members: DataFrame, key: str) -> DataFrame:
    """Link every member of a key group to the group's smallest id.

    A group of n members yields n - 1 edges (a star), never n^2 pairs. The per-key
    minimum is a partial aggregation, so a very large group is combined map-side.
    """
    roots = members.groupBy(key).agg(F.min("id").alias("dst"))
    return members.join(roots, key).select(F.col("id").alias("src"), "dst").filter(F.col("src") != F.col("dst"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Min-label propagation over both edge directions, plus a pointer-jumping step per
    round (a vertex adopts its label's label), which shortens long chains.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _cut(both.distinct())
    labels = _cut(vertices.select("id", F.col("id").alias("label")))
    while True:
        messages = both.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label")
        proposed = labels.unionByName(messages).groupBy("id").agg(F.min("label").alias("label"))
        jumped = (
            proposed.alias("p")
            .join(proposed.alias("q"), F.col("p.label") == F.col("q.id"), "left")
            .select(F.col("p.id").alias("id"), F.least(F.col("p.label"), F.coalesce(F.col("q.label"), F.col("p.label"))).alias("label"))
        )
        updated = _cut(jumped)
        changed = updated.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old")).count()
        labels = updated
        if changed == 0:
            return labels


def follow_to_roots(links: DataFrame) -> DataFrame:
    """Root of every node of a forest given (id, parent) with parent NULL at roots.

    Pointer jumping: each round replaces a parent by the parent's parent, halving the
    remaining depth, so a chain of length d takes about log2(d) rounds.
    """
    current = _cut(links.select("id", F.coalesce(F.col("parent"), F.col("id")).alias("root")))
    while True:
        nxt = (
            current.alias("a")
            .join(current.alias("b"), F.col("a.root") == F.col("b.id"), "left")
            .select(F.col("a.id").alias("id"), F.coalesce(F.col("b.root"), F.col("a.root")).alias("root"))
        )
        nxt = _cut(nxt)
        changed = nxt.join(current.withColumnRenamed("root", "old"), "id").filter(F.col("root") != F.col("old")).count()
        current = nxt
        if changed == 0:
            return current


def account_clusters(t: Tables) -> DataFrame:
    """Customer accounts that probably belong to one organisation.

    Accounts are linked by an equal email key (trimmed, NFC, lower case) or an equal
    name key (white space collapsed, NFC, lower case) within the same stored country;
    clusters are the connected components of those links.
    """
    customers = t.customers.select("id", "name", "email", "country")
    by_email = star_edges(
        customers.filter(F.col("email").isNotNull()).select("id", email_key(F.col("email")).alias("k")), "k"
    )
    by_name = star_edges(
        customers.filter(F.col("name").isNotNull() & F.col("country").isNotNull()).select(
            "id", F.concat_ws("\u001f", name_key(F.col("name")), F.col("country")).alias("k")
        ),
        "k",
    )
    labels = connected_components(customers.select("id"), by_email.unionByName(by_name))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"),
        F.col("label").alias("cluster_id"),
        F.col("cluster_size").cast("bigint"),
    )


def reactivation_parents(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """(id, parent): the subscription each subscription continues, or NULL.

    S continues P (same customer, P started before S) whose cancellation at or before
    as_of is the latest one at or before S's start; ties go to the smallest P id.
    A cancellation becomes visible on the customer's time line at max(cancel, P's
    start) -- after P's own start when dirty data dates the cancellation earlier --
    so a running maximum over the time line (per customer and hour) finds the
    latest visible cancellation. The tie is resolved by an equi-join on (customer,
    cancellation instant).
    """
    subs = t.subscriptions.select(F.col("id").alias("sub_id"), "customer_id", "started_at", "cancelled_at")
    valid = F.col("cancelled_at").isNotNull() & (F.col("cancelled_at") <= F.lit(as_of))
    after_start = F.col("cancelled_at") > F.col("started_at")
    cancels = subs.filter(valid).select(
        "customer_id",
        F.when(after_start, F.col("cancelled_at")).otherwise(F.col("started_at")).alias("pos"),
        F.when(after_start, F.lit(0)).otherwise(F.lit(2)).alias("kind"),
        "sub_id",
        F.col("cancelled_at").alias("c"),
    )
    starts = subs.select(
        "customer_id", F.col("started_at").alias("pos"), F.lit(1).alias("kind"), "sub_id", F.lit(None).cast("timestamp").alias("c")
    )
    latest = (
        running_max_before(
            # A NULL customer continues nobody, and a NULL instant has no place on the line.
            cancels.unionByName(starts).filter(F.col("customer_id").isNotNull() & F.col("pos").isNotNull()),
            "customer_id", "pos", ["pos", "kind", "sub_id"], "c",
        )
        .filter((F.col("kind") == 1) & F.col("prev_max").isNotNull())
        .select("customer_id", "sub_id", F.col("pos").alias("started_at"), F.col("prev_max").alias("latest_c"))
    )
    candidates = subs.filter(valid).select(
        "customer_id",
        F.col("cancelled_at").alias("latest_c"),
        F.col("sub_id").alias("p_id"),
        F.col("started_at").alias("p_started_at"),
    )
    parents = (
        latest.join(candidates, ["customer_id", "latest_c"])
        .filter(F.col("p_started_at") < F.col("started_at"))
        .groupBy("sub_id")
        .agg(F.min("p_id").alias("parent"))
    )
    return subs.select(F.col("sub_id").alias("id")).join(parents.withColumnRenamed("sub_id", "id"), "id", "left")


def reactivation_chains(t: Tables, as_of: datetime = AS_OF) -> DataFrame:
    """Customer journeys: subscriptions chained through reactivations back to a root."""
    roots = follow_to_roots(reactivation_parents(t, as_of))
    subs = t.subscriptions.select("id", "customer_id", "started_at")
    journeys = roots.join(subs, "id").groupBy("root").agg(
        F.count(F.lit(1)).alias("spells"),
        F.max_by("id", F.struct("started_at", "id")).alias("last_subscription_id"),
    )
    root_rows = subs.select(F.col("id").alias("root"), "customer_id", F.col("started_at").alias("first_started_at"))
    return journeys.join(root_rows, "root").select(
        F.col("root").alias("root_subscription_id"),
        "customer_id",
        F.col("spells").cast("bigint"),
        "first_started_at",
        "last_subscription_id",
    )
