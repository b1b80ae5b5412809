"""Account clusters and reactivation journeys against brute-force Python versions."""

from __future__ import annotations

import unicodedata

from ledgerline.model import AS_OF
from ledgerline.operators import graphs
from ledgerline.sources.tables import load_tables


def _email_key(e):
    return unicodedata.normalize("NFC", e.strip()).lower()


def _name_key(n):
    return unicodedata.normalize("NFC", " ".join(n.split())).lower()


def test_account_clusters_equal_union_find(spark, sf001):
    t = load_tables(spark, sf001)
    customers = t.customers.collect()
    parent = {c.id: c.id for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    keys = {}
    for c in customers:
        if c.email is not None:
            keys.setdefault(("e", _email_key(c.email)), []).append(c.id)
        if c.name is not None and c.country is not None:
            keys.setdefault(("n", _name_key(c.name), c.country), []).append(c.id)
    for ids in keys.values():
        for other in ids[1:]:
            union(ids[0], other)
    members = {}
    for c in customers:
        members.setdefault(find(c.id), []).append(c.id)
    expected = {}
    for ids in members.values():
        for i in ids:
            expected[i] = (min(ids), len(ids))
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in graphs.account_clusters(t).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_reactivation_chains_equal_brute_force(spark, sf001):
    t = load_tables(spark, sf001)
    subs = t.subscriptions.collect()
    by_customer = {}
    for s in subs:
        by_customer.setdefault(s.customer_id, []).append(s)
    parent = {}
    for s in subs:
        best = None
        for p in by_customer[s.customer_id]:
            if p.id == s.id or p.started_at >= s.started_at or p.cancelled_at is None:
                continue
            if p.cancelled_at > AS_OF.replace(tzinfo=None) or p.cancelled_at > s.started_at:
                continue
            if best is None or p.cancelled_at > best.cancelled_at or (
                p.cancelled_at == best.cancelled_at and p.id < best.id
            ):
                best = p
        parent[s.id] = best.id if best else None

    def root(i):
        while parent[i] is not None:
            i = parent[i]
        return i

    journeys = {}
    by_id = {s.id: s for s in subs}
    for s in subs:
        journeys.setdefault(root(s.id), []).append(s)
    expected = {
        r: (len(js), max(js, key=lambda x: (x.started_at, x.id)).id) for r, js in journeys.items()
    }
    got = {r.root_subscription_id: (r.spells, r.last_subscription_id) for r in graphs.reactivation_chains(t, AS_OF).collect()}
    assert got == expected
    assert all(by_id[r].customer_id for r in got)
