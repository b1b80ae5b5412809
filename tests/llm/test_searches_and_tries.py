"""Vector search, lexical search and the tree of conversations against plain Python that tries everything."""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import conversation_trie, lexical_search, matrix_search

NUMBERS = "vec_id long, embedding array<double>, rank string"


def nearest_by_force(rows, step, k):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    width = max(map(len, usable.values()))
    usable = {i: np.pad(v, (0, width - len(v))) for i, v in usable.items()}
    return {(q, n + 1, i): -far for q in usable if q % step == 0 for n, (far, i) in enumerate(
        sorted((-float((v * usable[q]).sum()), i) for i, v in usable.items() if i != q)[:k])}


@pytest.mark.parametrize("block", [8192, 64])
def test_matrix_search_matches_all_products(spark, monkeypatch, block):
    monkeypatch.setattr(matrix_search, "BLOCK", block)
    drawn = np.random.default_rng(5).normal(size=(300, 9)) * np.array([1e-3, 1, 50] * 3)
    copies = [(1000 + i, drawn[0].tolist()) for i in range(60)]
    odd = [(500, None), (520, [0.0] * 9), (540, [float("nan")] + [1.0] * 8), (560, [None] * 9), (580, [float("inf")] * 9), (600, []), (620, [3.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(drawn)] + copies + odd
    vectors = spark.createDataFrame([(*r, "x") for r in rows + copies[:9]], NUMBERS)
    found = {(r.query_id, r.rank, r.vec_id): r.score for r in matrix_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=7).collect()}
    assert found == pytest.approx(nearest_by_force(rows, 20, 7), rel=1e-12)


def test_blocks_meet_in_whatever_task_they_are_shuffled_to(spark, monkeypatch):
    monkeypatch.setattr(matrix_search, "BLOCK", 64)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merged)
    spark.conf.set(merged, "false")
    try:
        rows = [(i, v.tolist(), "x") for i, v in enumerate(np.random.default_rng(6).normal(size=(300, 5)))]
        found = {(r.query_id, r.rank, r.vec_id): r.score for r in matrix_search.nearest(
            spark.createDataFrame(rows, NUMBERS), F.col("vec_id") % 20 == 0, k=7).collect()}
    finally:
        spark.conf.set(merged, before)
    assert found == pytest.approx(nearest_by_force([r[:2] for r in rows], 20, 7), rel=1e-12)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], "x"), (3, [0.5, 0.5], "x"), (None, [1.0], "x")], NUMBERS)
    assert [tuple(r) for r in matrix_search.nearest(two, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 3, 0.5)]
    assert matrix_search.nearest(two.limit(0), F.lit(True)).count() == 0


def tree_by_force(turns, ids):
    talks = {i: [] for i in ids}
    for conv, _, role, text in sorted(turns, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * words
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node)).encode()).hexdigest())
                  for node, convs in members.items())


@pytest.mark.parametrize("counters", [1 << 24, 8])
def test_tree_of_conversations_matches_all_starts(spark, monkeypatch, counters):
    """Also with a sketch so small that it proves nothing."""
    monkeypatch.setattr(conversation_trie, "MOST_COUNTERS", counters)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 7)
    # The chats are made up for this test.
    draw, turns = np.random.default_rng(8), []
    for conv in range(-20, 60):
        for turn in range(int(draw.integers(0, 12))):
            same = conv % 4 and turn < conv % 9
            turns.append((conv, turn or None, "user" if turn % 2 else None, f"hello\t{turn} you" if same else f"{conv} {turn}"))
    turns += [(100 + i, t, "user", f"again {t}") for i in range(40) for t in range(20)] + [(7, 50, "a", None), (8, 50, "", ""), (200, 0, "ab", "c"), (201, 0, "a", "bc")]
    rows = spark.createDataFrame([(*t, 0) for t in turns] + [(None, 1, "user", "left out", 0)], "conv_id long, turn int, role string, text string, depth int")
    ids = [*range(-25, 62), 300]
    found = conversation_trie.prefix_tree(rows, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: (r[:2], r[7])) == sorted(tree_by_force(turns, ids), key=lambda r: (r[:2], r[7]))


def test_tree_without_conversations(spark):
    assert conversation_trie.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def ranks_by_force(documents, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    held = {i: Counter(terms(t)) for i, t in documents if terms(t)}
    n, total, df = len(held), sum(sum(c.values()) for c in held.values()), Counter(t for c in held.values() for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, counts in held.items():
            m = 25 + 75 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text))
            scores += [(-score, doc)] * (score > 0)
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(heapq.nsmallest(k, scores), 1)}
    return found


def test_lexical_search_matches_all_scores(spark):
    draw = np.random.default_rng(4)
    words = [f"{a}{b}" for a in "ba ce di fo gu Ha ki Lo été 日本".split() for b in "ran tel mus nip 7 vek".split()]
    texts = [" ".join(draw.choice(words, int(draw.integers(1, 60)), p=(w := 1 / np.arange(1, 61)) / w.sum())) for _ in range(400)]
    documents = list(enumerate(texts)) + [(500 + i, texts[3]) for i in range(50)] + [(600, None), (601, ""), (602, "?! "), (603, "baran " * 30_000), (604, "BA-RAN_x")]
    items = [(i, " ".join(texts[i].split()[:12])) for i in range(0, 40, 3)] + [(50, None), (51, "..."), (52, "unheard"), (53, "baran BARAN baran")]
    found = lexical_search.search(spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, n int"),
                                  spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, score int"), k=6)
    assert {tuple(r) for r in found.collect()} == ranks_by_force(documents, items, 6)


def test_balls_are_left_out_when_they_cannot_matter():
    """Documents on few themes: an item on one of them opens few balls, and still finds the best."""
    draw, rows = np.random.default_rng(2), 2000
    theme = np.arange(rows) % 20
    terms = (theme[:, None] * 30 + np.array([draw.choice(30, 20, replace=False) for _ in range(rows)])).ravel()
    documents = lexical_search.Vectors(np.arange(rows), terms, draw.integers(900, 1000, len(terms)), np.full(rows, 20))
    item = lexical_search.Vectors(np.arange(1), np.arange(30), np.ones(30, np.int64), np.array([30]))
    root, heaps = lexical_search.Ball(documents, item, np.sqrt([30.0]), 600), [[]]
    assert lexical_search.search_tree(root, item, heaps, 5, 600) < rows / 2
    scores = documents.product(np.bincount(item.terms, minlength=600))
    assert sorted(heaps[0], reverse=True) == [(s, -i) for s, i in sorted(((int(s), i) for i, s in enumerate(scores)), key=lambda x: (-x[0], x[1]))[:5]]


def test_lexical_search_without_rows(spark):
    nothing = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "one")], "doc_id long, item_id long, text string")
    assert lexical_search.search(nothing, some).count() == lexical_search.search(some, nothing).count() == 0
