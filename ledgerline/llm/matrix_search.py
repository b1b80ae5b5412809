"""Nearest vectors by inner product as a block matrix join.

Vectors are rounded to one byte a component, once. Blocks of queries meet blocks of candidates,
and the product of their byte matrices gives every inner product to within a bound that follows
from what the rounding left over. Only pairs that can still be among the best are computed again
from the original components, and a heap for each query keeps its best.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import settle

# Queries and candidates that meet in one task, and those of them that are multiplied at once.
BLOCK, QUERIES_AT_ONCE, CANDIDATES_AT_ONCE = 8192, 512, 2048
# Components multiplied at once: sums of this many products of bytes are exact in single precision.
WIDTH_AT_ONCE = 1024
PAIRS_AT_ONCE = 50_000

CODED = "codes binary, step double, length double, lost double"


def usable_vector(vector: Column) -> Column:
    """Components in double precision; null for vectors that are null, zero or hold null or non-finite components."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)) & F.exists(numbers, lambda x: x != 0), numbers)


def in_bytes(vectors: pd.Series) -> pd.DataFrame:
    """Each vector rounded to multiples of its own step, with its length and the length of what was rounded off."""
    rows = []
    for v in vectors:
        step = max(np.abs(v).max() / 127, np.finfo(float).tiny)
        codes = np.rint(v / step).astype(np.int8)
        rounded = codes * step
        rows.append((codes.tobytes(), step, max(np.linalg.norm(v), np.linalg.norm(rounded)), np.linalg.norm(v - rounded)))
    return pd.DataFrame(rows, columns=["codes", "step", "length", "lost"])


class Block:
    """Rows of one side as matrices; shorter vectors are filled up with zeros."""

    def __init__(self, rows: pd.DataFrame, width: int):
        self.codes, self.vectors = np.zeros((len(rows), width), np.float32), np.zeros((len(rows), width))
        for i, (codes, vector) in enumerate(zip(rows["codes"], rows["vector"], strict=True)):
            self.codes[i, : len(codes)] = np.frombuffer(codes, np.int8)
            self.vectors[i, : len(vector)] = vector
        self.step, self.length, self.lost = (rows[c].to_numpy() for c in ("step", "length", "lost"))


def bounds(queries: Block, candidates: Block, q: slice, c: slice) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner products that the bytes of some queries and candidates allow."""
    product = np.zeros((len(queries.step[q]), len(candidates.step[c])))
    for at in range(0, queries.codes.shape[1], WIDTH_AT_ONCE):
        product += queries.codes[q, at : at + WIDTH_AT_ONCE] @ candidates.codes[c, at : at + WIDTH_AT_ONCE].T
    product *= queries.step[q, None] * candidates.step[None, c]
    room = queries.lost[q, None] * candidates.length[None, c] + queries.length[q, None] * candidates.lost[None, c]
    room += 1e-9 * queries.length[q, None] * candidates.length[None, c]
    return product - room, product + room


def best_in_block(queries: Block, candidates: Block, ids: list[np.ndarray], k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of its ``k`` best candidates: (score, minus the id)."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in queries.step]
    for first in range(0, len(heaps), QUERIES_AT_ONCE):
        q = slice(first, first + QUERIES_AT_ONCE)
        for start in range(0, len(ids), CANDIDATES_AT_ONCE):
            least, most = bounds(queries, candidates, q, slice(start, start + CANDIDATES_AT_ONCE))
            needed = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[q]])
            if least.shape[1] >= k:
                needed = np.maximum(needed, np.partition(least, -k, axis=1)[:, -k])
            rows, columns = np.nonzero(~(most < needed[:, None]))
            for at in range(0, len(rows), PAIRS_AT_ONCE):
                i, j = rows[at : at + PAIRS_AT_ONCE] + first, columns[at : at + PAIRS_AT_ONCE] + start
                scores = (queries.vectors[i] * candidates.vectors[j]).sum(1)
                for query, candidate, score in zip(i.tolist(), j.tolist(), scores.tolist(), strict=True):
                    heap = heaps[query]
                    if len(heap) == k and score < heap[0][0]:
                        continue
                    for vec_id in ids[candidate].tolist():
                        if len(heap) < k:
                            heapq.heappush(heap, (score, -vec_id))
                        elif (score, -vec_id) > heap[0]:
                            heapq.heapreplace(heap, (score, -vec_id))
    return heaps


def nearest(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, among all but itself.

    ``vectors`` has ``vec_id`` (whole numbers) and ``embedding``; ``queries`` says which rows are queries.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` in double precision, ties to the smaller
    ``vec_id``. The result is exact. Vectors that are null, zero or hold null or non-finite components,
    or have no id, take no part; missing components of shorter vectors count as zero. Of rows that
    repeat a ``vec_id`` the one with the smallest vector counts. Other columns are ignored.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), usable_vector(F.col("embedding")).alias("vector"),
                            queries.alias("asked")).where("vec_id is not null and vector is not null")
    single = settle(usable.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")))

    # Equal vectors have equal scores, so only the smallest ids of each can be among the best: one more
    # than asked for, as a query isn't its own neighbour. They are searched as one.
    most = k + 1
    equal = Window.partitionBy("vector").orderBy("vec_id")
    classes = (single.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= most)
               .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    coded = settle(classes.select("vector", "ids", F.col("ids")[0].alias("name"), F.pandas_udf(in_bytes, CODED)("vector").alias("c")).select("name", "ids", "vector", "c.*"))
    asked = single.where("asked").select("vec_id", "vector")
    wanted = settle(asked.join(coded.select("vector", "name"), "vector").select("vec_id", "name"))
    sought = coded.join(wanted.select("name").distinct(), "name", "left_semi").toDF(*coded.columns)

    def blocks(rows: DataFrame) -> int:
        return 1 + rows.count() // BLOCK

    query_blocks, candidate_blocks = blocks(sought), blocks(coded)

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        """Rows in ``n`` blocks, each once for every block of the other side.

        Both numbers have one type on both sides, as equal numbers of different types are shuffled to different tasks.
        """
        return rows.withColumn(own, F.pmod(F.xxhash64("name"), F.lit(n)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: Iterator = iter(())
        if len(left) and len(right):
            width = max(map(len, [*left["vector"], *right["vector"]]))
            heaps = best_in_block(Block(left, width), Block(right, width), list(right["ids"]), most)
            found = ((name, -i, score) for name, heap in zip(left["name"], heaps, strict=True) for score, i in heap)
        return pd.DataFrame(found, columns=["name", "vec_id", "score"])

    met = ["query_block", "candidate_block"]
    near = dealt(sought, *(met[0], query_blocks), *(met[1], candidate_blocks)).groupBy(met).cogroup(
        dealt(coded, *(met[1], candidate_blocks), *(met[0], query_blocks)).groupBy(met)).applyInPandas(search, "name long, vec_id long, score double")
    ranked = Window.partitionBy("name").orderBy(F.desc("score"), "vec_id")
    best = near.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= most).groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return wanted.withColumnRenamed("vec_id", "query_id").join(best, "name").select("query_id", F.posexplode(others).alias("place", "x")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "x.vec_id", (-F.col("x.far")).alias("score"))
