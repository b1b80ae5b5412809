"""Exact top-k search by inner product with pivot tables.

Distances of all vectors to a few dozen pivots are computed once. By the triangle
inequality, the largest difference between the pivot distances of a query and a candidate
is a lower bound of their distance, and with their lengths an upper bound of their inner
product. Candidates are scored in order of that bound until none can enter the top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import settle

PIVOTS = 32
# Pivots are chosen far apart among this many vectors; the choice only affects speed.
PIVOT_SAMPLE = 1000
# Queries compared at once, and the share of candidates that one task compares with them.
QUERY_BLOCK, SHARES = 1000, 64
SCORED_AT_ONCE = 128


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for a null vector or one with a null or non-finite component."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(usable, F.lit(False)), F.transform(numbers, lambda x: F.floor(x * scale).cast("long")))


def matrix(vectors: list[np.ndarray], width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), max([width, *map(len, vectors)])), dtype=np.int64)
    for row, v in zip(rows, vectors, strict=True):
        row[: len(v)] = v
    return rows


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = max(rows.shape[1], pivots.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))).astype(float) for x in (rows, pivots))
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Vectors of a bounded sample, each as far as possible from those chosen before."""
    rows = matrix([np.array(r.v) for r in vectors.select("v").limit(PIVOT_SAMPLE).collect()], 1)
    if not len(rows):
        return rows
    chosen, nearest = [0], np.full(len(rows), np.inf)
    while len(chosen) < min(PIVOTS, len(rows)):
        nearest = np.minimum(nearest, distances(rows, rows[chosen[-1:]])[:, 0])
        chosen.append(int(nearest.argmax()))
    return rows[chosen]


def best_of(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[int, int, int]]:
    """Each query's ``k`` best candidates, exactly: (query id, candidate id, score)."""
    (q_ids, q, q_far), (c_ids, c, c_far) = queries, candidates
    c_squares = (c.astype(float) ** 2).sum(1)
    for query, vector, far in zip(q_ids, q, q_far, strict=True):
        apart = np.abs(c_far - far).max(1, initial=0)
        square = (vector.astype(float) ** 2).sum()
        most = (square + c_squares - apart**2) / 2 + 1 + 1e-9 * (square + c_squares)
        order = np.argsort(-most)
        best_ids, best = c_ids[:0], c_ids[:0]
        for at in range(0, len(order), SCORED_AT_ONCE):
            if len(best) == k and most[order[at]] < best[-1]:
                break
            some = order[at : at + SCORED_AT_ONCE]
            some = some[c_ids[some] != query]
            ids, scores = np.append(best_ids, c_ids[some]), np.append(best, c[some] @ vector)
            top = np.lexsort((ids, -scores))[:k]
            best_ids, best = ids[top], scores[top]
        yield from ((query, i, s) for i, s in zip(best_ids, best, strict=True))


def top_k(vectors: DataFrame, queries: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, among all but itself.

    ``vectors`` has ``vec_id`` (whole numbers) and ``embedding``; ``queries`` says which rows are queries.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller ``vec_id``. Vectors
    that are null or hold null or non-finite components, or have no id, take no part; missing
    components of shorter vectors count as zero.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), scale).alias("v"),
                            queries.alias("asked")).where("vec_id is not null and v is not null")
    pivots = choose_pivots(usable)
    asked = usable.where("asked")
    blocks = 1 + asked.count() // QUERY_BLOCK

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        v = matrix(list(rows["v"]), 1)
        return pd.DataFrame({"block": [rows["block"].iloc[0]], "ids": [rows["vec_id"].to_numpy().tobytes()],
                             "numbers": [v.tobytes()], "width": [v.shape[1]]})

    packed = settle(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block").applyInPandas(
        pack, "block long, ids binary, numbers binary, width int"))

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                rows = batch.iloc[at : at + 2048]
                v = matrix(list(rows["v"]), 1)
                yield pd.DataFrame({"c_ids": [rows["vec_id"].to_numpy().tobytes()], "c_numbers": [v.tobytes()], "c_width": [v.shape[1]],
                                    "share": [int(rows["vec_id"].iloc[0]) % SHARES]})

    candidates = usable.select("vec_id", "v").mapInPandas(chunks, "c_ids binary, c_numbers binary, c_width int, share int").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    spread = packed.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))

    def unpack(ids: bytes, numbers: bytes, width: int, to: int) -> tuple:
        v = np.frombuffer(numbers, dtype=np.int64).reshape(-1, width)
        return np.frombuffer(ids, dtype=np.int64), np.pad(v, ((0, 0), (0, to - width))), distances(v, pivots)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                to = max(r.width, r.c_width)
                found = best_of(unpack(r.ids, r.numbers, r.width, to), unpack(r.c_ids, r.c_numbers, r.c_width, to), k)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    near = candidates.join(spread, ["block", "share"]).drop("block", "share").mapInPandas(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
