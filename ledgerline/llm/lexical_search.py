"""Ranked lexical search as an exact inner-product search over sparse ball trees.

A document is a sparse vector of whole numbers, one for each term of the query items; a score is the inner
product with the item's term counts. Documents are grouped into balls around a centroid. An
item's product with the centroid, plus its length times the radius, is more than any document
of the ball can score, so balls are opened in order of that bound until none can reach the best
documents found. Documents of opened leaves are scored exactly in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.byte_hashes import batches_of, word_hashes
from ledgerline.llm.tables import small_batches, stored

# Saturation of repeated terms and the weight of a document's length, in hundredths.
LENGTH_SHARE = 75

# Documents and terms of one tree, and documents of a leaf.
TREE_DOCUMENTS, TREE_TERMS, LEAF = 4096, 2_000_000, 32
# Bytes of items that are searched for at once: their terms are sent to every executor.
ITEM_BYTES = 32 << 20

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEPARATORS = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])


def term_hashes(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For batches of whole texts: place of the first, all terms' hashes in order, and the number of terms of each text."""
    data = [(t or "").encode().translate(LOWER) for t in texts]
    for first, last in batches_of(data):
        yield first, *word_hashes(data[first:last], SEPARATORS)


def cut(values: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """``values`` in consecutive parts of the given lengths."""
    return np.split(values, np.cumsum(counts)[:-1]) if len(counts) else []


def counted_terms(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms (``n``), and place in the ``vocabulary`` and number of each term found there."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = shared.value
        for batch in batches:
            for first, hashes, n in term_hashes(list(batch["text"])):
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[place] == hashes
                keys, often = np.unique(np.repeat(np.arange(len(n)), n)[known] * len(terms) + place[known], return_counts=True)
                held = np.bincount(keys // len(terms), minlength=len(n))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first : first + len(n)].to_numpy(), "n": n,
                                    "terms": cut((keys % len(terms)).astype(np.int32), held), "often": cut(often.astype(np.int32), held)})

    return documents.mapInPandas(count, "doc_id long, n long, terms array<int>, often array<int>")


class Vectors:
    """Sparse rows laid end to end: ids, terms, values and where each row starts. No row is empty."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, values: np.ndarray, counts: np.ndarray):
        self.ids, self.terms, self.values, self.counts = ids, terms, values, counts
        self.starts = np.cumsum(counts) - counts

    def __len__(self) -> int:
        return len(self.ids)

    def product(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with a dense vector."""
        return np.add.reduceat(dense[self.terms] * self.values, self.starts)

    def where(self, chosen: np.ndarray) -> Vectors:
        inside = np.repeat(chosen, self.counts)
        return Vectors(self.ids[chosen], self.terms[inside], self.values[inside], self.counts[chosen])


class Ball:
    """A group of documents with a bound for every item, and either its vectors or two smaller balls."""

    def __init__(self, rows: Vectors, items: Vectors, item_lengths: np.ndarray, width: int):
        centre = np.bincount(rows.terms, rows.values, width) / len(rows)
        squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts)
        apart = squares - 2 * rows.product(centre) + centre @ centre
        # Room for rounding: a bound may be too high, never too low.
        radius = math.sqrt(max(apart.max(), 0) + 1e-12 * (squares.max() + centre @ centre))
        self.most = (items.product(centre) + item_lengths * radius) * (1 + 1e-9) + 1
        self.rows, self.halves = rows, ()
        if len(rows) > LEAF:
            near = self.nearer_to_first(rows, apart, squares, width)
            self.halves = tuple(Ball(rows.where(side), items, item_lengths, width) for side in (near, ~near))
            self.rows = None

    @staticmethod
    def nearer_to_first(rows: Vectors, apart: np.ndarray, squares: np.ndarray, width: int) -> np.ndarray:
        """Split by which of two documents that lie far apart is nearer; equal documents are halved."""
        def distances(i: int) -> np.ndarray:
            one, dense = slice(rows.starts[i], rows.starts[i] + rows.counts[i]), np.zeros(width)
            dense[rows.terms[one]] = rows.values[one]
            return squares + squares[i] - 2 * rows.product(dense)

        from_first = distances(int(apart.argmax()))
        near = from_first < distances(int(from_first.argmax()))
        few = LEAF // 4
        return near if few <= near.sum() <= len(rows) - few else np.argsort(np.argsort(from_first, kind="stable")) < len(rows) // 2


def search_tree(root: Ball, items: Vectors, heaps: list[list[tuple[int, int]]], k: int, width: int) -> int:
    """Add to each item's heap the documents that belong to its ``k`` best; returns how many were scored."""
    scored, dense = 0, np.zeros(width, np.int64)
    for i, heap in enumerate(heaps):
        own = slice(items.starts[i], items.starts[i] + items.counts[i])
        dense[items.terms[own]] = items.values[own]
        waiting, order = [(-root.most[i], 0, root)], 1
        while waiting:
            bound, _, ball = heapq.heappop(waiting)
            if len(heap) == k and -bound < heap[0][0]:
                break
            for half in ball.halves:
                heapq.heappush(waiting, (-half.most[i], order, half))
                order += 1
            if not ball.halves:
                scores = ball.rows.product(dense)
                scored += len(scores)
                least = heap[0][0] if len(heap) == k else 1
                for at in np.flatnonzero(scores >= max(least, 1)).tolist():
                    entry = (int(scores[at]), -int(ball.rows.ids[at]))
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif entry > heap[0]:
                        heapq.heapreplace(heap, entry)
        dense[items.terms[own]] = 0
    return scored


def read_items(items: DataFrame) -> tuple[list, Vectors]:
    """Ids and counted terms of all items that have a term; terms are hashes."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, hashes, n in term_hashes(list(batch["text"])):
                for i, own in enumerate(cut(hashes.view(np.int64), n)):
                    terms, often = np.unique(own, return_counts=True)
                    yield pd.DataFrame({"item_id": batch["item_id"].iloc[[first + i]].to_numpy(), "terms": [terms], "often": [often]})

    form = f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>, often array<long>"
    rows = [r for r in items.mapInPandas(count, form).toLocalIterator() if r.terms]
    together = (np.array([x for r in rows for x in r[c]], np.int64) for c in ("terms", "often"))
    return [r.item_id for r in rows], Vectors(np.arange(len(rows)), *together, np.array([len(r.terms) for r in rows], np.int64))


def search_block(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``search`` for items that fit into memory together."""
    spark = documents.sparkSession
    names, asked = read_items(items)
    form = f"place int, item_id {items.schema['item_id'].dataType.simpleString()}"
    named = spark.createDataFrame(list(enumerate(names)), form)
    vocabulary = np.unique(asked.terms.view(np.uint64))
    if not names:
        vocabulary = np.zeros(1, np.uint64)
    asked.terms = np.searchsorted(vocabulary, asked.terms.view(np.uint64))
    counted = stored(counted_terms(documents, vocabulary), "terms")
    total = counted.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        frequency[r.term] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((asked, weights, total.documents, total.terms))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, weights, n_documents, n_terms = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in asked.ids]
        lengths = np.sqrt(np.add.reduceat(asked.values.astype(float) ** 2, asked.starts)) if heaps else np.zeros(0)
        for batch in batches:
            sizes = batch["terms"].map(len).to_numpy()
            # A tree takes documents until it is full of documents or terms.
            tree = np.maximum(np.arange(len(batch)) // TREE_DOCUMENTS, np.cumsum(sizes) // TREE_TERMS)
            for _, rows in batch.groupby(tree, sort=False):
                often, terms = (np.concatenate(rows[c].to_list()).astype(np.int64) for c in ("often", "terms"))
                held = rows["terms"].map(len).to_numpy()
                m = np.repeat(100 - LENGTH_SHARE + LENGTH_SHARE * rows["n"].to_numpy() * n_documents // n_terms, held)
                values = weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * m))
                vectors = Vectors(rows["doc_id"].to_numpy(), terms, values, held)
                search_tree(Ball(vectors, asked, lengths, len(weights)), asked, heaps, k, len(weights))
        yield pd.DataFrame([(i, -doc, score) for i, heap in enumerate(heaps) for score, doc in heap], columns=["place", "doc_id", "score"])

    found = counted.where(F.size("terms") > 0).mapInPandas(search, "place int, doc_id long, score long")
    ranked = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).join(F.broadcast(named), "place").select(
        "item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match the text of each item best.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case, compared by
    64-bit hashes. A term weighs more the fewer documents hold it, and counts less the more often it is repeated and
    the longer the document is. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` (above 0), ties to the smaller
    ``doc_id``. Null texts and texts without terms match nothing and are not counted as documents. Items of equal id
    and text are one; the same id with another text is an item of its own. Each row with a ``doc_id`` (whole numbers) is a
    document, also a repeated one. Texts are read whole; other columns are ignored.
    """
    small_batches(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = 1 + size // ITEM_BYTES, None
    for block in range(blocks):
        some = search_block(documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block), k)
        found = some if found is None else found.union(some)
    return found
