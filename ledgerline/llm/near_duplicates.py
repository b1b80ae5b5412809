"""Near-duplicate documents: a set-similarity join through parity sketches.

A document is the set of its shingles (runs of words). Shingles are dealt by hash into the
segments of a sketch, and each segment holds the XOR of its shingles. A shingle that only
one of two documents has changes one segment, so the number of differing segments is a
lower bound of their symmetric difference. Two similar documents differ in fewer shingles
than the sketch has segments; by the pigeonhole principle some segments are equal, and
documents meet through them. Sketches are cut to the size of documents, one width for each
band of sizes. Pairs that meet are verified on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.byte_hashes import BASE, U, batches_of, mix, shingle_hashes, word_hashes
from ledgerline.llm.decontamination import lower_ascii
from ledgerline.llm.tables import discard, settle, small_batches, small_or_shuffled, stored
from ledgerline.operators.graphs import connected_components

SHINGLE_WORDS = 5
# Documents are linked if their common shingles are at least this percentage of all their shingles.
SIMILARITY = 75

# Bands of set sizes: each is this many times wider than the one before.
BAND = 2.0
# Segments through which documents meet. Sets of no more shingles than this meet by every
# shingle. Larger ones share at least a third of their segments if they are similar, so the
# chance that a similar pair shares none of these is below that of equal 64-bit hashes.
MEETING_SEGMENTS = 64

# Shingles in more than one of this many documents are left out of the sketches of documents
# that mostly consist of others; passages found everywhere then bring no pairs together.
COMMON_ONE_IN = 500
# Documents below the first share of uncommon shingles don't use sketches without the common
# ones; documents above the second use no others. If one of two similar documents is above the
# second, the other is above the first, so they always have one kind in common.
LEAST_UNCOMMON, MOST_UNCOMMON = 0.33, 0.5
# Shingles share counters, the fewest there are; as many as an average document has shingles, times
# ``COMMON_ONE_IN`` and this number, keep the counts of uncommon ones low at every size of the corpus.
FEWEST_COUNTERS, COUNTERS_TIMES = 1 << 20, 4
# Counters that are summed together, and shingles that are counted at once.
PIECE, COUNTED_AT_ONCE = 4096, 1 << 20

# 64-bit numbers in the parity of a whole set, which rules out most pairs before their sets are compared.
PARITY_NUMBERS = 8

SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each whole text: with fewer words than a shingle has, one hash of
    them all; without words, none."""
    data = [t.encode() for t in texts]
    for first, last in batches_of(data):
        words, counts = word_hashes(data[first:last], SPACES)
        shingles, at = shingle_hashes(words, SHINGLE_WORDS), 0
        for n in counts:
            if n >= SHINGLE_WORDS:
                yield np.unique(shingles[at : at + n - SHINGLE_WORDS + 1])
            else:
                yield shingle_hashes(words[at : at + n], max(n, 1)) ^ U(n)
            at += n


def segment_keys(shingles: np.ndarray, band: int, kind: int) -> np.ndarray:
    """Keys under which a set meets others of a size band: one for each of its sketch's segments."""
    most = int(BAND ** (band + 1))
    if most <= MEETING_SEGMENTS:
        return mix(shingles * BASE + U(2 * band + kind))
    width = max(MEETING_SEGMENTS, 2 * most * (100 - SIMILARITY) // (100 + SIMILARITY) + 1)
    segments = (shingles >> U(20)) % U(width)
    met = segments < MEETING_SEGMENTS
    order = np.argsort(segments[met], kind="stable")
    segments, held = segments[met][order], shingles[met][order]
    if not len(held):
        return held
    starts = np.flatnonzero(np.diff(segments, prepend=segments[0] + U(1)))
    parity = np.bitwise_xor.reduceat(held, starts)
    return mix(mix(parity) + segments[starts] * BASE + U(2 * band + kind))


def whole_parity(shingles: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of shingles fell on them. Two sets differ in at least as many shingles as bits."""
    bits = np.bincount((shingles % U(64 * PARITY_NUMBERS)).astype(np.int64), minlength=64 * PARITY_NUMBERS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def meeting_keys(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """All keys of a set: in its own size band, and in the next if a similar set can lie there."""
    n = len(shingles)
    if not n:
        return shingles
    rare = shingles[~common[(shingles % U(len(common))).astype(np.int64)]]
    own = int(np.log(n) / np.log(BAND) + 1e-9)
    bands = [own] + [own + 1] * (n * 100 >= BAND ** (own + 1) * SIMILARITY)
    keys = []
    for band in bands:
        if len(rare) >= LEAST_UNCOMMON * n:
            keys.append(segment_keys(rare, band, 0))
        if len(rare) < MOST_UNCOMMON * n:
            keys.append(segment_keys(shingles, band, 1))
    return np.unique(np.concatenate(keys))


def common_counters(documents: DataFrame) -> np.ndarray:
    """Which counters belong to shingles found in more than one of ``COMMON_ONE_IN`` documents.

    A shingle's counter is its hash modulo their number, and all documents are counted. A shingle may count as
    common because of another: which ones are left out never changes what is found, only how many pairs are verified.
    """
    size = documents.agg(F.count(F.lit(1)).alias("documents"), F.avg(F.octet_length("text")).alias("bytes")).first()
    width = 1 << int(max(FEWEST_COUNTERS, COUNTERS_TIMES * COMMON_ONE_IN * (size.bytes or 0) / 5) - 1).bit_length()

    def pieces(counts: dict[int, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"piece": list(counts), "counts": [c.tobytes() for c in counts.values()]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, waiting, held = np.zeros(width, np.int64), [], 0
        for batch in batches:
            for shingles in shingle_sets(list(batch["text"])):
                waiting.append(shingles % U(width))
                held += len(shingles)
                if held > COUNTED_AT_ONCE:
                    counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=width)
                    waiting, held = [], 0
        if held:
            counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=width)
        yield pieces({i: c for i, c in enumerate(counts.astype(np.int32).reshape(-1, PIECE)) if c.any()})

    def common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"], batch["counts"], strict=True):
                total[piece] = total.get(piece, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        often = {i: c * COMMON_ONE_IN > max(size.documents, 4 * COMMON_ONE_IN) for i, c in total.items()}
        yield pieces({i: np.packbits(c) for i, c in often.items() if c.any()})

    form, found = "piece long, counts binary", np.zeros((width // PIECE, PIECE), bool)
    often = settle(documents.select("text").mapInPandas(count, form).repartition("piece").mapInPandas(common, form))
    for r in often.toLocalIterator():
        found[r.piece] = np.unpackbits(np.frombuffer(r.counts, np.uint8))
    discard(often)
    return found.reshape(-1)


def sketched(documents: DataFrame) -> DataFrame:
    """Per document the size of its set, a digest of the set, the least of its hashes, its parity and its meeting keys."""
    shared = documents.sparkSession.sparkContext.broadcast(common_counters(documents))

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(list(batch)):
                mixed = mix(shingles)
                digest = mix(np.array([mixed.sum() + U(len(shingles))]))
                least = mixed.view(np.int64).min(initial=np.iinfo(np.int64).max)
                rows.append((len(shingles), digest.view(np.int64)[0], least, whole_parity(shingles), meeting_keys(shingles, shared.value).view(np.int64)))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "least", "parity", "keys"])

    columns = F.pandas_udf(sketch, "n_shingles bigint, digest bigint, least bigint, parity array<bigint>, keys array<bigint>")
    return documents.select("doc_id", columns("text").alias("s")).select("doc_id", "s.*")


def may_be_similar(x: Column, y: Column) -> Column:
    """Whether the sizes and parities of two documents allow them to be similar."""
    n, m = x["n"], y["n"]
    differing = sum(F.bit_count(x["parity"][i].bitwiseXOR(y["parity"][i])) for i in range(PARITY_NUMBERS))
    # Similar sets differ in at most this share of their sizes' sum.
    return (F.least(n, m) * 100 >= F.greatest(n, m) * SIMILARITY) & (differing * (100 + SIMILARITY) <= (n + m) * (100 - SIMILARITY))


def nearest_meetings(shared: DataFrame) -> DataFrame:
    """Pairs of documents (``src`` above ``dst``) that are likely to be similar: under each key every document
    with the first one, and with the one before it when those with the same least hash stand together."""
    same_key, own = Window.partitionBy("key"), F.struct("doc_id", "n", "parity")
    beside = shared.withColumn("own", own).withColumn("before", F.lag("own").over(same_key.orderBy("least", "n", "doc_id"))).withColumn(
        "first", F.min("own").over(same_key))
    pairs = beside.select("own", F.explode(F.array("first", "before")).alias("other")).where(
        (F.col("own.doc_id") != F.col("other.doc_id")) & may_be_similar(F.col("own"), F.col("other")))
    ids = F.col("own.doc_id"), F.col("other.doc_id")
    return settle(pairs.select(F.greatest(*ids).alias("src"), F.least(*ids).alias("dst")).distinct())


def similar(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the ``pairs`` of documents (``src``, ``dst``) whose whole sets are similar."""

    @F.pandas_udf("array<bigint>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([s.view(np.int64) for s in shingle_sets(list(batch))], dtype=object)

    wanted = pairs.select("src").union(pairs.select("dst")).distinct().withColumnRenamed("src", "doc_id")
    held = stored(documents.join(small_or_shuffled(wanted), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", sets("text").alias("set")), "shingle-sets")
    both = pairs.join(held.toDF("dst", "b"), "dst").join(held.toDF("src", "a"), "src")
    common = F.size(F.array_intersect("a", "b"))
    found = settle(both.where(common * 100 >= (F.size("a") + F.size("b") - common) * SIMILARITY).select("src", "dst"))
    discard(held)
    return found


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of shingles.

    Returns for every row ``doc_id``, ``n_shingles`` (the size of its set) and ``component_id``, the
    smallest ``doc_id`` it is linked with, itself included. Null texts and texts without words have
    empty sets and are linked with nothing. ``doc_id`` names a document.
    """
    small_batches(documents.sparkSession)
    documents = documents.select("doc_id", F.coalesce(lower_ascii(F.col("text")), F.lit("")).alias("text"))
    with_keys = stored(sketched(documents), "sketches")
    # Equal sets are one class, named by its smallest document; only that one meets others.
    classes = settle(with_keys.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id")))
    sets = with_keys.join(classes, ["digest", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    meetings = stored(sets.select("doc_id", F.explode("keys").alias("key")).withColumn(
        "met", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("met > 1").drop("met"), "meetings")
    # The keys take most of the room and are not needed again.
    sketches = stored(with_keys.drop("keys"), "sizes")
    discard(with_keys)
    sizes = sketches.join(classes, ["digest", "doc_id"], "left_semi").dropDuplicates(["doc_id"]).select(
        "doc_id", F.col("n_shingles").alias("n"), "least", "parity")
    shared = meetings.join(sizes, "doc_id")

    # Most similar documents are linked through few pairs, so a large group needs no more than these.
    tried = nearest_meetings(shared)
    links = similar(tried, documents)
    met = meetings.select(F.col("doc_id").alias("id")).distinct()
    labels = connected_components(met, links)

    # Documents that still lie in different groups are compared wherever they meet.
    labelled = shared.join(labels.withColumnRenamed("id", "doc_id"), "doc_id")
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("lowest"), F.max("label").alias("highest")).where("lowest != highest").select("key")
    left = labelled.join(open_keys, "key", "left_semi").select("key", "label", F.struct("doc_id", "n", "parity").alias("own"))
    x, y = F.col("x.own"), F.col("y.own")
    apart = left.alias("x").join(left.alias("y"), (F.col("x.key") == F.col("y.key")) & (x["doc_id"] > y["doc_id"])
                                 & (F.col("x.label") != F.col("y.label")) & may_be_similar(x, y))
    # Similar documents may share no more than one key, so no pair is left out for sharing few.
    pairs = settle(apart.select(x["doc_id"].alias("src"), y["doc_id"].alias("dst")).distinct().join(tried, ["src", "dst"], "left_anti"))
    others = similar(pairs, documents)
    labels = connected_components(met, links.union(others))
    discard(meetings, tried, links, pairs, others)

    named = classes.join(labels, F.col("doc_id") == F.col("id"), "left").select(
        "digest", F.coalesce("label", "doc_id").alias("component_id"))
    return sketches.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Documents without those linked to one of smaller ``doc_id``; columns stay as they are."""
    gone = near_duplicates(documents).where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_gone")).distinct()
    return documents.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
