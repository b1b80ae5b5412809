"""Benchmark decontamination: find training texts that hold passages of test items.

Test items are cut into windows of consecutive normalised words. Each window is found by
its longest word, so only words of the corpus that head a window are looked at closer, and
the whole window is then compared word by word. Windows too many to send to every executor are
found by their hashes instead, and compared in the same way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import settle

WINDOW_WORDS = 13

# Distinct windows (some 200 bytes each) that are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST_WINDOWS = 500_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other characters stay."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def normal_words(text: Column) -> Column:
    """Runs of digits, ASCII letters and characters beyond ASCII, in lower case; null has none."""
    cut = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(cut, lambda w: w != "")


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the items: words, the longest word with its place, and the items' ids."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("words")).where(
        F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w).alias("n"), (-i).alias("back"), w.alias("word"))))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).select(
        "window", "items", longest["word"].alias("head"), (-longest["back"]).alias("place"))


def hits_by_head(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of few ``windows``, which every executor holds by their longest words."""
    start = F.col("at") - F.col("place")
    return (
        texts.select("doc_id", "words", F.posexplode("words").alias("at", "word"))
        .join(F.broadcast(windows), (F.col("word") == F.col("head")) & (start >= 0)
              & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")))
        .select("doc_id", start.alias("start"), (start + F.size("window")).alias("end"), "items")
    )


def hits_by_digest(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of any number of ``windows``.

    Only a hash and its place are shuffled for each word of the corpus. Words travel once, and only
    those of documents in which a hash was found.
    """

    def found(n: int) -> DataFrame:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1))
        digests = F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, n)))
        known = windows.where(F.size("window") == n).select(F.xxhash64("window").alias("digest"), "window", "items")
        return texts.select("doc_id", F.posexplode(digests).alias("start", "digest")).join(known, "digest")

    lengths = [row.n for row in windows.select(F.size("window").alias("n")).distinct().collect()]
    met = reduce(DataFrame.union, map(found, lengths))
    places = met.groupBy(F.col("doc_id").alias("met_in")).agg(F.collect_set(F.struct("start", "window", "items")).alias("met"))
    same = F.filter("met", lambda hit: F.slice("words", hit["start"] + 1, F.size(hit["window"])) == hit["window"])
    return texts.join(places, F.col("doc_id").eqNullSafe(F.col("met_in"))).select("doc_id", F.explode(same).alias("hit")).select(
        "doc_id", "hit.start", (F.col("hit.start") + F.size("hit.window")).alias("end"), "hit.items")


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                       most_broadcast: int = MOST_BROADCAST_WINDOWS) -> DataFrame:
    """Per document, the words that lie inside a window of a test item.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids of
    the items with occurring windows, sorted as strings) and ``contaminated``: at least a twentieth
    of the words are hit. An item of fewer words than ``size`` is one window; items and documents
    without words, null texts included, match nothing. ``doc_id`` names a document: repeated rows
    get the same result each. Other columns are ignored. More than ``most_broadcast`` distinct
    windows are joined by a shuffle, with the same result.
    """
    windows = settle(item_windows(benchmark, size))
    texts = documents.select("doc_id", normal_words(F.col("text")).alias("words"))
    hits = (hits_by_head if windows.count() <= most_broadcast else hits_by_digest)(texts, windows)
    # Occurrences in order of their starts: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")),
        lambda a, x: F.struct((a["n"] + F.greatest(x["end"] - F.greatest(x["start"], a["to"]), F.lit(0))).alias("n"),
                              F.greatest(a["to"], x["end"]).alias("to")),
        lambda a: a["n"],
    )
    found = hits.groupBy("doc_id").agg(
        covered.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    counted = texts.select("doc_id", F.size("words").cast("long").alias("n_words"))
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0).cast("long"))
    return counted.alias("c").join(found.alias("f"), F.col("c.doc_id").eqNullSafe(F.col("f.doc_id")), "left").select(
        F.col("c.doc_id"), "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * 20 >= F.col("n_words"))).alias("contaminated"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents that are not contaminated, unchanged and with all their columns."""
    bad = find_contamination(documents, benchmark, size).where("contaminated").select(F.col("doc_id").alias("_bad")).distinct()
    return documents.join(bad, documents["doc_id"].eqNullSafe(bad["_bad"]), "left_anti")
