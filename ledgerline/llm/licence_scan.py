"""Licence detection by the digest of canonical texts.

Case, punctuation, white space, copyright lines and equivalent spellings do not change what
a licence says. Texts are brought to one form without them, and digests of whole texts are
joined with those of known licences.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.licence_texts import NOTICES, whole_licences
from ledgerline.llm.tables import stored

# Spellings that mean the same in licences: the first form is kept.
SPELLINGS = (
    ("license", "licence"), ("sublicense", "sub licence|sub license"), ("noninfringement", "non infringement"),
    ("merchantability", "merchantibility"), ("organization", "organisation"), ("favor", "favour"), ("copyright holder", "copyright owner"),
)

# Known digests that are sent to every executor; more are joined by a shuffle.
MOST_BROADCAST_DIGESTS = 1_000_000


def canonical_lines(text: Column) -> Column:
    """The lines of a text without copyright lines, punctuation and case, and without empty ones."""
    told = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}(©\n]*(copyright|\(c\)|©)[ \t]*(\(c\)|©|[0-9]|by\b)[^\n]*$", " ")
    plain = F.regexp_replace(told, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def spelt(plain: Column) -> Column:
    """A canonical text in one spelling."""
    others = [form for _, forms in SPELLINGS for form in forms.split("|")]
    changed = plain
    for kept, forms in SPELLINGS:
        changed = F.regexp_replace(changed, f"({forms})", kept)
    return F.when(reduce(Column.__or__, [plain.contains(form) for form in others]), changed).otherwise(plain)


def digest(plain: Column) -> Column:
    """Digest of a canonical text; null if nothing is left of it."""
    return F.when(plain != "", F.sha2(spelt(plain), 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in licence texts and notices: ``licence``, ``text``."""
    return spark.createDataFrame([*whole_licences(), *((i, n) for n, i in NOTICES.items())], "licence string, text string")


def scan_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Find documents that are a known licence, and lines that are a known licence or notice.

    ``known`` has ``licence`` and ``text``. Returns, per row of ``documents``: ``doc_id``, ``digest``
    of the canonical whole text (null if it is null or has no letter or digit), ``licence`` (the known
    text with that digest; the first by name if several share it) and ``notices`` (licences of whole
    lines, sorted, without repeats). ``doc_id`` names a document: rows that share it share notices.
    """
    whole = F.array_join("lines", " ")
    digests = known.select("licence", canonical_lines(F.col("text")).alias("lines")).select("licence", digest(whole).alias("digest")).where(
        "digest is not null").groupBy("digest").agg(F.min("licence").alias("licence"))
    if digests.count() <= MOST_BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    # One pass over the texts: a row for the whole text (null if it has none), and one for each of its lines.
    lines = documents.select("doc_id", F.explode(F.array(canonical_lines(F.col("text")))).alias("lines"))
    parts = lines.select("doc_id", F.posexplode(F.concat(F.array(F.coalesce(whole, F.lit(""))), F.coalesce("lines", F.array().cast("array<string>")))).alias("at", "part"))
    found = stored(parts.select("doc_id", "at", digest(F.col("part")).alias("digest")).join(digests, "digest", "left").where(
        "at = 0 or licence is not null"), "licences")
    notices = found.where("at > 0").groupBy("doc_id").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    return found.where("at = 0").alias("w").join(notices.alias("n"), F.col("w.doc_id").eqNullSafe(F.col("n.doc_id")), "left").select(
        F.col("w.doc_id"), "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
