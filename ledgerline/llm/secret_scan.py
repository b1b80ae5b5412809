"""Secret scanning with a ledger of contents already scanned.

Every version of every text is addressed by the digest of its content. The ledger holds
the findings of each content under a version of the rules, so a scan reads only contents
that are new to it, once each, however many paths or versions hold them.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_SCHEMA = "digest string, rules string, findings array<struct<start:int, rule:int, end:int>>"


class Rule(NamedTuple):
    """What to look for: the pattern, and the group whose length must reach ``least``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def matches_of(text: Column, number: int, rule: Rule) -> Column:
    """Spans of the rule's matches, leftmost first and without overlap, in code points.

    The text between matches and the matches themselves alternate, so running sums of their
    lengths give every position.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("held"),
    )
    span = "struct<start:int, rule:int, end:int>"
    walked = F.aggregate(
        F.filter(pieces, lambda p: p["size"].isNotNull()),
        F.struct(F.lit(0).alias("to"), F.array().cast(f"array<{span}>").alias("found")),
        lambda a, p: F.struct(
            (a["to"] + p["gap"] + p["size"]).alias("to"),
            F.when(p["held"] >= rule.least, F.concat(a["found"], F.array(F.struct(
                (a["to"] + p["gap"]).alias("start"), F.lit(number).alias("rule"),
                (a["to"] + p["gap"] + p["size"]).alias("end")).cast(span)))).otherwise(a["found"]).alias("found")),
        lambda a: a["found"],
    )
    return F.when(text.rlike(rule.pattern), walked).otherwise(F.array().cast(f"array<{span}>"))


def addressed(versions: DataFrame, path: str, text: str) -> DataFrame:
    """Each version's path, content and digest; a null text counts as empty."""
    content = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), content.alias("content"), F.sha2(content, 256).alias("digest"))


def scan_new_contents(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                      path: str = "path", text: str = "text") -> DataFrame:
    """Ledger rows for the contents that ``ledger`` does not hold under these rules."""
    held = addressed(versions, path, text)
    first = held.groupBy("digest").agg(F.min("path").alias("path"))
    if ledger is not None:
        known = ledger.where(F.col("rules") == rules_version(rules)).select("digest")
        first = first.join(known, "digest", "left_anti")
    fresh = held.alias("h").join(
        first.alias("f"), F.col("h.path").eqNullSafe(F.col("f.path")) & (F.col("h.digest") == F.col("f.digest")), "left_semi")
    findings = F.array_sort(F.concat(*[matches_of(F.col("content"), i, r) for i, r in enumerate(rules)]))
    return fresh.select("digest", F.lit(rules_version(rules)).alias("rules"), findings.alias("findings")).dropDuplicates(["digest"])


def scan_history(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                 path: str = "path", text: str = "text") -> DataFrame:
    """Bring the ledger at ``ledger_path`` up to date and return the findings of every version.

    Returns one row for each row of ``versions``: ``path``, ``digest`` and ``findings``, an array of
    (start, rule, end) ordered by start and rule, where ``rule`` is the index in ``rules``. Null and
    empty texts have no findings. The ledger is a folder of Parquet files to which only new contents
    are added; a run that stops half-way adds nothing and can be repeated.
    """
    spark = versions.sparkSession
    try:
        known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        known = None
    scan_new_contents(versions, known, rules, path, text).write.mode("append").parquet(ledger_path)
    current = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("rules") == rules_version(rules))
    return addressed(versions, path, text).select("path", "digest").join(current.drop("rules"), "digest", "left").select(
        "path", "digest", "findings")


def listed(findings: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", F.get(kinds, f["rule"]), f["start"], f["end"])), ",")


def count_of(findings: str, rule: int) -> Column:
    """How many findings a rule has."""
    return F.size(F.filter(findings, lambda f: f["rule"] == rule)).cast("long")
