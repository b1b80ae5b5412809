"""Removal of byte strings that occur more than once in a corpus.

A difference-cover suffix sort compares all suffixes through a sample of them that is dense
enough for any two positions to reach sampled ones by the same step. Here the sample is
chosen by content instead of by position modulo a number: of every string of ``LENGTH`` bytes, the
piece with the smallest hash is sampled. Equal strings then have their sample at the same
place, and one or two positions in a hundred suffice.

Sampled pieces are named and grouped; only those with a second occurrence go on. Their
surroundings, the strings that share the sample, are named in turn: equal surroundings
repeat as a whole, and in the rest every single string is named and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.byte_hashes import BASE, INVERSE, U, batches_of, mix, powers, prefix_sums, span_hashes
from ledgerline.llm.tables import small_batches, stored

LENGTH = 200
PIECE = 64
PLACE_BITS = 24


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def sampled_runs(data: list[bytes]) -> Iterator[pd.DataFrame]:
    """Runs of consecutive strings that share their sampled piece, for each text of ``data``.

    ``first`` and ``last`` are where the run's strings start, ``piece`` names the sampled piece and
    ``whole`` all bytes of the run's strings together with the place of the piece.
    """
    for begin, end in batches_of(data):
        sizes = np.array([len(t) for t in data[begin:end]])
        joined = np.frombuffer(b"".join(data[begin:end]), dtype=np.uint8)
        if len(joined) < LENGTH:
            continue
        sums, text = prefix_sums(joined), np.repeat(np.arange(end - begin), sizes)
        pieces = mix((sums[PIECE:] - sums[:-PIECE]) * powers(INVERSE, len(sums))[: len(sums) - PIECE])
        bits = U(max(PLACE_BITS, int(len(joined)).bit_length()))
        least = smallest_ahead((pieces >> bits << bits) | np.arange(len(pieces), dtype=U), LENGTH - PIECE + 1)
        strings = np.flatnonzero(text[: len(least)] == text[LENGTH - 1 :])
        if not len(strings):
            continue
        at = (least[strings] & ((U(1) << bits) - U(1))).astype(np.int64)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        first, last, at = strings[new], strings[np.append(new[1:], len(strings)) - 1], at[new]
        whole = mix(span_hashes(sums, first, last + LENGTH) + (at - first).astype(U) * BASE)
        begins = (np.cumsum(sizes) - sizes)[text[first]]
        yield pd.DataFrame({"text": text[first] + begin, "first": first - begins, "last": last - begins,
                            "piece": pieces[at].view(np.int64), "whole": whole.view(np.int64)})


def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for runs in sampled_runs([t.encode() for t in batch["text"]]):
            runs["doc_id"] = ids[runs.pop("text")]
            yield runs


def single_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Names of all strings in the ``runs`` of each text."""
    for batch in batches:
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            sums = prefix_sums(np.frombuffer(text.encode(), dtype=np.uint8))
            at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
            yield pd.DataFrame({"doc_id": doc_id, "first": at, "name": span_hashes(sums, at, at + LENGTH).view(np.int64)})


def without_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            data = np.frombuffer(text.encode(), dtype=np.uint8)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            if runs is not None:
                np.add.at(edges, [r["first"] for r in runs], 1)
                np.add.at(edges, [r["last"] + LENGTH for r in runs], -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = data[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                         hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]).assign(doc_id=batch["doc_id"].to_numpy())


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every byte inside a string of ``LENGTH`` bytes that also starts anywhere else in the corpus.

    Strings never run across documents; both occurrences may lie in one document and overlap.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` and ``kept``, the
    remaining bytes, which may cut a character in two. Null and shorter texts lose nothing.
    ``doc_id`` (a whole number) names a document; rows without one are left out.
    """
    small_batches(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where(
        "doc_id is not null")
    runs = documents.mapInPandas(sampled, "first long, last long, piece long, whole long, doc_id long")
    same_piece, same_whole = Window.partitionBy("piece"), Window.partitionBy("piece", "whole")
    named = stored(runs.select(
        "doc_id", "first", "last",
        (F.count(F.lit(1)).over(same_piece) > 1).alias("shared"),
        (F.min("whole").over(same_piece) != F.max("whole").over(same_piece)).alias("varied"),
        (F.count(F.lit(1)).over(same_whole) > 1).alias("repeated"),
        (F.row_number().over(same_whole.orderBy("doc_id", "first")) == 1).alias("leads"),
    ).where("shared").drop("shared"), "runs")

    # Where surroundings differ, one run of each kind stands for all equal ones.
    runs_of = F.collect_list(F.struct("first", "last")).alias("runs")
    varied = named.where("varied and leads").groupBy("doc_id").agg(runs_of)
    strings = documents.join(varied, "doc_id").mapInPandas(single_strings, "doc_id long, first long, name long")
    found = stored(strings.withColumn("met", F.count(F.lit(1)).over(Window.partitionBy("name"))).where("met > 1").select(
        "doc_id", "first", F.col("first").alias("last")), "strings")
    removed = named.where("repeated").select("doc_id", "first", "last").union(found).groupBy("doc_id").agg(runs_of)
    return documents.join(removed, "doc_id", "left").mapInPandas(
        without_runs, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
