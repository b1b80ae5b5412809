"""The tree of conversations that start alike.

A node is a sequence of first turns that at least one conversation starts with. Most nodes
belong to one conversation alone. A count-min sketch of all starts tells most of these without
a shuffle: it never counts too low, so a start that it counts once is held by one conversation, and so is
every longer one. Those nodes are finished where they are read, and only starts that may be
shared are shuffled and counted exactly. Sums over subtrees take steps of doubling length, so their number
grows with the logarithm of the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import settle, stored

ROOT = bytes(16)
WORD = r"[^\x20\x09-\x0D]+"

# Rows of the sketch, and the most counters of a row: the sketch is sent to every executor. It has
# several counters for each start up to that size; beyond it more starts are shuffled, with equal results.
SKETCH_ROWS, MOST_COUNTERS, COUNTERS_FOR_EACH = 3, 1 << 24, 4
# Counters that are merged together, each a byte that stops at 2.
PIECE = 4096
# Ids joined into one string before the digest of a long list of ids is taken.
IDS_AT_ONCE = 4096

Row = tuple[int, int, bytes, int]


def counters(digests: list[bytes], width: int) -> np.ndarray:
    """The counter of each digest in every row of the sketch."""
    a, b = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
    return np.stack([(a + np.uint64(i) * (b | np.uint64(1))) % np.uint64(width) + np.uint64(i * width) for i in range(SKETCH_ROWS)]).astype(np.int64)


def starts(batches: Iterator[pd.DataFrame]) -> Iterator[list[Row]]:
    """Every start of every conversation, from turns in order: conversation, depth, digest and the words of its last turn."""
    conv, depth, digest = None, 0, ROOT
    for batch in batches:
        rows: list[Row] = []
        for c, turn, words in zip(batch["conv_id"].tolist(), batch["digest"], batch["words"].tolist(), strict=True):
            if c != conv:
                conv, depth, digest = c, 0, ROOT
                rows.append((c, 0, ROOT, 0))
            if turn is not None:
                depth, digest = depth + 1, blake2b(digest + turn, digest_size=16).digest()
                rows.append((c, depth, digest, int(words)))
        yield rows


def sketch_of(turns: DataFrame) -> np.ndarray:
    """Counts of all starts, never too low, stopping at 2."""
    width = 1 << (min(COUNTERS_FOR_EACH * max(turns.count(), 1), MOST_COUNTERS) - 1).bit_length()

    def pieces(counts: dict[int, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"piece": list(counts), "counts": [c.tobytes() for c in counts.values()]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(-(-SKETCH_ROWS * width // PIECE) * PIECE, np.uint8)
        for rows in starts(batches):
            if digests := [digest for _, depth, digest, _ in rows if depth]:
                at, n = np.unique(counters(digests, width), return_counts=True)
                counts[at] = np.minimum(counts[at] + np.minimum(n, 2), 2)
        yield pieces({i: c for i, c in enumerate(counts.reshape(-1, PIECE)) if c.any()})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch["piece"], batch["counts"], strict=True):
                merged[piece] = np.minimum(merged.get(piece, 0) + np.frombuffer(counts, np.uint8), 2).astype(np.uint8)
        yield pieces(merged)

    form = "piece long, counts binary"
    counts = np.zeros((-(-SKETCH_ROWS * width // PIECE), PIECE), np.uint8)
    for piece in in_order(turns).mapInPandas(count, form).repartition("piece").mapInPandas(merge, form).toLocalIterator():
        counts[piece.piece] = np.frombuffer(piece.counts, np.uint8)
    return counts.reshape(-1)[: SKETCH_ROWS * width]


def in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together and in order; turns without a number come first, ties go by content."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")


def screened(turns: DataFrame) -> DataFrame:
    """All starts, each marked as ``single`` if the sketch proves that one conversation alone has it or a shorter one.

    ``ends`` marks a whole conversation, ``leads`` a start whose next one is the first that is single,
    ``above`` holds the digests 1, 2, 4, ... turns above a start that may be shared, and the one above the first single start.
    """
    shared = turns.sparkSession.sparkContext.broadcast(sketch_of(turns))

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, path, held = shared.value, [], None
        columns = ["conv_id", "depth", "digest", "words", "single", "above", "ends", "leads"]
        for rows in starts(batches):
            alone = (counts[counters([r[2] for r in rows], len(counts) // SKETCH_ROWS)] == 1).any(axis=0) if rows else []
            done = []
            for (conv, depth, digest, words), one in zip(rows, alone, strict=True):
                if depth == 0:
                    path, one = [], False
                if held:
                    before = held[4]
                    one = bool(one or (depth and before))
                    done.append([*held, depth == 0, bool(depth and one and not before)])
                above = [path[depth - (1 << i)] for i in range(depth.bit_length())] if not one else path[-1:] if len(path) == depth else []
                if not one:
                    path.append(digest)
                held = (conv, depth, digest, words, one, above)
            yield pd.DataFrame(done, columns=columns)
        if held:
            yield pd.DataFrame([[*held, True, False]], columns=columns)

    return stored(in_order(turns).mapInPandas(
        screen, "conv_id long, depth long, digest binary, words long, single boolean, above array<binary>, ends boolean, leads boolean"), "starts")


def digests_of_ids(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids in ascending order, joined by commas (``digest``, ``ends_sha256``).

    Ids are sorted over all partitions and joined piece by piece, so a long list is neither held nor sorted in one task.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for digest, rows in groupby(zip(batch["digest"], batch["conv_id"].tolist(), strict=True), lambda r: r[0]):
                ids = [i for _, i in rows]
                found += [(digest, ids[at], ",".join(map(str, ids[at : at + IDS_AT_ONCE]))) for at in range(0, len(ids), IDS_AT_ONCE)]
            yield pd.DataFrame(found, columns=["digest", "first", "ids"])

    def digest_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            found = []
            for digest, ids in zip(batch["digest"], batch["ids"], strict=True):
                if digest == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    found.append((node, state.hexdigest()))
                node, state = digest, sha256(ids.encode())
            yield pd.DataFrame(found, columns=["digest", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["digest", "ends_sha256"])

    joined = members.select("digest", "conv_id").repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id").mapInPandas(
        join, "digest binary, first long, ids string")
    return joined.repartition("digest").sortWithinPartitions("digest", "first").mapInPandas(digest_of, "digest binary, ends_sha256 string")


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``n_leaves`` and ``saved_tokens`` of every node summed over its subtree.

    After each step a node holds the sums down to twice the depth below it.
    """
    sums, reach = nodes.select("digest", "depth", "above", "n_leaves", "saved_tokens"), 0
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    while (1 << reach) <= deepest:
        lower = sums.where(F.col("depth") >= 1 << reach).select(
            F.get("above", F.lit(reach)).alias("digest"), F.lit(None).alias("depth"), F.lit(None).alias("above"), "n_leaves", "saved_tokens")
        sums = settle(sums.union(lower).groupBy("digest").agg(
            F.max("depth").alias("depth"), F.max("above").alias("above"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
        reach += 1
    return sums.select("digest", "n_leaves", "saved_tokens")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different sequence of first turns (role and text), the empty one included.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``; ``conversations`` may name further ``conv_id``
    that have no turns. Turns without a number come first, turns of one number go by a digest of their content,
    repeated turns all count, a null role or text is an empty one, and rows without ``conv_id`` are left out.

    Returns ``conv_id`` (the smallest that starts with the sequence), ``depth``, ``parent_conv_id`` (that of the sequence one turn
    shorter), ``n_convs``, ``n_children``, ``n_leaves`` (sequences in the subtree that nothing continues), ``saved_tokens`` (words of
    last turns in the subtree that needn't be computed again for further conversations) and ``ends_sha256``, the SHA-256 of the
    ascending ids, joined by commas, of conversations that end there. Without conversations there are no rows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    small = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", content.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        small = small.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None), F.lit(None), F.lit(0).cast("long")).distinct())
    rows = screened(settle(small.where("conv_id is not null")))

    may_share = rows.where("not single")
    counted = settle(may_share.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("above").alias("above"), F.max("words").alias("words"),
        F.count(F.lit(1)).alias("n_convs"), F.count_if("leads").alias("tails"), F.count_if("ends").alias("ended")))
    continued = counted.where("depth > 0").groupBy(F.get("above", F.lit(0)).alias("digest")).agg(F.count(F.lit(1)).alias("continued"))
    nodes = settle(counted.join(continued, "digest", "left").withColumn("n_children", F.col("tails") + F.coalesce("continued", F.lit(0))).withColumns({
        "n_leaves": F.col("tails") + (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}))
    listed = digests_of_ids(may_share.where("ends"))
    nothing = sha256(b"").hexdigest()
    shared = nodes.drop("n_leaves", "saved_tokens").join(subtree_sums(nodes), "digest").join(listed, "digest", "left").select(
        "conv_id", "depth", F.get("above", F.lit(0)).alias("parent"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    single = rows.where("single").select(
        "conv_id", "depth", F.get("above", F.lit(0)).alias("parent"), one.alias("n_convs"), F.when(F.col("ends"), none).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"), F.sha2(F.when(F.col("ends"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))

    # Below the root and below single starts the parent's conversation is known without a join.
    least = may_share.agg(F.min("conv_id")).first()[0]
    every = shared.union(single)
    parents = counted.where("depth > 0").select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = every.where(F.col("parent").isNotNull() & (F.col("parent") != ROOT)).join(parents, "parent").drop("parent")
    known = every.where(F.col("parent").isNull() | (F.col("parent") == ROOT)).withColumn(
        "parent_conv_id", F.when(F.col("parent") == ROOT, F.lit(least)).when(F.col("depth") > 0, F.col("conv_id"))).drop("parent")
    return below.unionByName(known).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
