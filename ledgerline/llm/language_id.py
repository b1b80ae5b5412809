"""Language identification in two steps: the language family, then the language in it.

Texts become hashed counts of letter trigrams. Linear support vector machines, one for
every two families, vote for the family; those for every two languages of that family vote
for the language, so closely related languages are told apart by machines that saw only
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.byte_hashes import BATCH_BYTES, batches_of
from ledgerline.llm.tables import small_batches

# Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Uralic": "et fi hu",
    "Turkic": "az kk ky tk tr uz",
    "Indo-Aryan": "bn gu hi mr ne pa si ur",
    "Semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNDETERMINED = "und"
FEATURES = 4096

# Different training texts per language: the model is fitted on a sample of about this many.
SAMPLE_PER_LANGUAGE = 500
# Machines are fitted for the values of two blocks of this many at once.
BLOCK = 4
# Weight of a machine's size against its errors, and the most steps to fit it.
REGULARISATION, MOST_STEPS = 1e-3, 15

# Bytes by what they mean here: letters in lower case, parts of other characters as they
# are, and 0 for all that is no letter.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], dtype=np.uint32)


def trigrams(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every letter with its neighbours, and which bytes these letters are, without the first and last byte."""
    codes = LETTERS[np.frombuffer(data, dtype=np.uint8)]
    real = codes[1:-1] > 0
    return ((codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761) >> np.uint32(20))[real], real


def trigram_features(texts: list[str]) -> np.ndarray:
    """One row of unit length for each whole text: square roots of its trigram counts.

    Long texts are counted piece by piece, so memory doesn't grow with them.
    """
    rows = np.zeros((len(texts), FEATURES), dtype=np.float32)
    data = [t.encode() for t in texts]
    for first, last in batches_of(data):
        if last == first + 1:
            for at in range(0, len(data[first]), BATCH_BYTES):
                piece = b" " * (at == 0) + data[first][max(at - 1, 0) : at + BATCH_BYTES + 1] + b" " * (at + BATCH_BYTES >= len(data[first]))
                rows[first] += np.bincount(trigrams(piece)[0], minlength=FEATURES)
            continue
        grams, real = trigrams(b" " + b"  ".join([*data[first:last], b""]))
        row = np.repeat(np.arange(last - first), [len(t) + 2 for t in data[first:last]])[: len(real)][real]
        rows[first:last] = np.bincount(row * FEATURES + grams, minlength=(last - first) * FEATURES).reshape(-1, FEATURES)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared errors; ``sides`` are 1 and -1.

    Newton's method: each step is solved by conjugate gradients and halved until it is an improvement.
    """
    weights, n = np.zeros(rows.shape[1], dtype=np.float32), len(rows)

    def loss(w: np.ndarray) -> float:
        return REGULARISATION * float(w @ w) + float((np.maximum(1 - sides * (rows @ w), 0) ** 2).sum()) / n

    for _ in range(MOST_STEPS):
        short = 1 - sides * (rows @ weights)
        held = rows[short > 0]
        left = held.T @ (sides * short)[short > 0] / n - REGULARISATION * weights
        step, way, size = np.zeros_like(weights), left.copy(), float(left @ left)
        least = max(size * 1e-4, 1e-12)
        for _ in range(30):
            if size <= least:
                break
            bent = REGULARISATION * way + held.T @ (held @ way) / n
            far = size / float(way @ bent)
            step, left = step + far * way, left - far * bent
            size, before = float(left @ left), size
            way = left + size / before * way
        now = loss(weights)
        while (better := now - loss(weights + step)) < 0 and np.abs(step).max() > 1e-6:
            step = step / 2
        if better <= 1e-5 * now:
            break
        weights = weights + step
    return weights.astype(np.float32)


def one_against_one(examples: DataFrame, column: str, values: list[str]) -> list[tuple[str, str, np.ndarray]]:
    """A linear support vector machine for every two of ``values``: positive means the first.

    One job fits them all: every two blocks of values meet in a group of their own.
    """
    if len(values) < 2:
        return []
    block = {value: i // BLOCK for i, value in enumerate(values)}
    blocks = range(block[values[-1]] + 1)
    groups = examples.sparkSession.createDataFrame(
        [(v, min(b, c), max(b, c)) for v, b in block.items() for c in blocks], f"{column} string, low int, high int")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        ends, found = (group["low"].iat[0], group["high"].iat[0]), []
        of = group.groupby(column).indices
        for a, b in combinations([v for v in values if v in of], 2):
            if (block[a], block[b]) == ends:
                rows = np.zeros((len(of[a]) + len(of[b]), FEATURES + 1), dtype=np.float32)
                rows[:, -1] = 1
                for row, i in zip(rows, [*of[a], *of[b]]):
                    row[group["at"].iat[i]] = group["count"].iat[i]
                sides = np.repeat(np.array([1, -1], dtype=np.float32), [len(of[a]), len(of[b])])
                found.append((a, b, fit_machine(rows, sides)))
        return pd.DataFrame(found, columns=["a", "b", "weights"])

    fitted = examples.select(column, "at", "count").join(F.broadcast(groups), column).groupBy("low", "high").applyInPandas(
        fit, "a string, b string, weights array<float>")
    return [(r.a, r.b, np.array(r.weights, dtype=np.float32)) for r in fitted.toLocalIterator()]


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> dict:
    """Learn families and languages from rows with a text and a language.

    Uses about ``per_language`` different texts of each language, chosen by the hash of the text.
    Returns the languages of each family and the machines between families and languages.
    """
    small_batches(labelled.sparkSession)
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("digest"))
    counts = {r.lang: r["count"] for r in usable.select("lang", "digest").distinct().groupBy("lang").count().collect()}
    family = {code: FAMILY_OF.get(code, code) for code in sorted(counts)}
    members = {f: [c for c in family if family[c] == f] for f in sorted(set(family.values()))}
    model = {"members": members, "families": [], "languages": {f: [] for f in members}}
    if len(family) < 2:
        return model
    shares = labelled.sparkSession.createDataFrame([(c, per_language / n) for c, n in counts.items()], "lang string, share double")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = trigram_features(list(batch["text"]))
            at = [np.flatnonzero(row) for row in rows]
            yield pd.DataFrame({"lang": batch["lang"], "family": batch["lang"].map(family), "at": at,
                                "count": [row[i] for row, i in zip(rows, at)]})

    sampled = usable.join(F.broadcast(shares), "lang").where(
        F.pmod("digest", F.lit(1 << 20)) < F.col("share") * (1 << 20)).dropDuplicates(["lang", "digest"])
    examples = sampled.select("lang", "text").mapInPandas(
        features, "lang string, family string, at array<int>, count array<float>").persist()
    model["families"] = one_against_one(examples, "family", list(members))
    for f, codes in members.items():
        model["languages"][f] = one_against_one(examples, "lang", codes)
    examples.unpersist()
    return model


def vote(rows: np.ndarray, values: list[str], machines: list[tuple[str, str, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """For each row the value that wins most comparisons (ties: by margin) and its confidence."""
    points, sure = np.zeros((len(rows), len(values))), np.ones((len(rows), len(values)))
    for a, b, weights in machines:
        margin = np.clip(rows @ weights[:-1] + weights[-1], -8, 8)
        chance = 1 / (1 + np.exp(-3 * margin))
        for value, p in ((values.index(a), chance), (values.index(b), 1 - chance)):
            points[:, value] += (p > 0.5) + p / (2 * len(values))
            sure[:, value] = np.minimum(sure[:, value], p)
    best = points.argmax(axis=1)
    return best, sure[np.arange(len(rows)), best]


def predict_language(documents: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text alone.

    A null text, one without a letter, and every text when no language was learned get
    ``und`` and 0. All columns are kept; those named as the new ones are replaced.
    """
    small_batches(documents.sparkSession)
    members = model["members"]
    names = list(members)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letter = regex.compile(r"\p{L}")
        for batch in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(batch)))
            known = [i for i, t in enumerate(batch) if t and letter.search(t)] if names else []
            for k in range(0, len(known), 256):
                at = np.array(known[k : k + 256])
                rows = trigram_features([batch.iloc[i] for i in at])
                chosen, sure = vote(rows, names, model["families"])
                for f in np.unique(chosen):
                    own = chosen == f
                    codes = members[names[f]]
                    best, p = vote(rows[own], codes, model["languages"][names[f]])
                    out.loc[at[own], "lang_pred"] = np.array(codes, dtype=object)[best]
                    out.loc[at[own], "score"] = np.minimum(sure[own], p)
            yield out

    found = F.pandas_udf(predict, "lang_pred string, score double")
    done = documents.withColumn("_language", found(F.col(text)))
    return done.withColumns({c: F.col(f"_language.{c}") for c in ("lang_pred", "score")}).drop("_language")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, chosen by id. Those without an id are."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out and predict all of them."""
    marked = documents.withColumn("held_out", held_out())
    return predict_language(marked, fit_languages(marked.where(~F.col("held_out"))))
