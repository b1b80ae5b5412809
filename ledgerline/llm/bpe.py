"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

A text is cut into special tokens and pieces (the pre-tokenisation of byte-level
vocabularies); no merge crosses a piece. For every prefix of a piece there is exactly one
token that the encoding of that prefix ends with. The encoder finds the vocabulary tokens
ending at each position with a suffix-link automaton, keeps the one that is compatible
with the stored last token of the prefix before it, and follows those back-pointers from
the end of the piece to the token ids.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import small_batches

# How byte-level vocabularies cut text before merging: contractions, words, numbers and
# symbols with one leading space, and runs of white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space before a space: such a text is cut into pieces as a whole.
SPACED_OUT = re.compile(r"\s ")

# What one Python worker remembers: which tokens stay apart, and a share of as many encoded chunks, which take
# far more memory, though each is one string. A worker keeps them for later jobs too. Forgetting them only costs time.
REMEMBERED_CHUNKS, ENCODED_SHARE = 600_000, 4

NEVER = 1 << 62


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        symbols = byte_symbols()
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        self.decimal = {i: str(i) for i in (*ids.values(), *self.special.values())}
        self.merges: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = model["vocab"][left], model["vocab"][right]
            self.merges[a, b] = rank
            self.made_of.setdefault(model["vocab"][left + right], (rank, a, b))
        self.token_bytes = {self.decimal[i]: b for b, i in ids.items()} | {str(i): text.encode() for text, i in self.special.items()}
        self.endings = ahocorasick.Automaton()
        for b, i in ids.items():
            self.endings.add_word(b.decode("latin-1"), (len(b), i))
        self.endings.make_automaton()
        self.pieces = regex.compile(PIECES)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self.edges: tuple[dict, dict] = ({}, {})
        self.fits: dict[int, bool] = {}
        self.pieces_known: dict[str, str] = {}
        self.known: dict[str, str] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that form the left (0) or right (1) end of ``token`` while it is being
        merged, each with the rank of the merge that absorbs it; the token itself last."""
        if (known := self.edges[side].get(token)) is None:
            known, part, absorbed = [(token, NEVER)], token, NEVER
            while part in self.made_of:
                absorbed, *halves = self.made_of[part]
                part = halves[side]
                known.append((part, absorbed))
            self.edges[side][token] = known
        return known

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay two tokens when their bytes are merged together.

        Both sides are merged in order of rank. They stay apart unless, at some moment, the
        parts touching at the boundary can merge before either is absorbed on its own side.
        Equal ranks go to the pair further left.
        """
        if (fits := self.fits.get(left << 20 | right)) is None:
            tail, head = self.edge(left, 1), self.edge(right, 0)
            i, j, fits = len(tail) - 1, len(head) - 1, True
            while True:
                (a, a_until), (b, b_until) = tail[i], head[j]
                rank = self.merges.get((a, b), NEVER)
                if rank < a_until and rank <= b_until and rank != NEVER:
                    fits = False
                    break
                if not i and not j:
                    break
                if a_until <= b_until:
                    i -= 1
                else:
                    j -= 1
            self.fits[left << 20 | right] = fits
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece, from the unique last token of each of its prefixes."""
        last, start_of, fits = [-1] * (len(piece) + 1), [0] * (len(piece) + 1), self.fits
        done = -1
        for end, (size, token) in self.endings.iter(piece.decode("latin-1")):
            if end != done:
                start = end + 1 - size
                if start:
                    if (before := last[start]) < 0:
                        continue
                    if (fit := fits.get(before << 20 | token)) is None:
                        fit = self.compatible(before, token)
                    if not fit:
                        continue
                done = end
                last[end + 1], start_of[end + 1] = token, start
        ids, end = [], len(piece)
        while end:
            ids.append(last[end])
            end = start_of[end]
        ids.reverse()
        return ids

    def in_decimal(self, piece: str) -> str:
        """Ids of one piece in decimal form, joined by commas."""
        return ",".join([self.decimal[i] for i in self.encode_piece(piece.encode())])

    def encode_part(self, part: str) -> str:
        """Decimal ids of a part that no merge leaves."""
        found = []
        for piece in self.pieces.findall(part):
            if (ids := self.pieces_known.get(piece)) is None:
                ids = self.in_decimal(piece)
                self.forget()
                if len(piece) <= 64:
                    self.pieces_known[piece] = ids
            found.append(ids)
        return ",".join(found)

    def forget(self) -> None:
        """Empty what is remembered of texts once there is too much of it."""
        for kept, share in ((self.known, ENCODED_SHARE), (self.pieces_known, ENCODED_SHARE), (self.fits, 1)):
            if len(kept) * share >= REMEMBERED_CHUNKS:
                kept.clear()

    def remember(self, chunk: str) -> str:
        """Decimal ids of a space and ``chunk``."""
        self.forget()
        found = self.in_decimal(" " + chunk) if chunk.isalpha() else self.encode_part(" " + chunk)
        if len(chunk) <= 64:
            self.known[chunk] = found
        return found

    def encode_text(self, text: str) -> str:
        """Decimal ids of a text, joined by commas.

        A piece never runs on past a character that is followed by a space, unless it is
        white space itself. So texts are cut at single spaces, and only new chunks between
        them are cut into pieces and encoded.
        """
        found = []
        for k, plain in enumerate(self.specials.split(text) if self.specials else [text]):
            if k % 2:
                found.append(str(self.special[plain]))
            elif plain and SPACED_OUT.search(plain):
                found.append(self.encode_part(plain))
            elif plain:
                first, *chunks = plain.split(" ")
                known = self.known
                if first:
                    found.append(self.encode_part(first))
                found += [known.get(c) or self.remember(c) for c in chunks]
        return ",".join(found)

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.encode_text(text).split(",") if i]

    def decode(self, ids: list[int]) -> str:
        return self.spell(map(str, ids))

    def spell(self, ids: Iterable[str]) -> str:
        """The text of decimal ids."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def codec_of(definition: str) -> BytePairCodec:
    """The codec of a vocabulary, built once per Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = BytePairCodec(definition)
        # The tables live as long as the worker, so scanning them again and again is waste. Garbage would stay as long too.
        gc.collect()
        gc.freeze()
    return _codecs[key]


def encode_and_decode(documents: DataFrame, vocabulary: str, text: str = "text", keep_ids: bool = False,
                      keep_text: bool = False) -> DataFrame:
    """Encode every whole ``text`` and decode the ids again.

    ``vocabulary`` is a vocabulary file's path, readable by the driver; Spark hands the file to the
    executors. All columns are kept and these added, replacing columns of the same name:
    ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and ``decoded_sha256``
    (of the decoded text in UTF-8); with ``keep_ids`` also ``token_ids`` and with
    ``keep_text`` ``decoded_text``. A null or empty text has no tokens. Rows are treated one
    by one, so repeated rows get equal results.
    """
    spark = documents.sparkSession
    small_batches(spark)
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rsplit("/", 1)[-1]
    extra = ", token_ids array<int>" * keep_ids + ", decoded_text string" * keep_text

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            codec = codec_of(file.read())
        for batch in batches:
            rows = []
            for value in batch:
                encoded = codec.encode_text(value or "")
                ids = encoded.split(",") if encoded else []
                decoded = codec.spell(ids)
                row = (len(ids), hashlib.sha256(encoded.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                rows.append(row + (np.fromstring(encoded, dtype=np.int32, sep=","),) * keep_ids + (decoded,) * keep_text)
            columns = ["n_tokens", "ids_sha256", "decoded_sha256", *["token_ids"] * keep_ids, *["decoded_text"] * keep_text]
            yield pd.DataFrame(rows, columns=columns)

    encode = F.pandas_udf(run, f"n_tokens bigint, ids_sha256 string, decoded_sha256 string{extra}")
    done = documents.withColumn("_bpe", encode(F.col(text)))
    made = [f.name for f in done.schema["_bpe"].dataType.fields]
    return done.withColumns({c: F.col(f"_bpe.{c}") for c in made}).drop("_bpe")
