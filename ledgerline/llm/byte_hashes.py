"""Vectorised hashing of words and byte strings in batches of texts.

The texts of a batch are laid end to end in one array of bytes. A string's hash is a
polynomial over random 64-bit values of its bytes, so any substring's hash comes from two
prefix sums, and a final mixing step spreads it over all bits. Equal strings have equal
hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

U = np.uint64
BASE, INVERSE = U(0x9E3779B97F4A7C15), U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)

# Bytes of text laid end to end at once; longer texts are taken alone.
BATCH_BYTES = 1 << 20

_powers: dict[str, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    if len(_powers.get(str(base), ())) < n:
        with np.errstate(over="ignore"):
            steps = np.full(max(n, BATCH_BYTES + (1 << 16)), base, dtype=np.uint64)
            steps[0] = 1
            _powers[str(base)] = np.cumprod(steps, dtype=np.uint64)
    return _powers[str(base)][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits of the output."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def batches_of(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``BATCH_BYTES``."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > BATCH_BYTES:
            yield first, i
            first, total = i, 0
        total += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end)."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def word_hashes(texts: list[bytes], separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the number of words of each text.

    ``separators`` says for each of the 256 bytes whether it parts words; the line feed must.
    """
    joined = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    inside = np.zeros(len(joined) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[joined]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    bounds = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return span_hashes(prefix_sums(joined), starts, ends), counts


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words."""
    n = len(words) - size + 1
    if n < 1:
        return words[:0]
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * BASE + words[k : k + n]
    return mix(total)
