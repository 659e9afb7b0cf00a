"""Sets of word shingles as 64-bit hashes, for many texts at once."""

from __future__ import annotations

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.Generator(np.random.PCG64(20250101))
BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
EXACT_VALUES = _random.integers(0, 2**64, 256, np.uint64)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BASE = np.uint64(0xD1342543DE82EF95)


def seed(k: int) -> np.uint64:
    """The k-th of a row of well spread constants."""
    return np.uint64(int(GOLDEN) * k & 0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts, and the number of words before each text and at the end.

    Words are runs without ASCII white space; ``fold_case`` makes A-Z equal a-z.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    inside = np.concatenate([[False], ~IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = (BYTE_VALUES if fold_case else EXACT_VALUES)[data[inside[1:-1]]] * powers[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), np.searchsorted(starts, bounds)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of fewer words is one shingle as a whole; without words it has none.
    """
    hashes, bounds = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = mix(rolled + GOLDEN) + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(rolled[a:b - words + 1]))
        else:
            whole = np.zeros(min(1, b - a), np.uint64) + seed(int(b - a))
            for h in hashes[a:b]:
                whole = mix(whole + GOLDEN) + h
            out.append(mix(whole))
    return out
