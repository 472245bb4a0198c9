"""Texts as arrays of code points, so that numpy handles many documents' words at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# From this code point on there are no letters or digits, only tags, selectors and private characters.
CHARACTERS = 0x34000
# Texts are handled in groups of about this many characters, which bounds a task's memory.
GROUP_CHARS = 500_000

BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case of each code point, and whether it belongs to a word or is a letter."""
    characters = [chr(i) for i in range(CHARACTERS)]
    lower = np.array([ord(x) if len(x := c.lower()) == 1 else i for i, c in enumerate(characters)] + [CHARACTERS], "<u4")
    word = np.array([c.isalnum() for c in characters] + [False])
    letter = np.array([c.isalpha() for c in characters] + [False])
    return lower, word, letter


def groups(texts: pa.Array, chars: int = GROUP_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts in groups of bounded size, each with the index of its first text; null counts as empty."""
    first, group, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py() or ""
        if group and size + len(text) > chars:
            yield first, group
            first, group, size = i, [], 0
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def lower_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, a line end after each, and where each text starts."""
    codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    lower = _tables()[0]
    folded = lower[np.minimum(codes, CHARACTERS)]
    return np.where(codes < CHARACTERS, folded, codes), np.cumsum(lengths) - lengths


def runs(codes: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of word characters (or of letters only)."""
    inside = _tables()[2 if letters_only else 1][np.minimum(codes, CHARACTERS)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """64-bit hashes of any spans of some codes, each depending on the span's characters alone."""

    def __init__(self, codes: np.ndarray):
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), BASE)]))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(codes.astype(np.uint64)) * powers[:-1])])
        # The difference of two sums is the span's polynomial times a power; the inverse power takes it back to the start.
        inverse = np.uint64(pow(int(BASE), -1, 2**64))
        self.back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), inverse)]))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHashes(codes).of(starts, ends)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every `size` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * BASE + words[k : k + n]
    return mix(total)
