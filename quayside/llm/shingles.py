"""Hashes of words and word shingles for many texts at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased. All
texts of a chunk are hashed together with array operations on their bytes, which
costs a few nanoseconds a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Bytes of text hashed at once; one longer text makes a chunk of its own.
CHUNK_BYTES = 500_000

BASE = 0x9E3779B97F4A7C15


def lower_and_separators() -> tuple[np.ndarray, np.ndarray]:
    """Number drawn for each byte, the same for A-Z as for a-z, and which bytes part words."""
    drawn = np.random.default_rng(20240101).integers(1, 2 ** 63, 256, dtype=np.uint64)
    drawn[65:91] = drawn[97:123]
    separators = np.zeros(256, dtype=bool)
    separators[[9, 10, 11, 12, 13, 32]] = True
    return drawn, separators


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of a number over all of it."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about CHUNK_BYTES together, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if size and size + length > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


class Hasher:
    """Word hashes by prefix sums; keeps its tables of powers between chunks."""

    def __init__(self):
        self.drawn, self.separators = lower_and_separators()
        self.grow(CHUNK_BYTES)

    def grow(self, n: int) -> None:
        self.up = powers(BASE, n)
        self.down = powers(pow(BASE, -1, 1 << 64), n)

    def words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of all words, index of each text's first word and the end)."""
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        joint = np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)
        if len(joint) > len(self.up):
            self.grow(len(joint) * 5 // 4)
        apart = self.separators[joint]
        edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.add.accumulate(self.drawn[joint] * self.up[:len(joint)])
        hashes = mixed((sums[ends - 1] - sums[starts - 1]) * self.down[starts])
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        text_starts = np.cumsum(np.concatenate([[1], lengths + 1]))
        return hashes, np.searchsorted(starts, text_starts)

    def shingles(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of all runs of SHINGLE_WORDS words, index of each text's first and the end).

        A text of fewer words, but not none, is one shingle; one without words has none.
        """
        words, at = self.words(texts)
        factor = powers(0xC2B2AE3D27D4EB4F, SHINGLE_WORDS)
        counts = np.diff(at)
        n = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
        out = np.concatenate([[0], np.cumsum(n)])
        place = np.repeat(at[:-1] - out[:-1], n) + np.arange(out[-1])
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        held = np.zeros(out[-1], np.uint64)
        for j in range(SHINGLE_WORDS):
            held += padded[place + j] * factor[j]
        for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
            own = words[at[i]:at[i + 1]]
            held[out[i]] = (own * factor[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        return mixed(held), out


def shingle_sets(hasher: Hasher, texts: list[str | None]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, ascending."""
    for start, end in chunks(texts):
        hashes, at = hasher.shingles(texts[start:end])
        for i in range(end - start):
            yield np.unique(hashes[at[i]:at[i + 1]])
