"""Hashes of words, computed on whole byte arrays instead of word by word."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Longer texts are hashed in pieces of about this many bytes.
PIECE = 1 << 20

#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
#: Bytes of words that only white space ends.
DARK_BYTES = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest text seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            cls.down = np.multiply.accumulate(steps)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _GOLDEN
    return x ^ (x >> np.uint64(31))


def to_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def word_spans(data: np.ndarray, members: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of member bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = members[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _span_hashes(data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    up, down = _Powers.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[: len(data) + 1][starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes get equal hashes. Spans are in order."""
    cuts = np.searchsorted(starts, np.arange(0, len(data) + PIECE, PIECE))
    pieces = [(a, b, starts[a]) for a, b in pairwise(cuts) if a < b]
    return np.concatenate([np.zeros(0, np.uint64), *(_span_hashes(data[at : ends[b - 1]], starts[a:b] - at, ends[a:b] - at) for a, b, at in pieces)])


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of each string of ``size`` bytes."""
    pieces = (data[at : at + PIECE + size - 1] for at in range(0, len(data) + 1 - size, PIECE))
    return np.concatenate([np.zeros(0, np.uint64), *(_span_hashes(p, slice(0, len(p) + 1 - size), slice(size, len(p) + 1)) for p in pieces)])


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Hashes of the runs of ``size`` lower-case words; a shorter text with a word is one run."""
    data = to_bytes((text or "").lower())
    words = word_hashes(data, *word_spans(data))
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * _GOLDEN + words[i : len(out) + i]
    return mix(out)
