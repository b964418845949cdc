"""Hashes of all words of many texts at once, computed by NumPy on the texts' bytes."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np

#: A random number for each value of a byte, and the factor between two places of a word.
BYTES = np.random.PCG64(1).random_raw(256)
STEP = np.uint64(0x9E3779B97F4A7C15)
#: The ASCII bytes, and the other characters, that ``str.split()`` takes for white space.
SPACES = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
OTHER_SPACES = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def word_hashes(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hashes of words of these ``lengths`` in bytes, which follow each other in ``data``."""
    ends = np.cumsum(lengths)
    return span_hashes(data, ends - lengths, ends)


def powers(factor: int, count: int) -> np.ndarray:
    """``factor`` to the powers 0 to ``count``, modulo 2**64."""
    out = np.full(count + 1, factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


#: Powers for most calls; longer data gets its own.
KNOWN = 1 << 19
STEPS, STEPS_BACK = powers(int(STEP), KNOWN), powers(pow(int(STEP), -1, 1 << 64), KNOWN)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words of ``data`` between ``starts`` and ``ends``, wherever they stand."""
    steps, back = STEPS, STEPS_BACK
    if len(data) > KNOWN:
        steps, back = powers(int(STEP), len(data)), powers(pow(int(STEP), -1, 1 << 64), len(data))
    # Sums up to each byte, with a factor of its place in the data; that of the word's own place is taken out again.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(BYTES.take(data), steps[1 : len(data) + 1], out=sums[1:])
    np.cumsum(sums, out=sums)
    out = (sums[ends] - sums[starts]) * back[starts]
    out = (out ^ out >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def line_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all ``texts``, and the line of each, counted through all texts."""
    lowered = [t.lower() if t.isascii() else OTHER_SPACES.sub(" ", t.lower()) for t in texts]
    data = np.frombuffer("\n".join(lowered).encode(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACES.take(data)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    before = np.searchsorted(starts, np.flatnonzero(data == 10))
    return span_hashes(data, starts, ends), np.repeat(np.arange(len(before) + 1), np.diff(np.r_[0, before, len(starts)]))
