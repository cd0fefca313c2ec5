"""Hashes of all words of a text at once.

A word's hash is a polynomial of its bytes. Running sums over the text give those of all words
in a few array operations, whatever number of different words a corpus has.
"""

from __future__ import annotations

import re

import numpy as np

_wide_spaces = re.compile(r"[^\S\x00-\x7f]")
_WHITE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_BASE = 0x9E3779B97F4A7C15  # any large odd number
#: Bytes taken at a time; a word is never cut.
SPAN = 1 << 17

_powers: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers_to(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, at least."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * SPAN), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def hash_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word between white space, and the number of words in each line."""
    return hash_plain_words(text if text.isascii() else _wide_spaces.sub(" ", text))


def hash_plain_words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Like `hash_words`, for texts whose only white space is that of ASCII."""
    data = np.frombuffer(f"\n{text}\n".encode("utf-8", "surrogatepass"), np.uint8)
    white = _WHITE[data]
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    found = np.zeros(len(starts), np.uint64)
    groups = np.flatnonzero(np.diff(starts // SPAN, prepend=-1)).tolist() + [len(starts)]
    for a, b in zip(groups, groups[1:]):
        first, last = starts[a], ends[b - 1]
        up, down = _powers_to(last - first)
        sums = np.zeros(last - first + 1, np.uint64)
        np.cumsum(data[first:last] * up[: last - first], out=sums[1:])
        found[a:b] = (sums[ends[a:b] - first] - sums[starts[a:b] - first]) * down[starts[a:b] - first]
    return mix(found), np.diff(np.searchsorted(starts, np.flatnonzero(data == 10)))
