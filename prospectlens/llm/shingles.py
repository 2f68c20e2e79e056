"""Words and word shingles of whole texts, hashed to 64 bits.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return, with A-Z lower-cased.  A text of fewer
words than a shingle holds has one shingle, its whole word sequence; a text
without words (or a null text) has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

#: Odd multipliers, one for each position of a word within its shingle.
_POSITION = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                      0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


#: A random value for each byte; upper-case ASCII letters have those of the lower-case ones.
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE, _BACK = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 2**64)
_PART = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, dtype=np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _PART), _powers(_BACK, _PART)


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of a UTF-8 text, in order.

    A word's hash is a polynomial over its bytes, read off running sums over the whole text.
    """
    values = np.frombuffer(text, dtype=np.uint8)
    space = np.concatenate(([True], _SPACE[values], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    first, end = edges[::2], edges[1::2]
    if not len(first):
        return np.empty(0, dtype=np.uint64)
    up, down = (_UP, _DOWN) if len(values) <= _PART else (_powers(_BASE, len(values)), _powers(_BACK, len(values)))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE[values] * up[:len(values)], dtype=np.uint64)))
    return mix((sums[end] - sums[first]) * down[first])


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a UTF-8 text as sorted 64-bit hashes."""
    hashed = word_hashes(text)
    if not len(hashed):
        return hashed
    width = min(words, len(hashed))
    total = np.full(len(hashed) - width + 1, width, dtype=np.uint64)
    for place in range(width):
        total += hashed[place:place + len(total)] * _POSITION[place]
    found = np.sort(mix(total))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
