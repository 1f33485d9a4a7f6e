"""Characters and words of a text as numpy arrays, for code that runs inside Spark tasks.

A *word* is a run of characters that a character table maps to something other than 0.
``letters()`` keeps letters, ``visible()`` keeps everything but ASCII white space; both
lower the case.  Words are compared by 64-bit hashes that depend on their characters
alone, so every task on every machine gets the same value.
"""

from __future__ import annotations

import functools
import sys

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
WHITE_SPACE = " \t\n\x0b\x0c\r"


@functools.cache
def letters() -> np.ndarray:
    """Code point to its lower-case letter, 0 for anything that is no letter."""
    return np.fromiter((ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(sys.maxunicode + 1)), np.uint32)


@functools.cache
def visible() -> np.ndarray:
    """Code point to its lower-case form, 0 for ASCII white space."""
    return np.fromiter((0 if (c := chr(i)) in WHITE_SPACE else ord(c.lower()[0]) for i in range(sys.maxunicode + 1)), np.uint32)


def code_points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for texts of up to 2**bits characters."""
    def column(base):
        powers = np.full(1 << bits, base, np.uint64)
        powers[0] = 1
        return np.multiply.accumulate(powers)

    return column(_BASE), column(_BASE_INVERSE)


def word_starts(folded: np.ndarray) -> np.ndarray:
    inside = folded != 0
    return np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))


def word_hashes(folded: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each word, in text order.  ``folded``: characters after a table look-up."""
    starts = word_starts(folded)
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(max(17, int(len(folded)).bit_length()))
    sums = np.add.reduceat(folded * power[: len(folded)], starts)
    return mixed(sums * inverse[starts])


def joined(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """A hash for each tuple of words at the given distances from a first word."""
    n = len(hashes) - offsets[-1]
    out = np.zeros(max(0, n), np.uint64)
    for k in offsets:
        out = mixed(out * _BASE + hashes[k : k + len(out)])
    return out
