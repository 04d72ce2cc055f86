"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of anything but ``[\\x20\\x09-\\x0D]``, with A-Z in lower case unless told otherwise.
Different words share a hash with a chance of about one in 2**60 per pair.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

_DRAW = np.random.default_rng(20240229)
_VALUES = _DRAW.integers(1, 2 ** 64, 256, np.uint64)
_EXACT = _VALUES.copy()
_VALUES[65:91] = _VALUES[97:123]
_WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2 ** 64)
_PARTS = _DRAW.integers(1, 2 ** 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
# Text that is hashed at a time, up to the next blank.
BLOCK = 250_000
_BLANK = re.compile(rb"[ \t-\r]")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_KEPT = [_powers(base, 2 * BLOCK) for base in (_BASE, _BACK)]


def _block_hashes(data: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words in ``data``."""
    onward, back = _KEPT if len(data) <= 2 * BLOCK else [_powers(base, len(data)) for base in (_BASE, _BACK)]
    edges = np.flatnonzero(np.diff(_WORD[data].astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    # sums of a prefix, so that a word is the difference of two, moved back to the start
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * onward[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts]), starts


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each text has; NULL has none.

    Without ``fold`` the letters A-Z differ from a-z.
    """
    rows = [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    data, at = b" ".join([*rows, b""]), 0
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    while at < len(data):
        gap = _BLANK.search(data, at + BLOCK)
        end = gap.end() if gap else len(data)
        found, first = _block_hashes(np.frombuffer(data, np.uint8, end - at, at), _VALUES if fold else _EXACT)
        hashes.append(found)
        starts.append(first + at)
        at = end
    firsts = np.cumsum([0, *(len(row) + 1 for row in rows)])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), firsts))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and how many there are.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, sizes = word_hashes(texts)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.repeat(sizes, sizes) - place  # words from here to the end
    at = np.flatnonzero((left >= words) | (place == 0))
    value = np.zeros(len(at), np.uint64)
    for j in range(words):
        there = left[at] > j
        value += np.where(there, hashes[np.minimum(at + j, len(hashes) - 1)], np.uint64(j + 1)) * _PARTS[j]
    value, text = mixed(value), text[at]
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.bincount(text[new], minlength=len(sizes))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive values as one list per size."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values.view(np.int64)))
