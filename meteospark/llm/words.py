"""Words of Arrow text columns as 64-bit NumPy hashes, letter case kept or folded by a byte table.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D). A table of 256
bytes may first replace bytes, for example turn further separators into spaces.
"""

from __future__ import annotations

import numpy as np

from meteospark.llm import shingles
from meteospark.llm.shingles import PIECE, SPACE, constants, mixed

_SEED = constants(4, 2)
_MASKS = np.array([0] + [(1 << 8 * k) - 1 for k in range(1, 9)], np.uint64)

#: Everything but digits, letters and non-ASCII characters becomes a space, and A-Z lower case.
TERMS = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)

UNCHANGED = np.arange(256, dtype=np.uint8)

word_spans = shingles.spans


def _hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eight bytes at a time, so most words take one or two steps."""
    begin, end = word_spans(data, starts)
    size = end - begin + 1
    eights = np.lib.stride_tricks.as_strided(np.concatenate([data, np.zeros(8, np.uint8)]), (len(data) + 1, 8), (1, 1))
    value = size.astype(np.uint64) * _SEED[0]
    left, at = np.arange(len(begin)), begin
    while len(left):
        rest = np.minimum(size[left] - (at - begin[left]), 8)
        value[left] = mixed(value[left] + (eights[at].view(np.uint64).ravel() & _MASKS[rest]) * _SEED[1])
        more = at + 8 <= end[left]
        left, at = left[more], at[more] + 8
    return value, begin


def word_values(data: np.ndarray, rows: np.ndarray, table: np.ndarray = UNCHANGED) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of some rows, in order, and the number of words in each row. ``data`` and
    ``rows`` are those of :func:`shingles.text_bytes`; bytes are handled in pieces, cut at white space."""
    low, high = int(rows[0]), int(rows[-1])
    values, begins = [], []
    while low < high:
        cut, size = high, PIECE
        while low + size < high:
            if len(gaps := np.flatnonzero(SPACE[table[data[low + size // 2 : low + size]]])):
                cut = low + size // 2 + int(gaps[-1]) + 1
                break
            size *= 2
        own = table[data[low:cut]]
        inside = rows[(rows >= low) & (rows < cut)] - low
        value, begin = _hashes(own, inside)
        values.append(value)
        begins.append(begin + low)
        low = cut
    if not values:
        return np.zeros(0, np.uint64), np.zeros(len(rows) - 1, np.int64)
    return np.concatenate(values), np.diff(np.searchsorted(np.concatenate(begins), rows))
