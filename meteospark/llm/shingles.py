"""Words and five-word shingles of Arrow text columns, as 64-bit NumPy hashes.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D), with A-Z
lower-cased. Texts are handled in pieces of about a megabyte, so memory follows the piece
and, for one very long text, its number of words. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
WIDTH = 5

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(seed: int, n: int) -> np.ndarray:
    """``n`` odd pseudo-random 64-bit values."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) | np.uint64(1)


_BYTE = constants(1, 256)
_PLACE = constants(2, WIDTH)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 2 * PIECE), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 row offsets; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    rows = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), rows


def pieces(rows: np.ndarray, size: int = PIECE) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer text has a range of its own."""
    first, n = 0, len(rows) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(rows, rows[first] + size, "right")) - 1)
        yield first, last
        first = last


def stretches(data: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Cuts one long text at white space into stretches of about a piece."""
    while low < high:
        cut, size = high, PIECE
        while low + size < high:
            if len(gaps := np.flatnonzero(SPACE[data[low + size // 2 : low + size]])):
                cut = low + size // 2 + int(gaps[-1]) + 1
                break
            size *= 2
        yield low, cut
        low = cut


def small_pieces(data: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The first row and the row offsets of each piece; a very long text comes in several stretches,
    for sums that can be added up."""
    for first, last in pieces(rows):
        if rows[last] - rows[first] > 2 * PIECE:
            for low, high in stretches(data, int(rows[first]), int(rows[last])):
                yield first, np.array([low, high])
        else:
            yield first, rows[first : last + 1]


def spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word; words end where a row ends."""
    solid = ~SPACE[data]
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    starts = starts[starts < len(data)]
    begin[starts] = solid[starts]
    before = starts[starts > 0] - 1
    end[before] = solid[before]
    return np.flatnonzero(begin), np.flatnonzero(end)


def _word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    begin, end = spans(data, starts)
    if not len(begin):
        return np.zeros(0, np.uint64), begin
    total = _BYTE[LOWER[data]] * _power(_BASE, len(data))
    np.cumsum(total, out=total)
    value = total[end]
    later = begin > 0
    value[later] -= total[begin[later] - 1]
    value *= _power(pow(_BASE, -1, 1 << 64), len(data))[begin]
    return mixed(value + (end - begin + 1).astype(np.uint64) * _BYTE[0]), begin


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of some rows, in order, and the number of words in each row."""
    low, high = int(rows[0]), int(rows[-1])
    if high - low <= 2 * PIECE or len(rows) > 2:
        value, begin = _word_hashes(data[low:high], rows[:-1] - low)
        return value, np.diff(np.searchsorted(begin, rows - low))
    parts = [_word_hashes(data[a:b], np.zeros(1, np.int64))[0] for a, b in stretches(data, low, high)]
    value = np.concatenate(parts)
    return value, np.array([len(value)])


def shingles(value: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all five-word runs and their number in each row. A row of one to four
    words has its whole sequence as its only shingle; a row without words has none."""
    row = np.repeat(np.arange(len(counts)), counts)
    n = np.where(counts >= WIDTH, counts - WIDTH + 1, np.minimum(counts, 1))
    out = np.zeros(int(n.sum()), np.uint64)
    full = np.repeat(counts >= WIDTH, n)
    if len(value) >= WIDTH:
        last = len(value) - WIDTH + 1
        runs = value[:last] * _PLACE[0]
        for k in range(1, WIDTH):
            runs += value[k : last + k] * _PLACE[k]
        out[full] = runs[row[:last] == row[WIDTH - 1 :]]
    short = np.flatnonzero((counts > 0) & (counts < WIDTH))
    first = np.cumsum(counts) - counts
    whole = counts[short].astype(np.uint64) * _BYTE[1]
    for k in range(WIDTH - 1):
        long_enough = counts[short] > k
        whole[long_enough] += value[first[short[long_enough]] + k] * _PLACE[k]
    out[~full] = whole
    return mixed(out), n


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row of a text column, its distinct shingle hashes in ascending order."""
    data, rows = text_bytes(column)
    for first, last in pieces(rows):
        value, n = shingles(*words(data, rows[first : last + 1]))
        for part in np.split(value, np.cumsum(n)[:-1]):
            part.sort()
            yield part[np.concatenate(([True], part[1:] != part[:-1]))] if len(part) else part
