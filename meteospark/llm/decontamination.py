"""Benchmark decontamination: find benchmark items inside documents, small edits included.

The CGK random walk embeds a word sequence so that edit distance becomes Hamming distance: at
each step it writes the current word, and a random bit of that word and step says whether to
move on. Two sequences that differ by an edit fall back into step soon after. Sampling a few
steps of the walk gives a key that similar sequences share; several independent walks reach
the recall wanted.

An item is embedded from each of its words on, a document from every ``STRIDE``-th word on, so
some window of a contained passage starts exactly where an indexed walk does. A shared key
proposes an item and where it would begin; that window, as long as the item, is then confirmed
by its exact edit distance in words.

Short items leave a walk little room, so they are also cut into one piece more than the edits
that they may have. One piece then stands unedited in every match, and each word of a document
is looked up as the start of a piece: no match of a short item is missed. In scripts that are
written without spaces every character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.shingles import constants, mixed, pieces, text_bytes, words

WALKS, STEPS, SAMPLED, STRIDE = 6, 14, 4, 4
#: Items of fewer words are too short for walks and are looked up by their pieces alone.
MIN_WORDS = 8
#: Items of fewer words are looked up by their pieces too.
PIECED = 24
#: An item is found where at most this share of its words is edited.
MAX_EDITS = 0.2
#: Items that are searched in one pass over the documents; more take further passes.
BLOCK_ITEMS = 5000

#: Characters of scripts that are written without spaces between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"

_COIN = constants(21, WALKS * STEPS).reshape(WALKS, STEPS)
_PAIR = constants(22, 2)
_PLACE = constants(23, PIECED)
_SAMPLES = [sorted({STEPS - 1, *np.argsort(constants(31 + w, STEPS - 1))[: SAMPLED - 1].tolist()}) for w in range(WALKS)]


def _spaced(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.cast(pa.large_string()), UNSPACED, r" \1 ")


def _walk(value: np.ndarray, starts: np.ndarray, ends: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start the key of one walk, and whether the walk stayed before its end."""
    at, key = starts.copy(), np.full(len(starts), walk, np.uint64)
    last = ends - 1
    for step in range(STEPS):
        word = value[np.minimum(at, last)]
        if step in _SAMPLES[walk]:
            key = (key ^ word) * _COIN[walk, step]
            key ^= key >> np.uint64(29)
            inside = at <= last
        at += (word * _COIN[walk, step] >> np.uint64(63)).astype(np.int64)
    return key, inside


def _runs(value: np.ndarray, sizes: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the sizes the keys of all runs of so many words."""
    key = np.zeros(len(value), np.uint64)
    for size in range(1, min(max(sizes, default=0), len(value)) + 1):
        key = key[: len(value) - size + 1] + value[size - 1 :] * _PLACE[size - 1]
        if size in sizes:
            yield size, key


class _Index:
    """The keys of a block of items, with a bit table that turns most windows away."""

    def __init__(self, ids: list[int], texts: list[str], max_edits: float) -> None:
        data, rows = text_bytes(_spaced(pa.array(texts, pa.string())))
        parts = [words(data, rows[a : b + 1]) for a, b in pieces(rows)]
        counts = np.concatenate([c for _, c in parts])
        self.ids, self.items = ids, np.split(np.concatenate([v for v, _ in parts]), np.cumsum(counts)[:-1])
        value = np.concatenate(self.items)
        item = np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(counts) - counts
        starts, ends = np.arange(len(value)), (first + counts)[item]
        keys, where = [], []
        for walk in range(WALKS):
            key, inside = _walk(value, starts, ends, walk)
            inside &= counts[item] >= MIN_WORDS
            keys.append(key[inside])
            where.append(np.flatnonzero(inside))
        self.allowed = (max_edits * counts).astype(np.int64)
        cuts: dict[int, list[int]] = {}
        for k in np.flatnonzero(counts < PIECED):
            bounds = np.linspace(0, counts[k], min(self.allowed[k] + 1, counts[k]) + 1).astype(np.int64)
            for low, high in zip(bounds, bounds[1:]):
                cuts.setdefault(int(high - low), []).append(int(first[k] + low))
        self.pieces = set(cuts)
        for size, key in _runs(value, self.pieces):
            keys.append(key[cuts[size]])
            where.append(np.array(cuts[size]))
        keys, where = np.concatenate(keys), np.concatenate(where)
        order = np.argsort(keys, kind="stable")
        self.keys, where = keys[order], where[order]
        self.item, self.offset = item[where], where - first[item[where]]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.keys >> np.uint64(42)] = True
        self.sizes = counts
        self.pairs = np.zeros(1 << 22, bool)
        self.pairs[self._pair(item, value)] = True

    @staticmethod
    def _pair(item: np.ndarray, word: np.ndarray) -> np.ndarray:
        return ((word ^ (item.astype(np.uint64) + np.uint64(1)) * _PAIR[0]) * _PAIR[1] >> np.uint64(42)).astype(np.int64)

    def windows(self, value: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Row, item and words of the proposed windows that hold enough words of their item: all
        but the edited words of an item stand in a window that matches it."""
        first = np.cumsum(counts) - counts
        found = self.proposals(value, counts)
        for part in np.array_split(found, len(found) // 10_000 + 1):
            row, item, begin = part.T
            allowed = self.allowed[item]
            low = np.maximum(0, begin - allowed)
            size = np.maximum(0, np.minimum(counts[row], begin + self.sizes[item] + allowed) - low)
            low = low + first[row]
            end = np.cumsum(size)
            word = value[np.repeat(low - end + size, size) + np.arange(size.sum())]
            own = np.concatenate(([0], np.cumsum(self.pairs[self._pair(np.repeat(item, size), word)])))
            for k in np.flatnonzero(own[end] - own[end - size] >= self.sizes[item] - allowed):
                yield int(row[k]), int(item[k]), value[low[k] : low[k] + size[k]]

    def proposals(self, value: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Distinct (row, item, begin of the window in the row's words); one for each row and item
        that matches only without edits."""
        ends = np.cumsum(counts)
        row = np.repeat(np.arange(len(counts)), counts)
        first = (ends - counts)[row]
        starts = np.flatnonzero((np.arange(len(value)) - first) % STRIDE == 0)
        found = []

        def look_up(key: np.ndarray, start: np.ndarray) -> None:
            low, high = (np.searchsorted(self.keys, key, side) for side in ("left", "right"))
            n = high - low
            entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            start = np.repeat(start, n)
            found.append(np.stack([row[start], self.item[entry], start - first[start] - self.offset[entry]], axis=1))

        for walk in range(WALKS):
            key, inside = _walk(value, starts, ends[row[starts]], walk)
            hit = np.flatnonzero(self.known[key >> np.uint64(42)] & inside)
            look_up(key[hit], starts[hit])
        for size, key in _runs(value, self.pieces):
            hit = np.flatnonzero(self.known[key >> np.uint64(42)])
            hit = hit[row[hit] == row[hit + size - 1]]
            look_up(key[hit], hit)
        found = np.unique(np.concatenate(found), axis=0)
        again = (found[1:, :2] == found[:-1, :2]).all(axis=1) & (self.allowed[found[1:, 1]] == 0)
        return found[np.concatenate(([True], ~again))[: len(found)]]


def edits(item: np.ndarray, text: np.ndarray) -> int:
    """The least edit distance in words between ``item`` and any part of ``text``."""
    line = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        best = np.minimum(line[1:] + 1, line[:-1] + (text != word))
        line = np.minimum.accumulate(np.concatenate(([i], best)) - steps) + steps
    return int(line.min())


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id: str = "item_id", item_text: str = "text", max_edits: float = MAX_EDITS) -> DataFrame:
    """``(id_col, item_id, edits)`` for every document and item that it contains.

    ``items`` is a query set: it is read to the driver in blocks of ``BLOCK_ITEMS``, and each
    block is one pass over the documents. At most ``max_edits`` of an item's words may be edited, rounded
    down, so an item of four words must stand unedited; null texts contain nothing and are found nowhere. Rows of
    ``docs`` that repeat are each reported, as is an item under every id that it has. Words are
    compared without regard to the case of A-Z and to white space; Chinese, Japanese, Thai and other
    text without spaces is compared by characters.
    """
    asked = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where(
        F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    blocks = -(-asked.count() // BLOCK_ITEMS)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = f"`{id_col}` long, item_id long, edits int"

    def search(ids: list[int], sought: list[str]) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _Index(ids, sought, max_edits)
            for batch in batches:
                data, offsets = text_bytes(_spaced(batch.column(1)))
                best: dict[tuple[int, int], int] = {}
                for a, b in pieces(offsets):
                    value, counts = words(data, offsets[a : b + 1])
                    for row, item, text in index.windows(value, counts):
                        whole = index.items[item]
                        allowed = int(index.allowed[item])
                        if best.get((a + row, item), allowed + 1) == 0:
                            continue
                        if np.isin(whole, text).sum() >= len(whole) - allowed and (n := edits(whole, text)) <= allowed:
                            best[a + row, item] = min(n, best.get((a + row, item), n))
                at = pa.array([row for row, _ in best], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), pa.array([index.ids[item] for _, item in best], pa.int64()),
                     pa.array(list(best.values()), pa.int32())], names=[id_col, "item_id", "edits"])

        return texts.mapInArrow(rows, schema)

    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id").collect()
        if part:
            found.append(search([r.id for r in part], [r.text for r in part]))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
