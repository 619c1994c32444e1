"""Ranked lexical search over bit-sliced Bloom signatures.

The index has a block of signatures for every few thousand documents of similar length. A block
keeps one bitmap over its documents for each signature bit, so the documents that may hold a term
are the AND of a few bitmaps. Signatures also hold a term's repeats at two levels, which
bounds its frequency. Summed by weight, the bitmaps give each document an upper bound of its score:
a signature may claim a term too many but never misses one.

A search scores the documents with the highest bounds exactly. The lowest score among the best of
these is a floor; every document whose bound reaches it is then scored exactly, so the result
is the same as if all had been.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.shingles import constants, mixed, pieces, text_bytes
from meteospark.llm.words import TERMS, word_values
from meteospark.session import cut_lineage

TOP = 10
#: Bits per key of a signature (to twice that, as sizes are powers of two), and bits set for each.
BITS, PROBES = 8, 3
#: A signature tells whether a term stands so many times at least.
LEVELS = (1, 2, 4)
#: Length normalisation: percent of it that depends on the document's length.
LENGTH_PERCENT = 75
#: Bits of a block, and items searched at once.
BLOCK_BITS, ITEMS = 1 << 26, 2000
PIECE = 8 << 20
#: Pairs of a term and a document whose shares are held at once.
CELLS = 4 << 20
_LEVEL, _PROBE = constants(6, len(LEVELS)), constants(7, PROBES)


def _terms(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different terms of each text with their text and frequency, and each text's length in terms."""
    value, n = word_values(data, rows, TERMS)
    row = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    first = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (row[1:] != row[:-1])][: len(value)])
    return value[first], row[first], np.diff(first, append=len(value)), n


def _bits(keys: np.ndarray, size: int) -> np.ndarray:
    """The signature bits of each key, as PROBES rows; ``size`` is a power of two."""
    return (mixed(keys * _PROBE[:, None]) & np.uint64(size - 1)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures in blocks, and how many documents of the batch have each term."""
    names = ["keys", "lengths", "size", "slices", "documents", "length", "terms", "counts"]
    for batch in batches:
        data, rows = text_bytes(batch.column(1))
        for first, last in pieces(rows, PIECE):
            term, row, times, n = _terms(data, rows[first : last + 1])
            known, counts = np.unique(term, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, t) for t in (pa.binary(), pa.binary(), pa.int32(), pa.binary())), pa.array([int((n > 0).sum())], pa.int64()),
                 pa.array([int(n.sum())], pa.int64()), pa.array([known.view(np.int64)]), pa.array([counts.astype(np.int64)])], names=names)
            level = np.concatenate([np.full(int((times >= t).sum()), k) for k, t in enumerate(LEVELS)])
            of = np.concatenate([np.flatnonzero(times >= t) for t in LEVELS])
            keys, row = mixed(term[of] + _LEVEL[level]), row[of]
            held = np.bincount(row, minlength=len(n))
            power = np.ceil(np.log2(np.maximum(held, 8))).astype(int)
            ids = batch.column(0).slice(first, last - first).to_numpy()
            for p in np.unique(power[n > 0]):
                size = BITS << int(p)
                alike = np.flatnonzero((power == p) & (n > 0))
                alike = alike[np.argsort(n[alike], kind="stable")]
                step = max(1, BLOCK_BITS // size)
                for docs in (alike[k : k + step] for k in range(0, len(alike), step)):
                    place = np.full(len(n), -1)
                    place[docs] = np.arange(len(docs))
                    mine = np.flatnonzero(place[row] >= 0)
                    table = np.zeros((size, len(docs)), bool)
                    table[_bits(keys[mine], size), place[row[mine]]] = True
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[docs].tobytes()]), pa.array([n[docs].astype(np.int64).tobytes()]), pa.array([size], pa.int32()),
                         pa.array([np.packbits(table, axis=1).tobytes()]), *(pa.nulls(1, t) for t in (
                             pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))], names=names)


def saturated(times: np.ndarray | int, norm: np.ndarray | int) -> np.ndarray:
    """What a term's frequency counts, in millionths: more with each time, but never a million."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


def _norm(documents: int, length: int) -> Callable[[np.ndarray], np.ndarray]:
    """Length normalisation in percent, for texts of so many terms."""
    return lambda n: np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * k * documents // length for k in n.tolist()], np.int64)


class Index:
    """Signatures and term counts of a table of documents, written once and searched many times.

    Terms are runs of digits, letters and non-ASCII characters with A-Z in lower case, told
    apart by 64-bit hashes. Null texts and texts without terms are never found. ``docs`` is read
    again for exact scores and must not change. Every row is a document of its own; rows with
    the same id are returned one by one, and a row without an id can be found too.
    """

    def __init__(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> None:
        self.id_col = id_col
        self.docs = docs.select(
            F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        self.table = cut_lineage(self.docs.select("key", "text").mapInArrow(
            _blocks, "keys binary, lengths binary, size int, slices binary, documents long, length long, terms array<long>, counts array<long>"),
            "signatures")
        total = self.table.agg(F.sum("documents").alias("n"), F.sum("length").alias("length")).first()
        self.documents, self.length = total.n or 0, total.length or 0
        self.holders = cut_lineage(self.table.where("terms is not null").select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy(
            F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("documents")), "term-counts")

    def search(self, items: DataFrame, item_col: str = "item_id", text_col: str = "text", top: int = TOP) -> DataFrame:
        """``(item_col, rank, id_col, score)``: the ``top`` documents for each row of ``items``, by score
        and then id. Documents that share no term of weight with an item, and items without terms,
        give no row. Equal rows of ``items`` count once; others are ranked one by one.

        ``ITEMS`` items are searched at once, so that any number of them passes the driver in parts."""
        rows = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).distinct()
        names = f"item {rows.schema['item'].dataType.simpleString()}, number int"
        found = []
        asked = rows.toLocalIterator()
        while part := list(islice(asked, ITEMS)):
            ranked = self._search([r.text for r in part], top)
            numbers = rows.sparkSession.createDataFrame([(r.item, k) for k, r in enumerate(part)], names)
            found.append(ranked.join(F.broadcast(numbers), "number").select(F.col("item").alias(item_col), "rank", F.col("id").alias(self.id_col), "score"))
        if not found:
            return rows.sparkSession.createDataFrame([], f"`{item_col}` {rows.schema['item'].dataType.simpleString()}, rank int, "
                                                     f"`{self.id_col}` {self.docs.schema['id'].dataType.simpleString()}, score long")
        return reduce(DataFrame.unionByName, found)

    def _search(self, texts: list[str | None], top: int) -> DataFrame:
        """``(number, rank, id, score)`` for the texts, by their number in the list."""
        spark = self.docs.sparkSession
        term, item, times, _ = _terms(*text_bytes(pa.array(texts, pa.string())))
        known, which = np.unique(term, return_inverse=True)
        wanted = spark.createDataFrame(pa.table({"term": known.view(np.int64)}))
        held = {r.term: r.documents for r in self.holders.join(F.broadcast(wanted), "term").collect()}
        weight = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * held.get(t, 0) + 1))) for t in known.view(np.int64).tolist()], np.int64)
        ends = np.searchsorted(item, np.arange(len(texts) + 1))
        asked = [(which[a:b], times[a:b] * weight[which[a:b]]) for a, b in zip(ends[:-1], ends[1:])]

        best = Window.partitionBy("number").orderBy(F.desc("score"), F.col("key"))
        seeds = self._bounded(known, asked, top=top).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        last = Window.partitionBy("number").orderBy(F.desc("score"))
        seeds = cut_lineage(seeds.select("key", "number"), "first-found")
        floors = self._scored(seeds, known, asked, few=True).withColumn("rank", F.row_number().over(last)).where(F.col("rank") == top)
        floor = np.ones(len(texts), np.int64)
        for row in floors.collect():  # at most one row an item
            floor[row.number] = max(1, row.score)
        near = cut_lineage(self._bounded(known, asked, floor=floor).select("key", "number"), "not-excluded")
        ranked = Window.partitionBy("number").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        return self._scored(near, known, asked).where("score > 0").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    def _bounded(self, known: np.ndarray, asked: list, top: int = 0, floor: np.ndarray | None = None) -> DataFrame:
        """``(key, number, score)`` with upper bounds as scores: all that reach ``floor``, or each task's ``top``."""
        norm = _norm(self.documents, self.length)

        def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in asked] if floor is None else []
            for batch in batches:
                for keys, lengths, size, slices in zip(*(column.to_pylist() for column in batch.columns)):
                    keys, lengths = np.frombuffer(keys, np.int64), np.frombuffer(lengths, np.int64)
                    slices = np.frombuffer(slices, np.uint8).reshape(size, -1)
                    most = [saturated(t - 1, norm(lengths)) for t in LEVELS[1:]] + [np.full(len(keys), 1_000_000)]
                    steps = np.diff(np.array(most, float), axis=0, prepend=0)
                    bits = [_bits(mixed(known + _LEVEL[k]), size) for k in range(len(LEVELS))]
                    width = max(1, CELLS // max(len(known), 1) // 8)
                    for at in range(0, slices.shape[1], width):
                        here = slice(8 * at, min(8 * (at + width), len(keys)))
                        share = np.zeros((len(known), here.stop - here.start))
                        for step, bit in zip(steps, bits):
                            may = np.bitwise_and.reduce(slices[:, at : at + width][bit], axis=0)
                            share += np.unpackbits(may, axis=1, count=share.shape[1]) * step[here]
                        for number, (terms, weights) in enumerate(asked):
                            bound = weights @ share[terms]
                            if floor is None:
                                ids, scores = (np.concatenate(x) for x in zip(best[number], (keys[here], bound)))
                                high = np.argsort(-scores, kind="stable")[:top]
                                best[number] = ids[high], scores[high]
                            elif len(high := np.flatnonzero(bound >= floor[number])):
                                yield rows(keys[here][high], number, bound[high])
            for number, (ids, scores) in enumerate(best):
                yield rows(ids[scores > 0], number, scores[scores > 0])

        def rows(keys: np.ndarray, number: int, bound: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.full(len(keys), number, np.int32)), pa.array(bound.astype(np.int64))], names=["key", "number", "score"])

        return self.table.where("keys is not null").select("keys", "lengths", "size", "slices").mapInArrow(bounds, "key long, number int, score long")

    def _scored(self, near: DataFrame, known: np.ndarray, asked: list, few: bool = False) -> DataFrame:
        """``(id, number, score)`` with exact scores for pairs ``(key, number)``."""
        norm = _norm(self.documents, self.length)

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(len(batch)):
                    term, _, times, n = _terms(*text_bytes(batch.column(1).slice(at, 1)))
                    place = np.minimum(np.searchsorted(term, known), len(term) - 1)
                    share = np.where(term[place] == known, saturated(times[place], norm(n)), 0)
                    numbers = batch.column(2)[at].as_py()
                    total = [int(asked[k][1] @ share[asked[k][0]]) for k in numbers]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([at] * len(numbers))), pa.array(numbers, pa.int32()), pa.array(total, pa.int64())],
                        names=["id", "number", "score"])

        pairs = near.groupBy("key").agg(F.collect_set("number").alias("numbers"))
        joined = self.docs.join(F.broadcast(pairs) if few else pairs, "key").select("id", "text", "numbers")
        return joined.mapInArrow(scores, f"id {self.docs.schema['id'].dataType.simpleString()}, number int, score long")
