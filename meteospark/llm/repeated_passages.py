"""Removal of passages that repeat across documents, over prefix-partitioned suffix trees.

Every word starts a suffix of its document. Suffixes are split into groups by their first
words: one word where it is rare enough for the group to fit into memory, more where the
words are frequent. A window of ``min_words`` words goes to the group of one suffix within it,
the one whose prefix has the smallest hash, so neighbouring windows travel as one stretch of
words and equal windows always meet. Each group names all branches of its suffix tree level by
level, at depths 1, 2, 4 ... ``min_words``. A node that deep with several documents beneath it is
a repeat, and all its documents but the smallest lose those words.

The same tree is first built over each batch of documents. What repeats there is settled at
once, so a passage that very many documents hold sends one stretch per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.llm.shingles import mixed, pieces, text_bytes
from meteospark.llm.words import word_values
from meteospark.session import cut_lineage

MIN_WORDS = 13
#: Words of a group, and the number of words in a bucket of the vocabulary from which prefixes go on after them.
GROUP_WORDS, FREQUENT = 1_000_000, 250_000
BUCKETS = 1 << 16
#: Longest prefix; half a window, so every window holds several suffixes to choose from.
MOST_PREFIX = 6
PIECE = 16 << 20
_NONE = np.uint64(2**64 - 1)
#: Bits of a word's hash. Two windows are taken for equal by mistake only if all words that differ agree in these.
_WORD_BITS = np.uint64(2**32 - 1)
_BASE = 0x9E3779B97F4A7C15


def branches(words: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of at least ``depth`` words, a number for its branch at that depth.
    Two suffixes share a branch if they start with the same ``depth`` words; ``words`` have 32 bits."""
    branch, reached = words, 1
    while reached < depth:
        if reached > 1:
            branch = np.unique(branch, return_inverse=True)[1].astype(np.uint64)
        step = min(reached, depth - reached)
        branch = branch[:-step] << np.uint64(32) | branch[step:]
        reached += step
    return branch


def _least(branch: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each suffix, the smallest document on its branch."""
    if not len(ids):
        return ids
    order = np.argsort(branch, kind="stable")
    new = np.diff(branch[order], prepend=_NONE) != 0
    least = np.empty_like(ids)
    least[order] = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return least


def _windows(counts: np.ndarray, width: int) -> np.ndarray:
    """Where a run of ``width`` words starts that stays within its text."""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.flatnonzero(np.arange(len(ends)) + width <= ends)


def _runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring places that agree in ``same``."""
    cut = np.diff(at) != 1
    for values in same:
        cut |= values[1:] != values[:-1]
    cut = np.flatnonzero(cut)
    return (np.r_[0, cut + 1], np.r_[cut, len(at) - 1]) if len(at) else (cut, cut)


def _prefixes(words: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of each suffix's prefix: up to its first word in a bucket that is not frequent."""
    value, length = mixed(words), np.ones(len(words), np.int64)
    going = frequent[words % np.uint64(len(frequent))]
    at = np.flatnonzero(going)
    for k in range(1, MOST_PREFIX):
        length[at[at + k >= len(words)]] = len(words) + 1  # goes on beyond the last text, so no window holds it
        at = at[at + k < len(words)]
        value[at] = mixed(value[at] * np.uint64(31) + words[at + k])
        length[at] = k + 1
        at = at[going[at + k]]
    return value, length


def _anchors(words: np.ndarray, at: np.ndarray, width: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the smallest prefix that lies within it, and where that starts."""
    value, length = _prefixes(words, frequent)
    starts = max(len(words) - width + 1, 0)
    best, step = np.full(starts, _NONE), np.zeros(starts, np.int64)
    for k in range(width):
        found = np.where(length[k : k + starts] <= width - k, value[k : k + starts], _NONE)
        np.copyto(step, k, where=found < best)
        np.minimum(best, found, out=best)
    return best[at], at + step[at]


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, from those of runs half as long."""
    if width == 1:
        return words
    half = width // 2
    value = _window_hashes(words, half)
    size = len(words) - 2 * half + 1
    value = value[:size] * np.uint64(pow(_BASE, half, 1 << 64)) + value[half:]
    return value[:-1] * np.uint64(_BASE) + words[2 * half :] if width % 2 else value


def _shared(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Which windows may have an equal one: those whose hash falls into a slot with another's, twice."""
    value, near = mixed(_window_hashes(words, width)[at]), np.arange(len(at))
    for shift in (0, 32):
        bits = np.uint64(max(10, min(28, 3 + int(len(near)).bit_length())))
        slot = (value[near] >> np.uint64(shift) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
        near = near[np.bincount(slot)[slot] > 1] if len(near) else near
    return near


def _repeated(words: np.ndarray, at: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """For each window, whether a smaller document has it too. A suffix that shares its window with no
    other is a leaf, so only the rest of the tree is grown."""
    lost, near = np.zeros(len(at), bool), _shared(words, at, width) if len(at) else at
    if len(near):
        low, high = _runs(at[near])
        sizes = high - low + width
        branch = branches(words[_spread(at[near][low], sizes)], width)[_windows(sizes, width)]
        lost[near] = _least(branch, ids[near]) < ids[near]
    return lost


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``starts[i], starts[i] + 1 ...``, ``sizes[i]`` of them, for all i."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _pack(values: np.ndarray) -> bytes:
    """Compressed with the first bytes of all values before their second ones, as small values share most bytes."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        data, rows = text_bytes(batch.column(0))
        for first, last in pieces(rows, PIECE):
            total += np.bincount((word_values(data, rows[first : last + 1])[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], names=["bucket", "n"])


def repeated_stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(key, start, size)``: words of a text that also stand, as part of ``min_words`` equal words
    or more, in a document with a smaller id. ``docs`` has ``key``, ``id`` and ``text``; rows
    of one key must be equal. Stretches may overlap."""
    counts = docs.select("text").mapInArrow(_bucket_counts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    frequent = np.zeros(BUCKETS, bool)
    frequent[[r.bucket for r in counts if r.n > FREQUENT]] = True
    groups = sum(r.n for r in counts) // GROUP_WORDS + 1
    names = ["part", "words", "codes", "ids", "keys", "starts", "sizes"]

    def packed(part: int, *columns: np.ndarray) -> pa.RecordBatch:
        cells = [None] * (len(names) - 1 - len(columns)) + [_pack(c) for c in columns]
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([c], pa.binary()) for c in cells)], names=names)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The stretches of each group, and those that this batch settles (without words)."""
        for batch in batches:
            data, rows = text_bytes(batch.column(2))
            for first, last in pieces(rows, PIECE):
                words, n = word_values(data, rows[first : last + 1])
                words &= _WORD_BITS
                at = _windows(n, min_words)
                if not len(at):
                    continue
                begin, own = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)[at]
                keys, ids = (batch.column(k).to_numpy()[first:last] for k in (0, 1))
                settled = _repeated(words, at, ids[own], min_words)
                if settled.any():
                    low, high = _runs(at[settled], own[settled])
                    lead = np.flatnonzero(settled)[low]
                    yield packed(int(keys[own[0]] % groups), keys[own[lead]], (at[lead] - begin[own[lead]]).astype(np.int32), (high - low + min_words).astype(np.int32))
                at, own = at[~settled], own[~settled]
                value, place = _anchors(words, at, min_words, frequent)
                low, high = _runs(at, place, own)
                part = (value[low] % np.uint64(groups)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                bounds = np.flatnonzero(np.diff(part[order], prepend=-1, append=groups))
                for a, b in zip(bounds[:-1], bounds[1:]):
                    mine = order[a:b]
                    lead, size = low[mine], high[mine] - low[mine] + min_words
                    known, codes = np.unique(words[_spread(at[lead], size)], return_inverse=True)
                    yield packed(part[order[a]], np.diff(known, prepend=np.uint64(0)).astype(np.uint32), codes.astype(np.uint32), ids[own[lead]], keys[own[lead]],
                                 (at[lead] - begin[own[lead]]).astype(np.int32), size.astype(np.int32))

    def subtree(table: pa.Table) -> pa.Table:
        read = lambda name, kind, rows: [_unpack(x, kind) for x in rows[name].to_pylist()]
        settled = table.filter(pc.is_null(table["words"]))
        done = [np.concatenate([np.zeros(0, kind), *read(name, kind, settled)]) for name, kind in zip(names[4:], (np.int64, np.int32, np.int32))]
        table = table.filter(pc.is_valid(table["words"]))
        if len(table):
            words = np.concatenate([np.cumsum(k, dtype=np.uint64)[c] for k, c in zip(read("words", np.uint32, table), read("codes", np.uint32, table))])
            ids, keys = (np.concatenate(read(name, np.int64, table)) for name in ("ids", "keys"))
            starts, sizes = (np.concatenate(read(name, np.int32, table)).astype(np.int64) for name in ("starts", "sizes"))
            at = _windows(sizes, min_words)
            own = np.repeat(np.arange(len(sizes)), sizes)[at]
            lost = _repeated(words, at, ids[own], min_words)
            at, own = at[lost], own[lost]
            low, high = _runs(at, own)
            first = own[low]
            found = keys[first], starts[first] + at[low] - (np.cumsum(sizes) - sizes)[first], high - low + min_words
            done = [np.concatenate(pair) for pair in zip(done, found)]
        return pa.table([pa.array(x, t) for x, t in zip(done, (pa.int64(), pa.int32(), pa.int32()))], names=["key", "start", "size"])

    return docs.where("id is not null").select("key", "id", "text").mapInArrow(
        stretches, "part int, words binary, codes binary, ids binary, keys binary, starts binary, sizes binary").groupBy("part").applyInArrow(
        subtree, "key long, start int, size int")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id has too.

    Words are runs of anything but ASCII white space and are compared unchanged, by 32-bit
    hashes. A passage is ``min_words`` words in a row or more; every word in it goes, except in the
    smallest document that holds it. Repeats are judged on the texts as given, and a repeat
    within one document stays. The text becomes its kept words, joined by single spaces;
    ``n_words`` (before) and ``n_removed`` are added and replace columns of those names. Null and
    empty texts have no words. Rows without an id keep all their words and take none
    from others; rows that repeat an id are one document.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    lost = cut_lineage(repeated_stretches(docs.select(
        key.alias("key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), min_words).groupBy("key").agg(
        F.collect_set(F.struct("start", "size")).alias("lost")), "repeated-passages")

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, losses = [], [], []
            for text, lost in zip(batch.column(1), batch.column(2)):
                words = kept = (text.as_py() or "").encode().split()
                if lost := lost.as_py():
                    stays = np.ones(len(words), bool)
                    for part in lost:
                        stays[part["start"] : part["start"] + part["size"]] = False
                    kept = list(compress(words, stays.tolist()))
                texts.append(b" ".join(kept).decode())
                totals.append(len(words))
                losses.append(len(words) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(losses, pa.int64())],
                names=["other", "text", "n_words", "n_removed"])

    counts = ["n_words", "n_removed"]
    joined = docs.select(
        F.struct(F.lit(True).alias("_row"), *[F.col(f"`{c}`") for c in docs.columns if c not in (text_col, *counts)]).alias("other"),
        F.col(text_col).alias("text"), key.alias("key")).join(lost.hint("merge"), "key", "left").select("other", "text", "lost")
    schema = T.StructType([joined.schema["other"], T.StructField("text", T.StringType()), *[T.StructField(c, T.LongType()) for c in counts]])
    return joined.mapInArrow(rest, schema).select(
        *[F.col("text").alias(c) if c == text_col else F.col(f"other.`{c}`") for c in docs.columns if c not in counts], *counts)
