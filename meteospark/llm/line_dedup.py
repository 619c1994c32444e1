"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

An index of lines is a list of runs. A run is a table sorted by line hash with, for each
hash, the number of documents that hold the line and the largest of their ids. A new batch of
documents adds one run at level 0; when a level has ``FAN_OUT`` runs they are merged into one
run of the next level, so a hash is rewritten once a level and a lookup meets few runs.
Documents are then joined with the runs by line hash, and a common line stays only in the
largest document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteospark.session import cut_lineage, release

FAN_OUT = 4
MIN_CHARS, MIN_DOCS = 40, 5


def _keys(text: str | None, min_chars: int) -> tuple[list[bytes], list[bytes | None]]:
    """A text's lines and, for those long enough, the hash of the stripped line with A-Z in
    lower case. Bytes methods treat exactly the ASCII letters and white space so."""
    lines = (text or "").encode().split(b"\n")
    keys: list[bytes | None] = []
    for line in lines:
        key = line.strip(b"\x20\t\n\x0b\x0c\r").lower()
        long = len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)
        keys.append(hashlib.blake2b(key, digest_size=16).digest() if long else None)
    return lines, keys


def line_hashes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``(key, id)`` for every distinct long line of every document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({k for k in _keys(t.as_py(), min_chars)[1] if k}) for t in batch.column(1)]
            ids = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for f in found for k in f], pa.binary()), batch.column(0).take(pa.array(ids))], names=["key", "id"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        rows, "key binary, id long")


class LineRuns:
    """The runs, by level. Batches must not share documents; a repeated row counts once."""

    def __init__(self, fan_out: int = FAN_OUT) -> None:
        self.fan_out = fan_out
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(key, id)`` rows as a run, and merge the levels that are full."""
        run = lines.where("id is not null").distinct().groupBy("key").agg(
            F.count("*").alias("docs"), F.max("id").alias("last"))
        self._put(0, run)
        for level in range(len(self.levels)):
            if len(full := self.levels[level]) >= self.fan_out:
                self._put(level + 1, self._merged(full))
                self.levels[level] = []
                for run in full:
                    release(run)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(cut_lineage(run.sortWithinPartitions("key"), "line-run"))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def common(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """``(key, last)`` of the lines found in at least ``min_docs`` documents."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("docs") >= min_docs).drop("docs")

    def release(self) -> None:
        for run in [run for level in self.levels for run in level]:
            release(run)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batches: int = 4,
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines that many documents share, and with ``n_lines`` (before) and
    ``n_dropped`` per row, which replace columns of those names.

    A line of at least ``min_chars`` characters (stripped) that at least ``min_docs`` documents
    hold loses all its occurrences except those in the largest id. A null or empty text is one
    empty line. Rows without an id keep all their lines and do not count for others; rows that
    repeat an id count as one document.
    """
    lines = cut_lineage(line_hashes(docs, id_col, text_col, min_chars), "lines")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == batch))
    dropped = cut_lineage(
        lines.join(runs.common(min_docs), "key").where("id < last").groupBy("id").agg(F.collect_set("key").alias("drop")), "dropped")
    runs.release()
    release(lines)

    def rest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, totals, losses = [], [], []
            for text, drop in zip(part.column(1), part.column(2)):
                gone = set(drop.as_py() or ())
                own, keys = _keys(text.as_py(), min_chars) if gone else ((text.as_py() or "").encode().split(b"\n"), [])
                kept = [line for line, key in zip(own, keys) if key not in gone] if gone else own
                texts.append(b"\n".join(kept).decode())
                totals.append(len(own))
                losses.append(len(own) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(losses, pa.int64())],
                names=["other", "text", "n_lines", "n_dropped"])

    counts = ["n_lines", "n_dropped"]
    joined = docs.select(
        F.struct(*[F.col(c) for c in docs.columns if c not in (text_col, *counts)]).alias("other"),
        F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id")).join(
        dropped.hint("merge"), "id", "left").select("other", "text", "drop")
    schema = T.StructType([joined.schema["other"], T.StructField("text", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in counts]])
    out = joined.mapInArrow(rest, schema)
    return out.select(*[F.col("text").alias(c) if c == text_col else F.col(f"other.`{c}`") for c in docs.columns if c not in counts], *counts)
