"""Text quality from supervised subword embeddings.

Every word and every run of three and four characters has a learned vector in a hashed table. A
document is the mean of its vectors, and a softmax over two classes reads its quality from
that mean. Vectors and output weights are trained together by stochastic gradient descent.
Since the output is linear in the mean, scoring needs one number per hash bucket. Very long texts
are read in stretches that end at white space, and runs do not cross those ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.llm.shingles import constants, small_pieces, text_bytes, words

BITS, WIDTH, RATE = 15, 8, 2.0
#: Gradient steps at least; few labelled rows are passed more often, but all at least 5 times.
STEPS = 20_000
#: Labelled rows that the model is trained on at most, chosen by a hash of the id.
TRAINING_ROWS = 4000
_PLACE = constants(41, 4).astype(np.uint32) | np.uint32(1)


def _characters(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of each character as one number, and the place of its first byte."""
    start = np.flatnonzero((text & 0xC0) != 0x80)
    size = np.diff(np.append(start, len(text)))
    code = text[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(size > k)
        code[longer] |= text[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return code, start


def _buckets(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and character run of a piece."""
    value, counts = words(data, rows)
    found, owner = [(value >> np.uint64(64 - BITS)).astype(np.int64)], [np.repeat(np.arange(len(rows) - 1), counts)]
    code, start = _characters(data[rows[0] : rows[-1]])
    row = np.searchsorted(rows - rows[0], start, "right") - 1
    for k in (3, 4):
        if len(code) >= k:
            last = len(code) - k + 1
            gram = sum((code[i : last + i] * _PLACE[i] for i in range(1, k)), code[:last] * _PLACE[0])
            gram = (gram ^ (gram >> np.uint32(15))) * _PLACE[k - 1]
            same = row[:last] == row[k - 1 :]
            found.append((gram[same] >> np.uint32(32 - BITS)).astype(np.int64))
            owner.append(row[:last][same])
    return np.concatenate(found), np.concatenate(owner)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, rows = text_bytes(batch.column(0))
        for k in range(len(batch)):
            total = np.zeros(1 << BITS, np.int64)
            for _, part in small_pieces(data, rows[k : k + 2]):
                total += np.bincount(_buckets(data, part)[0], minlength=1 << BITS)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([used], pa.list_(pa.int32())), pa.array([total[used]], pa.list_(pa.int32())), batch.column(1).slice(k, 1)],
                names=["buckets", "counts", "label"])


def fit(bags: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, steps: int = STEPS, rate: float = RATE) -> np.ndarray:
    """Per bucket the difference of the two classes' outputs; the last entry is the bias."""
    rng, epochs = np.random.default_rng(7), max(5, steps // max(1, len(y)))
    vectors = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, 2), np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(y)):
            used, share = bags[k]
            mean = share @ vectors[used]
            logits = mean @ output + bias
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[int(y[k])] -= 1
            back = output @ error
            output -= 0.1 * step * np.outer(mean, error)
            bias -= 0.1 * step * error
            vectors[used] -= step * share[:, None] * back
    margin = vectors @ (output[:, 1] - output[:, 0])
    return np.append(margin, bias[1] - bias[0]).astype(np.float64)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """The model, fitted on at most ``max_rows`` labelled rows; rows without a label, an id or
    any text are left out. Without labelled rows every text scores one half."""
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label")).where(
        "id is not null and label is not null").dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("length(text) > 0").join(
        F.broadcast(known), "id")
    table = rows.select("text", "label", "id").mapInArrow(
        _bags, "buckets array<int>, counts array<int>, label long").toArrow()
    lists = [table[c].combine_chunks() for c in ("buckets", "counts")]
    buckets, counts = ([a.values.to_numpy()[i:j] for i, j in pairwise(a.offsets.to_pylist())] for a in lists)
    bags = [(b, (c / c.sum()).astype(np.float32)) for b, c in zip(buckets, counts)]
    label = table["label"].to_numpy()
    order = sorted(range(len(bags)), key=lambda k: (len(bags[k][0]), bags[k][0][:8].tolist(), label[k]))
    return fit([bags[k] for k in order], label[order])


def score(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` for every row of ``docs``: the probability of good quality. Null and
    empty texts have no vectors and get the score of the bias alone."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            total, raw = np.zeros(len(batch)), np.zeros(len(batch))
            for first, part in small_pieces(data, offsets):
                bucket, row = _buckets(data, part)
                own = slice(first, first + len(part) - 1)
                total[own] += np.bincount(row, minlength=len(part) - 1)
                raw[own] += np.bincount(row, model[bucket], len(part) - 1)
            value = 1 / (1 + np.exp(-raw / np.maximum(total, 1) - model[-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(value)], names=[id_col, "score"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text")).mapInArrow(
        rows, f"`{id_col}` long, score double")
