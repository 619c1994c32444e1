"""Resampling documents by how much they look like a target set.

Features are runs of one and two words, hashed into buckets. A bucket's gain is the log ratio of
its share in the target texts to that in all documents. A document weighs the mean gain of its
features; with noise from a Gumbel distribution added, the highest scores are a draw without
replacement in proportion to the exponential of the weights.

Texts are read with Arrow's kernels: lower-cased, split, flattened and encoded as dictionary
indices. Neighbouring indices form the pairs, so each different pair is hashed once a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.llm.shingles import pieces, text_bytes
from meteospark.session import cut_lineage

BUCKETS, LEAST_WORDS, PERCENT, SEED = 10_000, 20, 25, 7
#: Gains, weights and scores are whole thousandths.
UNIT = 1000
#: Runs of ASCII characters that are neither digits nor letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PIECE = 4 << 20


def _features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature and the text it is in, and each text's number of words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN)
    row, word = pc.list_parent_indices(lists), pc.list_flatten(lists)
    solid = pc.greater(pc.binary_length(word), 0)
    row, word = row.filter(solid).to_numpy(), word.filter(solid).dictionary_encode()
    at, known = word.indices.to_numpy().astype(np.int64), word.dictionary.cast(pa.large_binary()).to_pylist()
    pairs = np.flatnonzero(row[1:] == row[:-1])
    different, which = np.unique(at[pairs] * len(known) + at[pairs + 1], return_inverse=True)
    left, right = np.divmod(different, max(len(known), 1))
    # A checksum goes on from that of the text before, so only the second word is read again.
    begun = [crc32(w + b" ") for w in known]
    hashed = [crc32(known[b], begun[a]) for a, b in zip(left.tolist(), right.tolist())]
    of_words, of_pairs = (pa.array(h, pa.int64()) for h in ([crc32(w) for w in known], hashed))
    found = np.concatenate([of_words.take(pa.array(at)).to_numpy(), of_pairs.take(pa.array(which)).to_numpy()]) % buckets
    return found, np.concatenate([row, row[pairs]]), np.bincount(row, minlength=len(texts))


def _texts(column: pa.Array) -> Iterator[pa.Array]:
    """The column in pieces. It is cast before it is cut, as Arrow lower-cases the wrong bytes of a cut that was cast."""
    column = column.cast(pa.large_string())
    for first, last in pieces(text_bytes(column)[1], PIECE):
        yield column.slice(first, last - first)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """The number of features in each bucket over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _texts(batch.column(0)):
                total += np.bincount(_features(part, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = texts.select(text_col).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in rows.collect():  # one row a bucket
        counts[row.bucket] = row.n
    return counts


def gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """What a feature in each bucket speaks for the target, in thousandths, rounded down."""
    s, t = all_counts.astype(float), target_counts.astype(float)
    return np.floor(UNIT * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col``, as the struct ``row``, with ``n_features`` and ``weight`` (the mean
    gain, rounded down; 0 without features)."""
    others = F.struct(F.lit(True).alias("_row"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")
    source = docs.select(others, F.col(text_col).alias("text"))

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, means = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for part in _texts(batch.column(1)):
                found, row, words = _features(part, len(gain))
                order = np.argsort(row, kind="stable")
                size = 2 * words - (words > 0)
                has = np.flatnonzero(size)
                total = np.zeros(len(part), np.int64)
                if len(has):
                    total[has] = np.add.reduceat(gain[found[order]], (np.cumsum(size) - size)[has])
                sizes.append(size)
                means.append(total // np.maximum(size, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(x)) for x in (sizes, means))],
                                             names=["row", "n_features", "weight"])

    kind = source.schema["row"].dataType.simpleString()
    return source.mapInArrow(weights, f"row {kind}, n_features long, weight long")


def _noise(id_text: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that depends on the id alone."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-UNIT * F.log(-F.log((draw + 0.5) / 2.0**32)))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``docs`` without ``text_col`` and with ``n_features``, ``weight``, ``score`` and ``rank``, which replace
    columns of those names. ``rank`` numbers the drawn documents from 1, highest score first and
    smallest id on ties; it is null for the others.

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down. Words are runs
    of digits, letters and non-ASCII characters, with A-Z in lower case. Null and empty texts have
    no features and weigh 0. Rows without an id have no score and are never drawn; rows
    that repeat an id count one by one. An empty target or table gives every bucket a gain by the other's counts alone.
    """
    added = ["n_features", "weight", "score", "rank"]
    docs = docs.drop(*added)
    gain = gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))
    scored = cut_lineage(weigh(docs, gain, text_col).withColumn(
        "score", F.col("weight") + _noise(F.col(f"row.`{id_col}`").cast("string"), seed)), "weights")
    fit = (F.col("n_features") >= 2 * least_words - 1) & F.col("score").isNotNull()
    # Scores are whole numbers within some 100,000, so this has few rows at any size; noise keeps each to a small share.
    levels = scored.where(fit).groupBy("score").agg(F.count("*").alias("n")).withColumn(
        "above", F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n"))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    levels = levels.withColumn("drawn", drawn).where("above < drawn").select(F.col("score").alias("level"), "above", "drawn")
    joined = scored.withColumn("fit", fit).join(F.broadcast(levels), F.col("fit") & (F.col("score") == F.col("level")), "left")
    own = F.col(f"row.`{id_col}`")
    # Rows without a level need no place; their ids spread them over all tasks.
    same = Window.partitionBy("level", F.when(F.col("level").isNull(), F.xxhash64(own))).orderBy(own)
    place = F.col("above") + F.row_number().over(same)
    return joined.withColumn("place", place).select(
        *[F.col(f"row.`{c}`") for c in docs.columns if c != text_col], "n_features", "weight", "score",
        F.when(F.col("place") <= F.col("drawn"), F.col("place")).cast("long").alias("rank"))
