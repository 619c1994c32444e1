"""Near-duplicate documents by MinHash with tensored banding.

A usual banding with 120 tables of four minhashes computes 480 of them per document. Here 16
small collections of two minhashes are computed, and every pair of collections makes a table
key: the same 120 tables of four from 32 minhashes. Documents of similarity 0.75 share a key
with a probability above 0.9999. Shared keys only propose links; each is confirmed on the full
shingle sets.

Steps, all over whole tables:

1. Per document: the digest of its shingle set, its size and the 16 collection values.
   Documents with equal sets form a class, held by its smallest id from here on.
2. Collection values held by one class only can match nothing, so keys are formed from the
   others. Each key names its most widely linked class as its centre, and all classes that
   share a centre form a group: any two classes with a common key meet in a group.
3. A group is compared as a matrix of classes by shingles, in blocks of bounded size that all
   hold the centre. Two classes linked to the centre are linked through it, so they need not
   meet. Where a group has several blocks, only the classes that are not linked to its centre
   then meet all others, again in blocks. A unit returns at most one link per class, not its
   pairs.
4. Connected components of the links give the smallest reachable id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.llm.shingles import constants, mixed, shingle_sets
from meteospark.operators.graph import connected_components
from meteospark.session import cut_lineage

COLLECTIONS = 16
#: Bounds of one block: classes, and shingles of all its classes together.
BLOCK_CLASSES, BLOCK_SHINGLES = 1500, 500_000
#: Bits that mark the classes to compare. They fill 4 MB, whatever the number of classes.
MARKS = 1 << 25

_FACTOR, _OFFSET = constants(11, 2 * COLLECTIONS), constants(12, 2 * COLLECTIONS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, bands = [], [], []
        waiting: list[np.ndarray] = []

        def flush() -> None:
            if not waiting:
                return
            values = np.concatenate(waiting)
            starts = np.cumsum([0, *map(len, waiting[:-1])])
            least = np.stack([np.minimum.reduceat(values * f + o, starts) for f, o in zip(_FACTOR, _OFFSET)], axis=1)
            bands.append(mixed(mixed(least[:, 0::2]) * np.uint64(3) + least[:, 1::2]).view(np.int64))
            waiting.clear()

        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            if len(shingles):
                waiting.append(shingles)
                if sum(map(len, waiting[-64:])) > 1 << 17 or len(waiting) >= 512:
                    flush()
        flush()
        filled = np.array(sizes) > 0
        flat = np.concatenate(bands).ravel() if bands else np.zeros(0, np.int64)
        ends = np.concatenate(([0], np.cumsum(filled * COLLECTIONS))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, pa.array(flat))],
            names=["id", "n_shingles", "digest", "bands"])


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), packed, batch.column(2)], names=["id", "shingles", "units"])


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the index of the first set that it reaches over links of 0.75 or more."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    row, keep = np.repeat(np.arange(n), sizes), shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32 if sizes.max() < 1 << 21 else np.float64)
    width = max(1024, (1 << 23) // n)
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (low, low + width))
        held = np.zeros((n, min(width, int(shared.sum()) - low)), common.dtype)
        held[row[a:b], column[a:b] - low] = 1
        common += held @ held.T
    # 100 * common >= 75 * union, with union = a + b - common
    near = 7 * common >= 3 * (sizes[:, None] + sizes[None, :])
    first = np.full(n, -1)
    for start in range(n):
        if first[start] < 0:
            reached = np.array([start])
            while len(reached):
                first[reached] = start
                reached = np.flatnonzero(near[reached].any(axis=0) & (first < 0))
    return first


def _unit_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by unit, so one unit at a time is held. A linked class names the first it reaches."""
    unit, ids, sets = None, [], []

    def links() -> pa.RecordBatch:
        first = linked(sets) if len(sets) > 1 else np.zeros(len(sets), int)
        pairs = [(ids[i], ids[k]) for i, k in enumerate(first) if i != k]
        return pa.RecordBatch.from_arrays(
            [pa.array([p[side] for p in pairs], pa.int64()) for side in (0, 1)], names=["a", "b"])

    for batch in batches:
        for u, i, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if u != unit:
                if len(sets) > 1:
                    yield links()
                unit, ids, sets = u, [], []
            ids.append(i)
            sets.append(np.frombuffer(packed.as_buffer(), np.uint64).copy())
    if len(sets) > 1:
        yield links()


def _groups(signatures: DataFrame) -> DataFrame:
    """``(centre, id, n_shingles)``: the groups in which classes are compared."""
    rows = signatures.select("id", "n_shingles", F.posexplode("bands").alias("place", "value"))
    busy = rows.groupBy("place", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    lists = rows.join(busy, ["place", "value"]).groupBy("id", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("place", "value"))).alias("held")).where("size(held) > 1")
    one = lists.select("id", "n_shingles", "held", F.posexplode("held").alias("k", "x"))
    keys = cut_lineage(
        one.select("id", "n_shingles", "x", F.explode(F.expr("slice(held, k + 2, size(held))")).alias("y")).select(
            "id", "n_shingles", F.xxhash64("x.place", "y.place", "x.value", "y.value").alias("key")), "keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(shared, "key")
    reach = members.groupBy("id").agg(F.sum("n").alias("reach"))
    centres = members.join(reach, "id").groupBy("key").agg(
        F.max(F.struct("reach", F.negate("id").alias("low"))).alias("top")).select("key", F.negate("top.low").alias("centre"))
    return keys.join(centres, "key").select("centre", "id", "n_shingles").distinct()


def _blocks(groups: DataFrame, name: str) -> DataFrame:
    """``(centre, name)``: the number of blocks of bounded size that hold a group."""
    return groups.groupBy("centre").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CLASSES), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias(name))


def _each(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)


def _with_centres(groups: DataFrame) -> DataFrame:
    """``(id, unit, late)``: every class in one block of its group, and the centre first in each."""
    centre = F.col("id") == F.col("centre")
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")))
    return groups.select("id", "centre", (~centre).alias("late"), F.explode(F.when(centre, _each("blocks")).otherwise(own)).alias("block")).select(
        "id", F.xxhash64("centre", "block").alias("unit"), "late")


def _apart(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The classes of groups of several blocks that are not linked to their centre."""
    return groups.where("blocks > 1 and id <> centre").join(links.select(F.col("a").alias("id"), F.col("b").alias("centre")), ["id", "centre"], "left_anti")


def _with_all(groups: DataFrame, apart: DataFrame) -> DataFrame:
    """``(id, unit, late)``: units in which every class of ``apart`` meets its whole group."""
    marked = groups.join(_blocks(apart, "guests"), "centre").join(
        apart.select("centre", "id", F.lit(True).alias("guest")), ["centre", "id"], "left")
    place = lambda block, guests: F.struct(block.alias("block"), guests.alias("guests"))
    block, guests = F.pmod(F.xxhash64("id"), F.col("blocks")), F.pmod(F.xxhash64(F.lit(1), "id"), F.col("guests"))
    met = F.transform(_each("guests"), lambda g: place(block, g))
    visits = F.when(F.col("guest"), F.transform(_each("blocks"), lambda b: place(b, guests))).otherwise(F.slice(met, 1, 0))
    return marked.select("id", "centre", F.explode(F.array_union(met, visits)).alias("at")).select(
        "id", F.xxhash64("centre", "at.block", "at.guests").alias("unit"), F.lit(True).alias("late"))


def _without_most_others(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id hashes to a bit that one of ``ids`` has set: all of theirs and few others.
    It saves a join with ``ids`` from shuffling every text."""
    bit = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1
    marks = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("marks"))
    placed = texts.withColumns({"bucket": F.bitmap_bucket_number(bit), "at": F.bitmap_bit_position(bit)})
    byte = F.conv(F.hex(F.expr("substring(marks, cast(at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return placed.join(F.broadcast(marks), "bucket").where(F.getbit(byte, (F.col("at") % 8).cast("int")) == 1).select(*texts.columns)


def _links(texts: DataFrame, dealt: DataFrame) -> DataFrame:
    """``(a, b)``: the links found in the units, at most one for each class and unit."""
    # A merge join at every size: texts are the larger side, and the other grows with them.
    units = dealt.groupBy("id").agg(F.collect_set(F.struct("unit", "late")).alias("units")).hint("merge")
    packed = _without_most_others(texts, dealt).join(units, "id").dropDuplicates(["id"]).select("id", "text", "units").mapInArrow(
        _packed_sets, "id long, shingles binary, units array<struct<unit: long, late: boolean>>")
    return packed.select(F.inline("units"), "id", "shingles").repartition("unit").sortWithinPartitions(
        "unit", "late", "id").select("unit", "id", "shingles").mapInArrow(_unit_links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if 100 * intersection >= 75 * union of their five-word shingle
    sets; ``component_id`` is the smallest id reachable over links and ``kept`` marks that
    document. Null and empty texts and texts of white space have no shingles and link with
    nothing. A row without an id keeps a null ``component_id``, ``kept`` true, and links
    nothing. Rows that repeat an id return once each. Ids are integers; other columns of
    ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(texts.mapInArrow(_signatures, "id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    classes = signed.where("id is not null and digest is not null").groupBy("digest").agg(F.min("id").alias("first"))
    holders = cut_lineage(classes.select(F.col("first").alias("id")), "classes")
    groups = cut_lineage(_groups(signed.join(holders, "id", "left_semi").dropDuplicates(["id"])), "groups")

    groups = cut_lineage(groups.join(_blocks(groups, "blocks"), "centre"), "dealt")
    links = cut_lineage(_links(texts, _with_centres(groups)), "links")
    apart = cut_lineage(_apart(groups, links), "apart")
    if not apart.isEmpty():
        links = links.union(cut_lineage(_links(texts, _with_all(groups, apart)), "more-links"))
    components = connected_components(links)

    named = classes.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    alone = F.when(F.col("digest").isNull() | F.col("id").isNull(), F.col("id")).otherwise(F.col("component"))
    return signed.drop("bands").join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", alone.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
