"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often as its target
needs. A document's virtual finish time is the number of its source's words up to its end
divided by the source's target. Sorted by that time, all sources advance in proportion to
their targets, and at time 1 the words served equal the total budget: there the mix is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.session import cut_lineage

MOST_REPEATS = 3
#: Documents per block of a source's queue, whose running totals one task sums.
BLOCK = 50_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to a table ``(source, weight, source_size)`` of one row per source.

    The total of all sizes is shared by weight; no target exceeds ``most`` times its source's
    size, and what is above is shared again by weight among the others. So there is one level
    of words per weight for all sources below their limit. Passing sources by limit per weight,
    the level that the rest would share rises as long as the source passed is at its limit and
    falls afterwards; its highest value is the one that holds.
    """
    limit, order = F.col("source_size") * most, ["per_weight", F.col("source").asc_nulls_last()]
    everything = Window.partitionBy()
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    return (
        sources.withColumn("per_weight", limit / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
                    / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
        .drop("per_weight", "level"))


def mix(docs: DataFrame, weight: Column | None = None, id_col: str = "doc_id", source_col: str = "source",
        text_col: str = "text", seed: int = 0, row_key: str | None = None) -> DataFrame:
    """Per row of ``docs``, in the order of the mix: ``id_col``, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``taken`` (words the mix takes of it, repeats counted) and
    ``finish`` (virtual time of its first end).

    ``weight`` is an expression over ``source`` and ``rank`` (from 0, by code point, null last);
    by default ranks weigh 1, 2, 3, repeating. A null source is a source of its own. Null and
    empty texts have size 0 and are never taken. The document that the cut meets is taken in
    part, so a source gives its target to the word. The order is a seeded hash of the id, so
    reruns agree; rows that repeat an id are documents of their own. ``row_key`` names a column of
    unique values that tells such rows apart; it is returned too.
    """
    key = [row_key] if row_key else []
    weight = F.col("rank") % 3 + 1 if weight is None else weight
    sizes = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"), *key)
        .withColumn("place", F.xxhash64(F.lit(seed), "id")), "sizes")
    blocks = F.lit(max(1, sizes.count() // BLOCK))
    sizes = sizes.withColumn("block", F.floor((F.col("place") / 2.0**64 + 0.5) * blocks))

    sums = sizes.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    plan = sums.groupBy("source").agg(F.sum("block_size").alias("source_size")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    plan = targets(plan.withColumn("weight", weight).drop("rank")).drop("weight")
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("block_size").over(earlier), F.lit(0))).join(
        plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("s"), F.col("block").alias("b"), "start", "source_size", "target")

    queue = Window.partitionBy("source", "block").orderBy("place", "id", *key).rowsBetween(Window.unboundedPreceding, 0)
    served = sizes.withColumn("within", F.sum("size").over(queue)).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).withColumn(
        "begin", F.col("start") + F.col("within") - F.col("size"))
    budget = F.round("target").cast("long")
    rounds = [F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), budget - F.col("source_size") * n - F.col("begin")))
              for n in range(MOST_REPEATS)]
    return served.select(
        F.col("id").alias(id_col), "size", "source_size", "target", sum(rounds[1:], rounds[0]).alias("taken"),
        F.try_divide(F.col("begin") + F.col("size"), F.col("target")).alias("finish"), *key).orderBy("finish", id_col, *key)
