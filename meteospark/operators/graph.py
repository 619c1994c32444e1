"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.session import cut_lineage, release


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    The graph is contracted until no edge is left. In each round every vertex moves to the
    neighbour with the smallest hash, if smaller than its own, and once more from there;
    edges are then renamed and those inside a vertex dropped. Hashes order vertices at random,
    so a path shrinks by a constant factor a round and a star vanishes in two rounds. Nodes
    may be of any ordered type. Edges with a null end are ignored, repeated edges and loops
    do no harm, and an empty table gives an empty result.
    """
    one = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    links = cut_lineage(one.union(one.select("b", "a")).distinct(), "edges")
    labels = cut_lineage(links.select(F.col("a").alias("node")).distinct().withColumn("vertex", F.col("node")), "labels")
    made = [links]
    links = links.where("a <> b")
    while not links.isEmpty():
        place = lambda c: F.struct(F.xxhash64(c).alias("hash"), F.col(c).alias("vertex"))
        step = links.groupBy("a").agg(F.min(place("b")).alias("m")).select(
            F.col("a").alias("vertex"), F.least("m", place("a"))["vertex"].alias("to"))
        moved = cut_lineage(step.join(step.select(F.col("vertex").alias("to"), F.col("to").alias("end")), "to").select(
            "vertex", "end"), "moves")
        ends = lambda c: moved.select(F.col("vertex").alias(c), F.col("end").alias(f"{c}_end"))
        links = cut_lineage(links.join(ends("a"), "a").join(ends("b"), "b").where("a_end <> b_end").select(
            F.col("a_end").alias("a"), F.col("b_end").alias("b")).distinct(), "edges")
        renamed = cut_lineage(labels.join(moved, "vertex", "left").select(
            "node", F.coalesce("end", "vertex").alias("vertex")), "labels")
        for table in [*made, moved, labels]:
            release(table)
        made, labels = [links], renamed
    smallest = labels.groupBy("vertex").agg(F.min("node").alias("component"))
    return labels.join(smallest, "vertex").select("node", "component")
