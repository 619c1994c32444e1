"""From raw documents to a training mix, in five stages.

Each stage is ``stage(spark, docs, tables_dir) -> DataFrame`` over a table with the columns of
``documents``. ``run`` writes the result of each as Parquet, so a later failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.llm import decontamination, jobs, line_dedup, mixing, near_duplicates, toxicity
from meteospark.session import cut_lineage


#: Benchmark items shorter than this many bytes, such as "42" or "Who wrote it?", stand in too many clean
#: documents to tell a leak.
LEAST_ITEM_BYTES = 16


def _numbered(docs: DataFrame) -> DataFrame:
    """``(key, text, row)``: ids may repeat or be missing, so every row gets a number, and the numbers are
    written before several readers rely on them. ``row`` holds all columns, whatever their names."""
    return cut_lineage(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")), "numbered").select(
        "key", "row.text", "row")


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys.distinct().hint("merge"), "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not."""
    return toxicity.without_toxic(docs, toxicity.train(docs, jobs.table(spark, tables_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that many documents share, except in one of them."""
    others = F.struct(F.lit(True).alias("_row"), *[c for c in docs.columns if c != "text"]).alias("row")
    thinned = line_dedup.drop_common_lines(docs.select("doc_id", "text", others))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return thinned.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the first in the table."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates.near_duplicates(rows, "key").where("not kept").select("key"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item of ``LEAST_ITEM_BYTES`` or more."""
    rows = _numbered(docs)
    items = jobs.table(spark, tables_dir, "benchmark").where(F.octet_length(F.trim("text")) >= LEAST_ITEM_BYTES)
    return _without(rows, decontamination.find_items(rows, items, "key").select("key"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words ``taken`` of each (repeats counted) and
    their place in the order of the mix (``finish``), which replace columns of those names."""
    docs = docs.drop("taken", "finish")
    rows = _numbered(docs)
    mixed = mixing.mix(rows.select("key", "row.doc_id", "row.source", "text"), row_key="key").where("taken > 0").select("key", "taken", "finish")
    return rows.join(mixed.hint("merge"), "key").select("row.*", "taken", "finish")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
