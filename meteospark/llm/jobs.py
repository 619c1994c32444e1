"""One ready-to-run job per corpus operator: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.llm import (
    decontamination, line_dedup, main_text, mixing, near_duplicates, quality, repeated_passages, resampling, search, toxicity, warc)
from meteospark.session import fresh_folder
from meteospark.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its edits."""
    return decontamination.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def _remainder(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    docs, held_out = table(spark, tables_dir, "documents"), _remainder(4) == 2
    trained = toxicity.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, trained).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of training."""
    docs, held_out = table(spark, tables_dir, "documents"), _remainder(3) == 1
    model = quality.train(docs, table(spark, tables_dir, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, tables_dir, "pages"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC bundles in a fresh folder and lists the records read back."""
    index = warc.write_archives(table(spark, tables_dir, "pages"), fresh_folder(spark, "warc"))
    return warc.read_records(index).select(
        F.col("id").alias("page_id"), "url", "payload_bytes", "payload_digest", "record_type", "refers_to")


def unique_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when lines that many documents share are dropped."""
    docs = line_dedup.drop_common_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def unique_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when passages that an earlier document has are removed."""
    docs = repeated_passages.drop_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.Index(table(spark, tables_dir, "documents")).search(table(spark, tables_dir, "benchmark"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the words of the benchmark; the others have no rank."""
    return resampling.resample(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
