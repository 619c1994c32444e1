"""Date-partitioned writers that replace only the run dates being written.

All writers use dynamic partition overwrite: a write touches exactly the ``run_date``
partitions present in its input and leaves every other partition byte-for-byte as it was.
Rows are rebalanced by run date before writing: small dates get one file, and adaptive
execution splits a large date by size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``)
into several tasks and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "run_date"


def _by_date(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def write_parquet(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> None:
    """Write Snappy Parquet partitioned by run date, replacing only the dates written."""
    cols = partition_cols or [PARTITION]
    (
        _by_date(df, cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*cols)
        .parquet(path)
    )


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_texts(df: DataFrame, path: str, text_col: str, partition_cols: list[str] | None = None) -> None:
    """Store each row's text as its own UTF-8 file in its run date's folder. Spark's text
    writer ends each record with a newline, so one final newline of the text is removed
    first: the stored file then holds the text exactly, ending in exactly one newline.
    Rewriting a run date replaces all of its files, however many the new write has."""
    cols = partition_cols or [PARTITION]
    body = F.regexp_replace(F.col(text_col), r"\n$", "").alias("value")
    (
        _by_date(df.select(*cols, body), cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 1)
        .partitionBy(*cols)
        .text(path)
    )


def read_texts(spark: SparkSession, path: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Each stored text file whole, with its partition values; content is the file as
    written (a folder written by one task holds one file per partition)."""
    cols = partition_cols or [PARTITION]
    df = spark.read.option("basePath", path).text(path, wholetext=True)
    if not set(cols) <= set(df.columns):  # nothing written yet
        return spark.createDataFrame([], ", ".join(f"{c} {'date' if c == PARTITION else 'string'}" for c in [*cols, "content"]))
    return df.select(*[F.col(c) for c in cols], F.col("value").alias("content"))


def write_raw_zone(kept: DataFrame, path: str) -> None:
    """Store each kept payload verbatim as a JSON record (object_key, payload), partitioned
    by run date. A run date's partition is replaced whole, so keys absent from a new write disappear from it; other dates are
    untouched."""
    rows = kept.select(PARTITION, "object_key", "payload")
    (
        _by_date(rows, [PARTITION]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(PARTITION)
        .json(path)
    )


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema("object_key string, payload string, run_date date")
        .option("basePath", path)
        .json(path)
        .select(PARTITION, "object_key", "payload")
    )
