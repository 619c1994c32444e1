"""Keeping the daily outputs current while raw rows keep landing, late ones included.

A landed_at high-water mark is stored beside the outputs, with a log of narrow judged rows
partitioned by run date. Each refresh judges only the rows landed after the mark (up to a
batch end) and appends them to the log, finds the run dates they touch, recomputes those
dates from the log (payloads of earlier rows are never parsed again), republishes them and
only then advances the mark. A refresh stopped before advancing the mark is simply
repeated, which is harmless: repeated judged rows count once and recomputing a run date
from the same rows gives the same outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.operators import parsing
from meteospark.plans.daily_job import Outputs, _exists, publish_judged

MARK = "_landing_checkpoint"
JUDGED_LOG = "_judged"
MARK_SCHEMA = "landed_until timestamp"


def landed_until(spark: SparkSession, root: str) -> dt.datetime | None:
    """The high-water mark: rows landed at or before it are already published."""
    path = Outputs(root).path(MARK)
    if not _exists(spark, path):
        return None
    row = spark.read.schema(MARK_SCHEMA).parquet(path).agg(F.max("landed_until").alias("m")).first()
    return row.m if row else None


def _advance(spark: SparkSession, root: str, until: dt.datetime) -> None:
    spark.createDataFrame([(until,)], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(Outputs(root).path(MARK))


def refresh_landed(raw: DataFrame, root: str, batch_end: dt.datetime) -> list[dt.date]:
    """Publish everything landed up to ``batch_end``; returns the run dates recomputed."""
    spark = raw.sparkSession
    start = landed_until(spark, root)
    new = raw.where(F.col("landed_at") <= F.lit(batch_end))
    if start is not None:
        new = new.where(F.col("landed_at") > F.lit(start))
    touched = sorted(r.run_date for r in new.select("run_date").distinct().collect())
    if touched:
        log = Outputs(root).path(JUDGED_LOG)
        parsing.judge_landed(new).hint("rebalance", F.col("run_date")).write.mode("append").partitionBy("run_date").parquet(log)
        in_touched = F.col("run_date").isin(touched)
        judged = spark.read.parquet(log).where(in_touched)
        so_far = raw.where((F.col("landed_at") <= F.lit(batch_end)) & in_touched)
        publish_judged(parsing.choose_latest(judged, so_far), root, touched)
    _advance(spark, root, batch_end)
    return touched
