"""Summaries for days that only the older exporter covered.

They are published under ``archive/`` below the output root, with commit markers of their own, so the
outputs of the daily job stay as they are. Readers take a day from the archive only if the daily job
has no summary of it, and from the daily job as soon as it has one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.operators import history, observations, summary
from meteospark.plans import daily_job
from meteospark.plans.daily_job import SUMMARY, TEXT


def archive_root(root: str) -> str:
    return f"{root.rstrip('/')}/archive"


def archive_numeric(archive: DataFrame) -> DataFrame:
    """The numeric table of the archive's rows; identical rows count once."""
    flat = history.archive_rows(archive.distinct()).withColumns({"source_key": F.lit(None).cast("string"), "seq": F.lit(None).cast("long")})
    return observations.numeric_observations(flat)


def backfill_archive_days(archive: DataFrame, root: str) -> list[dt.date]:
    """Publish the summary and its text for every run date of ``archive`` that has neither a summary
    of the daily job under ``root`` nor one from an earlier backfill; returns those dates."""
    spark, own = archive.sparkSession, archive_root(root)
    done = daily_job.read_published(spark, root, SUMMARY).select("run_date").unionByName(
        daily_job.committed_dates(spark, own).select("run_date"))
    pending = sorted(r.run_date for r in archive.select("run_date").distinct().join(done, "run_date", "left_anti").collect())
    if pending:
        figures = summary.daily_figures(archive_numeric(archive.where(F.col("run_date").isin(pending))))
        attempt = daily_job.new_attempt()
        daily_job.publish({SUMMARY: summary.daily_summary_from_figures(figures), TEXT: summary.summary_text_from_figures(figures)}, own, attempt)
        daily_job.commit(spark, own, pending, attempt)
    return pending


def read_all_days(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published dataset over all days, with the ``origin`` of each day: raw or archive."""
    raw = daily_job.read_published(spark, root, name)
    covered = daily_job.read_published(spark, root, SUMMARY).select("run_date").distinct()
    older = daily_job.read_published(spark, archive_root(root), name).join(covered, "run_date", "left_anti")
    return raw.withColumn("origin", F.lit(history.RAW_ORIGIN)).unionByName(older.withColumn("origin", F.lit(history.ARCHIVE_ORIGIN)))
