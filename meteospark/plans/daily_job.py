"""The daily job: landed raw responses in, published tables, texts and reports out.

Every attempt writes its outputs into partitions of its own, under an output root::

    rejects/attempt=.../run_date=.../                   quarantined payloads with reasons (Parquet)
    processed/daily_forecast/attempt=.../run_date=.../  display table (Parquet)
    summaries/table/attempt=.../run_date=.../           daily summary (Parquet)
    summaries/text/attempt=.../run_date=.../            summary text (UTF-8 text)
    summaries/html/attempt=.../run_date=.../            HTML report pages, one file each
    _commits/                                           which attempt holds for a run date

A marker written after all outputs of a run date names the attempt that holds for it from then
on. So readers switch all outputs of a date at once, an attempt that stops half-way changes
nothing, and an output without rows for a date reads as empty, whatever earlier attempts wrote.
Partitions of replaced attempts are kept; one job publishes to a root at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.operators import observations, parsing, report, summary
from meteospark.session import cut_lineage
from meteospark.sinks import partitioned

REJECTS = "rejects"
DISPLAY = "processed/daily_forecast"
SUMMARY = "summaries/table"
TEXT = "summaries/text"
HTML = "summaries/html"
COMMITS = "_commits"

SUMMARY_SCHEMA = (
    "run_date date, hottest_city string, coldest_city string, most_humid_city string, "
    "cloudiest_city string, avg_temp double, avg_humidity double"
)
COMMIT_SCHEMA = "run_date date, attempt string, number long"
SCHEMAS = {
    REJECTS: "run_date date, source_key string, http_status int, reason string, payload string",
    DISPLAY: "run_date date, source_key string, seq long, city string, date date, temp string, feels_like string, "
             "temp_range string, humidity string, clouds string",
    SUMMARY: SUMMARY_SCHEMA,
}
PARTITIONS = ["attempt", "run_date"]


@dataclass(frozen=True)
class Outputs:
    """Paths of the published datasets under one output root."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    path = Outputs(root).path(COMMITS)
    if not _exists(spark, path):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def committed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Run dates whose outputs are fully published, each with the ``attempt`` that holds."""
    return _commits(spark, root).groupBy("run_date").agg(F.max_by("attempt", "number").alias("attempt"))


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published dataset: for every committed run date the rows of the attempt that holds."""
    path = Outputs(root).path(name)
    if name in SCHEMAS:
        if not _exists(spark, path):
            return spark.createDataFrame([], SCHEMAS[name])
        data = partitioned.read_parquet(spark, path, f"attempt string, {SCHEMAS[name]}")
    else:
        data = partitioned.read_texts(spark, path, PARTITIONS)
        if name == HTML:
            data = data.select(*PARTITIONS, report.page_of(F.col("content")).alias("page"), "content")
    return data.join(committed_dates(spark, root), PARTITIONS, "left_semi").drop("attempt")


def build_outputs(raw: DataFrame) -> dict[str, DataFrame]:
    """Judge the latest payload per key once and derive every output from the judged rows.
    ``judge_latest`` stores its narrow result under the checkpoint folder, so each output
    reads that copy instead of re-reading and re-parsing the raw payloads."""
    return outputs_from_judged(parsing.judge_latest(raw))


def outputs_from_judged(stored: DataFrame) -> dict[str, DataFrame]:
    """Every published output from the judged latest rows of a set of run dates."""
    numeric = observations.numeric_observations(observations.flatten_observations(parsing.parse_payloads(stored)))
    display = observations.display_table(numeric)
    figures = cut_lineage(summary.daily_figures(numeric), "figures")  # one row per date, read by three outputs
    texts = summary.summary_text_from_figures(figures)
    return {
        REJECTS: parsing.reject_bad_payloads(stored),
        DISPLAY: display,
        SUMMARY: summary.daily_summary_from_figures(figures),
        TEXT: texts,
        HTML: report.report_html(display, texts, day_rows=figures.select("run_date", "n_rows")),
    }


def new_attempt() -> str:
    return f"run-{uuid.uuid4().hex}"


def publish(outputs: dict[str, DataFrame], root: str, attempt: str) -> None:
    """Write every output as partitions of ``attempt``; readers see them once committed."""
    out = Outputs(root)
    for name, rows in outputs.items():
        rows = rows.withColumn("attempt", F.lit(attempt))
        if name in SCHEMAS:
            partitioned.write_parquet(rows, out.path(name), PARTITIONS)
        else:
            partitioned.write_texts(rows, out.path(name), "html" if name == HTML else "text", PARTITIONS)


def commit(spark: SparkSession, root: str, dates: list[dt.date], attempt: str) -> None:
    """From now on ``attempt`` holds for ``dates``."""
    number = (_commits(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    rows = [(d, attempt, number) for d in dates]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(Outputs(root).path(COMMITS))


def publish_judged(stored: DataFrame, root: str, dates: list[dt.date]) -> None:
    """Publish and commit ``dates`` from their judged latest rows."""
    attempt = new_attempt()
    publish(outputs_from_judged(stored), root, attempt)
    commit(stored.sparkSession, root, sorted(set(dates)), attempt)


def run_dates_of(raw: DataFrame) -> list[dt.date]:
    """The distinct run dates of a raw input: one value per calendar day, a small set."""
    return sorted(r.run_date for r in raw.select("run_date").distinct().collect())


def run_daily_job(
    raw: DataFrame,
    root: str,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
    days_per_batch: int | None = None,
    resume: bool = True,
    after_batch: Callable[[list[dt.date]], None] | None = None,
) -> list[dt.date]:
    """Run the daily job for the run dates of ``raw`` (optionally limited to
    [from_date, to_date]) in batches of ``days_per_batch`` dates (all pending dates in one
    batch by default); returns the dates written. Smaller batches commit more often; on a
    raw zone partitioned by run date each batch reads only its own dates.

    With ``resume`` the dates already committed under ``root`` are skipped, so a job
    stopped part-way finishes the rest without redoing finished dates. Each batch is
    published and committed before the next starts. ``after_batch`` is called after each
    commit (used by schedulers for progress reporting).
    """
    spark = raw.sparkSession
    if from_date is not None:
        raw = raw.where(F.col("run_date") >= F.lit(from_date))
    if to_date is not None:
        raw = raw.where(F.col("run_date") <= F.lit(to_date))
    pending = run_dates_of(raw)
    if resume and _exists(spark, Outputs(root).path(COMMITS)):
        done = {r.run_date for r in committed_dates(spark, root).collect()}
        pending = [d for d in pending if d not in done]
    attempt = new_attempt()
    written: list[dt.date] = []
    step = days_per_batch or max(len(pending), 1)
    for start in range(0, len(pending), step):
        batch = pending[start:start + step]
        batch_raw = raw.where(F.col("run_date").isin(batch))
        publish(build_outputs(batch_raw), root, attempt)
        commit(spark, root, batch, attempt)
        written.extend(batch)
        if after_batch is not None:
            after_batch(batch)
    return written


def refresh_run_dates(raw: DataFrame, root: str, dates: Iterable[dt.date]) -> list[dt.date]:
    """Recompute and republish exactly ``dates`` from all of their rows in ``raw``."""
    dates = sorted(set(dates))
    if not dates:
        return []
    return run_daily_job(raw.where(F.col("run_date").isin(dates)), root, resume=False, days_per_batch=len(dates))
