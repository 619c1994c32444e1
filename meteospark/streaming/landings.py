"""Streaming queries over landed raw rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteospark.functions.text import source_key
from meteospark.operators import history as hist
from meteospark.operators.climate import exact_avg
from meteospark.operators.landing import NARROW_COLUMNS, payload_fingerprint
from meteospark.operators import parsing
from meteospark.operators.parsing import judge_payloads
from meteospark.plans import daily_job, keyed_table
from meteospark.sources.tables import table_schema

RAW_COLUMNS = NARROW_COLUMNS[:6] + ["payload", "error", "fetched_at", "landed_at"]
LATE_AFTER_MICROS = 3600 * 1_000_000


def raw_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw rows as a stream of Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(table_schema("raw_responses"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _adaptive(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` with adaptive execution, which Spark switches off for streams. Without it every
    small shuffle has a task per partition, and each of those tasks may write a file into every
    bucket of a merged table. The batch itself is planned before, so its state is dealt as ever."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "true")
        try:
            write(batch, batch_id)
        finally:
            conf.set("spark.sql.adaptive.enabled", before)

    return write_batch


def _dedup_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("_fp", payload_fingerprint())


# ---- daily summary kept current ---------------------------------------------------------

def daily_summary_stream(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish the daily outputs while rows land.

    Each micro-batch judges only its own rows and appends them to two logs partitioned by
    run date: the narrow judged rows (``parsing.judge_landed``) and the raw rows. The run
    dates a batch touches are then recomputed from the judged log alone, which holds no
    payload text for valid rows, so old payloads are never parsed again; the raw log is
    read only for keys where different bodies tie. A replayed batch appends identical rows,
    which the latest-payload rule counts once, so replays change nothing."""
    raw_log = f"{root.rstrip('/')}/_landed"
    judged_log = f"{root.rstrip('/')}/_judged"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RAW_COLUMNS).persist()
        try:
            touched = sorted(r.run_date for r in rows.select("run_date").distinct().collect())
            if not touched:
                return
            rows.hint("rebalance", F.col("run_date")).write.mode("append").partitionBy("run_date").parquet(raw_log)
            judged = parsing.judge_landed(rows).hint("rebalance", F.col("run_date"))
            judged.write.mode("append").partitionBy("run_date").parquet(judged_log)
        finally:
            rows.unpersist()
        in_touched = F.col("run_date").isin(touched)
        judged = spark.read.schema(judged.schema).parquet(judged_log).where(in_touched)
        landed = spark.read.schema(table_schema("raw_responses")).parquet(raw_log).where(in_touched)
        daily_job.publish_judged(parsing.choose_latest(judged, landed), root, touched)

    return _run(stream.writeStream.foreachBatch(_adaptive(publish_batch)), checkpoint, available_now)


def read_published_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_job.read_published(spark, root, daily_job.SUMMARY)


# ---- keyed results kept by upsert -------------------------------------------------------

def _upsert_batches(key: list[str], table: str):
    """A foreachBatch sink that replaces the rows of the keys a batch updated."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        value_cols = [c for c in batch.columns if c not in key]

        def newest(rows: DataFrame) -> DataFrame:
            latest = F.max(F.struct("_batch", *value_cols)).alias("w")
            return rows.groupBy(*key).agg(latest).select(*key, "w._batch", *[f"w.{c}" for c in value_cols])

        keyed_table.merge(table, updates, key, newest)

    return merge


def read_upserted(spark: SparkSession, table: str) -> DataFrame | None:
    current = keyed_table.read(spark, table)
    return None if current is None else current.drop("_batch")


def _observations(stream: DataFrame) -> DataFrame:
    judged = judge_payloads(stream.where(F.col("payload").isNotNull()).select(
        "run_date", "seq", "requested_city", "payload"))
    return judged.where(F.col("reason").isNull()).select(
        "run_date", "seq", source_key("requested_city").alias("source_key"),
        F.col("name").alias("city"), "dt",
        *[F.col(f"main.{m}").alias(m) for m in hist.MEASURES[:5]],
        F.col("clouds.all").alias("clouds"),
    )


#: Seconds from 1970 to the year 10000.
LATEST = 253_402_300_800


def hourly_window_means_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One-hour tumbling windows of observation time per city: count and mean temperature
    of distinct observations, however late they land. A ``dt`` that is no time in seconds
    before the year 10000 has no window."""
    obs = _observations(stream).select(*hist.HISTORY_COLUMNS).dropDuplicates(hist.HISTORY_COLUMNS)
    windows = obs.groupBy("city", F.window(F.timestamp_seconds(F.when(F.col("dt").between(1 - LATEST, LATEST - 1), F.col("dt"))), "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("observations"), exact_avg("temp").alias("mean_temp")
    ).select(
        "city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "observations", "mean_temp"
    )
    sink = _upsert_batches(["city", "window_start"], table)
    return _run(windows.writeStream.outputMode("update").foreachBatch(_adaptive(sink)), checkpoint, available_now)


CURRENT_STREAM_COLUMNS = ["source_key", "run_date", "seq", "city", "dt", "temp", "humidity", "clouds"]


def current_conditions_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The latest observation per source key (greatest dt, then run_date, seq, temp),
    upserted into a table keyed by source key. A late row changes the state only if it
    wins."""
    latest = F.max(F.struct("dt", "run_date", "seq", "temp", "city", "humidity", "clouds")).alias("w")
    state = _observations(stream).groupBy("source_key").agg(latest).select(
        "source_key", "w.run_date", "w.seq", "w.city", "w.dt", "w.temp", "w.humidity", "w.clouds"
    )
    sink = _upsert_batches(["source_key"], table)
    return _run(state.writeStream.outputMode("update").foreachBatch(_adaptive(sink)), checkpoint, available_now)


# Failures of one key further apart than this start a new outage session.
SESSION_GAP = "6 hours"


def failure_sessions_stream(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Outage sessions per source key: distinct failed fetches (no response or a status
    other than 200) grouped by session windows with a six-hour gap. Session windows keep
    every session in state and emit complete results, which replace the stored ones each
    batch."""
    failures = _dedup_keys(stream.where(F.col("http_status").isNull() | (F.col("http_status") != 200)))
    failures = failures.dropDuplicates(NARROW_COLUMNS + ["_fp"])
    sessions = failures.groupBy(
        source_key("requested_city").alias("source_key"), F.session_window("fetched_at", SESSION_GAP).alias("s")
    ).agg(
        F.min("fetched_at").alias("session_start"), F.max("fetched_at").alias("session_end"),
        F.count(F.lit(1)).alias("failures"),
    ).select("source_key", "session_start", "session_end", "failures")

    def replace(batch: DataFrame, batch_id: int) -> None:
        # Every batch holds all sessions of every key, so its rows replace the stored ones.
        keyed_table.merge(table, batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), ["source_key"],
                          lambda rows: rows.where(F.col("_batch") == batch_id).distinct())

    return _run(sessions.writeStream.outputMode("complete").foreachBatch(_adaptive(replace)), checkpoint, available_now)


def dedup_landings_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each distinct landed row exactly once, appended to a Parquet sink whose commit log
    makes the output exactly-once across restarts."""
    distinct = _dedup_keys(stream).dropDuplicates(NARROW_COLUMNS + ["_fp"]).select(*RAW_COLUMNS)
    return _run(distinct.writeStream.outputMode("append").format("parquet").option("path", path), checkpoint, available_now)


def late_landing_alerts_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """An alert per distinct row landed more than an hour after its fetch."""
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    late = _dedup_keys(stream.where(delay > F.lit(LATE_AFTER_MICROS))).dropDuplicates(NARROW_COLUMNS + ["_fp"])
    alerts = late.select(
        "run_id", "run_date", "seq", "requested_city", "fetched_at", "landed_at",
        ((delay - delay % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )
    return _run(alerts.writeStream.outputMode("append").format("parquet").option("path", path), checkpoint, available_now)


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
