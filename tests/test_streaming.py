"""Streaming queries fed in landing batches, stopped and restarted, against batch results."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meteospark import jobs
from meteospark.sources.tables import read_table, table_schema
from meteospark.streaming import landings
from tests.builders import raw_rows


def _land(raw, folder, batches):
    span = raw.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    step = (span.hi - span.lo) / batches
    ends = [span.lo + step * i for i in range(1, batches)] + [span.hi]
    for i, end in enumerate(ends):
        part = raw.where(F.col("landed_at") <= F.lit(end))
        if i:
            part = part.where(F.col("landed_at") > F.lit(ends[i - 1]))
        part.coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def _replay(spark, raw, scratch, start):
    """Land half the batches, run to completion, land the rest, restart from checkpoint."""
    staged = f"{scratch}/staged"
    _land(raw, staged, 4)
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    names = sorted(os.listdir(staged))
    for attempt, chunk in enumerate([names[:2], names[2:]]):
        for n in chunk:
            os.rename(f"{staged}/{n}", f"{incoming}/{n}")
        start(landings.raw_stream(spark, f"{incoming}/*", max_files_per_trigger=1)).awaitTermination()


@pytest.fixture(scope="module")
def small(spark, sf0001):
    return sf0001, read_table(spark, sf0001, "raw_responses")


def test_dedup_landings_stream(spark, small, scratch):
    folder, raw = small
    _replay(spark, raw, scratch, lambda s: landings.dedup_landings_stream(s, f"{scratch}/sink", f"{scratch}/cp"))
    got = landings.read_sink(spark, f"{scratch}/sink", table_schema("raw_responses"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, raw.distinct().collect()), key=repr)


def test_late_landing_alerts_stream(spark, small, scratch):
    folder, raw = small
    _replay(spark, raw, scratch, lambda s: landings.late_landing_alerts_stream(s, f"{scratch}/sink", f"{scratch}/cp"))
    got = spark.read.parquet(f"{scratch}/sink")
    want = raw.distinct().where((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) > 3600 * 10**6)
    assert got.count() == want.count()
    assert got.where(F.col("delay_seconds") <= 3600).count() == 0


def test_daily_summary_stream_matches_batch(spark, small, scratch):
    folder, raw = small
    _replay(spark, raw, scratch, lambda s: landings.daily_summary_stream(s, f"{scratch}/out", f"{scratch}/cp"))
    got = landings.read_published_summary(spark, f"{scratch}/out").select(*jobs.summary.SUMMARY_COLUMNS)
    want = jobs.daily_summary(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_current_conditions_stream_matches_batch(spark, small, scratch):
    folder, raw = small
    _replay(spark, raw, scratch, lambda s: landings.current_conditions_stream(s, f"{scratch}/t", f"{scratch}/cp"))
    got = landings.read_upserted(spark, f"{scratch}/t").select(*landings.CURRENT_STREAM_COLUMNS)
    obs = jobs.parsing.judge_payloads(raw.where("payload is not null").select("run_date", "seq", "requested_city", "payload"))
    obs = obs.where("reason is null").select(
        jobs.landing.source_key("requested_city").alias("source_key"), "run_date", "seq",
        F.col("name").alias("city"), "dt", F.col("main.temp").alias("temp"),
        F.col("main.humidity").alias("humidity"), F.col("clouds.all").alias("clouds"))
    best = obs.groupBy("source_key").agg(F.max(F.struct("dt", "run_date", "seq", "temp", "city", "humidity", "clouds")).alias("w"))
    want = best.select("source_key", "w.run_date", "w.seq", "w.city", "w.dt", "w.temp", "w.humidity", "w.clouds")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_hourly_windows_stream_matches_batch(spark, small, scratch):
    folder, raw = small
    _replay(spark, raw, scratch, lambda s: landings.hourly_window_means_stream(s, f"{scratch}/t", f"{scratch}/cp"))
    got = {(r.city, r.window_start): (r.observations, r.mean_temp) for r in landings.read_upserted(spark, f"{scratch}/t").collect()}
    hist = jobs.observation_history(spark, folder)
    want = hist.groupBy("city", F.window(F.timestamp_seconds("dt"), "1 hour").start.alias("ws")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temp").alias("m")).collect()
    assert len(got) == len(want)
    for r in want:
        n, m = got[(r.city, r.ws)]
        assert n == r.n and (m == r.m or abs(m - r.m) < 1e-9)


def test_failure_sessions_gap_rule(spark, scratch):
    t0 = dt.datetime(2025, 1, 1)
    times = [t0, t0 + dt.timedelta(hours=6), t0 + dt.timedelta(hours=12, seconds=1), t0 + dt.timedelta(hours=30)]
    rows = [{"requested_city": "Gap City", "http_status": 502, "payload": "<html>", "fetched_at": t, "seq": i + 1}
            for i, t in enumerate(times)]
    rows.append(dict(rows[0]))  # an identical repeat counts once
    rows.append({"requested_city": "Gap City", "http_status": 200, "payload": "{}", "fetched_at": t0 + dt.timedelta(hours=3), "seq": 9})
    raw = raw_rows(spark, rows)
    _replay(spark, raw, scratch, lambda s: landings.failure_sessions_stream(s, f"{scratch}/t", f"{scratch}/cp"))
    got = sorted((r.session_start, r.session_end, r.failures) for r in landings.read_upserted(spark, f"{scratch}/t").collect())
    assert got == [(times[0], times[1], 2), (times[2], times[2], 1), (times[3], times[3], 1)]


@pytest.mark.parametrize("start, table", [
    (landings.daily_summary_stream, "_judged"),
    (landings.hourly_window_means_stream, "parts"),
    (landings.current_conditions_stream, "parts"),
    (landings.failure_sessions_stream, "parts"),
])
def test_a_batch_writes_one_file_per_folder(spark, scratch, start, table):
    # Made-up answers that are observations and failures at once, so every stream keeps them.
    rows = [{"requested_city": f"City {k}", "seq": k, "http_status": 502,
             "payload": f'{{"name": "City {k}", "dt": 1735700000, "main": {{"temp": {k % 30}}}}}'} for k in range(200)]
    raw_rows(spark, rows).repartition(6).write.parquet(f"{scratch}/incoming/all")
    start(landings.raw_stream(spark, f"{scratch}/incoming/*"), f"{scratch}/t", f"{scratch}/cp")
    files = Counter(os.path.dirname(f) for f in glob.glob(f"{scratch}/t/{table}/**/part-*", recursive=True))
    assert files and set(files.values()) == {1}
