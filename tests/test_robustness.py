"""Stopped merges, large dates, exact means and times out of range."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from meteospark.functions.text import folder_date
from meteospark.operators.climate import exact_avg
from meteospark.operators.health import stale_observations
from meteospark.operators.parsing import judge_payloads
from meteospark.plans import keyed_table
from meteospark.sinks.partitioned import write_parquet


def test_a_merge_after_a_stopped_merge(spark, scratch):
    table = f"{scratch}/table"
    latest = lambda df: df.groupBy("k").agg(F.max("v").alias("v"))
    rows = lambda *r: spark.createDataFrame(list(r), "k int, v int")
    merge = lambda *r: keyed_table.merge(table, rows(*r), ["k"], latest)
    merge((1, 1), (2, 1))
    unfinished = spark.createDataFrame([("{}",)], "value string").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    unfinished.text(f"{table}/manifests/version=00000002")
    assert sorted(map(tuple, keyed_table.read(spark, table).collect())) == [(1, 1), (2, 1)]
    merge((2, 5))
    assert sorted(map(tuple, keyed_table.read(spark, table).collect())) == [(1, 1), (2, 5)]


def test_a_large_date_is_written_by_several_tasks(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        day = spark.range(200_000, numPartitions=8).select(F.lit(dt.date(2025, 1, 1)).alias("run_date"), F.xxhash64("id").alias("v"))
        write_parquet(day, f"{scratch}/days")
    finally:
        spark.conf.unset(size)
    back = spark.read.parquet(f"{scratch}/days")
    assert back.count() == 200_000 and back.select(F.input_file_name()).distinct().count() > 3


def test_means_are_the_nearest_doubles(spark):
    groups = {k: [round(0.01 * (k * 7 + 13 * i), 2) for i in range(k + 1)] for k in range(60)} | {60: [10.0, 1e12, -3.5]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [(3, None)]
    got = {r.k: r.m for r in spark.createDataFrame(rows, "k int, v double").groupBy("k").agg(exact_avg("v").alias("m")).collect()}
    assert got == {k: float(sum(Fraction(repr(v)) for v in values) / len(values)) for k, values in groups.items()}


def test_odd_times_keys_and_members_stop_nothing(spark):
    at = dt.datetime(2025, 1, 2)
    rows = [("a", 1735776000_000_000, at, at.date()), ("b", 1735000000, at, at.date()), ("c", 1735776000, at, at.date())]
    kept = spark.createDataFrame(rows, "source_key string, dt long, fetched_at timestamp, run_date date")
    assert [r.source_key for r in stale_observations(kept).collect()] == ["b"]
    assert spark.createDataFrame([("no-slash",)], "k string").select(folder_date("k")).first()[0] is None
    twice = '{"name": "x", "dt": 1, "dt": 2, "main": {}}'
    judged = judge_payloads(spark.createDataFrame([(twice, 200)], "payload string, http_status int"))
    assert judged.select("reason", "dt").first() == (None, 2)
