"""The daily chain checked row by row against a plain-Python restatement."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from meteospark.operators import landing, observations, parsing, summary
from meteospark.sources.tables import read_table
from tests import bruteforce as bf


def _day(d):
    return d if isinstance(d, dt.date) and not isinstance(d, dt.datetime) else d.date()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark):
    from tests.conftest import tables_root

    folder = os.path.join(tables_root(), request.param)
    raw_pd = bf.load(os.path.join(folder, "raw_responses.parquet"))
    raw = read_table(spark, folder, "raw_responses")
    return folder, raw, raw_pd


def test_latest_payload_matches(dataset):
    _, raw, raw_pd = dataset
    expected = bf.latest(raw_pd)
    got = landing.latest_payload_per_source(raw).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.run_date, r.source_key)] if (r.run_date, r.source_key) in expected else expected[
            (str(r.run_date), r.source_key)]
        assert (r.run_id, r.seq, r.payload) == (e["run_id"], e["seq"], e["payload"])


def test_judging_matches(dataset):
    _, raw, raw_pd = dataset
    expected = {(_day(k[0]), k[1]): bf.judge(v["payload"]) for k, v in bf.latest(raw_pd).items()}
    judged = parsing.judge_payloads(landing.latest_payload_per_source(raw)).collect()
    assert len(judged) == len(expected)
    for r in judged:
        reason, obs = expected[(r.run_date, r.source_key)]
        assert r.reason == reason, (r.payload, r.reason, reason)
        if reason is None:
            assert r.name == obs["city"] and r.dt == obs["dt"]
            assert r.main.temp == obs["temp"] and r.main.humidity == obs["humidity"]
            assert r.main.temp_min == obs["temp_min"] and r.main.feels_like == obs["feels_like"]
            assert (r.clouds.all if r.clouds else None) == obs["clouds"]


def test_daily_summary_matches(dataset):
    _, raw, raw_pd = dataset
    expected = {_day(k): v for k, v in bf.daily_summary(raw_pd).items()}
    numeric = observations.numeric_observations(
        observations.flatten_observations(
            parsing.parse_payloads(parsing.judge_payloads(landing.latest_payload_per_source(raw)))
        )
    )
    got = summary.daily_summary(numeric).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[r.run_date]
        for c in ["hottest_city", "coldest_city", "most_humid_city", "cloudiest_city", "avg_temp", "avg_humidity"]:
            assert r[c] == e[c], (r.run_date, c, r[c], e[c])
    averages = {r.run_date: r for r in summary.daily_averages(numeric).collect()}
    for day, e in expected.items():
        assert averages[day].avg_temp == e["means"][0]
        assert averages[day].avg_humidity == e["means"][1]
