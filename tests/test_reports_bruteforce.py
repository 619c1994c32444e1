"""Data-health and climate reports checked against pandas restatements on whole tables."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from meteospark import jobs
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import tables_root

    return os.path.join(tables_root(), request.param)


@pytest.fixture(scope="module")
def raw_pd(folder):
    return bf.load(os.path.join(folder, "raw_responses.parquet"))


def _distinct(raw_pd):
    return raw_pd.drop_duplicates()


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    return v


def test_exact_duplicate_landings(spark, folder, raw_pd):
    got = {r.run_date: (r.rows, r.distinct_rows, r.repeated_rows) for r in jobs.exact_duplicate_landings(spark, folder).collect()}
    want = {}
    for day, g in raw_pd.groupby("run_date"):
        rows, distinct = len(g), len(g.drop_duplicates())
        if rows > distinct:
            want[pd.Timestamp(day).date()] = (rows, distinct, rows - distinct)
    assert got == want


def test_status_breakdown(spark, folder, raw_pd):
    d = _distinct(raw_pd)
    got = {(r.run_date, r.http_status): (r.responses, r.share) for r in jobs.status_breakdown_per_day(spark, folder).collect()}
    want = {}
    for day, g in d.groupby("run_date"):
        for status, n in g["http_status"].value_counts(dropna=False).items():
            key = (pd.Timestamp(day).date(), None if pd.isna(status) else int(status))
            want[key] = (n, n / len(g))
    assert set(got) == set(want)
    for k, (n, share) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], share, rel_tol=1e-12)


def test_late_landings(spark, folder, raw_pd):
    d = _distinct(raw_pd)
    delay = (d["landed_at"] - d["fetched_at"]).dt.total_seconds()
    late = d[delay > 3600].assign(delay=delay[delay > 3600])
    want = {pd.Timestamp(day).date(): (len(g), int(g["delay"].max()), _norm(g["landed_at"].max())) for day, g in late.groupby("run_date")}
    got = {r.run_date: (r.late_rows, r.max_delay_seconds, pd.Timestamp(r.last_landed_at)) for r in jobs.late_landings(spark, folder).collect()}
    assert got == want


def test_run_completion_status(spark, folder, raw_pd):
    runs = pd.read_parquet(os.path.join(folder, "fetch_runs.parquet"))
    d = _distinct(raw_pd)
    got = {r.run_id: r for r in jobs.run_completion_status(spark, folder).collect()}
    assert len(got) == len(runs)
    for run in runs.itertuples():
        g = d[d["run_id"] == run.run_id]
        ok = int((g["http_status"] == 200).sum())
        r = got[run.run_id]
        assert (r.rows_landed, r.ok_responses, r.failed_responses) == (len(g), ok, len(g) - ok)
        if pd.isna(run.finished_at):
            assert r.duration_seconds is None
        else:
            assert r.duration_seconds == int((run.finished_at - run.started_at).total_seconds())
        assert r.complete == (len(g) >= run.cities_requested and run.status == "succeeded")


def test_error_rate_per_source(spark, folder, raw_pd):
    d = _distinct(raw_pd).assign(key=lambda x: x["requested_city"].map(bf.source_key))
    got = {r.source_key: (r.requests, r.failures) for r in jobs.error_rate_per_source(spark, folder).collect()}
    want = {}
    for key, g in d.groupby("key"):
        failed = int((g["http_status"].isna() | (g["http_status"] != 200)).sum())
        want[key] = (len(g), failed)
    assert got == want


def _history_rows(raw_pd):
    seen = set()
    for p in raw_pd["payload"].dropna():
        reason, obs = bf.judge(p)
        if reason is None:
            seen.add(tuple(obs[c] for c in ["city", "dt", "temp", "feels_like", "temp_min", "temp_max", "humidity", "clouds"]))
    return seen


def test_observation_history(spark, folder, raw_pd):
    got = {tuple(r) for r in jobs.observation_history(spark, folder).collect()}
    assert got == _history_rows(raw_pd)


def test_city_daily_stats(spark, folder, raw_pd):
    import datetime as dt

    rows = pd.DataFrame(sorted(_history_rows(raw_pd), key=repr),
                        columns=["city", "dt", "temp", "feels_like", "temp_min", "temp_max", "humidity", "clouds"])
    rows["date"] = [dt.datetime.fromtimestamp(x, dt.timezone.utc).date() for x in rows["dt"]]
    got = {(r.city, r.date): r for r in jobs.city_daily_stats(spark, folder).collect()}
    groups = rows.groupby(["city", "date"])
    assert len(got) == groups.ngroups
    for (city, date), g in groups:
        r = got[(city, date)]
        temps = g["temp"].dropna()
        assert r.observations == len(g) and r.temp_count == len(temps)
        if len(temps):
            assert r.min_temp == temps.min() and r.max_temp == temps.max()
            assert math.isclose(r.mean_temp, temps.mean(), rel_tol=1e-12, abs_tol=1e-9)


def test_schema_drift_fields(spark, folder, raw_pd):
    d = _distinct(raw_pd)
    want, totals = {}, {}
    for row in d.itertuples():
        if row.payload is None:
            continue
        try:
            doc = json.loads(row.payload)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        day = pd.Timestamp(row.run_date).date()
        totals[day] = totals.get(day, 0) + 1
        for k, v in doc.items():
            kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "integer" if isinstance(v, int)
                    else "number" if isinstance(v, float) else "string" if isinstance(v, str)
                    else "array" if isinstance(v, list) else "object")
            want[(day, k, kind)] = want.get((day, k, kind), 0) + 1
    got = {(r.run_date, r.field, r.json_type): r.documents for r in jobs.schema_drift_fields(spark, folder).collect()}
    assert got == want


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + slack) * n and at_most >= (q - slack) * n


def test_payload_size_profile(spark, folder, raw_pd):
    got = {r.run_date: r for r in jobs.payload_size_profile(spark, folder).collect()}
    with_payload = raw_pd[raw_pd["payload"].notna()]
    assert len(got) == with_payload["run_date"].nunique()
    for day, g in with_payload.groupby("run_date"):
        sizes = [len(p.encode("utf-8")) for p in g["payload"]]
        r = got[pd.Timestamp(day).date()]
        assert (r.payloads, r.min_bytes, r.max_bytes, r.total_bytes) == (len(sizes), min(sizes), max(sizes), sum(sizes))
        assert _rank_ok(sizes, r.p50_bytes, 0.5) and _rank_ok(sizes, r.p99_bytes, 0.99)


def test_landing_delay_profile(spark, folder, raw_pd):
    d = _distinct(raw_pd)
    got = {r.run_date: r for r in jobs.landing_delay_profile(spark, folder).collect()}
    for day, g in d.groupby("run_date"):
        delays = list((g["landed_at"] - g["fetched_at"]).dt.total_seconds())
        r = got[pd.Timestamp(day).date()]
        assert r.landings == len(delays) and math.isclose(r.max_delay_seconds, max(delays), abs_tol=1e-6)
        assert _rank_ok(delays, r.p50_delay_seconds, 0.5) and _rank_ok(delays, r.p99_delay_seconds, 0.99)


def test_stale_observations(spark, folder, raw_pd):
    import datetime as dt

    want = set()
    for (run_date, key), r in bf.latest(raw_pd).items():
        reason, obs = bf.judge(r["payload"])
        if reason is not None:
            continue
        fetched = r["fetched_at"]
        age = fetched.timestamp() - obs["dt"]
        day = pd.Timestamp(run_date).date()
        before = dt.datetime.fromtimestamp(obs["dt"], dt.timezone.utc).date() < day
        if age > 21600 or before:
            want.add((day, key, obs["dt"], int(fetched.timestamp() // 1) - obs["dt"], before))
    got = {(r.run_date, r.source_key, r.dt, r.age_seconds, r.dated_before_run) for r in jobs.stale_observations(spark, folder).collect()}
    assert got == want


def test_name_mismatch_report(spark, folder, raw_pd):
    want = {}
    for _, r in bf.latest(raw_pd).items():
        reason, obs = bf.judge(r["payload"])
        if reason is None and r["requested_city"] != obs["city"]:
            k = (r["requested_city"], obs["city"])
            want[k] = want.get(k, 0) + 1
    got = {(r.requested_city, r.city): r for r in jobs.name_mismatch_report(spark, folder).collect()}
    assert {k: v.observations for k, v in got.items()} == want
    for (req, city), r in got.items():
        assert r.case_only == (req.lower() == city.lower())
        assert r.space_only == (" ".join(req.split()) == " ".join(city.split()))
