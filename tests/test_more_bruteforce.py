"""More queries restated in plain Python over whole test tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import urllib.parse
from collections import defaultdict

import pandas as pd
import pytest

from meteospark import jobs
from tests import bruteforce as bf

COLS = ["city", "dt", "temp", "feels_like", "temp_min", "temp_max", "humidity", "clouds"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import tables_root

    return os.path.join(tables_root(), request.param)


@pytest.fixture(scope="module")
def raw_pd(folder):
    return bf.load(os.path.join(folder, "raw_responses.parquet"))


@pytest.fixture(scope="module")
def numeric(raw_pd):
    rows = bf.numeric_rows(raw_pd)
    for r in rows:
        r["run_date"] = pd.Timestamp(r["run_date"]).date()
    return rows


@pytest.fixture(scope="module")
def history(raw_pd):
    seen = set()
    for p in raw_pd["payload"].dropna():
        reason, obs = bf.judge(p)
        if reason is None:
            seen.add(tuple(obs[c] for c in COLS))
    return [dict(zip(COLS, t)) for t in seen]


def _utc(ts):
    return dt.datetime.fromtimestamp(ts, dt.timezone.utc)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_distinct_cities_and_options(spark, folder, numeric):
    per = defaultdict(lambda: [None, 0])
    for r in numeric:
        k = (r["run_date"], r["city"])
        per[k][0] = r["seq"] if per[k][0] is None else min(per[k][0], r["seq"])
        per[k][1] += 1
    got = {(r.run_date, r.city): (r.first_seq, r.rows) for r in jobs.distinct_cities_per_day(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in per.items()}
    options = defaultdict(list)
    for r in jobs.city_options(spark, folder).collect():
        options[r.run_date].append((r.position, r.value, r.label))
    for day in {d for d, _ in per}:
        cities = sorted(((v[0], c.encode()), c) for (d, c), v in per.items() if d == day)
        want = [(0, "all", "All cities")] + [
            (i + 1, c, c[:1].upper() + c[1:].lower()) for i, (_, c) in enumerate(cities)]
        assert sorted(options[day]) == want


def test_filter_city_views(spark, folder, numeric):
    views = pd.read_parquet(os.path.join(folder, "view_choices.parquet"))
    got = {r.view_id: r.rows_shown for r in jobs.filter_city_views(spark, folder).collect()}
    for v in views.itertuples():
        day = pd.Timestamp(v.run_date).date()
        rows = [r for r in numeric if r["run_date"] == day]
        choice = v.choice.lower()
        want = len(rows) if choice == "all" else sum(1 for r in rows if r["city"].lower() == choice)
        assert got[v.view_id] == want, v


def test_three_hottest_and_winner_counts(spark, folder, numeric, raw_pd):
    best = defaultdict(dict)
    for r in numeric:
        if r["temp"] is not None:
            d = best[r["run_date"]]
            d[r["city"]] = max(d.get(r["city"], r["temp"]), r["temp"])
    want = set()
    for day, cities in best.items():
        ranked = sorted(cities.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:3]
        want |= {(day, i + 1, c, t) for i, (c, t) in enumerate(ranked)}
    got = {(r.run_date, r.rank, r.city, r.temp) for r in jobs.three_hottest_per_day(spark, folder).collect()}
    assert got == want
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for day, s in bf.daily_summary(raw_pd).items():
        for i, c in enumerate([s["hottest_city"], s["coldest_city"], s["most_humid_city"], s["cloudiest_city"]]):
            if c is not None:
                counts[c][i] += 1
    got = {r.city: [r.days_hottest, r.days_coldest, r.days_most_humid, r.days_cloudiest]
           for r in jobs.winner_day_counts(spark, folder).collect()}
    assert got == dict(counts)


def test_unresolved_sources(spark, folder, raw_pd):
    valid = set()
    for (day, key), r in bf.latest(raw_pd).items():
        if bf.judge(r["payload"])[0] is None:
            valid.add((pd.Timestamp(day).date(), key))
    d = raw_pd.drop_duplicates()
    want = {}
    for (day, key), g in d.assign(key=d["requested_city"].map(bf.source_key)).groupby(["run_date", "key"]):
        k = (pd.Timestamp(day).date(), key)
        if k in valid:
            continue
        last = g.sort_values(["fetched_at", "seq", "run_id"]).iloc[-1]
        status = None if pd.isna(last["http_status"]) else int(last["http_status"])
        want[k] = (len(g), status, "no_response" if g["payload"].isna().all() else "rejected")
    got = {(r.run_date, r.source_key): (r.attempts, r.last_http_status, r.reason)
           for r in jobs.unresolved_sources_per_day(spark, folder).collect()}
    assert got == want


def test_daily_quality_scorecard(spark, folder, raw_pd):
    kept = bf.latest(raw_pd)
    got = {r.run_date: r for r in jobs.daily_quality_scorecard(spark, folder).collect()}
    for day, g in raw_pd.groupby("run_date"):
        day_d = pd.Timestamp(day).date()
        distinct = g.drop_duplicates()
        keys = {bf.source_key(c) for c in g["requested_city"]}
        kept_day = [v for (d, _), v in kept.items() if pd.Timestamp(d).date() == day_d]
        rejected = sum(1 for v in kept_day if bf.judge(v["payload"])[0] is not None)
        late = int(((distinct["landed_at"] - distinct["fetched_at"]).dt.total_seconds() > 3600).sum())
        r = got[day_d]
        assert (r.landed_rows, r.repeated_rows, r.no_response_rows, r.source_keys, r.kept_rows, r.rejected_rows,
                r.late_rows) == (len(g), len(g) - len(distinct), int(distinct["payload"].isna().sum()), len(keys),
                                 len(kept_day), rejected, late)
        assert _close(r.valid_share, (len(kept_day) - rejected) / len(keys))


def test_union_and_merge_with_archive(spark, folder, numeric, raw_pd):
    archive = pd.read_parquet(os.path.join(folder, "flat_archive.parquet"))
    union = jobs.union_with_archive(spark, folder)
    assert union.count() == len(numeric) + len(archive)
    assert union.where("origin = 'archive' and clouds is not null").count() == 0
    merged = {(r.city, r.dt): r for r in jobs.merge_observation_history(spark, folder).collect()}
    rows = [r.asDict() for r in union.collect()]
    keys = {(r["city"], r["dt"]) for r in rows}
    assert set(merged) == keys

    def rank(r):
        vals = [r[m] for m in ["temp", "feels_like", "temp_min", "temp_max", "humidity", "clouds"]]
        return (r["origin"] == "raw", r["run_date"], *[(v is not None, v if v is not None else 0) for v in vals])

    best = {}
    for r in rows:
        k = (r["city"], r["dt"])
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    for k, r in best.items():
        m = merged[k]
        assert (m.origin, m.run_date, m.temp, m.humidity, m.clouds) == (r["origin"], r["run_date"], r["temp"], r["humidity"], r["clouds"])


def test_current_conditions(spark, folder, numeric, raw_pd):
    flat = []
    for (day, key), r in bf.latest(raw_pd).items():
        reason, obs = bf.judge(r["payload"])
        if reason is None:
            flat.append((key, obs["dt"], pd.Timestamp(day).date(), r["seq"], obs))
    want = {}
    for key, dt_, day, seq, obs in flat:
        if key not in want or (dt_, day, seq) > want[key][:3]:
            want[key] = (dt_, day, seq, obs)
    got = {r.source_key: r for r in jobs.current_conditions_upsert(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (dt_, day, seq, obs) in want.items():
        r = got[key]
        assert (r.dt, r.run_date, r.seq, r.city, r.temp) == (dt_, day, seq, obs["city"], obs["temp"])


def _daily(history):
    days = defaultdict(list)
    for r in history:
        days[(r["city"], _utc(r["dt"]).date())].append(r)
    out = {}
    for k, rows in days.items():
        temps = [r["temp"] for r in rows if r["temp"] is not None]
        out[k] = {"mean": sum(temps) / len(temps) if temps else None, "max": max(temps) if temps else None}
    return out


def test_day_windows(spark, folder, history):
    daily = _daily(history)
    with_mean = defaultdict(dict)
    for (city, day), v in daily.items():
        if v["mean"] is not None:
            with_mean[city][day] = v["mean"]
    rolling = {(r.city, r.date): r for r in jobs.rolling_7day_mean_temp(spark, folder).collect()}
    change = {(r.city, r.date): r for r in jobs.day_over_day_change(spark, folder).collect()}
    filled = {(r.city, r.date): r for r in jobs.fill_missing_city_days(spark, folder).collect()}
    for city, days in with_mean.items():
        ordered = sorted(days)
        for i, day in enumerate(ordered):
            window = [days[d] for d in ordered if 0 <= (day - d).days <= 6]
            r = rolling[(city, day)]
            assert r.days_in_window == len(window) and _close(r.rolling_mean_temp, sum(window) / len(window))
            c = change[(city, day)]
            if i == 0:
                assert c.prev_date is None and c.change is None
            else:
                assert c.prev_date == ordered[i - 1] and c.gap_days == (day - ordered[i - 1]).days
                assert _close(c.change, days[day] - days[ordered[i - 1]])
        span = (ordered[-1] - ordered[0]).days + 1
        assert sum(1 for (c, _) in filled if c == city) == span
        for i in range(len(ordered) - 1):
            a, b = ordered[i], ordered[i + 1]
            for k in range(1, (b - a).days):
                f = filled[(city, a + dt.timedelta(days=k))]
                assert f.filled and _close(f.mean_temp, days[a] + (days[b] - days[a]) * k / (b - a).days)


def test_anomalies_and_streaks(spark, folder, history):
    daily = _daily(history)
    per_city = defaultdict(dict)
    for (city, day), v in daily.items():
        per_city[city][day] = v
    want = set()
    for city, days in per_city.items():
        means = [v["mean"] for v in days.values() if v["mean"] is not None]
        if len(means) >= 5:
            mu = sum(means) / len(means)
            sigma = math.sqrt(sum((m - mu) ** 2 for m in means) / len(means))
            if sigma > 0:
                want |= {(city, d) for d, v in days.items() if v["mean"] is not None and abs(v["mean"] - mu) / sigma >= 3}
    got = {(r.city, r.date) for r in jobs.temperature_anomalies(spark, folder).collect()}
    assert got == want
    streaks = set()
    for city, days in per_city.items():
        warm = sorted(d for d, v in days.items() if v["max"] is not None and v["max"] >= 25.0)
        run = []
        for d in warm + [None]:
            if d is not None and run and (d - run[-1]).days == 1:
                run.append(d)
                continue
            if len(run) >= 3:
                streaks.add((city, run[0], run[-1], len(run), max(days[x]["max"] for x in run)))
            run = [d] if d is not None else []
    got = {(r.city, r.start_date, r.end_date, r.days, r.peak_temp) for r in jobs.warm_streaks(spark, folder).collect()}
    assert got == streaks


def test_hourly_and_correlation(spark, folder, history):
    hours = defaultdict(list)
    pairs = defaultdict(list)
    for r in history:
        hours[(r["city"], _utc(r["dt"]).hour)].append(r["temp"])
        if r["humidity"] is not None and r["clouds"] is not None:
            pairs[r["city"]].append((r["humidity"], r["clouds"]))
    got = {(r.city, r.hour): r for r in jobs.hourly_profile(spark, folder).collect()}
    assert set(got) == set(hours)
    for k, temps in hours.items():
        t = [x for x in temps if x is not None]
        assert got[k].observations == len(temps) and _close(got[k].mean_temp, sum(t) / len(t) if t else None)
    corr = {r.city: r for r in jobs.humidity_cloud_correlation(spark, folder).collect()}
    assert set(corr) == {c for c, p in pairs.items() if len(p) >= 10}
    for c, r in corr.items():
        xs, ys = zip(*pairs[c])
        s = pd.Series(xs, dtype=float).corr(pd.Series(ys, dtype=float))
        assert r.pairs == len(xs) and (_close(r.correlation, s) if not math.isnan(s) else r.correlation is None)


def test_alias_components(spark, folder, raw_pd):
    edges = set()
    for (day, key), r in bf.latest(raw_pd).items():
        reason, obs = bf.judge(r["payload"])
        if reason is None:
            edges.add((key, obs["city"]))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for k, c in edges:
        parent[find(("k", k))] = find(("c", c))
    groups = defaultdict(set)
    for k, c in edges:
        groups[find(("k", k))] |= {("k", k), ("c", c)}
    got = {r.source_key: r for r in jobs.alias_components(spark, folder).collect()}
    for members in groups.values():
        keys = sorted((m[1] for m in members if m[0] == "k"), key=str.encode)
        cities = {m[1] for m in members if m[0] == "c"}
        for k in keys:
            assert (got[k].component, got[k].keys_in_component, got[k].cities_in_component) == (keys[0], len(keys), len(cities))


def test_estimates_and_sample(spark, folder, raw_pd, history):
    for r in jobs.approx_distinct_cities_per_day(spark, folder).collect():
        exact = raw_pd[pd.to_datetime(raw_pd["run_date"]).dt.date == r.run_date]["requested_city"].nunique()
        assert abs(r.distinct_requested_estimate - exact) <= 0.05 * exact
    n = len(raw_pd)
    counts = raw_pd["requested_city"].map(bf.source_key).value_counts()
    got = {r.source_key: r.estimated_rows for r in jobs.heavy_hitter_sources(spark, folder).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.005 * n for k, v in got.items())
    sample = jobs.sample_observations(spark, folder)
    rows = sample.collect()
    assert abs(len(rows) - 0.01 * len(history)) <= 4 * math.sqrt(0.0099 * len(history)) + 1
    assert {tuple(r) for r in rows} <= {tuple(h[c] for c in COLS) for h in history}
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, jobs.sample_observations(spark, folder).collect()), key=repr)


def test_request_urls_and_normalized_payloads(spark, folder, raw_pd):
    cities = pd.read_parquet(os.path.join(folder, "watch_cities.parquet"))
    got = {r.city_id: r.url for r in jobs.request_urls(spark, folder).collect()}
    want = {c.city_id: "https://weather.example/data/2.5/weather?q=" + urllib.parse.quote_plus(c.requested_city, safe="*")
            + "&units=metric" for c in cities.itertuples() if c.active}
    assert got == want
    kept = {(pd.Timestamp(d).date(), k): v["payload"] for (d, k), v in bf.latest(raw_pd).items()}
    for r in jobs.normalize_raw_payloads(spark, folder).collect():
        assert "\n" not in r.compact_json
        assert json.loads(r.compact_json) == json.loads(kept[(r.run_date, r.source_key)])


def test_monthly_climate_and_archive_overlap(spark, folder, history):
    months = defaultdict(list)
    for r in history:
        d = _utc(r["dt"]).date()
        months[(r["city"], d.replace(day=1))].append(r)
    got = {(r.city, r.month): r for r in jobs.monthly_city_climate(spark, folder).collect()}
    assert set(got) == set(months)
    for k, rows in months.items():
        for col, out in [("temp", "mean_temp"), ("humidity", "mean_humidity"), ("clouds", "mean_clouds")]:
            vals = [r[col] for r in rows if r[col] is not None]
            assert _close(getattr(got[k], out), sum(vals) / len(vals) if vals else None)
    archive = pd.read_parquet(os.path.join(folder, "flat_archive.parquet")).drop_duplicates()
    arch = defaultdict(list)
    for r in archive.itertuples():
        if not pd.isna(r.temp):
            arch[(r.city, _utc(r.dt).date())].append(r.temp)
    raw = defaultdict(list)
    for r in history:
        if r["temp"] is not None:
            raw[(r["city"], _utc(r["dt"]).date())].append(r["temp"])
    got = {(r.city, r.date): r for r in jobs.archive_overlap_differences(spark, folder).collect()}
    assert set(got) == set(arch) & set(raw)
    for k, r in got.items():
        a, b = sum(arch[k]) / len(arch[k]), sum(raw[k]) / len(raw[k])
        assert _close(r.archive_mean, a) and _close(r.raw_mean, b) and _close(r.difference, b - a)


def test_implausible_readings(spark, folder, raw_pd):
    want = {}
    for (day, key), r in bf.latest(raw_pd).items():
        reason, obs = bf.judge(r["payload"])
        if reason is not None:
            continue
        problems = [c for c in ["temp", "feels_like", "temp_min", "temp_max"]
                    if obs[c] is not None and not -90.0 <= obs[c] <= 60.0]
        problems += [c for c in ["humidity", "clouds"] if obs[c] is not None and not 0 <= obs[c] <= 100]
        if obs["temp_min"] is not None and obs["temp_max"] is not None and obs["temp_min"] > obs["temp_max"]:
            problems.append("min_above_max")
        if problems:
            want[(pd.Timestamp(day).date(), key)] = problems
    got = {(r.run_date, r.source_key): list(r.problems) for r in jobs.implausible_readings(spark, folder).collect()}
    assert got == want


def test_temp_quantiles_within_rank_bounds(spark, folder, numeric):
    temps = defaultdict(list)
    for r in numeric:
        if r["temp"] is not None:
            temps[r["run_date"]].append(r["temp"])
    got = {r.run_date: r for r in jobs.approx_temp_quantiles_per_day(spark, folder).collect()}
    assert set(got) == set(temps)
    for day, values in temps.items():
        r = got[day]
        assert r.n == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert v in values
            assert sum(1 for x in values if x < v) <= (q + 0.01) * len(values)
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * len(values)
