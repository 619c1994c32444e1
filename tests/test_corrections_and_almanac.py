"""Corrected figures and the almanac against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from meteospark.operators import almanac, corrections
from tests.builders import BASE_TIME, payload, raw_rows

NEXT_DAY = dt.datetime(2024, 6, 17, 0, 0, 0)


def test_only_figures_that_late_rows_changed_are_corrected(spark):
    other = dt.date(2024, 6, 17)
    rows = [
        {"requested_city": "a", "payload": payload("A", temp=10, humidity=50, clouds=5)},
        {"requested_city": "b", "payload": payload("B", temp=20, humidity=60, clouds=None)},
        {"requested_city": "b", "payload": payload("B", temp=20, humidity=60, clouds=None), "landed_at": NEXT_DAY},
        {"requested_city": "c", "payload": payload("C", temp=30, humidity=55, clouds=5), "landed_at": NEXT_DAY},
        {"requested_city": "d", "payload": payload("D", temp=1, humidity=None, clouds=None), "run_date": other, "landed_at": NEXT_DAY + dt.timedelta(days=1)},
        {"requested_city": "e", "payload": payload("E"), "run_date": dt.date(2024, 6, 18), "landed_at": NEXT_DAY},
    ]
    day = BASE_TIME.date()
    assert {tuple(r) for r in corrections.summary_corrections(raw_rows(spark, rows)).collect()} == {
        (day, "hottest_city", "B", "C"), (day, "avg_temp", "15.0", "20.0"),
        (other, "hottest_city", None, "D"), (other, "coldest_city", None, "D"), (other, "avg_temp", None, "1.0")}
    assert corrections.summary_corrections(raw_rows(spark, rows[:2])).count() == 0


def plain_almanac(docs: set[str]) -> dict:
    days: dict = {}
    for d in map(json.loads, docs):
        zone = d.get("timezone")
        local = d["dt"] + (zone if type(zone) is int else 0)
        days.setdefault((d["name"], dt.date(1970, 1, 1) + dt.timedelta(days=local // 86400)), []).append(d)
    number = lambda v: float(v) if type(v) in (int, float) else None
    out = {}
    for key, found in days.items():
        winds = [(-number(d["wind"]["speed"]), d["dt"], number(d["wind"].get("deg")) is None, number(d["wind"].get("deg")) or 0.0)
                 for d in found if number(d["wind"]["speed"]) is not None]
        wind = min(winds, default=None)
        pressures = [(d["dt"], number(d["main"].get("pressure"))) for d in found if number(d["main"].get("pressure")) is not None]
        change = max(pressures)[1] - min(pressures, key=lambda p: (p[0], -p[1]))[1] if pressures else None
        said = Counter(w["main"] for d in found for w in d["weather"] if isinstance(w.get("main"), str))
        sights = [number(d["visibility"]) for d in found if number(d["visibility"]) is not None]
        out[key] = (len(found), wind and -wind[0], None if wind is None or wind[2] else wind[3], change, min(sights, default=None),
                    min(said, key=lambda c: (-said[c], c)) if said else None)
    return out


def test_almanac_equals_a_plain_version(spark):
    rng = random.Random(3)
    docs = []
    for _ in range(150):
        doc = json.loads(payload(rng.choice("ab"), dt_=rng.randrange(-90_000, 200_000, 9_000)))
        doc["main"]["pressure"] = rng.choice([1000, 1001.5, None, "1000"])
        doc |= {"wind": {"speed": rng.choice([0, 3, 3.5, "x"]), "deg": rng.choice([10, 350, None])}, "visibility": rng.choice([9000, 10000, None]),
                "timezone": rng.choice([0, 3600, -40_000, 1.5, None]), "weather": [{"main": rng.choice(["Rain", "Clouds", 7])} for _ in range(rng.randrange(3))]}
        docs.append(json.dumps(doc))
    far = [payload("far", dt_=2**63 - 1, timezone=5), payload("far", dt_=253_402_300_799, timezone=1)]
    got = almanac.city_almanac(raw_rows(spark, [{"payload": p} for p in docs + docs[:9] + far + ["<html>", None]]))
    assert {(r.city, r.local_date): tuple(r)[2:] for r in got.collect()} == plain_almanac(set(docs))


def test_almanac_parses_no_payload_again_for_its_date(spark):
    rows = almanac.landed_weather(raw_rows(spark, [{"payload": payload("a")}]))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 2  # once to judge it, once to read it


def test_documents_without_a_date_are_left_out(spark):
    docs = [payload("a"), payload("a"), payload("a", timezone=None), payload("far", dt_=2**62), payload("far", dt_=-2**62), None, ""]
    got = almanac.city_almanac(raw_rows(spark, [{"payload": p} for p in docs])).collect()
    assert [(r.city, r.observations, r.max_wind, r.main_condition) for r in got] == [("a", 2, None, None)]
