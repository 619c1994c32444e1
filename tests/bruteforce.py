"""A plain-Python restatement of the daily rules, used to check the Spark operators.

It is deliberately naive: rows are loaded whole with pandas and each rule is written the
most direct way, with ``json`` for parsing, ``Decimal`` for rounding and ``Fraction`` for
exact means.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd


def source_key(city: str) -> str:
    return city.lower().replace(" ", "_") + "_weather"


def load(table_path: str) -> pd.DataFrame:
    return pd.read_parquet(table_path)


def latest(raw: pd.DataFrame) -> dict:
    """(run_date, source_key) -> chosen row as a dict."""
    best: dict = {}
    for r in raw.to_dict("records"):
        if r["payload"] is None:
            continue
        k = (r["run_date"], source_key(r["requested_city"]))
        order = (r["fetched_at"], r["seq"], r["run_id"], r["payload"].encode("utf-8"))
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: v[1] for k, v in best.items()}


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def judge(payload: str):
    """(reason, observation) where reason is None for valid documents."""
    try:
        doc = json.loads(payload)
    except ValueError:
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    if not isinstance(doc.get("name"), str):
        return "missing_name", None
    dt = doc.get("dt")
    if not (isinstance(dt, int) and not isinstance(dt, bool)):
        return "missing_dt", None
    main = doc.get("main")
    if not isinstance(main, dict):
        return "missing_main", None

    def dbl(v):
        return float(v) if _num(v) else None

    def whole(v):
        return int(v) if _num(v) else None

    clouds = doc.get("clouds")
    obs = {
        "city": doc["name"], "dt": dt,
        "temp": dbl(main.get("temp")), "feels_like": dbl(main.get("feels_like")),
        "temp_min": dbl(main.get("temp_min")), "temp_max": dbl(main.get("temp_max")),
        "humidity": whole(main.get("humidity")),
        "clouds": whole(clouds.get("all")) if isinstance(clouds, dict) else None,
    }
    return None, obs


def round_half_up(x):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) + 0.0


def numeric_rows(raw: pd.DataFrame) -> list[dict]:
    out = []
    for (run_date, key), r in latest(raw).items():
        reason, obs = judge(r["payload"])
        if reason is None:
            out.append({
                "run_date": run_date, "source_key": key, "seq": r["seq"], "city": obs["city"],
                "dt": obs["dt"], "temp": round_half_up(obs["temp"]),
                "temp_min": obs["temp_min"], "temp_max": obs["temp_max"],
                "feels_like": round_half_up(obs["feels_like"]),
                "humidity": obs["humidity"], "clouds": obs["clouds"],
            })
    return out


def _winner(rows, measure, highest):
    vals = [(r[measure], r["city"]) for r in rows if r[measure] is not None]
    if not vals:
        return None, None
    best = max(v for v, _ in vals) if highest else min(v for v, _ in vals)
    city = min((c for v, c in vals if v == best), key=lambda c: c.encode("utf-8"))
    return city, best


def _mean(values):
    values = [v for v in values if v is not None]
    if not values:
        return None
    return float(sum(Fraction(repr(v)) if isinstance(v, float) else Fraction(v) for v in values) / len(values))


def daily_summary(raw: pd.DataFrame) -> dict:
    by_day: dict = {}
    for r in numeric_rows(raw):
        by_day.setdefault(r["run_date"], []).append(r)
    out = {}
    for day, rows in by_day.items():
        mt, mh = _mean([r["temp"] for r in rows]), _mean([r["humidity"] for r in rows])
        out[day] = {
            "hottest_city": _winner(rows, "temp", True)[0],
            "coldest_city": _winner(rows, "temp", False)[0],
            "most_humid_city": _winner(rows, "humidity", True)[0],
            "cloudiest_city": _winner(rows, "clouds", True)[0],
            "avg_temp": None if mt is None else round(mt, 1),
            "avg_humidity": None if mh is None else round(mh, 1),
            "winners": {
                "hottest": _winner(rows, "temp", True), "coldest": _winner(rows, "temp", False),
                "humid": _winner(rows, "humidity", True), "cloudy": _winner(rows, "clouds", True),
            },
            "means": (mt, mh),
        }
    return out
