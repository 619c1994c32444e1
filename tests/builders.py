"""Small raw-response tables built inside tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from meteospark.sources.tables import table_schema

BASE_TIME = dt.datetime(2024, 6, 16, 6, 0, 0)


def payload(name="North Bay", dt_=1718495400, temp=27.95, feels_like=29.94, temp_min=26.25, temp_max=29,
            humidity=65, clouds=20, **extra) -> str:
    doc = {"name": name, "dt": dt_, "main": {"temp": temp, "feels_like": feels_like, "temp_min": temp_min,
                                             "temp_max": temp_max, "humidity": humidity}}
    if clouds is not None:
        doc["clouds"] = {"all": clouds}
    doc.update(extra)
    return json.dumps(doc, indent=2)


def raw_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows of raw_responses; missing columns get defaults (run 1 on 2024-06-16)."""
    full = []
    for i, r in enumerate(rows):
        city = r.get("requested_city", "North Bay")
        run_date = r.get("run_date", dt.date(2024, 6, 16))
        fetched = r.get("fetched_at", BASE_TIME + dt.timedelta(seconds=i))
        full.append((
            r.get("run_id", 1), run_date, r.get("seq", i + 1), city,
            r.get("object_key", f"raw-data/{run_date:%d-%m-%Y}/{city.lower().replace(' ', '_')}_weather.json"),
            r.get("http_status", 200), r.get("payload"), r.get("error"), fetched,
            r.get("landed_at", fetched + dt.timedelta(seconds=5)),
        ))
    return spark.createDataFrame(full, table_schema("raw_responses"))
