"""A four-city run followed from payloads to the published text, display and options."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from meteospark.operators import landing, observations, parsing, report, summary
from tests.builders import raw_rows

GOLDEN = [
    {"name": "North Bay", "dt": 1718495400, "main": {"temp": 27.95, "feels_like": 29.94, "temp_min": 26.25, "temp_max": 29, "humidity": 65}, "clouds": {"all": 20}, "extra": [1, 2]},
    {"name": "Lake Town", "dt": 1718495700, "main": {"temp": -0.86, "feels_like": -4.55, "temp_min": -3.25, "temp_max": -0.04, "humidity": 88}, "clouds": {"all": 75}},
    {"name": "East Hill", "dt": 1718495999, "main": {"temp": 18, "feels_like": 17.49, "temp_min": 16.04, "temp_max": 19.96, "humidity": 44}, "clouds": {"all": 100}},
    {"name": "Salt & Stone", "dt": 1718496000, "main": {"temp": 39.44, "feels_like": 37.05, "temp_min": 39.44, "temp_max": 39.44, "humidity": 12}, "clouds": {"all": 0}},
]

GOLDEN_TEXT = (
    "Weather Summary – Today\n\n"
    "Hottest city: Salt & Stone (temp: 39.4°C)\n"
    "Coldest city: Lake Town (temp: -0.9°C)\n"
    "Most humid city: Lake Town (humidity: 88%)\n"
    "Cloudiest city: East Hill (clouds: 100%)\n\n"
    "Average temperature: 21.1°C | Average humidity: 52.2%\n"
)


@pytest.fixture(scope="module")
def numeric(spark):
    rows = [{"requested_city": d["name"], "seq": i + 1, "payload": json.dumps(d, indent=2)} for i, d in enumerate(GOLDEN)]
    kept = landing.latest_payload_per_source(raw_rows(spark, rows))
    parsed = parsing.parse_payloads(parsing.judge_payloads(kept))
    return observations.numeric_observations(observations.flatten_observations(parsed)).cache()


def test_display_table(numeric):
    got = {r.city: r for r in observations.display_table(numeric).collect()}
    expected = {
        "North Bay": ("2024-06-15", "28°C", "29°C", "26.3 - 29.0", "65%", "20%"),
        "Lake Town": ("2024-06-15", "0°C", "-4°C", "-3.3 - 0.0", "88%", "75%"),
        "East Hill": ("2024-06-15", "18°C", "17°C", "16.0 - 20.0", "44%", "100%"),
        "Salt & Stone": ("2024-06-16", "39°C", "37°C", "39.4 - 39.4", "12%", "0%"),
    }
    assert set(got) == set(expected)
    for city, (date, temp, feels, rng, hum, clouds) in expected.items():
        r = got[city]
        assert (str(r.date), r.temp, r.feels_like, r.temp_range, r.humidity, r.clouds) == (date, temp, feels, rng, hum, clouds)


def test_summary_row(numeric):
    row = summary.daily_summary(numeric).first()
    assert (row.hottest_city, row.coldest_city, row.most_humid_city, row.cloudiest_city) == (
        "Salt & Stone", "Lake Town", "Lake Town", "East Hill")
    assert (row.avg_temp, row.avg_humidity) == (21.1, 52.2)


def test_summary_text_is_exact(numeric):
    assert summary.summary_text(numeric).first().text == GOLDEN_TEXT


def test_city_options_in_first_seen_order(numeric):
    display = observations.display_table(numeric)
    got = [(r.position, r.value, r.label) for r in report.city_options(display).orderBy("position").collect()]
    assert got == [(0, "all", "All cities"), (1, "North Bay", "North bay"), (2, "Lake Town", "Lake town"),
                   (3, "East Hill", "East hill"), (4, "Salt & Stone", "Salt & stone")]


def test_filter_choices(spark, numeric):
    display = observations.display_table(numeric)
    choices = spark.createDataFrame(
        [(1, dt.date(2024, 6, 16), "NORTH BAY"), (2, dt.date(2024, 6, 16), "North"), (3, dt.date(2024, 6, 16), "All"),
         (4, dt.date(2024, 6, 16), " all"), (5, dt.date(2024, 6, 17), "all")],
        "view_id bigint, run_date date, choice string")
    got = {r.view_id: r.rows_shown for r in report.filter_city_views(choices, display).collect()}
    assert got == {1: 1, 2: 0, 3: 4, 4: 0, 5: 0}


def test_html_escapes_every_value(spark, numeric):
    display = observations.display_table(numeric)
    texts = summary.summary_text(numeric)
    html = report.report_html(display, texts).first().html
    assert "Salt &amp; Stone" in html and "Salt & Stone" not in html
    assert "<th>feels like</th>" in html and "<th>temp range</th>" in html
    assert "Date: 16-06-2024" in html


def test_filter_city_and_spaced_headers(numeric):
    display = observations.display_table(numeric)
    assert report.filter_city(display, "NORTH BAY").count() == 1
    assert report.filter_city(display, "North").count() == 0
    assert report.filter_city(display, "All").count() == 4
    assert report.spaced_headers(display.select("city", "feels_like", "temp_range")).columns == ["city", "feels like", "temp range"]


def test_union_by_name_aligns_and_fills(spark):
    from meteospark.operators.history import union_by_name

    a = spark.createDataFrame([("A", 1, 5)], "city string, dt bigint, clouds int")
    b = spark.createDataFrame([(2.5, "B", 2), (2.5, "B", 2)], "temp double, city string, dt bigint")
    out = union_by_name([a, b])
    rows = sorted((r.city, r.dt, r.clouds, r.temp) for r in out.collect())
    assert rows == [("A", 1, 5, None), ("B", 2, None, 2.5), ("B", 2, None, 2.5)]


def test_large_day_is_split_into_bounded_pages(spark, numeric):
    from pyspark.sql import functions as F

    display = observations.display_table(numeric)
    many = display.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(599)))).select(
        "run_date", F.concat("source_key", F.col("k").cast("string")).alias("source_key"), "seq", "city", "date",
        "temp", "feels_like", "temp_range", "humidity", "clouds")
    pages = report.report_html(many, summary.summary_text(numeric), page_size=1000).collect()
    assert len(pages) == 3
    assert sum(p.html.count("<tr><td>") for p in pages) == 2400
