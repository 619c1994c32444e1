"""Column rules checked against plain Python on the same values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meteospark.functions import numbers, text
from meteospark.operators.observations import temp_range_text, utc_date


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


def test_source_key_keeps_spaces_and_lowercases(spark):
    df = spark.createDataFrame([("North Bay",), ("north bay",), ("North Bay ",), ("Salt & Stone",)], "c string")
    got = [r.k for r in df.select(text.source_key("c").alias("k")).collect()]
    assert got == ["north_bay_weather", "north_bay_weather", "north_bay__weather", "salt_&_stone_weather"]


def test_file_stem_drops_only_last_extension(spark):
    df = spark.createDataFrame([("raw-data/01-01-2025/a.b_weather.json",), ("x/y/plain",)], "p string")
    assert [r.s for r in df.select(text.file_stem("p").alias("s")).collect()] == ["a.b_weather", "plain"]


def test_capitalize_first_is_not_per_word(spark):
    df = spark.createDataFrame([("Salt & Stone",), ("EAST HILL",), ("salt_&_stone_weather",), ("",)], "c string")
    got = [r.c for r in df.select(text.capitalize_first("c").alias("c")).collect()]
    assert got == ["Salt & stone", "East hill", "Salt_&_stone_weather", ""]


def test_folder_date(spark):
    df = spark.createDataFrame([("raw-data/16-06-2024/x.json",), ("raw-data/bad/x.json",)], "k string")
    got = [r.d for r in df.select(text.folder_date("k").alias("d")).collect()]
    assert str(got[0]) == "2024-06-16" and got[1] is None


def test_request_url_form_encodes_and_has_no_key(spark):
    url = _one(spark, lambda c: text.request_url("https://weather.example", c), "Salt & Stone", "string")
    assert url == "https://weather.example/data/2.5/weather?q=Salt+%26+Stone&units=metric"
    assert _one(spark, lambda c: text.request_url("https://w.example/", c), "Zürich.-*_", "string").endswith(
        "q=Z%C3%BCrich.-*_&units=metric")
    assert _one(spark, lambda c: text.request_url("https://w.example", c), "a~b+c/d", "string").endswith(
        "q=a%7Eb%2Bc%2Fd&units=metric")


def test_measure_rounding_is_half_up_on_shortest_form(spark):
    df = spark.createDataFrame([(7.95,), (0.15,), (-0.04,), (-7.95,), (1e12,), (None,)], "x double")
    got = [r.y for r in df.select(numbers.round_measure("x").alias("y")).collect()]
    assert got == [8.0, 0.2, 0.0, -8.0, 1e12, None]
    assert str(got[2]) == "0.0"


def test_mean_rounding_matches_python_round(spark):
    rng = random.Random(3)
    values = [0.15, 0.25, 0.35, 0.45, 52.25, -0.04, -0.05, 2.675]
    values += [round(rng.uniform(-100, 100), rng.choice([2, 3, 5])) for _ in range(3000)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select("x", numbers.round_half_even_binary("x").alias("y")).orderBy("x").collect()]
    want = [round(v, 1) for v in sorted(values)]
    assert got == want


def test_unit_text_truncates_and_bounds(spark):
    df = spark.createDataFrame([(7.94,), (7.95,), (-0.9,), (1e12,), (None,)], "x double")
    got = [r.y for r in df.select(numbers.unit_text(numbers.round_measure("x"), "°C").alias("y")).collect()]
    assert got == ["7°C", "8°C", "0°C", None, None]


def test_temp_range_skips_null_bounds(spark):
    df = spark.createDataFrame([(5.0, 7.0), (1.0, None), (None, None), (-3.25, -0.04), (1e12, 1e12)], "a double, b double")
    got = [r.r for r in df.select(temp_range_text(F.col("a"), F.col("b")).alias("r")).collect()]
    assert got == ["5.0 - 7.0", "1.0", "", "-3.3 - 0.0", "1000000000000.0 - 1000000000000.0"]


def test_python_float_text_matches_repr(spark):
    rng = random.Random(5)
    values = [39.4, -0.9, 5.0, 0.0, -0.0, 1e12, 1e16, 1.5e20, 123456789.5, 1e-5, 0.1]
    values += [round(rng.uniform(-60, 60), 1) for _ in range(2000)]
    values += [float(rng.randint(-10**15, 10**15)) / 10 for _ in range(200)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.t for r in df.select("i", numbers.python_float_text("x").alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == repr(v), (v, got[i])


def test_exact_mean_is_order_independent(spark):
    from decimal import Decimal
    from fractions import Fraction

    rng = random.Random(9)
    values = [round(rng.uniform(-40, 40), 1) for _ in range(999)] + [1e12]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    want = float(sum(Fraction(Decimal(repr(v))) for v in values) / len(values))
    for parts in (1, 7):
        got = df.repartition(parts).agg(
            numbers.exact_mean(F.sum(numbers.tenths("x")), F.count("x"), 10).alias("m")).first().m
        assert got == want


def test_utc_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jerusalem")
        assert str(_one(spark, utc_date, 1704067199, "bigint")) == "2023-12-31"
        assert str(_one(spark, utc_date, -1, "bigint")) == "1969-12-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
