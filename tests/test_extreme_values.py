"""No single document stops a day or bends its figures."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest

from meteospark.operators import climate, health, learning, observations, parsing, summary
from tests.builders import payload, raw_rows

LEAST = -(2**63)


def test_smallest_whole_numbers_and_huge_temperatures_pass_every_stage(spark):
    rows = [payload(name="A", dt_=LEAST, humidity=LEAST, clouds=LEAST, temp=10), payload(name="B", humidity=2**63 - 1, clouds=3, temp=1e40),
            payload(name="C", humidity=None, temp=None)]
    raw = raw_rows(spark, [{"requested_city": f"c{k}", "payload": p} for k, p in enumerate(rows)])
    judged = parsing.judge_latest(raw)
    numeric = observations.numeric_observations(observations.flatten_observations(parsing.parse_payloads(judged)))
    assert {r.city: r.date for r in numeric.collect()}["A"] is None
    day = summary.daily_summary(numeric).first()
    assert (day.hottest_city, day.coldest_city, day.most_humid_city, day.cloudiest_city) == ("B", "A", "B", "C")
    assert day.avg_temp == pytest.approx(5e39) and summary.daily_averages(numeric).first().avg_temp == pytest.approx(5e39)
    assert summary.most_humid_city_per_day(numeric).first().humidity == 2**63 - 1
    assert summary.summary_text(numeric).count() == 1
    assert health.stale_observations(judged.where("reason is null")).count() >= 1


@pytest.mark.parametrize("values", [[12.34567890123], [0.1, 0.2, 0.3], [1e-7, 5.0], [7.0, None, 1e12, -3.55], [1.005] * 3 + [2.675], [1e19, 1.5], [0.25] * 7, [-0.07, 0.07]])
def test_means_are_the_nearest_double_to_the_exact_mean(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v double").agg(climate.exact_avg("v").alias("m")).first().m
    held = [Fraction(repr(v)) for v in values if v is not None]
    assert got == float(sum(held) / len(held))


def test_means_of_values_beyond_decimals(spark):
    mean = lambda *v: spark.createDataFrame([(x,) for x in v], "v double").agg(climate.exact_avg("v").alias("m")).first().m
    assert mean(10.0, 1e40) == 5e39 and mean(None) is None and math.isclose(mean(*[9e19] * 30), 9e19)


def test_repeated_members_count_in_every_session(spark):
    raw = raw_rows(spark, [{"payload": '{"a": 1, "a": "x", "b": null}'}])
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    drift = {(r.field, r.json_type) for r in health.schema_drift_fields(raw).collect()}
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    kept = raw.selectExpr("run_date", "'k' source_key", "payload")
    assert drift == {("a", "string"), ("b", "null")} and health.normalize_raw_payloads(kept).first().compact_json == '{"a":"x","b":null}'


def test_classifier_without_rows_to_learn_from_predicts_nothing(spark):
    raw = raw_rows(spark, [{"payload": payload(dt_=2_000_000_000, weather=[{"main": "Rain"}])}])
    got = learning.condition_classifier(raw)
    assert got.columns == ["city", "dt", "actual", "predicted"] and got.count() == 0
