"""Odd payloads and ties: each one is a rule of the daily chain."""

from __future__ import annotations

import datetime as dt
import json

from meteospark.operators import climate, landing, observations, parsing, summary
from tests.builders import BASE_TIME, payload, raw_rows


def _judge(spark, payloads):
    rows = [{"requested_city": f"City {i}", "seq": i + 1, "payload": p} for i, p in enumerate(payloads)]
    kept = landing.latest_payload_per_source(raw_rows(spark, rows))
    return {r.source_key: r for r in parsing.judge_payloads(kept).collect()}


def test_reject_reasons_in_check_order(spark):
    cases = {
        "city_0_weather": ('{"message": "no such place"}', "missing_name"),
        "city_1_weather": (payload()[:40], "not_json"),
        "city_2_weather": ("<html><body>502 Bad Gateway</body></html>", "not_json"),
        "city_3_weather": ("", "not_json"),
        "city_4_weather": ('{"name": "A", "dt": 1} {"b": 2}', "not_json"),
        "city_5_weather": ('[{"name": "A"}]', "not_json"),
        "city_6_weather": ('{"name": 12, "dt": 1, "main": {}}', "missing_name"),
        "city_7_weather": ('{"name": "A", "dt": 1.0, "main": {}}', "missing_dt"),
        "city_8_weather": ('{"name": "A", "dt": "1", "main": {}}', "missing_dt"),
        "city_9_weather": ('{"name": "A", "dt": 1, "main": [1]}', "missing_main"),
        "city_10_weather": ('{"cod": "404", "message": "city not found"}', "missing_name"),
        "city_11_weather": ('  \n{"name": "A", "dt": 1, "main": {}}\n  ', None),
        "city_12_weather": ('{"name": "A", "dt": 1, "main": {}}] [1', "not_json"),
    }
    judged = _judge(spark, [p for p, _ in cases.values()])
    for key, (_, reason) in cases.items():
        assert judged[key].reason == reason, (key, judged[key].payload)


def test_measure_types_follow_json_types(spark):
    docs = [
        '{"name": "A\\u00e9 ", "dt": 5, "main": {"temp": "12", "humidity": 65.0, "temp_min": 1e12}, "clouds": {"all": 40.7}}',
        '{"name": "B", "dt": 5, "main": {"temp": null, "humidity": 65.9}, "clouds": "none"}',
        '{"name": "C", "dt": 5, "main": {"temp": 7}}',
    ]
    judged = _judge(spark, docs)
    a, b, c = judged["city_0_weather"], judged["city_1_weather"], judged["city_2_weather"]
    assert a.name == "Aé " and a.main.temp is None and a.main.humidity == 65 and a.main.temp_min == 1e12
    assert a.clouds.all == 40
    assert b.main.temp is None and b.main.humidity == 65 and b.clouds is None
    assert c.main.temp == 7.0 and c.main.humidity is None and c.clouds is None


def test_latest_payload_per_source_key(spark):
    rows = [
        {"requested_city": "North Bay", "seq": 1, "payload": payload(name="first")},
        {"requested_city": "Lake Town", "seq": 2, "payload": payload(name="Lake Town")},
        {"requested_city": "north bay", "seq": 3, "payload": payload(name="third")},
        {"requested_city": "North Bay ", "seq": 4, "payload": payload(name="spaced")},
        {"requested_city": "Lake Town", "seq": 5, "payload": None, "http_status": None, "error": "timeout"},
    ]
    kept = {r.source_key: r for r in landing.latest_payload_per_source(raw_rows(spark, rows)).collect()}
    assert set(kept) == {"north_bay_weather", "lake_town_weather", "north_bay__weather"}
    assert json.loads(kept["north_bay_weather"].payload)["name"] == "third"
    assert kept["lake_town_weather"].seq == 2


def test_latest_payload_tie_breaks(spark):
    t = BASE_TIME
    rows = [
        {"requested_city": "A", "seq": 1, "run_id": 2, "fetched_at": t, "payload": payload(name="x")},
        {"requested_city": "A", "seq": 2, "run_id": 1, "fetched_at": t, "payload": payload(name="y")},
        {"requested_city": "B", "seq": 1, "run_id": 1, "fetched_at": t, "payload": payload(name="p")},
        {"requested_city": "B", "seq": 1, "run_id": 2, "fetched_at": t, "payload": payload(name="q")},
        {"requested_city": "C", "seq": 1, "run_id": 1, "fetched_at": t, "payload": payload(name="m")},
        {"requested_city": "C", "seq": 1, "run_id": 1, "fetched_at": t, "payload": payload(name="n")},
    ]
    kept = {r.source_key: json.loads(r.payload)["name"] for r in landing.latest_payload_per_source(raw_rows(spark, rows)).collect()}
    assert kept == {"a_weather": "y", "b_weather": "q", "c_weather": "n"}


def _numeric(spark, docs):
    rows = [{"requested_city": f"K{i}", "seq": i + 1, "payload": d} for i, d in enumerate(docs)]
    parsed = parsing.parse_payloads(parsing.judge_payloads(landing.latest_payload_per_source(raw_rows(spark, rows))))
    return observations.numeric_observations(observations.flatten_observations(parsed))


def test_ties_go_to_smallest_city_and_nulls_never_win(spark):
    docs = [payload(name="B", temp=30.04, humidity=None, clouds=None), payload(name="A", temp=29.96, humidity=10, clouds=None),
            payload(name="C", temp=None, humidity=10, clouds=None)]
    row = summary.daily_summary(_numeric(spark, docs)).first()
    assert row.hottest_city == "A" and row.coldest_city == "A"
    assert row.most_humid_city == "A" and row.cloudiest_city is None
    assert row.avg_temp == 30.0 and row.avg_humidity == 10.0
    hottest = summary.hottest_city_per_day(_numeric(spark, docs)).collect()
    assert [(r.city, r.temp) for r in hottest] == [("A", 30.0)]
    assert summary.cloudiest_city_per_day(_numeric(spark, docs)).count() == 0


def test_all_null_measures_give_typed_nulls(spark):
    docs = [payload(name="A", temp=None, humidity=None, clouds=None)]
    numeric = _numeric(spark, docs)
    row = summary.daily_summary(numeric).first()
    assert row.hottest_city is None and row.avg_temp is None and row.avg_humidity is None
    text = summary.summary_text(numeric).first().text
    assert "Hottest city: None (temp: None°C)" in text
    assert text.endswith("Average temperature: None°C | Average humidity: None%\n")


def test_mean_rounding_ties(spark):
    for temps, expected in [([0.1, 0.2], 0.1), ([0.2, 0.3], 0.2), ([0.3, 0.4], 0.3), ([0.4, 0.5], 0.5)]:
        docs = [payload(name=f"C{i}", temp=t) for i, t in enumerate(temps)]
        assert summary.daily_summary(_numeric(spark, docs)).first().avg_temp == expected


def test_partitioning_does_not_change_summary(spark, sf001):
    from meteospark.sources.tables import read_table

    raw = read_table(spark, sf001, "raw_responses")

    def run(parts):
        chain = landing.latest_payload_per_source(raw.repartition(parts))
        parsed = parsing.parse_payloads(parsing.judge_payloads(chain))
        numeric = observations.numeric_observations(observations.flatten_observations(parsed))
        return sorted(tuple(r) for r in summary.daily_summary(numeric).collect())

    assert run(1) == run(7)


def test_observation_date_is_separate_from_run_date(spark):
    docs = [payload(name="A", dt_=1704067199)]
    row = _numeric(spark, docs).first()
    assert str(row.date) == "2023-12-31" and row.run_date == dt.date(2024, 6, 16)


def test_narrow_latest_judging_equals_payload_path(spark, odd):
    from pyspark.sql import functions as F

    from meteospark.sources.tables import read_table

    raw = read_table(spark, odd, "raw_responses")
    # Same request, same instant, different bodies: the binary-greatest body must win.
    twins = raw.where(F.col("payload").isNotNull()).limit(5).withColumn("payload", F.concat("payload", F.lit(" ")))
    raw = raw.unionByName(twins)
    narrow = parsing.judge_latest(raw)
    exact = parsing.judge_payloads(landing.latest_payload_per_source(raw)).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))).select(*narrow.columns)
    assert narrow.exceptAll(exact).count() == 0 and exact.exceptAll(narrow).count() == 0
    assert narrow.count() == exact.count()


def test_ties_are_found_from_a_stored_flag(spark, monkeypatch):
    from meteospark import session

    stored, cut_lineage = [], session.cut_lineage
    monkeypatch.setattr(session, "cut_lineage", lambda df, label: stored.append(cut_lineage(df, label)) or stored[-1])
    same = {"run_id": 1, "seq": 1, "fetched_at": dt.datetime(2024, 6, 16, 6)}
    rows = [{"requested_city": "a", "payload": payload(name=n), **same} for n in "ACBB"] + [{"requested_city": "b", "payload": payload(name="B"), **same}] * 2
    assert {(r.requested_city, r.name) for r in parsing.judge_latest(raw_rows(spark, rows)).collect()} == {("a", "C"), ("b", "B")}
    ties = stored[0].where("tied")
    assert [r.source_key for r in ties.collect()] == ["a_weather"]
    assert "EqualTo(tied,true)" in ties._jdf.queryExecution().executedPlan().toString()


def test_empty_inputs_give_typed_empty_outputs(spark):
    rows = [{"requested_city": "A", "payload": None, "http_status": None, "error": "timeout"}]
    for raw in [raw_rows(spark, rows), raw_rows(spark, rows).where("1 = 0")]:
        judged = parsing.judge_latest(raw)
        numeric = observations.numeric_observations(observations.flatten_observations(parsing.parse_payloads(judged)))
        out = summary.daily_summary(numeric)
        assert out.count() == 0
        assert dict(out.dtypes)["avg_temp"] == "double" and dict(out.dtypes)["hottest_city"] == "string"
        assert summary.summary_text(numeric).count() == 0


def test_correlation_is_null_without_variance(spark):
    rows = [("still", 50, 10 + k) for k in range(10)] + [("clear", 50 + k, 0) for k in range(10)] + [("wet", 50 + k, 2 * k) for k in range(10)]
    found = climate.humidity_cloud_correlation(spark.createDataFrame(rows, "city string, humidity long, clouds long")).collect()
    assert {(r.city, r.pairs, r.correlation and round(r.correlation, 12)) for r in found} == {("still", 10, None), ("clear", 10, None), ("wet", 10, 1.0)}
