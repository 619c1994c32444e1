"""Published outputs: partition replacement, exact texts and the resumable daily job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteospark.operators import landing
from meteospark.plans import daily_job, incremental
from meteospark.sinks import partitioned
from meteospark.sources.tables import read_table
from tests.builders import payload, raw_rows

D1, D2 = dt.date(2024, 6, 16), dt.date(2024, 6, 17)


def _summary_rows(df):
    columns = ["run_date", "hottest_city", "coldest_city", "most_humid_city", "cloudiest_city", "avg_temp", "avg_humidity"]
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_dynamic_overwrite_replaces_only_written_dates(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([(D1, "a"), (D2, "b")], "run_date date, v string")
    partitioned.write_parquet(first, path)
    partitioned.write_parquet(spark.createDataFrame([(D2, "c")], "run_date date, v string"), path)
    got = sorted((str(r.run_date), r.v) for r in partitioned.read_parquet(spark, path).collect())
    assert got == [("2024-06-16", "a"), ("2024-06-17", "c")]


def test_typed_nulls_survive(spark, scratch):
    path = f"{scratch}/s"
    df = spark.createDataFrame([(D1, None, None)], "run_date date, hottest_city string, avg_temp double")
    partitioned.write_parquet(df, path)
    back = partitioned.read_parquet(spark, path)
    assert dict(back.dtypes)["avg_temp"] == "double" and back.first().hottest_city is None


def test_text_has_exactly_one_final_newline(spark, scratch):
    path = f"{scratch}/text"
    df = spark.createDataFrame([(D1, "line one\n\nline two\n"), (D2, "solo\n")], "run_date date, text string")
    partitioned.write_texts(df, path, "text")
    got = {r.run_date: r.content for r in partitioned.read_texts(spark, path).collect()}
    assert got == {D1: "line one\n\nline two\n", D2: "solo\n"}


def test_raw_zone_is_verbatim_and_replaced_whole(spark, scratch):
    zone = f"{scratch}/zone"
    odd = '{\n  "name": "Caf\\u00e9",\n  "dt": 1\n'
    rows = [{"requested_city": "A", "payload": odd}, {"requested_city": "B", "payload": payload(name="B")},
            {"requested_city": "C", "payload": payload(name="C"), "run_date": D2}]
    partitioned.write_raw_zone(landing.latest_payload_per_source(raw_rows(spark, rows)), zone)
    again = [{"requested_city": "B", "payload": payload(name="B2")}]
    partitioned.write_raw_zone(landing.latest_payload_per_source(raw_rows(spark, again)), zone)
    got = {(r.run_date, r.object_key): r.payload for r in partitioned.read_raw_zone(spark, zone).collect()}
    assert set(got) == {(D1, "raw-data/16-06-2024/b_weather.json"), (D2, "raw-data/17-06-2024/c_weather.json")}
    partitioned.write_raw_zone(landing.latest_payload_per_source(raw_rows(spark, rows[:1])), zone)
    assert partitioned.read_raw_zone(spark, zone).where(F.col("run_date") == D1).first().payload == odd


@pytest.fixture(scope="module")
def raw001(spark, sf001):
    return read_table(spark, sf001, "raw_responses")


@pytest.fixture(scope="module")
def expected_summary(spark, raw001):
    from meteospark import jobs
    from tests.conftest import tables_root

    return _summary_rows(jobs.daily_summary(spark, f"{tables_root()}/sf0.01"))


def _published(spark, root):
    return daily_job.read_published(spark, root, daily_job.SUMMARY)


def test_daily_job_publishes_every_output(spark, raw001, expected_summary, scratch):
    root = f"{scratch}/job"
    daily_job.run_daily_job(raw001, root)
    assert _summary_rows(_published(spark, root)) == expected_summary
    texts = daily_job.read_published(spark, root, daily_job.TEXT)
    assert texts.count() == len(expected_summary)
    assert all(r.content.endswith("%\n") and not r.content.endswith("\n\n") for r in texts.collect())
    assert daily_job.read_published(spark, root, daily_job.HTML).count() >= len(expected_summary)
    before = _summary_rows(_published(spark, root))
    daily_job.run_daily_job(raw001, root, resume=False)
    assert _summary_rows(_published(spark, root)) == before


class _Stop(Exception):
    pass


def test_resume_after_stop_equals_one_run(spark, raw001, expected_summary, scratch):
    root = f"{scratch}/resume"

    def stop(_):
        raise _Stop()

    with pytest.raises(_Stop):
        daily_job.run_daily_job(raw001, root, days_per_batch=30, after_batch=stop)
    assert 0 < _published(spark, root).count() < len(expected_summary)
    written = daily_job.run_daily_job(raw001, root, days_per_batch=30)
    assert len(written) == len(expected_summary) - 30
    assert _summary_rows(_published(spark, root)) == expected_summary


def test_uncommitted_dates_stay_invisible(spark, raw001, scratch):
    root = f"{scratch}/uncommitted"
    outputs = daily_job.build_outputs(raw001.where(F.col("run_date") == dt.date(2025, 1, 5)))
    daily_job.publish(outputs, root, daily_job.new_attempt())
    assert _published(spark, root).count() == 0


def _everything(spark, root):
    """The published rows of each output."""
    return {name: sorted(map(str, daily_job.read_published(spark, root, name).collect()))
            for name in (daily_job.REJECTS, daily_job.DISPLAY, daily_job.SUMMARY, daily_job.TEXT, daily_job.HTML)}


def _day(spark, *bodies):
    return raw_rows(spark, [dict(run_date=D1, requested_city=f"City {i}", payload=b) for i, b in enumerate(bodies)])


def test_report_pages_read_the_stored_rows_once(spark):
    html = daily_job.build_outputs(_day(spark, payload(name="Salt"), payload(name=""), None, "not a document"))[daily_job.HTML]
    leaves = [line for line in html._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation" in line]
    assert sum("object_key" in line for line in leaves) == 1
    assert [(r.run_date, r.page) for r in html.collect()] == [(D1, 0)]


def test_a_rewrite_leaves_no_old_rows(spark, scratch):
    good, bad = payload(name="Salt"), "not a document"
    daily_job.run_daily_job(_day(spark, bad), scratch)
    rejected = _everything(spark, scratch)
    assert {name: len(rows) for name, rows in rejected.items()} == {
        daily_job.REJECTS: 1, daily_job.DISPLAY: 0, daily_job.SUMMARY: 0, daily_job.TEXT: 0, daily_job.HTML: 0}
    daily_job.run_daily_job(_day(spark, good), scratch, resume=False)
    assert {name: len(rows) for name, rows in _everything(spark, scratch).items()} == {
        daily_job.REJECTS: 0, daily_job.DISPLAY: 1, daily_job.SUMMARY: 1, daily_job.TEXT: 1, daily_job.HTML: 1}
    daily_job.run_daily_job(_day(spark, bad), scratch, resume=False)
    assert _everything(spark, scratch) == rejected


def test_a_stopped_rewrite_changes_nothing(spark, scratch, monkeypatch):
    daily_job.run_daily_job(_day(spark, payload(name="Old")), scratch)
    old = _everything(spark, scratch)
    write = daily_job.partitioned.write_texts

    def stop(rows, path, *rest):
        if path.endswith(daily_job.HTML):
            raise _Stop()
        write(rows, path, *rest)

    monkeypatch.setattr(daily_job.partitioned, "write_texts", stop)
    new = _day(spark, payload(name="New"))
    with pytest.raises(_Stop):
        daily_job.run_daily_job(new, scratch, resume=False)
    monkeypatch.undo()
    assert _everything(spark, scratch) == old
    daily_job.run_daily_job(new, scratch, resume=False)
    renewed = _everything(spark, scratch)
    assert all("Old" not in row for rows in renewed.values() for row in rows)
    assert "New" in renewed[daily_job.TEXT][0] and "New" in renewed[daily_job.HTML][0]


def test_range_run_leaves_other_dates(spark, raw001, expected_summary, scratch):
    root = f"{scratch}/range"
    daily_job.run_daily_job(raw001, root)
    lo, hi = dt.date(2025, 2, 1), dt.date(2025, 2, 3)
    changed = raw001.where(F.col("run_date").between(lo, hi)).where(F.col("seq") % 2 == 0)
    daily_job.run_daily_job(changed, root, lo, hi, resume=False)
    got = {r[0]: r for r in _summary_rows(_published(spark, root))}
    ref = {r[0]: r for r in expected_summary}
    assert all(got[d] == ref[d] for d in ref if not (lo <= d <= hi))
    assert any(got[d] != ref[d] for d in ref if lo <= d <= hi)


def test_incremental_refresh_equals_full_run(spark, raw001, expected_summary, scratch):
    root = f"{scratch}/incremental"
    span = raw001.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    step = (span.hi - span.lo) / 3
    touched = incremental.refresh_landed(raw001, root, span.lo + step)
    assert touched
    incremental.refresh_landed(raw001, root, span.lo + step * 2)
    incremental.refresh_landed(raw001, root, span.hi)
    assert incremental.landed_until(spark, root) == span.hi
    assert incremental.refresh_landed(raw001, root, span.hi) == []
    assert _summary_rows(_published(spark, root)) == expected_summary


def test_rewriting_a_date_replaces_all_its_files(spark, scratch):
    path = f"{scratch}/pages"
    first = spark.createDataFrame([(D1, "<p>1</p>\n"), (D1, "<p>2</p>\n"), (D2, "<p>x</p>\n")], "run_date date, html string")
    partitioned.write_texts(first, path, "html")
    partitioned.write_texts(spark.createDataFrame([(D1, "<p>only</p>\n")], "run_date date, html string"), path, "html")
    got = sorted((r.run_date, r.content) for r in partitioned.read_texts(spark, path).collect())
    assert got == [(D1, "<p>only</p>\n"), (D2, "<p>x</p>\n")]
