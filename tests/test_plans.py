"""Physical plans of the flagship queries: one scan, pruned columns, no Python in the
hot path, and each payload parsed once."""

from __future__ import annotations

from meteospark import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_daily_summary_plan(spark, sf001):
    df = jobs.daily_summary(spark, sf001)
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "parseJson" not in _optimized(df)  # payloads were judged before the lineage cut


def test_judging_parses_each_payload_once(spark, sf001):
    from meteospark.operators import parsing

    raw = jobs.raw_responses(spark, sf001)
    judged = parsing.judge_payloads(raw.select("run_date", "payload"))
    downstream = judged.where("reason is null").where("main.temp is not null").select("name", "main.temp")
    assert _optimized(downstream).count("parseJson") == 1


def _read_schemas(df) -> list[str]:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("FileScan parquet [")[1].split("]")[0] for line in plan.splitlines() if "FileScan parquet [" in line]


def test_scans_read_only_needed_columns(spark, sf001):
    schemas = _read_schemas(jobs.latest_payload_per_source(spark, sf001))
    raw_scans = [s for s in schemas if "payload" in s]
    assert raw_scans and all("landed_at" not in s and "error" not in s for s in raw_scans)
    watch = _read_schemas(jobs.watchlist_source_collisions(spark, sf001))
    assert watch and all("added_at" not in s and "country_code" not in s for s in watch)


def test_hot_keys_are_pre_aggregated(spark, sf001):
    plan = _plan(jobs.hourly_profile(spark, sf001))
    assert "partial_count" in plan or "partial_sum" in plan
