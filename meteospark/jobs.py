"""Ready-to-run jobs over a folder of the collector's tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``raw_responses.parquet``, ``watch_cities.parquet`` ...) and returns a DataFrame. Jobs
that publish files write them to a fresh folder under the session's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteospark.operators import (
    alerts,
    aliases,
    almanac,
    climate,
    corrections,
    coverage,
    forecast,
    health,
    history,
    known,
    landing,
    learning,
    nearest,
    observations,
    parsing,
    report,
    report_files,
    sketches,
    suggestions,
    summary,
)
from meteospark import session
from meteospark.plans import backfill, daily_job, incremental, keyed_table
from meteospark.sinks import partitioned
from meteospark.sources import raw_zone
from meteospark.sources.tables import read_table, table_path

# Base address used when request URLs are built without a configured service.
DEFAULT_BASE_URL = "https://weather.example"


def raw_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_responses")


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.latest_payload_per_source(raw_responses(spark, tables_dir))


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.judge_latest(raw_responses(spark, tables_dir))


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations.flatten_observations(parsing.parse_payloads(_judged(spark, tables_dir)))


def _numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations.numeric_observations(_flat(spark, tables_dir))


def _display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations.display_table(_numeric(spark, tables_dir))


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.observation_history(raw_responses(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.city_daily_stats(_history(spark, tables_dir))


# ---- the daily chain ------------------------------------------------------------------

def latest_payload_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _kept(spark, tables_dir)


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.parse_payloads(_judged(spark, tables_dir))


def reject_bad_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsing.reject_bad_payloads(_judged(spark, tables_dir))


def flatten_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flat(spark, tables_dir)


def numeric_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _numeric(spark, tables_dir)


def display_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _display(spark, tables_dir)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.daily_summary(_numeric(spark, tables_dir))


def daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.daily_averages(_numeric(spark, tables_dir))


def hottest_city_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.hottest_city_per_day(_numeric(spark, tables_dir))


def coldest_city_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.coldest_city_per_day(_numeric(spark, tables_dir))


def most_humid_city_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.most_humid_city_per_day(_numeric(spark, tables_dir))


def cloudiest_city_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.cloudiest_city_per_day(_numeric(spark, tables_dir))


def summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.summary_text(_numeric(spark, tables_dir))


def three_hottest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.three_hottest_per_day(_numeric(spark, tables_dir))


def winner_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.winner_day_counts(daily_summary(spark, tables_dir))


# ---- report and filter ----------------------------------------------------------------

def city_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.city_options(_display(spark, tables_dir))


def distinct_cities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.distinct_cities_per_day(_display(spark, tables_dir))


def filter_city_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.filter_city_views(read_table(spark, tables_dir, "view_choices"), _display(spark, tables_dir))


def report_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    numeric = _numeric(spark, tables_dir)
    return report.report_html(observations.display_table(numeric), summary.summary_text(numeric))


# ---- history and archive --------------------------------------------------------------

def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, tables_dir)


def union_with_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.union_with_archive(_flat(spark, tables_dir), read_table(spark, tables_dir, "flat_archive"))


def archive_overlap_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.archive_overlap_differences(read_table(spark, tables_dir, "flat_archive"), _history(spark, tables_dir))


# ---- data health ----------------------------------------------------------------------

def run_completion_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.run_completion_status(read_table(spark, tables_dir, "fetch_runs"), raw_responses(spark, tables_dir))


def status_breakdown_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.status_breakdown_per_day(raw_responses(spark, tables_dir))


def error_rate_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.error_rate_per_source(raw_responses(spark, tables_dir))


def unresolved_sources_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.unresolved_sources_per_day(raw_responses(spark, tables_dir), parse_payloads(spark, tables_dir))


def stale_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged(spark, tables_dir)
    return health.stale_observations(judged.where(F.col("reason").isNull()))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.late_landings(raw_responses(spark, tables_dir))


def exact_duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.exact_duplicate_landings(raw_responses(spark, tables_dir))


def name_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged(spark, tables_dir)
    valid = judged.where(F.col("reason").isNull()).select("requested_city", F.col("name").alias("city"))
    return health.name_mismatch_report(valid)


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.schema_drift_fields(raw_responses(spark, tables_dir))


def normalize_raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.normalize_raw_payloads(_kept(spark, tables_dir))


def daily_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = _judged(spark, tables_dir)
    return health.daily_quality_scorecard(raw_responses(spark, tables_dir), judged, parsing.reject_bad_payloads(judged))


def implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.implausible_readings(_flat(spark, tables_dir))


def watchlist_source_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.watchlist_source_collisions(read_table(spark, tables_dir, "watch_cities"))


def watchlist_not_found_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.watchlist_not_found_entries(read_table(spark, tables_dir, "watch_cities"), raw_responses(spark, tables_dir))


def watchlist_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, how much of the watch list was active and how much of that was observed."""
    return coverage.watchlist_daily_coverage(
        read_table(spark, tables_dir, "watch_cities"), spark.read.parquet(table_path(tables_dir, "watch_changes")),
        raw_responses(spark, tables_dir), parse_payloads(spark, tables_dir))


def request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.request_urls(read_table(spark, tables_dir, "watch_cities"), DEFAULT_BASE_URL)


def failed_scheduled_runs_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.failed_scheduled_runs_recovery(read_table(spark, tables_dir, "fetch_runs"))


# ---- climate --------------------------------------------------------------------------

def city_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily(spark, tables_dir)


def monthly_city_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.monthly_city_climate(_history(spark, tables_dir))


def rolling_7day_mean_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.rolling_7day_mean_temp(_daily(spark, tables_dir))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.day_over_day_change(_daily(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.temperature_anomalies(_daily(spark, tables_dir))


def warm_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.warm_streaks(_daily(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.hourly_profile(_history(spark, tables_dir))


def humidity_cloud_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.humidity_cloud_correlation(_history(spark, tables_dir))


def fill_missing_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.fill_missing_city_days(_daily(spark, tables_dir))


# ---- estimates and samples ------------------------------------------------------------

def approx_distinct_cities_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_cities_per_day(raw_responses(spark, tables_dir))


def approx_temp_quantiles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_temp_quantiles_per_day(_numeric(spark, tables_dir))


def heavy_hitter_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_sources(raw_responses(spark, tables_dir))


def sample_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.bernoulli_sample(_history(spark, tables_dir), 0.01, seed=42)


# ---- published outputs ----------------------------------------------------------------
# These jobs write to a fresh folder under the session's checkpoint folder and return the
# rows read back from storage.

def _out(spark: SparkSession, label: str) -> str:
    return session.fresh_folder(spark, label)


def sink_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = _out(spark, "raw-zone")
    partitioned.write_raw_zone(_kept(spark, tables_dir), zone)
    return partitioned.read_raw_zone(spark, zone)


def scan_run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_zone.scan_run_manifest(raw_responses(spark, tables_dir))


def write_display_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _out(spark, "display")
    partitioned.write_parquet(_display(spark, tables_dir), path)
    return partitioned.read_parquet(spark, path).select(*observations.DISPLAY_COLUMNS)


def write_summary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _out(spark, "summary")
    partitioned.write_parquet(daily_summary(spark, tables_dir), path)
    return partitioned.read_parquet(spark, path, daily_job.SUMMARY_SCHEMA).select(*summary.SUMMARY_COLUMNS)


def write_summary_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _out(spark, "summary-text")
    partitioned.write_texts(summary_text(spark, tables_dir), path, "text")
    return partitioned.read_texts(spark, path)


def write_report_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = _out(spark, "report-html")
    partitioned.write_texts(report_html(spark, tables_dir), path, "html")
    stored = partitioned.read_texts(spark, path)
    return stored.select("run_date", report.page_of(F.col("content")).alias("page"), "content")


def published_summary(spark: SparkSession, root: str) -> DataFrame:
    return daily_job.read_published(spark, root, daily_job.SUMMARY).select(
        *summary.SUMMARY_COLUMNS
    )


def daily_weather_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole daily job over every run date; returns the published summary."""
    root = _out(spark, "daily-run")
    daily_job.run_daily_job(raw_responses(spark, tables_dir), root)
    return published_summary(spark, root)


# The backfill window rehearsed by ``process_run_date_range``.
BACKFILL_FROM = dt.date(2025, 2, 1)
BACKFILL_TO = dt.date(2025, 2, 28)


def process_run_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A backfill of one window of run dates into outputs that already hold other dates:
    only the window's dates are read and rewritten; the summary rows of the window are
    returned."""
    root = _out(spark, "backfill")
    raw = raw_responses(spark, tables_dir)
    daily_job.run_daily_job(raw.where(F.col("run_date") < F.lit(BACKFILL_FROM)), root)
    daily_job.run_daily_job(raw, root, BACKFILL_FROM, BACKFILL_TO, resume=False)
    return published_summary(spark, root).where(F.col("run_date").between(BACKFILL_FROM, BACKFILL_TO))


class _Interrupted(Exception):
    pass


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A restart drill: the daily job is interrupted after its first batch of run dates and
    started again on the same input; the restart skips the committed dates and finishes the
    rest. Returns the published summary after the restart."""
    root = _out(spark, "resume")
    raw = raw_responses(spark, tables_dir)

    def interrupt(_batch):
        raise _Interrupted()

    try:
        daily_job.run_daily_job(raw, root, days_per_batch=20, after_batch=interrupt)
    except _Interrupted:
        pass
    daily_job.run_daily_job(raw, root, days_per_batch=20)
    return published_summary(spark, root)


def incremental_landing_refresh(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Outputs refreshed as rows land: the landing span is cut into ``batches`` batches by
    landed_at and each refresh republishes only the run dates its batch touched."""
    root = _out(spark, "incremental")
    raw = raw_responses(spark, tables_dir)
    span = raw.agg(F.min("landed_at").alias("lo"), F.max("landed_at").alias("hi")).first()
    if span.lo is not None:
        step = (span.hi - span.lo) / batches
        for i in range(1, batches + 1):
            incremental.refresh_landed(raw, root, span.hi if i == batches else span.lo + step * i)
    return published_summary(spark, root)


def merge_observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the archive, then the current observations, into a history table keyed by
    (city, dt); the current observations are merged a second time to show that a repeated
    merge leaves the table unchanged."""
    table = _out(spark, "history")
    rows = union_with_archive(spark, tables_dir)
    archive_part = rows.where(F.col("origin") == history.ARCHIVE_ORIGIN)
    raw_part = rows.where(F.col("origin") == history.RAW_ORIGIN)
    merge = lambda part: keyed_table.merge(table, part, ["city", "dt"], history.merge_observation_history)
    merge(archive_part)
    merge(raw_part)
    return merge(raw_part).select(*history.UNION_COLUMNS)


def current_conditions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain latest conditions per source key: merged month by month of run dates, then
    the last month again to show that a repeated merge changes nothing."""
    table = _out(spark, "current-conditions")
    flat = _flat(spark, tables_dir).select(*history.CURRENT_COLUMNS)
    month = F.trunc("run_date", "month")
    months = sorted(r.m for r in flat.select(month.alias("m")).distinct().collect())
    result = None
    for m in months + months[-1:]:
        result = keyed_table.merge(table, flat.where(month == F.lit(m)), ["source_key"], history.current_conditions)
    if result is None:
        return spark.createDataFrame([], flat.schema)
    return result.select(*history.CURRENT_COLUMNS)


# ---- graphs and learning --------------------------------------------------------------

def alias_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aliases.alias_components(_flat(spark, tables_dir))


def city_alias_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aliases.city_alias_resolution(raw_responses(spark, tables_dir), _flat(spark, tables_dir))


def climate_clusters_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    plausible = _history(spark, tables_dir).where(F.size(health.reading_problems()) == 0)
    return learning.climate_clusters(climate.monthly_city_climate(plausible))


def condition_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.condition_classifier(raw_responses(spark, tables_dir))


# ---- storage and latency profiles -----------------------------------------------------

def payload_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.payload_size_profile(raw_responses(spark, tables_dir))


def landing_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.landing_delay_profile(raw_responses(spark, tables_dir))


# ---- warnings, estimates and forecasts ------------------------------------------------

def warning_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when official warnings were in force, per city and kind."""
    return alerts.warning_periods(raw_responses(spark, tables_dir))


def estimate_missing_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each city that could not be read on a day, the temperature of the nearest city that could."""
    raw = raw_responses(spark, tables_dir)
    kept = session.cut_lineage(_kept(spark, tables_dir), "kept")
    parsed = session.cut_lineage(parsing.parse_payloads(parsing.judge_payloads(kept)), "parsed")
    valid = kept.join(parsed.select("run_date", "source_key"), ["run_date", "source_key"], "left_semi")
    numeric = observations.numeric_observations(observations.flatten_observations(parsed))
    return nearest.estimate_missing_cities(
        health.unresolved_sources_per_day(raw, parsed), session.cut_lineage(nearest.document_places(valid), "places"), numeric)


#: Forecasts are given from this day on; the days before only teach.
FORECAST_FROM = dt.date(2025, 3, 1)


def next_day_temp_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's daily mean temperature as forecast from the days before."""
    return forecast.next_day_forecast(_history(spark, tables_dir), FORECAST_FROM)


def filterable_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes all daily reports as files with a working city filter; returns the index of cities."""
    numeric = session.cut_lineage(_numeric(spark, tables_dir), "numeric")
    return report_files.publish_report(observations.display_table(numeric), summary.summary_text(numeric), _out(spark, "report"))


def backfill_archive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the daily job's outputs, then summaries of the days that only the archive covers;
    returns the summaries of all days."""
    root = _out(spark, "all-days")
    daily_job.run_daily_job(raw_responses(spark, tables_dir), root)
    backfill.backfill_archive_days(read_table(spark, tables_dir, "flat_archive"), root)
    return backfill.read_all_days(spark, root, daily_job.SUMMARY).select(*summary.SUMMARY_COLUMNS, "origin")


# ---- what was known when, and what the daily tables leave out ---------------------------

def conditions_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known about each requested city at any time. The stored record takes up the history first
    and then the last week's landings."""
    table = _out(spark, "known-conditions")
    rows = session.cut_lineage(known.landed_observations(raw_responses(spark, tables_dir)), "landed-observations")
    latest = rows.agg(F.max("landed_at")).first()[0] or dt.datetime.now()
    recent = F.col("landed_at") >= F.lit(latest - dt.timedelta(days=7))
    keyed_table.merge(table, rows.where(~recent), ["source_key"], known.advances)
    return known.known_periods(keyed_table.merge(table, rows.where(recent), ["source_key"], known.advances))


def summary_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of published summaries that late responses changed."""
    return corrections.summary_corrections(raw_responses(spark, tables_dir))


def city_almanac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind, pressure, visibility and weather per city and local day."""
    return almanac.city_almanac(raw_responses(spark, tables_dir))


def suggest_meant_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city that was probably meant by watch-list entries never found and filter choices that match none."""
    typed = watchlist_not_found_entries(spark, tables_dir).select(F.col("requested_city").alias("text")).union(
        read_table(spark, tables_dir, "view_choices").select("choice"))
    return suggestions.suggest_cities(typed, _history(spark, tables_dir))
