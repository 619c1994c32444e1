"""Data-health reports over the landed raw rows, the fetch runs and the watch list.

Where a report counts "identical rows once", it works on distinct landings: the narrow
columns plus a payload fingerprint, so the shuffle that removes repeats never carries the
payload bodies. Per-day totals and shares are joined from small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteospark.functions.jsonpayload import accept_repeated_members, parse_single_value, starts_as_object, top_level_fields
from meteospark.functions.text import request_url, source_key
from meteospark.operators.landing import distinct_landings, landing_multiplicity
from meteospark.operators.observations import utc_date

_MICROS = 1_000_000
LATE_AFTER_SECONDS = 3600
STALE_AFTER_SECONDS = 21600


def _micros_between(later: Column | str, earlier: Column | str) -> Column:
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.unix_micros(later) - F.unix_micros(earlier)


def _whole(micros: Column, unit_micros: int) -> Column:
    """Whole units of a microsecond span, truncated toward zero."""
    return F.when(micros.isNotNull(), (micros - micros % F.lit(unit_micros)) / F.lit(unit_micros)).cast("bigint")


def _failed(status: Column) -> Column:
    return status.isNull() | (status != F.lit(200))


def run_completion_status(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per fetch run: what it meant to request and what landed (identical rows once)."""
    landed = distinct_landings(raw).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count(F.when(F.col("http_status") == 200, True)).alias("ok_responses"),
        F.count(F.when(_failed(F.col("http_status")), True)).alias("failed_responses"),
    )
    joined = runs.join(landed, "run_id", "left")
    rows_landed = F.coalesce("rows_landed", F.lit(0)).cast("bigint")
    return joined.select(
        "run_id", "run_date", "status", "trigger", "cities_requested",
        rows_landed.alias("rows_landed"),
        F.coalesce("ok_responses", F.lit(0)).cast("bigint").alias("ok_responses"),
        F.coalesce("failed_responses", F.lit(0)).cast("bigint").alias("failed_responses"),
        _whole(_micros_between("finished_at", "started_at"), _MICROS).alias("duration_seconds"),
        ((rows_landed >= F.col("cities_requested")) & (F.col("status") == "succeeded")).alias("complete"),
    )


def status_breakdown_per_day(raw: DataFrame) -> DataFrame:
    """Distinct landed responses per run date and HTTP status, with each status' share."""
    counts = distinct_landings(raw).groupBy("run_date", "http_status").agg(F.count(F.lit(1)).alias("responses"))
    totals = counts.groupBy("run_date").agg(F.sum("responses").alias("total"))
    return counts.join(totals, "run_date").select(
        "run_date", "http_status", "responses", (F.col("responses") / F.col("total")).alias("share")
    )


def error_rate_per_source(raw: DataFrame) -> DataFrame:
    """Per source key over the whole span: requests, failures and the failure rate."""
    rows = distinct_landings(raw).withColumn("source_key", source_key("requested_city"))
    return rows.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(_failed(F.col("http_status")), True)).alias("failures"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).select(
        "source_key", "requests", "failures", (F.col("failures") / F.col("requests")).alias("failure_rate"),
        "first_fetched_at", "last_fetched_at",
    )


def unresolved_sources_per_day(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Keys fetched on a run date that produced no valid observation that day."""
    attempts = distinct_landings(raw).withColumn("source_key", source_key("requested_city")).groupBy(
        "run_date", "source_key"
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "seq", "run_id", "http_status"))["http_status"].alias("last_http_status"),
        F.max(F.col("payload_fp").isNotNull()).alias("any_payload"),
    )
    valid = parsed.select("run_date", "source_key")
    return attempts.join(valid, ["run_date", "source_key"], "left_anti").select(
        "run_date", "source_key", "attempts", "last_http_status",
        F.when(F.col("any_payload"), F.lit("rejected")).otherwise(F.lit("no_response")).alias("reason"),
    )


def stale_observations(parsed_with_fetch: DataFrame) -> DataFrame:
    """Kept observations more than six hours older than their fetch, or dated before
    their run date."""
    wide = lambda c: c.cast("decimal(20,0)")  # a time given in microseconds overflows a long
    age_micros = wide(F.unix_micros("fetched_at")) - wide(F.col("dt")) * F.lit(_MICROS)
    before = utc_date("dt") < F.col("run_date")
    rows = parsed_with_fetch.select(
        "run_date", "source_key", "dt", "fetched_at",
        F.try_subtract(F.unix_seconds("fetched_at"), F.col("dt")).alias("age_seconds"),
        before.alias("dated_before_run"),
        (age_micros > F.lit(STALE_AFTER_SECONDS * _MICROS)).alias("_old"),
    )
    return rows.where(F.col("_old") | F.col("dated_before_run")).drop("_old")


def _late(landed: Column, fetched: Column) -> Column:
    return _micros_between(landed, fetched) > F.lit(LATE_AFTER_SECONDS * _MICROS)


def late_landings(raw: DataFrame) -> DataFrame:
    """Per run date: distinct rows that landed over an hour after their fetch."""
    rows = distinct_landings(raw).where(_late(F.col("landed_at"), F.col("fetched_at")))
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        _whole(F.max(_micros_between("landed_at", "fetched_at")), _MICROS).alias("max_delay_seconds"),
        F.max("landed_at").alias("last_landed_at"),
    )


def exact_duplicate_landings(raw: DataFrame) -> DataFrame:
    """Per run date with repeats: all rows, distinct rows and their difference."""
    per_row = landing_multiplicity(raw)
    return per_row.groupBy("run_date").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        "run_date", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")
    ).where(F.col("repeated_rows") > 0)


# White space as Unicode defines it, plus the ASCII separators 0x1C-0x1F.
_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _collapse_spaces(text: Column) -> Column:
    trimmed = F.regexp_replace(text, f"^{_SPACE}+|{_SPACE}+$", "")
    return F.regexp_replace(trimmed, f"{_SPACE}+", " ")


def name_mismatch_report(kept_valid: DataFrame) -> DataFrame:
    """How requested names differ from the service's names, per distinct pair."""
    pairs = kept_valid.where(F.col("requested_city") != F.col("city")).groupBy("requested_city", "city").agg(
        F.count(F.lit(1)).alias("observations")
    )
    return pairs.select(
        "requested_city", "city", "observations",
        (F.lower("requested_city") == F.lower("city")).alias("case_only"),
        (_collapse_spaces(F.col("requested_city")) == _collapse_spaces(F.col("city"))).alias("space_only"),
    )


def schema_drift_fields(raw: DataFrame) -> DataFrame:
    """Per run date: which top-level fields parsed JSON objects carry, with which JSON type,
    over distinct landed rows."""
    accept_repeated_members(raw)
    doc = parse_single_value("payload")
    fields = F.when(starts_as_object("payload") & doc.isNotNull(), top_level_fields(doc))
    objects = distinct_landings(raw.where(F.col("payload").isNotNull()), fields.alias("fields")).where(
        F.col("fields").isNotNull()
    ).select("run_date", "fields")
    per_field = objects.select("run_date", F.explode(F.array_distinct("fields")).alias("f")).groupBy(
        "run_date", F.col("f.field").alias("field"), F.col("f.json_type").alias("json_type")
    ).agg(F.count(F.lit(1)).alias("documents"))
    totals = objects.groupBy("run_date").agg(F.count(F.lit(1)).alias("parsed"))
    return per_field.join(totals, "run_date").select(
        "run_date", "field", "json_type", "documents", (F.col("documents") / F.col("parsed")).alias("share")
    )


def normalize_raw_payloads(kept: DataFrame) -> DataFrame:
    """Each kept payload that parses as JSON, re-encoded compactly on one line."""
    accept_repeated_members(kept)
    doc = parse_single_value("payload")
    return kept.select("run_date", "source_key", F.to_json(doc).alias("compact_json")).where(
        F.col("compact_json").isNotNull()
    )


def daily_quality_scorecard(raw: DataFrame, kept: DataFrame, rejects: DataFrame) -> DataFrame:
    """One line per run date on landings, repeats, missing responses, rejects and late rows.
    ``kept`` holds one row per kept (run_date, source_key): the latest payloads, or their
    judged rows, which carry the same keys without the payload text."""
    per_row = landing_multiplicity(raw)
    landings = per_row.groupBy("run_date").agg(
        F.sum("copies").alias("landed_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("payload_fp").isNull(), True)).alias("no_response_rows"),
        F.count(F.when(_late(F.col("landed_at"), F.col("fetched_at")), True)).alias("late_rows"),
    )
    keys = per_row.select("run_date", source_key("requested_city").alias("k")).distinct().groupBy("run_date").agg(
        F.count(F.lit(1)).alias("source_keys")
    )
    kept_n = kept.groupBy("run_date").agg(F.count(F.lit(1)).alias("kept_rows"))
    rejected_n = rejects.groupBy("run_date").agg(F.count(F.lit(1)).alias("rejected_rows"))
    out = landings.join(keys, "run_date", "left").join(kept_n, "run_date", "left").join(rejected_n, "run_date", "left")
    kept_rows = F.coalesce("kept_rows", F.lit(0)).cast("bigint")
    rejected_rows = F.coalesce("rejected_rows", F.lit(0)).cast("bigint")
    return out.select(
        "run_date",
        F.col("landed_rows").cast("bigint").alias("landed_rows"),
        (F.col("landed_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("no_response_rows").cast("bigint").alias("no_response_rows"),
        F.col("source_keys").cast("bigint").alias("source_keys"),
        kept_rows.alias("kept_rows"),
        rejected_rows.alias("rejected_rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        ((kept_rows - rejected_rows) / F.col("source_keys")).alias("valid_share"),
    )


# Plausibility bounds: temperatures in °C, humidity and cloud cover in percent.
TEMPERATURE_BOUNDS = (-90.0, 60.0)
PERCENT_BOUNDS = (0, 100)


def reading_problems(temperature_bounds=TEMPERATURE_BOUNDS, percent_bounds=PERCENT_BOUNDS) -> Column:
    """What is implausible about an observation: measures outside their bounds, or temp_min above temp_max."""
    lo_t, hi_t = temperature_bounds
    lo_p, hi_p = percent_bounds

    def outside(c: str, lo, hi) -> Column:
        return F.when((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(c))

    checks = [outside(c, lo_t, hi_t) for c in ["temp", "feels_like", "temp_min", "temp_max"]]
    checks += [outside(c, lo_p, hi_p) for c in ["humidity", "clouds"]]
    checks.append(F.when(F.col("temp_min") > F.col("temp_max"), F.lit("min_above_max")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def implausible_readings(flat: DataFrame, temperature_bounds=TEMPERATURE_BOUNDS, percent_bounds=PERCENT_BOUNDS) -> DataFrame:
    """Kept observations with a measure outside its bounds or temp_min above temp_max."""
    problems = reading_problems(temperature_bounds, percent_bounds)
    return flat.select("run_date", "source_key", "city", "dt", problems.alias("problems")).where(F.size("problems") > 0)


def watchlist_source_collisions(cities: DataFrame) -> DataFrame:
    """Watch-list entries that share a raw file because their names differ only in case."""
    keyed = cities.select("city_id", "requested_city", source_key("requested_city").alias("source_key"))
    return keyed.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_list("city_id")).alias("city_ids"),
        F.array_sort(F.collect_set("requested_city")).alias("spellings"),
    ).where(F.col("entries") >= 2)


def watchlist_not_found_entries(cities: DataFrame, raw: DataFrame) -> DataFrame:
    """Watch-list entries whose every answered request (identical rows once) was a 404."""
    answered = distinct_landings(raw).where(F.col("http_status").isNotNull())
    per_key = answered.withColumn("source_key", source_key("requested_city")).groupBy("source_key").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("http_status") == 404, True)).alias("not_found"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).where(F.col("responses") == F.col("not_found"))
    keyed = cities.select("city_id", "requested_city", source_key("requested_city").alias("source_key"))
    return keyed.join(per_key, "source_key").select(
        "city_id", "requested_city", "source_key", "responses", "last_fetched_at"
    )


def request_urls(cities: DataFrame, base_url: str) -> DataFrame:
    """The request URL of every active watch-list city; no credential is part of it."""
    return cities.where(F.col("active")).select("city_id", "seq", request_url(base_url, "requested_city").alias("url"))


def failed_scheduled_runs_recovery(runs: DataFrame) -> DataFrame:
    """For each scheduled run that did not succeed: the earliest later successful run of
    the same run date (single-city polls ignored) and how many minutes later it started.

    A window per run date looks ahead strictly later in start time, so no pairs of runs
    are formed."""
    runs = runs.where(F.col("trigger") != "hub").withColumn("_t", F.unix_micros("started_at"))
    w = Window.partitionBy("run_date").orderBy("_t").rangeBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("status") == "succeeded", F.struct("_t", "run_id"))).over(w)
    looked = runs.withColumn("_next", nxt)
    failed = looked.where((F.col("trigger") == "schedule") & (F.col("status") != "succeeded"))
    return failed.select(
        "run_id", "run_date", "status",
        F.col("_next.run_id").alias("recovered_by"),
        _whole(F.col("_next._t") - F.col("_t"), 60 * _MICROS).alias("recovery_minutes"),
    )




def payload_size_profile(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run date: how many payloads landed and their UTF-8 sizes in bytes (smallest,
    median, 99th percentile, largest, total), to plan storage and spot oversized bodies.
    Percentiles come from a mergeable quantile summary with rank error 1 / ``accuracy``."""
    sizes = raw.where(F.col("payload").isNotNull()).select("run_date", F.octet_length("payload").alias("bytes"))
    q = F.percentile_approx("bytes", [0.5, 0.99], accuracy)
    return sizes.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.min("bytes").cast("bigint").alias("min_bytes"),
        q.alias("q"),
        F.max("bytes").cast("bigint").alias("max_bytes"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
    ).select(
        "run_date", "payloads", "min_bytes", F.col("q")[0].cast("bigint").alias("p50_bytes"),
        F.col("q")[1].cast("bigint").alias("p99_bytes"), "max_bytes", "total_bytes",
    )


def landing_delay_profile(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run date over distinct landed rows: seconds from fetch to landing at the median,
    90th and 99th percentile and at most, to watch the uploader's latency."""
    rows = distinct_landings(raw).select(
        "run_date", (_micros_between("landed_at", "fetched_at") / F.lit(float(_MICROS))).alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("run_date").agg(F.count(F.lit(1)).alias("landings"), q.alias("q"), F.max("delay").alias("max_delay")).select(
        "run_date", "landings", F.col("q")[0].alias("p50_delay_seconds"), F.col("q")[1].alias("p90_delay_seconds"),
        F.col("q")[2].alias("p99_delay_seconds"), F.col("max_delay").alias("max_delay_seconds"),
    )
