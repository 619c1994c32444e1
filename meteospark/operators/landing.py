"""The landed raw responses: which payload each run date keeps per raw file.

Within a run date, every request for the same raw file (same source key) overwrites the
earlier one, so only the last landed payload of a key counts. That choice is an aggregate
keyed by (run_date, source_key) with a partial, map-side stage: a key that holds a large
share of all rows is collapsed inside each input split before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.text import source_key

KEPT_COLUMNS = [
    "run_date", "source_key", "requested_city", "object_key", "run_id", "seq",
    "http_status", "payload", "fetched_at",
]


def with_source_key(raw: DataFrame, city_col: str = "requested_city") -> DataFrame:
    """Add the raw-file key of each requested city."""
    return raw.withColumn("source_key", source_key(city_col))


def latest_payload_per_source(raw: DataFrame) -> DataFrame:
    """One row per (run_date, source_key): the landed row with a payload that was fetched
    last (ties: greatest seq, then run_id, then payload in binary order). Rows without a
    payload never replace anything; identical landings count once."""
    latest = F.max(
        F.struct("fetched_at", "seq", "run_id", "payload", "http_status", "object_key", "requested_city")
    )
    return (
        with_source_key(raw.where(F.col("payload").isNotNull()))
        .groupBy("run_date", "source_key")
        .agg(latest.alias("w"))
        .select(
            "run_date", "source_key", "w.requested_city", "w.object_key", "w.run_id", "w.seq",
            "w.http_status", "w.payload", "w.fetched_at",
        )
    )


# Every landed column except the payload body, which is compared by fingerprint.
NARROW_COLUMNS = [
    "run_id", "run_date", "seq", "requested_city", "object_key", "http_status", "error",
    "fetched_at", "landed_at",
]


def payload_fingerprint(payload: str = "payload"):
    """Length and two independent 64-bit hashes of the payload (null for no payload).

    Rows are repeats when every column is equal. Comparing bodies through this fingerprint
    keeps multi-kilobyte payloads out of the shuffle; rows that agree on every other column
    are landings of one request, so a mismatch would need two different bodies for the
    same request at the same microsecond that also collide in 128 hash bits."""
    p = F.col(payload)
    return F.when(
        p.isNotNull(),
        F.struct(
            F.length(p).alias("len"),
            F.xxhash64(p).alias("h1"),
            F.xxhash64(F.lit("meteospark"), p).alias("h2"),
        ),
    )


def fingerprinted(raw: DataFrame, *extra) -> DataFrame:
    """The narrow columns, the payload fingerprint and any ``extra`` columns of each row."""
    return raw.select(*NARROW_COLUMNS, payload_fingerprint().alias("payload_fp"), *extra)


def distinct_landings(raw: DataFrame, *extra) -> DataFrame:
    """One row per distinct landed row, without the payload body. ``extra`` columns must
    be functions of the row (they are part of the distinct key)."""
    return fingerprinted(raw, *extra).distinct()


def landing_multiplicity(raw: DataFrame) -> DataFrame:
    """Distinct landed rows with how many times each was landed (``copies``)."""
    keys = NARROW_COLUMNS + ["payload_fp"]
    return fingerprinted(raw).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
