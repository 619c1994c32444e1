"""Multi-day observation history: every valid observation ever landed, the legacy
archive, and keyed merges (upserts) of both.

Merges are aggregates keyed by the table key whose value is the lexicographic maximum of
a struct that starts with the precedence fields. A maximum is idempotent and
order-independent, so merging the same input again, or in another order, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.operators.parsing import judge_payloads, spread_for_parsing

MEASURES = ["temp", "feels_like", "temp_min", "temp_max", "humidity", "clouds"]
HISTORY_COLUMNS = ["city", "dt"] + MEASURES
UNION_COLUMNS = ["run_date", "city", "dt"] + MEASURES + ["origin"]
RAW_ORIGIN = "raw"
ARCHIVE_ORIGIN = "archive"


def observation_history(raw: DataFrame) -> DataFrame:
    """Each distinct valid observation across all landed rows (not only the kept ones).

    Payloads are judged where they land, so only the eight narrow columns are shuffled to
    collapse repeated requests, reruns and repeated landings."""
    judged = judge_payloads(spread_for_parsing(raw.where(F.col("payload").isNotNull()).select("payload")))
    flat = judged.where(F.col("reason").isNull()).select(
        F.col("name").alias("city"), "dt",
        *[F.col(f"main.{m}").alias(m) for m in MEASURES[:5]],
        F.col("clouds.all").alias("clouds"),
    )
    return flat.select(*HISTORY_COLUMNS).distinct()


def archive_rows(archive: DataFrame) -> DataFrame:
    """The legacy archive in the current column layout: humidity truncated toward zero to
    bigint, no cloud cover."""
    return archive.select(
        "run_date", "city", "dt", "temp", "feels_like", "temp_min", "temp_max",
        F.col("humidity").try_cast("bigint").alias("humidity"),
        F.lit(None).cast("bigint").alias("clouds"),
        F.lit(ARCHIVE_ORIGIN).alias("origin"),
    )


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union matched by column name: duplicates are kept, columns missing from a frame
    are filled with nulls and differing numeric types are widened. Batches written by
    different exporters can be combined whatever their column order."""
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def union_with_archive(flat: DataFrame, archive: DataFrame) -> DataFrame:
    """Bag union of current flat observations and the archive, matched by column name."""
    current = flat.select(*[c for c in UNION_COLUMNS if c != "origin"], F.lit(RAW_ORIGIN).alias("origin"))
    return union_by_name([current, archive_rows(archive)]).select(*UNION_COLUMNS)


def merge_observation_history(rows: DataFrame) -> DataFrame:
    """One row per (city, dt): raw beats archive, then the greatest run_date, then the
    greatest measures in column order with nulls lowest."""
    precedence = F.struct(
        F.when(F.col("origin") == RAW_ORIGIN, 1).otherwise(0).alias("o"),
        "run_date", *MEASURES, "origin",
    )
    return rows.groupBy("city", "dt").agg(F.max(precedence).alias("w")).select(
        "w.run_date", "city", "dt", *[f"w.{m}" for m in MEASURES], "w.origin"
    )


CURRENT_COLUMNS = ["source_key", "run_date", "seq", "city", "dt"] + MEASURES


def current_conditions(flat: DataFrame) -> DataFrame:
    """The latest known conditions per source key: the greatest dt, then run_date, then
    seq."""
    latest = F.struct("dt", "run_date", "seq", "city", *MEASURES)
    return flat.groupBy("source_key").agg(F.max(latest).alias("w")).select(
        "source_key", "w.run_date", "w.seq", "w.city", "w.dt", *[f"w.{m}" for m in MEASURES]
    )
