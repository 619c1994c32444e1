"""Cheap estimates at any scale: distinct counts, quantiles, dominant keys, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.functions.text import source_key


def approx_distinct_cities_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct requested city names per run date. Sketches
    merge map-side, so only one small sketch per day and task is shuffled."""
    return raw.groupBy("run_date").agg(
        F.approx_count_distinct("requested_city", rsd).cast("double").alias("distinct_requested_estimate")
    )


def approx_temp_quantiles_per_day(numeric: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of the rounded temperature per run date from a
    mergeable quantile summary (rank error at most 1 / ``accuracy``), with the exact count."""
    q = F.percentile_approx("temp", [0.5, 0.9, 0.99], accuracy)
    return numeric.where(F.col("temp").isNotNull()).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("run_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_sources(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Source keys holding at least ``min_share`` of all landed rows, with their row counts.

    Counting per key is a hash aggregate whose partial stage collapses every key inside
    each task, so the shuffle carries one row per key and task; the counts are exact, which
    is within any error allowance. The total is a scalar subquery, not a join."""
    counts = raw.select(source_key("requested_city").alias("source_key")).groupBy("source_key").agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = raw.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("rows") >= F.lit(min_share) * total).select(
        "source_key", F.col("rows").cast("double").alias("estimated_rows")
    )


def bernoulli_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a seeded hash of the row's own values, so the same seed selects the same
    rows however the input is partitioned or ordered."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return df.where(draw < F.lit(fraction))
