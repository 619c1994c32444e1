"""Multi-day climate analyses over the observation history.

Raw observations are first reduced to one row per (city, calendar day) with hash
aggregates; every window below runs over those daily rows, so a window partition holds at
most one row per day of one city, never the observations themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteospark.operators.observations import utc_date, utc_hour

#: Values with two decimals at most and below this are summed as whole hundredths.
_SMALL = 1e6
#: The others are summed as decimals of this type.
_WIDE = "decimal(38,18)"


def exact_avg(x: Column | str) -> Column:
    """Mean of the non-null values, whatever their order: the nearest double to the exact sum over
    the count. Usual readings have few decimals and are summed as whole hundredths; the rest are summed with
    18 decimals. A group with values beyond 1e20 has a floating-point average."""
    v = F.col(x) if isinstance(x, str) else x
    cents = F.round(v * F.lit(100.0))
    small = v.between(-_SMALL, _SMALL) & (cents / 100 == v)
    n, wide = F.count(v), F.when(~small, v.try_cast(_WIDE))
    total, rest = F.sum(F.when(small, cents.cast("long"))), F.try_sum(wide)
    fast = total / (n * F.lit(100.0))
    whole = F.coalesce(total, F.lit(0)).cast(_WIDE) / 100 + F.coalesce(rest, F.lit(0))
    slow = F.try_divide(whole.try_cast(_WIDE), n.cast("decimal(12,0)")).cast("double")
    others = n - F.count(F.when(small, True))
    held = (F.count(wide) == others) & rest.isNotNull()
    return F.when(n > 0, F.when((others == 0) & (F.abs(total) < 2**53), fast).when((others == 0) | held, slow).otherwise(F.avg(v)))


def city_daily_stats(history: DataFrame) -> DataFrame:
    """Per city and UTC day: observations, temperature count, extremes and means."""
    return history.groupBy("city", utc_date("dt").alias("date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count("temp").alias("temp_count"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        exact_avg("temp").alias("mean_temp"),
        exact_avg("humidity").alias("mean_humidity"),
    )


def monthly_city_climate(history: DataFrame) -> DataFrame:
    """Per city and UTC calendar month: mean temperature, humidity and cloud cover."""
    return history.groupBy("city", F.trunc(utc_date("dt"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("observations"),
        exact_avg("temp").alias("mean_temp"),
        exact_avg("humidity").alias("mean_humidity"),
        exact_avg("clouds").alias("mean_clouds"),
    )


def _days(col: str = "date") -> Column:
    return F.unix_date(F.col(col))


def _with_mean(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("mean_temp").isNotNull())


def rolling_7day_mean_temp(daily: DataFrame) -> DataFrame:
    """Per city and day with data: the mean of daily means over the trailing seven days."""
    w = Window.partitionBy("city").orderBy(_days()).rangeBetween(-6, 0)
    return _with_mean(daily).select(
        "city", "date",
        F.count("mean_temp").over(w).cast("int").alias("days_in_window"),
        F.avg("mean_temp").over(w).alias("rolling_mean_temp"),
    )


def day_over_day_change(daily: DataFrame) -> DataFrame:
    """Per city and day: change of the daily mean since the city's previous day with data."""
    w = Window.partitionBy("city").orderBy("date")
    rows = _with_mean(daily).select(
        "city", "date", "mean_temp",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("mean_temp").over(w).alias("prev_mean"),
    )
    return rows.select(
        "city", "date", "prev_date",
        F.date_diff("date", "prev_date").cast("int").alias("gap_days"),
        (F.col("mean_temp") - F.col("prev_mean")).alias("change"),
    )


def temperature_anomalies(daily: DataFrame, threshold: float = 3.0, min_days: int = 5) -> DataFrame:
    """City-days whose mean lies ``threshold`` or more population standard deviations from
    the city's mean of daily means (cities with at least ``min_days`` days)."""
    w = Window.partitionBy("city")
    rows = _with_mean(daily).select(
        "city", "date", "mean_temp",
        F.count("mean_temp").over(w).alias("n"),
        F.avg("mean_temp").over(w).alias("mu"),
        F.stddev_pop("mean_temp").over(w).alias("sigma"),
    )
    z = (F.col("mean_temp") - F.col("mu")) / F.col("sigma")
    return rows.where((F.col("n") >= min_days) & (F.col("sigma") > 0)).select(
        "city", "date", "mean_temp", z.alias("z")
    ).where(F.abs("z") >= threshold)


def warm_streaks(daily: DataFrame, warm_from: float = 25.0, min_days: int = 3) -> DataFrame:
    """Per city: maximal runs of consecutive days whose highest temperature reached
    ``warm_from``, kept when at least ``min_days`` long (gaps-and-islands)."""
    warm = daily.where(F.col("max_temp") >= warm_from).select("city", "date", "max_temp")
    w = Window.partitionBy("city").orderBy("date")
    islands = warm.withColumn("_island", _days() - F.row_number().over(w))
    return islands.groupBy("city", "_island").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max("max_temp").alias("peak_temp"),
    ).where(F.col("days") >= min_days).drop("_island")


def hourly_profile(history: DataFrame) -> DataFrame:
    """Per city and UTC hour of day: observations and mean temperature. A hash aggregate
    with a map-side partial stage, so a city holding a large share of rows is collapsed
    before the shuffle."""
    return history.groupBy("city", utc_hour("dt").alias("hour")).agg(
        F.count(F.lit(1)).alias("observations"), exact_avg("temp").alias("mean_temp")
    )


def humidity_cloud_correlation(history: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Per city with at least ``min_pairs`` complete pairs: Pearson correlation of humidity
    and cloud cover; null when either has no variance."""
    pairs = history.where(F.col("humidity").isNotNull() & F.col("clouds").isNotNull())
    h, c = F.col("humidity").cast("double"), F.col("clouds").cast("double")
    groups = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop(h, c).alias("_hc"),
        F.var_pop(h).alias("_vh"),
        F.var_pop(c).alias("_vc"),
    ).where(F.col("pairs") >= min_pairs)
    # F.corr fails for a city without variance, so the coefficient is put together here.
    r = F.col("_hc") / (F.sqrt("_vh") * F.sqrt("_vc"))
    return groups.select("city", "pairs", F.when((F.col("_vh") > 0) & (F.col("_vc") > 0), r).alias("correlation"))


def fill_missing_city_days(daily: DataFrame) -> DataFrame:
    """Every day from a city's first to last day with data; gaps are filled by linear
    interpolation between the neighbouring days with data. Each data day expands to itself
    and the gap after it, so output rows are generated in parallel per city-day."""
    w = Window.partitionBy("city").orderBy("date")
    known = _with_mean(daily).select(
        "city", "date", "mean_temp",
        F.lead("date").over(w).alias("_next_date"),
        F.lead("mean_temp").over(w).alias("_next_mean"),
    )
    span = F.coalesce(F.date_diff("_next_date", "date"), F.lit(1))
    expanded = known.select(
        "city", "date", "mean_temp", "_next_mean", span.alias("_span"),
        F.explode(F.sequence(F.lit(0), span - 1)).alias("_k"),
    )
    value = F.when(F.col("_k") == 0, F.col("mean_temp")).otherwise(
        F.col("mean_temp") + (F.col("_next_mean") - F.col("mean_temp")) * F.col("_k") / F.col("_span")
    )
    return expanded.select(
        "city", F.date_add("date", F.col("_k")).alias("date"), value.alias("mean_temp"), (F.col("_k") > 0).alias("filled")
    )


def archive_overlap_differences(archive: DataFrame, history: DataFrame) -> DataFrame:
    """Where the legacy archive and the observation history cover the same city and day:
    both daily mean temperatures and their difference."""
    archive_daily = archive.distinct().groupBy("city", utc_date("dt").alias("date")).agg(
        exact_avg("temp").alias("archive_mean")
    )
    raw_daily = history.groupBy("city", utc_date("dt").alias("date")).agg(exact_avg("temp").alias("raw_mean"))
    return archive_daily.join(raw_daily, ["city", "date"]).where(
        F.col("archive_mean").isNotNull() & F.col("raw_mean").isNotNull()
    ).select("city", "date", "archive_mean", "raw_mean", (F.col("raw_mean") - F.col("archive_mean")).alias("difference"))
