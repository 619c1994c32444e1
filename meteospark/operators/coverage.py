"""How much of the watch list is active on a day, and how much of that is observed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.text import source_key


def _utc_date(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def watchlist_daily_coverage(cities: DataFrame, changes: DataFrame, raw: DataFrame, observed: DataFrame) -> DataFrame:
    """Per run date of ``raw``: listed entries, active entries, active entries whose source key is
    in ``observed`` on that date, and the two shares (null without entries to divide by).

    An entry is listed from the day it was added and active after a change that says so, up to
    the day of the next change; of changes at the same time the greatest id holds. Each period of
    activity is spread over its days, so entries and days meet without comparing all of them.
    """
    days = raw.where("run_date is not null").select("run_date").distinct()
    first_day, last_day = map(F.lit, days.agg(F.min("run_date"), F.max("run_date")).first())
    order = Window.partitionBy("city_id").orderBy("changed_at", "change_id")
    periods = changes.where("changed_at is not null").select(
        "city_id", "active", _utc_date(F.col("changed_at")).alias("since"),
        F.date_sub(_utc_date(F.lead("changed_at").over(order)), 1).alias("until")).where("active").drop("active")
    listed = cities.where("added_at is not null").select(
        "city_id", source_key("requested_city").alias("source_key"), _utc_date(F.col("added_at")).alias("added"))
    active = listed.join(periods, "city_id").select(
        "source_key", F.greatest("since", "added", first_day).alias("since"), F.least("until", last_day).alias("until")).where(
        "since <= until").select("source_key", F.explode(F.sequence("since", "until")).alias("run_date"))
    per_key = active.groupBy("run_date", "source_key").agg(F.count("*").alias("entries"))
    seen = observed.select("run_date", "source_key").distinct().withColumn("seen", F.lit(True))
    per_day = per_key.join(seen, ["run_date", "source_key"], "left").groupBy("run_date").agg(
        F.sum("entries").alias("active_entries"), F.sum(F.when(F.col("seen"), F.col("entries"))).alias("covered_entries"))

    # Running total over calendar days, of which there are few.
    added = listed.groupBy(F.col("added").alias("run_date")).agg(F.count("*").alias("n"))
    totals = added.join(days.withColumn("asked", F.lit(True)), "run_date", "full").withColumn(
        "listed_entries", F.coalesce(F.sum("n").over(Window.orderBy("run_date")), F.lit(0))).where("asked")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return totals.join(per_day, "run_date", "left").select(
        "run_date", "listed_entries", zero("active_entries"), zero("covered_entries")).select(
        "run_date", "listed_entries", "active_entries",
        F.try_divide("active_entries", "listed_entries").alias("active_share"), "covered_entries",
        F.try_divide("covered_entries", "active_entries").alias("coverage"))
