"""What was known about each city at any time.

A landed observation counts from the moment it lands until one with a later observation time
lands. One source may hold a large share of all landings, so every step works on the landings of
one source and day, and on one row per source and day beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.text import source_key
from meteospark.operators.parsing import judge_payloads, spread_for_parsing
from meteospark.session import cut_lineage

VALUES = ["city", "dt", "temp", "humidity", "clouds"]
#: Of two observations the one that is greater in these, in this order, is the one to believe.
PRECEDENCE = ["dt", "fetched_at", "seq", "run_id", "payload"]
_REQUEST = ["source_key", "fetched_at", "seq", "run_id"]
COLUMNS = ["source_key", "landed_at", *PRECEDENCE, *[c for c in VALUES if c != "dt"]]


def landed_observations(raw: DataFrame) -> DataFrame:
    """The valid observations among landed rows, in ``COLUMNS``. ``payload`` is filled only for requests
    that landed with different readings, where its order decides; pass all landings of a request together."""
    landed = raw.where(F.col("payload").isNotNull()).withColumn("source_key", source_key("requested_city")).select(
        *_REQUEST, "landed_at", "payload")

    def observed(rows: DataFrame, payload: Column) -> DataFrame:
        return judge_payloads(rows).where("reason is null").select(
            *_REQUEST, "landed_at", "dt", payload.alias("payload"), F.col("name").alias("city"), "main.temp",
            "main.humidity", F.col("clouds.all").alias("clouds")).select(*COLUMNS)

    rows = cut_lineage(observed(spread_for_parsing(landed), F.lit(None).cast("string")), "landed-observations")
    reading = F.struct(*VALUES)
    unclear = rows.groupBy(*_REQUEST).agg(F.min(reading).alias("least"), F.max(reading).alias("most")).where(
        "not least <=> most").select(*_REQUEST)
    if unclear.isEmpty():
        return rows
    return rows.join(unclear, _REQUEST, "left_anti").select(*COLUMNS).unionByName(
        observed(landed.join(unclear, _REQUEST, "left_semi"), F.col("payload")))


def _day() -> Column:
    return F.floor(F.unix_micros("landed_at") / F.lit(86_400_000_000)).alias("day")


def advances(rows: DataFrame) -> DataFrame:
    """The rows that were believed from their landing on: those that precede all landed before. Taking the
    advances of advances and further rows gives the advances of all rows."""
    best = F.max(F.struct(*PRECEDENCE, *[c for c in VALUES if c != "dt"])).alias("best")
    instants = rows.groupBy("source_key", "landed_at").agg(best).withColumn("day", _day())
    days = instants.groupBy("source_key", "day").agg(F.max("best").alias("top")).select(
        "source_key", "day", F.max("top").over(Window.partitionBy("source_key").orderBy("day").rowsBetween(
            Window.unboundedPreceding, -1)).alias("before"))
    earlier = F.max("best").over(Window.partitionBy("source_key", "day").orderBy("landed_at").rowsBetween(
        Window.unboundedPreceding, -1))
    return instants.withColumn("earlier", earlier).join(days, ["source_key", "day"]).where(
        "coalesce(best > greatest(earlier, before), true)").select("source_key", "landed_at", "best.*").select(*COLUMNS)


def _beside(rows: DataFrame, value: str, step, edge, name: str) -> DataFrame:
    """Adds the ``value`` of the source's row before (``F.lag``) or after (``F.lead``) each row. ``edge`` picks
    the row of a day that its neighbouring day meets."""
    days = rows.groupBy("source_key", "day").agg(edge(value, "landed_at").alias("edge")).select(
        "source_key", "day", step("edge").over(Window.partitionBy("source_key").orderBy("day")).alias("other_day"))
    same_day = step(value).over(Window.partitionBy("source_key", "day").orderBy("landed_at"))
    return rows.withColumn(name, same_day).join(days, ["source_key", "day"]).withColumn(
        name, F.coalesce(name, "other_day")).drop("other_day")


def known_periods(believed: DataFrame) -> DataFrame:
    """The periods in which the known readings of a source stayed the same, from its ``advances``."""
    rows = believed.select("source_key", "landed_at", _day(), F.struct(*VALUES).alias("reading"))
    starts = _beside(rows, "reading", F.lag, F.max_by, "previous").where("not reading <=> previous").drop("previous")
    return _beside(starts, "landed_at", F.lead, F.min_by, "known_until").select(
        "source_key", F.col("landed_at").alias("known_from"), "known_until", "reading.*")
