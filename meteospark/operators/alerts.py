"""Periods of official weather warnings, from the alerts that observation documents carry.

Overlapping and touching intervals are joined by a running maximum of their ends. The running
maximum is computed within weeks and carried from week to week, so a long series of warnings of one
city is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteospark.functions.jsonpayload import field, is_integer_type, is_string_type, parse_wrapped, type_name, unwrap_single_value
from meteospark.operators.parsing import judge_payloads, spread_for_parsing
from meteospark.session import cut_lineage

WEEK_SECONDS = 7 * 86400


def landed_alerts(raw: DataFrame) -> DataFrame:
    """``(city, event, start, end)``: each different alert of all valid documents ever landed.

    An alert has a string ``event`` and whole epoch seconds ``start`` and ``end`` in order; anything
    else in the document's ``alerts`` is ignored."""
    # A member name may be written with escapes; only documents with neither have no alerts.
    may_warn = F.col("payload").contains("alerts") | F.col("payload").contains("\\u")
    valid = judge_payloads(spread_for_parsing(raw.where(may_warn).select("payload"))).where("reason is null")
    docs = valid.select("name", parse_wrapped("payload").alias("w")).select("name", unwrap_single_value(F.col("w")).alias("doc"))
    alert = docs.select("name", F.explode(F.try_variant_get("doc", "$.alerts", "array<variant>")).alias("alert"))
    members = alert.select("name", *[field(F.col("alert"), f"$.{m}").alias(m) for m in ("event", "start", "end")])
    typed = members.where(is_string_type(type_name(F.col("event"))) & is_integer_type(type_name(F.col("start"))) & is_integer_type(type_name(F.col("end"))))
    return typed.select(
        F.col("name").alias("city"), F.try_variant_get("event", "$", "string").alias("event"),
        *[F.try_variant_get(m, "$", "bigint").alias(m) for m in ("start", "end")]).where(F.col("start") <= F.col("end")).distinct()


def merge_periods(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, period_start, period_end, alerts)`` from different rows ``(keys, start, end)``: intervals that
    overlap or touch, also through a chain of others, become one period; ``alerts`` counts them."""
    stored = cut_lineage(intervals.withColumn("week", F.floor(F.col("start") / float(WEEK_SECONDS))), "intervals")
    week = Window.partitionBy(*keys, "week").orderBy("start", "end")
    earlier_weeks = Window.partitionBy(*keys).orderBy("week").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, value: str, name: str) -> DataFrame:
        """The greatest ``value`` of all earlier weeks, for every week with rows."""
        return rows.groupBy(*keys, "week").agg(F.max(value).alias("most")).select(
            *keys, "week", F.max("most").over(earlier_weeks).alias(name))

    reached = F.greatest(F.max("end").over(week.rowsBetween(Window.unboundedPreceding, -1)), F.col("end_before"))
    opened = stored.join(carried(stored, "end", "end_before"), [*keys, "week"]).withColumn("reached", reached).withColumn(
        "opens", F.when(F.coalesce(F.col("start") > F.col("reached"), F.lit(True)), F.col("start"))).drop("end_before", "reached")
    opened = cut_lineage(opened, "openings")
    first = F.coalesce(F.max("opens").over(week.rowsBetween(Window.unboundedPreceding, 0)), F.col("opened_before"))
    return opened.join(carried(opened, "opens", "opened_before"), [*keys, "week"]).withColumn("period_start", first).groupBy(
        *keys, "period_start").agg(F.max("end").alias("period_end"), F.count("*").alias("alerts"))


def warning_periods(raw: DataFrame) -> DataFrame:
    """Per city and kind of warning, the periods in which it was in force."""
    return merge_periods(landed_alerts(raw), ["city", "event"])
