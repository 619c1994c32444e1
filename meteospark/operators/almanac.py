"""Wind, pressure, visibility and weather per city and local calendar day, which the daily tables leave out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.jsonpayload import field, is_integer_type, is_number_type, is_string_type, parse_wrapped, type_name, unwrap_single_value
from meteospark.operators.landing import payload_fingerprint
from meteospark.operators.observations import utc_date
from meteospark.operators.parsing import judge_payloads, spread_for_parsing
from meteospark.session import cut_lineage

#: Epoch seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799
_NUMBERS = {"speed": "$.wind.speed", "deg": "$.wind.deg", "pressure": "$.main.pressure", "visibility": "$.visibility"}


def _conditions(doc: Column) -> Column:
    """The texts ``main`` of the document's ``weather`` entries."""
    text = lambda entry: F.when(is_string_type(type_name(field(entry, "$.main"))), F.try_variant_get(entry, "$.main", "string"))
    return F.array_compact(F.transform(F.try_variant_get(doc, "$.weather", "array<variant>"), text))


def landed_weather(raw: DataFrame) -> DataFrame:
    """One narrow row for each different valid document ever landed, with its local calendar date, which is null
    outside the years 1 to 9999. Rows without a date are best dropped once the table is stored: a filter on the
    date before that is pushed below the parse and parses every payload again."""
    valid = judge_payloads(spread_for_parsing(raw.where(F.col("payload").isNotNull()).select("payload"))).where("reason is null")
    docs = valid.select("name", "dt", payload_fingerprint().alias("fp"), parse_wrapped("payload").alias("w")).select(
        "name", "dt", "fp", unwrap_single_value(F.col("w")).alias("doc"))
    members = docs.select("name", "dt", "fp", _conditions(F.col("doc")).alias("conditions"), field(F.col("doc"), "$.timezone").alias("zone"),
                          *[field(F.col("doc"), path).alias(m) for m, path in _NUMBERS.items()])
    zone = F.when(is_integer_type(type_name(F.col("zone"))), F.try_variant_get("zone", "$", "bigint"))
    numbers = [F.when(is_number_type(type_name(F.col(m))), F.try_variant_get(m, "$", "double")).alias(m) for m in _NUMBERS]
    rows = members.select("name", "dt", "fp", "conditions", F.try_add("dt", F.coalesce(zone, F.lit(0))).alias("local"), *numbers)
    date = F.when(F.col("local").between(FIRST_SECOND, LAST_SECOND), utc_date("local"))
    return rows.select(F.col("name").alias("city"), date.alias("local_date"), "dt", "fp", "conditions", *_NUMBERS).distinct()


def city_almanac(raw: DataFrame) -> DataFrame:
    """Per city and local date: number of documents, strongest wind and its direction, change of pressure from
    the first to the last reading, least visibility and the commonest weather. Measures that no
    document of the day has as a number are null."""
    rows = cut_lineage(landed_weather(raw), "landed-weather").where("local_date is not null")
    day = ["city", "local_date"]
    having = lambda c, *order: F.when(F.col(c).isNotNull(), F.struct(*order))
    strongest = F.min(having("speed", (-F.col("speed")).alias("s"), "dt", F.col("deg").isNull().alias("n"), "deg"))
    first = F.min(having("pressure", "dt", (-F.col("pressure")).alias("p")))["p"]
    last = F.max(having("pressure", "dt", F.col("pressure").alias("p")))["p"]
    measures = rows.groupBy(*day).agg(
        F.count(F.lit(1)).alias("observations"), F.max("speed").alias("max_wind"), strongest["deg"].alias("wind_deg"),
        (last + first).alias("pressure_change"), F.min("visibility").alias("min_visibility"))
    counts = rows.select(*day, F.explode("conditions").alias("condition")).groupBy(*day, "condition").agg(F.count(F.lit(1)).alias("n"))
    commonest = counts.groupBy(*day).agg(F.min(F.struct(-F.col("n"), "condition"))["condition"].alias("main_condition"))
    return measures.join(commonest, day, "left")
