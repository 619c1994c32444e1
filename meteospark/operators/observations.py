"""Flat, numeric and display tables of observations.

Each stage is one projection; ``run_date``, ``source_key`` and ``seq`` pass through so
every row stays traceable to the raw file it came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import DEGREES_C, PERCENT, one_decimal_text, round_measure, unit_text
from meteospark.functions.text import capitalize_first

FLAT_MEASURES = ["temp", "feels_like", "temp_min", "temp_max", "humidity", "clouds"]
KEYS = ["run_date", "source_key", "seq"]
DISPLAY_COLUMNS = KEYS + ["city", "date", "temp", "feels_like", "temp_range", "humidity", "clouds"]
_SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session time zone."""
    s = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    # A double tells all seconds of the dates that exist apart, and no value overflows it.
    return F.date_from_unix_date(F.floor(s / F.lit(float(_SECONDS_PER_DAY))).try_cast("int"))


def utc_hour(epoch_seconds: Column | str) -> Column:
    """The UTC hour of the day (0-23) of epoch seconds."""
    s = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return (F.pmod(s, F.lit(_SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def flatten_observations(parsed: DataFrame) -> DataFrame:
    """Eight typed columns per document, the service's city name first, plus a source
    label: the source key with only its first character upper-cased."""
    return parsed.select(
        *KEYS,
        F.col("name").alias("city"),
        "dt",
        F.col("main.temp").alias("temp"),
        F.col("main.feels_like").alias("feels_like"),
        F.col("main.temp_min").alias("temp_min"),
        F.col("main.temp_max").alias("temp_max"),
        F.col("main.humidity").alias("humidity"),
        F.col("clouds.all").alias("clouds"),
        capitalize_first("source_key").alias("source_label"),
    )


def temp_range_text(temp_min: Column, temp_max: Column) -> Column:
    """Rounded bounds joined by ' - ', one decimal each; a null bound is left out with its
    separator and two null bounds give the empty string."""
    return F.concat_ws(
        " - ", one_decimal_text(round_measure(temp_min)), one_decimal_text(round_measure(temp_max))
    )


def numeric_observations(flat: DataFrame) -> DataFrame:
    """Rounded measures, the UTC date of the observation and the text temperature range."""
    return flat.select(
        *KEYS,
        "city",
        utc_date("dt").alias("date"),
        round_measure("temp").alias("temp"),
        round_measure("feels_like").alias("feels_like"),
        temp_range_text(F.col("temp_min"), F.col("temp_max")).alias("temp_range"),
        "humidity",
        "clouds",
    )


def display_table(numeric: DataFrame) -> DataFrame:
    """Measures as display strings with units: whole degrees truncated toward zero with
    '°C', percentages with '%'. Out-of-range values display as null."""
    return numeric.select(
        *KEYS,
        "city",
        "date",
        unit_text("temp", DEGREES_C).alias("temp"),
        unit_text("feels_like", DEGREES_C).alias("feels_like"),
        "temp_range",
        unit_text("humidity", PERCENT).alias("humidity"),
        unit_text("clouds", PERCENT).alias("clouds"),
    )
