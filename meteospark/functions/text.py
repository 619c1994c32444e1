"""String helpers: raw-zone keys, file names, labels and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The service path and unit query of a current-conditions request.
WEATHER_PATH = "/data/2.5/weather?q="
METRIC_UNITS = "&units=metric"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_key(city: Column | str) -> Column:
    """The raw file stem of a requested city: lower-cased, each space turned into '_',
    then '_weather'. Nothing is trimmed, so 'North Bay' and 'north bay' share a key and
    'North Bay ' does not."""
    return F.concat(F.translate(F.lower(_col(city)), " ", "_"), F.lit("_weather"))


def file_stem(path: Column | str) -> Column:
    """The base name of a path without its last '.'-extension ('a.b_weather.json' gives
    'a.b_weather')."""
    return F.regexp_replace(F.substring_index(_col(path), "/", -1), r"\.[^.]*$", "")


def capitalize_first(text: Column | str) -> Column:
    """First character upper-cased and every other character lower-cased; unlike
    ``initcap`` this does not capitalise each word ('Salt & Stone' gives 'Salt & stone')."""
    t = _col(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def folder_date(object_key: Column | str) -> Column:
    """The second '/'-separated segment of a raw object key read as dd-MM-yyyy, or null."""
    segment = F.try_element_at(F.split(_col(object_key), F.lit("/")), F.lit(2))
    return F.try_to_date(segment, "dd-MM-yyyy")


def dated_folder(prefix: str, run_date: Column | str, name: Column | str) -> Column:
    """'prefix/dd-MM-yyyy/name', the dated key layout of the raw zone."""
    return F.concat_ws("/", F.lit(prefix), F.date_format(_col(run_date), "dd-MM-yyyy"), _col(name))


def request_url(base_url: str, city: Column | str) -> Column:
    """The current-conditions URL of a city in metric units. The city is form-encoded as
    UTF-8 (space as '+', other reserved bytes as %XX); no credential is part of it."""
    return F.concat(
        F.lit(base_url.rstrip("/") + WEATHER_PATH), F.url_encode(_col(city)), F.lit(METRIC_UNITS)
    )


def html_escape(text: Column | str) -> Column:
    """Escape the five HTML-special characters of a text value."""
    t = _col(text)
    t = F.replace(t, F.lit("&"), F.lit("&amp;"))
    t = F.replace(t, F.lit("<"), F.lit("&lt;"))
    t = F.replace(t, F.lit(">"), F.lit("&gt;"))
    t = F.replace(t, F.lit('"'), F.lit("&quot;"))
    return F.replace(t, F.lit("'"), F.lit("&#x27;"))
