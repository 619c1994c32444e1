"""The report's city filter and HTML page.

The HTML report of a run date is split into pages of about ``page_size`` display rows, so
no single string or task has to hold a whole large day: a day with n rows gets
ceil(n / page_size) pages and each row goes to the page given by a hash of its source key.
Each page carries the date, the summary text and a city filter for its own rows, which
are listed in request order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meteospark.functions.text import capitalize_first, html_escape

ALL_VALUE = "all"
ALL_LABEL = "All cities"
DISPLAY_HEADERS = ["city", "date", "temp", "feels_like", "temp_range", "humidity", "clouds"]
PAGE_SIZE = 1000
# Shows the rows of the chosen city (the first cell), or all.
FILTER_ROWS = (
    "for (const row of document.querySelectorAll('tbody tr')) "
    f"row.hidden = this.value.toLowerCase() !== '{ALL_VALUE}' && row.cells[0].textContent.toLowerCase() !== this.value.toLowerCase()"
)
# Each page names its number in a meta tag, so a stored page identifies itself.
PAGE_PATTERN = r'<meta name="page" content="([0-9]+)">'


def page_of(html) -> "F.Column":
    """The page number a stored report page names in its meta tag."""
    return F.regexp_extract(html, PAGE_PATTERN, 1).cast("int")


def filter_city(display: DataFrame, choice: str) -> DataFrame:
    """The rows a filter choice shows: 'all' in any case keeps every row (no predicate),
    anything else keeps rows whose lower-cased city equals the lower-cased choice."""
    if choice.lower() == ALL_VALUE:
        return display
    return display.where(F.lower("city") == F.lit(choice.lower()))


def spaced_headers(df: DataFrame) -> DataFrame:
    """Column names with each underscore replaced by a space, as the report shows them."""
    return df.withColumnsRenamed({c: c.replace("_", " ") for c in df.columns if "_" in c})


def distinct_cities_per_day(display: DataFrame) -> DataFrame:
    """Each exact city name of a day's display table, its first seq and its row count."""
    return display.groupBy("run_date", "city").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("rows")
    )


def city_options(display: DataFrame) -> DataFrame:
    """Filter choices per run date: 'all' first, then each distinct city in first-seen
    order (ties by city) with a label capitalised on its first character only.

    The numbering window sees one row per distinct city of a day, the size of the watch
    list, never the observation rows themselves."""
    cities = distinct_cities_per_day(display)
    w = Window.partitionBy("run_date").orderBy(F.col("first_seq").asc(), F.col("city").asc())
    numbered = cities.select(
        "run_date",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("city").alias("value"),
        capitalize_first("city").alias("label"),
    )
    firsts = display.select("run_date").distinct().select(
        "run_date", F.lit(0).alias("position"), F.lit(ALL_VALUE).alias("value"), F.lit(ALL_LABEL).alias("label")
    )
    return firsts.unionByName(numbered)


def filter_city_views(choices: DataFrame, display: DataFrame) -> DataFrame:
    """Rows each recorded filter choice shows: 'all' (any case) shows the whole day,
    otherwise rows whose lower-cased city equals the lower-cased choice. Nothing is trimmed."""
    per_city = display.groupBy("run_date", F.lower("city").alias("match")).agg(F.count(F.lit(1)).alias("n"))
    per_day = display.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).withColumn("match", F.lit(None).cast("string"))
    views = choices.select("view_id", "run_date", "choice", F.lower("choice").alias("lc"))
    is_all = F.col("lc") == F.lit(ALL_VALUE)
    city_views = views.where(~is_all).join(
        per_city, (views["run_date"] == per_city["run_date"]) & (views["lc"] == per_city["match"]), "left"
    ).select(views["view_id"], views["run_date"], views["choice"], per_city["n"])
    all_views = views.where(is_all).join(per_day, "run_date", "left").select("view_id", "run_date", "choice", "n")
    return city_views.unionByName(all_views).select(
        "view_id", "run_date", "choice", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_shown")
    )


def _cell(c: str):
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(F.col(c).cast("string")), F.lit("")), F.lit("</td>"))


def table_row():
    """A display row as a row of the page's table."""
    return F.concat(F.lit("<tr>"), *[_cell(c) for c in DISPLAY_HEADERS], F.lit("</tr>"))


def option(city):
    """A city as a choice of the page's filter."""
    return F.concat(F.lit('<option value="'), html_escape(city), F.lit('">'), html_escape(capitalize_first(city)), F.lit("</option>"))


def page_top(number, text):
    """A page down to the filter's first choice; its day is in ``run_date``."""
    day = F.date_format("run_date", "dd-MM-yyyy")
    return F.concat(
        F.lit('<!DOCTYPE html>\n<html lang="en"><head><meta charset="UTF-8"><meta name="page" content="'), number.cast("string"),
        F.lit('"><title>City weather of '), day, F.lit("</title></head>\n<body><header><h1>City weather</h1><p>Date: "), day,
        F.lit('</p></header>\n<section aria-label="Figures of the day"><pre>'), F.coalesce(html_escape(text), F.lit("")),
        F.lit(f'</pre></section>\n<label>Show <select name="shown" onchange="{FILTER_ROWS}"><option value="{ALL_VALUE}">{ALL_LABEL}</option>'))


TABLE_TOP = ("</select></label>\n<table><caption>Observed weather</caption>\n<thead><tr>"
             + "".join(f"<th>{h.replace('_', ' ')}</th>" for h in DISPLAY_HEADERS) + "</tr></thead><tbody>")
PAGE_END = "</tbody></table>\n</body></html>"


def report_html(display: DataFrame, texts: DataFrame, page_size: int = PAGE_SIZE, day_rows: DataFrame | None = None) -> DataFrame:
    """One HTML page per (run_date, page): date, escaped summary text, a city filter over
    the page's cities in first-seen order and its slice of the display table with spaced
    headers. Every value is HTML-escaped. ``day_rows`` gives the display rows of each run date
    (``n_rows``) where they are known already; otherwise they are counted."""
    if day_rows is None:
        day_rows = display.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per run date: a calendar-bounded table, safe to broadcast.
    per_day = day_rows.select("run_date", F.greatest(F.lit(1), F.ceil(F.col("n_rows") / F.lit(page_size))).cast("bigint").alias("_pages"))
    paged = display.join(F.broadcast(per_day), "run_date")
    page = F.pmod(F.xxhash64("source_key"), F.col("_pages"))
    rows = paged.select("run_date", page.alias("page"), "seq", "source_key", "city", table_row().alias("row_html"))
    pages = rows.groupBy("run_date", "page").agg(
        F.array_sort(F.collect_list(F.struct("seq", "source_key", "city", "row_html"))).alias("items")
    )
    body = F.array_join(F.transform("items", lambda r: r["row_html"]), "\n")
    options = F.array_join(F.transform(F.array_distinct(F.transform("items", lambda r: r["city"])), option), "")
    html = F.concat(page_top(F.col("page"), F.col("text")), options, F.lit(f"{TABLE_TOP}\n"), body, F.lit(f"\n{PAGE_END}\n"))
    return pages.join(texts, "run_date", "left").select("run_date", F.col("page").cast("int").alias("page"), html.alias("html"))
