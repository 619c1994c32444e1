"""Daily winners, means and the summary text.

Every daily figure is computed in two aggregation levels. The first groups numeric rows
by (run_date, city) with fixed-width buffers only (max, min, exact decimal sums, counts),
so it runs as a hash aggregate with a map-side partial stage and a hot city collapses
before the shuffle. The second level works on at most one row per city and day and picks
the winners: nulls never win and ties go to the smallest city in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteospark.functions.numbers import exact_mean, python_float_text, round_half_even_binary, tenths

SUMMARY_COLUMNS = [
    "run_date", "hottest_city", "coldest_city", "most_humid_city", "cloudiest_city",
    "avg_temp", "avg_humidity",
]


def city_day_measures(numeric: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (keys, city): extremes and exact sums of the rounded measures. Temperatures too large for an
    exact sum leave ``temp_total`` null; ``temp_float`` sums them as doubles."""
    keys = keys or ["run_date"]
    total = F.when(F.count(tenths("temp")) == F.count("temp"), F.try_sum(tenths("temp")))
    return numeric.groupBy(*keys, "city").agg(
        F.max("temp").alias("max_temp"),
        F.min("temp").alias("min_temp"),
        F.max("humidity").alias("max_humidity"),
        F.max("clouds").alias("max_clouds"),
        total.alias("temp_total"),
        F.sum("temp").alias("temp_float"),
        F.count("temp").alias("n_temp"),
        F.sum(F.col("humidity").cast("decimal(38,0)")).alias("humidity_total"),
        F.count("humidity").alias("n_humidity"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _winner(sort_key: Column, value: Column) -> Column:
    """The city with the smallest ``sort_key`` among non-null values; ties by city. Whole numbers are
    put in falling order by inverting their bits, which no value overflows."""
    return F.min(F.when(value.isNotNull(), F.struct(sort_key.alias("k"), F.col("city").alias("c"))))["c"]


def daily_figures(numeric: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Winners with their values, exact means and the counts behind them, per ``keys``."""
    keys = keys or ["run_date"]
    cities = city_day_measures(numeric, keys)
    exact = F.when(F.count("temp_total") == F.count(F.when(F.col("n_temp") > 0, True)),
                   exact_mean(F.try_sum("temp_total"), F.sum("n_temp"), 10))
    return cities.groupBy(*keys).agg(
        _winner(-F.col("max_temp"), F.col("max_temp")).alias("hottest_city"),
        F.max("max_temp").alias("hottest_temp"),
        _winner(F.col("min_temp"), F.col("min_temp")).alias("coldest_city"),
        F.min("min_temp").alias("coldest_temp"),
        _winner(F.bitwise_not("max_humidity"), F.col("max_humidity")).alias("most_humid_city"),
        F.max("max_humidity").alias("most_humid_value"),
        _winner(F.bitwise_not("max_clouds"), F.col("max_clouds")).alias("cloudiest_city"),
        F.max("max_clouds").alias("cloudiest_value"),
        F.sum("n_temp").alias("n_temp"),
        F.coalesce(exact, F.try_divide(F.sum("temp_float"), F.sum("n_temp"))).alias("mean_temp"),
        F.sum("n_humidity").alias("n_humidity"),
        exact_mean(F.sum("humidity_total"), F.sum("n_humidity"), 1).alias("mean_humidity"),
        F.sum("n_rows").alias("n_rows"),
    )


def daily_summary_from_figures(figures: DataFrame) -> DataFrame:
    return figures.select(
        "run_date", "hottest_city", "coldest_city", "most_humid_city", "cloudiest_city",
        round_half_even_binary("mean_temp").alias("avg_temp"),
        round_half_even_binary("mean_humidity").alias("avg_humidity"),
    )


def daily_summary(numeric: DataFrame) -> DataFrame:
    """Per run date: hottest, coldest, most humid and cloudiest city, and the means of the
    rounded temperature and humidity rounded to one decimal (halves to even)."""
    return daily_summary_from_figures(daily_figures(numeric))


def daily_averages(numeric: DataFrame) -> DataFrame:
    """Per run date: the unrounded exact means of rounded temperature and humidity."""
    return daily_figures(numeric).select(
        "run_date",
        F.col("n_temp").cast("bigint").alias("n_temp"),
        F.col("mean_temp").alias("avg_temp"),
        F.col("n_humidity").cast("bigint").alias("n_humidity"),
        F.col("mean_humidity").alias("avg_humidity"),
    )


def _single_winner(numeric: DataFrame, measure: str, highest: bool, out: str, out_type: str) -> DataFrame:
    cities = numeric.where(F.col(measure).isNotNull()).groupBy("run_date", "city").agg(
        (F.max(measure) if highest else F.min(measure)).alias("v")
    )
    key = F.col("v") if not highest else -F.col("v") if out_type == "double" else F.bitwise_not("v")
    return cities.groupBy("run_date").agg(
        F.min(F.struct(key.alias("k"), F.col("city").alias("c")))["c"].alias("city"),
        (F.max("v") if highest else F.min("v")).cast(out_type).alias(out),
    )


def hottest_city_per_day(numeric: DataFrame) -> DataFrame:
    return _single_winner(numeric, "temp", True, "temp", "double")


def coldest_city_per_day(numeric: DataFrame) -> DataFrame:
    return _single_winner(numeric, "temp", False, "temp", "double")


def most_humid_city_per_day(numeric: DataFrame) -> DataFrame:
    return _single_winner(numeric, "humidity", True, "humidity", "bigint")


def cloudiest_city_per_day(numeric: DataFrame) -> DataFrame:
    return _single_winner(numeric, "clouds", True, "clouds", "bigint")


def _text(value: Column) -> Column:
    return F.coalesce(value, F.lit("None"))


def summary_text_from_figures(figures: DataFrame) -> DataFrame:
    """The published multi-line summary of each run date, ending in one newline. Nulls are
    written 'None'; doubles as Python writes them."""
    avg_temp = round_half_even_binary("mean_temp")
    avg_humidity = round_half_even_binary("mean_humidity")
    text = F.concat(
        F.lit("Weather Summary – Today\n\n"),
        F.lit("Hottest city: "), _text(F.col("hottest_city")),
        F.lit(" (temp: "), _text(python_float_text("hottest_temp")), F.lit("°C)\n"),
        F.lit("Coldest city: "), _text(F.col("coldest_city")),
        F.lit(" (temp: "), _text(python_float_text("coldest_temp")), F.lit("°C)\n"),
        F.lit("Most humid city: "), _text(F.col("most_humid_city")),
        F.lit(" (humidity: "), _text(F.col("most_humid_value").cast("string")), F.lit("%)\n"),
        F.lit("Cloudiest city: "), _text(F.col("cloudiest_city")),
        F.lit(" (clouds: "), _text(F.col("cloudiest_value").cast("string")), F.lit("%)\n\n"),
        F.lit("Average temperature: "), _text(python_float_text(avg_temp)),
        F.lit("°C | Average humidity: "), _text(python_float_text(avg_humidity)), F.lit("%\n"),
    )
    return figures.select("run_date", text.alias("text"))


def summary_text(numeric: DataFrame) -> DataFrame:
    return summary_text_from_figures(daily_figures(numeric))


def three_hottest_per_day(numeric: DataFrame, k: int = 3) -> DataFrame:
    """Per run date, the ``k`` hottest distinct cities by their greatest rounded temp;
    ties by city in binary order. The ranking window sees one row per city and day."""
    from pyspark.sql.window import Window

    cities = numeric.where(F.col("temp").isNotNull()).groupBy("run_date", "city").agg(
        F.max("temp").alias("temp")
    )
    w = Window.partitionBy("run_date").orderBy(F.col("temp").desc(), F.col("city").asc())
    # A per-day top-k: the rank filter is planned as a group limit before the window sort.
    return (
        cities.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_date", F.col("rank").cast("int").alias("rank"), "city", "temp")
    )


def winner_day_counts(summary: DataFrame) -> DataFrame:
    """How many run dates each city won in each of the four categories."""
    categories = [
        ("hottest_city", "days_hottest"), ("coldest_city", "days_coldest"),
        ("most_humid_city", "days_most_humid"), ("cloudiest_city", "days_cloudiest"),
    ]
    wins = summary.select(
        F.explode(F.array(*[
            F.struct(F.col(c).alias("city"), F.lit(name).alias("category")) for c, name in categories
        ])).alias("w")
    ).select("w.city", "w.category").where(F.col("city").isNotNull())
    return wins.groupBy("city").agg(*[
        F.count(F.when(F.col("category") == name, True)).alias(name) for _, name in categories
    ])
