"""Forecasts of each city's next daily mean temperature.

A forecast is a weighted sum of the city's last daily mean, the mean of its last days and that of all
its earlier days. The weights for a date are fitted by least squares to the days before it, over
all cities. As only sums of products enter, each date adds its own to those of the dates before, and
no observation of a date or later can change its forecast.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from meteospark.operators.climate import exact_avg
from meteospark.operators.observations import utc_date
from meteospark.session import cut_lineage

PLAUSIBLE_TEMP = (-90.0, 60.0)
RECENT_DAYS = 7
INPUTS = ["previous_temp", "recent", "usual", "one"]
#: Weight, in days of data, of the start value: tomorrow is as today.
PRIOR = 10.0


def daily_means(history: DataFrame) -> DataFrame:
    """``(city, date, actual_temp)`` from the plausible temperatures of an observation history."""
    return history.where(F.col("temp").between(*PLAUSIBLE_TEMP)).groupBy("city", utc_date("dt").alias("date")).agg(
        exact_avg("temp").alias("actual_temp")).where("date is not null")


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _weights(sums: pd.Series) -> pd.Series:
    n = len(INPUTS)
    start = np.eye(n)[0]

    def solve(s: np.ndarray) -> np.ndarray:
        products, targets = np.reshape(s[: n * n], (n, n)), np.asarray(s[n * n :])
        return np.linalg.solve(products + PRIOR * np.eye(n), targets + PRIOR * start)

    return sums.map(solve)


def next_day_forecast(history: DataFrame, first_date: dt.date) -> DataFrame:
    """``(city, date, previous_temp, actual_temp, forecast_temp)`` for every day from ``first_date`` on
    with a mean temperature and an earlier day of the same city."""
    own = Window.partitionBy("city").orderBy("date")
    rows = cut_lineage(daily_means(history).select(
        "city", "date", "actual_temp", F.lag("actual_temp").over(own).alias("previous_temp"),
        F.avg("actual_temp").over(own.rowsBetween(-RECENT_DAYS, -1)).alias("recent"),
        F.avg("actual_temp").over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("usual"), F.lit(1.0).alias("one")).where(
        "previous_temp is not null"), "daily-means")
    pairs = [F.col(a) * F.col(b) for a in INPUTS for b in INPUTS] + [F.col(a) * F.col("actual_temp") for a in INPUTS]
    # One row a calendar day from here on.
    days = rows.groupBy("date").agg(*[F.sum(p).alias(f"s{k}") for k, p in enumerate(pairs)])
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    sums = F.array(*[F.coalesce(F.sum(f"s{k}").over(before), F.lit(0.0)) for k in range(len(pairs))])
    weights = days.where(F.col("date").isNotNull()).select("date", sums.alias("sums")).where(F.col("date") >= F.lit(first_date)).select(
        "date", _weights("sums").alias("w"))
    forecast = sum((F.col("w")[k] * F.col(name) for k, name in enumerate(INPUTS[1:], 1)), F.col("w")[0] * F.col(INPUTS[0]))
    return rows.join(F.broadcast(weights), "date").select("city", "date", "previous_temp", "actual_temp", forecast.alias("forecast_temp"))
