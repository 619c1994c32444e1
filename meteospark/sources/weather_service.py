"""Fetching current conditions from the weather service as a distributed Spark job.

The watch list is spread over ``partitions`` tasks and each task issues its requests
through a transport callable; the request URL is built with native column expressions and
the access key is added inside the transport on the executor, so it never appears in a
column, an error text or a plan. Every request, answered or not, becomes a row: HTTP errors
keep their status and body, transport failures their error text.

Fetching is a side effect, so the fetched rows are landed once and read back; every later
step reads the landed copy and never repeats requests on a task retry of a later stage.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteospark.functions.text import dated_folder, request_url, source_key

# A transport takes a URL and returns (http_status or None, body or None, error or None).
Transport = Callable[[str], tuple]

FETCH_SCHEMA = (
    "run_id bigint, run_date date, seq bigint, requested_city string, object_key string, "
    "http_status int, payload string, error string, fetched_at timestamp"
)


class HttpTransport:
    """urllib transport with a time limit, bounded retries and the key taken from the
    executor's environment. Picklable, so Spark ships it to the tasks."""

    def __init__(self, key_variable: str = "WEATHER_API_KEY", timeout: float = 10.0, retries: int = 2, backoff: float = 1.0):
        self.key_variable = key_variable
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def __call__(self, url: str) -> tuple:
        key = os.environ.get(self.key_variable, "")
        full = url + "&" + urllib.parse.urlencode({"appid": key}) if key else url
        error = None
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as e:
                body = e.read().decode("utf-8", "replace")
                if e.code not in (429, 500, 502, 503, 504) or attempt == self.retries:
                    return e.code, body, None
                error = None
            except (urllib.error.URLError, TimeoutError, OSError) as e:
                error = type(e).__name__
            time.sleep(self.backoff * (2 ** attempt))
        return None, None, error


def city_requests(cities: DataFrame, base_url: str, run_id: int, run_dates: list[dt.date]) -> DataFrame:
    """One row per run date and active watch-list city, with the URL to ask. ``seq`` follows the
    order of the list: where entries share a number, their ids decide."""
    same = Window.partitionBy("seq")
    listed = cities.where("active").select(
        "seq", "requested_city", (F.row_number().over(same.orderBy("city_id")) - 1).alias("place"))
    most = listed.agg(F.max("place")).first()[0] or 0
    return listed.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.explode(F.array(*[F.lit(d) for d in run_dates]).cast("array<date>")).alias("run_date"),
        (F.col("seq") * (most + 1) + F.col("place")).alias("seq"),
        "requested_city",
    ).select(
        "*",
        dated_folder("raw-data", "run_date", F.concat(source_key("requested_city"), F.lit(".json"))).alias("object_key"),
        request_url(base_url, "requested_city").alias("url"),
    )


def fetch_current_conditions(
    cities: DataFrame,
    base_url: str,
    run_id: int,
    run_date: dt.date,
    transport: Transport,
    partitions: int = 8,
) -> DataFrame:
    """One row per active watch-list city with the service's response."""
    requests = city_requests(cities, base_url, run_id, [run_date]).repartition(partitions, "seq")

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, errors, stamps = [], [], [], []
            for url in batch["url"]:
                stamps.append(pd.Timestamp.now(tz="UTC"))
                status, body, error = transport(url)
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
            out = batch.drop(columns=["url"])
            out["http_status"] = pd.array(statuses, dtype="Int32")
            out["payload"] = bodies
            out["error"] = errors
            out["fetched_at"] = stamps
            yield out

    return requests.mapInPandas(call, FETCH_SCHEMA)


def land(fetched: DataFrame, landed_path: str) -> DataFrame:
    """Land fetched rows once, stamped with the landing time, and return all landed rows. A run
    replaces only what it landed itself before; other runs of the same date stay."""
    stamped = fetched.withColumn("landed_at", F.current_timestamp())
    (
        stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "run_id").parquet(landed_path)
    )
    return fetched.sparkSession.read.schema(stamped.schema).parquet(landed_path)
