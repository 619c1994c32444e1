"""From the watch list to the published day: fetch, land, process and publish in one job."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteospark.plans import daily_job
from meteospark.sources import weather_service


def fetch_to_report(
    cities: DataFrame,
    run_dates: list[dt.date],
    run_id: int,
    fetch: Callable[[DataFrame], DataFrame],
    base_url: str,
    landed_path: str,
    root: str,
) -> None:
    """Request every active city for each run date, land all responses under ``landed_path`` and
    publish the outputs of those dates under ``root``.

    ``fetch`` turns request rows into response rows (``weather_service.FETCH_SCHEMA``). Responses
    that earlier runs landed for a date stay and still count where a later run got no payload.
    """
    requests = weather_service.city_requests(cities, base_url, run_id, run_dates)
    landed = weather_service.land(fetch(requests), landed_path)
    # The responses of a run share their landing time, so the order of the list decides between
    # entries of one raw file, not which request happened to end last.
    daily_job.refresh_run_dates(landed.withColumn("fetched_at", F.col("landed_at")), root, run_dates)
