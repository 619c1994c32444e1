"""Typed access to the collector's Parquet tables.

Each table is read with only the columns declared here, in this order, so scans prune to
what a query needs and downstream code never depends on the physical column order of a
file (the legacy archive, for one, stores its columns in another order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "watch_cities": [
        ("city_id", "bigint"), ("seq", "bigint"), ("requested_city", "string"),
        ("country_code", "string"), ("active", "boolean"), ("added_at", "timestamp"),
    ],
    "fetch_runs": [
        ("run_id", "bigint"), ("run_date", "date"), ("started_at", "timestamp"),
        ("finished_at", "timestamp"), ("status", "string"), ("trigger", "string"),
        ("cities_requested", "int"),
    ],
    "raw_responses": [
        ("run_id", "bigint"), ("run_date", "date"), ("seq", "bigint"),
        ("requested_city", "string"), ("object_key", "string"), ("http_status", "int"),
        ("payload", "string"), ("error", "string"), ("fetched_at", "timestamp"),
        ("landed_at", "timestamp"),
    ],
    "flat_archive": [
        ("humidity", "double"), ("temp_max", "double"), ("temp_min", "double"),
        ("feels_like", "double"), ("temp", "double"), ("dt", "bigint"), ("city", "string"),
        ("run_date", "date"),
    ],
    "view_choices": [
        ("view_id", "bigint"), ("run_date", "date"), ("choice", "string"),
        ("viewed_at", "timestamp"),
    ],
}


def table_schema(name: str) -> str:
    """The declared schema of a table as a DDL string."""
    return ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir`` with its declared columns and types."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in TABLE_COLUMNS[name]])
