"""Queries compared with the SQL that states their results, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from meteospark import jobs, expected_sql

TABLES = ["watch_cities", "fetch_runs", "raw_responses", "flat_archive", "view_choices"]


def _value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return [_value(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_value(x) for x in v]
    if isinstance(v, float):
        return float(f"{v:.12g}")
    return v


def _rows(records, columns):
    return sorted((tuple(_value(r[c]) for c in columns) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import tables_root

    return os.path.join(tables_root(), request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(expected_sql.available()))
def test_query_matches_its_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder)
    want = duck.execute(expected_sql.load(name)).fetchdf()
    columns = got.columns
    assert sorted(want.columns) == sorted(columns)
    left = _rows([r.asDict() for r in got.collect()], columns)
    right = _rows(want.to_dict("records"), columns)
    assert len(left) == len(right)
    assert left == right
