"""Tables kept in buckets, and the record of known conditions built on them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meteospark.operators import known
from meteospark.plans import keyed_table
from tests.builders import BASE_TIME, payload, raw_rows


def _latest(rows):
    return rows.groupBy("k").agg(F.max(F.struct("v", "w")).alias("m")).select("k", "m.*")


def test_a_merge_rewrites_only_buckets_that_change(spark, scratch):
    rows = lambda items: spark.createDataFrame(items, "k long, v long, w string")
    first = [(k, 1, None) for k in range(200)]
    keyed_table.merge(scratch, rows(first), ["k"], _latest, buckets=16)
    before = keyed_table.manifest(spark, scratch)
    assert sum(p["rows"] for p in before["parts"].values()) == 200
    keyed_table.merge(scratch, rows(first[:90] + [(7, 0, "late")]), ["k"], _latest)
    assert keyed_table.manifest(spark, scratch) == before
    state = keyed_table.merge(scratch, rows([(7, 2, "x"), (8, 1, None)]), ["k"], _latest)
    after = keyed_table.manifest(spark, scratch)
    assert len([b for b in after["parts"] if after["parts"][b] != before["parts"].get(b)]) == 1
    expected = {(k, 1, None) for k in range(200) if k != 7} | {(7, 2, "x")}
    assert {tuple(r) for r in state.collect()} == {tuple(r) for r in keyed_table.read(spark, scratch).collect()} == expected


def test_a_stopped_merge_leaves_the_last_state(spark, scratch):
    rows = lambda *items: spark.createDataFrame(list(items), "k long, v long, w string")
    assert keyed_table.read(spark, scratch) is None
    assert keyed_table.merge(scratch, rows(), ["k"], _latest).count() == 0
    keyed_table.merge(scratch, rows((1, 1, "a"), (None, 1, "b")), ["k"], _latest)

    def broken(found):
        return _latest(found).withColumn("v", F.raise_error(F.lit("stopped")).cast("long"))

    with pytest.raises(Exception, match="stopped"):
        keyed_table.merge(scratch, rows((1, 5, "c")), ["k"], broken)
    assert {tuple(r) for r in keyed_table.read(spark, scratch).collect()} == {(1, 1, "a"), (None, 1, "b")}
    keyed_table.merge(scratch, rows((1, 6, "d")), ["k"], _latest)
    assert {tuple(r) for r in keyed_table.read(spark, scratch).collect()} == {(1, 6, "d"), (None, 1, "b")}


def plain_periods(landings: list[dict]) -> set[tuple]:
    out = set()
    for city in {r["requested_city"] for r in landings}:
        mine = [r for r in landings if r["requested_city"] == city]
        steps = []
        for at in sorted({r["landed_at"] for r in mine}):
            top = max((r for r in mine if r["landed_at"] <= at), key=lambda r: (r["dt"], r["fetched_at"], r["seq"], r["run_id"], r["payload"]))
            if not steps or steps[-1][1] != (top["dt"], top["temp"]):
                steps.append((at, (top["dt"], top["temp"])))
        ends = [at for at, _ in steps[1:]] + [None]
        out |= {(f"{city}_weather", at, end, *reading) for (at, reading), end in zip(steps, ends)}
    return out


def test_known_periods_equal_a_plain_replay_however_they_are_merged(spark, scratch):
    rng = random.Random(5)
    landings = []
    for _ in range(240):
        r = {"requested_city": rng.choice("aab"), "dt": rng.randrange(12), "temp": float(rng.randrange(3)), "seq": rng.randrange(2),
             "run_id": 1, "fetched_at": BASE_TIME + dt.timedelta(hours=rng.randrange(3)), "landed_at": BASE_TIME + dt.timedelta(hours=rng.randrange(150))}
        landings.append(r | {"payload": payload(dt_=r["dt"], temp=r["temp"])})
    odd = [{"payload": None}, {"payload": "<html>"}]
    raw = raw_rows(spark, landings + landings[:20] + odd)
    rows = known.landed_observations(raw).cache()
    for part in (0, 2, 1, 2):
        keyed_table.merge(scratch, rows.where(F.dayofyear("landed_at") % 3 == part), ["source_key"], known.advances)
    got = known.known_periods(keyed_table.read(spark, scratch))
    assert {(r.source_key, r.known_from, r.known_until, r.dt, r.temp) for r in got.collect()} == plain_periods(landings)
    assert got.count() == len(plain_periods(landings))
