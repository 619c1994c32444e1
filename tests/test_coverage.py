"""Daily coverage of the watch list against a plain count."""

from __future__ import annotations

import datetime as dt

from meteospark.operators.coverage import watchlist_daily_coverage


def test_coverage_follows_the_change_log(spark):
    day = lambda d, h=0: dt.datetime(2025, 1, d, h, tzinfo=dt.timezone.utc)
    cities = [(1, "North Bay", day(1)), (2, "north bay", day(2, 5)), (3, "Salt", day(3)), (4, "Idle", day(1)), (5, None, day(9))]
    changes = [(1, 1, True, day(1)), (2, 1, False, day(3)), (3, 1, True, day(3)), (4, 2, True, day(1)), (5, 2, False, day(4, 1)),
               (6, 3, True, day(4)), (7, 99, True, day(1)), (8, 1, False, day(5, 9)), (9, 1, True, day(5, 10))]
    raw = [(dt.date(2024, 12, 31),), *[(dt.date(2025, 1, d),) for d in (1, 2, 3, 4, 5, 5)], (None,)]
    seen = [(dt.date(2025, 1, d), "north_bay_weather") for d in (2, 2, 4, 5)]
    got = watchlist_daily_coverage(
        spark.createDataFrame(cities, "city_id long, requested_city string, added_at timestamp"),
        spark.createDataFrame(changes, "change_id long, city_id long, active boolean, changed_at timestamp"),
        spark.createDataFrame(raw, "run_date date"), spark.createDataFrame(seen, "run_date date, source_key string")).collect()

    want = []
    for (date,) in sorted({r for r in raw if r[0]}):
        end = dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
        listed = [c for c in cities if c[2] < end]
        last = {c: max(((at, i, on) for i, city, on, at in changes if city == c and at < end), default=(0, 0, False))[2] for c in range(9)}
        active = [c for c in listed if last[c[0]]]
        covered = [c for c in active if (date, c[1].lower().replace(" ", "_") + "_weather") in seen]
        want.append((date, len(listed), len(active), len(active) / len(listed) if listed else None,
                     len(covered), len(covered) / len(active) if active else None))
    assert sorted(map(tuple, got)) == want
