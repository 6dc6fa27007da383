"""Filling minute series on the session grid, checked against a brute-force fill."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from barcast.operators.fill import fill_missing_bars


def brute_force(bars):
    """Fill in plain Python: every weekday session minute between first and last bar."""
    by_series = {}
    for s, ts, o, h, lo, c, v in bars:
        by_series.setdefault(s, {})[ts] = (o, h, lo, c, v)
    out = {}
    for s, rows in by_series.items():
        if any(t.second for t in rows):
            continue
        first, last = min(rows), max(rows)
        t = first.replace(hour=0, minute=0)
        grid = set()
        while t <= last:
            if t.weekday() < 5:
                for m in range(375):
                    g = t + timedelta(minutes=555 + m)
                    if first <= g <= last:
                        grid.add(g)
            t += timedelta(days=1)
        times = sorted(grid | set(rows))
        prev = None
        for g in times:
            if g in rows:
                out[(s, g)] = (*rows[g], False)
                prev = rows[g][3]
            else:
                out[(s, g)] = (prev, prev, prev, prev, 0.0, True)
    return out


def test_fill_matches_brute_force(spark):
    # Bars made up for the test: a Friday afternoon, a weekend, a missing Monday,
    # a halt on Tuesday, and a second series with a bar off the whole minute.
    fri = datetime(2024, 1, 5, 15, 27)
    bars = [
        ("A", fri, 1.0, 2.0, 0.5, 1.5, 10.0),
        ("A", fri + timedelta(minutes=2), 1.5, 2.5, 1.0, 2.0, None),
        ("A", datetime(2024, 1, 9, 9, 15), 2.0, 3.0, 1.5, 2.5, 5.0),
        ("A", datetime(2024, 1, 9, 9, 20), 2.5, 3.0, 2.0, 2.2, 7.0),
        ("B", datetime(2024, 1, 9, 9, 15, 30), 1.0, 1.0, 1.0, 1.0, 1.0),
        ("B", datetime(2024, 1, 9, 9, 17), 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(bars, "series string, ts timestamp, open double, high double, low double, close double, volume double")
    got = {
        (r["series"], r["ts"]): (r["open"], r["high"], r["low"], r["close"], r["volume"], r["filled"])
        for r in fill_missing_bars(df).collect()
    }
    want = brute_force(bars)
    assert got == want
    # Friday 15:28, all of Monday, and Tuesday 09:16-09:19 are filled.
    assert sum(1 for v in got.values() if v[-1]) == 1 + 375 + 4
