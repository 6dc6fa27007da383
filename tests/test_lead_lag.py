"""The index's lead against a plain loop, on bars made up for the test."""

from __future__ import annotations

import random
from bisect import bisect_left
from datetime import datetime, timedelta

import numpy as np
import pytest

from barcast.operators.lead_lag import index_lead
from barcast.plans import analysis
from helpers import close as same

START = datetime(2024, 1, 5, 9, 15)


def plain(bars, index):
    quotes = sorted((ts, c) for s, ts, c in bars if s == index)
    times, out = [q[0] for q in quotes], {}
    for series in {s for s, *_ in bars if s != index}:
        rows = sorted((ts, c) for s, ts, c in bars if s == series)
        levels = [at and quotes[at - 1][1] for at in (bisect_left(times, ts + timedelta(seconds=60)) for ts, _ in rows)]
        moves = [
            (levels[i] / levels[i - 1] - 1, rows[i][1] / rows[i - 1][1] - 1, rows[i + 1][1] / rows[i][1] - 1)
            for i in range(1, len(rows) - 1)
            if levels[i] and levels[i - 1]
        ]
        if moves:
            x, same_bar, after = (np.array(c) for c in zip(*moves))
            out[series] = (len(moves), *(None if np.ptp(x) == 0 or np.ptp(y) == 0 else float(np.corrcoef(x, y)[0, 1]) for y in (same_bar, after)))
    return out


@pytest.mark.parametrize("block_size", [5, 100_000])
def test_equals_a_plain_loop_over_nights_and_gaps(spark, block_size):
    rng, bars = random.Random(4), []
    for day in (0, 1, 2, 6):
        for series, start, step, n in (("IDX", 40, 7, 150), ("A", 0, 60, 30), ("B", 13, 45, 20), ("FLAT", 0, 60, 12), ("DAILY", 5000, 60, 1)):
            if series == "IDX" and day == 2:
                continue  # a day without the index
            at = {start + i * step + rng.choice([0, 0, 3]) * (step > 3) for i in range(n)}
            bars += [(series, START + timedelta(days=day, seconds=s), 5.0 if series == "FLAT" else 100 + rng.random()) for s in at]
    bars += [("ONE", START, 1.0), ("EARLY", START - timedelta(days=9), 1.0), ("EARLY", START - timedelta(days=8), 2.0), ("EARLY", START - timedelta(days=7), 3.0)]
    df = spark.createDataFrame(bars, "series string, ts timestamp, close double").repartition(3)
    got, want = {r["series"]: tuple(r)[1:] for r in index_lead(df, "IDX", block_size).collect()}, plain(bars, "IDX")
    assert got.keys() == want.keys() and "ONE" not in got and want["FLAT"][1] is None
    assert all(same(a, b, 1e-9) for s in want for a, b in zip(got[s], want[s]))
    # Index bars after the last minute of all series change nothing.
    later = df.union(spark.createDataFrame([("IDX", START + timedelta(days=30, seconds=i), 1.0 + i) for i in range(5)], df.schema))
    assert {r["series"]: tuple(r)[1:] for r in index_lead(later, "IDX", block_size).collect()} == got


def test_planted_lead_is_found(spark):
    rng, bars, level, price, move = random.Random(5), [], 100.0, 50.0, 0.0
    for i in range(400):
        price *= 1 + move  # the series follows the index's move of the minute before
        move = rng.gauss(0, 0.01)
        level *= 1 + move
        bars += [("IDX", START + timedelta(minutes=i), level), ("A", START + timedelta(minutes=i), price)]
    row = index_lead(spark.createDataFrame(bars, "series string, ts timestamp, close double"), "IDX").first()
    assert row["corr_next"] == pytest.approx(1.0) and abs(row["corr_same"]) < 0.2


def test_job_on_the_bar_feed(spark, tiny_dir):
    rows = analysis.index_lead(spark, tiny_dir).collect()
    assert rows and all(r["series"] != "IDXW" and r["n_rows"] > 0 for r in rows)
    assert all(v is None or abs(v) <= 1 + 1e-9 for r in rows for v in r[2:])
