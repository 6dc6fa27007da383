"""Bar files and in-memory requests as inputs."""

from __future__ import annotations

from barcast.operators import features, lines
from barcast.plans import events
from barcast.sources import read_bar_csv, write_bar_csv


def test_csv_round_trip_gives_the_same_features(spark, tiny_dir, scratch):
    bars = events.event_bars(spark, tiny_dir)
    as_text = bars.selectExpr(
        "series", "date_format(ts, 'yyyy-MM-dd HH:mm:ss') AS date",
        *[f"CAST({c} AS string) AS {c}" for c in ("open", "high", "low", "close", "volume")],
    )
    write_bar_csv(as_text, f"{scratch}/bars_csv")
    back = lines.load_bars(read_bar_csv(spark, f"{scratch}/bars_csv")).select("series", "ts", *lines.PRICE_COLUMNS)
    a = features.feature_table(back).orderBy("series", "pos").collect()
    b = features.feature_table(bars).orderBy("series", "pos").collect()
    assert a == b and len(a) == 858


def test_single_series_file_without_series_column(spark, scratch):
    # A one-series export made up for the test, in the plain date/open/high/low/close/volume layout.
    with open(f"{scratch}/one.csv", "w") as f:
        f.write("date,open,high,low,close,volume\n")
        for i in range(12):
            f.write(f"2024-01-05 10:{i:02d}:00,{100 + i},{101 + i},{99 + i},{100 + i},{10 + i}\n")
    raw = lines.with_series(read_bar_csv(spark, f"{scratch}/one.csv"), "ONE")
    rows = features.feature_table(lines.load_bars(raw).select("series", "ts", *lines.PRICE_COLUMNS)).collect()
    assert len(rows) == 10 and all(r["diff_close"] == 1.0 for r in rows)
