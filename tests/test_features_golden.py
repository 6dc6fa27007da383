"""Features, split and baseline errors on twelve hand-made bars with known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barcast.operators import features, lines, split
from barcast.operators.metrics import forecast_metrics
from helpers import GOLDEN_BARS, bar_lines

EXPECTED = {
    # bar: diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev, label_original, label
    2: (1, 2, 1, 2, 2, 1, 1, 0.02, 101, -1),
    3: (2, 0, 1, -1, -3, 0, 0, -0.009804, 105, 4),
    4: (-1, 3, 1, 4, 11, 3, 3, 0.039604, 104, -1),
    5: (4, 0, 2, -1, -5, 1.6, 1.6, -0.009524, 108, 4),
    6: (-1, 3, 1, 4, 3, 4, 4.666667, 0.038462, 107, -1),
    7: (4, -1, 2, -1, -18, 2, 3.142857, -0.009259, 110, 3),
    8: (-1, 3, 1, 3, 25, 3.2, 5.375, 0.028037, 120, 10),
    9: (11, 10, 10, 10, 15, 10.2, 13.666667, 0.090909, 118, -2),
    10: (2, -1, 0, -2, -18, 5.4, 10.5, -0.016667, 121, 3),
    11: (-2, 2, 1, 3, -3, 5.8, 11.4, 0.025424, 125, 4),
}
COLS = [*features.CHANGE_FEATURES, "label_original", "label"]


def golden_features(spark, bars=GOLDEN_BARS, **kwargs):
    b = lines.load_bars(bar_lines(spark, bars)).select("series", "ts", *lines.PRICE_COLUMNS)
    return features.feature_table(b, **kwargs)


@pytest.mark.parametrize("block_size", [11, 100_000])
def test_golden_feature_table(spark, block_size):
    rows = golden_features(spark, block_size=block_size).orderBy("pos").collect()
    assert [r["pos"] + 1 for r in rows] == list(range(2, 12))
    for r in rows:
        want = EXPECTED[r["pos"] + 1]
        got = [r[c] for c in COLS]
        assert got == pytest.approx(want, abs=1e-6), r["pos"]


def test_golden_split_and_naive_errors(spark):
    rows = golden_features(spark)
    b = split.time_bounds(rows)
    cut = split.cutoff_seconds(b, 0.8)
    cutoff = spark.range(1).select(split.cutoff_literal(cut).cast("string").alias("c")).first()["c"]
    assert cutoff == "2024-01-07 20:06:12"
    assert split.split_counts(rows, cut) == (7, 3)
    test = rows.where(split.split_label(cut) == "test").withColumn("forecast", F.col("close"))
    m = forecast_metrics(test).first()
    assert m["rmse"] == pytest.approx(3.109126, abs=1e-6)
    assert m["mae"] == pytest.approx(3.0, abs=1e-9)
    assert m["r2"] == pytest.approx(-0.175676, abs=1e-6)


def test_shuffled_input_gives_same_rows(spark):
    import random

    bars = list(GOLDEN_BARS)
    random.Random(7).shuffle(bars)
    a = golden_features(spark).orderBy("pos").collect()
    b = golden_features(spark, bars).orderBy("pos").collect()
    assert a == b


def test_empty_close_and_nan_close_drop_the_bar(spark):
    for bad in ("", "NaN", None):
        bars = [list(b) for b in GOLDEN_BARS]
        bars[4][4] = bad
        rows = golden_features(spark, [tuple(b) for b in bars]).orderBy("ts").collect()
        assert len(rows) == 9
        bar6 = [r for r in rows if r["ts"].minute == 27][0]
        assert bar6["diff_close"] == pytest.approx(3)


def test_empty_volume_drops_bar_and_next(spark):
    bars = [list(b) for b in GOLDEN_BARS]
    bars[4][5] = ""
    rows = golden_features(spark, [tuple(b) for b in bars]).collect()
    assert len(rows) == 8
    minutes = {r["ts"].minute for r in rows}
    assert 26 not in minutes and 27 not in minutes


def test_zero_previous_close_gives_zero_return(spark):
    bars = [list(b) for b in GOLDEN_BARS]
    bars[4][4] = "0"
    rows = golden_features(spark, [tuple(b) for b in bars]).collect()
    bar6 = [r for r in rows if r["ts"].minute == 27][0]
    assert bar6["ret_prev"] == 0.0


def test_equal_times_order_by_open(spark):
    bars = [list(b) for b in GOLDEN_BARS]
    bars[5][0] = bars[4][0]
    b = lines.load_bars(bar_lines(spark, [tuple(x) for x in bars])).select("series", "ts", *lines.PRICE_COLUMNS)
    from barcast.operators.positions import with_positions

    pos = {r["open"]: r["pos"] for r in with_positions(b).collect()}
    assert pos[104.0] == 4 and pos[105.0] == 5


def test_series_do_not_mix(spark):
    a = lines.load_bars(bar_lines(spark, GOLDEN_BARS, "AAA"))
    b = lines.load_bars(bar_lines(spark, GOLDEN_BARS[:6], "BBB"))
    both = a.unionByName(b).select("series", "ts", *lines.PRICE_COLUMNS)
    got = features.feature_table(both).where("series = 'AAA'").drop("series").orderBy("pos").collect()
    alone = golden_features(spark).drop("series").orderBy("pos").collect()
    assert got == alone


def test_fraction_must_be_inside_zero_one(spark):
    b = split.time_bounds(golden_features(spark))
    for bad in (0.0, 1.0):
        with pytest.raises(ValueError):
            split.cutoff_seconds(b, bad)


def test_no_feature_rows_fails_clearly(spark):
    with pytest.raises(ValueError):
        split.time_bounds(golden_features(spark, GOLDEN_BARS[:2]))


def test_later_bar_never_changes_earlier_features(spark):
    base = golden_features(spark).where("pos < 9").orderBy("pos").collect()
    bars = [list(b) for b in GOLDEN_BARS]
    bars[11][4] = "999"
    changed = golden_features(spark, [tuple(b) for b in bars]).where("pos < 9").orderBy("pos").collect()
    assert base[:-1] == changed[:-1]


def test_last_bar_windows_equal_full_windows(spark, small_dir):
    from barcast.plans import bars as bar_jobs

    b = bar_jobs.bars(spark, small_dir)
    cols = ["series", "ts", "close", *features.CHANGE_FEATURES]
    full = features.bar_windows(b).where("label_original IS NULL AND lag_close IS NOT NULL").select(*cols)
    tail = features.last_bar_windows(b).select(*cols)
    assert sorted(full.collect()) == sorted(tail.collect())
