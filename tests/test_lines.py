"""Typing, quarantine and quality checks of raw bar lines."""

from __future__ import annotations

from datetime import datetime

from barcast.operators import dedupe, lines
from barcast.sources.tables import BAR_LINE_SCHEMA

AT = datetime(2024, 1, 9)


def raw(spark, rows):
    return spark.createDataFrame(
        [(s, d, o, h, l, c, v, f, r or AT, None) for s, d, o, h, l, c, v, f, r in rows], BAR_LINE_SCHEMA
    )


# Lines made up for the tests, with the defects the feed is known to deliver.
DIRTY = [
    ("A", "2024-01-05 10:00:00", " 1.5\t", "2", "1", "1.5", "10", "f.csv", None),
    ("A", "2024/01/05 10:01", "1", "2", "1", "1.5", "10", "f.csv", None),
    ("A", "2024-01-05 10:02:00", "1", "2", "1", "abc", "10", "f.csv", None),
    ("A", "2024-01-05 10:03:00", "1", "2", "1", "Infinity", "1.0", "f.csv", None),
    ("A", "05-01-2024 10:04:00", "1", "2", "1", "2", "10", "f.csv", None),
    ("A", "2024-01-05T10:05:00", "1", "2", "1", "2", "10", "f.csv", None),
    ("A", None, "1", "2", "1", "2", "10", "f.csv", None),
    ("A", "2024-01-05 10:06:00", "NaN", "1d", "", "2", None, "f.csv", None),
    ("A", "2024-01-05 10:07:00", "1", "1", "2", "1.5", "10", "f.csv", None),
]


def test_typing_is_strict(spark):
    t = {r["raw_date"]: r for r in lines.typed_lines(raw(spark, DIRTY)).collect()}
    assert t["2024-01-05 10:00:00"]["open"] == 1.5
    assert t["2024/01/05 10:01"]["ts"] is None
    assert t["05-01-2024 10:04:00"]["ts"] is None
    assert t["2024-01-05T10:05:00"]["ts"] is None
    assert t["2024-01-05 10:02:00"]["close"] is None
    assert t["2024-01-05 10:03:00"]["close"] is None
    r = t["2024-01-05 10:06:00"]
    assert (r["open"], r["high"], r["low"], r["volume"], r["valid"]) == (None, None, None, None, True)


def test_bad_cells_count(spark):
    got = {r["ts"]: r["bad_cells"] for r in lines.typed_bar_lines(raw(spark, DIRTY)).collect() if r["ts"] is not None}
    # "NaN", "1d" and the empty cell all fail; the null volume is not a failed cell.
    assert got[datetime(2024, 1, 5, 10, 6)] == 3
    assert got[datetime(2024, 1, 5, 10, 2)] == 1


def test_every_line_lands_once(spark):
    df = raw(spark, DIRTY)
    loaded = lines.load_bars(df).count()
    quarantined = lines.quarantine_lines(df).collect()
    assert loaded + len(quarantined) == len(DIRTY)
    reasons = sorted(r["reason"] for r in quarantined)
    assert reasons == ["bad_close", "bad_close", "bad_time", "bad_time", "bad_time", "bad_time"]


def test_ohlc_rules_report_first_broken(spark):
    got = {r["ts"].minute: r["rule"] for r in lines.ohlc_violations(raw(spark, DIRTY)).collect()}
    assert got == {7: "high_below_low"}


def test_dedupe_keeps_latest_correction(spark):
    rows = [
        ("A", "2024-01-05 10:00:00", "1", "2", "1", "1.5", "10", "a.csv", datetime(2024, 1, 5, 10, 1)),
        ("A", "2024-01-05 10:00:00", "1", "2", "1", "1.5", "10", "a.csv", datetime(2024, 1, 5, 10, 1)),
        ("A", "2024-01-05 10:00:00", "1", "2", "1", "1.7", "10", "a_r1.csv", datetime(2024, 1, 6, 9, 0)),
        ("A", "2024-01-05 10:01:00", "1", "2", "1", "1.6", "10", "a.csv", datetime(2024, 1, 5, 10, 2)),
    ]
    got = {r["ts"].minute: (r["close"], r["n_lines"]) for r in dedupe.dedupe_bars(raw(spark, rows)).collect()}
    assert got == {0: (1.7, 3), 1: (1.6, 1)}


def test_dedupe_ignores_line_order_and_repeats(spark):
    rows = [
        ("A", "2024-01-05 10:00:00", "1", "2", "1", "1.5", "10", "a.csv", datetime(2024, 1, 5, 10, 1)),
        ("A", "2024-01-05 10:00:00", "1", "2", "1", "1.9", "10", "b.csv", datetime(2024, 1, 5, 10, 1)),
    ]
    a = dedupe.dedupe_bars(raw(spark, rows)).drop("n_lines").collect()
    b = dedupe.dedupe_bars(raw(spark, list(reversed(rows)) + rows[:1])).drop("n_lines").collect()
    assert a == b and a[0]["close"] == 1.9


def test_merge_batches_equals_dedupe_all(spark):
    rows = [
        ("A", "2024-01-05 10:00:00", "1", "2", "1", "1.5", "10", "a.csv", datetime(2024, 1, 5, 10, 1)),
        ("A", "2024-01-05 10:00:00", "1", "2", "1", "1.7", "10", "a_r1.csv", datetime(2024, 1, 6, 9, 0)),
        ("A", "2024-01-05 10:01:00", "1", "2", "1", "1.6", "10", "a.csv", datetime(2024, 1, 5, 10, 2)),
    ]
    valid = lines.typed_lines(raw(spark, rows)).where("valid")
    first = dedupe.dedupe_typed(valid.where("close < 1.65"))
    merged = dedupe.merge_bars(first.withColumn("source_file", first["series"]).select(
        "series", "ts", "received_at", "source_file", *lines.PRICE_COLUMNS, "n_lines"), valid.where("close > 1.65"))
    want = dedupe.dedupe_bars(raw(spark, rows)).orderBy("ts").collect()
    got = merged.orderBy("ts").collect()
    assert [(r["close"], r["n_lines"]) for r in got] == [(r["close"], r["n_lines"]) for r in want]


def test_number_columns_equal_one_step_parse(spark):
    from pyspark.sql import functions as F

    from barcast.functions.parsing import number_columns, parse_number

    cells = [" 12 ", "\t-3e-2", "+.5", "7.", "1e999", "-1e999", "NaN", "nan", "Infinity", "1d", "0x10", "", " ", None, "1,5", "2e", "-0"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    one = {r["i"]: r["v"] for r in df.select("i", parse_number("cell").alias("v")).collect()}
    two = {r["i"]: r["v"] for r in number_columns(df, {"v": F.col("cell")}, ["i"]).collect()}
    assert one == two
    assert [two[i] for i in range(len(cells))] == [
        12.0, -0.03, 0.5, 7.0, None, None, None, None, None, None, None, None, None, None, None, None, -0.0,
    ]
