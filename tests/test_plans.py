"""Physical plans: no Python in the hot path, no single-partition windows, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from barcast.plans import analysis, bars


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_feature_table_has_no_python_and_no_single_partition(spark, small_dir):
    p = plan(bars.feature_table(spark, small_dir))
    assert "SinglePartition" not in p
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "Window" in p


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(bars.feature_table(spark, small_dir))
    scan = [line for line in p.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("remarks" not in s and "source_file" not in s for s in scan)


def test_latest_bars_limits_each_series_before_the_shuffle(spark, small_dir):
    p = plan(bars.latest_bars(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_daily_top_movers_limits_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan(analysis.daily_top_movers(spark, small_dir))


def drift_rows(spark):
    rows = [("ONE", f"2024-0{1 + i % 4}-02 10:00:00", float(i), float(-i)) for i in range(40)]
    return spark.createDataFrame(rows, "series string, at string, a double, b double").selectExpr("series", "CAST(at AS timestamp_ntz) AS ts", "a", "b")
