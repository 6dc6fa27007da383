"""Small helpers for building inputs and comparing frames in tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from barcast.sources.tables import BAR_LINE_SCHEMA

# Twelve one-minute bars across a weekend, made up for the tests: they fill both
# moving-average frames and include a zero volume.
GOLDEN_BARS = [
    ("2024-01-05 15:22:00", "99", "101", "98", "100", "10"),
    ("2024-01-05 15:23:00", "100", "103", "99", "102", "12"),
    ("2024-01-05 15:24:00", "102", "103", "100", "101", "9"),
    ("2024-01-05 15:25:00", "101", "106", "101", "105", "20"),
    ("2024-01-05 15:26:00", "105", "106", "103", "104", "15"),
    ("2024-01-05 15:27:00", "104", "109", "104", "108", "18"),
    ("2024-01-05 15:28:00", "108", "108", "106", "107", "0"),
    ("2024-01-05 15:29:00", "107", "111", "107", "110", "25"),
    ("2024-01-08 09:15:00", "118", "121", "117", "120", "40"),
    ("2024-01-08 09:16:00", "120", "120", "117", "118", "22"),
    ("2024-01-08 09:17:00", "118", "122", "118", "121", "19"),
    ("2024-01-08 09:18:00", "121", "126", "120", "125", "30"),
]


def bar_lines(spark: SparkSession, bars, series: str = "TEST", received_at: str = "2024-01-09 00:00:00") -> DataFrame:
    """Raw bar lines (all text) from (date, open, high, low, close, volume) tuples."""
    from datetime import datetime

    at = datetime.fromisoformat(received_at)
    rows = [(series, *b, f"feed/{series}/x.csv", at, None) for b in bars]
    return spark.createDataFrame(rows, BAR_LINE_SCHEMA)


def close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def rows_equal(left, right, tol=1e-6) -> bool:
    if len(left) != len(right):
        return False
    for ra, rb in zip(left, right):
        for a, b in zip(ra, rb):
            if isinstance(a, float) or isinstance(b, float):
                if not close(a, b, tol):
                    return False
            elif a != b:
                return False
    return True


def sorted_rows(df: DataFrame, keys):
    return [tuple(r) for r in df.orderBy(*keys).collect()]
