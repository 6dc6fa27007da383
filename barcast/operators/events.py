"""Hourly price bars built from an event table (series = event type).

``open`` and ``close`` are the values of the earliest and latest event by
``(ts, event_id)``; ``min_by`` / ``max_by`` over that struct pick them in one
hash aggregation without sorting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_bars(events: DataFrame, unit: str = "hour") -> DataFrame:
    e = events.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).select(
        F.col("event_type").alias("series"),
        F.col("ts").cast("timestamp").alias("ets"),
        "event_id",
        "value",
    )
    order = F.struct("ets", "event_id")
    return e.groupBy("series", F.date_trunc(unit, "ets").alias("ts")).agg(
        F.min_by("value", order).alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", order).alias("close"),
        F.count("*").cast("double").alias("volume"),
    )
