"""Coarser bars from finer ones, daily bars, per-series summaries and daily returns.

Rolling bars up is one hash aggregation per (series, bucket): ``min_by`` /
``max_by`` pick the first open and last close without sorting, and all five
aggregates combine map-side, so a hot series is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.timecols import from_wall_seconds, wall_seconds

SECONDS_PER_DAY = 86_400


def _ohlcv_aggregates() -> list[Column]:
    return [
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("n_bars"),
    ]


def bucket_start(ts: Column, width_minutes: int) -> Column:
    """``ts`` floored to a multiple of ``width_minutes`` since midnight of its day."""
    width = width_minutes * 60
    if SECONDS_PER_DAY % width:
        raise ValueError("width must divide a day")
    return from_wall_seconds(F.floor(wall_seconds(ts) / width) * width)


def resample_bars(bars: DataFrame, width_minutes: int = 5) -> DataFrame:
    """One bar per series and ``width_minutes`` bucket from bars unique in (series, ts)."""
    return (
        bars.groupBy("series", bucket_start(F.col("ts"), width_minutes).alias("bucket"))
        .agg(*_ohlcv_aggregates())
    )


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per series and calendar day of ``ts``."""
    return bars.groupBy("series", F.to_date("ts").alias("day")).agg(*_ohlcv_aggregates())


def series_summary(bars: DataFrame) -> DataFrame:
    """Per series: bar count, first and last time, distinct days, close range and last close."""
    return bars.groupBy("series").agg(
        F.count("*").alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(F.to_date("ts")).alias("n_days"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max_by("close", "ts").alias("last_close"),
    )


def daily_returns(daily: DataFrame) -> DataFrame:
    """Close-to-close return from each series' previous day with bars.

    The window runs over daily bars, at most one row per series and day, so a
    series' partition is bounded by its number of trading days.
    """
    w = Window.partitionBy("series").orderBy("day")
    prev = F.lag("close", 1).over(w)
    return daily.select("series", "day", "close", prev.alias("prev_close")).withColumn(
        "ret", F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1)
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the ``k`` series with the largest absolute return (ties by series)."""
    w = Window.partitionBy("day").orderBy(F.abs("ret").desc(), F.col("series").asc())
    return (
        returns.where(F.col("ret").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "series", "ret")
    )


def intraday_gaps(bars: DataFrame, min_gap_seconds: int = 300) -> DataFrame:
    """Gaps longer than ``min_gap_seconds`` between consecutive bars of a series within a day.

    Halts show up as such gaps; nights and weekends do not, because the window
    runs per (series, day), which also bounds every window partition by a day.
    """
    w = Window.partitionBy("series", "day").orderBy("ts")
    b = bars.select("series", F.to_date("ts").alias("day"), "ts")
    gaps = b.withColumn("gap_start", F.lag("ts").over(w)).where(F.col("gap_start").isNotNull())
    seconds = F.unix_micros("ts") / 1_000_000 - F.unix_micros("gap_start") / 1_000_000
    return gaps.select(
        "series", "day", "gap_start", F.col("ts").alias("gap_end"), seconds.cast("bigint").alias("gap_seconds")
    ).where(F.col("gap_seconds") > min_gap_seconds)
