"""Complete minute series on the session grid, carrying the last close forward.

The grid is generated per (series, day) and the carry-forward runs per
(series, day) as well: the close carried into a day's first minutes comes from
a small per-day table, so no window ever spans a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.timecols import from_wall_seconds, wall_seconds
from barcast.operators.lines import SESSION_MINUTES, SESSION_OPEN_MINUTE

PRICE = ["open", "high", "low", "close", "volume"]


def session_grid(bars: DataFrame) -> DataFrame:
    """Weekday session minutes (09:15-15:29) from each series' first bar to its last."""
    spans = bars.groupBy("series").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    days = spans.select(
        "series",
        "first_ts",
        "last_ts",
        F.explode(F.sequence(F.to_date("first_ts"), F.to_date("last_ts"))).alias("day"),
    ).where(F.dayofweek("day").between(2, 6))
    # Spread the day rows before each expands into its session minutes.
    days = days.repartition("series", "day")
    minute = F.explode(F.sequence(F.lit(0), F.lit(SESSION_MINUTES - 1)))
    grid = days.select("series", "first_ts", "last_ts", "day", minute.alias("m"))
    start = wall_seconds(F.col("day").cast("timestamp")) + (F.lit(SESSION_OPEN_MINUTE) + F.col("m")) * 60
    grid = grid.select("series", "day", "first_ts", "last_ts", from_wall_seconds(start).alias("ts"))
    return grid.where(F.col("ts").between(F.col("first_ts"), F.col("last_ts"))).select("series", "day", "ts")


def fill_missing_bars(bars: DataFrame) -> DataFrame:
    """Minute series completed on the session grid; a missing minute repeats the last close.

    Only series whose every bar starts on a whole minute are filled.  Bars keep
    their own values (``filled`` false); bars off the grid are kept as they are.
    """
    on_minute = bars.groupBy("series").agg(F.max(F.second("ts") != 0).alias("off"))
    b = bars.join(on_minute.where(~F.col("off")).select("series"), "series").select(
        "series", F.to_date("ts").alias("day"), "ts", *PRICE
    )
    grid = session_grid(b)
    rows = grid.join(b, ["series", "day", "ts"], "full_outer")
    # One row per series and day (grid days and bar days): the close carried into it.
    last_close_of_day = b.groupBy("series", "day").agg(F.max_by("close", "ts").alias("day_close"))
    all_days = grid.select("series", "day").distinct().join(last_close_of_day, ["series", "day"], "full_outer")
    carry_w = Window.partitionBy("series").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = all_days.select(
        "series", "day", F.last("day_close", ignorenulls=True).over(carry_w).alias("carry_in")
    )
    rows = rows.join(carry_in, ["series", "day"], "left")
    in_day = Window.partitionBy("series", "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    prev_close = F.coalesce(F.last("close", ignorenulls=True).over(in_day), F.col("carry_in"))
    rows = rows.withColumn("prev_close", prev_close)
    filled = F.col("close").isNull()
    return rows.select(
        "series",
        "ts",
        *[F.when(filled, F.col("prev_close")).otherwise(F.col(c)).alias(c) for c in ["open", "high", "low", "close"]],
        F.when(filled, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        filled.alias("filled"),
    )
