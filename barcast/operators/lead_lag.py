"""How one shared series, such as a broad index, moves with and ahead of all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.timecols import wall_seconds
from barcast.operators.positions import DEFAULT_BLOCK_SIZE, blocked, with_positions

BAR_SECONDS = 60
_DAY_MINUTES = 24 * 60


def with_level(bars: DataFrame, index: DataFrame, known_after: int = BAR_SECONDS) -> DataFrame:
    """Add ``level``: the close of the last ``index`` bar that begins before ``ts + known_after`` seconds.

    Both tables have ``ts`` in whole seconds; ``index`` has one bar a second at most.  The
    index is kept as one row a minute: its closes within the minute, never more than 60, and
    the last one before it.  So bars meet it by an equality join, and what is sorted grows
    with the calendar, not with the number of bars.
    """
    until = wall_seconds("ts") + known_after
    bars = bars.withColumn("_until", until).withColumn("_minute", F.floor(F.col("_until") / 60))
    second = wall_seconds("ts")
    quotes = index.select(F.floor(second / 60).alias("_minute"), F.struct(second.alias("second"), "close").alias("quote"))
    minutes = quotes.groupBy("_minute").agg(F.sort_array(F.collect_list("quote")).alias("_quotes"))
    minutes = bars.select("_minute").distinct().join(minutes, "_minute", "full")
    minutes = minutes.withColumn("day", F.floor(F.col("_minute") / _DAY_MINUTES)).withColumn("last", F.try_element_at("_quotes", F.lit(-1))["close"])

    def before(order: str, *day: str) -> Column:
        return F.last("last", ignorenulls=True).over(Window.partitionBy(*day).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    days = minutes.groupBy("day").agg(F.max_by("last", F.when(F.col("last").isNotNull(), F.col("_minute"))).alias("last"))
    days = days.select("day", before("day").alias("earlier"))  # one row a day
    minutes = minutes.withColumn("_before", before("_minute", "day")).join(days, "day").select("_minute", "_quotes", F.coalesce("_before", "earlier").alias("_before"))
    joined = bars.join(minutes, "_minute")
    within = F.try_element_at(F.filter("_quotes", lambda q: q["second"] < F.col("_until")), F.lit(-1))["close"]
    return joined.withColumn("level", F.coalesce(within, "_before")).drop("_minute", "_until", "_quotes", "_before")


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation; null where either side has one value only."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def index_lead(bars: DataFrame, index: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per series, the correlation of the index's moves with its own return now and one bar later.

    ``bars`` has one row per series and time with a close above 0.  A bar's index level is the
    last one known when the bar's minute ends.  Moves run from each bar of the series to its
    next, nights included; bars without a neighbour on both sides or an earlier level don't count.
    """
    bars, is_index = bars.select("series", "ts", "close"), F.col("series").eqNullSafe(index)
    others = with_level(bars.where(~is_index), bars.where(is_index))
    copies, w = blocked(with_positions(others, order=["ts"]), back=1, ahead=1, block_size=block_size)
    moves = copies.select(
        "series",
        "_home",
        (F.col("close") / F.lag("close").over(w) - 1).alias("ret"),
        (F.col("level") / F.lag("level").over(w) - 1).alias("index_ret"),
        (F.lead("close").over(w) / F.col("close") - 1).alias("next_ret"),
    )
    moves = moves.where("_home").dropna(subset=["ret", "index_ret", "next_ret"])
    return moves.groupBy("series").agg(
        F.count("*").alias("n_rows"), _correlation("index_ret", "ret").alias("corr_same"), _correlation("index_ret", "next_ret").alias("corr_next")
    )
