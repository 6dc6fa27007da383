"""One bar per series and time: repeats collapse and the latest-received correction wins.

The winner of a (series, ts) group is the line with the greatest
``(received_at, source_file, open, high, low, close, volume)``; Spark orders a
null field below any value, so ``max`` over that struct is "descending, nulls
last".  ``max`` is a declarative aggregate, so each task pre-aggregates before
the shuffle and a group never has to be held in memory as a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.operators.lines import PRICE_COLUMNS, typed_lines

WINNER_ORDER = ["received_at", "source_file", *PRICE_COLUMNS]
BAR_COLUMNS = ["series", "ts", *PRICE_COLUMNS, "received_at"]


def winner_struct() -> Column:
    """Struct whose maximum is the winning line of a (series, ts) group."""
    return F.struct(*[F.col(c) for c in WINNER_ORDER])


def first_bar_of_day(raw: DataFrame) -> DataFrame:
    """Per (series, day ``d``): ``first_close``, the close of the day's first deduplicated bar.

    The first bar is the earliest ``ts`` of the day, and the winner rule picks its
    close among that time's lines.  ``max_by`` over (negated time, winner fields)
    does both in one aggregation that combines map-side, so only one row per
    (series, day) and task is shuffled instead of every line.
    """
    valid = typed_lines(raw).where("valid")
    order = F.struct((-F.unix_micros("ts")).alias("t"), *[F.col(c) for c in WINNER_ORDER])
    return valid.groupBy("series", F.to_date("ts").alias("d")).agg(F.max_by("close", order).alias("first_close"))


def dedupe_bars(raw: DataFrame) -> DataFrame:
    """Deduplicated bars from raw lines, with ``n_lines`` valid lines per (series, ts)."""
    valid = typed_lines(raw).where("valid")
    return dedupe_typed(valid)


def dedupe_typed(valid: DataFrame) -> DataFrame:
    """Deduplicate already typed valid lines (needs ``series, ts``, the winner columns)."""
    agg = valid.groupBy("series", "ts").agg(
        F.max(winner_struct()).alias("w"), F.count("*").alias("n_lines")
    )
    return agg.select(
        "series", "ts", *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS], F.col("w.received_at").alias("received_at"), "n_lines"
    )


def merge_bars(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert typed valid lines into a bar table keyed by (series, ts).

    A stored bar is replaced only when an incoming line beats it by the winner
    order; ``n_lines`` adds up.  Merging batch by batch therefore equals
    deduplicating all lines at once, whatever the batching.
    """
    cur = current.select(
        "series", "ts", F.struct(*[F.col(c) for c in WINNER_ORDER]).alias("w"), F.col("n_lines")
    )
    inc = incoming.select("series", "ts", winner_struct().alias("w"), F.lit(1).cast("bigint").alias("n_lines"))
    merged = cur.unionByName(inc).groupBy("series", "ts").agg(
        F.max("w").alias("w"), F.sum("n_lines").cast("bigint").alias("n_lines")
    )
    return merged.select(
        "series", "ts", *[F.col(f"w.{c}").alias(c) for c in PRICE_COLUMNS], F.col("w.received_at").alias("received_at"), "n_lines"
    )
