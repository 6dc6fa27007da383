"""Exact row positions and row-offset windows per series, without one task per series.

A plain ``Window.partitionBy("series")`` sends every bar of a series to one task;
with one series holding a large share of all bars, that task becomes the whole
job.  The two steps below keep every window exact while bounding the rows any
one task sees:

1. **Positions.**  Bars are bucketed by time (``bucket_unit``, an hour by
   default).  A small table counts bars per (series, bucket); a running sum over
   it gives each bucket's first position.  ``row_number`` inside
   (series, bucket) plus that offset is the bar's 0-based place in its series.
   The join and the ``row_number`` share one hash partitioning on
   (series, bucket), so the bars are shuffled once.

2. **Blocked windows.**  With block size ``B``, a bar at position ``p`` is
   copied into every block ``(p - ahead) div B .. (p + back) div B`` whose rows
   may need it as a neighbour.  Windows run per (series, block) ordered by
   position, and each block keeps only its own rows.  Each bar is copied
   ``1 + (back + ahead) / B`` times on average.

Ties in time are broken by the value columns, so positions, and everything
computed from them, do not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ORDER = ["ts", "open", "high", "low", "close", "volume"]
DEFAULT_BLOCK_SIZE = 100_000


def _order_columns(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def with_positions(
    bars: DataFrame,
    keys: Sequence[str] = ("series",),
    order: Sequence[str] = DEFAULT_ORDER,
    bucket_unit: str = "hour",
    pos_col: str = "pos",
) -> DataFrame:
    """Add the 0-based position of each row within its series in ``order``.

    ``order[0]`` must be the time column; rows are bucketed on it.
    """
    keys = list(keys)
    time_col = order[0]
    b = bars.withColumn("_bucket", F.date_trunc(bucket_unit, time_col))
    counts = b.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)],
        F.col("_bucket").alias("_offset_bucket"),
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
    )
    # Null-safe on the keys: a null key is a series of its own.
    cond = [b[k].eqNullSafe(offsets[f"_key_{i}"]) for i, k in enumerate(keys)]
    joined = b.join(offsets, [*cond, b["_bucket"] == offsets["_offset_bucket"]]).drop(
        *[f"_key_{i}" for i in range(len(keys))], "_offset_bucket"
    )
    local = Window.partitionBy(*keys, "_bucket").orderBy(*_order_columns(order))
    return joined.withColumn(pos_col, (F.col("_offset") + F.row_number().over(local) - 1).cast("bigint")).drop(
        "_bucket", "_offset"
    )


def blocked(
    positioned: DataFrame,
    back: int,
    ahead: int,
    keys: Sequence[str] = ("series",),
    block_size: int = DEFAULT_BLOCK_SIZE,
    pos_col: str = "pos",
) -> tuple[DataFrame, Window]:
    """Copy rows into overlapping blocks so windows reaching ``back`` rows behind and
    ``ahead`` rows ahead are exact inside each block.

    Returns the copied rows (with ``_block`` and ``_home``) and the window to use.
    Callers compute their window columns, then keep rows where ``_home`` is true.
    """
    if block_size <= back + ahead:
        raise ValueError("block_size must exceed the window reach")
    p = F.col(pos_col)
    first = F.floor(F.greatest(p - ahead, F.lit(0)) / block_size)
    last = F.floor((p + back) / block_size)
    copies = positioned.withColumn("_block", F.explode(F.sequence(first, last))).withColumn(
        "_home", F.col("_block") == F.floor(p / block_size)
    )
    w = Window.partitionBy(*keys, "_block").orderBy(pos_col)
    return copies, w


def plain_window(keys: Sequence[str] = ("series",), pos_col: str = "pos") -> Window:
    """The per-series window that ``blocked`` reproduces; one task per series."""
    return Window.partitionBy(*keys).orderBy(pos_col)
