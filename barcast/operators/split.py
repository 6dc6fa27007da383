"""Time bounds, the train/test cutoff and the split of feature rows.

The cutoff is ``min ts + fraction x (max ts - min ts)`` in whole wall-clock epoch
seconds, truncated.  It is a one-row aggregate: Spark combines min and max
map-side, and only that row reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.timecols import from_wall_seconds, wall_seconds


@dataclass(frozen=True)
class Bounds:
    min_ts: datetime
    max_ts: datetime
    min_s: int
    max_s: int
    n_rows: int


def time_bounds(rows: DataFrame, ts: str = "ts") -> Bounds:
    """Earliest and latest time and the row count; raises ``ValueError`` on no rows."""
    r = rows.agg(
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
        F.min(wall_seconds(ts)).alias("min_s"),
        F.max(wall_seconds(ts)).alias("max_s"),
        F.count("*").alias("n"),
    ).first()
    if r is None or r["n"] == 0:
        raise ValueError("no feature rows: the input has no usable bars")
    return Bounds(r["min_ts"], r["max_ts"], r["min_s"], r["max_s"], r["n"])


def cutoff_seconds(bounds: Bounds, fraction: float) -> int:
    """Cutoff in wall-clock epoch seconds; ``0 < fraction < 1`` is required."""
    if not 0 < fraction < 1:
        raise ValueError("train fraction must be strictly between 0 and 1")
    return int(bounds.min_s + fraction * (bounds.max_s - bounds.min_s))


def cutoff_literal(seconds: int) -> Column:
    return from_wall_seconds(F.lit(seconds))


def split_label(seconds: int, ts: str = "ts") -> Column:
    """``train`` when ``ts`` is at or before the cutoff, else ``test``."""
    return F.when(wall_seconds(ts) <= seconds, "train").otherwise("test")


def split_counts(rows: DataFrame, seconds: int, ts: str = "ts") -> tuple[int, int]:
    """Train and test row counts in one pass; raises when either side is empty."""
    r = rows.agg(
        F.count_if(wall_seconds(ts) <= seconds).alias("train"),
        F.count_if(wall_seconds(ts) > seconds).alias("test"),
    ).first()
    train, test = int(r["train"]), int(r["test"])
    if train == 0 or test == 0:
        raise ValueError(f"the split leaves a side empty: {train} train rows, {test} test rows")
    return train, test
