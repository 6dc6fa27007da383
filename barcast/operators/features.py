"""Bar features and labels: lags, differences, moving averages, returns, next close.

All window columns come from one ``select`` over one window specification, so
Spark plans a single sort and window operator per block.  Offsets count rows,
not minutes: nights, weekends and halts do not shorten a frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.lines import PRICE_COLUMNS
from barcast.operators.positions import DEFAULT_BLOCK_SIZE, DEFAULT_ORDER, blocked, with_positions

MA_WINDOWS = (5, 10)

# Model features of the change preset, in the order the model reads them.
CHANGE_FEATURES = [
    "diff_open",
    "diff_high",
    "diff_low",
    "diff_close",
    "diff_volume",
    "diff_ma_5",
    "diff_ma_10",
    "ret_prev",
]

# Model features of the level preset, in the order the model reads them.
LEVEL_FEATURES = [
    "lag_open",
    "lag_high",
    "lag_low",
    "lag_close",
    "lag_volume",
    "ma_close_5",
    "ma_close_10",
    "ret_prev",
]

FEATURE_TABLE_COLUMNS = ["series", "pos", "ts", "close", *CHANGE_FEATURES, "label_original", "label"]


def simple_return(close: Column, prev_close: Column) -> Column:
    """(close - previous close) / previous close; 0.0 when the previous close is 0, null when it is null."""
    return F.when(prev_close == 0, F.lit(0.0)).otherwise((close - prev_close) / prev_close)


def window_columns(w: Window, ma_windows: Sequence[int] = MA_WINDOWS) -> list[Column]:
    """Lags of the five values, trailing mean closes and the next close, over ``w``."""
    cols = [F.lag(c, 1).over(w).alias(f"lag_{c}") for c in PRICE_COLUMNS]
    cols += [F.avg("close").over(w.rowsBetween(1 - n, 0)).alias(f"ma_close_{n}") for n in ma_windows]
    cols.append(F.lead("close", 1).over(w).alias("label_original"))
    return cols


def derived_columns(ma_windows: Sequence[int] = MA_WINDOWS) -> list[Column]:
    """Differences, distances from the moving averages, return and change label."""
    cols = [(F.col(c) - F.col(f"lag_{c}")).alias(f"diff_{c}") for c in PRICE_COLUMNS]
    cols += [(F.col("close") - F.col(f"ma_close_{n}")).alias(f"diff_ma_{n}") for n in ma_windows]
    cols.append(simple_return(F.col("close"), F.col("lag_close")).alias("ret_prev"))
    cols.append((F.col("label_original") - F.col("close")).alias("label"))
    return cols


def bar_windows(
    bars: DataFrame,
    keys: Sequence[str] = ("series",),
    order: Sequence[str] = DEFAULT_ORDER,
    block_size: int = DEFAULT_BLOCK_SIZE,
    bucket_unit: str = "hour",
    ma_windows: Sequence[int] = MA_WINDOWS,
) -> DataFrame:
    """Every bar with ``pos``, lags, moving averages, next close and all derived columns.

    Positions and windows are exact and computed in bounded blocks (see
    :mod:`barcast.operators.positions`), so a huge series is spread over many tasks.
    """
    keys = list(keys)
    positioned = with_positions(bars, keys=keys, order=order, bucket_unit=bucket_unit)
    return bar_windows_positioned(positioned, keys=keys, block_size=block_size, ma_windows=ma_windows)


def bar_windows_positioned(
    positioned: DataFrame,
    keys: Sequence[str] = ("series",),
    block_size: int = DEFAULT_BLOCK_SIZE,
    ma_windows: Sequence[int] = MA_WINDOWS,
) -> DataFrame:
    """Window and derived columns for bars that already carry exact positions ``pos``."""
    keys = list(keys)
    back = max(max(ma_windows) - 1, 1)
    copies, w = blocked(positioned, back=back, ahead=1, keys=keys, block_size=block_size)
    windowed = copies.select("*", *window_columns(w, ma_windows)).where("_home").drop("_block", "_home")
    return windowed.select("*", *derived_columns(ma_windows))


def feature_condition(features: Sequence[str] = CHANGE_FEATURES) -> Column:
    """True for bars whose previous open, high, low, close, label and features are all non-null."""
    required = ["lag_open", "lag_high", "lag_low", "lag_close", "label", *features]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def feature_rows(windowed: DataFrame, features: Sequence[str] = CHANGE_FEATURES) -> DataFrame:
    """Keep bars that make feature rows; dropped bars have already fed their neighbours' windows."""
    return windowed.where(feature_condition(features))


def feature_table(bars: DataFrame, keys: Sequence[str] = ("series",), **kwargs) -> DataFrame:
    """Per series, the eight change features and the next-bar label of every usable bar."""
    return feature_rows(bar_windows(bars, keys=keys, **kwargs)).select(
        *keys, *[c for c in FEATURE_TABLE_COLUMNS if c not in keys]
    )


def last_bar_windows(bars: DataFrame, keys: Sequence[str] = ("series",), order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Window and derived columns of each series' last bar (series with two bars or more).

    The last bar's windows reach nine bars back, so only the newest ten bars of each
    series are windowed; each task keeps at most ten per series before the shuffle.
    Positions inside the result count from the start of those ten bars.
    """
    keys = list(keys)
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    tail = bars.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= max(MA_WINDOWS)).drop("_k")
    w = bar_windows(tail, keys=keys, order=order)
    return w.where(F.col("label_original").isNull() & F.col("lag_close").isNotNull())


def latest_bars(bars: DataFrame, k: int = 2, keys: Sequence[str] = ("series",), order: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Per series, the ``k`` bars with the highest positions, ``rank`` 1 the newest.

    A running top-k per series (``max_by`` keeps no list) would still need a
    shuffle; here each task keeps only its ``k`` newest rows per series before the
    shuffle, so the shuffled data is at most ``k`` rows per series per task.
    """
    keys = list(keys)
    desc = [F.col(c).desc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*desc)
    ranked = bars.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), *order)
