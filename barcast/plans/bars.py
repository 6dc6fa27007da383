"""Jobs over the raw bar feed: typing, quarantine, quality checks, deduplication,
positions, windows and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.operators import dedupe, features, indicators, lines
from barcast.operators.features import CHANGE_FEATURES, bar_windows, feature_rows
from barcast.operators.lines import PRICE_COLUMNS
from barcast.plans.workspace import fresh_area
from barcast.sources.tables import read_table


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_lines", spread=True)


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid bars (repeats and corrections kept), only the columns windows need."""
    return lines.load_bars(raw_lines(spark, data_dir)).select("series", "ts", *PRICE_COLUMNS)


def windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_windows(bars(spark, data_dir))


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines to typed bars; lines without a valid time or close are dropped."""
    return lines.load_bars(raw_lines(spark, data_dir))


def typed_bar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line typed, with validity and the count of cells that failed to parse."""
    return lines.typed_bar_lines(raw_lines(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines that cannot become bars, as sent and with the reason, to a quarantine table and return it."""
    rejected = lines.quarantine_lines(raw_lines(spark, data_dir))
    path = fresh_area(spark, "quarantine", data_dir)
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, counts of each data defect in the raw lines."""
    return lines.quality_report(raw_lines(spark, data_dir))


def ohlc_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose open, high, low and close contradict each other."""
    return lines.ohlc_violations(raw_lines(spark, data_dir))


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and day: late lines and the worst delay."""
    return lines.late_lines_report(raw_lines(spark, data_dir))


def missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and day: session minutes with and without a bar."""
    return lines.missing_minutes(raw_lines(spark, data_dir))


def orphan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series in the feed without an instrument record."""
    return lines.orphan_series(raw_lines(spark, data_dir), read_table(spark, data_dir, "instruments"))


def bars_before_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars dated before their instrument's listing date."""
    return lines.bars_before_listing(raw_lines(spark, data_dir), read_table(spark, data_dir, "instruments"))


def dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per series and time; the latest-received correction wins."""
    return dedupe.dedupe_bars(raw_lines(spark, data_dir))


def bar_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of every bar in its series, and the series' bar count."""
    from barcast.operators.positions import with_positions

    b = bars(spark, data_dir)
    positioned = with_positions(b)
    counts = b.groupBy("series").agg(F.count("*").alias("n_bars"))
    return positioned.join(counts, "series").select("series", "pos", "ts", "close", "n_bars")


def bar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous bar's five values for every bar."""
    return windows(spark, data_dir).select("series", "pos", "ts", *[f"lag_{c}" for c in PRICE_COLUMNS])


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five- and ten-bar trailing mean close and the distance from each."""
    return windows(spark, data_dir).select(
        "series", "pos", "ts", "ma_close_5", "diff_ma_5", "ma_close_10", "diff_ma_10"
    )


def next_close_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next bar's close and the change to it."""
    return windows(spark, data_dir).select("series", "pos", "ts", "close", "label_original", "label")


def bar_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """First differences of the five values and the simple return."""
    return windows(spark, data_dir).select(
        "series", "pos", "ts", *[f"diff_{c}" for c in PRICE_COLUMNS], "ret_prev"
    )


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest two bars of each series, newest first."""
    return features.latest_bars(bars(spark, data_dir), k=2)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the eight features and next-bar label of every usable bar."""
    return features.feature_table(bars(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's eight features packed in model order."""
    ft = feature_rows(windows(spark, data_dir))
    return ft.select("series", "pos", F.array(*[F.col(c) for c in CHANGE_FEATURES]).alias("features"), "label")


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential averages, relative strength and average true range of every deduplicated bar."""
    return indicators.technical_indicators(dedupe.dedupe_bars(raw_lines(spark, data_dir)))
