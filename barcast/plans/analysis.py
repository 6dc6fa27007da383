"""Jobs over deduplicated bars and feature rows: resampling, daily moves, the time
split, baseline errors and feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.timecols import from_wall_seconds, wall_seconds
from barcast.operators import fill, lead_lag, resample, split, stats
from barcast.operators.features import CHANGE_FEATURES
from barcast.operators.metrics import forecast_metrics
from barcast.plans import bars as bar_jobs
from barcast.plans.workspace import materialize

DEFAULT_FRACTION = 0.8


#: The series that follows the whole market.
BROAD_INDEX = "IDXW"


def deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    return bar_jobs.dedupe_bars(spark, data_dir).drop("n_lines", "received_at")


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of all series, written once to the checkpoint folder for reuse."""
    return materialize(bar_jobs.feature_table(spark, data_dir))


def split_rows(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION) -> tuple[DataFrame, int]:
    """Feature rows and the cutoff (wall-clock epoch seconds) at ``fraction`` of their time."""
    rows = feature_rows(spark, data_dir)
    return rows, split.cutoff_seconds(split.time_bounds(rows), fraction)


def resample_bars(spark: SparkSession, data_dir: str, width_minutes: int = 5) -> DataFrame:
    """Deduplicated bars rolled up into ``width_minutes`` bars per series."""
    return resample.resample_bars(deduped(spark, data_dir), width_minutes)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bar per series and trading day."""
    return resample.daily_bars(deduped(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: bar count, span, distinct days and close range."""
    return resample.series_summary(deduped(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close return of each series between its trading days."""
    return resample.daily_returns(daily_bars(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's five series with the largest absolute return."""
    return resample.top_movers(daily_returns(spark, data_dir), 5)


def fill_missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute series completed on the weekday session grid."""
    return fill.fill_missing_bars(deduped(spark, data_dir))


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest feature-row time and the row count; fails on no rows."""
    b = split.time_bounds(bar_jobs.feature_table(spark, data_dir))
    return spark.range(1).select(
        from_wall_seconds(F.lit(b.min_s)).alias("min_ts"),
        from_wall_seconds(F.lit(b.max_s)).alias("max_ts"),
        F.lit(b.n_rows).cast("bigint").alias("n_rows"),
    )


def time_cutoff(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """The train/test cutoff at ``fraction`` of the feature rows' elapsed time."""
    b = split.time_bounds(bar_jobs.feature_table(spark, data_dir))
    seconds = split.cutoff_seconds(b, fraction)
    return spark.range(1).select(F.lit(float(fraction)).alias("fraction"), from_wall_seconds(F.lit(seconds)).alias("cutoff"))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row labelled train or test by one shared cutoff."""
    rows, cut = split_rows(spark, data_dir)
    return rows.select("series", "pos", "ts", split.split_label(cut).alias("split"))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cutoff and the row count on each side; fails if a side is empty."""
    rows, cut = split_rows(spark, data_dir)
    train, test = split.split_counts(rows, cut)
    return spark.range(1).select(
        from_wall_seconds(F.lit(cut)).alias("cutoff"),
        F.lit(train).cast("bigint").alias("train_rows"),
        F.lit(test).cast("bigint").alias("test_rows"),
    )


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, cut = split_rows(spark, data_dir)
    return rows.where(wall_seconds("ts") > cut)


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the no-change forecast (next close = close) on the test rows."""
    t = test_rows(spark, data_dir).withColumn("forecast", F.col("close"))
    return forecast_metrics(t, count_name="test_rows")


def naive_metrics_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the no-change forecast per series on the shared test period."""
    t = test_rows(spark, data_dir).withColumn("forecast", F.col("close"))
    m = forecast_metrics(t, keys=["series"], count_name="test_rows")
    return m.select("series", "test_rows", "rmse", "mae", "r2")


def return_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: correlation of a bar's close change with the next change."""
    return stats.return_autocorrelation(bar_jobs.feature_table(spark, data_dir))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: approximate percentiles of the one-bar return."""
    return stats.quantile_table(bar_jobs.feature_table(spark, data_dir))


def anomalous_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows whose return lies outside their series' 1st-99th percentile band."""
    return stats.anomalous_bars(feature_rows(spark, data_dir))


def feature_stats_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation and range of each feature and the label per side."""
    rows, cut = split_rows(spark, data_dir)
    return stats.stats_by_split(rows, cut)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each feature between train and test periods."""
    rows, cut = split_rows(spark, data_dir)
    return stats.feature_drift(rows, cut)


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training standard deviation and scale of each model feature."""
    rows, cut = split_rows(spark, data_dir)
    return stats.scaler_stats(rows, cut)


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row's features divided by the training deviations, not centred."""
    rows, cut = split_rows(spark, data_dir)
    scales = {r["feature"]: r["scale"] for r in stats.scaler_stats(rows, cut).collect()}
    return stats.scaled_features(rows, cut, [scales[f] for f in CHANGE_FEATURES])


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each feature for every calendar month against the training period."""
    rows, cut = split_rows(spark, data_dir)
    return stats.drift_by_period(rows, cut, "month")


def drift_alerts(spark: SparkSession, data_dir: str, threshold: float = stats.PSI_MODERATE) -> DataFrame:
    """Features and months whose stability index against the training period reaches ``threshold``."""
    return stats.drift_alerts(feature_drift_by_month(spark, data_dir), threshold)


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday gaps of more than five minutes between consecutive deduplicated bars (halts)."""
    return resample.intraday_gaps(deduped(spark, data_dir), 300)


def index_lead(spark: SparkSession, data_dir: str, index: str = BROAD_INDEX) -> DataFrame:
    """Per series, how the broad index's moves go with its return now and one bar later."""
    return lead_lag.index_lead(deduped(spark, data_dir).where("close > 0"), index)
