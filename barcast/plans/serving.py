"""Jobs over the serving log, alone or with bars, run records and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.timecols import wall_seconds
from barcast.operators import change_points, dedupe, serving, stats, tracking
from barcast.plans import analysis
from barcast.plans import bars as bar_jobs
from barcast.plans import requests as request_jobs
from barcast.sources.tables import read_table


def serve_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving log with replayed lines collapsed."""
    return serving.collapse_replays(read_table(spark, data_dir, "serve_log", spread=True))


def serve_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered and failed requests per day and error kind."""
    return serving.error_summary(serve_log(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate serving latency percentiles per model and day."""
    return serving.latency_percentiles(serve_log(spark, data_dir))


def served_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served forecasts judged against the closes that followed, per model and day."""
    first = dedupe.first_bar_of_day(bar_jobs.raw_lines(spark, data_dir))
    return serving.served_accuracy(serve_log(spark, data_dir), analysis.deduped(spark, data_dir), first)


def model_in_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version that served: period, volume, errors, run and logged test RMSE."""
    latest = tracking.latest_metric_values(read_table(spark, data_dir, "run_metrics"))
    return serving.model_in_service(serve_log(spark, data_dir), read_table(spark, data_dir, "runs"), latest)


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's mean and deviation in training rows beside those seen at serving time."""
    rows, cut = analysis.split_rows(spark, data_dir)
    train = stats.feature_moments(rows.where(wall_seconds("ts") <= cut), prefix="train_")
    served = request_jobs.pair_features(spark, data_dir).where(F.col("error").isNull())
    serve = stats.feature_moments(served, prefix="serve_")
    return train.join(serve, "feature", "full_outer").select(
        "feature", "train_mean", "train_std", "serve_mean", "serve_std"
    )


def judged_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served forecasts beside the close they started from and the one that followed."""
    first = dedupe.first_bar_of_day(bar_jobs.raw_lines(spark, data_dir))
    return serving.judged_answers(serve_log(spark, data_dir), analysis.deduped(spark, data_dir), first)


def trade_served_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate, return and fall from the peak of acting on the served forecasts, per model and day."""
    return serving.trade_results(judged_answers(spark, data_dir))


def error_change_points(spark: SparkSession, data_dir: str, limit: float = change_points.LIMIT) -> DataFrame:
    """When each served model began to do worse than forecasting no change."""
    worse = F.abs(F.col("actual") - F.col("predicted_close")) - F.abs(F.col("actual") - F.col("entry"))
    return change_points.change_points(judged_answers(spark, data_dir).withColumn("loss", worse / F.col("entry")), limit)
