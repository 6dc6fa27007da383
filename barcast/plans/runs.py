"""Jobs over run records: current metric values, run summaries and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcast.operators import tracking
from barcast.sources.tables import read_table


def latest_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every logged metric of every run."""
    return tracking.latest_metric_values(read_table(spark, data_dir, "run_metrics"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per run with its main parameters and current metrics."""
    return tracking.run_summary(
        read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_params"), read_table(spark, data_dir, "run_metrics")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs ranked by test RMSE within each experiment."""
    return tracking.model_leaderboard(read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_metrics"))


def experiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: runs by status and the spread of test RMSE."""
    return tracking.experiment_overview(read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_metrics"))


def param_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean test RMSE per model type, parameter and value."""
    return tracking.param_effect(
        read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "run_params"), read_table(spark, data_dir, "run_metrics")
    )
