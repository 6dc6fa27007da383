"""Jobs on bars built from the shared event table: bars, features and the
no-change baseline on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions.timecols import from_wall_seconds, wall_seconds
from barcast.operators import split
from barcast.operators.events import event_bars as build_event_bars
from barcast.operators.features import CHANGE_FEATURES, feature_table
from barcast.operators.metrics import metric_columns
from barcast.sources.tables import read_table


def event_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bars per event type from the events table."""
    return build_event_bars(read_table(spark, data_dir, "events", spread=True))


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features and next-change label on the event-built hourly bars."""
    ft = feature_table(event_bars(spark, data_dir))
    return ft.select("series", "ts", *CHANGE_FEATURES, "label_original", "label")


def _event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(event_bars(spark, data_dir))


def event_naive_metrics(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Cutoff, side counts and no-change errors on the event-built feature rows."""
    rows = _event_rows(spark, data_dir)
    cut = split.cutoff_seconds(split.time_bounds(rows), fraction)
    test = wall_seconds("ts") > cut
    e = F.when(test, F.col("label_original") - F.col("close"))
    y = F.when(test, F.col("label_original"))
    return rows.agg(
        from_wall_seconds(F.lit(cut)).alias("cutoff"),
        F.count_if(~test).alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        *metric_columns(y, y - e),
    )
