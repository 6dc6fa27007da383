"""The serving log: outcomes, latency, accuracy against later closes, and models in service.

Replayed log lines share a ``request_id`` and are exact copies; they collapse
with one aggregation on ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions.parsing import finite, number_columns
from barcast.operators.metrics import metric_columns

LATENCY_ACCURACY = 10_000
MATCH_LAG_SECONDS = 60


def collapse_replays(log: DataFrame) -> DataFrame:
    """One row per ``request_id`` (replayed lines are exact copies); times as session timestamps."""
    cols = [c for c in log.columns if c != "request_id"]
    return log.groupBy("request_id").agg(*[F.first(c).alias(c) for c in cols]).withColumn(
        "served_at", F.col("served_at").cast("timestamp")
    )


def error_summary(log: DataFrame) -> DataFrame:
    """Per day and outcome (the logged error text, or ``ok``): request count."""
    return log.groupBy(
        F.to_date("served_at").alias("day"), F.coalesce("error", F.lit("ok")).alias("outcome")
    ).agg(F.count("*").alias("n"))


def latency_percentiles(log: DataFrame) -> DataFrame:
    """Per model and day: count, approximate p50/p95/p99 and the exact maximum latency."""
    lat = log.where(F.col("prediction_latency_ms").isNotNull() & ~F.isnan("prediction_latency_ms"))
    q = F.percentile_approx("prediction_latency_ms", [0.5, 0.95, 0.99], LATENCY_ACCURACY)
    return (
        lat.groupBy("model_version", F.to_date("served_at").alias("day"))
        .agg(F.count("*").alias("n"), q.alias("q"), F.max("prediction_latency_ms").alias("max"))
        .select("model_version", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"), "max")
    )


def match_next_bar(
    served: DataFrame, bars: DataFrame, lag_seconds: int = MATCH_LAG_SECONDS, first_of_day: DataFrame | None = None
) -> DataFrame:
    """Add ``actual``: the close of the first bar of the series with ``ts > served_at - lag``.

    The search runs per (series, day): served rows and bars of the same day are
    ordered together and each served row takes the next bar.  Rows with no later
    bar that day look up the first bar of the series' next day with bars, from a
    table of one row per (series, day).  No window spans a whole series of bars.
    That table (``series, d, first_close``) may be given, for example built from
    the raw lines by :func:`barcast.operators.dedupe.first_bar_of_day`; otherwise
    it is aggregated from ``bars``.
    """
    t0 = F.col("served_at") - F.make_interval(secs=F.lit(lag_seconds))
    s = served.withColumn("_t0", t0).withColumn("_d", F.to_date("_t0"))
    b = bars.select("series", "ts", "close")
    # Only bars on a (series, day) with served forecasts can match within the day.
    served_days = s.select("series", F.col("_d").alias("d")).distinct()
    b_days = b.withColumn("d", F.to_date("ts")).join(served_days, ["series", "d"], "left_semi").drop("d")
    events = s.select("series", F.col("_d").alias("d"), F.col("_t0").alias("t"), F.lit(1).alias("k"), "request_id", F.lit(None).cast("double").alias("close")).unionByName(
        b_days.select("series", F.to_date("ts").alias("d"), F.col("ts").alias("t"), F.lit(0).alias("k"), F.lit(None).cast("string").alias("request_id"), "close")
    )
    # From late to early, the last bar seen is the next one; a frame that only grows takes
    # linear time.  At equal times the bar comes after the served row, so it isn't its next.
    w = Window.partitionBy("series", "d").orderBy(F.desc("t"), F.desc("k")).rowsBetween(Window.unboundedPreceding, -1)
    same_day = events.withColumn("same_day", F.last("close", ignorenulls=True).over(w)).where("k = 1").select(
        "request_id", "series", "d", "same_day"
    )
    if first_of_day is None:
        first_of_day = b.groupBy("series", F.to_date("ts").alias("d")).agg(F.min_by("close", "ts").alias("first_close"))
    wanted = same_day.where(F.col("same_day").isNull()).select("series", "d").distinct()
    lookup = wanted.select("series", "d", F.lit(None).cast("double").alias("first_close"), F.lit(1).alias("k")).unionByName(
        first_of_day.withColumn("k", F.lit(0))
    )
    wn = Window.partitionBy("series").orderBy(F.desc("d"), F.desc("k")).rowsBetween(Window.unboundedPreceding, -1)
    next_day = lookup.withColumn("next_day", F.last("first_close", ignorenulls=True).over(wn)).where("k = 1").select(
        "series", "d", "next_day"
    )
    matched = same_day.join(next_day, ["series", "d"], "left").select(
        "request_id", F.coalesce("same_day", "next_day").alias("actual")
    )
    return served.join(matched, "request_id", "left")


def served_accuracy(log: DataFrame, bars: DataFrame, first_of_day: DataFrame | None = None) -> DataFrame:
    """Per model and day: served predictions, those matched to a later close, and their errors."""
    served = log.where(F.col("predicted_close").isNotNull()).select(
        "request_id", "series", "served_at", "model_version", "predicted_close"
    )
    m = match_next_bar(served, bars, first_of_day=first_of_day)
    y = F.col("actual")
    return m.groupBy("model_version", F.to_date("served_at").alias("day")).agg(
        F.count("*").alias("n_served"),
        F.count("actual").alias("n_matched"),
        *metric_columns(y, F.when(y.isNotNull(), F.col("predicted_close")))[:2],
    )


def model_in_service(log: DataFrame, runs: DataFrame, latest_metrics: DataFrame) -> DataFrame:
    """Per model version that served: service period, volume, errors, its run and logged test RMSE."""
    usage = log.groupBy("model_version").agg(
        F.min("served_at").alias("first_served"),
        F.max("served_at").alias("last_served"),
        F.count("*").alias("n_served"),
        F.count("error").alias("n_errors"),
    )
    r = runs.select(F.col("run_id").alias("model_version"), "experiment", "status")
    rmse = latest_metrics.where(F.col("key") == "rmse").select(F.col("run_id").alias("model_version"), F.col("value").alias("rmse"))
    return usage.join(r, "model_version", "left").join(rmse, "model_version", "left")


def judged_answers(log: DataFrame, bars: DataFrame, first_of_day: DataFrame | None = None) -> DataFrame:
    """Served forecasts with ``entry``, the current close as sent, and ``actual``, the close that followed.

    Only answers where the forecast is finite and both closes are finite and above 0 are kept.
    """
    kept = ["request_id", "series", "served_at", "model_version", finite("predicted_close").alias("predicted_close")]
    served = number_columns(log, {"entry": "current_close"}, kept).where("predicted_close IS NOT NULL AND entry > 0")
    return match_next_bar(served, bars, first_of_day=first_of_day).where("actual > 0")


def trade_results(answers: DataFrame) -> DataFrame:
    """Per model and day, what acting on each forecast would have gained, without costs.

    ``answers`` come from :func:`judged_answers`.  A forecast above the entry buys, one below
    sells short, and the position is closed at ``actual``.  Beside each day stand the model's
    gains up to it and how far they lie below their highest point, which is at least 0.
    """
    up, change = F.col("predicted_close") > F.col("entry"), F.col("actual") / F.col("entry") - 1
    trades = answers.where("predicted_close != entry").select(
        "model_version", F.to_date("served_at").alias("day"), F.when(up, change).otherwise(-change).alias("gain"),
        F.when(up, F.col("actual") > F.col("entry")).otherwise(F.col("actual") < F.col("entry")).alias("hit"),
    )
    days = trades.groupBy("model_version", "day").agg(F.count("*").alias("n_trades"), F.count_if("hit").alias("n_hits"), F.sum("gain").alias("day_return"))
    so_far = Window.partitionBy("model_version").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("total_return", F.sum("day_return").over(so_far))
    fall = F.greatest(F.max("total_return").over(so_far), F.lit(0.0)) - F.col("total_return")
    return days.withColumn("drawdown", F.when(fall < 1e-12, 0.0).otherwise(fall))
