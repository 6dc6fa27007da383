"""Alerts for series that stop arriving while the market is open.

The stream keeps two things between batches, as tables that a restart reads again: each
series' last live line, and the latest arrival of any line, which is the stream's clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from barcast.operators import lines
from barcast.streaming.bars import line_stream
from barcast.streaming.common import current_rows, foreach_batch, read_batches, run_until_caught_up, write_batch

WAIT_MINUTES = 10
SESSION = ("09:15:00", "15:30:00")
_LAST = StructType([StructField("series", StringType()), StructField("last", TimestampType())])
_CLOCK = StructType([StructField("clock", TimestampType())])
_ALERTS = StructType(
    [StructField("series", StringType()), *[StructField(c, TimestampType()) for c in ("silent_since", "alert_at", "resumed_at")], StructField("withdrawn", BooleanType())]
)


def live_spans(batch: DataFrame, wait_minutes: int) -> DataFrame:
    """``series, first, last``: arrivals of live lines, those received less than the wait after their bar.

    One row stands for all arrivals within a span as long as the wait, between which no
    silence fits, so a busy series has few rows.
    """
    wait = wait_minutes * 60_000_000
    valid = lines.typed_lines(batch).where("valid").select("series", "received_at", F.unix_micros("received_at").alias("at"), F.unix_micros("ts").alias("bar"))
    live = valid.where(F.col("at") - F.col("bar") < wait)
    return live.groupBy("series", F.floor(F.col("at") / wait)).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")).select("series", "first", "last")


def batch_alerts(spans: DataFrame, before: DataFrame, clock_before, clock, wait_minutes: int) -> DataFrame:
    """Silences that a batch begins, ends or withdraws.

    ``before`` has the last live line of each series before the batch, ``clock_before`` and
    ``clock`` are the latest arrivals of any line before and after it.  An alert is raised
    as soon as the clock reaches it.  It gets ``resumed_at`` when the series returns, and is
    withdrawn if a live line of that very moment comes in the next batch.
    """
    wait, past, now = F.make_interval(mins=F.lit(wait_minutes)), F.lit(clock_before).cast("timestamp"), F.lit(clock).cast("timestamp")
    known = before.select("series", F.col("last").alias("first"), "last", F.lit(True).alias("old"))
    following = F.lead("first").over(Window.partitionBy("series").orderBy("first", F.desc("old")))
    newer = spans.join(before.withColumnRenamed("last", "seen"), "series", "left").where("seen IS NULL OR last > seen").select("series", "first", "last", F.lit(False).alias("old"))
    gaps = known.unionByName(newer).select("series", F.col("last").alias("silent_since"), following.alias("resumed_at"), "old")
    gaps = gaps.withColumn("alert_at", F.col("silent_since") + wait)
    raised = F.col("old") & F.coalesce(F.col("alert_at") <= past, F.lit(False))
    silent = F.coalesce(F.col("resumed_at") > F.col("alert_at"), (F.col("alert_at") <= now) & ~raised)
    withdrawn = raised & F.coalesce(F.col("resumed_at") <= F.col("alert_at"), F.lit(False))
    time = F.date_format("alert_at", "HH:mm:ss.SSSSSS")
    in_session = time.between(f"{SESSION[0]}.000000", f"{SESSION[1]}.000000")
    return gaps.where((silent | withdrawn) & in_session).select("series", "silent_since", "alert_at", "resumed_at", withdrawn.alias("withdrawn"))


def silent_series(spark: SparkSession, data_dir: str, out: str, wait_minutes: int = WAIT_MINUTES, max_files_per_trigger: int | None = None) -> str:
    """Run the alerts over all lines available; called again with the same ``out``, it goes on where it stopped."""
    last_path, clock_path, alerts = f"{out}/last_live", f"{out}/clock", f"{out}/alerts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spans = live_spans(batch, wait_minutes).persist()
        # Only earlier batches count, so a replayed batch sees what it saw the first time.
        before = current_rows(read_batches(spark, last_path, _LAST), ["series"], batch_id)
        past = read_batches(spark, clock_path, _CLOCK).where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0]
        arrived = batch.agg(F.max("received_at").cast("timestamp")).first()[0]
        clock = max((t for t in (past, arrived) if t is not None), default=None)
        write_batch(batch_alerts(spans, before, past, clock, wait_minutes), alerts, batch_id)
        newest = spans.groupBy("series").agg(F.max("last").alias("last")).join(before.withColumnRenamed("last", "seen"), "series", "left")
        write_batch(newest.select("series", F.greatest("last", "seen").alias("last")), last_path, batch_id)
        write_batch(spark.createDataFrame([(clock,)], _CLOCK), clock_path, batch_id)
        spans.unpersist()

    run_until_caught_up(foreach_batch(line_stream(spark, data_dir, max_files_per_trigger), write), f"{out}/_checkpoint", "silent_series")
    return alerts


def current_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row for each silence, with the time of the series' return if there was one."""
    rows = current_rows(read_batches(spark, alerts, _ALERTS), ["series", "silent_since"])
    return rows.where("NOT withdrawn").select("series", "silent_since", "alert_at", "resumed_at")
