"""Running streams to completion and reading their per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barcast.plans.workspace import shuffles_removed

#: Bars with their features that one task sorts at a time: about 100 MB.
ROWS_PER_TASK = 250_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def batch_path(base: str, batch_id: int) -> str:
    return f"{base}/batch_id={batch_id}"


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Shuffle partitions for ``rows`` rows: the session's number, or more where one task would get too many rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


@contextmanager
def shuffled_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Queries that run inside deal rows out to :func:`tasks_for` ``rows`` tasks; small partitions are still merged."""
    before = spark.conf.get(_INITIAL_PARTITIONS, None)
    spark.conf.set(_INITIAL_PARTITIONS, str(tasks_for(spark, rows)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_INITIAL_PARTITIONS)
        else:
            spark.conf.set(_INITIAL_PARTITIONS, before)


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing a previous attempt.

    The shuffle files behind them go at once, so that a large batch holds those of one table at most.
    """
    with shuffles_removed(df.sparkSession):
        df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint`` if it exists."""
    q = (
        writer.option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {q.exception()}")


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], output_mode: str = "append") -> DataStreamWriter:
    return stream.writeStream.outputMode(output_mode).foreachBatch(fn)


def read_batches(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """All batch folders of an output, with ``batch_id``; empty when nothing was written."""
    full = StructType([*schema.fields, *StructType().add("batch_id", "long").fields])
    try:
        return spark.read.schema(full).parquet(base)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], full)
        raise


def current_rows(batches: DataFrame, keys: Sequence[str], before_batch: int | None = None) -> DataFrame:
    """The newest row of each key across batches (optionally only batches before one)."""
    if before_batch is not None:
        batches = batches.where(F.col("batch_id") < before_batch)
    cols = [c for c in batches.columns if c not in keys and c != "batch_id"]
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
