"""Named Parquet tables in a data folder, read in batch or as a stream.

Each table is ``<data_dir>/<name>.parquet``.  Column selection and filters applied
later reach the Parquet scan through Catalyst (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Raw bar lines exactly as delivered: every cell is text; only the arrival time is typed.
BAR_LINE_SCHEMA = StructType(
    [
        StructField("series", StringType()),
        StructField("date", StringType()),
        StructField("open", StringType()),
        StructField("high", StringType()),
        StructField("low", StringType()),
        StructField("close", StringType()),
        StructField("volume", StringType()),
        StructField("source_file", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("remarks", StringType()),
    ]
)


#: Files that a micro-batch takes unless told otherwise.
FILES_PER_TRIGGER = 1000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a batch DataFrame.

    With ``spread``, a scan that yields fewer partitions than the cluster has
    cores (a few large row groups) is redistributed round-robin so the parsing
    that follows uses every core.  A large input already has enough splits and
    is left alone, so no shuffle is added where the scan is parallel anyway.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_partitions(df) if spread else df


def spread_partitions(df: DataFrame) -> DataFrame:
    """Repartition round-robin to the default parallelism when the plan has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` in ``data_dir`` as a stream with a declared schema.

    The table may be one file, a folder of part files, or files delivered as
    ``<name>-<part>.parquet``.  Each micro-batch takes up to ``max_files_per_trigger`` files
    (FILES_PER_TRIGGER by default).  A missing table raises an error.
    """
    path = f"{data_dir.rstrip('/')}/{name}{{.parquet,-*.parquet}}"
    spark.read.schema(schema).parquet(path)  # a stream would wait for a missing path without a word
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER).parquet(path)
