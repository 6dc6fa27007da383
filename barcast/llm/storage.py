"""Intermediate tables and lookups shared by the text operators.

Everything is written under the folder named by ``spark.checkpoint.dir``, which all
executors and the driver reach, so a lost executor never takes a finished step with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.plans.workspace import shuffles_removed, workspace


def new_path(spark: SparkSession, name: str) -> str:
    """A folder name under the shared folder that no earlier run has used."""
    return f"{workspace(spark)}/barcast-text/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage at a step that several later steps read, keeps columns
    prunable, and lets adaptive execution see true sizes.  Nothing reads the
    shuffles behind it again, so they go at once.  The tables stay until the query's
    end, most of them texts, so they are packed tighter than Spark does by default.
    """
    path = new_path(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def data_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
