"""Where jobs keep what they write: models, run records, stream outputs and checkpoints.

Everything goes under the session's ``spark.checkpoint.dir``, a folder every
executor can reach.  Only a local session that names none gets a new temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (raises if it is unset)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        # A single-machine session has no shared storage to name; a new folder serves it.
        path = tempfile.mkdtemp(prefix="barcast-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of a data folder, used to name what is derived from it."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def area(spark: SparkSession, kind: str, data_dir: str) -> str:
    """Folder for one kind of output derived from one data folder."""
    return f"{workspace(spark)}/barcast/{kind}/{dataset_tag(data_dir)}"


def fresh_area(spark: SparkSession, kind: str, data_dir: str) -> str:
    """A new, never used folder for one run of a job (for example a stream's output)."""
    return f"{area(spark, kind, data_dir)}/{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files when they end, not when the driver next collects garbage."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result feeds several actions (fitting, counting, scoring), so it
    is computed once and a lost executor does not recompute the whole plan.  Nothing
    reads the shuffles behind it again, so they go at once.
    """
    workspace(df.sparkSession)
    with shuffles_removed(df.sparkSession):
        return df.checkpoint(eager=True)


def series_folders(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` with one folder per series and read it back.

    Rows are range-partitioned on (series, pos) before the write, so a series too
    large for one task is split over several tasks and each task writes files for
    few series.  A filter on one series then lists and reads only that series'
    folder, so work that runs once per series does not scan every series.
    """
    df.repartitionByRange("series", "pos").write.partitionBy("series").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
