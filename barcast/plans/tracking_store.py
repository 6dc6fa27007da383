"""Run records kept as append-only Parquet tables, and the model registry built on them.

Tables ``runs``, ``run_params`` and ``run_metrics`` live under the workspace,
one set per data folder.  The current model of a preset is the newest finished
run of its experiment; jobs that score load it once, and train one first if
there is none.
"""

from __future__ import annotations

import threading
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from barcast import __version__
from barcast.plans.workspace import area

RUNS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("experiment", StringType()),
        StructField("run_name", StringType()),
        StructField("started_at", TimestampType()),
        StructField("ended_at", TimestampType()),
        StructField("status", StringType()),
        StructField("model_path", StringType()),
    ]
)
PARAMS_SCHEMA = StructType([StructField(c, StringType()) for c in ("run_id", "key", "value")])
METRICS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("key", StringType()),
        StructField("value", DoubleType()),
        StructField("step", LongType()),
        StructField("logged_at", TimestampType()),
    ]
)

PROMOTIONS_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("model_type", StringType()),
        StructField("model_path", StringType()),
        StructField("promoted_at", TimestampType()),
    ]
)
_SCHEMAS = {"runs": RUNS_SCHEMA, "run_params": PARAMS_SCHEMA, "run_metrics": METRICS_SCHEMA, "promotions": PROMOTIONS_SCHEMA}


class Promotion(NamedTuple):
    """The model that serves: its logged run, type and folder."""

    run_id: str
    model_type: str
    model_path: str


# Appends to one table share the committer's staging folder, so runs logged from
# parallel fits are written one at a time.
_APPEND_LOCK = threading.Lock()


def store(spark: SparkSession, data_dir: str) -> str:
    # Records and models are kept per library version, so a newer version never
    # loads a model whose features or format it does not share.
    return area(spark, f"tracking-{__version__}", data_dir)


def model_dir(spark: SparkSession, data_dir: str, run_id: str) -> str:
    return f"{area(spark, f'models-{__version__}', data_dir)}/{run_id}"


def new_run_id() -> str:
    return uuid.uuid4().hex


def _append(spark: SparkSession, rows: list, schema: StructType, path: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def log_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str,
    experiment: str,
    run_name: str,
    started_at: datetime,
    params: dict,
    metrics: dict,
    model_path: str | None,
    status: str = "FINISHED",
) -> None:
    """Append one run, its params and its metrics to the tracking tables."""
    base = store(spark, data_dir)
    now = datetime.now()
    with _APPEND_LOCK:
        _append_run(spark, base, run_id, experiment, run_name, started_at, now, status, model_path, params, metrics)


def _append_run(spark, base, run_id, experiment, run_name, started_at, now, status, model_path, params, metrics) -> None:
    _append(spark, [(run_id, experiment, run_name, started_at, now, status, model_path)], RUNS_SCHEMA, f"{base}/runs")
    _append(spark, [(run_id, k, str(v)) for k, v in params.items()], PARAMS_SCHEMA, f"{base}/run_params")
    metric_rows = [(run_id, k, None if v is None else float(v), 0, now) for k, v in metrics.items()]
    _append(spark, metric_rows, METRICS_SCHEMA, f"{base}/run_metrics")


def read_records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = _SCHEMAS[name]
    path = f"{store(spark, data_dir)}/{name}"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_model_path(spark: SparkSession, data_dir: str, experiment: str) -> str | None:
    """Model folder of the newest finished run of ``experiment`` that saved one."""
    runs = read_records(spark, data_dir, "runs")
    r = (
        runs.where((F.col("experiment") == experiment) & (F.col("status") == "FINISHED") & F.col("model_path").isNotNull())
        .orderBy(F.col("ended_at").desc())
        .select("model_path")
        .first()
    )
    return r["model_path"] if r else None


def promote(spark: SparkSession, data_dir: str, run_id: str, model_type: str, model_path: str) -> Promotion:
    """Record that this run's saved model serves from now on."""
    with _APPEND_LOCK:
        _append(spark, [(run_id, model_type, model_path, datetime.now())], PROMOTIONS_SCHEMA, f"{store(spark, data_dir)}/promotions")
    return Promotion(run_id, model_type, model_path)


def promoted(spark: SparkSession, data_dir: str) -> Promotion | None:
    """The model promoted last for this data, if any."""
    row = read_records(spark, data_dir, "promotions").orderBy(F.col("promoted_at").desc()).first()
    return Promotion(row["run_id"], row["model_type"], row["model_path"]) if row else None
