"""Forecasts as bars arrive, against a walk through the lines in the order of their arrival."""

from __future__ import annotations
from operator import add

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barcast.operators import model as mdl
from barcast.operators.features import CHANGE_FEATURES
from barcast.operators.lines import PRICE_COLUMNS, typed_lines
from barcast.plans.training import current_model


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return current_model(spark, tiny_dir)[0]


def test_a_written_batch_keeps_no_shuffle_files(spark, scratch):
    from time import sleep

    from barcast.streaming.common import write_batch

    kept = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {name.split("_")[1] for name in kept.getAllFiles().mkString(" ").split() for name in [name.rsplit("/", 1)[-1]] if name.startswith("shuffle_")}

    before = shuffles()
    write_batch(spark.range(1000).repartition(3).groupBy((F.col("id") % 7).alias("k")).count(), f"{scratch}/counts", 0)
    for _ in range(50):  # the files go in the background
        if not shuffles() - before:
            break
        sleep(0.2)
    assert not shuffles() - before
    assert spark.read.parquet(f"{scratch}/counts").count() == 7
