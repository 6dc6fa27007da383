"""Rows stored with a folder per series, and the per-series model job that reads them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from barcast.plans import analysis, training
from barcast.plans.workspace import series_folders


def _rows(spark):
    # A hot series holding most rows, names that need escaping in a folder name,
    # a name made only of digits, repeated positions and a null value.
    hot = [("HOT", i, float(i)) for i in range(300)]
    odd = [
        ("a/b", 0, 1.0),
        ("x=y z", 0, 2.0),
        ("x=y z", 0, 2.0),
        ("100", 1, None),
        ("100", 2, 3.5),
        ("naïve", 0, -0.0),
    ]
    return spark.createDataFrame(hot + odd, "series string, pos bigint, close double")


def test_round_trip_is_exact(spark, scratch):
    df = _rows(spark)
    back = series_folders(df, os.path.join(scratch, "by_series"))
    assert dict(back.dtypes) == dict(df.dtypes)
    key = ["series", "pos", "close"]
    assert sorted(back.select(*key).collect(), key=repr) == sorted(df.select(*key).collect(), key=repr)


def test_one_series_reads_only_its_folder(spark, scratch):
    back = series_folders(_rows(spark), os.path.join(scratch, "by_series"))
    one = back.where(F.col("series") == "100")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(series" in plan and "(series#" in plan
    assert one.count() == 2 and one.where("close is null").count() == 1
    assert back.where(F.col("series") == "HOT").count() == 300


def test_per_series_models_cover_exactly_the_eligible_series(spark, tiny_dir):
    min_train = 20
    split = analysis.time_split(spark, tiny_dir).toPandas()
    counts = split.groupby(["series", "split"]).size().unstack(fill_value=0)
    for side in ("train", "test"):
        if side not in counts:
            counts[side] = 0
    expect = {
        s: (int(r["train"]), int(r["test"]))
        for s, r in counts.iterrows()
        if r["train"] >= min_train and r["test"] >= 1
    }
    got = training.per_series_models(spark, tiny_dir, min_train_rows=min_train).collect()
    assert {r["series"]: (r["train_rows"], r["test_rows"]) for r in got} == expect
    assert all(r["rmse"] >= r["mae"] >= 0 for r in got)
