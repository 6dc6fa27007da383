"""Directions, forecast ranges and reasons: their laws on the given tables, and planted data."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from barcast.operators import model as mdl
from barcast.plans import analysis, training
from test_model import planted


def test_direction_counts_and_laws(spark, tiny_dir):
    rows = {r["direction"]: r for r in training.train_direction(spark, tiny_dir).collect()}
    counts = analysis.split_counts(spark, tiny_dir).first()
    assert list(rows) == ["down", "flat", "up"]
    assert sum(r["train_rows"] for r in rows.values()) == counts["train_rows"]
    assert sum(r["test_rows"] for r in rows.values()) == sum(r["predicted_rows"] for r in rows.values()) == counts["test_rows"]
    present = [r for r in rows.values() if r["train_rows"]]
    for r in present:
        assert r["weight"] == pytest.approx(counts["train_rows"] / (len(present) * r["train_rows"]))
    for r in rows.values():
        assert (r["precision"] or 0) * r["predicted_rows"] == pytest.approx((r["recall"] or 0) * r["test_rows"])


def test_intervals_job(spark, tiny_dir):
    rows = training.forecast_intervals(spark, tiny_dir)
    counts = analysis.split_counts(spark, tiny_dir).first()
    assert rows.where("period = 'test'").count() == counts["test_rows"]
    assert 0 < rows.where("period = 'calibration'").count() < counts["train_rows"]
    assert rows.where("NOT (lower <= forecast AND forecast <= upper)").count() == 0
    assert rows.agg(F.max(F.when(F.col("period") == "calibration", F.col("ts"))) < F.min(F.when(F.col("period") == "test", F.col("ts")))).first()[0]


def test_reasons_add_up_to_the_prediction(spark, tiny_dir):
    rows = training.forecast_reasons(spark, tiny_dir)
    shares = [c for c in rows.columns if c.startswith("by_")]
    assert shares == [f"by_{f}" for f in mdl.CHANGE.features]
    total = F.col("base") + sum(F.col(c) for c in shares)
    assert rows.where(F.abs(total - F.col("prediction")) > 1e-6 * (1 + F.abs("prediction"))).count() == 0
    counts = analysis.split_counts(spark, tiny_dir).first()
    assert rows.count() == counts["train_rows"] + counts["test_rows"] and rows.select("base").distinct().count() == 1
