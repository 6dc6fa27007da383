"""Training and scoring jobs on the small tables: the laws their results must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barcast.plans import analysis, training


@pytest.fixture(scope="module")
def run(spark, tiny_dir):
    return training.train_evaluate(spark, tiny_dir).first()


def test_train_evaluate_row(spark, tiny_dir, run):
    counts = analysis.split_counts(spark, tiny_dir).first()
    assert (run["train_rows"], run["test_rows"]) == (counts["train_rows"], counts["test_rows"])
    assert run["rmse"] >= run["mae"] >= 0
    assert run["model_path"].endswith(run["run_id"])


def test_run_record_has_seven_params_and_five_metrics(spark, tiny_dir):
    rows = training.training_run_record(spark, tiny_dir).collect()
    assert len(rows) == 12 and len({r["run_id"] for r in rows}) == 1
    params = {r["key"]: r["value"] for r in rows if r["kind"] == "param"}
    assert params["train_fraction"] == "0.8" and params["num_trees"] == "50"
    assert params["features"].split(",")[0] == "diff_open"
    assert {r["key"] for r in rows if r["kind"] == "metric"} == {"train_rows", "test_rows", "rmse", "mae", "r2"}


def test_scored_rows_keep_the_price_law(spark, tiny_dir, run):
    scored = training.score_feature_table(spark, tiny_dir)
    bad = scored.where(F.abs(F.col("final_prediction") - F.col("close") - F.col("prediction")) > 1e-9).count()
    assert bad == 0 and scored.count() == run["train_rows"] + run["test_rows"]


def test_reload_check_is_equal_everywhere(spark, tiny_dir, run):
    rows = training.model_reload_check(spark, tiny_dir).collect()
    assert len(rows) == run["test_rows"] and all(r["equal"] for r in rows)


def test_error_by_day_covers_the_test_side(spark, tiny_dir, run):
    per_day = training.model_error_by_day(spark, tiny_dir)
    assert per_day.agg(F.sum("n_rows")).first()[0] == run["test_rows"]


def test_latest_forecast_one_row_per_series_with_two_bars(spark, tiny_dir):
    from barcast.plans import bars

    got = training.latest_forecast(spark, tiny_dir)
    multi = bars.bar_positions(spark, tiny_dir).where("n_bars >= 2").select("series").distinct().count()
    assert got.count() == multi
    last = bars.latest_bars(spark, tiny_dir).where("rank = 1").select("series", "ts")
    assert got.join(last, ["series", "ts"]).count() == multi


def test_feature_importances_sum_to_one(spark, tiny_dir):
    rows = training.feature_importance(spark, tiny_dir).collect()
    assert [r["idx"] for r in rows] == list(range(8))
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)


def test_metrics_per_series_and_overall_share_one_pass_of_the_model(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def forecast(close):
        scored.add(1)
        return close

    rows = spark.createDataFrame([("ONE", "test", 1.0 + i, 2.0 + i) for i in range(10)], "series string, split string, close double, label_original double")
    monkeypatch.setattr(training, "_scored_rows", lambda *_: rows.withColumn("forecast", forecast("close")))
    got = {r["series"]: (r["n_rows"], r["mae"]) for r in training.forecast_metrics(spark, "any").collect()}
    assert got == {"ONE": (10, 1.0), None: (10, 1.0)}
    assert scored.value == 10
