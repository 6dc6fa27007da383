"""Forecasting models: metrics, scaling on training rows, save and reload, and skill."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from barcast.operators import model as mdl
from barcast.operators.features import CHANGE_FEATURES
from barcast.operators.metrics import forecast_metrics


def planted(spark, n=4000, seed=3):
    """Feature rows made up for the test: the next change is twice the last change plus noise."""
    df = spark.range(n).select(F.col("id").alias("pos"), F.lit("S").alias("series"))
    for i, f in enumerate(CHANGE_FEATURES):
        df = df.withColumn(f, F.randn(seed + i))
    return (
        df.withColumn("close", F.lit(100.0) + F.col("pos") * 0.01)
        .withColumn("label", 2.0 * F.col("diff_close") + 0.1 * F.randn(seed + 99))
        .withColumn("label_original", F.col("close") + F.col("label"))
    )


@pytest.fixture(scope="module")
def fitted(spark):
    rows = planted(spark).cache()
    train, test = rows.where("pos < 3000"), rows.where("pos >= 3000")
    preset = mdl.CHANGE.with_settings(num_trees=20, max_depth=6)
    return rows, train, test, preset, mdl.fit(train, preset)


def test_forest_beats_no_change_on_planted_signal(fitted):
    _, _, test, preset, model = fitted
    m = forecast_metrics(mdl.score(model, test, preset)).first()
    naive = forecast_metrics(test.withColumn("forecast", F.col("close"))).first()
    assert m["rmse"] < 0.5 * naive["rmse"]


def test_metrics_equal_regression_evaluator(fitted):
    _, _, test, preset, model = fitted
    scored = mdl.score(model, test, preset)
    m = forecast_metrics(scored).first()
    for name in ("rmse", "mae", "r2"):
        ev = RegressionEvaluator(labelCol="label_original", predictionCol="forecast", metricName=name)
        assert m[name] == pytest.approx(ev.evaluate(scored), rel=1e-9)


def test_scaler_uses_training_rows_only(fitted):
    _, train, _, _, model = fitted
    std = model.stages[1].std.toArray()
    want = train.agg(*[F.stddev_samp(f) for f in CHANGE_FEATURES]).first()
    assert list(std) == pytest.approx(list(want), rel=1e-9)


def test_reloaded_model_predicts_the_same(fitted, scratch):
    _, _, test, preset, model = fitted
    path = mdl.save(model, f"{scratch}/model")
    again = mdl.load(path)
    a = mdl.score(model, test, preset).select("pos", "prediction").orderBy("pos").collect()
    b = mdl.score(again, test, preset).select("pos", "prediction").orderBy("pos").collect()
    assert a == b


def test_same_seed_same_forest(spark, fitted):
    _, train, test, preset, model = fitted
    again = mdl.fit(train, preset)
    a = mdl.score(model, test, preset).select("pos", "prediction").orderBy("pos").collect()
    b = mdl.score(again, test, preset).select("pos", "prediction").orderBy("pos").collect()
    assert a == b


@pytest.mark.parametrize("kind", ["random_forest", "gbt"])
def test_fits_keep_no_node_of_every_row_and_tree(kind):
    preset = mdl.CHANGE if kind == "random_forest" else mdl.Preset("change", mdl.CHANGE.features, "label", "gbt", {"max_iter": 2, "max_depth": 2, "step_size": 0.1})
    assert not mdl.regressor(preset, mdl.DEFAULT_SEED).getCacheNodeIds()


def test_large_fits_run_one_at_a_time():
    from barcast.plans import training

    assert training.fits_at_once(training.ROWS_TO_FIT_ALONE) == 1 < training.fits_at_once(10_000)


def test_incomplete_rows_get_no_prediction(fitted):
    _, _, test, preset, model = fitted
    holes = test.withColumn("diff_volume", F.when(F.col("pos") % 2 == 0, F.lit(None).cast("double")).otherwise(F.col("diff_volume")))
    rows = mdl.score(model, holes, preset).collect()
    assert all((r["prediction"] is None) == (r["pos"] % 2 == 0) for r in rows)
    assert all(r["diff_volume"] is None for r in rows if r["pos"] % 2 == 0)


def test_importances_sum_to_one(fitted):
    *_, preset, model = fitted
    imp = mdl.forest_importances(model, preset)
    assert [i for _, i, _ in imp] == list(range(8))
    assert sum(v for *_, v in imp) == pytest.approx(1.0)
    assert max(imp, key=lambda t: t[2])[0] == "diff_close"


def test_training_fails_before_fitting_on_empty_side(spark, scratch):
    from barcast.plans import training

    with pytest.raises(ValueError):
        training.train_run(spark, scratch + "/none", fraction=1.0)
