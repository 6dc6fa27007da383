"""Training on a caller's CSV files, and serving the promoted model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barcast.operators import lines
from barcast.plans import analysis, bars, training, tracking_store
from barcast.sources import read_bar_csv, write_bar_csv

# Cells made up for the test: white space, quotes, commas, line breaks, other scripts.
CELLS = [" a ", "\tb\t", 'q"uo"te', '"', '""', "c,omma", "l\nf", "cr\rx", "crlf\r\ny", "é日本😀", "back\\slash", "end\\", '\\"', "#", "\n", "", None, "'", "NULL"]


def test_every_cell_comes_back(spark, scratch):
    rows = [(f"s{i}", a, b) for i, a in enumerate(CELLS) for b in CELLS[i % 5 :: 5]] * 2
    df = spark.createDataFrame(rows, "series string, date string, close string")
    write_bar_csv(df.where("series < 's5'").repartition(3), f"{scratch}/one")
    write_bar_csv(df.where("series >= 's5'").select("close", "series", "date").repartition(2), f"{scratch}/two")
    back = read_bar_csv(spark, [f"{scratch}/one", f"{scratch}/two"])
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in df.columns]
    a, b = df.select(filled), back.select(filled)
    assert back.count() == len(rows) and a.exceptAll(b).count() == 0


def test_counts_equal_those_of_the_table(spark, tiny_dir):
    row = training.train_from_csv(spark, tiny_dir).first()
    split = analysis.split_counts(spark, tiny_dir).first()
    assert row["n_lines"] == bars.raw_lines(spark, tiny_dir).count()
    assert row["n_bars"] == bars.load_bars(spark, tiny_dir).count()
    assert (row["train_rows"], row["test_rows"]) == (split["train_rows"], split["test_rows"])
    direct = training.train_evaluate(spark, tiny_dir).first()
    assert [row[m] for m in ("rmse", "mae", "r2")] == pytest.approx([direct[m] for m in ("rmse", "mae", "r2")])
    assert training.mdl.load(row["model_path"]).stages


def test_files_without_usable_bars_fail_before_fitting(spark, scratch):
    empty = spark.createDataFrame([("A", "junk", "1", "1", "1", "1", "1")], ", ".join(f"{c} string" for c in ["series", *lines.RAW_CELLS]))
    write_bar_csv(empty, f"{scratch}/csv")
    with pytest.raises(ValueError, match="no feature rows"):
        training.train_on_csv(spark, f"{scratch}/csv")


def test_the_promoted_model_serves_without_training_again(spark, tiny_dir, monkeypatch):
    first = training.promote_and_serve(spark, tiny_dir, retrain=True).orderBy("request_id", "received_at").collect()
    assert len({(r["model_type"], r["run_id"]) for r in first}) == 1
    runs = tracking_store.read_records(spark, tiny_dir, "runs").where("experiment = 'model-compare'")
    rmse = {r["run_id"]: r["value"] for r in tracking_store.read_records(spark, tiny_dir, "run_metrics").where("key = 'rmse'").collect()}
    latest = [r["run_id"] for r in runs.orderBy(F.desc("ended_at")).limit(3).collect()]
    assert first[0]["run_id"] in latest and rmse[first[0]["run_id"]] == min(rmse[r] for r in latest)
    assert all((r["error"] is None) == (r["predicted_next_close"] is not None) for r in first)
    monkeypatch.setattr(training, "fit_compared", None)  # a second fit would fail
    again = training.promote_and_serve(spark, tiny_dir).orderBy("request_id", "received_at").collect()
    assert again == first
