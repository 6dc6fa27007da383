"""Training on clean bars: what counts as clean, and how the models are compared."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from barcast.plans import tracking_store, training
from helpers import GOLDEN_BARS, bar_lines, close


def test_repeated_lines_change_only_the_baseline(spark, tiny_dir, tmp_path):
    table = pq.read_table(f"{tiny_dir}/bar_lines.parquet")
    (tmp_path / "bar_lines.parquet").mkdir()
    for i, part in enumerate((table, table.slice(0, table.num_rows // 3))):
        pq.write_table(part, tmp_path / f"bar_lines.parquet/{i}.parquet")
    once, again = ({r["model"]: r for r in training.train_improved(spark, path).collect()} for path in (tiny_dir, str(tmp_path)))
    assert list(once) == ["baseline", "random_forest", "gbt", "naive"]
    assert once["baseline"]["train_rows"] < again["baseline"]["train_rows"]
    for name in ("random_forest", "gbt", "naive"):
        assert all(close(once[name][c], again[name][c]) for c in ("train_rows", "test_rows", "rmse", "mae", "r2"))
    best = min(("baseline", "random_forest", "gbt"), key=lambda name: once[name]["rmse"])
    assert [name for name in once if once[name]["chosen"]] == [best]
    runs = tracking_store.read_records(spark, tiny_dir, "runs").where("experiment = 'improved'").collect()
    assert {r["run_name"]: r["model_path"] is not None for r in runs} == {name: name == best for name in training.IMPROVED}


def test_an_empty_side_is_an_error(spark, tmp_path):
    pq.write_table(bar_lines(spark, GOLDEN_BARS[:2]).toArrow(), tmp_path / "bar_lines.parquet")
    with pytest.raises(ValueError):
        training.train_improved(spark, str(tmp_path))
