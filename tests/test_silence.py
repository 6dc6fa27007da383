"""Alerts for silent series: whatever the batches and restarts, those of a statement over the whole feed."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from barcast.plans import bars_sql
from barcast.sources.tables import BAR_LINE_SCHEMA
from barcast.streaming import silence
from oracle_compare import assert_same, duck

NOON = datetime(2024, 1, 5, 12, 0)


def test_batches_and_restarts_neither_lose_nor_repeat_alerts(spark, tiny_dir, tmp_path):
    table = pq.read_table(os.path.join(tiny_dir, "bar_lines.parquet")).sort_by("received_at")
    folder, out, parts = tmp_path / "feed", str(tmp_path / "out"), 6
    folder.mkdir()
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), folder / f"bar_lines-{i}.parquet")
        if i % 2:  # a restart with two new files each time
            alerts = silence.silent_series(spark, str(folder), out, max_files_per_trigger=1)
    assert_same(silence.current_alerts(spark, alerts), duck(tiny_dir, bars_sql.SILENT_SERIES_SQL))


def test_alert_comes_before_the_series_does_and_one_on_time_is_withdrawn(spark, tmp_path):
    def deliver(number, *rows):
        made_up = [(s, str(NOON + timedelta(minutes=m)), "1", "1", "1", "1", "1", "f", NOON + timedelta(minutes=m + late), None) for s, m, late in rows]
        path = tmp_path / f"feed/bar_lines-{number}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(spark.createDataFrame(made_up, BAR_LINE_SCHEMA).toArrow(), path)
        alerts = silence.silent_series(spark, str(path.parent), str(tmp_path / "out"))
        return {(r["series"], (r["silent_since"] - NOON).seconds // 60): r["resumed_at"] and (r["resumed_at"] - NOON).seconds // 60 for r in silence.current_alerts(spark, alerts).collect()}

    assert deliver(0, ("A", 0, 1), ("B", 0, 1), ("B", 5, 1)) == {}
    assert deliver(1, ("B", 10, 1)) == {("A", 1): None}  # ten minutes have passed by another series' line
    assert deliver(2, ("A", 10, 1), ("A", -300, 312)) == {}  # a live line of that very minute: no silence, and a late one is no sign of life
    assert deliver(3, ("B", 29, 1), ("B", 29, 1)) == {("A", 11): None, ("B", 11): 30}
    assert deliver(4, ("A", 40, 2)) == {("A", 11): 42, ("B", 11): 30, ("B", 30): None}
