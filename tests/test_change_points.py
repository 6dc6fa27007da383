"""Alarms against a plain loop over all answers, with blocks of any size."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from barcast.operators import change_points
from barcast.plans import serving

START = datetime(2024, 1, 5, 9, 15)


def plain(rows, limit):
    """Alarms of one model: ``(alarm, started_at, raised_at, n_answers, excess)``."""
    total, out = 0.0, []
    for at, _, loss in sorted(rows):
        if total == 0:
            started, n = at, 0
        total, n = max(0.0, total + loss), n + 1
        if total > limit:
            out.append((len(out) + 1, started, at, n, total))
            total = 0.0
    return out


def check(got, answers, limit):
    want = {m: plain([a[1:] for a in answers if a[0] == m], limit) for m in {a[0] for a in answers}}
    assert len(got) == sum(map(len, want.values()))
    for r in got:
        assert tuple(r)[1:5] == want[r["model_version"]][r["alarm"] - 1][:4]
        assert r["excess"] == pytest.approx(want[r["model_version"]][r["alarm"] - 1][4])


@pytest.mark.parametrize("block_answers", [1, 3, 50, 4096])
def test_equals_a_plain_loop(spark, block_answers):
    rng, answers = random.Random(8), []
    for model, n, drift, spread in (("calm", 400, -0.001, 0.002), ("slow", 500, 0.0001, 0.0005), ("wild", 600, 0.0, 0.006), ("bad", 60, 0.02, 0.001), ("one", 1, 1.0, 0.0)):
        answers += [(model, START + timedelta(minutes=rng.randint(0, 5000)), f"r{i:05d}", rng.gauss(drift, spread)) for i in range(n)]
    df = spark.createDataFrame(answers, "model_version string, served_at timestamp, request_id string, loss double").repartition(3)
    check(change_points.change_points(df, 0.01, block_answers).collect(), answers, 0.01)


def test_a_planted_shift_is_found(spark):
    answers = [("m", START + timedelta(minutes=i), str(i), -0.001 if i < 300 else 0.002) for i in range(310)]
    rows = change_points.change_points(spark.createDataFrame(answers, "model_version string, served_at timestamp, request_id string, loss double"), block_answers=7).collect()
    assert [(r["started_at"], r["n_answers"]) for r in rows][0] in [(START + timedelta(minutes=300), n) for n in (5, 6)]


def test_job_on_the_serving_log(spark, tiny_dir):
    answers = serving.judged_answers(spark, tiny_dir).collect()
    rows = [(r["model_version"], r["served_at"], r["request_id"], (abs(r["actual"] - r["predicted_close"]) - abs(r["actual"] - r["entry"])) / r["entry"]) for r in answers]
    check(serving.error_change_points(spark, tiny_dir).collect(), rows, change_points.LIMIT)
