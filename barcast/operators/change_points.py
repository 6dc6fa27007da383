"""Alarms of a running sum of losses that never falls below 0 and restarts when it passes a limit.

The sum needs the one before it, but a block of answers can be summed up for every value
that may enter it: either the entering sum meets 0 in the block, and from there on it goes
as if 0 had entered; or it passes the limit, and goes on from 0 after that answer; or
neither, and the block's total is added.  So blocks are summed up on their own, a scan over
the small summaries gives the sum that enters each, and then every block raises its alarms.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.positions import with_positions

LIMIT = 0.01
BLOCK_ANSWERS = 4096
_Batches = Iterator[pa.RecordBatch]


class State(NamedTuple):
    """The sum, the time of the answer that lifted it from 0, and the answers since then."""

    total: float = 0.0
    started: int | None = None
    answers: int = 0


def run(state: State, times: list[int], losses: list[float], limit: float, alarms: list | None = None) -> State:
    """The state after some answers; each alarm is added as ``(started, raised, answers, sum)``."""
    total, started, answers = state
    for time, loss in zip(times, losses):
        if total == 0.0:
            started, answers = time, 0
        total, answers = max(0.0, total + loss), answers + 1
        if total > limit:
            if alarms is not None:
                alarms.append((started, time, answers, total))
            total = 0.0
    return State(total, started, answers) if total else State()


def summary(times: list[int], losses: list[float], limit: float) -> dict:
    """What a block does to any sum that enters it.

    ``low`` and ``high`` are the running totals that pass all before them, with their places;
    after each of ``high`` stands the state at the end if the sum restarted there.
    """
    totals = np.cumsum(losses)
    low = np.flatnonzero(totals <= np.minimum.accumulate(np.concatenate([[0.0], totals[:-1]])))
    high = np.flatnonzero(totals > np.maximum.accumulate(np.concatenate([[0.0], totals[:-1]])))
    high = high[: int(np.searchsorted(totals[high], limit, side="right")) + 1]  # any sum is over the limit there
    low = low[: int(np.searchsorted(-totals[low], limit)) + 1]
    after = [run(State(), times[j + 1 :], losses[j + 1 :], limit) for j in high.tolist()]
    return {
        "n": len(losses), "total": float(totals[-1]), "plain": run(State(), times, losses, limit)._asdict(),
        "low": [{"total": float(totals[j]), "at": j} for j in low.tolist()],
        "high": [{"total": float(totals[j]), "at": j, "after": s._asdict()} for j, s in zip(high.tolist(), after)],
    }


def step(state: State, block: dict, limit: float) -> State:
    """The state after a block, from its summary alone."""
    if not state.total:
        return State(**block["plain"])
    emptied = next((low["at"] for low in block["low"] if state.total + low["total"] <= 0), block["n"])
    passed = next((high for high in block["high"] if state.total + high["total"] > limit), None)
    if passed and passed["at"] < emptied:
        return State(**passed["after"])
    if emptied < block["n"]:
        return State(**block["plain"])
    return State(state.total + block["total"], state.started, state.answers + block["n"])


def _summarized(limit: float) -> Callable[[_Batches], _Batches]:
    def summarize(batches: _Batches) -> _Batches:
        for batch in batches:
            rows = zip(batch.column("times").to_pylist(), batch.column("losses").to_pylist())
            found = [json.dumps(summary(times, losses, limit)) for times, losses in rows]
            yield pa.record_batch([batch.column("model_version"), batch.column("block"), pa.array(found, pa.string())], ["model_version", "block", "summary"])

    return summarize


def _entering(limit: float) -> Callable[[_Batches], _Batches]:
    """The state that enters each block, from the summaries of each model in order."""

    def scan(batches: _Batches) -> _Batches:
        model, state = None, State()
        for batch in batches:
            found = []
            for name, block in zip(batch.column("model_version").to_pylist(), batch.column("summary").to_pylist()):
                if name != model:
                    model, state = name, State()
                found.append(state)
                state = step(state, json.loads(block), limit)
            columns = [pa.array([getattr(s, c) for s in found], t) for c, t in (("total", pa.float64()), ("started", pa.int64()), ("answers", pa.int64()))]
            yield pa.record_batch([batch.column("model_version"), batch.column("block"), *columns], ["model_version", "block", *State._fields])

    return scan


def _alarms(limit: float) -> Callable[[_Batches], _Batches]:
    def raise_alarms(batches: _Batches) -> _Batches:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                alarms = []
                run(State(r["total"], r["started"], r["answers"]), r["times"], r["losses"], limit, alarms)
                rows += [(r["model_version"], r["block"], i, *alarm) for i, alarm in enumerate(alarms)]
            names = ["model_version", "block", "place", "started", "raised", "n_answers", "excess"]
            kinds = [pa.string(), *[pa.int64()] * 5, pa.float64()]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], names)

    return raise_alarms


def change_points(answers: DataFrame, limit: float = LIMIT, block_answers: int = BLOCK_ANSWERS) -> DataFrame:
    """Alarms per model: when its forecasts had been worse than "no change" by more than ``limit`` in sum.

    ``answers`` have ``model_version, served_at, request_id, loss`` and are taken in that
    order.  ``started_at`` is the time of the answer that last lifted the sum from 0, and
    ``n_answers`` counts from it to the alarm.  Later answers change no earlier alarm.
    """
    placed = with_positions(answers.select("model_version", "served_at", "request_id", "loss"), ["model_version"], ["served_at", "request_id"])
    item = F.struct("pos", F.unix_micros("served_at").alias("time"), "loss")
    blocks = placed.groupBy("model_version", F.floor(F.col("pos") / block_answers).alias("block")).agg(F.sort_array(F.collect_list(item)).alias("rows"))
    blocks = blocks.select("model_version", "block", F.col("rows.time").alias("times"), F.col("rows.loss").alias("losses"))
    summaries = blocks.mapInArrow(_summarized(limit), "model_version string, block long, summary string")
    ordered = summaries.repartition("model_version").sortWithinPartitions("model_version", "block")
    entering = ordered.mapInArrow(_entering(limit), "model_version string, block long, total double, started long, answers long")
    alarms = blocks.join(entering, ["model_version", "block"]).mapInArrow(
        _alarms(limit), "model_version string, block long, place long, started long, raised long, n_answers long, excess double"
    )
    number = F.row_number().over(Window.partitionBy("model_version").orderBy("block", "place")).cast("long")
    return alarms.select(
        "model_version", number.alias("alarm"), F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("raised").alias("raised_at"), "n_answers", "excess"
    )
