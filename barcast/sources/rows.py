"""Tables from in-memory records: prediction requests given as pairs of bars."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def request_rows(spark: SparkSession, pairs: Iterable[tuple[str, Mapping, Mapping]]) -> DataFrame:
    """A request table (``request_id, received_at, body``) from (id, current, previous) records.

    Each record becomes the JSON body the scoring jobs decode, so requests built
    here and requests read from the request log are answered the same way.
    """
    rows = [(rid, json.dumps({"current": dict(cur), "previous": dict(prev)})) for rid, cur, prev in pairs]
    return spark.createDataFrame(rows, "request_id string, body string").selectExpr(
        "request_id", "current_timestamp() AS received_at", "body"
    )
