"""Regression errors of a price forecast: RMSE, MAE and R-squared in one aggregation.

R-squared is ``1 - sum e^2 / sum (y - mean y)^2``, written as
``1 - mean(e^2) / var_pop(y)``; it is null when ``y`` is constant.  All
aggregates are algebraic, so they combine map-side and accept group keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_columns(y: str | Column, forecast: str | Column, prefix: str = "") -> list[Column]:
    y = F.col(y) if isinstance(y, str) else y
    f = F.col(forecast) if isinstance(forecast, str) else forecast
    e = y - f
    return [
        F.sqrt(F.avg(e * e)).alias(f"{prefix}rmse"),
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.when(F.var_pop(y) > 0, F.var_pop(y)))).alias(f"{prefix}r2"),
    ]


def forecast_metrics(
    scored: DataFrame,
    y: str = "label_original",
    forecast: str = "forecast",
    keys: Sequence[str] = (),
    count_name: str = "n_rows",
) -> DataFrame:
    """Row count and errors of ``forecast`` against ``y``, per ``keys`` (or overall)."""
    aggs = [F.count("*").alias(count_name), *metric_columns(y, forecast)]
    rows = scored.where(F.col(forecast).isNotNull() & F.col(y).isNotNull())
    return rows.groupBy(*keys).agg(*aggs) if keys else rows.agg(*aggs)
