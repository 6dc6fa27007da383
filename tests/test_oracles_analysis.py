"""Resampling, split, baseline, statistics and event jobs against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from barcast.plans import analysis, analysis_sql, events
from oracle_compare import assert_same, duck

CASES = [
    ("resample_bars", analysis.resample_bars, analysis_sql.RESAMPLE_BARS_SQL),
    ("daily_bars", analysis.daily_bars, analysis_sql.DAILY_BARS_SQL),
    ("series_summary", analysis.series_summary, analysis_sql.SERIES_SUMMARY_SQL),
    ("daily_returns", analysis.daily_returns, analysis_sql.DAILY_RETURNS_SQL),
    ("daily_top_movers", analysis.daily_top_movers, analysis_sql.DAILY_TOP_MOVERS_SQL),
    ("time_bounds", analysis.time_bounds, analysis_sql.TIME_BOUNDS_SQL),
    ("time_cutoff", analysis.time_cutoff, analysis_sql.TIME_CUTOFF_SQL),
    ("time_split", analysis.time_split, analysis_sql.TIME_SPLIT_SQL),
    ("split_counts", analysis.split_counts, analysis_sql.SPLIT_COUNTS_SQL),
    ("naive_forecast_metrics", analysis.naive_forecast_metrics, analysis_sql.NAIVE_FORECAST_METRICS_SQL),
    ("naive_metrics_by_series", analysis.naive_metrics_by_series, analysis_sql.NAIVE_METRICS_BY_SERIES_SQL),
    ("return_autocorrelation", analysis.return_autocorrelation, analysis_sql.RETURN_AUTOCORRELATION_SQL),
    ("feature_stats_by_split", analysis.feature_stats_by_split, analysis_sql.FEATURE_STATS_BY_SPLIT_SQL),
    ("scaler_stats", analysis.scaler_stats, analysis_sql.SCALER_STATS_SQL),
    ("feature_drift", analysis.feature_drift, analysis_sql.FEATURE_DRIFT_SQL),
    ("feature_drift_by_month", analysis.feature_drift_by_month, analysis_sql.FEATURE_DRIFT_BY_MONTH_SQL),
    ("drift_alerts", analysis.drift_alerts, analysis_sql.DRIFT_ALERTS_SQL),
    ("index_lead", analysis.index_lead, analysis_sql.INDEX_LEAD_SQL),
    ("bar_gaps", analysis.bar_gaps, analysis_sql.BAR_GAPS_SQL),
    ("event_bars", events.event_bars, analysis_sql.EVENT_BARS_SQL),
    ("event_features", events.event_features, analysis_sql.EVENT_FEATURES_SQL),
    ("event_naive_metrics", events.event_naive_metrics, analysis_sql.EVENT_NAIVE_METRICS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql), tol=1e-7)
