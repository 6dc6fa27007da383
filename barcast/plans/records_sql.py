"""DuckDB statements stating what the request, serving-log and run-record jobs
return, used to test them."""

from barcast.plans.bars_sql import DEDUPED_SQL

# A metric's current value: its row with the latest logged_at, then highest step.
LATEST_METRIC_VALUES_SQL = """
SELECT run_id, key, max({'t': logged_at, 's': step, 'v': value}).v AS value, count(*) AS n_logged,
  max({'t': logged_at, 's': step, 'v': value}).t AS logged_at
FROM run_metrics GROUP BY run_id, key
"""

_LATEST = "WITH latest AS (" + LATEST_METRIC_VALUES_SQL + ")"

RUN_SUMMARY_SQL = _LATEST + """,
p AS (SELECT run_id, key, any_value(trim(value)) AS value FROM run_params GROUP BY run_id, key)
SELECT r.run_id, r.experiment, r.status, r.started_at,
  (SELECT value FROM p WHERE p.run_id = r.run_id AND key = 'model_type') AS model_type,
  (SELECT value FROM p WHERE p.run_id = r.run_id AND key = 'train_fraction') AS train_fraction,
  (SELECT value FROM p WHERE p.run_id = r.run_id AND key = 'num_trees') AS num_trees,
  (SELECT value FROM p WHERE p.run_id = r.run_id AND key = 'max_depth') AS max_depth,
  (SELECT value FROM latest l WHERE l.run_id = r.run_id AND key = 'train_rows') AS train_rows,
  (SELECT value FROM latest l WHERE l.run_id = r.run_id AND key = 'test_rows') AS test_rows,
  (SELECT value FROM latest l WHERE l.run_id = r.run_id AND key = 'rmse') AS rmse,
  (SELECT value FROM latest l WHERE l.run_id = r.run_id AND key = 'mae') AS mae,
  (SELECT value FROM latest l WHERE l.run_id = r.run_id AND key = 'r2') AS r2
FROM runs r
"""

_FINISHED = _LATEST + """,
finished AS (
  SELECT r.*, l.value AS rmse FROM runs r JOIN latest l ON l.run_id = r.run_id AND l.key = 'rmse'
  WHERE r.status = 'FINISHED' AND NOT isnan(l.value))
"""

MODEL_LEADERBOARD_SQL = _FINISHED + """
SELECT experiment, CAST(rank AS INT) AS rank, run_id, rmse, started_at, rank = 1 AS best FROM (
  SELECT experiment, run_id, rmse, started_at,
    row_number() OVER (PARTITION BY experiment ORDER BY rmse, started_at DESC, run_id) AS rank
  FROM finished WHERE experiment IS NOT NULL)
"""

EXPERIMENT_OVERVIEW_SQL = _FINISHED + """
SELECT r.experiment, count(*) AS n_runs, count(*) FILTER (WHERE r.status = 'FINISHED') AS n_finished,
  count(*) FILTER (WHERE r.status IN ('FAILED', 'KILLED')) AS n_failed, count(*) FILTER (WHERE r.status = 'RUNNING') AS n_running,
  min(f.rmse) AS min_rmse, avg(f.rmse) AS mean_rmse, max(f.rmse) AS max_rmse
FROM runs r LEFT JOIN finished f USING (run_id) GROUP BY r.experiment
"""

PARAM_EFFECT_SQL = _FINISHED + """,
p AS (SELECT run_id, key, any_value(trim(value)) AS value FROM run_params GROUP BY run_id, key)
SELECT mt.value AS model_type, o.key, o.value, count(*) AS n_runs, avg(f.rmse) AS mean_rmse
FROM finished f JOIN p mt ON mt.run_id = f.run_id AND mt.key = 'model_type'
JOIN p o ON o.run_id = f.run_id AND o.key <> 'model_type'
GROUP BY mt.value, o.key, o.value
"""

RETRIED_REQUESTS_SQL = """
SELECT request_id, count(*) AS n_copies, min(received_at) AS first_received, max(received_at) AS last_received,
  count(DISTINCT coalesce(body, chr(0))) = 1 AS same_body
FROM predict_requests GROUP BY request_id HAVING count(*) > 1
"""

SERVE_ERROR_SUMMARY_SQL = """
WITH log AS (SELECT DISTINCT ON (request_id) * FROM serve_log)
SELECT CAST(served_at AS DATE) AS day, coalesce(error, 'ok') AS outcome, count(*) AS n FROM log GROUP BY ALL
"""

MODEL_IN_SERVICE_SQL = _LATEST + """,
log AS (SELECT DISTINCT ON (request_id) * FROM serve_log),
usage AS (
  SELECT model_version, min(served_at) AS first_served, max(served_at) AS last_served, count(*) AS n_served, count(error) AS n_errors
  FROM log GROUP BY model_version)
SELECT u.*, r.experiment, r.status, l.value AS rmse
FROM usage u LEFT JOIN runs r ON r.run_id = u.model_version LEFT JOIN latest l ON l.run_id = u.model_version AND l.key = 'rmse'
"""

# Each served prediction against the first deduplicated bar after served_at - 60 s.
SERVED_ACCURACY_SQL = DEDUPED_SQL + """,
log AS (SELECT DISTINCT ON (request_id) * FROM serve_log),
served AS (
  SELECT request_id, series, CAST(served_at AS TIMESTAMP) AS served_at, model_version, predicted_close,
    CAST(served_at AS TIMESTAMP) - INTERVAL 60 SECOND AS t0
  FROM log WHERE predicted_close IS NOT NULL),
matched AS (
  SELECT s.*, d.close AS actual FROM served s ASOF LEFT JOIN deduped d ON s.series = d.series AND d.ts > s.t0)
SELECT model_version, CAST(served_at AS DATE) AS day, count(*) AS n_served, count(actual) AS n_matched,
  sqrt(avg((actual - predicted_close) ^ 2)) AS rmse, avg(abs(actual - predicted_close)) AS mae
FROM matched GROUP BY ALL
"""

STREAM_SERVE_MONITOR_SQL = """
WITH log AS (SELECT DISTINCT ON (request_id) * FROM serve_log)
SELECT date_trunc('hour', served_at) AS hour, count(*) AS n_served, count(error) AS n_errors,
  avg(prediction_latency_ms) FILTER (WHERE prediction_latency_ms IS NOT NULL AND NOT isnan(prediction_latency_ms)) AS mean_latency_ms
FROM log GROUP BY ALL
"""

# Served forecasts with the close they started from and the one that followed.
JUDGED_ANSWERS_SQL = DEDUPED_SQL + r""",
log AS (SELECT DISTINCT ON (request_id) *, trim(current_close, ' ' || chr(9)) AS entry_text FROM serve_log),
served AS (
  SELECT request_id, series, model_version, CAST(served_at AS TIMESTAMP) AS served_at, CAST(served_at AS TIMESTAMP) - INTERVAL 60 SECOND AS t0,
    predicted_close, CASE WHEN regexp_full_match(entry_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(entry_text AS DOUBLE) END AS entry
  FROM log WHERE isfinite(predicted_close)),
judged AS (
  SELECT s.*, d.close AS actual FROM served s ASOF JOIN deduped d ON s.series = d.series AND d.ts > s.t0
  WHERE isfinite(s.entry) AND s.entry > 0 AND d.close > 0)
"""

# Gains of acting on the served forecasts, per model and day, with the running total and its fall from the peak.
TRADE_SERVED_FORECASTS_SQL = JUDGED_ANSWERS_SQL + """,
trades AS (
  SELECT model_version, CAST(served_at AS DATE) AS day, sign(predicted_close - entry) AS side, actual / entry - 1 AS change
  FROM judged WHERE predicted_close <> entry),
days AS (
  SELECT model_version, day, count(*) AS n_trades, count(*) FILTER (WHERE side * change > 0) AS n_hits, sum(side * change) AS day_return
  FROM trades GROUP BY ALL),
totals AS (SELECT *, sum(day_return) OVER (PARTITION BY model_version ORDER BY day) AS total_return FROM days),
falls AS (SELECT *, greatest(max(total_return) OVER (PARTITION BY model_version ORDER BY day), 0) - total_return AS fall FROM totals)
SELECT model_version, day, n_trades, n_hits, day_return, total_return, CASE WHEN fall < 1e-12 THEN 0.0 ELSE fall END AS drawdown FROM falls
"""
