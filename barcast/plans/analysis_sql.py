"""DuckDB statements stating what the resampling, split, baseline and statistics
jobs return, used to test them.  The cutoff is computed in whole epoch seconds of
the wall clock, truncated, exactly as the jobs do."""

from barcast.plans.bars_sql import DEDUPED_SQL, WINDOWED_SQL

# Deduplicated bars rolled into 5-minute buckets counted from midnight.
RESAMPLE_BARS_SQL = DEDUPED_SQL + """
SELECT series, TIMESTAMP '1970-01-01' + to_seconds(CAST(floor(epoch(ts) / 300) * 300 AS BIGINT)) AS bucket,
  arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, ts) AS close,
  sum(volume) AS volume, count(*) AS n_bars
FROM deduped GROUP BY ALL
"""

DAILY_BARS_SQL = DEDUPED_SQL + """,
daily AS (
  SELECT series, CAST(ts AS DATE) AS day, arg_min_null(open, ts) AS open, max(high) AS high, min(low) AS low,
    arg_max_null(close, ts) AS close, sum(volume) AS volume, count(*) AS n_bars
  FROM deduped GROUP BY ALL)
SELECT * FROM daily
"""

SERIES_SUMMARY_SQL = DEDUPED_SQL + """
SELECT series, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT CAST(ts AS DATE)) AS n_days,
  min(close) AS min_close, max(close) AS max_close, arg_max(close, ts) AS last_close
FROM deduped GROUP BY series
"""

DAILY_RETURNS_SQL = DAILY_BARS_SQL.replace("SELECT * FROM daily", """,
returns AS (
  SELECT series, day, close, lag(close) OVER (PARTITION BY series ORDER BY day) AS prev_close FROM daily)
SELECT series, day, close, prev_close, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM returns""")

DAILY_TOP_MOVERS_SQL = DAILY_RETURNS_SQL.replace(
    "SELECT series, day, close, prev_close, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM returns",
    """, r AS (SELECT series, day, CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS ret FROM returns)
SELECT day, CAST(rank AS INT) AS rank, series, ret FROM (
  SELECT day, series, ret, row_number() OVER (PARTITION BY day ORDER BY abs(ret) DESC, series) AS rank
  FROM r WHERE ret IS NOT NULL) WHERE rank <= 5""",
)

# Feature rows with the shared 0.8 cutoff in wall-clock epoch seconds.
SPLIT_SQL = WINDOWED_SQL + """,
bounds AS (SELECT CAST(epoch(min(ts)) AS BIGINT) AS min_s, CAST(epoch(max(ts)) AS BIGINT) AS max_s, count(*) AS n FROM features),
cut AS (SELECT CAST(trunc(min_s + 0.8 * (max_s - min_s)) AS BIGINT) AS cut_s FROM bounds),
sided AS (
  SELECT features.*, CASE WHEN epoch(ts) <= cut_s THEN 'train' ELSE 'test' END AS split, cut_s
  FROM features, cut)
"""

TIME_BOUNDS_SQL = WINDOWED_SQL + """
SELECT min(ts) AS min_ts, max(ts) AS max_ts, count(*) AS n_rows FROM features
"""

TIME_CUTOFF_SQL = SPLIT_SQL + """
SELECT 0.8::DOUBLE AS fraction, TIMESTAMP '1970-01-01' + to_seconds(cut_s) AS cutoff FROM cut
"""

TIME_SPLIT_SQL = SPLIT_SQL + """
SELECT series, pos, ts, split FROM sided
"""

SPLIT_COUNTS_SQL = SPLIT_SQL + """
SELECT TIMESTAMP '1970-01-01' + to_seconds(any_value(cut_s)) AS cutoff,
  count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows
FROM sided
"""

NAIVE_FORECAST_METRICS_SQL = SPLIT_SQL + """
SELECT count(*) AS test_rows, sqrt(avg((label_original - close) ^ 2)) AS rmse, avg(abs(label_original - close)) AS mae,
  CASE WHEN var_pop(label_original) > 0 THEN 1 - avg((label_original - close) ^ 2) / var_pop(label_original) END AS r2
FROM sided WHERE split = 'test'
"""

NAIVE_METRICS_BY_SERIES_SQL = SPLIT_SQL + """
SELECT series, count(*) AS test_rows, sqrt(avg((label_original - close) ^ 2)) AS rmse, avg(abs(label_original - close)) AS mae,
  CASE WHEN var_pop(label_original) > 0 THEN 1 - avg((label_original - close) ^ 2) / var_pop(label_original) END AS r2
FROM sided WHERE split = 'test' GROUP BY series
"""

RETURN_AUTOCORRELATION_SQL = WINDOWED_SQL + """
SELECT series, count(*) AS n_rows,
  CASE WHEN count(*) >= 2 AND stddev_pop(diff_close) > 0 AND stddev_pop(label) > 0 THEN corr(diff_close, label) END AS rho
FROM features GROUP BY series
"""

# One row per side and column, over the change features and the label.
FEATURE_STATS_BY_SPLIT_SQL = SPLIT_SQL + """
SELECT split, feature, count(value) AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS stddev, min(value) AS min, max(value) AS max
FROM (UNPIVOT (SELECT split, diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev, label FROM sided)
      ON diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev, label
      INTO NAME feature VALUE value)
GROUP BY split, feature
"""

SCALER_STATS_SQL = SPLIT_SQL + """
SELECT feature, CAST(list_position(['diff_open', 'diff_high', 'diff_low', 'diff_close', 'diff_volume', 'diff_ma_5', 'diff_ma_10', 'ret_prev'], feature) - 1 AS INT) AS idx,
  stddev_samp(value) AS stddev, CASE WHEN stddev_samp(value) > 0 THEN 1 / stddev_samp(value) ELSE 0.0 END AS scale
FROM (UNPIVOT (SELECT diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev FROM sided WHERE split = 'train')
      ON diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev
      INTO NAME feature VALUE value)
GROUP BY feature
"""

# Population stability index over ten bins spanning each feature's training range.
FEATURE_DRIFT_SQL = SPLIT_SQL + """,
long AS (
  UNPIVOT (SELECT split, diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev FROM sided)
  ON diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev INTO NAME feature VALUE value),
ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long WHERE split = 'train' GROUP BY feature),
binned AS (
  SELECT l.feature, l.split,
    CASE WHEN r.hi = r.lo THEN 0 ELSE least(greatest(floor(10 * (l.value - r.lo) / (r.hi - r.lo)), 0), 9) END AS bin
  FROM long l JOIN ranges r USING (feature)),
sizes AS (SELECT feature, count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows FROM binned GROUP BY feature),
bins AS (SELECT feature, b AS bin FROM ranges, range(10) t(b)),
shares AS (
  SELECT s.feature, s.train_rows, s.test_rows,
    greatest(count(*) FILTER (WHERE x.split = 'train') / s.train_rows, 0.0001) AS p,
    greatest(count(*) FILTER (WHERE x.split = 'test') / s.test_rows, 0.0001) AS q
  FROM bins b JOIN sizes s USING (feature) LEFT JOIN binned x ON x.feature = b.feature AND x.bin = b.bin
  GROUP BY s.feature, s.train_rows, s.test_rows, b.bin)
SELECT feature, any_value(train_rows) AS train_rows, any_value(test_rows) AS test_rows, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY feature
"""

# Hourly bars per event type; open and close by the event's own (ts, event_id).
EVENT_BARS_SQL = """
SELECT event_type AS series, date_trunc('hour', CAST(ts AS TIMESTAMP)) AS ts,
  arg_min(value, (ts, event_id)) AS open, max(value) AS high, min(value) AS low,
  arg_max(value, (ts, event_id)) AS close, CAST(count(*) AS DOUBLE) AS volume
FROM events WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY ALL
"""

EVENT_FEATURES_SQL = """
WITH bars AS (""" + EVENT_BARS_SQL + """),
w AS (
  SELECT *, lag(open) OVER o AS lo, lag(high) OVER o AS lh, lag(low) OVER o AS ll, lag(close) OVER o AS lc, lag(volume) OVER o AS lv,
    avg(close) OVER (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5, avg(close) OVER (o ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma10,
    lead(close) OVER o AS label_original
  FROM bars WINDOW o AS (PARTITION BY series ORDER BY ts))
SELECT series, ts, open - lo AS diff_open, high - lh AS diff_high, low - ll AS diff_low, close - lc AS diff_close,
  volume - lv AS diff_volume, close - ma5 AS diff_ma_5, close - ma10 AS diff_ma_10,
  CASE WHEN lc = 0 THEN 0.0 ELSE (close - lc) / lc END AS ret_prev, label_original, label_original - close AS label
FROM w WHERE lc IS NOT NULL AND label_original IS NOT NULL
"""

EVENT_NAIVE_METRICS_SQL = """
WITH f AS (""" + EVENT_FEATURES_SQL.replace("label_original - close AS label", "label_original - close AS label, close") + """),
cut AS (SELECT CAST(trunc(epoch(min(ts)) + 0.8 * (epoch(max(ts)) - epoch(min(ts)))) AS BIGINT) AS cut_s FROM f)
SELECT TIMESTAMP '1970-01-01' + to_seconds(any_value(cut_s)) AS cutoff,
  count(*) FILTER (WHERE epoch(ts) <= cut_s) AS train_rows, count(*) FILTER (WHERE epoch(ts) > cut_s) AS test_rows,
  sqrt(avg((label_original - close) ^ 2) FILTER (WHERE epoch(ts) > cut_s)) AS rmse,
  avg(abs(label_original - close)) FILTER (WHERE epoch(ts) > cut_s) AS mae,
  1 - avg((label_original - close) ^ 2) FILTER (WHERE epoch(ts) > cut_s) / var_pop(label_original) FILTER (WHERE epoch(ts) > cut_s) AS r2
FROM f, cut
"""

# Drift of every calendar month against the training bins.
FEATURE_DRIFT_BY_MONTH_SQL = SPLIT_SQL + """,
long AS (
  UNPIVOT (SELECT split, CAST(date_trunc('month', ts) AS DATE) AS period, diff_open, diff_high, diff_low, diff_close, diff_volume,
                  diff_ma_5, diff_ma_10, ret_prev FROM sided)
  ON diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev INTO NAME feature VALUE value),
ranges AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long WHERE split = 'train' GROUP BY feature),
binned AS (
  SELECT l.feature, l.split, l.period,
    CASE WHEN r.hi = r.lo THEN 0 ELSE least(greatest(floor(10 * (l.value - r.lo) / (r.hi - r.lo)), 0), 9) END AS bin
  FROM long l JOIN ranges r USING (feature)),
train AS (SELECT feature, bin, count(*) AS c FROM binned WHERE split = 'train' GROUP BY ALL),
train_n AS (SELECT feature, count(*) AS n FROM binned WHERE split = 'train' GROUP BY feature),
months AS (SELECT feature, period, count(*) AS n FROM binned GROUP BY ALL),
month_bins AS (SELECT feature, period, bin, count(*) AS c FROM binned GROUP BY ALL),
grid AS (SELECT m.feature, m.period, m.n, b AS bin FROM months m, range(10) t(b))
SELECT g.period, g.feature, any_value(g.n) AS n_rows,
  sum((greatest(coalesce(mb.c, 0) / g.n, 0.0001) - greatest(coalesce(t.c, 0) / tn.n, 0.0001))
      * ln(greatest(coalesce(mb.c, 0) / g.n, 0.0001) / greatest(coalesce(t.c, 0) / tn.n, 0.0001))) AS psi
FROM grid g JOIN train_n tn USING (feature)
LEFT JOIN train t ON t.feature = g.feature AND t.bin = g.bin
LEFT JOIN month_bins mb ON mb.feature = g.feature AND mb.period = g.period AND mb.bin = g.bin
GROUP BY g.period, g.feature
"""

BAR_GAPS_SQL = DEDUPED_SQL + """
SELECT * FROM (
  SELECT series, CAST(ts AS DATE) AS day, lag(ts) OVER (PARTITION BY series, CAST(ts AS DATE) ORDER BY ts) AS gap_start,
    ts AS gap_end, CAST(trunc(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY series, CAST(ts AS DATE) ORDER BY ts))) AS BIGINT) AS gap_seconds
  FROM deduped)
WHERE gap_start IS NOT NULL AND gap_seconds > 300
"""

# Months and features whose index is at least 0.1, graded major from 0.25.
DRIFT_ALERTS_SQL = (
    "SELECT period, feature, n_rows, psi, CASE WHEN psi >= 0.25 THEN 'major' ELSE 'moderate' END AS level FROM ("
    + FEATURE_DRIFT_BY_MONTH_SQL
    + ") AS monthly WHERE psi >= 0.1"
)

# Correlation of the broad index's moves with each series' return, now and one bar later.
INDEX_LEAD_SQL = DEDUPED_SQL + """,
closes AS (SELECT series, ts, close FROM deduped WHERE close > 0),
levels AS (
  SELECT b.series, b.ts, b.close, i.close AS level
  FROM (SELECT *, ts + INTERVAL 60 SECOND AS until FROM closes WHERE series <> 'IDXW') b
  ASOF LEFT JOIN (SELECT ts, close FROM closes WHERE series = 'IDXW') i ON i.ts < b.until),
moves AS (
  SELECT series, close / lag(close) OVER w - 1 AS ret, level / lag(level) OVER w - 1 AS index_ret, lead(close) OVER w / close - 1 AS next_ret
  FROM levels WINDOW w AS (PARTITION BY series ORDER BY ts)),
kept AS (SELECT * FROM moves WHERE ret IS NOT NULL AND index_ret IS NOT NULL AND next_ret IS NOT NULL)
SELECT series, count(*) AS n_rows,
  CASE WHEN min(index_ret) < max(index_ret) AND min(ret) < max(ret) THEN corr(index_ret, ret) END AS corr_same,
  CASE WHEN min(index_ret) < max(index_ret) AND min(next_ret) < max(next_ret) THEN corr(index_ret, next_ret) END AS corr_next
FROM kept GROUP BY series
"""
