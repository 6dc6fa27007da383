"""DuckDB statements stating what the bar-feed jobs return, used to test them.

Each statement reads the tables as views named after them (``bar_lines``,
``instruments``) and follows the same rules as the Spark jobs: a time is valid
only in the exact ``yyyy-MM-dd HH:mm:ss`` layout; a number is a plain decimal
after trimming spaces and tabs, and must be finite.
"""

# Every raw line with its typed values next to the raw cells.
TYPED_LINES_SQL = r"""
WITH typed AS (
  SELECT series, source_file, CAST(received_at AS TIMESTAMP) AS received_at, remarks,
    date AS raw_date, open AS raw_open, high AS raw_high, low AS raw_low, close AS raw_close, volume AS raw_volume,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(trim(open, ' ' || chr(9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(open, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(open, ' ' || chr(9)) AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(trim(high, ' ' || chr(9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(high, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(high, ' ' || chr(9)) AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(trim(low, ' ' || chr(9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(low, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(low, ' ' || chr(9)) AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(trim(close, ' ' || chr(9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(close, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(close, ' ' || chr(9)) AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(trim(volume, ' ' || chr(9)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim(volume, ' ' || chr(9)) AS DOUBLE)) THEN TRY_CAST(trim(volume, ' ' || chr(9)) AS DOUBLE) END AS volume
  FROM bar_lines),
valid AS (SELECT * FROM typed WHERE ts IS NOT NULL AND close IS NOT NULL)
"""

# Deduplicated bars: per (series, ts) the latest-received valid line wins.
DEDUPED_SQL = TYPED_LINES_SQL + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series, ts ORDER BY received_at DESC, source_file DESC NULLS LAST,
      open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY series, ts) AS n_lines
  FROM valid),
deduped AS (SELECT series, ts, open, high, low, close, volume, received_at, n_lines FROM ranked WHERE rn = 1)
"""

# Bars in series order with every window column.
WINDOWED_SQL = TYPED_LINES_SQL + r""",
w AS (
  SELECT series, ts, open, high, low, close, volume,
    row_number() OVER o - 1 AS pos,
    count(*) OVER (PARTITION BY series) AS n_bars,
    lag(open) OVER o AS lag_open, lag(high) OVER o AS lag_high, lag(low) OVER o AS lag_low,
    lag(close) OVER o AS lag_close, lag(volume) OVER o AS lag_volume,
    avg(close) OVER (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_close_5,
    avg(close) OVER (o ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_close_10,
    lead(close) OVER o AS label_original
  FROM valid
  WINDOW o AS (PARTITION BY series ORDER BY ts, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, volume NULLS FIRST)),
f AS (
  SELECT *, open - lag_open AS diff_open, high - lag_high AS diff_high, low - lag_low AS diff_low,
    close - lag_close AS diff_close, volume - lag_volume AS diff_volume,
    close - ma_close_5 AS diff_ma_5, close - ma_close_10 AS diff_ma_10,
    CASE WHEN lag_close = 0 THEN 0.0 ELSE (close - lag_close) / lag_close END AS ret_prev,
    label_original - close AS label
  FROM w),
features AS (
  SELECT * FROM f
  WHERE lag_open IS NOT NULL AND lag_high IS NOT NULL AND lag_low IS NOT NULL AND lag_close IS NOT NULL
    AND label IS NOT NULL AND diff_open IS NOT NULL AND diff_high IS NOT NULL AND diff_low IS NOT NULL
    AND diff_close IS NOT NULL AND diff_volume IS NOT NULL AND diff_ma_5 IS NOT NULL AND diff_ma_10 IS NOT NULL
    AND ret_prev IS NOT NULL)
"""

LOAD_BARS_SQL = TYPED_LINES_SQL + """
SELECT series, ts, open, high, low, close, volume, source_file, received_at FROM valid
"""

TYPED_BAR_LINES_SQL = TYPED_LINES_SQL + """
SELECT series, received_at, ts, open, high, low, close, volume,
  ts IS NOT NULL AND close IS NOT NULL AS valid,
  CAST((raw_date IS NOT NULL AND ts IS NULL)::INT + (raw_open IS NOT NULL AND open IS NULL)::INT
     + (raw_high IS NOT NULL AND high IS NULL)::INT + (raw_low IS NOT NULL AND low IS NULL)::INT
     + (raw_close IS NOT NULL AND close IS NULL)::INT + (raw_volume IS NOT NULL AND volume IS NULL)::INT AS INT) AS bad_cells
FROM typed
"""

QUARANTINE_BAD_LINES_SQL = TYPED_LINES_SQL + """
SELECT series, received_at, source_file, raw_date AS date, raw_close AS close,
  CASE WHEN ts IS NULL THEN 'bad_time' ELSE 'bad_close' END AS reason
FROM typed WHERE ts IS NULL OR close IS NULL
"""

BAR_QUALITY_REPORT_SQL = TYPED_LINES_SQL + """,
per_line AS (
  SELECT series, count(*) AS n_lines,
    count(*) FILTER (WHERE ts IS NULL) AS n_bad_time,
    count(*) FILTER (WHERE ts IS NOT NULL AND close IS NULL) AS n_bad_close,
    count(*) FILTER (WHERE ts IS NOT NULL AND close IS NOT NULL AND (open IS NULL OR high IS NULL OR low IS NULL OR volume IS NULL)) AS n_missing_other,
    count(*) FILTER (WHERE ts IS NOT NULL AND close IS NOT NULL AND high < low) AS n_high_below_low,
    count(*) FILTER (WHERE ts IS NOT NULL AND close IS NOT NULL AND received_at > ts + INTERVAL 1 HOUR) AS n_late
  FROM typed GROUP BY series),
distinct_lines AS (SELECT series, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM bar_lines) GROUP BY series),
corrected AS (
  SELECT series, count(*) AS n_corrected FROM (
    SELECT series, ts FROM (SELECT DISTINCT * FROM valid)
    GROUP BY series, ts HAVING count(*) > 1) GROUP BY series)
SELECT p.series, p.n_lines, p.n_lines - d.n_distinct AS n_repeats, p.n_bad_time, p.n_bad_close, p.n_missing_other,
  p.n_high_below_low, coalesce(c.n_corrected, 0) AS n_corrected, p.n_late
FROM per_line p JOIN distinct_lines d USING (series) LEFT JOIN corrected c USING (series)
"""

DEDUPE_BARS_SQL = DEDUPED_SQL + """
SELECT * FROM deduped
"""

OHLC_VIOLATIONS_SQL = TYPED_LINES_SQL + """
SELECT * FROM (
  SELECT series, ts, open, high, low, close, received_at,
    CASE WHEN high < low THEN 'high_below_low'
         WHEN open > high OR open < low THEN 'open_outside'
         WHEN close > high OR close < low THEN 'close_outside' END AS rule
  FROM valid) WHERE rule IS NOT NULL
"""

MISSING_MINUTES_SQL = TYPED_LINES_SQL + """
SELECT series, CAST(ts AS DATE) AS day,
  CAST(count(DISTINCT CASE WHEN hour(ts) * 60 + minute(ts) BETWEEN 555 AND 929 THEN hour(ts) * 60 + minute(ts) END) AS INT) AS n_minutes,
  CAST(375 - count(DISTINCT CASE WHEN hour(ts) * 60 + minute(ts) BETWEEN 555 AND 929 THEN hour(ts) * 60 + minute(ts) END) AS INT) AS n_missing,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM valid GROUP BY series, CAST(ts AS DATE)
"""

ORPHAN_SERIES_SQL = TYPED_LINES_SQL + """
SELECT series, count(*) AS n_lines,
  min(CASE WHEN ts IS NOT NULL AND close IS NOT NULL THEN ts END) AS first_ts,
  max(CASE WHEN ts IS NOT NULL AND close IS NOT NULL THEN ts END) AS last_ts
FROM typed WHERE series NOT IN (SELECT symbol FROM instruments) GROUP BY series
"""

BARS_BEFORE_LISTING_SQL = TYPED_LINES_SQL + """
SELECT v.series, i.listed_on, count(*) AS n_lines, min(v.ts) AS first_ts
FROM valid v JOIN instruments i ON v.series = i.symbol
WHERE CAST(v.ts AS DATE) < i.listed_on GROUP BY v.series, i.listed_on
"""

LATE_LINES_REPORT_SQL = TYPED_LINES_SQL + """
SELECT series, CAST(ts AS DATE) AS day, count(*) AS n_lines,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS n_late,
  CAST(trunc(max(epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_s
FROM valid GROUP BY series, CAST(ts AS DATE)
"""

BAR_POSITIONS_SQL = WINDOWED_SQL + """
SELECT series, pos, ts, close, n_bars FROM w
"""

BAR_LAGS_SQL = WINDOWED_SQL + """
SELECT series, pos, ts, lag_open, lag_high, lag_low, lag_close, lag_volume FROM w
"""

MOVING_AVERAGES_SQL = WINDOWED_SQL + """
SELECT series, pos, ts, ma_close_5, diff_ma_5, ma_close_10, diff_ma_10 FROM f
"""

NEXT_CLOSE_LABELS_SQL = WINDOWED_SQL + """
SELECT series, pos, ts, close, label_original, label FROM f
"""

BAR_DIFFERENCES_SQL = WINDOWED_SQL + """
SELECT series, pos, ts, diff_open, diff_high, diff_low, diff_close, diff_volume,
  CASE WHEN lag_close IS NULL THEN NULL ELSE ret_prev END AS ret_prev
FROM f
"""

LATEST_BARS_SQL = WINDOWED_SQL + """
SELECT series, CAST(n_bars - pos AS INT) AS rank, ts, open, high, low, close, volume FROM w WHERE pos >= n_bars - 2
"""

FEATURE_TABLE_SQL = WINDOWED_SQL + """
SELECT series, pos, ts, close, diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10,
  ret_prev, label_original, label
FROM features
"""

FEATURE_VECTORS_SQL = WINDOWED_SQL + """
SELECT series, pos, [diff_open, diff_high, diff_low, diff_close, diff_volume, diff_ma_5, diff_ma_10, ret_prev] AS features, label
FROM features
"""

MERGE_BAR_CORRECTIONS_SQL = DEDUPED_SQL + """
SELECT series, ts, open, high, low, close, volume, received_at FROM deduped
"""

# Series without a live line for ten minutes of the session: since when, and when they came back.
SILENT_SERIES_SQL = TYPED_LINES_SQL + """,
live AS (SELECT DISTINCT series, received_at FROM valid WHERE received_at - ts < INTERVAL 10 MINUTE),
gaps AS (
  SELECT series, received_at AS silent_since, received_at + INTERVAL 10 MINUTE AS alert_at,
    lead(received_at) OVER (PARTITION BY series ORDER BY received_at) AS resumed_at
  FROM live)
SELECT * FROM gaps
WHERE (resumed_at IS NULL OR resumed_at > alert_at) AND CAST(alert_at AS TIME) BETWEEN TIME '09:15:00' AND TIME '15:30:00'
  AND alert_at <= (SELECT max(CAST(received_at AS TIMESTAMP)) FROM bar_lines)
"""
