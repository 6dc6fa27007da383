"""Raw bar lines: typing, validation, quarantine and data-quality checks.

A line is *valid* when its ``date`` parses strictly as ``yyyy-MM-dd HH:mm:ss`` and
its ``close`` is a finite number.  Every operator here is a projection, a filter or
one hash aggregation with map-side partial aggregation, so none collects a series
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.functions.parsing import number_columns, parse_bar_time

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
RAW_CELLS = ["date", *PRICE_COLUMNS]

SESSION_OPEN_MINUTE = 9 * 60 + 15
SESSION_MINUTES = 375
LATE_AFTER_SECONDS = 3600


def typed_lines(raw: DataFrame) -> DataFrame:
    """Add typed ``ts`` and the five numbers next to the raw cells, plus ``valid``.

    Raw cells are kept under ``raw_<name>`` so callers can report them as sent.
    ``received_at`` becomes a session timestamp with the same wall-clock reading;
    input without ``series``, ``received_at`` or ``source_file`` (a plain bar
    file) gets nulls, or one series named by :func:`with_series`.
    """
    cols = [F.col(c) for c in raw.columns if c not in RAW_CELLS and c != "received_at"]
    # A plain bar file (for example a CSV export) has no arrival time or source.
    arrival = F.col("received_at").cast("timestamp") if "received_at" in raw.columns else F.lit(None).cast("timestamp")
    source = [] if "source_file" in raw.columns else [F.lit(None).cast("string").alias("source_file")]
    keep = [
        *cols,
        *source,
        arrival.alias("received_at"),
        *[F.col(c).alias(f"raw_{c}") for c in RAW_CELLS],
        parse_bar_time("date").alias("ts"),
    ]
    typed = number_columns(raw, {c: c for c in PRICE_COLUMNS}, keep)
    return typed.withColumn("valid", F.col("ts").isNotNull() & F.col("close").isNotNull())


def with_series(raw: DataFrame, name: str) -> DataFrame:
    """Name the single series of a bar file that has no ``series`` column."""
    return raw if "series" in raw.columns else raw.withColumn("series", F.lit(name))


def load_bars(raw: DataFrame) -> DataFrame:
    """Typed bars: one row per line with a valid time and close; repeats and corrections kept."""
    return (
        typed_lines(raw)
        .where("valid")
        .select("series", "ts", *PRICE_COLUMNS, "source_file", "received_at")
    )


def typed_bar_lines(raw: DataFrame) -> DataFrame:
    """Every line typed, with ``valid`` and the count of non-null cells that failed to parse."""
    t = typed_lines(raw)
    bad: Column = sum(
        (F.col(f"raw_{c}").isNotNull() & F.col(target).isNull()).cast("int")
        for c, target in [("date", "ts")] + [(c, c) for c in PRICE_COLUMNS]
    )
    return t.select(
        "series", "received_at", "ts", *PRICE_COLUMNS, "valid", bad.cast("int").alias("bad_cells")
    )


def quarantine_lines(raw: DataFrame) -> DataFrame:
    """Lines that cannot become bars, with ``bad_time`` or ``bad_close`` and their raw cells."""
    t = typed_lines(raw).where(~F.col("valid"))
    reason = F.when(F.col("ts").isNull(), "bad_time").otherwise("bad_close")
    return t.select(
        "series",
        "received_at",
        "source_file",
        F.col("raw_date").alias("date"),
        F.col("raw_close").alias("close"),
        reason.alias("reason"),
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Per series, counts of each defect in the raw lines.

    One scan: equal lines collapse first, then the lines of each bar, then each series.
    Lines of one bar that differ in any cell, arrival included, make it a corrected one.
    """
    # A line's identity is a SHA-256 digest of all its cells (nulls kept distinct
    # from empty text), so the shuffle carries 32 bytes per line, not whole lines.
    cells = [F.col(c).cast("string").alias(c) if t.startswith("timestamp") else F.col(c) for c, t in raw.dtypes]
    t = typed_lines(raw.withColumn("_line", F.sha2(F.to_json(F.struct(*cells)), 256)))
    valid = F.col("valid")
    missing = F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("volume").isNull()
    defects = {
        "n_bad_time": F.col("ts").isNull(),
        "n_bad_close": F.col("ts").isNotNull() & F.col("close").isNull(),
        "n_missing_other": valid & missing,
        "n_high_below_low": valid & (F.col("high") < F.col("low")),
        "n_late": valid & (F.unix_micros("received_at") - F.unix_micros("ts") > LATE_AFTER_SECONDS * 1_000_000),
    }
    bar = F.when(valid, F.col("ts")).alias("bar")
    distinct = t.groupBy("series", bar, "_line").agg(F.count("*").alias("n_lines"), *[F.count_if(found).alias(n) for n, found in defects.items()])
    sums = [F.sum(n).alias(n) for n in ("n_lines", *defects)]
    per_bar = distinct.groupBy("series", "bar").agg(F.count("*").alias("n_distinct"), *sums)
    corrected = F.count_if(F.col("bar").isNotNull() & (F.col("n_distinct") > 1)).alias("n_corrected")
    report = per_bar.groupBy("series").agg(F.sum("n_distinct").alias("n_distinct"), corrected, *sums)
    return report.select(
        "series", "n_lines", (F.col("n_lines") - F.col("n_distinct")).alias("n_repeats"),
        "n_bad_time", "n_bad_close", "n_missing_other", "n_high_below_low", "n_corrected", "n_late",
    )


def broken_rule() -> Column:
    """The first way in which open, high, low and close contradict each other; null if they don't."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return (
        F.when(h < lo, "high_below_low")
        .when((o > h) | (o < lo), "open_outside")
        .when((c > h) | (c < lo), "close_outside")
    )


def ohlc_violations(raw: DataFrame) -> DataFrame:
    """Valid lines whose open, high, low and close contradict each other; first broken rule."""
    t = typed_lines(raw).where("valid")
    return (
        t.select("series", "ts", "open", "high", "low", "close", "received_at", broken_rule().alias("rule"))
        .where(F.col("rule").isNotNull())
    )


def late_lines_report(raw: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per series and day of ``ts``: valid lines, lines later than the threshold, worst delay."""
    t = typed_lines(raw).where("valid")
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return (
        t.select("series", F.to_date("ts").alias("day"), delay_us.alias("delay_us"))
        .groupBy("series", "day")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(F.col("delay_us") > late_after_seconds * 1_000_000).alias("n_late"),
            (F.max("delay_us") / 1_000_000).cast("bigint").alias("max_delay_s"),
        )
    )


def missing_minutes(raw: DataFrame) -> DataFrame:
    """Per series and day: session minutes (09:15-15:29) with a bar, those without, first and last time."""
    t = typed_lines(raw).where("valid").select("series", "ts")
    minute_of_day = F.hour("ts") * 60 + F.minute("ts")
    in_session = (minute_of_day >= SESSION_OPEN_MINUTE) & (
        minute_of_day < SESSION_OPEN_MINUTE + SESSION_MINUTES
    )
    n_minutes = F.count_distinct(F.when(in_session, minute_of_day))
    return (
        t.groupBy("series", F.to_date("ts").alias("day"))
        .agg(n_minutes.cast("int").alias("n_minutes"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select(
            "series",
            "day",
            "n_minutes",
            (F.lit(SESSION_MINUTES) - F.col("n_minutes")).cast("int").alias("n_missing"),
            "first_ts",
            "last_ts",
        )
    )


def orphan_series(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Series in the feed with no instrument record (exact match), with line count and valid span.

    The anti join shuffles only the per-series aggregate, which is tiny next to the lines.
    """
    t = typed_lines(raw)
    per_series = t.groupBy("series").agg(
        F.count("*").alias("n_lines"),
        F.min(F.when(F.col("valid"), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("valid"), F.col("ts"))).alias("last_ts"),
    )
    symbols = instruments.select(F.col("symbol").alias("series"))
    return per_series.join(symbols, "series", "left_anti")


def bars_before_listing(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per series: valid lines whose date is before the instrument's listing date."""
    t = typed_lines(raw).where("valid").select("series", "ts")
    listed = instruments.select(F.col("symbol").alias("series"), "listed_on")
    # Aggregate per (series, day) first so the join sees one row per series and day.
    per_day = t.groupBy("series", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n"), F.min("ts").alias("first_ts")
    )
    return (
        per_day.join(listed, "series")
        .where(F.col("day") < F.col("listed_on"))
        .groupBy("series", "listed_on")
        .agg(F.sum("n").cast("bigint").alias("n_lines"), F.min("first_ts").alias("first_ts"))
    )
