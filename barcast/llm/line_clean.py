"""Cleaning of documents line by line, with document-level repetition measures.

Each line is judged alone: by its punctuation, as navigation, as boilerplate.  Lines
that fail are removed, and a document that loses too much of its text is rejected.
All of it is built-in column expressions, so documents are neither shuffled nor sent to
Python, and a very long text costs time in proportion to its words (times a logarithm
where words repeat).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.storage import data_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»›•·"
WINDOW = 5

#: Phrases of page furniture and licence notices; a short line that has one is boilerplate.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of service", "terms of use", "enable javascript",
    "log in", "sign in", "sign up", "subscribe to", "click here", "read more", "share this", "powered by", "licensed under", "released under", "lorem ipsum",
)
BOILERPLATE_MAX_CHARS = 120
#: A line is navigation from this many separators on, if there are at most MENU_WORDS words to each.
MENU_SEPARATORS = 3
MENU_WORDS = 4
#: Largest share of symbols among a line's characters, white space left out.
MAX_SYMBOL_SHARE = 0.1
#: A line of more words than this must have a sentence's punctuation somewhere.
MAX_WORDS_UNPUNCTUATED = 40
#: A document is rejected if it keeps less than this share of its characters.
MIN_KEPT_SHARE = 0.5


def _visible(text: Column) -> Column:
    return F.length(F.translate(text, WHITE_SPACE, ""))


def line_fault(line: Column) -> Column:
    """Why a line is removed: ``navigation``, ``boilerplate``, ``punctuation``, or null if it stays.

    Cheap tests stand before costly ones, as most lines have neither separators nor symbols.
    """
    gaps = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    separators = F.length(line) - F.length(F.translate(line, SEPARATORS, ""))
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    marked = line.rlike(f"[{SYMBOLS}{SEPARATORS}]")
    return (
        F.when(marked & (separators >= MENU_SEPARATORS) & (gaps + 1 <= separators * (MENU_WORDS + 1)), "navigation")
        .when((F.length(line) <= BOILERPLATE_MAX_CHARS) & line.rlike(rf"(?i)\b(?:{'|'.join(BOILERPLATE)})\b"), "boilerplate")
        .when(marked & (symbols > MAX_SYMBOL_SHARE * _visible(line)), "punctuation")
        .when(~line.contains(".") & (gaps >= MAX_WORDS_UNPUNCTUATED) & ~line.rlike("[!?…。！？:;]"), "punctuation")
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Measure and clean every whole ``text``; other columns are dropped but for ``doc_id``.

    Returns per row ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_lines, n_removed_lines, kept_share, clean_text``.  ``base_failed``:
    under 10 words, or over a fifth of them in 5-word windows that the text has twice or
    more.  A null text counts as empty: no words, so it fails.
    """
    n = F.size("words")
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.trim("text", F.lit(WHITE_SPACE))
    out = out.withColumn("tokens", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")))
    out = out.withColumn("words", F.transform("tokens", lambda w: F.xxhash64(w)))
    windows = F.when(
        n >= WINDOW,
        F.transform(F.slice("words", F.lit(1), n - (WINDOW - 1)), lambda w, i: F.xxhash64(w, *(F.get("words", i + j) for j in range(1, WINDOW)))),
    )
    out = out.withColumn("windows", windows)
    # Only texts with a repeated window go on: windows sorted by value, those equal to a neighbour, by place again.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    out = out.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    found = lambda x, k: (x["w"] == F.get("sorted", k - 1)["w"]) | (x["w"] == F.get("sorted", k + 1)["w"])
    out = out.withColumn("places", F.sort_array(F.transform(F.filter("sorted", lambda x, k: F.coalesce(found(x, k), F.lit(False))), lambda x: x["i"])))
    covered = _sum(F.transform("places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW)))))
    out = out.withColumn("lines", F.split("text", "\n"))
    filled = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = out.withColumn("filled", filled).withColumn("good", F.filter("filled", lambda x: line_fault(x).isNull()))
    out = out.select(
        "doc_id",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.when(F.col("text").rlike(f"[{SYMBOLS}]"), F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).otherwise(0).cast("long").alias("n_symbols"),
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("filled").cast("long").alias("n_lines"),
        (F.size("filled") - F.size("good")).cast("long").alias("n_removed_lines"),
        F.array_join("good", "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.when(F.col("n_removed_lines") == 0, F.col("word_chars")).otherwise(_visible(F.col("clean_text")))
    share = F.when(F.col("word_chars") > 0, left / F.col("word_chars")).otherwise(0.0)
    out = out.withColumn("base_failed", failed).withColumn("kept_share", share)
    out = out.withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= MIN_KEPT_SHARE))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lines", "n_removed_lines", "kept_share", "clean_text")


def clean_documents(spark, data_dir: str) -> DataFrame:
    """Line-cleaned text, measures and verdict for every document."""
    return clean_lines(data_table(spark, data_dir, "documents"))
