"""Groups the spellings of a corpus' words: rare words beside frequent ones that differ by one character.

Two words that differ by one character have the first or the last half of the shorter one
in common.  Words are dealt by these halves, so those that can be near meet in one task;
there an FM-index finds them without comparing pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.fm_index import WordIndex
from barcast.llm.storage import ascii_lower, data_table, stored

WORD = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS, MIN_COUNT = 5, 3
#: Words of one index; a half that more words share is dealt to several tasks.
INDEX_WORDS = 100_000
_SEARCHED_AT_ONCE = 5_000


def text_words(text: Column) -> Column:
    """All words of a text in order, A-Z in lower case; null for a null text."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def count_words(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` from one row ``word`` for each occurrence; short and very rare words are left out."""
    counts = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows, but the last, none of which ends inside a group; groups rise."""
    held, size = [], 0
    for batch in batches:
        groups = batch.column("group").to_numpy()
        if size >= rows and len(groups):
            same = int(np.searchsorted(groups, held[-1].column("group")[-1].as_py(), side="right"))
            if same < len(groups):
                yield pa.Table.from_batches([*held, batch.slice(0, same)])
                held, size, batch = [], 0, batch.slice(same)
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _searcher(index_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_groups(batches, index_words):
            words, first, number = np.unique(rows.column("word").to_numpy().astype(str), return_index=True, return_inverse=True)
            index, n = WordIndex(words.tolist()), rows.column("n").to_numpy()[first]
            kind = rows.column("kind").to_numpy()
            for right in (False, True):
                for shorter in (False, True):
                    wanted = np.unique(number[kind == 2 * right + shorter])
                    for at in range(0, len(wanted), _SEARCHED_AT_ONCE):
                        part = wanted[at : at + _SEARCHED_AT_ONCE]
                        found = index.near(part, (index.lengths[part] - shorter) // 2, np.full(len(part), shorter), right)
                        a, b = np.unique(np.stack(found), axis=1)
                        yield pa.record_batch({"word": pa.array(words[a], pa.string()), "near": pa.array(words[b], pa.string()), "near_n": n[b]})

    return search


def _halves() -> Column:
    """The halves under which a word meets its near words, of its own length or longer and one shorter."""
    found = []
    for right in (False, True):
        for shorter in (False, True):
            length = F.length("word") - int(shorter)
            size = F.floor(length / 2).cast("int")
            half = F.substring("word", F.lit(1), size) if right else F.right("word", size)
            found.append(F.struct(F.lit(2 * right + shorter).alias("kind"), F.xxhash64(F.lit(right), length, half).alias("half")))
    return F.array(*found)


def near_words(counts: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word, near, near_n``: all pairs of the words in ``counts`` that differ by one character, both ways."""
    rows = counts.select("word", "n", F.explode(_halves()).alias("h")).select("word", "n", "h.*")
    # Words that share a very common half are split into parts, and each two parts meet in a group.
    members = rows.groupBy("half").agg(F.count("*").alias("members"))
    crowded = members.where(F.col("members") > index_words).select("half", F.ceil(F.col("members") / index_words).alias("parts"))
    rows = rows.join(crowded, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    group = F.xxhash64("half", F.least("own", "other"), F.greatest("own", "other"))
    # The search is long for few bytes, so its tasks aren't merged by size.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select(group.alias("group"), "kind", "word", "n").repartition(tasks, "group").sortWithinPartitions("group")
    return rows.mapInArrow(_searcher(index_words), "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: forms followed to the last, twice as far in each pass."""
    ahead = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "forms")
    while not ahead.where("moved").isEmpty():
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        ahead = stored(ahead, "forms")
    return ahead.select("word", "root")


def group_spellings(counts: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """Each word of ``word, n`` with the word that it probably should be.

    ``n_near`` counts the words that differ from it by one character.  The most frequent of
    these is its ``form`` if it is at least twice as frequent (of equally frequent ones, the
    first in code-point order), and ``form_n`` is that one's count.  ``root`` is the end of the chain of
    forms, the word itself if it has none.  Words with one root are one group.
    """
    counts = stored(counts.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(counts, index_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    rows = counts.join(near, "word", "left").withColumn("often", -F.col("best.less") >= 2 * F.col("n"))
    form, form_n = F.when(F.col("often"), F.col("best.near")), F.when(F.col("often"), -F.col("best.less"))
    rows = stored(rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form"), form_n.alias("form_n")), "spellings")
    roots = _roots(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark, data_dir: str) -> DataFrame:
    """Spelling groups of all words in the documents; null texts have none."""
    words = data_table(spark, data_dir, "documents").select(F.explode(text_words(F.col("text"))).alias("word"))
    return group_spellings(count_words(words))
