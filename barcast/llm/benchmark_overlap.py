"""Benchmark passages in documents, found by SimHash of item-sized windows.

Windows of a document whose fingerprints are near those of an item line the two up, and the
weighted share of the item's five-word shingles at that place decides.  Fingerprints of
much edited copies can lie far apart, so items are also looked up by a few of their rarest
shingles: those that together weigh more than what may be missing.  A place with
most of an item's weight can't miss all of them, so none is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.item_windows import WindowTables, near_windows, window_tables
from barcast.llm.storage import data_table, stored
from barcast.llm.words import Words, shingles, small_batches, split_words

SHINGLE_WORDS = 5
#: An item is found where at least this share of its shingles' weight is.
MIN_SIMILARITY = 0.75
#: Items indexed at once; a larger benchmark takes several passes over the documents.
ITEMS_PER_PASS = 20_000
#: Characters of items indexed at once, unless a single item is longer; an index takes up to 20 bytes for each.
CHARS_PER_PASS = 1 << 22


@dataclass
class ItemIndex:
    """Items with their windows and weighted shingles, and the indexed shingles, ascending, with item and offset."""

    ids: list
    lengths: np.ndarray
    shingles: list[np.ndarray]
    weights: list[np.ndarray]
    keys: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    windows: WindowTables


def index_items(ids: list, texts: list[str | None]) -> ItemIndex:
    """Index benchmark items; items without words are never found."""
    words = split_words(pa.array(texts, pa.string()))
    lengths = np.diff(words.first)
    hashes, first = shingles(words, SHINGLE_WORDS)
    own = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    every, counts = np.unique(np.concatenate(own), return_counts=True)
    weights = [1.0 / counts[np.searchsorted(every, s)] for s in own]  # what many items share tells little
    parts = [np.zeros((3, 0), np.uint64)]
    for i in np.flatnonzero(lengths):
        order = np.argsort(-weights[i], kind="stable")
        enough = np.searchsorted(np.cumsum(weights[i][order]), (1 - MIN_SIMILARITY) * weights[i].sum() + 1e-9, side="right") + 1
        text = hashes[first[i] : first[i + 1]]
        offset = np.flatnonzero(np.isin(text, own[i][order[:enough]]))
        parts.append(np.stack([text[offset], np.full(len(offset), i, np.uint64), offset.astype(np.uint64)]))
    keys, items, offsets = np.concatenate(parts, axis=1)
    order = np.argsort(keys, kind="stable")
    return ItemIndex(ids, lengths, own, weights, keys[order], items[order].astype(np.int64), offsets[order].astype(np.int64), window_tables(words))


def _candidates(words: Words, hashes: np.ndarray, first: np.ndarray, index: ItemIndex) -> np.ndarray:
    """Distinct (text, item, first word) where a text has a window near an item's, or one of its indexed shingles."""
    low = np.searchsorted(index.keys, hashes)
    at = np.flatnonzero(np.append(index.keys, np.uint64(0))[low] == hashes) if len(index.keys) else low[:0]
    low = low[at]
    count = np.searchsorted(index.keys, hashes[at], side="right") - low
    entry = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
    at = np.repeat(at, count)
    text = np.searchsorted(first, at, side="right") - 1
    rare = np.stack([text, index.items[entry], at - first[text] - index.offsets[entry]], 1)
    return np.unique(np.concatenate([near_windows(words, index.windows), rare]), axis=0)


def match_items(column: pa.Array, index: ItemIndex) -> list[dict[int, float]]:
    """For each text, the items that it holds with their similarity."""
    words = split_words(column)
    hashes, first = shingles(words, SHINGLE_WORDS)
    best: list[dict[int, float]] = [{} for _ in range(len(column))]
    for text, item, place in _candidates(words, hashes, first, index).tolist():
        length = int(index.lengths[item])
        slack = length // 4  # words put in or left out shift the rest
        low = max(0, place - slack) + first[text]
        high = min(first[text + 1], first[text] + place + max(1, length - SHINGLE_WORDS + 1) + slack)
        weights = index.weights[item]
        share = float(weights[np.isin(index.shingles[item], hashes[low:high])].sum() / weights.sum())
        if share >= MIN_SIMILARITY:
            best[text][item] = max(share, best[text].get(item, 0.0))
    return best


def _matcher(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            best = match_items(batch.column("text"), index)
            items = pa.array([[index.ids[i] for i in sorted(b)] for b in best], pa.list_(pa.int64()))
            similarity = pa.array([max(b.values(), default=0.0) for b in best], pa.float64())
            yield batch.select(["doc_id", "row"]).append_column("items", items).append_column("similarity", similarity)

    return match


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, with all columns, without the rows whose text holds a benchmark item."""
    for turn, index in enumerate(read_benchmark(benchmark)):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                yield batch.filter(pa.array([not found for found in match_items(batch.column("text"), index)], pa.bool_()))

        docs = (stored(docs, "clean-documents") if turn else docs).mapInArrow(clean, docs.schema)
    return docs


def read_benchmark(benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> Iterator[ItemIndex]:
    """Indexes over all items, each of bounded size and built when it is asked for; at least one."""
    ids, texts, size, any_yet = [], [], 0, False
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if ids and (len(ids) == items_per_pass or size + len(text or "") > CHARS_PER_PASS):
            yield index_items(ids, texts)
            ids, texts, size, any_yet = [], [], 0, True
        ids.append(item_id)
        texts.append(text)
        size += len(text or "")
    if ids or not any_yet:
        yield index_items(ids, texts)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Which benchmark items each whole text holds.

    Returns one row per row of ``docs``: ``doc_id, items`` (their ids, ascending by place
    in the benchmark), ``similarity`` (the best found, else 0) and ``contaminated``.  Null and
    empty texts hold none, and so do all texts if the benchmark is empty.  The benchmark is read
    in passes of bounded size; an index of that size goes to every task.
    """
    slim = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    kinds = "doc_id long, row long, items array<long>, similarity double"
    found = None
    for index in read_benchmark(benchmark, items_per_pass):
        if found is None:
            found = slim.mapInArrow(_matcher(index), kinds)
            continue
        # Each pass is written before the next one, so that only one index is held at a time.
        more = slim.mapInArrow(_matcher(index), kinds).where("similarity > 0").groupBy("row").agg(F.first("items").alias("more"), F.first("similarity").alias("other"))
        found = stored(found, "benchmark-matches").join(more, "row", "left").select("doc_id", "row", F.concat("items", F.coalesce("more", F.array())).alias("items"), F.greatest("similarity", "other").alias("similarity"))
    return found.select("doc_id", "items", "similarity", (F.col("similarity") > 0).alias("contaminated"))


def benchmark_overlap(spark, data_dir: str) -> DataFrame:
    """Benchmark items in every document."""
    return find_benchmark_items(data_table(spark, data_dir, "documents"), data_table(spark, data_dir, "benchmark"))
