"""Near-duplicate documents by SetSketch registers over five-word shingles.

A register holds the smallest of the exponential values that its hash function gives a
document's shingles, cut to a power of ``BASE``.  Registers of two documents merge by
taking the larger one, and they agree the more often the more the sets overlap.  Bands
of registers find candidates; the likelihood of their register comparisons estimates the
similarity; the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.components import connect, shared_buckets, with_both
from barcast.llm.rare_shingles import rarest_shingles
from barcast.llm.storage import data_table, stored
from barcast.llm.words import mix, shingles, small_batches, split_words

SHINGLE_WORDS = 5
#: Two documents are linked if their sets' intersection is at least this many hundredths of the union.
SIMILAR_PERCENT = 75
#: 24 bands of 3 registers miss a pair of similarity 0.75 about twice in a million.
BANDS, BAND_ROWS = 24, 3
REGISTERS = BANDS * BAND_ROWS
BASE = 1.02
RATE = 20.0
#: Candidates estimated below this aren't verified; it lies five standard errors under the threshold.
MIN_ESTIMATE = 0.5
#: Texts are shuffled in so many parts, one after the other, as together they are larger than all else.
TEXT_PARTS = 2

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64))


def registers(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of several sets: one row for each non-empty run ``first[i]:first[i+1]`` of hashes."""
    starts = first[:-1][np.diff(first) > 0]
    low = np.empty((len(starts), REGISTERS), np.uint64)
    for j in range(REGISTERS if len(starts) else 0):
        low[:, j] = np.minimum.reduceat(values * _FACTORS[j] + _SHIFTS[j], starts)
    smallest = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64) / RATE  # exponential with rate RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        hashes, first = shingles(split_words(batch.column("text")), SHINGLE_WORDS)
        n = np.diff(first)
        sizes, nodes = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
        for i in np.flatnonzero(n):
            own = np.unique(hashes[first[i] : first[i + 1]])
            sizes[i] = len(own)
            nodes[i] = (mix(own + np.uint64(len(own))).sum(dtype=np.uint64)).astype(np.int64)
        regs = registers(hashes, first)
        bands = np.zeros((len(regs), BANDS), np.uint64)
        for r in range(BAND_ROWS):
            bands = mix(bands * np.uint64(65537) + regs[:, r::BAND_ROWS])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
        has = n > 0
        row = np.cumsum(has) - 1
        none = ~has
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "row": batch.column("row"),
                "node": pa.array(nodes, mask=none),
                "size": pa.array(sizes),
                "registers": pa.array([regs[row[i]].tobytes() if has[i] else None for i in range(len(n))], pa.binary()),
                "bands": pa.array([bands[row[i]] if has[i] else None for i in range(len(n))], pa.list_(pa.int64())),
            }
        )


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarities of pairs of sets, given their registers and sizes.

    With u and v the sets' shares of both sizes, a register of the first is larger with
    probability p(u - v J) and smaller with p(v - u J), where p(x) = -log_b(1 - x (b-1)/b).
    """
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    u = (size_a / (size_a + size_b))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    p = lambda x: np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    up, down = p(u - v * j), p(v - u * j)
    score = more[:, None] * np.log(up) + less[:, None] * np.log(down) + same[:, None] * np.log(np.clip(1 - up - down, 1e-9, 1))
    return j[np.arange(len(j)), score.argmax(1)]


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            similar = estimate(a, b, *(batch.column(c).to_numpy() for c in ("size_a", "size_b"))) >= MIN_ESTIMATE
            yield batch.select(["a", "b"]).filter(pa.array(similar))


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text_a"):
        (x, at_x), (y, at_y) = (shingles(split_words(batch.column(c)), SHINGLE_WORDS) for c in ("text_a", "text_b"))
        keep = []
        for i in range(batch.num_rows):
            p, q = np.unique(x[at_x[i] : at_x[i + 1]]), np.unique(y[at_y[i] : at_y[i + 1]])
            both = len(np.intersect1d(p, q, assume_unique=True))
            keep.append(100 * both >= SIMILAR_PERCENT * (len(p) + len(q) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in small_batches(batches, "text"):
        hashes, first = shingles(split_words(batch.column("text")), SHINGLE_WORDS)
        for i, node in enumerate(batch.column("node").to_pylist()):
            yield node, np.unique(hashes[first[i] : first[i + 1]])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar, over whole texts.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id`` (smallest
    doc_id reachable), ``kept`` (doc_id = component_id), ``component``, a group key
    that is null for texts without words, which are linked with nothing, and ``row``, a
    hash of doc_id and text.  Documents with
    equal sets count as one node from the start.  A null doc_id never names a group that
    has another.
    """
    row = F.xxhash64("doc_id", "text")
    sketches = docs.select("doc_id", "text", row.alias("row")).mapInArrow(_sketch, "doc_id long, row long, node long, size long, registers binary, bands array<long>")
    sketches = stored(sketches, "sketches")
    nodes = stored(sketches.where("node is not null").groupBy("node").agg(F.min(F.struct("row", "size", "registers", "bands")).alias("s")).select("node", "s.*"), "distinct-sets")
    members = stored(shared_buckets(nodes.select(F.explode("bands").alias("bucket"), "node", "size")).drop("n"), "shared-bands")
    wanted = members.select("node").distinct()
    candidates = stored(nodes.select("node", "row", "size", "registers").join(wanted, "node", "left_semi"), "candidates")
    rows = docs.select(row.alias("row"), "text")
    parts = [rows.where(F.pmod("row", F.lit(TEXT_PARTS)) == i).join(candidates.select("node", "row"), "row") for i in range(TEXT_PARTS)]
    texts = reduce(DataFrame.union, [stored(part.dropDuplicates(["node"]).select("node", "text"), "candidate-texts") for part in parts])

    def confirm(pairs: DataFrame) -> DataFrame:
        likely = stored(with_both(pairs, candidates.select("node", "size", "registers")).mapInArrow(_likely, "a long, b long"), "likely-pairs")
        return with_both(likely, texts).mapInArrow(_verified, "a long, b long")

    def rarest(some: DataFrame) -> DataFrame:
        return rarest_shingles(texts.join(some, "node", "left_semi"), _sets, SIMILAR_PERCENT)

    found = connect(members, confirm, rarest, SIMILAR_PERCENT)
    groups = nodes.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    labelled = stored(sketches.select("doc_id", "row", "node", "size").join(groups, "node", "left"), "labelled-documents")
    least = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    out = labelled.join(least, "component", "left").withColumn("component_id", F.coalesce("least", "doc_id"))
    return out.select("doc_id", F.col("size").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "component", "row")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with all columns; texts without words stay."""
    groups = near_duplicate_groups(docs).where("kept")
    # Rows that repeat a kept doc_id within its group are copies of it; in other groups they are other documents.
    named = groups.where("doc_id is not null").groupBy("doc_id", F.coalesce("component", "row")).agg(F.min("row").alias("_kept")).select("_kept")
    rows = named.union(groups.where("doc_id is null").select("row")).distinct()
    kept = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(rows, F.col("_row") == F.col("_kept"), "left_semi")
    return kept.where("doc_id is not null").dropDuplicates(["_row"]).union(kept.where("doc_id is null")).drop("_row")


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(data_table(spark, data_dir, "documents")).drop("component", "row")
