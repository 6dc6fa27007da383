"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

FTRL keeps a learning rate for each coordinate and sets weak weights to exactly zero,
so the model that goes to every scoring task is a short list of features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barcast.llm.storage import data_table
from barcast.llm.words import Words, mix, small_batches, split_words

FEATURE_BITS = 20
#: The model is fitted on at most this many labelled documents, those with the smallest hash of their doc_id.
TRAIN_ROWS = 20_000
EPOCHS = 2
#: Toxic documents are few; an error on one counts this many times.  This and the rates below did best on a
#: quarter of the training rows that was set apart for choosing them.
TOXIC_WEIGHT = 4.0
ALPHA, BETA, L1, L2 = 0.3, 1.0, 8.0, 1.0


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of several texts, repeats included, each with its text's number.

    Every word gives itself, itself with the next word, and itself with the one after that.
    """
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    out, of = [words.hashes], [text]
    for gap, salt in ((1, 3), (2, 5)):
        same = text[:-gap] == text[gap:]
        out.append((words.hashes[:-gap] * np.uint64(salt) + words.hashes[gap:] * np.uint64(7919))[same])
        of.append(text[:-gap][same])
    return (mix(np.concatenate(out)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(of)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass after the other over the sample, in the order of a hash, so a rerun gives the same weights."""
    rows = []
    for batch in small_batches(batches, "text"):
        values, text = features(split_words(batch.column("text")))
        cuts = np.unique((text << FEATURE_BITS) | values)
        own = np.split(cuts & ((1 << FEATURE_BITS) - 1), np.searchsorted(cuts >> FEATURE_BITS, np.arange(1, batch.num_rows)))
        rows += zip(batch.column("turn").to_pylist(), own, batch.column("toxic").to_pylist())
    rows.sort(key=lambda r: r[0])
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
    for _ in range(EPOCHS):
        for _, x, toxic in rows:
            x = np.append(x, 1 << FEATURE_BITS)  # the last coordinate is the intercept
            w = _weights(z[x], n[x])
            g = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - toxic) * (TOXIC_WEIGHT if toxic else 1.0)
            z[x] += g - (np.sqrt(n[x] + g * g) - np.sqrt(n[x])) / ALPHA * w
            n[x] += g * g
    weights = _weights(z, n)
    at = np.flatnonzero(weights)
    yield pa.record_batch({"feature": at, "weight": weights[at]})


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights of all features and the intercept, from ``labels`` (``doc_id, toxic`` 0 or 1).

    Uses at most ``rows`` labelled documents.  Labels without a doc_id or value are left
    out; of several for a document the highest counts.  Without any, all weights are 0.
    """
    turn = F.xxhash64("doc_id")
    sample = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.withColumn("turn", turn).orderBy("turn").limit(rows)
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select("turn", "text", F.col("toxic").cast("double").alias("toxic"))
    # The join runs in many tasks; only the sample goes to the one that fits.
    fitted = texts.repartition(1).mapInArrow(_fit, "feature long, weight double").toPandas()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[fitted["feature"]] = fitted["weight"]
    return weights


def _scores(weights: np.ndarray) -> Callable[[pa.Array], np.ndarray]:
    """A function that scores a column of texts; it holds only the features that have a weight."""
    used, values = np.flatnonzero(weights[:-1]), weights[np.flatnonzero(weights[:-1])]
    intercept = float(weights[-1])

    def score(column: pa.Array) -> np.ndarray:
        known = np.zeros(1 << FEATURE_BITS, bool)
        known[used] = True
        found, text = features(split_words(column))
        counts = known[found]
        each = np.unique((text[counts] << FEATURE_BITS) | found[counts])
        total = np.bincount(each >> FEATURE_BITS, values[np.searchsorted(used, each & ((1 << FEATURE_BITS) - 1))], len(column))
        return 1 / (1 + np.exp(-np.clip(total + intercept, -30, 30)))

    return score


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, from which nothing is learned (a null id isn't held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row, from its whole text alone.

    A null or empty text gets the score of the intercept.
    """
    score = _scores(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield batch.select(["doc_id", "held_out"]).append_column("score", pa.array(score(batch.column("text"))))

    slim = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return slim.mapInArrow(scored, "doc_id long, held_out boolean, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs``, with all columns, without the rows whose text scores as toxic."""
    score = _scores(weights)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield batch.filter(pa.array(score(batch.column("text")) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring it."""
    docs, labels = data_table(spark, data_dir, "documents"), data_table(spark, data_dir, "labels")
    return score_toxicity(docs, train(docs, labels.where(~is_held_out(F.col("doc_id")))))
