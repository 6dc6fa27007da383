"""Packed sequences against the tokenizer's own ids, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, sequence_id string"  # the last two clash with the result's names


def texts():
    rng = random.Random(5)
    words = ["rain", "Falls", "on", "seven", "harbours", "1987", "don't", "é", "日本"]
    some = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 3, 40, 200, 900, 5000]))) for _ in range(60)]
    return [*some, None, "", " \n\t", "<|endoftext|>", some[3], some[3]]


def test_every_id_stands_in_one_piece_and_sequences_have_no_gaps(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts())] + [(None, "no id", "x", "y")]
    got = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id"), PATH, capacity=256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    for i, text, *_ in rows:
        pieces = sorted((r for r in got if r["doc_id"] == i), key=lambda r: r["start"])
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r["ids"] for r in pieces), "<u4").tolist() == want
        assert {r["doc_tokens"] for r in pieces} == {len(want)}
        ends = np.cumsum([len(r["ids"]) // 4 for r in pieces]).tolist()
        assert [r["start"] for r in pieces] == [0, *ends[:-1]]
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], len(r["ids"]) // 4))
    lengths = []
    for pieces in sequences.values():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        lengths.append(end)
    assert all(n & (n - 1) == 0 and n <= 256 for n in lengths) and lengths.count(256) > 0.8 * len(lengths)


def test_long_documents_spread_over_the_sequences():
    lengths = np.array([1500] * 20 + [20] * 1000)
    placed = packing.balance(lengths, 2048)
    cost = {}
    for _, _, n, sequence, _ in placed:
        cost.setdefault(sequence, []).append(n)
    full = [sum(map(packing.attention_cost, pieces)) for pieces in cost.values() if sum(pieces) == 2048]
    in_order = np.add.reduceat(packing.attention_cost(lengths), np.searchsorted(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048)))
    assert max(full) - min(full) < 0.5 * (in_order[:-1].max() - in_order[:-1].min())
    assert sum(n == 1500 for _, _, n, _, _ in placed) == 20  # none of the long ones is cut


@pytest.mark.parametrize("tokens", [0, 1, 2047, 2048, 5000])
def test_sequence_lengths_hold_all_tokens(tokens):
    lengths = packing.sequence_lengths(tokens, 2048)
    assert sum(lengths) == tokens and all(n & (n - 1) == 0 for n in lengths)


def test_packed_query_on_an_empty_and_a_small_table(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, PATH).count() == 0
    spark.createDataFrame([(7, "Rain falls.", None, None)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    row = packing.packed_documents(spark, scratch).first()
    ids = Tokenizer.from_file(PATH).encode("Rain falls.", add_special_tokens=False).ids + [1]
    assert (row["doc_id"], row["start"], row["doc_tokens"]) == (7, 0, len(ids))
    pieces = packing.packed_documents(spark, scratch).agg(F.sum("length")).first()[0]
    assert pieces == len(ids)
    assert len(ids) != 4 or row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
