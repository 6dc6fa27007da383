"""Aligned tokens against both tokenizer libraries and a plain loop, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from barcast.llm import token_alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, pairs string, n_a string"  # the last two clash with inner names

TEXTS = [
    "The rain falls on seven harbours.", None, "", " ", "  two  spaces ", "line\n\nbreak\t x \r\n y", "don't we'll 1987!?", "日本語 é 😀", "a marker ▁ here",
    "<|endoftext|> <s> </s> <0x41>", "wide     space　\n x", "nul \x00\x01 end\x01", "The rain falls on seven harbours.", "ends with space \n ", "\n\n\nx",
]


def spelled(text):
    """Ids and byte ends of both tokenizers, straight from the libraries."""
    tokenizer = Tokenizer.from_file(A)
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=B)
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(model.id_to_piece, b))]
    table = token_alignment.byte_level_table(tokenizer)
    return a, b, [table.join(np.array([i])).tobytes() for i in a], pieces


def plain(text):
    """Groups ``(a ids, b ids)`` by walking over both lists of ends."""
    if not text:
        return []
    a, b, a_bytes, b_bytes = spelled(text)
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    ends = [set(np.cumsum([len(t) for t in tokens]).tolist()) for tokens in (a_bytes, b_bytes)]
    groups, done = [], [0, 0, 0, 0]
    for end in sorted(ends[0] & ends[1]):
        for side, tokens in enumerate((a_bytes, b_bytes)):
            while done[side + 2] < end:
                done[side + 2] += len(tokens[done[side]])
                done[side] += 1
        groups.append((a[sum(len(g[0]) for g in groups) : done[0]], b[sum(len(g[1]) for g in groups) : done[1]]))
    return groups


def test_digests_equal_a_plain_loop(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    got = {r["doc_id"]: r for r in token_alignment.compare_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(4), A, B).collect()}
    groups = [plain(t) for t in TEXTS]
    assert sum(map(bool, groups)) == 12  # null, empty and marker texts have none
    count = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    most = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    for i, g in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in g]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        want = (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), sum(count[k] == most[k[1]] for k in links), sum(count[k] for k in links), hashlib.sha256(text.encode()).hexdigest() if g else "")
        assert tuple(got[i])[1:] == want, TEXTS[i]


def test_groups_of_each_text(spark):
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    for r in token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA), A, B).collect():
        ends = zip([0, *r["a_ends"]], r["a_ends"], [0, *r["b_ends"]], r["b_ends"])
        assert [(r["a_ids"][i:j], r["b_ids"][k:m]) for i, j, k, m in ends] == plain(TEXTS[r["doc_id"]])
    assert token_alignment.compare_tokenizers(spark.createDataFrame([], SCHEMA), A, B).count() == 0


@pytest.mark.parametrize("step", [1, 2, 7, 1000])
def test_pieces_of_a_merge_find_what_the_whole_does(step):
    rng = random.Random(step)
    for sizes in ((0, 0), (5, 0), (0, 5), (300, 40), (200, 200)):
        a, b = (np.array(sorted(rng.sample(range(500), n)), np.int64) for n in sizes)
        i, j = token_alignment.merge_cuts(a, b, step)
        assert (np.diff(i) + np.diff(j) <= step + 1).all() and (i[-1], j[-1]) == sizes
        in_a, in_b = token_alignment.common_ends(a, b, step)
        assert a[in_a].tolist() == b[in_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
