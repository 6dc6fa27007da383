"""Text operators against brute force, exact round trips and odd rows.

All texts are made up for the tests, personal data and toxic words included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barcast.llm import benchmark_overlap, line_clean, near_duplicates, personal_data, pieces, token_shards, toxicity, url_filter
from barcast.llm import components as components_module
from barcast.llm.components import components
from barcast.llm.storage import stored

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, gone string, row string, node string"  # the last three clash with inner names


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n))


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in texts], SCHEMA)


ODD = [(None, None), (1, ""), (2, None), (2, None), (3, " \n\t "), (4, "One."), (4, "One."), (5, prose(5, 30_000)), (6, "日本語 é 😀")]


@pytest.mark.parametrize("pairs_at_once", [components_module.PAIRS_AT_ONCE, 0])  # 0: all buckets count as large
def test_near_duplicates_equal_brute_force(spark, monkeypatch, pairs_at_once):
    monkeypatch.setattr(components_module, "PAIRS_AT_ONCE", pairs_at_once)
    monkeypatch.setattr(components_module, "PIVOTS", 1)
    rng, texts = random.Random(1), []
    common = prose(99, 70)
    for i in range(40):  # half of each is a passage that all have; every fourth is nearly the one before
        own = texts[-1][1].replace(common, "").split(" ") if i % 4 == 3 else prose(500 + i, 60).split(" ")
        texts.append((i, " ".join(own[:-1]).strip() + f" {common} end{i}"))
    for group in range(12):
        base = prose(group, rng.randint(3, 120)).split(" ")
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "EDIT"
            texts.append((len(texts), " ".join(copy)))
    sets = {}
    for i, text in texts:
        w = WORDS.findall(text.lower())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))}
    label = {i: i for i in sets}
    for _ in sets:  # labels sink to the smallest reachable one
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    got = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in got} == {i: (label[i], len(sets[i])) for i in sets}


def test_unrelated_documents_with_one_id_both_stay(spark):
    one, two = prose(71, 50), prose(72, 50)
    kept = near_duplicates.keep_one_of_each(table(spark, [(1, one), (1, two), (1, f"{two} end"), (2, one), (None, prose(73, 9))]))
    got = [(r["doc_id"], r["text"][:40]) for r in kept.collect()]
    assert sorted(got, key=str) == sorted([(1, one[:40]), (1, two[:40]), (None, prose(73, 9)[:40])], key=str)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_benchmark_items_are_found_in_place(spark):
    items = [(i, prose(100 + i, 12 + 3 * i)) for i in range(10)]
    docs = [(i, f"{prose(200 + i, 37 + i)} {text} {prose(300 + i, 50)}") for i, text in items] + [(50, prose(400, 300))]
    got = benchmark_overlap.find_benchmark_items(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"), items_per_pass=4)
    assert {r["doc_id"]: r["items"] for r in got.collect()} == {**{i: [i] for i, _ in items}, 50: []}


def test_benchmark_passes_are_bounded_by_text(spark, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "CHARS_PER_PASS", 1000)
    items = spark.createDataFrame([(i, "x" * n) for i, n in enumerate([400, 400, 400, 3000, 10])], "item_id long, text string").coalesce(1)
    assert [index.ids for index in benchmark_overlap.read_benchmark(items)] == [[0, 1], [2], [3], [4]]


def test_benchmark_items_with_edits_are_found():
    items = [prose(8000 + i, 24 + i % 3 * 20) for i in range(300)]
    index = benchmark_overlap.index_items(list(range(300)), items)
    texts = []
    for i, item in enumerate(items):  # a word replaced in each stretch of 24, which leaves at least 0.75 of the shingles
        words = item.split(" ")
        for at in range(8 + i % 8, len(words), 24):
            words[at] = "EDIT"
        texts.append(f"{prose(9000 + i, i % 50 + 5)} {' '.join(words)} {prose(9500 + i, 30)}")
    found = benchmark_overlap.match_items(pa.array(texts), index)
    held = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in (x.split(" ") for x in items)]
    shown = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in (x.split(" ") for x in texts)]
    expected = [[j for j, own in enumerate(held) if 4 * len(own & there) >= 3 * len(own)] for there in shown]
    assert sum(map(len, expected)) >= 290 and [sorted(x) for x in found] == expected


def test_personal_data_spans_and_learned_values(spark):
    texts = [(i, f"é write to u{i}@example.com, account id 4{i}7-11-90{i}5 or +1 (017) 555-771{i}.") for i in range(3)]
    texts += [(9, "999.1.1.1 and 10.0.0.1 card 4111 1111 1111 1111 not 4111 1111 1111 1112")]
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert [rows[0][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 0, 0, 1]
    assert rows[9]["spans"] == "ip:14:22,card:28:47"
    assert rows[9]["base_sha256"] == hashlib.sha256(b"ip:14:22,card:28:47").hexdigest()
    seen = spark.createDataFrame([("mail to", f"u{i}", True) for i in range(4)] + [("mail to", "new", False), ("of the", "other", False)], "pattern string, value string, seed boolean")
    assert [r["value"] for r in personal_data.learn_values(seen).collect()] == ["new"]


def test_line_rules_and_repeated_words(spark):
    text = "Home | News | About | Contact\nAll rights reserved\n" + "a b c d e f\n" * 2 + "This line is a sentence that stays here."
    row = line_clean.clean_lines(table(spark, [(1, text)])).first()
    assert (row["n_dup_lines"], row["n_repeat_words"], row["n_removed_lines"], row["n_symbols"]) == (1, 12, 2, 3)
    assert row["clean_text"].startswith("a b c") and row["base_failed"]


def test_cascade_is_exact_and_rules_win(spark):
    hosts = [(f"h{i}.example.com", i % 7 == 0) for i in range(3000)]
    universe = spark.createDataFrame(hosts, "key string, listed boolean")
    cascade = url_filter.build_cascade(universe)
    assert universe.where(cascade.contains(F.col("key")) != F.col("listed")).count() == 0
    urls = ["http://A.example.org/es/1?x", "http://casino.example.net/", "https://x.org", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listing = spark.createDataFrame([("casino.example.net",)], "host string")
    for limit in (url_filter.MAX_CASCADE_WORDS, 0):  # 0: hosts are joined with the list instead
        got = [tuple(r)[1:5] for r in url_filter.judge_urls(pages, listing, max_words=limit).orderBy("page_id").collect()]
        assert got == [("a.example.org", "/es/1", "example.org/es/", "block"), ("casino.example.net", "/", None, "block"), ("x.org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    texts = [(i, f"{prose(i, 40)} {rng.choice(('idiot', 'scum')) if i % 4 == 0 else 'friend'} {prose(-i, 20)}") for i in range(600)]
    docs, labels = table(spark, texts), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    weights = toxicity.train(docs, labels.where(~toxicity.is_held_out(F.col("doc_id"))))
    rows = toxicity.score_toxicity(docs, weights).where("held_out").collect()
    assert len(rows) > 80 and all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in rows)
    assert toxicity.drop_toxic(docs, weights).columns == docs.columns


def test_token_shards_round_trip(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(i, t) for i, t in enumerate([prose(1, 300), None, "", "don't STOP 10 <|endoftext|> é 日本", prose(2, 50)])]
    token_shards.write_token_shards(table(spark, texts), path, f"{scratch}/shards", shard_tokens=200)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r["doc_id"]: r for r in token_shards.read_token_shards(spark, f"{scratch}/shards").collect()}
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_wavelet_matrix_access_rank_select():
    ids = np.random.default_rng(0).integers(0, 50, 5000)
    matrix, _ = token_shards.unpack_shard(token_shards.pack_shard(ids, np.array([5000])))
    assert (matrix.ids() == ids).all() and [matrix.access(i) for i in (0, 777, 4999)] == ids[[0, 777, 4999]].tolist()
    places = np.flatnonzero(ids == 7)
    assert matrix.rank(7, 2500) == (places < 2500).sum() and [matrix.select(7, k) for k in (0, 31)] == places[[0, 31]].tolist()
    assert matrix.rank(999, 5000) == 0


def test_pieces_equal_the_sentencepiece_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", " ", "a ", "  two  spaces ", "line\n\nbreak\t", "don't 日本語 😀", "▁ ▁▁x", "<s> </s>", prose(1, 200)]
    ids, counts = pieces.PieceEncoder(path).encode(pa.array(texts))
    own = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert own == sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert [pieces.PieceDecoder(path).decode(x) for x in own[:6]] == texts[:6]


def test_stored_tables_leave_no_shuffle_files(spark):
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffles():
        return {f for f in str(files.getAllFiles().mkString("\n")).split("\n") if "shuffle_" in f}

    before = shuffles()
    assert stored(spark.range(9000).groupBy("id").count(), "groups").where("count = 1").select("id").toPandas().id.nunique() == 9000
    for _ in range(50):  # files are removed in the background
        if shuffles() <= before:
            break
        time.sleep(0.1)
    assert shuffles() <= before


def test_stored_texts_take_less_room_than_by_default(spark, scratch):
    docs = table(spark, [(i, prose(i, 2000)) for i in range(20)]).coalesce(1)
    docs.write.parquet(f"{scratch}/plain")
    sizes = [sum(os.path.getsize(f.removeprefix("file://")) for f in df.inputFiles()) for df in (stored(docs, "texts"), spark.read.parquet(f"file://{scratch}/plain"))]
    assert sizes[0] < 0.8 * sizes[1]


def test_candidate_texts_are_shuffled_in_parts(spark, monkeypatch):
    counts = []

    def counted(df, name):
        out = stored(df, name)
        if name == "candidate-texts":
            counts.append(out.count())
        return out

    monkeypatch.setattr(near_duplicates, "stored", counted)
    texts = [prose(200 + i, 60) for i in range(30)]
    docs = table(spark, list(enumerate(texts + [f"{t} end" for t in texts])))
    assert near_duplicates.near_duplicate_groups(docs).where("kept").count() == 30
    assert sum(counts) == 60 and max(counts) < 50
