"""Near words and spelling groups against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random

import pytest

from barcast.llm import spelling


def is_near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character."""
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain_groups(n: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in n if is_near(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def made_up(seed: int, letters: str, size: int) -> dict[str, int]:
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 8))) for _ in range(size)]
    for _ in range(size):  # chains of edits
        w, at = rng.choice(words), rng.randint(0, 5)
        words.append(rng.choice([w[:at] + w[at + 1 :], w[:at] + "é" + w[at:], w[:at] + "ß" + w[at + 1 :]]))
    return {w: 3 + int(rng.paretovariate(0.5)) % 5000 for w in words if len(w) >= 5}


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 40])  # 40: common halves are split, and tasks build several indexes
def test_groups_equal_a_comparison_of_all_pairs(spark, index_words):
    for seed, letters in ((1, "ab"), (2, "abcdefgh")):
        n = made_up(seed, letters, 250)
        rows = spelling.group_spellings(spark.createDataFrame(list(n.items()), "word string, n long"), index_words).collect()
        assert len(rows) == len(n)
        assert {r["word"]: tuple(r)[1:] for r in rows} == plain_groups(n)


def test_words_of_odd_texts(spark, scratch):
    texts = ["Straße STRASSE straße", "strase, strase! strase", None, "", "naïve-naive naive naive naive 12345", "x" * 50_000, "straße " * 4, "straße " * 4]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark, scratch).collect()}
    assert rows == {"straße": (None, "straße", 10, 1, None), "strase": ("straße", "straße", 3, 1, 10), "naive": (None, "naive", 4, 0, None)}
    empty = spelling.group_spellings(spark.createDataFrame([], "word string, n long"))
    assert empty.count() == 0
