from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from keyfold.llm.spellings import near_words, parts, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"


def one_edit_away(word: str, known: dict) -> set[str]:
    """By trying every deletion: near words meet in a word that lacks a letter."""
    short = [word[:i] + word[i + 1 :] for i in range(len(word))]
    found = {w for s in [word, *short] for w in known.get(s, ()) if w != word}

    def near(other: str) -> bool:
        if len(other) == len(word):
            return sum(a != b for a, b in zip(word, other, strict=True)) == 1
        a, b = sorted((word, other), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    return {w for w in found if near(w)}


def expected(texts: list, least_length: int = 7, ratio: int = 10) -> set[tuple]:
    runs = Counter()
    for text in texts:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        runs.update(r for r in re.findall("[A-Za-zÀ-ÿ]+", lowered) if len(r) >= least_length)
    n = {w: c for w, c in runs.items() if c > 1}
    known = defaultdict(set)
    for word in n:
        for short in {word, *(word[:i] + word[i + 1 :] for i in range(len(word)))}:
            known[short].add(word)
    near = {w: one_edit_away(w, known) for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        if best is not None and n[best] >= ratio * n[word]:
            form[word] = best
    rows = set()
    for word in n:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, n[word], len(near[word]), form.get(word), n[form[word]] if word in form else None, root))
    return rows


@given(st.integers(1, 3000))
def test_parts_cover_a_word(length):
    found = parts(length)
    assert [a for a, _ in found] == [0, *(b for _, b in found[:-1])] and found[-1][1] == length
    assert len(found) <= 32 and (length > 64 or all(b - a <= 3 for a, b in found))


def test_made_up_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(1500)}
    words |= {"q" * 400, "q" * 399, "q" * 200 + "é" + "q" * 199, "ÿ", "×÷" * 5, "×÷" * 4 + "×"}
    frame = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    known = defaultdict(set)
    for word in words:
        for short in {word, *(word[:i] + word[i + 1 :] for i in range(len(word)))}:
            known[short].add(word)
    got = [(r.word, r.near) for r in near_words(frame).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(w, o) for w in words for o in one_edit_away(w, known)}


def test_odd_texts(spark):
    texts = [
        None, "", " ", "Spelling " * 1000, "speling " * 100, "speeling spelinG " * 9, "spelin9 spelinéx", "ÀÉÎÕÜßx " * 2, "àéîõüßx", "ÀÉÎÕÜßX",
        "speling1spelings", "spelings'", "separate separate", "seperate " * 25, "seperete " * 2, "sepeerate " * 2, "x" * 5000, "x" * 5000, "x" * 4999,
    ]
    docs = spark.createDataFrame([(None, t, "", "") for t in texts], SCHEMA).repartition(3)
    assert {tuple(r) for r in spelling_variants(docs).collect()} == expected(texts)
    assert spelling_variants(docs.limit(0)).collect() == []


@pytest.mark.parametrize("least_length", [4, 7])
def test_corpus(spark, sf_small, least_length):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = [r.text for r in docs.collect()]
    got = spelling_variants(docs, least_length, ratio=4).collect()
    assert {tuple(r) for r in got} == expected(texts, least_length, ratio=4)
    assert len(got) == len({r.word for r in got})
