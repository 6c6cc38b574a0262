from __future__ import annotations

import hashlib
import random

from keyfold.llm import repeats
from keyfold.llm.repeats import common_prefix_groups, repeat_report, without_repeats

SCHEMA = "doc_id long, text string, anchor string, repeats string"


def expected(texts: dict[int, str | None], length: int):
    seen, rows = set(), set()
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            window = data[at : at + length]
            if window in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.add((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return rows


def test_groups_share_their_first_bytes():
    rng = random.Random(3)
    for length in (1, 2, 5, 9, 20):
        strings = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(0, 40))) for _ in range(30)] + [b"ab" * 30] * 3
        order, group = common_prefix_groups(strings, length)
        where = [(s, i) for s in range(len(strings)) for i in range(len(strings[s]) + 1)]
        full = {}
        for place, number in zip(order, group, strict=True):
            s, i = where[place]
            if i + length <= len(strings[s]):
                full.setdefault(strings[s][i : i + length], set()).add(int(number))
        assert all(len(numbers) == 1 for numbers in full.values())
        assert len({n for numbers in full.values() for n in numbers}) == len(full)


def test_made_up_texts(spark):
    rng = random.Random(4)

    def words(n):
        return " ".join(rng.choice(["é", "on", "tion", "the", "ß", "wh", "42", "中文"]) + str(rng.randrange(99)) for _ in range(n))

    shared, common = words(60), words(25)
    texts = {i: words(rng.randrange(0, 80)) + rng.choice([shared, common, ""]) + words(rng.randrange(30)) for i in range(120)}
    texts |= {200: None, 201: "", 202: "x" * 99, 203: "x" * 100, 204: "x" * 101, 205: "ab" * 2000, 206: texts[5], 207: texts[5], 208: words(9000)}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA).repartition(7)
    assert {tuple(r) for r in repeat_report(docs).collect()} == expected(texts, 100)
    cleaned = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert set(cleaned) == set(texts) and cleaned[200].text is None and cleaned[207].text == ""
    assert without_repeats(docs).columns == docs.columns


def test_frequent_phrase_between_other_words(spark, monkeypatch):
    """No transform gets more than its share of a phrase's surroundings, and no repeat is lost."""
    monkeypatch.setattr(repeats, "LARGEST_BYTES", 5000)
    rng = random.Random(7)

    def letters(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    phrase, around = letters(70), [letters(40) for _ in range(30)]
    texts = {i: letters(90) + rng.choice(around) + phrase + rng.choice(around) + letters(90) for i in range(300)}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA).repartition(5)
    sizes: dict[int, int] = {}
    large = 0
    for row in repeats.marked_stretches(docs.select("doc_id", "text"), 100).collect():
        for at, anchor, is_large in row.open:
            large += is_large
            if not is_large:
                sizes[anchor] = sizes.get(anchor, 0) + (at & 65535) + 99
    assert large and max(sizes.values(), default=0) <= 5000
    assert {tuple(r) for r in repeat_report(docs).collect()} == expected(texts, 100)


def test_long_texts_cross_segments(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh") for _ in range(700_000))
    texts = {1: text, 2: text[262_000:262_400], 3: "z" + text[524_200:524_350] + "z"}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)
    assert {tuple(r) for r in repeat_report(docs).collect()} == expected(texts, 100)


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = hashlib.sha512(b"a").hexdigest() + "-" * 22
    docs = spark.createDataFrame([(1, text, "", ""), (1, text, "", ""), (None, text, "", ""), (2**60, text, "", "")], SCHEMA)
    got = sorted((str(r.doc_id), r.n_removed) for r in repeat_report(docs).collect())
    assert got == [("1", 0), ("1", 0), (str(2**60), 150), ("None", 0)]
    assert repeat_report(docs.limit(0)).collect() == []


def test_one_id_on_different_texts(spark):
    """They count as documents of their own, and an earlier id still goes first."""
    rng = random.Random(8)
    first, second, own = ("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (150, 160, 400))
    rows = [(1, first), (2, own + first), (2, second), (2, second), (2, None), (3, second + "z"), (None, own)]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeat_report(docs).collect())
    assert got == [(0, 400, 0), (1, 150, 0), (2, 0, 0), (2, 160, 0), (2, 160, 0), (2, 550, 150), (3, 161, 160)]
    cleaned = without_repeats(docs)
    assert cleaned.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in cleaned.collect()) == sorted(
        [(0, own), (1, first), (2, ""), (2, own), (2, second), (2, second), (3, "z")]
    )


def test_corpus(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {tuple(r) for r in repeat_report(docs).collect()} == expected(texts, 100)
