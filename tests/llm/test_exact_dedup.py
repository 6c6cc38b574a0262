from __future__ import annotations

import hashlib
from collections import defaultdict

from keyfold.llm.exact_dedup import exact_duplicates, name_documents

SCHEMA = "doc_id long, text string, name string, kept boolean"


def lowered(text: str | None) -> bytes:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()


def expected(rows):
    groups = defaultdict(set)
    for doc_id, text, *_ in rows:
        groups[lowered(text)].add(doc_id)
    return {
        (d, max(ids), len(ids), d == max(ids), hashlib.sha256(t).hexdigest())
        for t, ids in groups.items()
        for d in ids
    }


def test_matches_plain_grouping(spark):
    long = "Ab é" * 30_000
    texts = ["One", "oNE", "one ", None, "", "É", "é", long, long.lower(), long + "x", "x" + long, "a" * 16384, "a" * 16385]
    rows = [(i, t, None, None) for i, t in enumerate(texts * 3)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {tuple(r) for r in got.collect()} == expected(rows)
    assert got.count() == len(rows)


def test_small_blocks_name_every_length(spark):
    texts = ["ab" * n for n in range(12)] + ["ab" * 5 + "a", "ba" * 5, "ab" * 7]
    rows = [(i, t, None, None) for i, t in enumerate(texts)]
    named = name_documents(spark.createDataFrame(rows, SCHEMA), block_bytes=2).collect()
    by_name = defaultdict(set)
    for r in named:
        by_name[r.blocks, r.name].add(texts[r.id])
    assert len(named) == len(texts)
    assert all(len(group) == 1 for group in by_name.values())
    assert len(by_name) == len(set(texts))


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a", None, None), (1, "a", None, None), (None, "a", None, None), (None, "b", None, None)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == [
        ("1", "1", 2, True), ("None", "1", 2, False), ("None", "None", 1, True),
    ]
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_corpus(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected(rows)
