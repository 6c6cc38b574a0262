from __future__ import annotations

import re

from keyfold.llm.licenses import BASE, license_notices

SCHEMA = "doc_id long, text string, n_words string, hits string"


def expected(doc_id, text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    starts, labels = [], set()
    for label, (phrase, _) in BASE.items():
        key = phrase.split()
        at = [i for i in range(len(words)) if words[i] == key[0] and words[i : i + len(key)] == key]
        starts += at
        labels |= {label} if at else set()
    return doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def check(docs):
    rows = license_notices(docs).collect()
    assert sorted((tuple(r)[:6] for r in rows), key=str) == sorted((expected(r.doc_id, r.text) for r in docs.collect()), key=str)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)
    assert all((r.score > 0) == (r.labels != "") for r in rows)
    return {r.doc_id: r for r in rows}


def test_made_up_notices(spark):
    texts = [
        None, "", "MIT License", "mit-license; the MIT\nlicense", "MITÉ license", "mit the license", "license mit license cc by",
        "Licensed under CC BY-NC 4.0.", "GNU General Public License, gnu general public licenses", "All rights reserved.",
        "Licensed under the Apache License, Version 2.0.", "apache license " * 20_000, "by cc by by cc",
    ]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)] + [(None, texts[2], "", "")] * 2, SCHEMA)
    got = check(docs)
    assert got[7].labels == "cc-by,cc-by-nc" and got[9].labels == "all-rights-reserved"
    assert got[10].score == 1 and got[2].score < 1
    assert license_notices(docs.limit(0)).collect() == []


def test_corpus(spark, sf_mid):
    check(spark.read.parquet(f"{sf_mid}/documents.parquet").repartition(4))
