from __future__ import annotations

import zlib

from keyfold.llm.quality import STATISTICS, quality_scores, tree_rules

SCHEMA = "doc_id long, text string, score string, label string, characters string"
LABELS = "doc_id long, quality int, toxic int"


def test_tree_paths_become_rules():
    description = """Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 2 <= 0.25)
      Predict: 0.0
     Else (feature 2 > 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
"""
    low, high = (0, "<=", 1.5), (0, ">", 1.5)
    assert tree_rules(description) == {
        frozenset({low}), frozenset({low, (2, "<=", 0.25)}), frozenset({low, (2, ">", 0.25)}), frozenset({high}),
    }


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    truth = {r.doc_id: r.quality for r in labels.collect()}
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(r.predicted == (r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)
    judged = [r.predicted == truth[r.doc_id] for r in rows if r.held_out and r.doc_id in truth]
    assert sum(judged) / len(judged) >= 0.95


def test_odd_rows(spark):
    texts = [None, "", "x" * 200_000, "a b c", "a b c", "!!! !!!"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] + [(None, "a", "", "", "")], SCHEMA)
    mixed = spark.createDataFrame([(i, i % 2, 0) for i in range(7)] + [(3, None, None), (None, 1, 0)], LABELS)
    for labels in (mixed, mixed.limit(0), mixed.filter("quality = 1")):
        rows = quality_scores(docs, labels).collect()
        assert len(rows) == 7
        by_id = {r.doc_id: r.score for r in rows}
        assert by_id[0] == by_id[1] and by_id[3] == by_id[4]
        assert all(0 <= r.score <= 1 for r in rows)
    assert quality_scores(docs.limit(0), mixed).collect() == []
    assert len(set(STATISTICS)) == len(STATISTICS)
