from __future__ import annotations

import math

import numpy as np

from keyfold.llm.vector_search import best_in_block, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string, score string"


def expected(rows):
    usable = {
        i: [math.floor(1024 * float(np.float32(x))) for x in v]
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    for q, a in usable.items():
        if q % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable.items() if i != q)
            yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1))


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=7).tolist()) for i in range(230)]
    rows[100] = (100, [0.0] * 7)
    rows[3] = (3, None)
    rows[4] = (4, [1.0, None])
    rows[5] = (5, [float("nan")])
    rows[6] = (6, [float("-inf")])
    rows += [(700, rows[9][1]), (800, []), (801, [1.0]), (None, rows[9][1])]
    frame = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    assert sorted(map(tuple, nearest_vectors(frame).collect())) == sorted(expected(rows))
    assert nearest_vectors(frame.limit(0)).collect() == []
    few = frame.filter("vec_id IN (200, 201, 202)")
    assert [r.rank for r in nearest_vectors(few).collect()] == [1, 2]


def test_blocks_find_the_best():
    rng = np.random.default_rng(2)
    rows = rng.integers(-90, 90, size=(900, 64))
    rows[300:] = rows[299] // 3
    ids = rng.permutation(900)
    got = best_in_block(rows[:40], ids[:40], rows, ids, 10)
    for q in range(40):
        wanted = sorted((-int(rows[q] @ rows[j]), int(ids[j])) for j in range(900) if j != q)[:10]
        mine = got[got["query_id"] == ids[q]]
        assert list(zip(-mine["score"], mine["vec_id"])) == wanted


def test_only_the_best_pairs_are_sorted(monkeypatch):
    """Bounds rule out little between random vectors: their products are compared, not sorted."""
    rng = np.random.default_rng(4)
    rows, sizes, lexsort = rng.integers(-90, 90, size=(900, 64)), [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sizes.append(len(keys[0])) or lexsort(keys))
    assert len(best_in_block(rows[:40], np.arange(40), rows, np.arange(900), 10)) == 400
    assert sum(sizes) <= 440


def test_large_products_are_exact_and_a_row_never_meets_itself():
    rows = np.full((30, 3), 2**30)
    rows[:, 0] += np.arange(30)  # products differ by 2**30 in 2**61, repeated rows not at all
    rows[20:, 0] = 2**30
    ids = np.arange(30)
    got = best_in_block(rows[:2], ids[:2], rows, ids, 25)
    for q in range(2):
        wanted = sorted((-sum(int(x) * int(y) for x, y in zip(rows[q], rows[j])), j) for j in range(30) if j != q)[:25]
        mine = got[got["query_id"] == q]
        assert list(zip(-mine["score"], mine["vec_id"])) == wanted
    assert not len(best_in_block(rows[:1], ids[:1], rows[:1], ids[:1], 10))


def test_corpus(spark, sf_small):
    frame = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    assert sorted(map(tuple, nearest_vectors(frame).collect())) == sorted(expected([(r.vec_id, r.embedding) for r in frame.collect()]))
