from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pandas as pd
import pytest

from keyfold.llm import near_dedup
from keyfold.llm.components import components, contracted
from keyfold.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, same string, signature string"


def shingles(text: str | None, words: int) -> frozenset:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(found) < words:
        return frozenset([tuple(found)] if found else [])
    return frozenset(tuple(found[i : i + words]) for i in range(len(found) - words + 1))


def expected(texts: dict[int, str | None], words: int, percent: int) -> set:
    sets = {i: shingles(t, words) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    by_size = sorted((len(sets[i]), i) for i in ids if sets[i])
    for k, (size, a) in enumerate(by_size):
        for other, b in by_size[k + 1 :]:
            if 100 * size < percent * other:
                break
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (size + other - common):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {(i, len(sets[i]), find(i), find(i) == i) for i in ids}


def test_made_up_groups(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts: dict[int, str | None] = {}
    for size in (1, 1, 2, 3, 7, 60, 200):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([40, 120, 400]))]
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 60)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[len(texts)] = rng.choice([" ", "\n", "\t "]).join(words)
    for text in (None, "", " \n", "a", "A", "a b", "A  b", "a b c", "É b c", "é b c"):
        texts[len(texts)] = text
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA)
    for words, percent in ((3, 85), (5, 80)):
        rows = near_duplicates(docs, words, percent).collect()
        assert {tuple(r) for r in rows} == expected(texts, words, percent)


def test_thousands_of_varied_copies(spark):
    """Each copy lacks 4 of 200 words; only those that lack 3 of the same are 98 % similar."""
    rng = random.Random(8)
    lacking = {frozenset(rng.sample(range(200), 4)) for _ in range(3000)}
    for some in rng.sample(sorted(map(sorted, lacking)), 60):
        lacking.add(frozenset([*some[:3], rng.choice([w for w in range(200) if w not in some])]))
    copies = sorted(map(sorted, lacking))
    rng.shuffle(copies)
    root = list(range(len(copies)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    first: dict[tuple, int] = {}
    for i, some in enumerate(copies):
        for three in itertools.combinations(some, 3):
            x, y = find(i), find(first.setdefault(three, i))
            root[max(x, y)] = min(x, y)
    rows = [(i, " ".join(f"w{w}" for w in range(200) if w not in some), None, None) for i, some in enumerate(copies)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), 1, 98).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: find(i) for i in range(len(copies))}


def test_long_unrelated_documents_are_told_apart_without_their_sets(spark, monkeypatch):
    """Long documents that share a few phrases: no pair of them is left to confirm on full sets."""
    rng = random.Random(4)
    phrases = [" ".join(f"p{i}x{k}" for k in range(30)) for i in range(300)]
    texts = []
    for _ in range(300):
        parts = [*(f"w{rng.randrange(10**6)}" for _ in range(2400)), *rng.sample(phrases, 20)]
        rng.shuffle(parts)
        texts.append(" ".join(parts))
    texts.append(texts[0] + " and one more phrase at the end")
    left = []
    confirmed = near_dedup._confirmed
    monkeypatch.setattr(near_dedup, "_confirmed", lambda pairs, *rest: left.append(pairs.count()) or confirmed(pairs, *rest))
    got = near_duplicates(spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {**{i: i for i in range(300)}, 300: 0}
    assert sum(left) <= 3


def test_a_large_group_of_near_copies_gives_few_candidates():
    """Rows that are all alike, each still a component of its own: one candidate a row, not all pairs."""
    n = 2000
    rows = pd.DataFrame({"id": np.arange(n), "component": np.arange(n), "n_shingles": 100, "tree": 0})
    rows = rows.assign(sketch=bytes(64), prefix=bytes(4 * near_dedup.DEPTH), traits=bytes(near_dedup.TREES * near_dedup.DEPTH // 2))
    pairs = pd.concat(near_dedup._neighbours(80, apart=True)(iter([rows[:1200], rows[1200:]])))
    assert len(pairs) <= n + near_dedup.FAR
    ids, least = contracted(pairs["u"].to_numpy(), pairs["v"].to_numpy())
    assert len(ids) == n - 1 and not least.any()


@pytest.mark.parametrize("cuts", [[], [1], [500], [3, 3, 4, 700, 999]])
def test_rows_without_a_partner_of_matching_size_go(cuts):
    rng = np.random.default_rng(6)
    rows = pd.DataFrame({"key": rng.integers(-200, 200, 1000), "bits": rng.choice([512, 1024], 1000), "n_shingles": rng.integers(1, 60, 1000)})
    rows = rows.sort_values(["key", "bits", "n_shingles"], ignore_index=True).assign(id=np.arange(1000))
    wanted = {0, 999}
    for _, group in rows.groupby(["key", "bits"]):
        for (a, x), (b, y) in itertools.combinations(zip(group["id"], group["n_shingles"]), 2):
            if 100 * min(x, y) >= 80 * max(x, y):
                wanted |= {a, b}
    batches = [rows[a:b] for a, b in itertools.pairwise([0, *cuts, 1000])]
    got = pd.concat(near_dedup._with_company(80)(iter(batches)))
    assert got["id"].tolist() == sorted(wanted) and len(wanted) < 900
    assert list(near_dedup._with_company(80)(iter([]))) == []


def test_shingles_of_one_document_are_not_grouped(spark, monkeypatch):
    """Of unrelated documents, only the ends of each task are left to group by shingle."""
    kept, stored = [], near_dedup.stored

    def counted(df):
        out = stored(df)
        if "place" in df.columns:
            kept.append((out.count(), out.rdd.getNumPartitions()))
        return out

    monkeypatch.setattr(near_dedup, "stored", counted)
    texts = [" ".join(f"w{i}x{k}" for k in range(200)) for i in range(60)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    assert all(r.kept for r in near_duplicates(docs, 3, 85).collect())
    assert len(kept) == 1 and kept[0][0] <= 2 * kept[0][1]


def test_sketches_of_any_size_fold_to_the_same():
    rng = np.random.default_rng(2)
    small, large = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (600, 5000))
    sketches = pd.Series([near_dedup._sketch(x).tobytes() for x in (small, large, np.union1d(small, large))])
    assert sketches.str.len().tolist() == [64, 512, 512]
    folded = near_dedup._folded(sketches, 512)
    assert (folded[0] ^ folded[1] == folded[2]).all()


def test_empty_table_repeated_rows_and_null_ids(spark):
    rows = [(1, "a b c d", "", ""), (1, "a b c d", "", ""), (None, "a b c d", "", ""), (2**60 + 1, "a B c D", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert near_duplicates(docs.limit(0)).collect() == []
    got = near_duplicates(docs, 3, 85).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [
        ("1", "1", True), ("1", "1", True), (str(2**60 + 1), "1", False), ("None", "None", True),
    ]


def test_corpus(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {tuple(r) for r in near_duplicates(docs, 3, 85).collect()} == expected(texts, 3, 85)


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)], [(5, 9), (9, 7), (3, 2), (7, 5)]])
def test_components(spark, links):
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    frame = spark.createDataFrame(links, "u long, v long")
    found = {r.id: r.component for r in components(frame).collect()}
    assert {x: found.get(x, x) for x in root} == root
