from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm.packing import VOCABULARY, pack, pack_documents, packing_plan, sequences, text_encoder, token_pieces

SCHEMA = "doc_id long, text string, length string, sequence_id string"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_reference_tokenizer(tokenizer):
    with open(vocabulary_path(), "rb") as file:
        encode = text_encoder(file.read())
    texts = ["", " ", "a", " a", "a ", "It's  two\n\nlines.\nNext one's\there", "é ß 中文 🙂 x²½", "a b  c", "x<|endoftext|>y", "don't\n don't", "a\x1fb c\x85d", "12 3a4 _x_ 'll"]
    for text in texts:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == expected, text


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab'sZ9 \n\t é中._²́", max_size=30))
def test_ids_equal_on_any_spacing(text):
    from tokenizers import Tokenizer

    with open(vocabulary_path(), "rb") as file:
        encode = text_encoder(file.read())
    reference = test_ids_equal_on_any_spacing.__dict__.setdefault(
        "reference", Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    assert np.frombuffer(encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(0, 50), max_size=32))
def test_plan_places_every_piece_once(counts):
    seen, cells = defaultdict(set), set()
    for size, rank, bins, times, sequence, offset in packing_plan(counts, 32):
        for k in range(bins * times):
            assert rank + k not in seen[size]
            seen[size].add(rank + k)
            for cell in range(size):
                at = (sequence + k // times, offset + k % times * size + cell)
                assert at[1] < 32 and at not in cells
                cells.add(at)
    assert {s: len(x) for s, x in seen.items()} == {s: n for s, n in counts.items() if n}
    gaps: list[int] = []  # best-fit decreasing, one piece at a time
    for size in sorted((s for s, n in counts.items() for _ in range(n)), reverse=True):
        gap = min((g for g in gaps if g >= size), default=32)
        if gap < 32:
            gaps.remove(gap)
        gaps.append(gap - size)
    assert len({s for s, _ in cells}) <= len(gaps)


def check(rows, texts, tokenizer, capacity):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(texts)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        parts = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in parts] == list(range(len(parts)))
        assert all(r.length == capacity for r in parts[1:])
        at = 0
        for r in parts:
            assert r.start == at and 0 < r.length <= capacity
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= capacity
    return len(by_sequence)


def test_odd_rows(spark, tokenizer):
    texts = {1: None, 2: "", 3: "word " * 5000, 4: "word " * 5000, 5: "a b c", 2**60 + 1: "x"}
    docs = spark.createDataFrame([(k, v, "x", "y") for k, v in texts.items()], SCHEMA)
    check(pack_documents(docs, vocabulary_path()).collect(), texts, tokenizer, 1024)
    assert pack_documents(docs.limit(0), vocabulary_path()).collect() == []
    repeated = pack_documents(docs.filter("doc_id = 5").union(docs.filter("doc_id = 5")), vocabulary_path()).collect()
    assert sorted(r.offset for r in repeated) == [0, 4]
    nulls = spark.createDataFrame([(None, "a b", None, None), (2**60 + 1, "a b", None, None)], SCHEMA)
    assert {r.doc_id for r in pack_documents(nulls, vocabulary_path()).collect()} == {None, 2**60 + 1}


def test_corpus(spark, sf_small, tokenizer):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = pack_documents(docs, vocabulary_path()).collect()
    used = check(rows, {r.doc_id: r.text for r in docs.collect()}, tokenizer, 1024)
    large = sum(2 * r.length > 1024 for r in rows)
    assert used <= 1.02 * max(large, sum(r.length for r in rows) / 1024) + 1


def test_sequences_hold_the_ids(spark, tokenizer):
    docs = spark.createDataFrame([(i, "one two three " * (i * 40), "", "") for i in range(12)], SCHEMA)
    pieces = token_pieces(docs, vocabulary_path(), 256, with_ids=True).cache()
    made = {r.sequence_id: r.ids for r in sequences(pack(pieces, 256)).collect()}
    assert all(len(ids) <= 256 for ids in made.values())
    wanted = sorted(i for d in docs.collect() for i in [*tokenizer.encode(d.text, add_special_tokens=False).ids, 2])
    assert sorted(i for ids in made.values() for i in ids) == wanted
