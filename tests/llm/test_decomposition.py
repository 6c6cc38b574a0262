from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyfold.llm.decomposition import VOCABULARY, batches, binary_lengths, decomposed, read_vocabulary, word_encoder

SCHEMA = "doc_id long, text string, length string, task string"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path())


@pytest.fixture(scope="module")
def encode():
    return word_encoder(*read_vocabulary(vocabulary_path()))


def test_ids_equal_the_tokenizer_on_odd_texts(tokenizer, encode):
    texts = [
        "", " ", "'s", "x's 't''ll''s'sam'd2", "It's  TWO\n\nlines.\nNext one's\there 'tis", "ΟΔΟΣ Σ İstanbul ǅ ß", "12 3a4 _x_ ½²",
        "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "é ́ 中文🙂 नमस्ते", "a\x1fb\x85c\x00d​e", "word " * 300_000,
    ]
    for text in texts:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:50]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abSTlrevmd'9 \n\té中._́!²", max_size=40))
def test_ids_equal_the_tokenizer_on_any_spacing(tokenizer, encode, text):
    assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.integers(0, 10**5), st.integers(0, 12))
def test_lengths_are_the_fewest_powers_of_two(total, bits):
    lengths = binary_lengths(total, 1 << bits)
    assert sum(lengths) == total and lengths == sorted(lengths, reverse=True)
    assert all(x & (x - 1) == 0 and x <= 1 << bits for x in lengths)
    assert len(lengths) == (total >> bits) + (total & (1 << bits) - 1).bit_count()


def check(rows, texts, tokenizer, longest):
    by_doc = defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
    assert set(by_doc) == set(texts)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = 0
        for row in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (row.start, row.offset, row.doc_tokens) == (at, 0, len(ids))
            assert row.length & (row.length - 1) == 0 and row.length <= longest
            assert row.ids_crc32 == zlib.crc32(np.array(ids[at : at + row.length], "<u4").tobytes())
            at += row.length
        assert at == len(ids)
    assert sorted(r.sequence_id for r in rows) == list(range(len(rows)))
    in_order = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert in_order == sorted(in_order)


def test_odd_rows(spark, tokenizer):
    texts = {1: None, 2: "", 3: "word " * 9000, 4: "word " * 9000, 5: "a b c", 2**60 + 1: "x", None: "a b"}
    docs = spark.createDataFrame([(k, v, "x", "y") for k, v in texts.items()], SCHEMA)
    check(decomposed(docs, vocabulary_path()).collect(), texts, tokenizer, 4096)
    assert decomposed(docs.limit(0), vocabulary_path()).collect() == []
    repeated = decomposed(docs.filter("doc_id = 5").union(docs.filter("doc_id = 5")), vocabulary_path()).collect()
    assert [(r.doc_id, r.length) for r in repeated] == [(5, 4), (5, 4)]
    assert {r.sequence_id for r in repeated} == {0, 1}
    with pytest.raises(ValueError):
        decomposed(docs, vocabulary_path(), longest=1000)


def test_batches_hold_sequences_of_one_length(spark, tokenizer):
    texts = {i: "one two three " * (i * 7) for i in range(60)}
    docs = spark.createDataFrame([(k, v, "", "") for k, v in texts.items()], SCHEMA).repartition(5)
    made = batches(decomposed(docs, vocabulary_path(), 256, with_ids=True), 512).collect()
    tokens, last = defaultdict(int), defaultdict(int)
    for row in made:
        assert len(row.ids) == row.length
        tokens[row.length, row.batch] += row.length
        last[row.length] = max(last[row.length], row.batch)
    assert all(n == 512 if batch < last[length] else n <= 512 for (length, batch), n in tokens.items())
    wanted = sorted(i for text in texts.values() for i in [*tokenizer.encode(text, add_special_tokens=False).ids, 2])
    assert sorted(i for row in made for i in row.ids) == wanted


def test_corpus(spark, sf_small, tokenizer):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    check(decomposed(docs).collect(), {r.doc_id: r.text for r in docs.collect()}, tokenizer, 4096)
