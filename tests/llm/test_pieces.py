from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from keyfold.llm.pieces import MODEL, PieceCoder, decoder, encode_documents, encoded_documents, read_vocabulary

SCHEMA = "doc_id long, text string, n_ids string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


@pytest.fixture(scope="module")
def model(path):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_equal_the_models(path, model):
    rng = random.Random(9)
    texts = [
        "", " ", "a b", "  a  b ", "\n", "a\tb\n\nc\n", "é中🙂\x00x\x00", "▁a ▁", "ﬁ ½", "a\xa0b", "<s> a</s><0x41>", "\r\n ab",
        "The quick brown fox; isn't it 12345?", "internationalization " * 50, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "==========----****",
        *(" " * n + "x" for n in range(1, 70)),
    ]
    texts += ["".join(rng.choice(["the", "in", "tion", " ", "\n", "é", "ñ", "er", "an", "I", "0", "_", "(", "中"]) for _ in range(60)) for _ in range(400)]
    coder = PieceCoder(read_vocabulary(path))
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == model.encode(text), text
        assert coder.decode(ids) == model.decode(model.encode(text)), text


def test_long_texts_without_spaces(path, model):
    rng = random.Random(4)
    coder = PieceCoder(read_vocabulary(path))
    texts = ["".join(rng.choices("abcdefgh0123456789+/é中", k=3_000_000)), "a" * 50_000, "Ab=" * 5_000, "é中" * 9_000]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == model.encode(text)
        assert coder.decode(ids) == text


def test_documents(spark, sf_mid, path, model):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = encoded_documents(spark, sf_mid, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.round_trip and row.n_ids == len(row.ids) and row.ids == model.encode(texts[row.doc_id])


def test_odd_rows(spark, path):
    vocabulary = read_vocabulary(path)
    docs = spark.createDataFrame([(1, None, ""), (1, None, ""), (None, "x " * 100_000, ""), (2, "", None)], SCHEMA)
    rows = encode_documents(docs, vocabulary).withColumn("back", decoder(vocabulary)(F.col("ids"))).collect()
    assert sorted((r.back for r in rows), key=len) == ["", "", "", "x " * 100_000]
    assert encode_documents(docs.limit(0), vocabulary).collect() == []
