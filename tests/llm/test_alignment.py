from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from keyfold.llm import alignment

SCHEMA = "doc_id long, text string, a string, row string"


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))


def byte_level() -> dict[str, int]:
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def groups(text: str | None, tokenizers) -> list[tuple[list[int], list[int]]]:
    """Groups of one text, token by token."""
    if not text:
        return []
    a, b = tokenizers
    byte_of = byte_level()
    sides = []
    a_tokens = a.encode(" " + text, add_special_tokens=False)
    sides.append([(i, bytes(byte_of[c] for c in t)) for i, t in zip(a_tokens.ids, a_tokens.tokens, strict=True)])
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return []
    ends = []
    for side in sides:
        at, found = 0, {}
        for i, token in side:
            at += len(token)
            found[at] = i
        ends.append(found)
    made, group = [], ([], [])
    for stop in sorted(set(ends[0]) | set(ends[1])):
        for ids, side in zip(group, ends, strict=True):
            if stop in side:
                ids.append(side[stop])
        if stop in ends[0] and stop in ends[1]:
            made.append(group)
            group = ([], [])
    return made


def expected(texts: list, tokenizers) -> list[tuple]:
    found = [(doc_id, groups(text, tokenizers)) for doc_id, text in texts]
    links = Counter((a[-1], b[-1]) for _, g in found for a, b in g)
    most: dict[int, int] = {}
    for (_, b), n in links.items():
        most[b] = max(most.get(b, 0), n)
    rows = []
    for doc_id, g in found:
        counts = [(links[a[-1], b[-1]], most[b[-1]]) for a, b in g]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        rows.append((
            doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g),
            sum(n == best for n, best in counts), sum(n for n, _ in counts),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        ))
    return rows


ODD = [
    None, "", " ", "a", "  two  spaces ", "line\nline\n\n", "<|endoftext|></s><unk>", "under▁score", "▁", "é中文🙂 नमस्ते ͏x", "ﬁ ² Å",
    "tab\tx\r\n", "don't x's", "a\x00b", "9999999 3.14", "word " * 50, "word " * 50, " word", "supercalifragilistic" * 20,
]


def test_odd_texts_null_ids_and_repeated_rows(spark, tokenizers):
    rows = [*enumerate(ODD), (None, "a b"), (None, "a b"), (3, "a"), (2**60 + 1, "x y")]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in alignment.alignment_report(docs).collect()]
    assert sorted(got, key=str) == sorted(expected(rows, tokenizers), key=str)
    assert alignment.alignment_report(docs.limit(0)).collect() == []


def test_pairs_are_also_joined_without_sending_them(spark, tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "SENT_PAIRS", 0)
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(ODD)], SCHEMA)
    got = [tuple(r) for r in alignment.alignment_report(docs).collect()]
    assert sorted(got) == sorted(expected([*enumerate(ODD)], tokenizers))


def test_groups_of_each_side(spark, tokenizers):
    texts = [*enumerate(ODD), (99, "some words in between " * 70_000)]  # the last is encoded in slices
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts], SCHEMA)
    for row in alignment.aligned(docs).collect():
        wanted = groups(dict(texts)[row.doc_id], tokenizers)
        made = [
            (row.a[a0:a1], row.b[b0:b1])
            for a0, a1, b0, b1 in zip([0, *row.a_stops], row.a_stops, [0, *row.b_stops], row.b_stops, strict=False)
        ]
        assert made == wanted
        assert row.a == [i for a, _ in wanted for i in a] and row.b == [i for _, b in wanted for i in b]


def test_corpus(spark, sf_small, tokenizers):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    got = [tuple(r) for r in alignment.alignment_report(docs).collect()]
    assert sorted(got) == sorted(expected([(r.doc_id, r.text) for r in docs.collect()], tokenizers))
