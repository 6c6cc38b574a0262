"""Padding-free training sequences: documents cut into pieces whose lengths are powers of two.

A document's token ids are cut into as many pieces of the greatest length as fit, then one piece
for each binary digit of the rest, largest first.  Every piece is a sequence of its own, so none
crosses documents and none needs padding.  Sequences are numbered length by length: equal
lengths form a bucket of consecutive numbers, from which :func:`batches` are taken.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm.common import corpus_table, python_ready, stored

LONGEST = 4096
END_OF_DOCUMENT = 2
VOCABULARY = "word_bpe_49k.json"

#: The vocabulary's mark for the end of a word, and what stands for it while words are joined.
WORD_END, SPACE = "</w>", " "
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Endings that are words of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

_WHITE, _LETTER, _DIGIT, _OTHER = range(4)
_PORTION = 1 << 20


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids by token bytes, in which a space marks the end of a word, and ids by special string."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    # Visible Latin-1 characters stand for their own byte, the characters from 256 on for the others.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    ranks = {}
    for token, number in content["model"]["vocab"].items():
        if token not in special:
            word = token.removesuffix(WORD_END)
            ranks[bytes(map(byte_of.__getitem__, word)) + SPACE.encode() * (word != token)] = number
    return ranks, special


@cache
def _kinds() -> np.ndarray:
    """For every code point whether it is white space, a letter, a digit or something else."""
    import regex

    kinds = np.full(0x110000, _OTHER, np.uint8)
    every = np.arange(0x110000, dtype=np.uint32)
    every[0xD800:0xE000] = ord(SPACE)  # surrogates are no characters
    text = every.tobytes().decode("utf-32-le")
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+")):
        for found in regex.finditer(pattern, text):
            kinds[found.start() : found.end()] = kind
    kinds[[ord(c) for c in WHITE_SPACE]] = _WHITE
    return kinds


def separated(text: str) -> str:
    """The vocabulary's words of a text in lower case, a space after each.

    A word is a run of letters, a single digit, a run of other characters, or an ending after an
    apostrophe that starts such a run.
    """
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() + SPACE
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = _kinds()[points]
    cut = np.zeros(len(points), bool)
    cut[1:] = ((kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)) & (kinds[1:] != _WHITE) & (kinds[:-1] != _WHITE)
    for at in np.flatnonzero(points == ord("'")).tolist():
        if at and kinds[at - 1] == _OTHER:
            continue
        for ending in ENDINGS:
            if text.startswith(ending, at + 1):
                after = at + 1 + len(ending)
                cut[at + 1], cut[after] = False, kinds[after] != _WHITE
                break
    out = np.full(len(points) + np.count_nonzero(cut), ord(SPACE), np.uint32)
    out[np.arange(len(points)) + np.cumsum(cut)] = np.where(kinds == _WHITE, ord(SPACE), points)
    return out.tobytes().decode("utf-32-le")


_encoders: dict[int, Callable[[str], np.ndarray]] = {}


def word_encoder(ranks: dict[bytes, int], special: dict[str, int]) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, as little-endian unsigned 32-bit integers.

    Words never reach over white space, so a long text is encoded in portions that end there.
    """
    key = zlib.crc32(repr((len(ranks), special, max(ranks.items(), key=lambda r: r[1]))).encode())
    if key in _encoders:
        return _encoders[key]
    import tiktoken

    encode = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    split = re.compile(f"({'|'.join(map(re.escape, special))})").split if special else lambda text: [text]

    def ids(text: str) -> np.ndarray:
        found = []
        for part in split(text):
            if part in special:
                found.append([special[part]])
                continue
            at = 0
            while at < len(part):
                stop = part.find(SPACE, at + _PORTION) if len(part) - at > _PORTION else -1
                stop = len(part) if stop < 0 else stop
                found.append(encode(separated(part[at:stop])))
                at = stop
        return np.concatenate([np.asarray(f, "<u4") for f in found]) if found else np.zeros(0, "<u4")

    _encoders[key] = ids
    return ids


def binary_lengths(total: int, longest: int = LONGEST) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``total``, as few as possible, largest first."""
    whole, rest = divmod(total, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(longest.bit_length() - 1)) if rest >> bit & 1]


def binary_pieces(docs: DataFrame, vocabulary_path: str, longest: int = LONGEST, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut their ids, each text's end-of-document id included.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``, the ``task`` that made the piece and
    the piece's number ``nth`` among those of its task and length; with ``with_ids`` also its ids.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the greatest length must be a power of two")
    ranks, special = read_vocabulary(vocabulary_path)
    python_ready(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, made = word_encoder(ranks, special), TaskContext.get().partitionId(), dict.fromkeys(range(64), 0)
        for batch in batches:
            rows, ids = [], []
            for row, text in enumerate(batch.column("text")):
                found = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                start = 0
                for length in binary_lengths(len(found), longest):
                    part = found[start : start + length]
                    bucket = length.bit_length()
                    rows.append((row, start, length, zlib.crc32(part.tobytes()), len(found), task, made[bucket]))
                    made[bucket] += 1
                    start += length
                    if with_ids:
                        ids.append(part.astype(np.int32))
            row, *columns = np.array(rows, np.int64).reshape(-1, 7).T
            arrays = [batch.column("doc_id").take(pa.array(row)), *map(pa.array, columns)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"]
            if with_ids:
                arrays, names = [*arrays, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    layout = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, layout + ", ids array<int>" * with_ids)


def numbered(pieces: DataFrame) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``rank`` among those of its length, both from 0.

    Needs the stored result of :func:`binary_pieces`.  Only one count per task and length is
    ranked, never the pieces themselves.
    """
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shorter = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy("length").agg(F.sum("n").alias("n")).select(
        "length", F.coalesce(F.sum("n").over(shorter), F.lit(0)).alias("first")
    )  # a row for each power of two
    starts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    placed = pieces.join(starts.join(F.broadcast(buckets), "length"), ["length", "task"])
    rank = F.col("earlier") + F.col("nth")
    return placed.withColumns({"sequence_id": F.col("first") + rank, "rank": rank, "offset": F.lit(0).cast("long")})


def batches(sequences: DataFrame, tokens: int) -> DataFrame:
    """Add ``batch``: sequences of one length with the same number have ``tokens`` ids in total.

    Only the last batch of each length may have fewer.  ``tokens`` must be a multiple of every length.
    """
    return sequences.withColumn("batch", F.floor(F.col("rank") * F.col("length") / F.lit(tokens)))


def decomposed(docs: DataFrame, vocabulary_path: str | None = None, longest: int = LONGEST, with_ids: bool = False) -> DataFrame:
    """Cut whole documents (``doc_id``, ``text``) into sequences whose lengths are powers of two.

    One row per sequence: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, rank``
    and, with ``with_ids``, ``ids``.  A null text counts as empty and has the end-of-document id
    only.  Rows with a null or repeated id are cut like any other, an empty table gives no
    sequences, and further columns are ignored.  ``vocabulary_path`` defaults to the one in
    ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "rank"]
    return numbered(stored(binary_pieces(docs, path, longest, with_ids))).select(*columns, *["ids"] * with_ids)


def decomposed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` as sequences of at most 4096 tokens, none of which needs padding."""
    return decomposed(corpus_table(spark, data_dir, "documents"))
