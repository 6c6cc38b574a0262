"""Best-fit packing of tokenized documents into training sequences of a fixed length.

How pieces are packed depends only on their lengths, and there are at most ``capacity``
different lengths.  So the plan is made from one count per length, whatever the number of
documents, and Spark then deals every piece to its place in parallel.

Planning follows large-item matching: pieces above a third of the capacity share a sequence
with at most one other such piece, the largest that still fits; smaller pieces then go, longest
first, where they leave the smallest gap.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm.common import corpus_table, python_ready, shuffle_partitions, stored

CAPACITY = 1024
END_OF_DOCUMENT = 2
VOCABULARY = "byte_bpe_50k.tiktoken"

# How the byte-level vocabulary splits a text before it merges bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL, SPECIAL_ID = "<|endoftext|>", 50256

_CACHED_UNITS = 400_000
_encoders: dict[int, Callable[[str], bytes]] = {}


class _Units(dict):
    """Ids of text units as bytes, computed on first use."""

    def __init__(self, encode: Callable[[str], np.ndarray], prefix: str):
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= _CACHED_UNITS:
            self.clear()
        ids = self.encode(self.prefix + unit).tobytes()
        if len(unit) < 64:
            self[unit] = ids
        return ids


def text_encoder(vocabulary: bytes) -> Callable[[str], bytes]:
    """A function from text to its token ids, as little-endian unsigned 32-bit integers.

    The vocabulary never merges across a single space or newline between two visible
    characters, so such texts are encoded word by word and each frequent word only once.
    """
    key = zlib.crc32(vocabulary)
    if key in _encoders:
        return _encoders[key]
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(text: str) -> np.ndarray:
        return np.asarray(encoding.encode_ordinary(text), dtype="<u4")

    first, later = _Units(ids, ""), _Units(ids, " ")
    newline, special = ids("\n").tobytes(), np.uint32(SPECIAL_ID).astype("<u4").tobytes()
    several_spaces = re.compile(r"\s\s").search

    def ordinary(text: str) -> bytes:
        if several_spaces(text) or text[:1].isspace() or text[-1:].isspace():
            return ids(text).tobytes()
        lines = []
        for line in text.split("\n"):
            head, *rest = line.split(" ")
            lines.append(first[head] + b"".join(map(later.__getitem__, rest)))
        return newline.join(lines)

    def encode(text: str) -> bytes:
        return special.join(map(ordinary, text.split(SPECIAL)))

    _encoders[key] = encode
    return encode


def token_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize whole texts and cut those above ``capacity``.

    A document's ids end with the end-of-document id.  All its pieces hold ``capacity`` ids,
    except that the first may be shorter.  Returns ``doc_id, piece, start, length, ids_crc32``
    and, with ``with_ids``, the ids themselves.  A null text counts as empty: one piece that
    holds the end-of-document id only.
    """
    with open(vocabulary_path, "rb") as file:
        vocabulary = file.read()
    python_ready(docs.sparkSession)
    end = np.uint32(END_OF_DOCUMENT).astype("<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(vocabulary)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encode(text) + end
                total = len(ids) // 4
                stops = range((total - 1) % capacity + 1, total + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = stops[piece - 1] if piece else 0
                    part = ids[4 * start : 4 * stop]
                    row = (doc_id, piece, start, stop - start, zlib.crc32(part))
                    out.append((*row, np.frombuffer(part, "<u4").astype("int32")) if with_ids else row)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    rows = docs.select(
        F.struct(F.col(id_col).cast("long").alias("doc_id")).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).select(F.col("key.doc_id"), "text")
    return rows.mapInPandas(_nullable_ids(cut), schema)


def _nullable_ids(work: Callable) -> Callable:
    """Keep 64-bit ids exact when some are null (pandas would turn them into floats)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return work(b.astype({"doc_id": "Int64"}) for b in batches)

    return run


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, from the number of pieces of each length.

    Returns runs ``(length, rank, bins, times, sequence, offset)``: the ``bins * times`` pieces
    of that length from ``rank`` on fill ``bins`` consecutive sequences from ``sequence`` on,
    ``times`` in each, one after the other from ``offset`` on.  The work depends on the number
    of different lengths only.
    """
    left = Counter({k: n for k, n in counts.items() if n})
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)  # gap: (bins, content)

    for size in sorted((k for k in left if 3 * k > capacity), reverse=True):
        while left[size]:
            mate = next((k for k in range(min(size, capacity - size), capacity // 3, -1) if left[k] > (k == size)), 0)
            if not mate:
                gaps[capacity - size].append((left[size], [(size, 1)]))
                left[size] = 0
            elif mate == size:
                gaps[capacity - 2 * size].append((left[size] // 2, [(size, 2)]))
                left[size] %= 2
            else:
                bins = min(left[size], left[mate])
                gaps[capacity - size - mate].append((bins, [(size, 1), (mate, 1)]))
                left[size] -= bins
                left[mate] -= bins

    for size in sorted((k for k in left if left[k]), reverse=True):
        while left[size]:
            gap = next((g for g in range(size, capacity) if gaps.get(g)), capacity)
            bins, content = gaps[gap].pop() if gap < capacity else (left[size], [])
            times = min(gap // size, left[size])
            filled = min(bins, left[size] // times)
            if filled < bins and gap < capacity:
                gaps[gap].append((bins - filled, content))
            gaps[gap - times * size].append((filled, [*content, (size, times)]))
            left[size] -= filled * times

    runs, ranks, sequence = [], Counter(), 0
    for _, groups in sorted(gaps.items()):
        for bins, content in groups:
            offset = 0
            for size, times in content:
                runs.append((size, ranks[size], bins, times, sequence, offset))
                ranks[size] += bins * times
                offset += size * times
            sequence += bins
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``doc_id``, ``piece`` and ``length``.

    ``pieces`` is read several times and should be a stored table.  Every row gets a place of its
    own, repeated rows included; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    python_ready(spark)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = np.array(sorted(packing_plan(counts, capacity)), dtype=np.int64).reshape(-1, 6)

    # A piece's rank among those of its length: counted in slices, so that no length is one task's work.
    slices = 4 * shuffle_partitions(spark)
    rows = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int"))
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "slice").count().select(
        "length", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    ranked = rows.withColumn("within", within).join(starts, ["length", "slice"]).withColumn(
        "rank", F.col("earlier") + F.col("within") - 1
    )

    @F.pandas_udf("struct<sequence_id: long, offset: long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, nth = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        keys = (runs[:, 0] << 48) + runs[:, 1]
        run = runs[np.searchsorted(keys, (size << 48) + nth, side="right") - 1]
        nth, times = nth - run[:, 1], run[:, 3]
        return pd.DataFrame({"sequence_id": run[:, 4] + nth // times, "offset": run[:, 5] + nth % times * size})

    return ranked.withColumn("at", place("length", "rank")).select(*pieces.columns, "at.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack whole documents; ``vocabulary_path`` defaults to the one in ``TOKENIZER_DIR``."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(stored(token_pieces(docs, path, capacity)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 1024 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"))
