"""Which tokens of two tokenizers cover the same text, for carrying weights or labels across.

Every text is encoded twice: by a byte-level vocabulary (side ``a``) and by a SentencePiece model
(side ``b``), both with one space before the text.  Within a batch, an as-of merge keyed by document
finds for the start of each token the other side's token that covers it.  Both directions together
are all overlaps.  Where two overlapping tokens end together, a group ends: the least run of
tokens on each side that stand for the same bytes.  The two last tokens of a group are linked.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import corpus_table, python_ready, stored
from keyfold.llm.packing import SPLIT

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
SPACE = "▁"

#: A table of linked pairs goes to every executor up to so many rows; with more, it is joined by pair.
SENT_PAIRS = 2_000_000
_PORTION = 1 << 20
_between_words = re.compile(r"(?<=\S) (?=\S)").search


@dataclass(frozen=True)
class Overlaps:
    """Tokens of several texts, side by side; tokens are numbered on through all texts.

    ``a`` and ``b`` are ids, ``a_text`` and ``b_text`` the text of each token.  ``left`` and
    ``right`` are the numbers of overlapping tokens; ``a_last`` and ``b_last`` those of the last
    tokens of each group, in order.
    """

    a: np.ndarray
    b: np.ndarray
    a_text: np.ndarray
    b_text: np.ndarray
    left: np.ndarray
    right: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray


def _tokens(ids: list[list[int]], owner: list[int], lengths: np.ndarray, side: str) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    ends = np.cumsum(lengths[flat])
    text = np.repeat(np.asarray(owner, np.int64), [len(i) for i in ids])
    return pd.DataFrame({"start": ends - lengths[flat], "text": text, side: np.arange(len(flat))}), flat, ends


class Aligner:
    """Encodes texts with both vocabularies and finds where their tokens overlap."""

    def __init__(self, ranks: dict[bytes, int], model_path: str):
        import sentencepiece
        import tiktoken

        self.encode_a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.a_size, self.b_size = max(ranks.values()) + 1, len(self.model)
        self.a_lengths = np.zeros(self.a_size, np.int64)
        for token, number in ranks.items():
            self.a_lengths[number] = len(token)
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(self.b_size)))
        ]
        self.b_lengths = np.array([len(b) for b in self.b_bytes])

    def overlaps(self, texts: list[str]) -> Overlaps:
        """Align texts; one that is empty, or that either side would not give back, has no tokens.

        Both vocabularies start a new token at a single space between two words, so long texts
        are encoded in slices that end there.
        """
        slices, owner = [], []
        for number, text in enumerate(texts):
            at = 0
            while found := len(text) - at > _PORTION and _between_words(text, at + _PORTION):
                slices.append(text[at : found.start()])
                at = found.end()
            slices.append(text[at:])
            owner += [number] * (len(slices) - len(owner))
        a = [self.encode_a(" " + s) if s else [] for s in slices]
        b = self.model.encode(slices, num_threads=1) if slices else []
        wrong = {o for o, s, i in zip(owner, slices, b, strict=True) if s and b"".join(map(self.b_bytes.__getitem__, i)) != (" " + s).encode()}
        if wrong:
            a, b = ([[] if o in wrong else i for o, i in zip(owner, side, strict=True)] for side in (a, b))

        a_tokens, a_ids, a_ends = _tokens(a, owner, self.a_lengths, "a")
        b_tokens, b_ids, b_ends = _tokens(b, owner, self.b_lengths, "b")
        covering = pd.merge_asof(a_tokens, b_tokens, on="start", by="text")
        covered = pd.merge_asof(b_tokens, a_tokens, on="start", by="text")
        # Tokens that start together are found in both directions.
        later = a_tokens["start"].to_numpy()[covered["a"].to_numpy()] < covered["start"].to_numpy()
        left = np.concatenate((covering["a"].to_numpy(), covered["a"].to_numpy()[later]))
        right = np.concatenate((covering["b"].to_numpy(), covered["b"].to_numpy()[later]))
        together = a_ends[left] == b_ends[right]
        a_ending, b_ending = np.zeros(len(a_ids), bool), np.zeros(len(b_ids), bool)
        a_ending[left[together]] = b_ending[right[together]] = True
        return Overlaps(
            a_ids, b_ids, a_tokens["text"].to_numpy(), b_tokens["text"].to_numpy(), left, right,
            np.flatnonzero(a_ending), np.flatnonzero(b_ending),
        )


_aligners: dict[str, Aligner] = {}


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Rows in portions of about as much text as is aligned at once."""
    for batch in batches:
        texts, first, size = [], 0, 0
        for text in batch.column("text"):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= _PORTION:
                yield batch.slice(first, len(texts)), texts
                texts, first, size = [], first + len(texts), 0
        if texts:
            yield batch.slice(first, len(texts)), texts


def _aligned(docs: DataFrame, folder: str | None, columns: Callable, layout: str) -> DataFrame:
    """Run ``columns(aligner, texts)`` over all documents; it gives the arrays after ``doc_id``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_VOCABULARY), "rb") as file:
        vocabulary = file.read()
    model = os.path.join(folder, PIECE_MODEL)
    python_ready(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _aligners:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
            _aligners[model] = Aligner(ranks, model)
        done = 0
        for rows, texts in _portions(batches):
            made = {"doc_id": rows.column("doc_id"), **columns(_aligners[model], texts)}
            number = (TaskContext.get().partitionId() << 33) + done + np.arange(len(texts))
            done += len(texts)
            yield pa.RecordBatch.from_pydict({**made, "row": pa.array(number)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, f"doc_id long, {layout}, row long")


def _lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.ListArray:
    """One list for each of ``n`` texts, of the values that it owns; ``owner`` ascends."""
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def aligned(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The tokens of every document's ``text`` on both sides, and where their groups end.

    Returns ``doc_id``, the ids ``a`` and ``b``, and ``a_stops`` and ``b_stops``: how many tokens of
    each side the first one, two, ... groups hold.  Texts that are null or empty, or that a side
    does not give back byte by byte, have no tokens.  Every row is aligned on its own, so null and
    repeated ids do not matter; an empty table gives an empty result and further columns are
    ignored.  ``folder`` holds the vocabulary files and defaults to ``TOKENIZER_DIR``.
    """

    def columns(aligner: Aligner, texts: list[str]) -> dict[str, pa.Array]:
        found, n, made = aligner.overlaps(texts), len(texts), {}
        for side, ids, text, last in (("a", found.a, found.a_text, found.a_last), ("b", found.b, found.b_text, found.b_last)):
            first = np.searchsorted(text, text[last])
            made[side] = _lists(ids, text, n, pa.int32())
            made[f"{side}_stops"] = _lists(last - first + 1, text[last], n, pa.int32())
        return made

    lists = "a array<int>, a_stops array<int>, b array<int>, b_stops array<int>"
    return _aligned(docs, folder, columns, lists).drop("row")


def _written(found: Overlaps, names: list[str], n: int) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    a_group = np.searchsorted(found.a_last, np.arange(len(found.a)))
    b_group = np.searchsorted(found.b_last, np.arange(len(found.b)))
    # A token stands behind all earlier tokens of its side and all tokens of the other that come first.
    a_place = np.arange(len(found.a)) + np.concatenate(([0], found.b_last + 1))[a_group]
    b_place = np.arange(len(found.b)) + found.a_last[b_group] + 1
    third = len(names) // 3
    written = np.empty(len(found.a) + len(found.b), np.int64)
    a_names, b_names = found.a.copy(), found.b.copy()
    a_names[found.a_last] += third
    b_names[found.b_last] += 2 * third
    written[a_place], written[b_place] = a_names, b_names
    stops = np.searchsorted(found.a_text, np.arange(n + 1)) + np.searchsorted(found.b_text, np.arange(n + 1))
    tokens = [names[i] for i in written.tolist()]
    return ["".join(tokens[x:y])[:-1] for x, y in zip(stops[:-1].tolist(), stops[1:].tolist(), strict=True)]


def alignment_report(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Figures on the alignment of every document, and how usual its links are in the corpus.

    Returns per row ``doc_id``, the numbers of tokens, groups and links ``n_a, n_b, n_groups,
    n_links``, ``n_best`` (links no less frequent than any other of their ``b`` id), ``count_sum``
    (over the links, how many links of the corpus join the same two ids) and ``groups_sha256``
    (of the groups written as ``a1,a2|b1;a3|b2``; empty without tokens).  Rows are treated as by
    :func:`aligned`.
    """

    def columns(aligner: Aligner, texts: list[str]) -> dict[str, pa.Array]:
        found, n = aligner.overlaps(texts), len(texts)
        if not hasattr(aligner, "names"):
            ids = range(max(aligner.a_size, aligner.b_size))
            aligner.names = [f"{i}{after}" for after in ",|;" for i in ids]
        digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in _written(found, aligner.names, n)]
        pair = (found.a_text[found.a_last] * aligner.a_size + found.a[found.a_last]) * aligner.b_size + found.b[found.b_last]
        pair, times = np.unique(pair, return_counts=True)
        text, pair = np.divmod(pair, aligner.a_size * aligner.b_size)

        def per_text(owner: np.ndarray) -> pa.Array:
            return pa.array(np.bincount(owner, minlength=n))

        return {
            "n_a": per_text(found.a_text),
            "n_b": per_text(found.b_text),
            "n_groups": per_text(found.a_text[found.a_last]),
            "groups_sha256": pa.array(digests, pa.string()),
            "a_id": _lists(pair // aligner.b_size, text, n, pa.int32()),
            "b_id": _lists(pair % aligner.b_size, text, n, pa.int32()),
            "times": _lists(times, text, n, pa.int32()),
        }

    figures = "n_a long, n_b long, n_groups long, groups_sha256 string"
    rows = stored(_aligned(docs, folder, columns, f"{figures}, a_id array<int>, b_id array<int>, times array<int>"))
    links = rows.select("row", F.inline(F.arrays_zip("a_id", "b_id", "times")))
    counts = links.groupBy("a_id", "b_id").agg(F.sum("times").alias("count"))
    most = counts.groupBy("b_id").agg(F.max("count").alias("most"))
    known = stored(counts.join(most, "b_id").select("a_id", "b_id", "count", (F.col("count") == F.col("most")).alias("best")))
    if known.count() <= SENT_PAIRS:
        known = F.broadcast(known)
    sums = links.join(known, ["a_id", "b_id"]).groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return rows.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *filled, "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in all ``documents``."""
    return alignment_report(corpus_table(spark, data_dir, "documents"))
