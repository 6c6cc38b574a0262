"""Spelling variants: words of a corpus grouped with the frequent word one edit away.

Pairs of words one edit apart are found by asymmetric chunks.  The shorter word is halved into two
disjoint chunks, of which one edit leaves one intact, and the other is halved again until the part
that the edit must be in has a few letters.  All chunks around that part are one join key.  The
other word gives its letters at the same places and, if it is longer, those after the part one
place further on.  So words only meet if they agree outside a few letters, however common their
beginnings and endings are, and every pair that meets is verified.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import python_ready, stored
from keyfold.llm.shingles import mixed

#: A word is a run of these letters.
LETTERS = "A-Za-z\xc0-\xff"
#: Halving a word ends at so many letters, or after so many steps.
PART, HALVINGS = 3, 5
#: A task passes on its counts when it has met so many different words.
_COUNTED = 300_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """How often each word of at least ``least_length`` letters is in all whole texts: ``word, n``.

    A-Z count as a-z, all other letters as they are.  A null text has no words.
    """
    python_ready(docs.sparkSession)
    find = re.compile(f"[{LETTERS}]{{{least_length},}}").findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                met.update(find((text.as_py() or "").encode().lower().decode()))
                if len(met) >= _COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(met), "n": list(met.values())})
                    met.clear()
        if met:
            yield pa.RecordBatch.from_pydict({"word": list(met), "n": list(met.values())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def parts(length: int, start: int = 0, halvings: int = HALVINGS) -> list[tuple[int, int]]:
    """The places, as start and stop, at which halving a word of ``length`` letters ends."""
    if length <= PART or not halvings:
        return [(start, start + length)]
    half = length // 2
    return parts(half, start, halvings - 1) + parts(length - half, start + half, halvings - 1)


def _around(words: list[str], length: int) -> Iterator[tuple[bool, np.ndarray]]:
    """Keys of words of one length: what is around each part, as chunks and as the longer word."""
    points = np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64) + np.uint64(1)
    powers = np.full(length, _ODD).cumprod(dtype=np.uint64)
    none = np.zeros((len(words), 1), np.uint64)
    before = np.concatenate((none, (points * powers).cumsum(axis=1, dtype=np.uint64)), axis=1)
    after = np.concatenate((none, (points[:, ::-1] * powers).cumsum(axis=1, dtype=np.uint64)), axis=1)
    for longer in (False, True):
        shorter = length - longer
        for start, stop in parts(shorter) if shorter else []:
            place = mixed(np.array([shorter, start], np.uint64))
            yield longer, mixed(before[:, start] + place[0]) ^ mixed(after[:, shorter - stop] * _ODD + place[1])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        by_length = defaultdict(list)
        for row, word in enumerate(words):
            by_length[len(word)].append(row)
        for length, rows in by_length.items():
            same = batch.take(pa.array(rows))
            for longer, keys in _around([words[r] for r in rows], length):
                flags = pa.array(np.full(len(rows), longer))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), flags, *same.columns], ["key", "longer", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one inserted, deleted or replaced letter apart, in both directions.

    ``words`` has distinct ``word`` and their ``n``.  Returns ``word, n, near, near_n``.
    """
    rows = words.select("word", "n").mapInArrow(_keyed, "key long, longer boolean, word string, n long")
    a = rows.filter(~F.col("longer")).select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    b = rows.select("key", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = F.col("longer") | (F.col("a") < F.col("b"))
    pairs = a.join(b, "key").filter(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()
    ways = [[F.col(x).alias("word"), F.col(f"{x}_n").alias("n"), F.col(y).alias("near"), F.col(f"{y}_n").alias("near_n")] for x, y in ("ab", "ba")]
    return pairs.select(F.inline(F.array(*[F.struct(*way) for way in ways])))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where following the forms ends.

    Each round doubles how far all words have followed, so a few rounds do.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.join(further, "root", "left"))
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if ahead.filter(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every frequent enough word of the texts, with the usual spelling that it varies.

    Words have at least ``least_length`` letters and occur at least ``least_count`` times.  A word's
    ``form`` is its most frequent near word (of equally frequent ones the first in code-point
    order), if that occurs ``ratio`` times as often as the word; ``root`` is where following forms
    ends.  Returns ``word, n, n_near, form, form_n, root``.

    Null and empty texts have no words, repeated rows count as often as they occur, an empty table
    gives an empty result, and all columns but ``text`` are ignored.
    """
    words = stored(word_counts(docs, least_length).filter(F.col("n") >= least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = F.col("best.near_n") >= ratio * F.col("n")
    near = stored(
        near.select(
            "word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, F.col("best.near_n")).alias("form_n")
        )
    )
    found = words.join(near, "word", "left").join(_roots(near.filter("form IS NOT NULL")), "word", "left")
    return found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
