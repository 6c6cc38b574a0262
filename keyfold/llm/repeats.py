"""Removal of passages that already occur earlier in the corpus, by suffix order.

A passage is repeated when ``length`` bytes in a row also start earlier.  To find such bytes in
parallel, every text is cut into overlapping stretches around anchors: short byte strings picked
by their own content, so that equal passages have equal anchors.  Each window of ``length``
bytes lies in exactly one stretch.  Equal stretches need no more than a comparison of hashes;
different stretches around equal anchors are compared by a Burrows-Wheeler transform.  Where an
anchor is so frequent that its stretches would not fit one transform, their windows are dealt out
one by one and compared by hashes.

On the transform, groups of rows with a common prefix are split breadth first: extending all
groups backward by one character gives the rows whose common prefix is one byte longer.  Common
prefixes are thus found by increasing length, and the search stops at ``length``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm.common import by_text, corpus_table, numbered, python_ready, shuffle_partitions, text_numbers
from keyfold.llm.shingles import mixed

LENGTH = 100
ANCHOR_BYTES = 24
NO_ID = -(2**63)

_SEGMENT = 1 << 18  # windows looked at together
_LIMIT = 1 << 20
_PLACE = np.uint64(_LIMIT - 1)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_TRANSFORM_BYTES = 1 << 20
LARGEST_BYTES = 2 << 20  # of different stretches around one anchor that are transformed together
_tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []


def _rolling(data: np.ndarray, which: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums and factors from which the hash of any stretch of ``data`` follows."""
    if not _tables:
        for base in _BASES:
            powers = np.full(_LIMIT, base, np.uint64).cumprod(dtype=np.uint64)
            inverse = np.full(_LIMIT, pow(base, -1, 2**64), np.uint64).cumprod(dtype=np.uint64)
            _tables.append((powers, inverse, mixed(np.arange(256, dtype=np.uint64) + np.uint64(base % 997))))
    powers, inverse, letters = _tables[which]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers[: len(data)], out=sums[1:])
    return sums, inverse


def _stretches(data: np.ndarray, lengths: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``start, count, anchor, content`` of the stretches of several texts that lie one after the other.

    A stretch holds the ``count`` windows from ``start`` on that share the anchor with the least
    hash; its bytes end ``length - 1`` after the last window's start.
    """
    windows = len(data) - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 4
    size = min(ANCHOR_BYTES, length)
    sums, inverse = _rolling(data, 0)
    hashes = mixed((sums[size:] - sums[:-size]) * inverse[: len(sums) - size])
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & _PLACE).astype(np.int64)
    inside = np.arange(windows) + length <= np.repeat(np.cumsum(lengths), lengths)[:windows]
    fresh = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | ~inside[:-1])) & inside
    start = np.flatnonzero(fresh)
    ended = np.concatenate((fresh[1:] | ~inside[1:], [True])) & inside
    count = np.flatnonzero(ended) - start + 1
    sums, inverse = _rolling(data, 1)
    content = (sums[start + count + length - 1] - sums[start]) * inverse[start]
    shape = (count * length + anchor[start] - start).astype(np.uint64)
    return start, count, hashes[anchor[start]].view(np.int64), mixed(content + mixed(shape)).view(np.int64)


def _anchored(length: int):
    """Stretches of all texts of a batch; of equal ones in a batch all but the first are settled."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, texts, ids, starts, size = [], [], [], [], 0

            def flush() -> None:
                lengths = np.array([len(t) for t in texts])
                start, count, anchor, content = _stretches(np.frombuffer(b"".join(texts), np.uint8), lengths, length)
                text = np.searchsorted(np.cumsum(lengths), start, side="right")
                begin = start - (np.cumsum(lengths) - lengths)[text] + np.array(starts, np.int64)[text]
                found.append((np.array(ids, np.int64)[text], begin, count, anchor, content))

            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                for at in range(0, len(data) - length + 1, _SEGMENT):
                    texts.append(data[at : at + _SEGMENT + length - 1])
                    ids.append(doc_id)
                    starts.append(at)
                    size += len(texts[-1])
                    if size >= _SEGMENT:
                        flush()
                        texts, ids, starts, size = [], [], [], 0
            if texts:
                flush()
            if not found:
                continue
            doc, begin, count, anchor, content = (np.concatenate(c) for c in zip(*found, strict=True))
            order = np.lexsort((begin, doc, content, anchor))
            doc, begin, count, anchor, content = (c[order] for c in (doc, begin, count, anchor, content))
            first = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])))
            origin = np.flatnonzero(first)[np.cumsum(first) - 1]
            settled = (doc != doc[origin]) | (begin != begin[origin])
            # Settled ones are only passed on: dealt out evenly instead of by their anchor.
            anchor = np.where(settled, mixed((doc * 1_000_003 + begin).astype(np.uint64)).view(np.int64), anchor)
            yield pd.DataFrame(
                {"doc_id": doc, "at": begin << 16 | count, "anchor": anchor, "content": content, "settled": settled}
            )

    return look


def _undecided(ranked: np.ndarray, goes_on: np.ndarray) -> bool:
    """Whether any neighbours with equal keys have bytes left to compare."""
    return bool(((ranked[1:] == ranked[:-1]) & goes_on[1:]).any())


def suffix_order(text: np.ndarray, ends: np.ndarray, length: int | None = None) -> np.ndarray:
    """All suffixes in order; ``ends`` holds the end of each position's string, where a suffix stops.

    With ``length``, only so many first bytes need to be in order, and equal suffixes in none.
    """
    size = len(text)
    places = np.arange(size)
    key = np.zeros(size, np.int64)
    padded = np.concatenate((text.astype(np.int64), np.zeros(7, np.int64)))
    for k in range(7):
        key = key << 9 | np.where(places + k < ends, padded[k : k + size] + 1, 0)
    width = 7
    longest = int((ends - places).max()) if length is None else length
    while True:
        order = np.argsort(key)
        ranked = key[order]
        if length is not None and (width >= length or not _undecided(ranked, (places + width < ends)[order])):
            return order
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.concatenate(([1], ranked[1:] != ranked[:-1])))
        if width >= longest:
            return np.argsort(rank * size + places)  # equal suffixes: by place
        after = np.minimum(places + width, size - 1)
        key = rank * (size + 1) + np.where(places + width < ends, rank[after], 0)
        width *= 2


def common_prefix_groups(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``strings`` in order, and for each the number of its group.

    Suffixes are given by their place in the joined strings, with one separator after each.  Two
    are in one group exactly when their first ``length`` bytes are equal.
    """
    lengths = np.array([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8)
    ends = np.repeat(np.cumsum(lengths) - 1, lengths)
    separator = np.arange(len(text)) == ends
    order = suffix_order(text, ends)
    transform = np.where(separator, 0, text.astype(np.uint16) + 1)[order - 1]  # the byte before each suffix

    # Row i of the sorted suffixes is row follow[i] extended backward by one byte.
    follow = np.argsort(transform, kind="stable")
    opens = np.concatenate(([True], transform[follow][1:] != transform[follow][:-1])) | separator[order]
    closed = np.flatnonzero(~opens)
    for _ in range(length - 1):
        group = np.cumsum(opens, dtype=np.int32)
        split = group[follow[closed]] != group[follow[closed - 1]]
        if not split.any():
            break
        opens[closed[split]] = True
        closed = closed[~split]
    return order, np.cumsum(opens)


def _repeated(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of windows in the given stretches that also start earlier in another one."""
    strings = list(rows["data"])
    begins = np.cumsum([0, *(len(s) + 1 for s in strings)])
    order, group = common_prefix_groups(strings, length)
    row = np.searchsorted(begins, order, side="right") - 1
    offset = order - begins[row]
    window = offset + length < np.diff(begins)[row]
    row, offset, group, place = row[window], offset[window], group[window], order[window]
    doc = rows["doc_id"].to_numpy()[row]
    start = (rows["at"].to_numpy() >> 16)[row] + offset
    by = np.lexsort((start, doc, group))
    first = np.concatenate(([True], group[by][1:] != group[by][:-1]))[: len(by)]
    origin = by[np.flatnonzero(first)[np.cumsum(first) - 1]]
    later = by[(doc[by] != doc[origin]) | (start[by] != start[origin])]
    later = later[np.argsort(place[later])]
    place, doc, start = place[later], doc[later], start[later]
    opens = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1] + 1))[: len(place)])
    counts = np.diff(np.append(opens, len(place)))
    return pd.DataFrame({"doc_id": doc[opens], "at": start[opens] << 16 | counts})


def _compared(length: int):
    """Compare stretches, sorted by anchor, in portions that hold all of an anchor's stretches."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch["data"].str.len().sum()
            if size < _TRANSFORM_BYTES:
                continue
            rows = pd.concat(waiting, ignore_index=True)
            last = rows["anchor"] == rows["anchor"].iloc[-1]
            ready = rows[~last]
            for _, part in ready.groupby(_portions(ready), sort=False):
                yield _repeated(part, length)
            waiting, size = [rows[last]], 0
        if waiting and len(rows := pd.concat(waiting, ignore_index=True)):
            for _, part in rows.groupby(_portions(rows), sort=False):
                yield _repeated(part, length)

    return compare


def _portions(rows: pd.DataFrame) -> np.ndarray:
    """Number the rows by portions of about the transform's size, without parting an anchor's rows."""
    sizes = rows["data"].str.len().to_numpy(np.int64).cumsum() // _TRANSFORM_BYTES
    anchor = rows["anchor"].to_numpy()
    first = np.concatenate(([True], anchor[1:] != anchor[:-1]))[: len(rows)]
    return sizes[np.flatnonzero(first)][np.cumsum(first) - 1] if len(rows) else sizes


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids and texts without nulls, so that all joins deal them out alike and Spark does it once."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )


def _single_windows(length: int):
    """Each window of the given stretches by itself, with two hashes of its bytes."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, places in batch.itertuples(index=False, name=None):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                found = []
                for at in places.tolist():
                    start, count = at >> 16, at & 65535
                    hashes = []
                    for which in range(len(_BASES)):
                        sums, inverse = _rolling(data[start : start + count + length - 1], which)
                        hashes.append(mixed((sums[length:] - sums[:-length]) * inverse[:count]).view(np.int64))
                    found.append((np.arange(start, start + count) << 16 | 1, *hashes))
                at, first, second = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pd.DataFrame({"doc_id": doc_id, "at": at, "first": first, "second": second})

    return look


def marked_stretches(texts: DataFrame, length: int) -> DataFrame:
    """``doc_id, repeats, open``: stretches that repeat an equal one, and those still to be compared.

    ``open`` holds ``at, anchor, large``; ``large`` ones have too many others around their anchor
    for one transform.
    """
    long_enough = (F.col("doc_id") != NO_ID) & (F.octet_length("text") >= length)
    found = texts.filter(long_enough).mapInPandas(
        _anchored(length), "doc_id long, at long, anchor long, content long, settled boolean"
    )
    by_anchor = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "content").orderBy("doc_id", "at")
    other = (F.first("doc_id").over(equal) != F.col("doc_id")) | (F.first("at").over(equal) != F.col("at"))
    marked = (
        found.withColumn("repeat", F.col("settled") | other)  # equal stretches repeat the first of them
        .withColumn("several", F.min("content").over(by_anchor) != F.max("content").over(by_anchor))
        .filter("repeat OR several")
        .withColumn("bytes", F.when(~F.col("repeat"), F.col("at").bitwiseAND(65535) + length - 1))
        .withColumn("large", F.sum("bytes").over(by_anchor) > LARGEST_BYTES)
    )
    return marked.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("repeat"), F.col("at"))).alias("repeats"),
        F.collect_list(F.when(~F.col("repeat"), F.struct("at", "anchor", "large"))).alias("open"),
    )


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, repeats``: where repeated windows start, as ``start * 65536 + number of windows``."""
    python_ready(docs.sparkSession)
    texts = _keyed(docs)
    marks = marked_stretches(texts, length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, places, anchors in batch.itertuples(index=False, name=None):
                data = text.encode("utf-8", "surrogatepass")
                for at, anchor in zip(places.tolist(), anchors.tolist(), strict=True):
                    start, count = at >> 16, at & 65535
                    rows.append((doc_id, at, anchor, data[start : start + count + length - 1]))
            yield pd.DataFrame(rows, columns=["doc_id", "at", "anchor", "data"])

    wanted = texts.join(marks, "doc_id").filter(F.size("open") > 0)
    small, large = F.filter("open", lambda s: ~s["large"]), F.filter("open", lambda s: s["large"])
    stretches = wanted.select("doc_id", "text", small["at"].alias("at"), small["anchor"].alias("anchor")).mapInPandas(
        cut, "doc_id long, at long, anchor long, data binary"
    )
    windows = (
        wanted.filter(F.size(large) > 0)
        .select("doc_id", "text", large["at"].alias("at"))
        .mapInPandas(_single_windows(length), "doc_id long, at long, first long, second long")
    )
    equal = Window.partitionBy("first", "second").orderBy("doc_id", "at")
    origin = F.first(F.struct("doc_id", "at")).over(equal)
    later = windows.withColumn("origin", origin).filter(F.struct("doc_id", "at") != F.col("origin")).select("doc_id", "at")
    partial = (
        stretches.repartition(2 * shuffle_partitions(docs.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_compared(length), "doc_id long, at long")
        .unionByName(later)
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("partial"))
    )
    none = F.array().cast("array<long>")
    return marks.join(partial, "doc_id", "left").select(
        "doc_id", F.concat("repeats", F.coalesce("partial", none)).alias("repeats")
    )


def _kept(data: bytes, repeats: np.ndarray | None, length: int) -> tuple[bytes, int]:
    """What is left of a text, and how many separate runs of bytes were removed."""
    if repeats is None or not len(repeats):
        return data, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, repeats >> 16, 1)
    np.add.at(change, (repeats >> 16) + (repeats & 65535) + length - 1, -1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What the removal of repeated bytes does to each document.

    Every byte goes that a string of ``length`` bytes covers which also starts earlier: in a
    document with a smaller id, or earlier in the same one.  Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept_sha256``, one row per input row.  A null text counts as empty.
    Rows without an id stay whole and match nothing; rows that repeat an id and its text count
    as one document and are treated alike.  Different texts under one id are documents of their
    own, in the order of a hash of the text.
    """
    numbers = text_numbers(docs)
    if numbers is not None:
        report = repeat_report(numbered(docs.select("doc_id", "text"), numbers), length)
        ids = numbers.select(F.col("id").alias("own_id"), "number")
        joined = report.join(ids, F.col("doc_id") == F.col("number"), "left")
        return joined.select(*(F.col("own_id").alias(c) if c == "doc_id" else c for c in report.columns))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in batch.itertuples(index=False, name=None):
                data = text.encode("utf-8", "surrogatepass")
                kept, runs = _kept(data, repeats, length)
                rows.append((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    done = _keyed(docs).join(repeated_stretches(docs, length), "doc_id", "left").select("doc_id", "text", "repeats")
    return done.mapInPandas(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated bytes removed from ``text``; a character cut in two goes as a whole.

    Documents are told apart as in :func:`repeat_report`; null texts stay null.
    """
    return by_text(docs, lambda numbered_docs: _cleaned(numbered_docs, length))


def _cleaned(docs: DataFrame, length: int) -> DataFrame:
    @F.pandas_udf("string")
    def clean(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        return pd.Series(
            [
                t if r is None or t is None else _kept(t.encode("utf-8", "surrogatepass"), r, length)[0].decode("utf-8", "ignore")
                for t, r in zip(texts, repeats, strict=True)
            ],
            dtype=object,
        )

    found = repeated_stretches(docs, length).select(F.col("doc_id").alias("_repeats_of"), F.col("repeats").alias("_repeats"))
    text: Column = clean("text", "_repeats")
    return docs.join(found, docs["doc_id"] == found["_repeats_of"], "left").select(
        *(text.alias(c) if c == "text" else docs[c] for c in docs.columns)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of 100 bytes or more over all ``documents``."""
    return repeat_report(corpus_table(spark, data_dir, "documents"))
