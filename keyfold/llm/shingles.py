"""Sets of word shingles as 64-bit hashes, computed for a batch of whole texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_MASK = 2**64 - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_BATCH_BYTES = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash; words are runs of bytes other than white space."""
    inside = np.concatenate(([False], ~_BLANK[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    powers = np.full(int(lengths.max()), _ODD, dtype=np.uint64).cumprod(dtype=np.uint64)
    ends = np.cumsum(lengths)
    place = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)
    letters = data[inside[1:-1]].astype(np.uint64) + np.uint64(1)
    return starts, mixed(np.add.reduceat(letters * powers[place], ends - lengths) + lengths.astype(np.uint64))


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingle hashes.

    A-Z count as a-z.  A text with fewer words than a shingle has its whole word sequence as its
    only shingle; a null text or one without words has none.
    """
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        waiting.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(waiting[-1]) + 1
        if size >= _BATCH_BYTES:
            yield from _sets(waiting, words)
            waiting, size = [], 0
    if waiting:
        yield from _sets(waiting, words)


def _sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    starts, hashes = _word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    cuts = np.searchsorted(starts, bounds)
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * _ODD + hashes[k : k + len(rolled)]
    rolled = mixed(rolled)
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        count = int(last - first)
        if count >= words:
            yield np.unique(rolled[first : last - words + 1])
        elif count:
            whole = 0
            for value in hashes[first:last]:
                whole = (whole * int(_ODD) + int(value)) & _MASK
            yield mixed(np.array([whole + count & _MASK], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
