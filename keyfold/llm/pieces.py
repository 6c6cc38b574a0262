"""SentencePiece encoding and decoding by suffix-array matching.

No piece of the vocabulary goes on after white space has started anew, nor from a letter to another
character, so texts fall into units (white space and the word or the signs after it) that are encoded
on their own, each distinct one once.  All new units of a batch are joined and their suffixes sorted.  A binary search per piece then finds
the range of suffixes that start with it, that is, all its occurrences.  Sorted by position,
these are the edges of a graph over the text, and one pass relaxes them.

For a byte-pair vocabulary an edge can be relaxed when merging would leave the boundary to the
piece before it in place.  That makes the path unique, and equal to what merging gives.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import corpus_table, python_ready
from keyfold.llm.repeats import suffix_order

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
LETTERS = "A-Za-z\u00c0-\u024f"
_PORTION_BYTES = 1 << 18
_CACHED_BYTES = 48 << 20  # of the units' texts and ids
_CACHED_PAIRS = 1 << 20
_LONG_UNIT = 1 << 12
_FEW_UNITS = 32
_TEXTS = 500


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their merge priority, in the order of their ids; bytes are ``<0x00>`` to ``<0xFF>``."""

    name: str
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    first_byte: int
    first_piece: int


def read_vocabulary(model_path: str) -> Vocabulary:
    """The vocabulary of a byte-pair model with byte fallback that leaves texts as they are."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = tuple(model.id_to_piece(i) for i in range(len(model)))
    first = next(i for i in range(len(model)) if model.is_byte(i))
    return Vocabulary(model_path, pieces, tuple(map(model.get_score, range(len(model)))), first, first + 256)


class PieceCoder:
    """Encodes and decodes texts with a :class:`Vocabulary`; keeps the units it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        first = vocabulary.first_piece
        self.ids = {piece: i for i, piece in enumerate(vocabulary.pieces) if i >= first}
        self.bytes = [bytes([i - vocabulary.first_byte]) if vocabulary.first_byte <= i < first else p.encode() for i, p in enumerate(vocabulary.pieces)]
        self.joined = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.sizes = np.array([len(b) for b in self.bytes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.searched = np.array([self.bytes[i] for i in self.ids.values()])
        self.searched_after = np.char.add(self.searched, b"\xff")
        self.searched_ids = np.array(list(self.ids.values()), np.int32)
        self.lengths = np.array([len(self.bytes[i]) for i in self.ids.values()], np.int32)
        newline = "" if any("\n" in piece for piece in self.ids) else "\n"
        mixed = re.compile(rf"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}]", re.DOTALL)
        kinds = [rf"^{SPACE}{newline}"] if any(map(mixed.search, self.ids)) else [LETTERS, rf"^{LETTERS}{SPACE}{newline}"]
        words = "|".join(f"{SPACE}*[{kind}]+" for kind in kinds)
        self.units = re.compile(rf"{words}|{SPACE}+" + (r"|\n" if newline else "")).findall
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.pairs = np.full(_CACHED_PAIRS, -1)
        self.pairs_stay = np.zeros(_CACHED_PAIRS, bool)
        self.costs = {piece: -vocabulary.scores[i] for piece, i in self.ids.items()}
        self.histories: dict[int, tuple[list[float], list[str], list[str]] | None] = {}

    def history(self, piece: int) -> tuple[list[float], list[str], list[str]] | None:
        """How merging builds a piece up from its characters: best score first, leftmost among equals.

        Gives the cost of each next merge (infinite at the end), and the first and the last part
        before it; None if merging does not lead to the piece.
        """
        if piece not in self.histories:
            parts, merges, firsts, lasts = list(self.vocabulary.pieces[piece]), [], [], []
            while True:
                firsts.append(parts[0])
                lasts.append(parts[-1])
                costs = [self.costs.get(a + b, math.inf) for a, b in zip(parts, parts[1:], strict=False)]
                merges.append(min(costs, default=math.inf))
                if merges[-1] == math.inf:
                    break
                k = costs.index(merges[-1])
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self.histories[piece] = (merges, firsts, lasts) if len(parts) == 1 else None
        return self.histories[piece]

    def stays(self, before: int, piece: int) -> bool:
        """Whether two neighbouring pieces (-1: the start of a unit) are what merging makes of them.

        Both are built up side by side, always by the cheapest merge.  They stay apart if no
        merge across their boundary ever comes first.
        """
        unknown = len(self.vocabulary.pieces)
        if unknown in (before, piece):
            return True  # a character outside the vocabulary never merges
        right = self.history(piece)
        if before < 0 or right is None:
            return right is not None
        left = self.history(before)
        if left is None:
            return False
        (left_costs, _, ends), (right_costs, starts, _) = left, right
        i = j = 0
        while True:
            across, a, b = self.costs.get(ends[i] + starts[j], math.inf), left_costs[i], right_costs[j]
            if across < a and across <= b:
                return False
            if a <= b:
                if a == math.inf:
                    return True
                i += 1
            else:
                j += 1

    def all_stay(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """:meth:`stays` for many pairs; those judged lately are remembered, each in a place of its own."""
        width = len(self.vocabulary.pieces) + 1
        pairs = (before + 1) * width + pieces
        places = pairs * 0x9E3779B1 % (1 << 32) * _CACHED_PAIRS >> 32
        result = self.pairs_stay[places]
        new = np.flatnonzero(self.pairs[places] != pairs)
        if len(new):
            judged, which = np.unique(pairs[new], return_inverse=True)
            stay = np.array([self.stays(pair // width - 1, pair % width) for pair in judged.tolist()])
            result[new] = stay[which]
            free, first = np.unique(judged * 0x9E3779B1 % (1 << 32) * _CACHED_PAIRS >> 32, return_index=True)
            self.pairs[free], self.pairs_stay[free] = judged[first], stay[first]
        return result

    def split(self, text: str) -> list[str]:
        """The units of a text; long ones are cut between characters that no piece holds side by side."""
        units = self.units(SPACE + text.replace(" ", SPACE)) if text else []
        if len(text) < _LONG_UNIT or max(map(len, units)) < _LONG_UNIT:
            return units
        parts = []
        for unit in units:
            start = 0
            if len(unit) >= _LONG_UNIT:
                for i in range(1, len(unit)):
                    if i - start >= _LONG_UNIT // 2 and unit[i - 1 : i + 1] not in self.neighbours:
                        parts.append(unit[start:i])
                        start = i
            parts.append(unit[start:])
        return parts

    def learn(self, units: list[str]) -> None:
        """Encode distinct units, in portions of joined text."""
        portion, size = [], 0
        for unit in units:
            portion.append(unit)
            size += len(unit) + 1
            if size >= _PORTION_BYTES:
                self._match(portion)
                portion, size = [], 0
        if portion:
            self._match(portion)

    def _edges(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The edges of the joined texts, one for every occurrence of a piece.

        Gives the start, the end and the piece of each, sorted by position, longest first, and for
        every position the number of its first edge.
        """
        lengths = np.array([len(t) + 1 for t in texts])
        data = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)
        order = suffix_order(data, np.repeat(np.cumsum(lengths) - 1, lengths), int(self.lengths.max()))
        width = int(self.lengths.max()) + 1
        padded = np.concatenate((data, np.zeros(width, np.uint8)))
        prefixes = np.lib.stride_tricks.sliding_window_view(padded, width)[order].reshape(-1).view(f"S{width}")
        low = np.searchsorted(prefixes, self.searched)
        high = np.searchsorted(prefixes, self.searched_after)
        counts = high - low
        places = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        del prefixes
        start = order[places].astype(np.int32)
        length, piece = np.repeat(self.lengths, counts), np.repeat(self.searched_ids, counts)

        # Characters outside the vocabulary are edges too, with the next free id.
        character = np.where(data < 0xC0, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
        unknown = (data & 0xC0) != 0x80
        unknown[np.cumsum(lengths) - 1] = False
        unknown[start[length == character[start]]] = False
        first = np.flatnonzero(unknown).astype(np.int32)
        start, length = np.concatenate((start, first)), np.concatenate((length, character[first].astype(np.int32)))
        piece = np.concatenate((piece, np.full(len(first), len(self.vocabulary.pieces), np.int32)))
        by = np.argsort(start.astype(np.int64) * width - length)
        start = start[by]
        firsts = np.concatenate(([0], np.cumsum(np.bincount(start, minlength=len(data)))))
        return start, start + length[by], piece[by], firsts

    def _match(self, units: list[str]) -> None:
        """Relax the edges of all units side by side, each from its start on, longest first.

        Only one sequence of pieces leads to a position.  A unit turns back from a position where no
        edge goes on, and never tries it again.  The last few units, the longest, go on alone.
        """
        texts = [unit.encode("utf-8", "surrogatepass") for unit in units]
        starts, ends, pieces, firsts = self._edges(texts)
        sizes = np.array([len(text) for text in texts])
        stops = np.cumsum(sizes + 1) - 1
        offsets = stops - sizes
        taken, dead = np.zeros(len(ends), bool), np.zeros(len(firsts), bool)
        entry = np.full(len(firsts), -1)  # the edge that leads to a position
        piece_before = np.full(len(firsts), -1)
        unit, at, edge = np.arange(len(texts)), offsets.copy(), firsts[offsets]
        while len(unit) > _FEW_UNITS:
            spent = edge == firsts[at + 1]
            goes = np.flatnonzero(~spent)
            goes = goes[~dead[ends[edge[goes]]]]
            goes = goes[self.all_stay(piece_before[at[goes]], pieces[edge[goes]])]
            chosen, back = edge[goes], entry[at[spent]]
            dead[at[spent]] = True
            taken[chosen], taken[back] = True, False
            edge = edge + 1
            at[goes], at[spent] = ends[chosen], starts[back]
            entry[at[goes]], piece_before[at[goes]] = chosen, pieces[chosen]
            edge[goes], edge[spent] = firsts[at[goes]], back + 1
            on = at < stops[unit]
            unit, at, edge = unit[on], at[on], edge[on]
        for i in unit.tolist():
            low, high = firsts[offsets[i]], firsts[stops[i]]
            taken[low:high] = False
            taken[low + self._path(sizes[i], ends[low:high] - offsets[i], pieces[low:high], firsts[offsets[i] : stops[i] + 1] - low)] = True

        path = np.flatnonzero(taken)
        ids, starts = pieces[path], starts[path]
        unknown = ids == len(self.vocabulary.pieces)
        if unknown.any():  # these are written as their bytes
            count = np.where(unknown, ends[path] - starts, 1)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            ids, starts, unknown = (np.repeat(x, count) for x in (ids, starts, unknown))
            data = np.frombuffer(b"\0".join(texts), np.uint8)
            ids[unknown] = self.vocabulary.first_byte + data[(starts + within)[unknown]].astype(int)
        packed = ids.astype("<i4").tobytes()
        cuts = (4 * np.searchsorted(starts, np.append(offsets, stops[-1]))).tolist()
        self.known.update((text, packed[a:b]) for text, a, b in zip(units, cuts, cuts[1:], strict=False))
        self.known_bytes += len(packed) + int(sizes.sum()) + 250 * len(units)

    def _path(self, stop: int, ends: np.ndarray, pieces: np.ndarray, firsts: np.ndarray) -> list[int]:
        """The edges that lead through one unit, found as in :meth:`_match`."""
        stays = lru_cache(_CACHED_PAIRS // 16)(self.stays)
        ends, pieces, firsts = ends.tolist(), pieces.tolist(), firsts.tolist()
        at, before, edge, path, dead = 0, -1, 0, [], set()
        while at < stop:
            last = firsts[at + 1]
            while edge < last and (ends[edge] in dead or not stays(before, pieces[edge])):
                edge += 1
            if edge < last:
                path.append(edge)
                at, before = ends[edge], pieces[edge]
                edge = firsts[at]
            else:
                dead.add(at)
                edge = path.pop() + 1
                at, before = (ends[path[-1]], pieces[path[-1]]) if path else (0, -1)
        return path

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        result = []
        for at in range(0, len(texts), _TEXTS):
            split = [self.split(text) for text in texts[at : at + _TEXTS]]
            if self.known_bytes > _CACHED_BYTES:
                self.known.clear()
                self.known_bytes = 0
            self.learn(list(set().union(*split).difference(self.known)))
            result += [np.frombuffer(b"".join(map(self.known.__getitem__, units)), "<i4") for units in split]
        return result

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; the white space put before every text is taken off again."""
        return self.decode_all([ids])[0]

    def decode_all(self, texts: list[np.ndarray]) -> list[str]:
        """The text of each array of ids."""
        result = []
        for at in range(0, len(texts), _TEXTS):
            part = texts[at : at + _TEXTS]
            ids = np.concatenate(part)
            sizes = self.sizes[ids]
            stops = np.cumsum(sizes)
            # Where each byte of the texts stands among the joined bytes of all pieces.
            places = np.repeat(self.starts[ids] - (stops - sizes), sizes) + np.arange(sizes.sum())
            joined = self.joined[places].tobytes()
            ends = np.concatenate(([0], stops))[np.cumsum([0, *map(len, part)])].tolist()
            for start, end in zip(ends[:-1], ends[1:], strict=True):
                result.append(joined[start:end].decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" "))
        return result


_coders: dict[str, PieceCoder] = {}


def coder(vocabulary: Vocabulary) -> PieceCoder:
    """This process's coder for a vocabulary."""
    if vocabulary.name not in _coders:
        _coders[vocabulary.name] = PieceCoder(vocabulary)
    return _coders[vocabulary.name]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the ids of each whole ``text``, and whether they decode to the text again.

    Adds ``ids`` and ``round_trip``.  A null text has no ids, like an empty one.  The vocabulary
    reads the character U+2581 as a space, so a text that holds it comes back with spaces there.
    """
    python_ready(docs.sparkSession)

    @F.pandas_udf("ids array<int>, round_trip boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = coder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):  # results leave in small batches, for little memory
                texts = batch[at : at + _TEXTS].fillna("").tolist()
                ids = own.encode(texts)
                same = [decoded == text.replace(SPACE, " ") for decoded, text in zip(own.decode_all(ids), texts, strict=True)]
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "round_trip": same})

    columns = [c for c in docs.columns if c not in ("ids", "round_trip")]
    return docs.select(*columns, encoded("text").alias("_encoded")).select(*columns, "_encoded.*")


def decoder(vocabulary: Vocabulary) -> Callable:
    """A function of Columns from ids to their text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(coder(vocabulary).decode_all(ids.tolist()), dtype=object)

    return text


def encoded_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of all ``documents``: ``doc_id, n_ids, ids, round_trip``."""
    vocabulary = read_vocabulary(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    docs = encode_documents(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip")
