"""Packing tokenised documents into training sequences along a space-filling curve.

Each document's tokens are projected to a point in three dimensions, and its
place on a Hilbert curve through that space orders the corpus, so that alike
documents lie close together. Runs of neighbouring documents are then packed
into sequences of fixed length with little padding.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import stored
from rosterlens.llm.text import batches, mix, only_model, salt

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: Neighbouring pieces that are packed together.
WINDOW_PIECES = 2048

DIMENSIONS, BITS = 3, 10
_CACHED_WORDS, _CACHED_CHARS = 200_000, 48


#: A word of Latin letters in lower case with any punctuation after it.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(rest)}


class WordTokenizer(dict):
    """A lower-casing byte-level tokenizer whose tokens never cross white space; remembers the ids of words.

    Plain words go straight to the vocabulary's merges, everything else through
    the whole tokenizer; the ids are the same.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merged = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        if (ids := self.parts.get(part)) is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            tokens = [t.id for t in self.merged(letters)]
            ids = self.parts[part] = struct.pack(f"<{len(tokens)}I", *tokens)
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(word) > _CACHED_CHARS:
            return self._whole(word)
        plain = _PLAIN.fullmatch(word.lower())
        ids = self[word] = self._part(plain[1]) + self._part(plain[2]) if plain else self._whole(word)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if len(self) > _CACHED_WORDS:
            self.clear()
            self.parts = {"": b""}
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # they split words in Python but not in the tokenizer
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.split()))


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of integer coordinates below ``2**bits``."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:  # undo the rotations and reflections of each level, coarsest first
        low = bit - 1
        for i in range(n):
            flip = (x[i] & bit) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
        bit >>= 1
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            place = (place << 1) | ((x[i] >> level) & 1)
    return place


@cache
def _directions(size: int) -> np.ndarray:
    """A random direction for each token id."""
    draws = mix(np.arange(size * DIMENSIONS, dtype=np.uint64) * salt(1) + salt(2)) >> np.uint64(11)
    return (draws.astype(np.float64) * 2.0**-53 - 0.5).reshape(size, DIMENSIONS) * np.sqrt(12)


def curve_places(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The curve place of each document in a run of token ids; no document is empty."""
    span = np.diff(np.append(starts, len(ids)))
    point = np.add.reduceat(_directions(1 << 16)[ids & 0xFFFF], starts) / np.sqrt(span)[:, None]
    cells = ((1 / (1 + np.exp(-1.7 * point))) * 2**BITS).astype(np.int64)  # close to the normal distribution function
    return hilbert_index(np.clip(cells, 0, 2**BITS - 1))


def _pieces(tokenizer_path: str):
    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        tokenizer = only_model(WordTokenizer, tokenizer_path)
        for frame in batches(frames):
            encoded = [tokenizer.encode(text) + end for text in frame["text"]]
            tokens = np.array([len(ids) // 4 for ids in encoded])
            places = curve_places(np.frombuffer(b"".join(encoded), "<u4"), np.cumsum(tokens) - tokens)
            rows = [
                (doc, place, n, start, ids[4 * start : 4 * (start + SEQUENCE_TOKENS)])
                for doc, place, n, ids in zip(frame["id"], places, tokens, encoded)
                for start in range(0, n, SEQUENCE_TOKENS)
            ]
            yield pd.DataFrame(rows, columns=["id", "place", "doc_tokens", "start", "ids"]).astype({"id": frame["id"].dtype})

    return cut


def fill(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put items into as few bins as best fit in decreasing order gives; returns the items of each bin."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(room, (sizes[item], -1))
        if at == len(room):
            left, target = capacity, len(bins)
            bins.append([])
        else:
            left, target = room.pop(at)
        bins[target].append(item)
        insort(room, (left - sizes[item], target))
    return bins


def _windows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), WINDOW_PIECES):
            yield frame.iloc[start : start + WINDOW_PIECES]


def close_gaps(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Fill the gaps of badly filled bins from the emptiest ones, cutting items where they do not fit.

    Returns the parts of each bin as item, start in the item and length. All
    bins but the last are filled to 31/32 at least.
    """
    closed = []
    rest = deque(sorted(([(i, 0, sizes[i]) for i in sorted(items)] for items in bins), key=lambda parts: -sum(p[2] for p in parts)))
    while rest:
        parts = rest.popleft()
        gap = capacity - sum(length for *_, length in parts)
        while rest and gap > capacity // 32:
            item, start, length = rest[-1].pop()
            taken = min(length, gap)
            parts.append((item, start, taken))
            gap -= taken
            if taken < length:
                rest[-1].append((item, start + taken, length - taken))
            if not rest[-1]:
                rest.pop()
        closed.append(parts)
    return closed


def _sequences(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack the pieces of one stretch of the curve, window by window; a last badly filled sequence waits for the next window."""
    made = TaskContext.get().partitionId() << 40
    waiting = pd.DataFrame()
    for frame in chain(_windows(frames), [None]):
        pieces = waiting if frame is None else pd.concat([waiting, frame], ignore_index=True)
        if not len(pieces):
            continue
        ids, starts = list(pieces["ids"]), pieces["start"].to_numpy()
        closed = close_gaps(fill(sizes := [len(x) // 4 for x in ids], SEQUENCE_TOKENS), sizes, SEQUENCE_TOKENS)
        left = closed.pop() if frame is not None else []
        parts = [(made + k, *part) for k, sequence in enumerate(closed) for part in sorted(sequence)]
        made += len(closed)

        def cut(chosen: list[tuple[int, int, int]]) -> pd.DataFrame:
            rows = pieces.iloc[[i for i, *_ in chosen]]
            return rows.assign(start=[starts[i] + s for i, s, _ in chosen], ids=[ids[i][4 * s : 4 * (s + n)] for i, s, n in chosen])

        waiting = cut(sorted(left))
        if not parts:
            continue
        packed = cut([part for _, *part in parts]).assign(sequence_id=[k for k, *_ in parts], length=[n for *_, n in parts])
        packed["offset"] = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
        yield packed[["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]]


def pack_documents(
    documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``SEQUENCE_TOKENS``.

    Returns one row per piece: ``id_column``, ``start`` (tokens of the document
    before the piece), ``length``, ``ids`` (little-endian 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the sequence,
    gapless from 0). Every document ends with the id ``END_OF_DOCUMENT``; a null
    or empty text is that id alone. Documents longer than a sequence are cut
    at its multiples; other cuts are made only to fill a sequence that whole
    pieces leave more than 1/32 empty, so each stretch of the curve has one
    badly filled sequence at most. Each input row is packed on its
    own, repeated rows included; other columns are ignored.

    ``tokenizer_path`` names a tokenizer file that every executor can read and
    whose tokens do not cross white space.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    cut = rows.mapInPandas(_pieces(tokenizer_path), f"id {kind}, place long, doc_tokens long, start long, ids binary")
    pieces = stored(cut, "token-pieces")
    stretches = pieces.repartitionByRange("place", "id", "start").sortWithinPartitions("place", "id", "start")
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return stretches.select("id", "start", "doc_tokens", "ids").mapInPandas(_sequences, schema).withColumnRenamed("id", id_column)
