"""Whole texts as NumPy arrays: word and shingle hashes for a batch of documents at once."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

#: Characters handled at once; a longer text forms a batch of its own.
BATCH_CHARS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


_kept: tuple = (None, None)


def only_model(build: Callable, *args):
    """``build(*args)``, kept until this Python process needs another model.

    Spark reuses its Python workers for one operator after another; models of
    earlier ones would pile up in them.
    """
    global _kept
    if _kept[0] != (build.__qualname__, args):
        _kept = (None, None)  # free the old one first
        _kept = ((build.__qualname__, args), build(*args))
    return _kept[1]


def salt(k: int) -> np.uint64:
    """A constant that sets apart the ``k``-th use of one hash."""
    return np.uint64((k * 0x9E3779B97F4A7C15) % 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def batches(frames: Iterable[pd.DataFrame], column: str = "text", size: int = BATCH_CHARS) -> Iterator[pd.DataFrame]:
    """Cut frames into runs of rows with about ``size`` characters; null texts become empty."""
    for frame in frames:
        frame = frame.assign(**{column: frame[column].fillna("")}).reset_index(drop=True)
        run = np.cumsum(frame[column].str.len().to_numpy(np.int64)) // size
        edges = np.flatnonzero(np.diff(run)) + 1
        for start, end in zip([0, *edges], [*edges, len(frame)]):
            if end > start:
                yield frame.iloc[start:end].reset_index(drop=True)


def code_points(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by a line break, and where each text starts."""
    texts = list(texts)
    joined = "\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    starts = np.cumsum([0, *map(len, texts)])[: len(texts)] + np.arange(len(texts))
    return np.frombuffer(joined, "<u4"), starts.astype(np.int64)


@cache
def _letters() -> np.ndarray:
    """A random 64-bit value for every letter, mark or digit (one for both cases), 0 for other code points."""
    folded = np.zeros(0x110000, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] in "LMN":
            folded[code] = ord(char.lower()[0])
    return np.where(folded > 0, mix(folded * _BASE), np.uint64(0))


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for exponents below ``n``."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BATCH_CHARS + BATCH_CHARS // 4)
        steps = [np.full(size, b, np.uint64) for b in (_BASE, _BASE_INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s, dtype=np.uint64) for s in steps)
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """The words of a batch in text order: maximal runs of letters, marks and digits, case ignored."""

    hash: np.ndarray  # uint64
    start: np.ndarray  # position in the batch's code points
    end: np.ndarray
    first: np.ndarray  # for each text, the index of its first word; one more entry closes the last text

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(codes: np.ndarray, starts: np.ndarray) -> Words:
    """Find and hash the words in what ``code_points`` returned."""
    values = _letters()[codes]
    edges = np.flatnonzero(np.diff(values > 0, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    powers, inverse = _powers_to(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(values * powers[: len(codes)], out=total[1:])
    hashed = mix((total[end] - total[begin]) * inverse[begin])
    return Words(hashed, begin, end, np.append(np.searchsorted(begin, starts), len(begin)))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each one's text.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    text, n = found.text, len(found.hash)
    hashed, full = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(min(size, n)):
        same = text[k:] == text[: n - k]
        hashed[: n - k] += np.where(same, mix(found.hash[k:] + salt(k + 1)), np.uint64(0))
        if k == size - 1:
            full[: n - k] = same
    count = np.diff(found.first)
    short = found.first[:-1][(count > 0) & (count < size)]
    full[short] = True
    return mix(hashed[full]), text[full]


def counted(hashed: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs with their counts, ordered by text; hashes keep their top 40 bits."""
    keys, counts = np.unique((text.astype(np.uint64) << np.uint64(40)) | (hashed >> np.uint64(24)), return_counts=True)
    return keys & np.uint64(2**40 - 1), (keys >> np.uint64(40)).astype(np.int64), counts
