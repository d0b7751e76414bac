"""Document fingerprints that follow the edit distance of texts.

An Order MinHash fingerprint has one value per slot. Each slot orders the
text's word pairs, numbered by occurrence, by a hash of its own, takes the two
smallest, and hashes them in the order in which they stand in the text. Two
texts agree in a slot when they share those pairs and their order, so moved,
repeated and replaced passages all lower the likeness.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.text import batches, code_points, mix, salt, shingles, words

SLOTS = 64
PAIR_WORDS = 2

_PLACE = np.uint64(2**26 - 1)


def order_minhash(texts: Iterable[str]) -> np.ndarray:
    """Fingerprints of texts, one row of ``SLOTS`` 16-bit values each; texts without words share one fingerprint."""
    texts = list(texts)
    kmers, text = shingles(words(*code_points(texts)), PAIR_WORDS)
    values = np.zeros((len(texts), SLOTS), np.uint64)
    if len(kmers):
        order = np.argsort((text.astype(np.uint64) << np.uint64(40)) | (kmers >> np.uint64(24)), kind="stable")
        fresh = np.append(True, (np.diff(kmers[order]) != 0) | (np.diff(text[order]) != 0))
        run = np.arange(len(order)) - np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        numbered = np.empty_like(kmers)
        numbered[order] = mix(kmers[order] + run.astype(np.uint64) * salt(1))
        count = np.bincount(text, minlength=len(texts))
        has = np.flatnonzero(count)
        starts = (np.cumsum(count) - count)[has]
        place = (np.arange(len(text)) - np.repeat(starts, count[has])).astype(np.uint64) & _PLACE
        single = count[has] == 1
        rank = np.empty_like(numbered)
        for slot in range(SLOTS):
            np.multiply(numbered, mix(salt(slot + 7)[None]) | np.uint64(1), out=rank)
            np.bitwise_and(rank, ~_PLACE, out=rank)
            np.bitwise_or(rank, place, out=rank)
            first = starts + (np.minimum.reduceat(rank, starts) & _PLACE).astype(np.int64)
            rank[first] = np.uint64(2**64 - 1)
            second = starts + (np.minimum.reduceat(rank, starts) & _PLACE).astype(np.int64)
            second = np.where(single, first, second)
            early, late = kmers[np.minimum(first, second)], kmers[np.maximum(first, second)]
            values[has, slot] = mix(early * np.uint64(3) + mix(late + salt(slot + 1)))
    return (values >> np.uint64(48)).astype(">u2")


def as_text(fingerprints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal strings."""
    return [row.tobytes().hex() for row in fingerprints]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of slots in which the rows of ``a`` and ``b`` agree."""
    return (a == b).mean(axis=1)


def document_fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every document's whole text.

    Returns ``id_column`` and ``fingerprint`` (a hexadecimal string), one row
    per input row. A null text counts as empty; equal texts have equal
    fingerprints; other columns are ignored.
    """

    def fingerprint(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            yield frame[["id"]].assign(fingerprint=as_text(order_minhash(frame["text"])))

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(fingerprint, f"id {kind}, fingerprint string").withColumnRenamed("id", id_column)
