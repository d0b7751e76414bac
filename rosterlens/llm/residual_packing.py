"""Packing whole documents into as few fixed-length training sequences as possible.

Documents stay whole unless they are longer than a sequence. Every partition
packs its own pieces by best fit and keeps the sequences that come out nearly
full. The pieces of all others are merged, eight partitions into one, and
packed again, round after round up the tree, so that a piece finds its partner
wherever in the corpus it lies.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import stored
from rosterlens.llm.text import batches

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Partitions whose leftover pieces are merged for the next round.
MERGED = 8
#: Pieces that one task packs together; with their ids they fill about 64 MB at most.
WINDOW_PIECES = 16_384
#: A sequence with at most this share of padding is done before the last round.
NEARLY_FULL = 1 / 256

#: How the vocabulary's training text was split into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TEXT_END = "<|endoftext|>"


@cache
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    name = os.path.basename(ranks_path)
    return tiktoken.Encoding(name, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={_TEXT_END: len(ranks)})


def token_pieces(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole documents and cut those that are longer than a sequence.

    Returns one row per piece: ``id_column``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length`` and ``ids`` (little-endian
    32-bit token ids). Every document ends with the id ``END_OF_DOCUMENT``; a
    null or empty text is that id alone. All pieces of a cut document are as
    long as a sequence but the first, which takes the remainder. Repeated rows
    give pieces of their own; other columns are ignored. ``ranks_path`` names
    a byte-level vocabulary (a line per token: base64 text and rank) that
    every executor can read.
    """

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks_path)
        for frame in batches(frames):
            rows = []
            for doc, text in zip(frame["id"], frame["text"]):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                first = (len(ids) - 1) % SEQUENCE_TOKENS + 1
                edges = [0, *range(first, len(ids) + 1, SEQUENCE_TOKENS)]
                rows += [(doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"]).astype({"id": frame["id"].dtype})

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_column)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still has room for it."""
    order = np.argsort(-lengths, kind="stable")
    bins, made = np.empty(len(lengths), np.int64), 0
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r more
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, made
            made += 1
        bins[item] = target
        with_room[room - length].append(target)
        rooms |= 1 << (room - length)
    return bins


def _windows(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gather frames into windows of up to ``WINDOW_PIECES`` rows."""
    waiting, rows = [], 0
    for frame in frames:
        for start in range(0, len(frame), WINDOW_PIECES):
            part = frame.iloc[start : start + WINDOW_PIECES]
            if rows + len(part) > WINDOW_PIECES:
                yield pd.concat(waiting, ignore_index=True)
                waiting, rows = [], 0
            waiting.append(part)
            rows += len(part)
    if rows:
        yield pd.concat(waiting, ignore_index=True)


def _pack(turn: int, capacity: int, last: bool):
    """Best fit within each window; pieces in sequences that are not nearly full get the number -1, but not in the last round."""

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = (turn << 56) | (TaskContext.get().partitionId() << 32)
        for window in _windows(frames):
            lengths = window["length"].to_numpy()
            bins = best_fit(lengths, capacity)
            order = np.argsort(bins, kind="stable")
            window, lengths, bins = window.iloc[order], lengths[order], bins[order]
            filled = np.bincount(bins, lengths).astype(np.int64)
            done = last | (filled >= capacity - capacity * NEARLY_FULL)
            before = np.cumsum(filled) - filled
            offset = np.cumsum(lengths) - lengths - before[bins]
            yield window.assign(sequence_id=np.where(done[bins], made + bins, -1), offset=offset)
            made += len(filled)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put pieces into as few sequences of ``capacity`` as repeated best fit gives; none is cut.

    Adds ``sequence_id`` and ``offset`` (place in the sequence, gapless from
    0) to every row; columns of these names are replaced. ``length`` must lie
    between 1 and ``capacity``. An empty table gives no rows.

    Only pieces that found no nearly full sequence move on to the next round.
    Where they are too many for one task even then, as when most documents
    fill just over half a sequence, the last round packs them in many tasks,
    each with a fair mix of what is left, so no task grows with the corpus.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long", "offset long"])
    packed = [stored(pieces.mapInPandas(_pack(0, capacity, False), schema), "packed-pieces")]
    tasks, last = packed[0].select(F.spark_partition_id()).distinct().count(), False
    while not last:
        left = packed[-1].filter("sequence_id < 0")
        full = -(-left.count() // WINDOW_PIECES)
        if not full:
            break
        merged = max(-(-tasks // MERGED), full)
        last, tasks = merged == 1 or merged >= tasks, merged
        dealt = left.select(*pieces.columns).repartition(tasks)
        packed.append(stored(dealt.mapInPandas(_pack(len(packed), capacity, last), schema), "packed-pieces"))
    done = packed[0].filter("sequence_id >= 0")
    for later in packed[1:]:
        done = done.union(later.filter("sequence_id >= 0"))
    return done
