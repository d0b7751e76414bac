"""Sampled segmentation of texts into the pieces of a SentencePiece vocabulary, and lossless decoding.

A text has many segmentations. Forward filtering sums the weight of all ways
to reach each position of the piece lattice; backward sampling then draws one
segmentation from its exact distribution. The draws are seeded by the row's
key, so a rerun gives the same pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import bound_batches
from rosterlens.llm.text import batches, mix, salt

#: No piece reaches over a line break, or over a blank that follows another character.
_UNIT = re.compile(r"\n| *[^ \n]+| +")
#: Characters of units whose lattices are kept for the next batch, about 60 MB.
_KEPT_NODES = 500_000
#: Characters segmented at once; a longer text forms a batch of its own.
_BATCH_CHARS = 60_000


class PieceTexts:
    """The bytes that each piece stands for."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        values = [b""] * model.vocab_size()
        for b, piece in enumerate(self.byte):
            values[piece] = bytes([b])
        pieces = [k for k in range(len(values)) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
        for k in pieces:
            values[k] = model.id_to_piece(k).replace("▁", " ").encode()
        #: Pieces of text from the first merge to the last.
        self.ranked = [(values[k].decode(), k) for k in sorted(pieces, key=lambda k: (-model.get_score(k), k))]
        self.length = np.array([len(v) for v in values])
        self.start = np.cumsum(self.length) - self.length
        self.letters = np.frombuffer(b"".join(values), np.uint8)

    def decode(self, pieces: np.ndarray) -> str:
        size = self.length[pieces]
        shift = self.start[pieces] - (np.cumsum(size) - size)
        return self.letters[np.arange(size.sum()) + np.repeat(shift, size)].tobytes().decode()[1:]


class PieceLattice:
    """Samples segmentations; the lattices of the units of text seen last are kept.

    A node stands for each character of a unit. Its row in ``shares`` holds the
    cumulative chances that the piece ending there has 1, 2, ... characters,
    and its row in ``ends`` those pieces.
    """

    def __init__(self, model_path: str, sharpness: float):
        texts = PieceTexts(model_path)
        self.byte = texts.byte
        total = sum(1 / (rank + 1) for rank in range(len(texts.ranked)))
        # Merge scores only rank the pieces, so a piece's weight falls with its rank (Zipf's law).
        self.pieces = {text: (k, (total * (rank + 1)) ** -sharpness) for rank, (text, k) in enumerate(texts.ranked)}
        self.rare = (total * len(self.pieces)) ** -sharpness
        self._grow_tree()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.nodes = 0
        self.shares, self.ends = np.zeros((0, self.longest), np.float32), np.zeros((0, self.longest), np.int32)

    def _spread(self, keys: list[int], below: list[int]) -> None:
        """Put the tree's edges into a hash table; an edge whose place is taken moves on to the next free one."""
        self.bits = len(keys).bit_length() + 2
        self.edges, self.below = np.full(2**self.bits, -1), np.zeros(2**self.bits, np.int32)
        self.moves = 0
        places = self._place(np.array(keys))
        for key, target, place in zip(keys, below, places.tolist()):
            moves = 0
            while self.edges[place] >= 0:
                place, moves = (place + 1) % len(self.edges), moves + 1
            self.edges[place], self.below[place] = key, target
            self.moves = max(self.moves, moves)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * salt(1)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, node: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The node below each node for a code point, 0 if there is none."""
        keys = (node.astype(np.int64) << 21) | codes
        place = self._place(keys)
        edge = self.edges[place]
        below = np.where(edge == keys, self.below[place], 0)
        crowded, moved = np.flatnonzero((edge != keys) & (edge >= 0)), 0
        while len(crowded) and moved < self.moves:
            moved += 1
            place = (self._place(keys[crowded]) + moved) % len(self.edges)
            edge = self.edges[place]
            hit = edge == keys[crowded]
            below[crowded[hit]] = self.below[place[hit]]
            crowded = crowded[~hit & (edge >= 0)]
        return below

    def _grow_tree(self) -> None:
        """The pieces as a prefix tree, whose edges lead from a node and a code point to the node below."""
        tree: dict[tuple[int, int], int] = {}
        piece, weight = [-1], [0.0]
        for text, (k, w) in self.pieces.items():
            node = 0
            for char in text:
                if (node, ord(char)) not in tree:
                    tree[node, ord(char)] = len(piece)
                    piece.append(-1)
                    weight.append(0.0)
                node = tree[node, ord(char)]
            piece[node], weight[node] = k, w
        self._spread([(node << 21) | code for node, code in tree], list(tree.values()))
        self.piece, self.weight = np.array(piece, np.int32), np.array(weight, np.float32)
        self.roots = np.zeros(0x110000, np.int32)  # where each code point leads from the root, 0 if nowhere
        for (node, code), below in tree.items():
            if node == 0:
                self.roots[code] = below
        self.longest = -(-max(map(len, self.pieces)) // 8) * 8  # in eights, for counting

    def _add(self, new: set[str]) -> None:
        """Forward filtering for new units, all in step from their first character on."""
        units = sorted(new, key=len, reverse=True)  # so that those still going on come first
        size = np.fromiter(map(len, units), np.int64, len(units))
        first = np.cumsum(size) - size
        codes = np.frombuffer("".join(units).encode("utf-32-le"), "<u4")
        n = len(codes)
        if self.nodes + n > len(self.shares):
            room = max(_KEPT_NODES, self.nodes + n)
            tables = [np.empty((room, self.longest), t.dtype) for t in (self.shares, self.ends)]
            for new, old in zip(tables, (self.shares, self.ends)):
                new[: self.nodes] = old[: self.nodes]
            self.shares, self.ends = tables
        shares, ends = (t[self.nodes : self.nodes + n] for t in (self.shares, self.ends))
        weights = np.zeros((n, self.longest), np.float32)
        node = self.roots[codes]
        other = np.flatnonzero(node == 0)  # characters outside the vocabulary are spelled in bytes later
        ends[other, 0], weights[other, 0] = -1 - codes[other].astype(np.int32), self.rare
        at = np.flatnonzero(node)  # where the pieces that are being read have come to
        node, left = node[at], np.repeat(first + size, size)[at] - at - 1
        for k in range(self.longest):
            piece = self.piece[node]
            whole = np.flatnonzero(piece >= 0)
            ends[at[whole], k], weights[at[whole], k] = piece[whole], self.weight[node[whole]]
            going = np.flatnonzero(left > k)
            at, node, left = at[going] + 1, node[going], left[going]
            node = self._next(node, codes[at])
            found = np.flatnonzero(node)
            at, node, left = at[found], node[found], left[found]
        recent = np.zeros((len(units), self.longest))  # weights of the last nodes, latest first
        recent[:, 0] = 1
        active = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 1), side="right")
        for step, going in enumerate(active):
            at, back = first[:going] + step, min(step + 1, self.longest)  # no piece reaches over the unit's start
            ways = np.cumsum(recent[:going, :back] * weights[at, :back], axis=1)
            total = ways[:, -1:]
            shares[at, :back], shares[at, back:] = ways / total, 1
            recent[:going, 1 : back + 1] = recent[:going, : min(back, self.longest - 1)] / total  # only ratios matter
            recent[:going, 0] = 1
        self.known.update(zip(units, (self.nodes + first).tolist()))
        self.nodes += n

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Backward sampling: one segmentation of each text, all units of the batch in step."""
        units, count = [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            if text:
                own = _UNIT.findall(" " + text)  # a blank starts the first word, as it does all others
                units += own
                count[k] = len(own)
        if missing := set(units).difference(self.known):
            if self.nodes and self.nodes + sum(map(len, missing)) > _KEPT_NODES:
                self._forget()
                missing = set(units)
            self._add(missing)
        first = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        node = first + np.fromiter(map(len, units), np.int64, len(units)) - 1
        place = np.arange(len(node)) - np.repeat(np.cumsum(count) - count, count)
        seed = mix(np.repeat(seeds, count) + place.astype(np.uint64) * salt(1))
        drawn, unit, length = [], np.arange(len(node)), np.zeros(len(node), np.int64)
        while len(unit):
            seed = mix(seed + salt(2))
            chance = (seed >> np.uint64(40)).astype(np.float32) * np.float32(2.0**-24)
            passed = np.bitwise_count((self.shares[node] <= chance[:, None]).view(np.uint64))  # eight flags at once
            size = sum(passed.T).astype(np.int64)
            drawn.append((unit, self.ends[node, size]))
            length[unit] += 1
            node = node - size - 1
            going = node >= first[unit]
            unit, node, seed = unit[going], node[going], seed[going]
        ends = np.cumsum(length)
        ids = np.zeros(length.sum(), np.int32)
        for step, (unit, piece) in enumerate(drawn):
            ids[ends[unit] - 1 - step] = piece
        found = np.split(ids, np.append(0, ends)[np.cumsum(count)[:-1]]) if texts else []
        return [p if p.min(initial=0) >= 0 else self._spelled(p) for p in found]

    def _spelled(self, pieces: np.ndarray) -> np.ndarray:
        """Replace characters outside the vocabulary (negative numbers) by byte pieces."""
        parts, after = [], 0
        for at in np.flatnonzero(pieces < 0):
            parts += [pieces[after:at], self.byte[list(chr(-1 - pieces[at]).encode())]]
            after = at + 1
        return np.concatenate([*parts, pieces[after:]])


@cache
def _lattice(model_path: str, sharpness: float) -> PieceLattice:
    return PieceLattice(model_path, sharpness)


@cache
def _piece_texts(model_path: str) -> PieceTexts:
    return PieceTexts(model_path)


def sample_pieces(
    documents: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text", sharpness: float = 1.0
) -> DataFrame:
    """Segment every document's whole text into pieces drawn from the lattice.

    Returns ``id_column`` and ``pieces`` (an array of ids), one row per input
    row; equal texts under different keys get segmentations of their own.
    A higher ``sharpness`` favours frequent and therefore longer pieces.
    Characters outside the vocabulary are spelled in byte pieces, so
    ``decode_pieces`` restores the exact text. Null texts have null pieces,
    empty texts none; other columns are ignored. ``model_path`` names a
    SentencePiece model with byte pieces that every executor can read.
    """

    def encode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames, size=_BATCH_CHARS):
            pieces = _lattice(model_path, sharpness).sample(list(frame["text"]), frame["seed"].to_numpy().view(np.uint64))
            yield frame[["id"]].assign(pieces=[None if absent else p for p, absent in zip(pieces, frame["absent"])])

    bound_batches(documents.sparkSession)
    text = F.col(text_column)
    rows = documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column).alias("seed"), text.isNull().alias("absent"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"id {kind}, pieces array<int>").withColumnRenamed("id", id_column)


def decode_pieces(segmented: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Restore the texts of what ``sample_pieces`` returned: ``id_column``, ``pieces`` and ``text`` (null for null pieces)."""

    def decode(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = _piece_texts(model_path)
        for frame in frames:
            yield frame.assign(text=[None if p is None else texts.decode(p) for p in frame["pieces"]])

    bound_batches(segmented.sparkSession)
    rows = segmented.select(F.col(id_column).alias("id"), "pieces")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(decode, f"id {kind}, pieces array<int>, text string").withColumnRenamed("id", id_column)
