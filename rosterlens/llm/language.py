"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a bounded sample
of its text. A document is parsed into the longest phrases that occur in that
sample; a text in the same language needs fewer, longer phrases, so the
language with the lowest phrase count (weighted by the length of a pointer
into its sample) wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.text import batches, code_points, only_model

#: The labelled sample of a language: so many lines, of each so many characters at most.
SAMPLE_LINES, SAMPLE_CHARS = 200, 400
UNDETERMINED = "und"

#: Texts are parsed in blocks of this many symbols, all blocks of a batch in step.
_BLOCK = 256
_SYMBOLS = 128


@cache
def _letter_codes() -> np.ndarray:
    """The lower-case code point of every letter, 0 for other code points."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            codes[code] = ord(char.lower()[0])
    return codes


def _letters(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters in lower case with one 0 for each run after them, and the index of each one's text."""
    codes, starts = code_points(texts)
    letters = _letter_codes()[codes]
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
    keep = (letters > 0) | np.append(False, letters[:-1] > 0)
    return letters[keep], text[keep]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads exactly the substrings of ``symbols``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return moves


class CrossParser:
    """Phrase counts of texts against one sample per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        texts = [_letters([samples[x]])[0] for x in self.languages]
        common, counts = np.unique(np.concatenate([*texts, np.zeros(1, np.uint32)]), return_counts=True)
        alphabet = common[np.argsort(-counts, kind="stable")][: _SYMBOLS - 2]
        #: Symbol 0 pads, 1 stands for letters that no sample has.
        self.symbol = np.ones(0x110000, np.uint8)
        self.symbol[alphabet] = np.arange(2, len(alphabet) + 2)
        self.width = len(alphabet) + 2
        self.tables, self.starts, self.cost = [], [], []
        for text in texts:
            moves = suffix_automaton(self.symbol[text].tolist())
            table = np.full((len(moves) + 1, self.width), -1, np.int32)  # nothing leads on from the last state
            for state, targets in enumerate(moves):
                table[state, list(targets)] = list(targets.values())
            table[:, 1] = -1
            table = np.where(table < 0, -1, table * self.width).astype(np.int32)  # states are offsets of their rows
            self.tables.append(table.ravel())
            self.starts.append(np.where(table[0] < 0, len(moves) * self.width, table[0]).astype(np.int32))
            self.cost.append(np.log2(len(text) + 2))

    def phrases(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases for each text and language, and the number of letters in each text."""
        texts = list(texts)
        letters, text = _letters(texts)
        count = np.bincount(text, minlength=len(texts))
        place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        blocks = -(-count // _BLOCK)
        lane = (np.cumsum(blocks) - blocks)[text] + place // _BLOCK
        grid = np.zeros((_BLOCK, int(blocks.sum())), np.uint8)
        grid[place % _BLOCK, lane] = self.symbol[letters]
        owner = np.repeat(np.arange(len(texts)), blocks)
        longest = np.argsort(-np.bincount(lane, minlength=len(owner)), kind="stable")  # full lanes first
        grid, owner = grid[:, longest], owner[longest]
        active = (grid > 0).sum(axis=1)
        found = np.zeros((len(texts), len(self.tables)))
        for k, (table, starts) in enumerate(zip(self.tables, self.starts)):
            state, phrases = np.full(len(owner), len(table) - self.width, np.int32), np.zeros(len(owner))
            for row, n in zip(grid, active):
                if n == 0:
                    break
                ahead = table[state[:n] + row[:n]]
                ends = np.flatnonzero(ahead < 0)
                ahead[ends] = starts[row[ends]]
                phrases[ends] += 1
                state[:n] = ahead
            found[:, k] = np.bincount(owner, phrases, len(texts))
        return found, np.bincount(text, letters > 0, len(texts))


def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def language_samples(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang") -> dict[str, str]:
    """A bounded sample of lines for every language of ``labelled``, chosen by hash; null labels and texts are left out."""
    lines = labelled.select(F.col(lang_column).alias("lang"), F.explode(F.split(text_column, "\n")).alias("line"))
    lines = lines.filter("lang IS NOT NULL AND trim(line) <> ''").select("lang", F.left("line", F.lit(SAMPLE_CHARS)).alias("line"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("line"), "line")
    chosen = lines.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_LINES)
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place").collect():
        samples.setdefault(row["lang"], []).append(row["line"])
    return {lang: "\n".join(lines) for lang, lines in samples.items()}


def language_of(text: Column, samples: dict[str, str]) -> Column:
    """The predicted language of a text column, as a struct of ``lang_pred`` and ``score``."""
    frozen = tuple(sorted(samples.items()))

    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame({"lang_pred": pd.Series(dtype=object), "score": pd.Series(dtype=float)})]
        parser = only_model(_parser, frozen) if frozen else None
        for frame in batches([texts.to_frame("text")]):
            if parser is None:
                parts.append(frame[[]].assign(lang_pred=UNDETERMINED, score=0.0))
                continue
            phrases, letters = parser.phrases(frame["text"])
            weighted = phrases * (np.array(parser.cost) / np.mean(parser.cost))
            share = 1 / np.exp(weighted.min(axis=1, keepdims=True) - weighted).sum(axis=1)
            names = np.array(parser.languages, object)[weighted.argmin(axis=1)]
            known = letters > 0
            parts.append(frame[[]].assign(lang_pred=np.where(known, names, UNDETERMINED), score=np.where(known, share, 0.0)))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    return F.pandas_udf(predict, "lang_pred string, score double")(text)


def identify_languages(
    documents: DataFrame, samples: dict[str, str], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Predict the language of every document from its whole text.

    Returns ``id_column``, ``lang_pred`` and ``score``, one row per input row.
    ``score`` is the winner's share when every extra phrase makes a language e
    times less likely. Null texts and texts without a letter, and all texts
    when there are no samples, are undetermined (``und``, score 0); ties go to
    the language first in alphabetical order. Other columns are ignored.
    """
    found = documents.select(id_column, language_of(F.col(text_column), samples).alias("language"))
    return found.select(id_column, "language.lang_pred", "language.score")
