"""Removal of lines that an earlier document, or the same one, already has, up to one changed word.

Exact repeats go at any length. Longer lines are also compared as word sequences. Two lines are within one word of each
other exactly when they share a member of their deletion neighbourhoods: the
line itself and the line without one of its words. Equal members are found by
a join on their hashes, checked on the words, and the earliest line stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from rosterlens.llm.storage import dealt_anew, stored
from rosterlens.llm.text import Words, batches, code_points, mix, salt, words

#: In shorter lines one changed word changes too much: they go only when all their words are repeated.
MIN_WORDS = 6

#: Most words have one of these; lines without are looked at more closely.
_WORD_CHARACTER = re.compile(r"[^\W_]")

_STEP = 0xD1342543DE82EF95
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_ANCHORS = ["prefix", "suffix", "longer_prefix", "longer_suffix"]


class _Sequences:
    """Hashes of any run of words of a batch, in constant time for each run."""

    def __init__(self, found: Words):
        n = len(found.hash)
        up, down = np.full(n + 1, _STEP, np.uint64), np.full(n + 1, _STEP_INVERSE, np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
        self.total = np.append(np.uint64(0), np.cumsum(found.hash * self.up[:n], dtype=np.uint64))

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.down[start]

    def without(self, start: np.ndarray, end: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """The run from start to end with the word at ``left_out`` deleted."""
        after = self.run(left_out + 1, end) * self.up[left_out - start]
        return self.run(start, left_out) + after


def _lines(texts: Iterable[str]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch, and for each line with words its text, number, first word and end."""
    codes, starts = code_points(texts)
    found = words(codes, starts)
    breaks = np.flatnonzero(codes == 10)
    line = np.searchsorted(breaks, found.start)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    end = np.append(first[1:], len(line))[: len(first)]
    text = np.searchsorted(starts, found.start[first], side="right") - 1
    return found, text, line[first] - np.searchsorted(breaks, starts)[text], first, end


def _wordless_lines(texts: Iterable[str]) -> Iterator[tuple[int, int, str]]:
    """Text, number and visible characters of each line that has some but no word."""
    for text, lines in enumerate(texts):
        for number, line in enumerate(lines.split("\n")):
            if (marks := line.strip()) and not _WORD_CHARACTER.search(marks) and not len(words(*code_points([marks])).hash):
                yield text, number, marks


def _list_lines(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every line with its hash and its anchors: the hashed runs of words at its start and end.

    One changed word leaves the start or the end of a line as it is, so lines
    without a common anchor cannot be within one word. Anchors cover a power
    of two of words, at most half of the line, and also what they would cover
    if the line were one word shorter. Only lines of ``MIN_WORDS`` are marked
    as ``long`` and compared by anchors.
    """
    for frame in batches(frames):
        found, text, number, first, end = _lines(frame["text"])
        runs, size = _Sequences(found), end - first
        columns = {"id": frame["id"].to_numpy()[text], "row": frame["row"].to_numpy()[text], "number": number, "line": mix(runs.run(first, end)).view(np.int64), "long": size >= MIN_WORDS}
        for shorter, names in ((0, _ANCHORS[:2]), (1, _ANCHORS[2:])):
            cover = 2 ** np.floor(np.log2(np.maximum((size - shorter) // 2, 1))).astype(np.int64)
            columns[names[0]] = mix(runs.run(first, first + cover) + salt(1)).view(np.int64)
            columns[names[1]] = mix(runs.run(end - cover, end) + salt(2)).view(np.int64)
        yield pd.DataFrame(columns)
        if marks := list(_wordless_lines(frame["text"])):
            text, number, line = zip(*marks)
            text, line = np.array(text), pd.util.hash_array(np.array(line, object)).view(np.int64)
            rest = {"id": frame["id"].to_numpy()[text], "row": frame["row"].to_numpy()[text], "number": number, "line": line, "long": False}
            yield pd.DataFrame(rest | dict.fromkeys(_ANCHORS, 0))


def _neighbourhoods(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For the listed lines of each document, the hashes of their deletion neighbourhoods.

    ``replaced`` names the deleted word's place too, so that equal values mean
    one replaced word; a value in ``dropped`` equals the hash of a whole line
    that lacks just this word.
    """
    for frame in batches(frames):
        found, text, number, first, end = _lines(frame["text"])
        wanted = pd.MultiIndex.from_arrays(
            [np.repeat(np.arange(len(frame)), frame["numbers"].str.len()), np.concatenate([*frame["numbers"], []]).astype(np.int64)]
        )
        listed = pd.MultiIndex.from_arrays([text, number]).isin(wanted)
        text, number, first, end = text[listed], number[listed], first[listed], end[listed]
        runs, size = _Sequences(found), end - first
        owner = np.repeat(np.arange(len(first)), size)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        shorter = runs.without(first[owner], end[owner], first[owner] + place)
        replaced = mix(shorter + (place + 2).astype(np.uint64) * salt(3)).view(np.int64)
        dropped, whole = mix(shorter).view(np.int64), mix(runs.run(first, end)).view(np.int64)
        if len(first):
            edges = np.cumsum(size)[:-1]
            in_line = np.split(found.hash.view(np.int64)[first[owner] + place], edges)
            yield pd.DataFrame(
                {"line": whole, "words": in_line, "dropped": np.split(dropped, edges), "replaced": np.split(replaced, edges)}
            )


def within_one_word(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether one inserted, deleted or replaced word turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1:
        return False
    n = min(len(a), len(b))
    head = int(np.argmin(np.append(a[:n] == b[:n], False)))
    tail = int(np.argmin(np.append(a[::-1][:n] == b[::-1][:n], False)))
    return head + tail >= max(len(a), len(b)) - 1


@F.pandas_udf(BooleanType())
def _close(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([within_one_word(x, y) for x, y in zip(a, b)], dtype=bool)


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every line that repeats an earlier line or comes within one word of it.

    Returns the rows and columns of ``documents`` with the shortened text, and
    ``lines_dropped``. Lines are ordered by document id (null ids first) and place; of lines
    with the same words, and of lines within one word of each other, the
    earliest stays. A line also goes when the earlier line it resembles has
    gone itself. Case, spacing and punctuation are ignored in the comparison.
    Lines of fewer than ``MIN_WORDS`` words go only when all their words are
    the same, lines without words when all their characters are. Blank lines
    and null texts stay, and repeated rows count as one document and get the same result.
    """
    key = F.xxhash64(id_column, text_column)
    texts = documents.filter(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), key.alias("row"), F.col(text_column).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    anchors = ", ".join(f"{c} long" for c in _ANCHORS)
    lines = stored(texts.mapInPandas(_list_lines, f"id {id_type}, row long, number int, line long, long boolean, {anchors}"), "lines")

    anchored = lines.filter("long").select("line", F.explode(F.array_distinct(F.array(*_ANCHORS))).alias("anchor"))
    shared = anchored.groupBy("anchor").agg(F.min("line").alias("low"), F.max("line").alias("high")).filter("low < high")
    similar = anchored.join(dealt_anew(shared), "anchor", "left_semi").select("line").distinct()
    place = F.struct("id", "row", "number")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    firsts = firsts.join(similar.withColumn("similar", F.lit(True)), "line", "left")
    repeated = stored(firsts.filter("copies > 1 OR similar"), "repeated-lines")

    wanted = repeated.filter("similar").groupBy(F.col("first.row").alias("row"))
    wanted = wanted.agg(F.collect_set("first.number").alias("numbers"))
    near = texts.select("row", "text").join(wanted, "row").select("text", "numbers")
    near = stored(near.mapInPandas(_neighbourhoods, "line long, words array<long>, dropped array<long>, replaced array<long>"), "neighbourhoods")
    near = near.dropDuplicates(["line"])
    members = near.select("line", F.col("line").alias("member"), F.lit("whole").alias("role"))
    for role in ("dropped", "replaced"):
        members = members.union(near.select("line", F.explode(F.array_distinct(role)), F.lit(role)))
    met = members.groupBy("member").agg(F.count("*").alias("mates")).filter("mates > 1")
    members = members.join(dealt_anew(met.select("member")), "member", "left_semi").join(repeated.select("line", "first"), "line")
    members = stored(members.select("member", "role", F.struct("first", "line").alias("own")), "shared-members")
    groups = members.groupBy("member").agg(
        F.min(F.when(F.col("role") == "whole", F.col("own"))).alias("whole"),
        F.min(F.when(F.col("role") != "whole", F.col("own"))).alias("shortened"),
    )
    # A line with a word dropped meets whole lines; whole lines and lines with a word replaced meet shortened ones.
    partner = F.when(F.col("role") == "dropped", F.col("whole")).otherwise(F.col("shortened"))
    pairs = members.join(dealt_anew(groups), "member").select("own", partner.alias("partner"))
    pairs = pairs.filter("partner < own").select("own.line", F.col("partner.line").alias("earlier")).distinct()
    both = pairs.join(near.select("line", "words"), "line")
    both = both.join(near.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    gone = both.filter(_close("words", "earlier_words")).select("line").distinct().withColumn("gone", F.lit(True))
    decided = stored(repeated.join(gone, "line", "left").filter("copies > 1 OR gone").select("line", "first", "gone"), "line-decisions")

    drops = lines.select("line", "row", "number", place.alias("place")).join(decided, "line")
    drops = drops.filter("gone OR place <> first").groupBy("row").agg(F.collect_set("number").alias("numbers"))
    whole = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("document"), key.alias("row"))
    joined = whole.join(drops, "row", "left")
    text, numbers = F.col("document")[text_column], joined["numbers"]
    rest = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(numbers, i))
    columns = [F.col("document")[c].alias(c) for c in documents.columns if c not in (text_column, "lines_dropped")]
    shortened = F.when(numbers.isNull(), text).otherwise(F.array_join(rest, "\n"))
    result = joined.select(*columns, shortened.alias(text_column), F.when(numbers.isNull(), 0).otherwise(F.size(numbers)).alias("lines_dropped"))
    return result.select(*[c for c in documents.columns if c != "lines_dropped"], "lines_dropped")
