"""Near-duplicate documents by weighted minimum hashing of word shingles.

Every text becomes a multiset of five-word shingles. BagMinHash signatures
estimate the weighted Jaccard similarity of two multisets (shared occurrences
over all occurrences) without bias: each shingle runs Poisson processes over
its weight range, cut into doubling intervals, and every signature slot keeps
the earliest point that falls under the shingle's count. Texts that agree in a
band of slots are compared on their full multisets before they are linked.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.components import connected_components
from rosterlens.llm.storage import dealt_anew, stored
from rosterlens.llm.text import BATCH_CHARS, batches, code_points, counted, mix, salt, shingles, words
from rosterlens.llm.vector_duplicates import _smallest_reachable

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 4 slots find a pair at similarity 0.8 with probability 1 - 3e-6.
BANDS, BAND_SLOTS = 24, 4
#: Pairs in buckets of so many texts are listed one by one; larger buckets are compared block against block.
SMALL_BUCKET = 16
#: A block holds about so many texts and characters at most.
BLOCK_TEXTS, BLOCK_CHARS = 1024, 4_000_000

_STEP = np.uint64(0xD1342543DE82EF95)


def bag_signatures(keys: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """BagMinHash signatures of ``n_texts`` weighted sets, one row of ``slots`` 32-bit values per text.

    ``keys``, ``text`` and ``weight`` list the elements. Two texts agree in a
    slot with the probability of their weighted Jaccard similarity. A text
    without elements keeps the value of infinity in every slot.
    """
    earliest = np.full(n_texts * slots, np.inf)
    seeds, owners, tops, lows, spans = [], [], [], [], []
    low, span, level = 0, 1, 0
    while len(keys):  # weight intervals (0, 1], (1, 2], (2, 4], (4, 8], ...
        seeds.append(mix(keys + salt(level + 1)))
        owners.append(text)
        tops.append(weight)
        lows.append(np.full(len(keys), low))
        spans.append(np.full(len(keys), span))
        low, span, level = low + span, max(1, low + span), level + 1
        more = weight > low
        keys, text, weight = keys[more], text[more], weight[more]
    if not seeds:
        return earliest.astype(np.float32).view(np.uint32).reshape(n_texts, slots)
    seed, owner, top, low, span = (np.concatenate(x) for x in (seeds, owners, tops, lows, spans))
    time, done, block = np.zeros(len(seed)), 0, 1
    while len(seed):
        steps = np.arange(done + 1, done + block + 1, dtype=np.uint64)
        draw = mix(seed[:, None] + steps * _STEP)
        waits = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / span[:, None]
        points = time[:, None] + np.cumsum(waits, axis=1)
        draw = mix(draw)
        slot = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots)) >> np.uint64(32)
        place = low[:, None] + 1 + (((draw >> np.uint64(32)) * span[:, None].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        under = place <= top[:, None]
        np.minimum.at(earliest, (owner[:, None] * slots + slot.astype(np.int64))[under], points[under])
        latest = earliest.reshape(n_texts, slots).max(axis=1)
        time = points[:, -1]
        going = time < latest[owner]
        seed, owner, top, low, span, time = (x[going] for x in (seed, owner, top, low, span, time))
        done += block
        block = int(np.clip(20_000 // max(len(seed), 1), 1, 64))
    return earliest.astype(np.float32).view(np.uint32).reshape(n_texts, slots)


def _sketch(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in batches(frames):
        found = words(*code_points(frame["text"]))
        keys, text, weight = counted(*shingles(found, SHINGLE_WORDS))
        signature = bag_signatures(keys, text, weight, len(frame), BANDS * BAND_SLOTS).astype(np.uint64)
        bands = np.zeros((len(frame), BANDS), np.uint64)
        for k in range(BAND_SLOTS):
            bands = mix(bands + signature[:, k::BAND_SLOTS] + _STEP)
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        full = np.diff(found.first) > 0
        yield frame[["id", "text_key"]].assign(bands=[b if f else b[:0] for b, f in zip(bands, full)])


def _overlaps(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weighted Jaccard similarity of the two texts of each pair."""
    for frame in frames:
        run = np.cumsum(frame["text_a"].str.len().to_numpy() + frame["text_b"].str.len().to_numpy()) // BATCH_CHARS
        for _, part in frame.groupby(run):
            sides = []
            for side in ("text_a", "text_b"):
                keys, text, weight = counted(*shingles(words(*code_points(part[side])), SHINGLE_WORDS))
                sides.append(((text.astype(np.uint64) << np.uint64(40)) | keys, text, weight))
            (keys_a, text_a, weight_a), (keys_b, text_b, weight_b) = sides
            n = len(part)
            _, at_a, at_b = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
            both = np.bincount(text_a[at_a], np.minimum(weight_a[at_a], weight_b[at_b]), n)
            total = np.bincount(text_a, weight_a, n) + np.bincount(text_b, weight_b, n) - both
            yield part[["a", "b"]].assign(similarity=both / np.maximum(total, 1))


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Of the pairs ``a``, ``b``, those whose texts reach ``similarity``."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b")
    scored = both.select("a", "b", "text_a", "text_b").mapInPandas(_overlaps, "a long, b long, similarity double")
    return scored.filter(F.col("similarity") >= similarity).select("a", "b")


def _with_centres(waiting: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of each bucket beside its most central text, and the pairs of both that are in different classes."""
    centre = F.max_by(F.struct("id", "class"), F.struct("central", -F.col("id"))).alias("centre")
    led = waiting.join(dealt_anew(waiting.groupBy("bucket").agg(centre)), "bucket").filter("id <> centre.id")
    apart = led.filter("class <> centre.class")
    return led, apart.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"))


def _joined_so_far(links: DataFrame) -> DataFrame:
    """The smallest text within two links of each linked one; texts that share it are certainly in one class."""
    both = links.select(F.col("a").alias("id"), F.col("b").alias("near")).union(links.select(F.col("b"), F.col("a")))
    lowest = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("low"))
    further = both.join(dealt_anew(lowest.withColumnRenamed("id", "near")), "near")
    return further.groupBy("id").agg(F.min("low").alias("class"))


def _block_links(similarity: float):
    """Links that join the alike texts of two blocks; every pair is compared, on its full multisets."""

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        ids, classes, n = frame["id"].to_numpy(), frame["class"].to_numpy(), len(frame)
        elements, owners, done = [], [], 0
        for part in batches([frame]):
            keys, text, weight = counted(*shingles(words(*code_points(part["text"])), SHINGLE_WORDS))
            nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            elements.append((nth.astype(np.uint64) << np.uint64(40)) | np.repeat(keys, weight))  # the n-th occurrence of a shingle
            owners.append(np.repeat(text, weight) + done)
            done += len(part)
        owner = np.concatenate(owners)
        size = np.bincount(owner, minlength=n)
        _, element, holders = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
        common = holders > 1
        column, owner = (np.cumsum(common) - 1)[element], owner[common[element]]
        column = column[common[element]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        rows, others = (np.flatnonzero(frame["block"] == frame[side].iloc[0]) for side in ("low", "high"))
        both = np.zeros((len(rows), len(others)), np.float32)
        for start in range(0, int(common.sum()), 4096):
            low, high = np.searchsorted(column, [start, start + 4096])
            has = np.zeros((n, 4096), np.float32)
            has[owner[low:high], column[low:high] - start] = 1
            both += has[rows] @ has[others].T
        total = size[rows][:, None] + size[others] - both.astype(np.float64)
        a, b = np.nonzero((both / np.maximum(total, 1) >= similarity) & (classes[rows][:, None] != classes[others]))
        root = _smallest_reachable(ids, rows[a], others[b])
        return pd.DataFrame({"a": root, "b": ids})[root != ids]

    return link


def _remaining_links(waiting: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links from comparing all pairs that share a bucket and are in different classes."""
    members = F.struct(F.count("*"), F.sum(F.xxhash64("id").cast("decimal(38,0)")), F.sum(F.xxhash64("id", F.lit(1)).cast("decimal(38,0)")))
    sized = waiting.join(texts.select("id", F.char_length("text").alias("chars")), "id")
    sizes = sized.groupBy("bucket").agg(F.count("*").alias("mates"), F.sum("chars").alias("chars"), members.alias("members"))
    sizes = sizes.filter("mates > 1").groupBy("members").agg(F.min(F.struct("bucket", "mates", "chars")).alias("one")).select("one.*")
    blocks = F.ceil(F.greatest(F.col("mates") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS)).alias("blocks")
    split = stored(waiting.select("id", "class", "bucket").join(dealt_anew(sizes.select("bucket", "mates", blocks)), "bucket"), "buckets")

    small = split.filter(F.col("mates") <= SMALL_BUCKET)
    left, right = (small.select("bucket", F.col("id").alias(x), F.col("class").alias(f"class_{x}")) for x in "ab")
    close = left.join(right, "bucket").filter("a < b AND class_a <> class_b").select("a", "b").distinct()

    large = split.filter(F.col("mates") > SMALL_BUCKET).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    large = large.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))  # each meets every block once
    sides = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    large = large.select("id", "class", "bucket", "block", *sides).join(texts, "id")
    met = large.groupBy("bucket", "low", "high").applyInPandas(_block_links(similarity), "a long, b long")
    return _alike(close, texts, similarity).union(met)


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Give every document the class of its near duplicates.

    Returns ``id_column``, ``class_id`` (the smallest id in the class) and
    ``kept`` (whether the document is that smallest one), one row per input
    row. Classes are the connected components of links between texts whose
    five-word shingles reach ``similarity``. Exact copies always share a
    class. A null text stands alone; texts without words are classed by exact
    equality only. Repeated rows share a class and are all kept when they hold
    the smallest id; a row without id has a null class unless copies have ids.
    Other columns are ignored.

    Exact copies collapse to one text first. In every band bucket the texts
    are then compared with the bucket's most central one, which joins a large
    group of copies in as many comparisons as it has members. All texts of a
    bucket that are still in different classes are then compared with each
    other; large buckets are dealt out in blocks for this, so that texts move
    once for each block and not once for each pair.
    """
    source = documents.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text"),
        F.coalesce(F.md5(text_column), F.concat(F.lit("null "), F.col(id_column))).alias("text_key"),
    )
    rows = stored(source.mapInPandas(_sketch, "id long, text_key string, bands array<long>"), "sketches")
    texts = rows.filter("id IS NOT NULL").groupBy("text_key").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    texts = stored(texts, "distinct-texts")
    listed = texts.select("id", F.explode("bands").alias("bucket"))
    sizes = listed.groupBy("bucket").agg(F.count("*").alias("mates")).filter("mates > 1")
    mates = stored(listed.join(dealt_anew(sizes), "bucket"), "buckets")
    central = mates.groupBy("id").agg(F.sum("mates").alias("central"))
    waiting = stored(mates.select("id", "bucket").join(central, "id"), "buckets")
    needed = stored(source.select("id", "text").join(central.select("id"), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    led, pairs = _with_centres(waiting.withColumn("class", F.col("id")))
    links = stored(_alike(pairs.distinct(), needed, similarity), "near-links")
    waiting = led.select("id", "bucket").join(dealt_anew(_joined_so_far(links)), "id", "left")
    waiting = stored(waiting.select("id", "bucket", F.coalesce("class", "id").alias("class")), "buckets")
    mixed = waiting.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    waiting = stored(waiting.join(dealt_anew(mixed.select("bucket")), "bucket"), "buckets")
    links = stored(links.union(_remaining_links(waiting, needed, similarity)), "near-links")
    classes = connected_components(links).withColumnRenamed("node", "id")
    members = texts.select("text_key", "id")
    members = members.join(classes, "id", "left").select("text_key", F.coalesce("component", "id").alias("class_id"))
    labelled = rows.select("id", "text_key").join(dealt_anew(members), "text_key", "left")
    return labelled.select(
        F.col("id").alias(id_column), "class_id", F.coalesce(F.col("id") == F.col("class_id"), F.lit(False)).alias("kept")
    )
