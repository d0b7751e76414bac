"""Document quality by votes of the nearest labelled documents.

Documents become vectors of hashed terms: words, and triples of character
shapes, which tell prose from tables, shouting and markup. Latent semantic
analysis of a bounded labelled sample reduces them to a few dimensions. Every
document is compared with every sampled one by exact cosine products, and its
nearest neighbours vote with the weight of their similarity.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.text import batches, code_points, mix, salt, words

#: Labelled documents per class that the model is fitted on, of each so many characters at most.
SAMPLE_ROWS, SAMPLE_CHARS = 1_500, 10_000
DIMENSIONS = 32
NEIGHBOURS = 25

_WORD_TERMS, _SHAPE_TERMS = 1024, 1024


@cache
def _shapes() -> np.ndarray:
    """One value for all lower-case letters, one for capitals, digits and blanks each; other characters keep their own."""
    shapes = np.arange(0x110000, dtype=np.uint64)
    classes = {"Lu": 65, "Lt": 65, "Nd": 48, "Zs": 32}
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))
        if kind[0] in "LMNZ":
            shapes[code] = classes.get(kind, 97)
    return shapes


def term_vectors(texts: Iterable[str]) -> np.ndarray:
    """Damped counts of hashed words and character-shape triples, one row per text."""
    texts = list(texts)
    codes, starts = code_points(texts)
    found = words(codes, starts)
    counts = np.zeros((len(texts), _WORD_TERMS + _SHAPE_TERMS), np.float32)
    term = (found.hash >> np.uint64(54)).astype(np.int64)
    counts[:, :_WORD_TERMS] = np.bincount(
        found.text * _WORD_TERMS + term, minlength=len(texts) * _WORD_TERMS
    ).reshape(len(texts), -1)
    shape = _shapes()[codes]
    triple = (mix(shape[:-2] + shape[1:-1] * salt(1) + shape[2:] * salt(2)) >> np.uint64(54)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(codes))))
    whole = text[:-2] == text[2:]
    counts[:, _WORD_TERMS:] = np.bincount(
        (text[:-2] * _SHAPE_TERMS + triple)[whole], minlength=len(texts) * _SHAPE_TERMS
    ).reshape(len(texts), -1)
    counts = np.log1p(counts)
    for part in (counts[:, :_WORD_TERMS], counts[:, _WORD_TERMS:]):
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return counts


@dataclass
class NeighbourVotes:
    """Labelled latent vectors, and the projection that takes new texts to them."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray  # of a vote, so that the classes count as often as they occur

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, shares: dict[int, float]) -> NeighbourVotes:
        """``shares``: how often each label occurs among all labelled documents."""
        parts = [term_vectors(b["text"]) for b in batches([pd.DataFrame({"text": texts})])]
        terms = np.concatenate(parts)
        rarity = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 0.1
        spread = (terms * rarity).T @ (terms * rarity)
        axes = np.linalg.eigh(spread)[1][:, ::-1][:, :DIMENSIONS]
        sampled = np.array([np.mean(labels == x) for x in labels])
        weights = np.array([shares[int(x)] for x in labels]) / sampled
        model = cls(rarity, axes.astype(np.float32), np.zeros(0), labels.astype(np.float32), weights.astype(np.float32))
        model.vectors = model.project(terms)
        return model

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms * self.rarity) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, texts: Iterable[str]) -> np.ndarray:
        """The weighted share of votes for label 1 among each text's nearest labelled documents."""
        likeness = self.project(term_vectors(texts)) @ self.vectors.T
        near = min(NEIGHBOURS, likeness.shape[1])
        nearest = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        votes = np.maximum(np.take_along_axis(likeness, nearest, axis=1), 1e-6) ** 4 * self.weights[nearest]
        return (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> NeighbourVotes | None:
    """Fit on a bounded sample of labelled documents, chosen by id hash per label; ``None`` if nothing is labelled.

    ``labels`` holds 0 or 1 for ids of ``documents``; other and null labels,
    and null texts, are left out.
    """
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).filter("label IN (0, 1)")
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE_ROWS)
    texts = documents.select(F.col(id_column).alias("id"), F.left(text_column, F.lit(SAMPLE_CHARS)).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").filter("text IS NOT NULL").toPandas().sort_values(["label", "place"])
    if not len(sample):
        return None
    total = sum(counts.values())
    return NeighbourVotes.fit(list(sample["text"]), sample["label"].to_numpy(), {k: n / total for k, n in counts.items()})


def score_quality(
    documents: DataFrame, model: NeighbourVotes | None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Score every document's whole text between 0 and 1; higher means that label 1 is likelier.

    Returns ``id_column`` and ``score``, one row per input row. Null texts
    count as empty; without a model every score is 0.5. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            votes = shared.value
            yield frame[["id"]].assign(score=0.5 if votes is None else votes.score(frame["text"]).astype(float).clip(0, 1))

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(score, f"id {kind}, score double").withColumnRenamed("id", id_column)
