"""The corpus operators applied to a folder of stored tables."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.fingerprints import as_text, likeness, order_minhash
from rosterlens.llm.language import identify_languages, language_samples
from rosterlens.llm.line_dedup import drop_repeated_lines
from rosterlens.llm.near_duplicates import near_duplicates
from rosterlens.llm.packing import pack_documents
from rosterlens.llm.personal_data import KINDS, find_personal_data, fit_span_classifier
from rosterlens.llm.quality import fit_quality, score_quality
from rosterlens.llm.residual_packing import pack_pieces, token_pieces
from rosterlens.llm.segmentation import decode_pieces, sample_pieces
from rosterlens.llm.text import batches
from rosterlens.llm.vector_duplicates import link_vectors

WORD_TOKENIZER, PIECE_MODEL, BYTE_RANKS = "word_bpe_49k.json", "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(divisor: int, remainder: int) -> Column:
    """Whether a document belongs to the fold that models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampled pieces and the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    return decode_pieces(sample_pieces(read_table(spark, folder, "documents"), model), model)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with repeated lines removed."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three of four folds."""
    documents = read_table(spark, folder, "documents")
    samples = language_samples(documents.filter(~held_out(4, 2)))
    found = identify_languages(documents, samples)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from two of three folds."""
    documents, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    scored = score_quality(documents, fit_quality(documents, labels.filter(~held_out(3, 1))))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", predicted)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints tell a half-edited text from the original and from another document.

    The second half of each text is replaced by the start of the next one, in
    descending order of ids; after the last document comes the first. The
    documents are dealt to ranges of ids, and each range also gets the first
    document of the range after it, so texts move once. A single document is
    followed by itself; a null text is read as empty.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = documents.withColumn("number", F.col("doc_id").cast("double"))
    bounds = dealt.approxQuantile("number", [k / ranges for k in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    if bounds:
        splits = [-float("inf"), *sorted(set(bounds)), float("inf")]
        dealt = Bucketizer(splits=splits, inputCol="number", outputCol="range").transform(dealt).drop("number")
    else:  # no documents, or one range
        dealt = dealt.withColumn("range", F.lit(0.0)).drop("number")
    heads = dealt.groupBy("range").agg(F.max("doc_id").alias("doc_id")).orderBy(F.desc("range")).collect()  # one row per range
    before = [(heads[k]["doc_id"], heads[k - 1]["range"]) for k in range(len(heads))]
    guests = spark.createDataFrame(before, "doc_id long, range double")
    guests = dealt.drop("range").join(F.broadcast(guests), "doc_id").select("doc_id", "text", "range", F.lit(True).alias("guest"))
    rows = dealt.withColumn("guest", F.lit(False)).unionByName(guests)
    rows = rows.repartition(ranges, "range").sortWithinPartitions(F.desc("range"), "guest", F.desc("doc_id"))
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return rows.mapInPandas(_compare_with_next, schema)


def _compare_with_next(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import hashlib

    last = pd.DataFrame()
    for frame in batches(frames):
        frame = pd.concat([last, frame], ignore_index=True)
        last = frame.iloc[-1:]
        own = frame.iloc[:-1]
        real = ~own["guest"].to_numpy(bool)
        if not real.any():
            continue
        texts = list(frame["text"])
        edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
        prints, changed = order_minhash(texts), order_minhash(edited)
        found = pd.DataFrame(
            {
                "doc_id": own["doc_id"].to_numpy(),
                "n_chars": own["text"].str.len().to_numpy(np.int64),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": as_text(prints[:-1]),
                "edited_fingerprint": as_text(changed),
                "near_edited": likeness(prints[:-1], changed),
                "near_next": likeness(prints[:-1], prints[1:]),
            }
        )
        yield found[real]


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate vectors."""
    return link_vectors(read_table(spark, folder, "embeddings"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    documents = read_table(spark, folder, "documents")
    found = find_personal_data(documents, fit_span_classifier(documents))
    rank = F.array(*map(F.lit, KINDS))
    spans = F.transform(
        F.concat("strict", "added"), lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]), s["kind"], s["end"])
    )
    ordered = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    strict = F.transform("strict", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in KINDS]
    counts = [(F.size("strict") - rest).cast("long").alias(f"n_{k}") for k, rest in zip(KINDS, counts)]
    digest = F.sha2(F.array_join(strict, ","), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, F.array_join(ordered, ",").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in sequences that keep documents whole, with a checksum of its token ids."""
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
