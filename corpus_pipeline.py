"""Prepare a document corpus for language-model training, from raw documents to packed token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.language import UNDETERMINED, language_of, language_samples
from rosterlens.llm.line_dedup import drop_repeated_lines
from rosterlens.llm.near_duplicates import near_duplicates
from rosterlens.llm.packing import pack_documents
from rosterlens.llm.personal_data import fit_span_classifier, mask_personal_data
from rosterlens.llm.queries import WORD_TOKENIZER, read_table, tokenizer_file
from rosterlens.llm.storage import bound_batches, stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.char_length("text").cast(kind))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and label the others that have no language yet.

    Null texts and texts without a letter go. Without any labelled document
    there is nothing to tell languages by; only these go then too, and no
    label is added. Repeated rows are judged one by one; no rows give none.
    """
    bound_batches(spark)
    samples = language_samples(docs)
    if not samples:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = F.explode(F.array(language_of(F.col("text"), samples)["lang_pred"]))  # exploded, it is found once for both uses
    judged = docs.select(F.struct("*").alias("doc"), found.alias("found")).filter(F.col("found") != UNDETERMINED)
    labelled = F.coalesce("doc.lang", "found").alias("lang")
    return judged.select(*(labelled if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines, and documents that had nothing else."""
    shortened = drop_repeated_lines(docs).filter("lines_dropped = 0 OR text RLIKE '\\\\S'")
    return _measured(shortened.select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    dropped = near_duplicates(docs).filter("NOT kept AND doc_id IS NOT NULL").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return _measured(mask_personal_data(docs, fit_span_classifier(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines_seen_before),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to all that the one before kept; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
