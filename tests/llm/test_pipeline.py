"""Corpus preparation, stage by stage and as a whole. All texts are made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_documents_without_language_labels_are_kept(spark):
    texts = [None, "", "12 -- 34", "clean text", "漢字", "1\n2\nx"]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, documents, "")
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def _prose(seed: int, words: str, lines: int = 8) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(words.split(), k=12)) + "." for _ in range(lines))


ENGLISH = "the of and to in that which with from have this their would about other there been when who more some could them than first"
GERMAN = "der die und das von mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei"


def test_the_pipeline_drops_masks_and_packs(spark, tmp_path):
    text = _prose(1, ENGLISH)
    rows = [(k, _prose(k, ENGLISH if k % 2 else GERMAN), "en" if k % 2 else "de", "a") for k in range(10, 40)]
    rows += [
        (1, text, "en", "a"), (2, text, None, "b"), (3, text.replace("first", "last", 1), "en", None),  # copies
        (4, None, "en", "a"), (5, "", None, None), (6, "12 34", "en", "a"),
        (7, _prose(7, GERMAN) + "\nme@example.org", None, "a"),
    ]
    documents = spark.createDataFrame([(*row, 5, "x") for row in rows], "doc_id long, text string, lang string, source string, n_chars long, id string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        if name == "language":
            assert {r.doc_id: r.lang for r in docs.collect() if r.doc_id in (2, 7)} == {2: "en", 7: "de"}
    left = {r.doc_id: r for r in docs.collect()}
    assert set(left) == {1, 7, *range(10, 40)}
    assert "me@example.org" not in left[7].text and left[7].n_chars == len(left[7].text)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(left)
