"""Fingerprints of documents beside their half-edited texts, against a plain pass over all documents. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from rosterlens.llm.fingerprints import as_text, likeness, order_minhash
from rosterlens.llm.queries import edited_fingerprints


def _expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    ids = sorted(texts, reverse=True)
    own = [texts[k] or "" for k in ids]
    after = own[1:] + own[:1]  # the last document is followed by the first
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(own, after)]
    prints, changed, following = map(order_minhash, (own, edited, after))
    columns = (
        map(len, own), (hashlib.sha256(t.encode()).hexdigest() for t in edited), as_text(prints), as_text(changed),
        likeness(prints, changed), likeness(prints, following),
    )
    return {k: tuple(values) for k, *values in zip(ids, *columns)}


@pytest.mark.parametrize("partitions", ["1", "8"])
@pytest.mark.parametrize("documents", [0, 1, 2, 90])
def test_every_document_meets_the_next(spark, tmp_path, documents, partitions):
    rng = random.Random(documents)
    texts = {k * 3: rng.choice([None, "", "é", " ".join(rng.choices(["alpha", "beta", "漢字", "d"], k=rng.randint(1, 300)))]) for k in range(documents)}
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, range string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.doc_id: tuple(r)[1:] for r in edited_fingerprints(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == (_expected(texts) if texts else {})
