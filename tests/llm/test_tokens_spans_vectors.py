"""Segmentation, packing, personal data, vector links and URL lists: exact results on small rows.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import numpy as np
import pytest

from rosterlens.llm import packing, personal_data, segmentation, url_lists, vector_duplicates
from rosterlens.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS, PIECES = os.path.join(TOKENIZERS, "word_bpe_49k.json"), os.path.join(TOKENIZERS, "piece_bpe_32k.model")
ODD_TEXTS = [None, "", " \n ", "  two  blanks ▁ and\ttabs\n\n", "漢字 😀 naïve İ ſ", "don't I'LL 123 <|endoftext|> a\x1db", "x" * 30_000, "one", "one"]


def odd_documents(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, id string")


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, id string")


def test_sampled_pieces_decode_to_the_text_and_repeat(spark):
    first, again = (segmentation.sample_pieces(odd_documents(spark), PIECES) for _ in range(2))
    assert {r.doc_id: r.text for r in segmentation.decode_pieces(first, PIECES).collect()} == dict(enumerate(ODD_TEXTS))
    assert sorted(first.collect()) == sorted(again.collect())
    assert segmentation.sample_pieces(no_documents(spark), PIECES).collect() == []


def test_segmentations_follow_the_weights_of_the_lattice():
    lattice = segmentation.PieceLattice(PIECES, 0.5)

    def ways(text):
        if not text:
            yield (), 1.0
        for k in range(1, len(text) + 1):
            if text[:k] in lattice.pieces:
                piece, weight = lattice.pieces[text[:k]]
                yield from (((piece, *rest), weight * w) for rest, w in ways(text[k:]))

    weights = dict(ways(" thin"))
    total, n = sum(weights.values()), 40_000
    drawn = [tuple(x.tolist()) for x in lattice.sample(["thin"] * n, segmentation.mix(np.arange(n, dtype=np.uint64)))]
    for way, weight in weights.items():
        assert drawn.count(way) / n == pytest.approx(weight / total, abs=0.012)


def test_packed_tokens_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = ODD_TEXTS + [" ".join(rng.choices(["alpha", "Beta,", "gamma!"], k=rng.randint(1, 5000))) for _ in range(60)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.pack_documents(documents, WORDS).collect()
    tokenizer = Tokenizer.from_file(WORDS)
    for doc, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == expected
        assert [s for s, _ in own] == list(np.cumsum([0, *(len(ids) // 4 for _, ids in own)])[:-1])
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(no_documents(spark), WORDS).collect() == []


def test_copies_longer_than_half_a_sequence_leave_little_padding(spark):
    documents = spark.createDataFrame([(i, "alpha " * 1100) for i in range(3000)], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(documents, WORDS).select("doc_id", "start", "length", "doc_tokens", "sequence_id").toPandas()
    filled = rows.groupby("sequence_id")["length"].sum()
    assert filled.max() <= packing.SEQUENCE_TOKENS and filled.mean() >= 0.96 * packing.SEQUENCE_TOKENS
    rows = rows.sort_values(["doc_id", "start"])
    assert (rows["start"] == rows.groupby("doc_id")["length"].cumsum() - rows["length"]).all()
    assert (rows.groupby("doc_id")["length"].sum() == rows.groupby("doc_id")["doc_tokens"].first()).all()


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    place = packing.hilbert_index(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def plain_spans(text):
    """The strict spans by plain regular expressions."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        if 14 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_strict_spans_equal_plain_patterns():
    rng, classifier = random.Random(1), personal_data.SpanClassifier()
    for _ in range(30_000):
        text = "".join(rng.choice("12345678901234567890123456789012+ .-()@a") for _ in range(rng.randint(0, 40)))
        strict = classifier.spans(text)[0]
        assert [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in strict] == plain_spans(text), text


def test_classifier_adds_national_numbers_and_masks(spark):
    rows = [(i, f"please call +1 (415) 555-26{i:02d} now or mail joe{i}@example.com") for i in range(40)]
    rows += [(40, "please call (415) 555-2671 now"), (41, None), (42, "version 2.0.1, page 12")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    classifier = personal_data.fit_span_classifier(documents)
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents, classifier).collect()}
    assert [(s.kind, s.start, s.end) for s in found[40].added] == [("phone", 12, 26)]
    assert not found[41].strict and not found[42].strict and not found[42].added
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents, classifier).collect()}
    assert masked[0] == "please call <phone> now or mail <email>" and masked[40] == "please call <phone> now"
    assert masked[41] is None and masked[42] == rows[42][1]
    empty = personal_data.fit_span_classifier(no_documents(spark))
    assert personal_data.find_personal_data(no_documents(spark), empty).collect() == []


def test_numbers_side_by_side_are_found(spark):
    # Made-up numbers that pass the check-digit rule.
    rows = [(i, f"card 4111 1111 1111 1111, call +1 (415) 555-26{i:02d} or host 10.0.0.{i}") for i in range(40)]
    rows += [(40, "card 4111111111111111 5500005555555559 now"), (41, "call +1 (415) 555-2671 190.137.223.204 now")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    classifier = personal_data.fit_span_classifier(documents)
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents, classifier).collect()}
    assert masked[40] == "card <card> <card> now" and masked[41] == "call <phone> <ip> now"


def test_components_of_chains_and_cycles(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 51), (51, 52), (52, 50), (60, 60), (None, 3), (50, 51)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(31)} | {50: 50, 51: 50, 52: 50, 60: 60}
    assert {r.node: r.component for r in found.collect()} == expected and found.count() == len(expected)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(150, 16))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.02, 0.08, 0.15)] + [centres[:1]] * 40)
    labels = rng.integers(0, 2, len(vectors)).tolist()
    rows = [(i, v.tolist(), x, "x") for i, (v, x) in enumerate(zip(vectors, labels))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, "x")]
    found = {r.vec_id: r for r in vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    counts = np.array([found[i].n_links for i in range(len(vectors))])
    true = linked.sum(axis=1) - 1
    assert (counts <= true).all() and counts.sum() >= 0.95 * true.sum()
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in found if k >= 1000)
    assert len(found) == len(rows)


def test_urls_are_judged_by_the_list_at_fetch_time(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [
        ("bad.example", "spam", "add", day(10)),
        ("bad.example", "spam", "add", day(12)),
        ("bad.example", "spam", "remove", day(100)),
        ("bad.example", "spam", "add", day(200)),
        ("ok.example/ads", "ads", "add", day(0)),
        (None, "spam", "add", day(0)),
    ]
    tests = [
        ("http://www.BAD.example/x", day(9), None),
        ("http://www.BAD.example/x", day(10), "bad.example"),
        ("https://u:p@bad.example:80", day(99), "bad.example"),
        ("http://bad.example/", day(100), None),
        ("http://bad.example/", day(300), "bad.example"),
        ("http://notbad.example/", day(300), None),
        ("http://ok.example/ads/1?q", day(5), "ok.example/ads"),
        ("http://ok.example/adverts", day(5), None),
        (None, day(5), None),
        ("not a url", day(5), None),
        ("http://bad.example/", None, None),
    ]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(tests)], "page_id long, url string, fetched_at timestamp")
    log = spark.createDataFrame(entries, "pattern string, category string, action string, effective_at timestamp")
    found = url_lists.filter_captures(captures, log).collect()
    assert {r.page_id: r.pattern for r in found} == {i: p for i, (_, _, p) in enumerate(tests)}
    assert all(r.blocked == (r.pattern is not None) for r in found) and len(found) == len(tests)
    assert not any(r.blocked for r in url_lists.filter_captures(captures, log.limit(0)).collect())
