"""Line removal, near duplicates, languages, quality, fingerprints: against brute force and on odd rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rosterlens.llm import fingerprints, language, line_dedup, near_duplicates, quality

WORDS = [f"w{i}" for i in range(40)]
ODD_TEXTS = [None, "", " \n ", "...", "one", "one", "a b c d e f g " * 2000, "漢字 😀 naïve İ", "x" * 50_000]


def odd_documents(spark):
    """Null, empty, repeated and very long texts, a repeated row, and columns named like the operators' own."""
    rows = [(i, t, "x", None) for i, t in enumerate(ODD_TEXTS)] + [(4, "one", "x", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, row string")


def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, id string, row string")


def within_one(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def edited(rng, words):
    words = list(words)
    for _ in range(rng.choice([0, 1, 1, 2])):
        at = rng.randrange(len(words))
        change = rng.choice(["replace", "insert", "delete"])
        if change == "replace":
            words[at] = rng.choice(WORDS)
        elif change == "insert":
            words.insert(at, rng.choice(WORDS))
        elif len(words) > 1:
            del words[at]
    return words


def test_lines_within_one_word_of_an_earlier_line_go(spark):
    rng, pool, docs = random.Random(3), [], []
    for doc in range(80):
        lines = []
        for _ in range(rng.randint(0, 6)):
            new = edited(rng, rng.choice(pool)) if pool and rng.random() < 0.6 else rng.choices(WORDS, k=rng.randint(3, 14))
            pool.append(new)
            lines.append(" ".join(new))
        docs.append((doc, "\n".join(lines)))
    expected, seen = {}, []
    for doc, text in docs:
        kept = []
        for line in text.split("\n"):
            words = line.split()
            long = len(words) >= line_dedup.MIN_WORDS
            repeated = words and any(words == s or long and len(s) >= line_dedup.MIN_WORDS and within_one(words, s) for s in seen)
            seen.append(words)
            if repeated:
                continue
            kept.append(line)
        expected[doc] = "\n".join(kept)
    result = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in result.collect()} == expected


def test_exact_repeats_go_at_any_length(spark):
    texts = ["All rights reserved.\n\n---\n第一章没有空格的很长的一行\none two", "all rights reserved\n\n***\nnew\n第一章没有空格的很长的一行", "---\none three\n***\nnew"]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.lines_dropped) for r in found.collect()} == {0: (texts[0], 0), 1: ("\n***\nnew", 2), 2: ("one three", 3)}


def test_line_removal_on_odd_rows(spark):
    rows = line_dedup.drop_repeated_lines(odd_documents(spark)).collect()
    expected = Counter((r.doc_id, "" if r.doc_id == 5 else r.text, r.id) for r in odd_documents(spark).collect())  # 5 repeats 4
    assert Counter((r.doc_id, r.text, r.id) for r in rows) == expected
    assert line_dedup.drop_repeated_lines(no_documents(spark)).collect() == []


def weighted_jaccard(a, b):
    a, b = (Counter(zip(*(t.split()[k:] for k in range(5)))) for t in (a, b))
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def smallest_alike(texts):
    """The smallest index that each text reaches through pairs of alike texts."""
    smallest = list(range(len(texts)))
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (both := (bags[a] & bags[b]).total()) >= near_duplicates.SIMILARITY * (bags[a].total() + bags[b].total() - both)]
    for _ in texts:
        before = list(smallest)
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            return smallest
    return smallest


@pytest.mark.parametrize("block", [near_duplicates.SMALL_BUCKET, 1024])
def test_all_links_in_a_large_group_of_loosely_alike_texts(spark, monkeypatch, block):
    """Pairs of close copies among many texts that all resemble each other a little less than links need."""
    rng = random.Random(8)
    base, texts = [f"b{i}" for i in range(800)], []
    for pair in range(110):
        first = list(base)
        for k in rng.sample(range(160), 10):
            first[5 * k] = f"x{pair}q{k}"
        second = list(first)
        for k in rng.sample(range(160), 8):
            second[5 * k] = f"y{pair}q{k}"
        texts += [" ".join(first), " ".join(second)]
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block, raising=False)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(smallest_alike(texts)))


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = rng.choices(WORDS, k=rng.randint(60, 160))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    smallest = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if smallest[a] != smallest[b] and weighted_jaccard(texts[a], texts[b]) >= near_duplicates.SIMILARITY:
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(smallest))


def test_bag_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 6, 60)
    b = np.where(rng.random(60) < 0.7, a, rng.integers(0, 40, 60))
    keys = near_duplicates.mix(np.arange(60, dtype=np.uint64))
    signature = near_duplicates.bag_signatures(
        np.concatenate([keys[a > 0], keys[b > 0]]),
        np.repeat([0, 1], [(a > 0).sum(), (b > 0).sum()]),
        np.concatenate([a[a > 0], b[b > 0]]),
        2,
        20_000,
    )
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signature[0] == signature[1]).mean() == pytest.approx(true, abs=0.015)


def test_near_duplicates_on_odd_rows(spark):
    found = near_duplicates.near_duplicates(odd_documents(spark)).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    assert {r.doc_id: r.class_id for r in found} == {i: 4 if i == 5 else i for i in range(len(ODD_TEXTS))}
    assert near_duplicates.near_duplicates(no_documents(spark)).collect() == []


def phrase_count(text, sample):
    """Greedy longest phrases of ``text`` that occur in ``sample``."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in sample:
            end += 1
        at = max(end - 1, at + 1)
        count += 1
    return count


def test_cross_parsing_counts_the_longest_phrases():
    rng = random.Random(2)
    sample = "".join(rng.choice("abcd ") for _ in range(400)).strip()
    parser = language.CrossParser({"xx": sample})
    known = "".join(chr(c) if c else " " for c in language._letters([sample])[0])
    texts = ["".join(rng.choice("abcde") for _ in range(rng.randint(1, 200))) for _ in range(50)]
    assert parser.phrases(texts)[0][:, 0].tolist() == [phrase_count(t + " ", known) for t in texts]


def test_languages_of_made_up_texts(spark):
    rng = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["strum", "elf", "ung"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    labelled = spark.createDataFrame([(text(x, 60), x) for x in syllables for _ in range(5)] + [(None, "aa"), ("kato", None)], "text string, lang string")
    samples = language.language_samples(labelled)
    tests = [(i, text("aa" if i % 2 else "bb", 8)) for i in range(20)]
    found = language.identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), samples).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") and 0.5 < r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language.identify_languages(odd_documents(spark), samples).collect()}
    assert [i for i, r in odd.items() if r.lang_pred == "und"] == [0, 1, 2, 3]
    assert {r.lang_pred for r in language.identify_languages(odd_documents(spark), {}).collect()} == {"und"}
    assert language.identify_languages(no_documents(spark), samples).collect() == []


def test_quality_of_held_out_texts(spark):
    rng = random.Random(6)

    def text(good):
        words = rng.choices(WORDS, k=50)
        return ". ".join(words) if good else " | ".join(w.upper() for w in words)

    rows = [(i, text(i % 3 > 0)) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 300, 2)] + [(999, None)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    found = quality.score_quality(documents, model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_documents(spark), model).collect())
    assert quality.fit_quality(documents, labels.limit(0)) is None
    assert {r.score for r in quality.score_quality(odd_documents(spark), None).collect()} == {0.5}
    assert quality.score_quality(no_documents(spark), model).collect() == []


def test_fingerprints_follow_order_and_edits(spark):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in WORDS for b in WORDS]
    text = rng.choices(words, k=300)
    swapped = text[150:] + text[:150]
    small = text[:290] + rng.choices(words, k=10)
    large = text[:150] + rng.choices(words, k=150)
    prints = fingerprints.order_minhash([" ".join(t) for t in (text, small, large, swapped, rng.choices(words, k=300))])
    near = fingerprints.likeness(np.repeat(prints[:1], 4, axis=0), prints[1:])
    assert near[0] > near[1] > near[3] and near[0] > near[2]
    found = {r.doc_id: r.fingerprint for r in fingerprints.document_fingerprints(odd_documents(spark)).collect()}
    assert found[4] == found[5] and found[0] == found[1] and len(found) == len(ODD_TEXTS)
    assert fingerprints.document_fingerprints(no_documents(spark)).collect() == []


def test_batches_keep_every_row():
    frame = pd.DataFrame({"text": [None, "a" * 10, "b"], "n": [1, 2, 3]})
    found = pd.concat(near_duplicates.batches([frame, frame.iloc[:0]]))
    assert found["text"].tolist() == ["", "a" * 10, "b"] and found["n"].tolist() == [1, 2, 3]
