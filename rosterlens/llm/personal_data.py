"""Personal data in documents: fixed patterns, widened by weakly supervised span classification.

Email addresses, IP addresses, payment card and international phone numbers
are found by strict patterns and always reported. Looser candidates (national
phone numbers, addresses written with "(at)", numbers that fail a check, and
the valid numbers within those, such as two cards side by side) are judged by three labelers: the pattern itself, gazetteers of endings, prefixes
and codes, and trigger words in the context. Expectation-maximisation over all
candidates estimates how reliable each labeler is, and its posteriors train
the classifier that decides on the looser candidates.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.text import batches

KINDS = ("email", "ip", "card", "phone")
#: The classifier's probability from which a looser candidate is reported.
THRESHOLD = 0.9
#: Context features fall into this many hash buckets.
BUCKETS = 512
_SMOOTHING = 10.0

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Everything that can belong to a number from its first digit on.
_NUMBER = re.compile(r"[0-9][ ().0-9-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DIGITS = re.compile(r"[0-9]+")
#: The digit groups in which cards print their numbers.
_PRINTED = {(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4)}
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NATIONAL = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])")
_AT = re.compile(r"[(\[] ?at ?[)\]]")
_WRITTEN = re.compile(
    r"[A-Za-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}"
)
_WORD = re.compile(r"\w+")

#: Common endings of email domains.
ENDINGS = frozenset("com org net edu gov info io eu de fr es uk at ch it nl".split())
#: Words near a span that name its kind, in English, German, French and Spanish.
TRIGGERS = {
    "email": frozenset("email mail contact write kontakt courriel correo".split()),
    "ip": frozenset("ip host server address adresse serveur servidor".split()),
    "card": frozenset("card visa mastercard karte carte tarjeta".split()),
    "phone": frozenset("call phone tel telephone telefon fax mobile handy appelez llame".split()),
}
#: Words before a number that make it something other than personal data.
OTHERS = frozenset("version v section isbn article order id no nr release".split())


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def in_order(spans: Iterable[Span]) -> list[Span]:
    """Spans by start, then by kind as listed."""
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


class Candidate(NamedTuple):
    span: Span
    strict: bool
    votes: tuple[int, int, int]  # pattern, gazetteer, context: 1 for, -1 against, 0 undecided
    features: tuple[int, ...]


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Matches of local part, ``@`` and dotted domain, found from each ``@`` in time linear in the text."""
    after, at = 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at)):
            after = domain.end()
            yield Span(start, after, "email")
            at = text.find("@", after)
        else:
            after, at = at + 1, text.find("@", at + 1)


def _valid_parts(text: str, failed: Span) -> Iterator[tuple[Span, bool, int]]:
    """Runs of whole digit groups that pass the check which the match around them fails.

    A phone number starts at the match's plus sign. The pattern is undecided
    about card numbers that are not grouped as cards print them.
    """
    groups = [m.span() for m in _DIGITS.finditer(text, failed.start, failed.end)]
    for first in range(len(groups) if failed.kind == "card" else 1):
        digits = ""
        for last in range(first, len(groups)):
            digits += text[slice(*groups[last])]
            if len(digits) > 19:
                break
            if failed.kind == "phone" and 10 <= len(digits) <= 15:
                yield Span(failed.start, groups[last][1], "phone"), False, 1
            if failed.kind == "card" and len(digits) >= 14 and passes_luhn(digits):
                sizes = tuple(end - start for start, end in groups[first : last + 1])
                yield Span(groups[first][0], groups[last][1], "card"), False, int(len(sizes) == 1 or sizes in _PRINTED)


def _numbers(text: str) -> Iterator[tuple[Span, bool, int]]:
    """IP, card and phone matches: the span, whether it passes its kind's check, and the pattern's vote.

    No pattern matches across the end of a run of number characters, so each
    run is searched on its own.
    """
    for run in _NUMBER.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        for m in _IP.finditer(text, start, end):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            valid = all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
            yield Span(*m.span(), "ip"), valid, 1 if valid else -1
        for m in _CARD.finditer(text, start, end):
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) >= 14:
                valid = len(digits) <= 19 and passes_luhn(digits)
                yield (span := Span(*m.span(), "card")), valid, 1 if valid else -1
                if not valid:
                    yield from _valid_parts(text, span)
        phone = _PHONE.match(text, start - 1, end) if start and text[start - 1] == "+" else None
        if phone:
            valid = 10 <= sum(c.isdigit() for c in phone[0]) <= 15
            yield (span := Span(*phone.span(), "phone")), valid, 1 if valid else -1
            if not valid:
                yield from _valid_parts(text, span)
        if not phone or not valid:
            for m in _NATIONAL.finditer(text, max(0, start - 1), end):
                yield Span(*m.span(), "phone"), False, 1


def _written(text: str) -> Iterator[Span]:
    """Email addresses with "(at)" for the sign."""
    if "(" in text or "[" in text:
        for sign in _AT.finditer(text):
            before = max(0, sign.start() - 65)
            for m in _WRITTEN.finditer(text, before, sign.end() + 600):
                if m.start() < sign.start() < m.end():
                    yield Span(*m.span(), "email")


def _gazetteer(kind: str, value: str) -> int:
    digits = [c for c in value if c.isdigit()]
    if kind == "email":
        return 1 if re.split(r"[.\W]+", value.rstrip(")] "))[-1].lower() in ENDINGS else -1
    if kind == "ip":
        return -1 if value.split(".")[0].lstrip("0") in ("", "127") or int(value.split(".")[0][:4]) > 239 else 1
    if kind == "card":
        return 1 if digits[0] in "3456" else -1
    return 1 if value.startswith("+") or digits[0] not in "01" else -1


def candidates(text: str) -> list[Candidate]:
    """All strict and looser spans with their votes and hashed features."""
    found = [(span, True, 1) for span in _emails(text)]
    found += [(span, False, 1) for span in _written(text)]
    found += _numbers(text)
    judged = []
    for span, strict, pattern in found:
        before = [w.lower() for w in _WORD.findall(text[max(0, span.start - 40) : span.start])][-3:]
        after = [w.lower() for w in _WORD.findall(text[span.end : span.end + 20])][:1]
        context = 1 if TRIGGERS[span.kind] & {*before, *after} else -1 if OTHERS & {*before[-1:]} else 0
        votes = (pattern, _gazetteer(span.kind, text[span.start : span.end]), context)
        shape = re.sub("[a-z]+", "a", re.sub("[0-9]", "9", text[span.start : span.end][:40].lower()))
        terms = [f"shape {shape}", *(f"before {w}" for w in before[-1:]), *(f"after {w}" for w in after)]
        terms += [f"vote {k} {v}" for k, v in enumerate(votes)]
        judged.append(Candidate(span, strict, votes, tuple(zlib.crc32(t.encode()) % BUCKETS for t in terms)))
    return judged


def labeler_posteriors(counts: dict[tuple[int, int, int], float], rounds: int = 50) -> dict[tuple[int, int, int], float]:
    """The probability that candidates with each pattern of votes are personal data.

    Expectation-maximisation for labelers that err independently, started from
    labelers that are right four times in five.
    """
    prior = 0.5
    chances = [{(v, y): 0.4 if v == 0 else 0.5 if (v > 0) == y else 0.1 for v in (-1, 0, 1) for y in (True, False)} for _ in range(3)]
    posterior = {}
    for _ in range(rounds):
        for votes in counts:
            yes, no = (math.prod([p, *(c[v, y] for c, v in zip(chances, votes))]) for p, y in ((prior, True), (1 - prior, False)))
            posterior[votes] = yes / (yes + no)
        total = {True: 1.0, False: 1.0}
        for votes, n in counts.items():
            total[True] += n * posterior[votes]
            total[False] += n * (1 - posterior[votes])
        prior = min(max(total[True] / (total[True] + total[False]), 0.01), 0.99)
        for k, chance in enumerate(chances):
            sums = dict.fromkeys(chance, 1.0)  # one pseudo-count keeps every vote possible
            for votes, n in counts.items():
                sums[votes[k], True] += n * posterior[votes]
                sums[votes[k], False] += n * (1 - posterior[votes])
            for v, y in chance:
                chance[v, y] = sums[v, y] / sum(sums[w, y] for w in (-1, 0, 1))
    return posterior


@dataclass
class SpanClassifier:
    """Naive Bayes over hashed features, one model per kind."""

    priors: dict[str, float] = field(default_factory=dict)
    weights: dict[tuple[str, int], float] = field(default_factory=dict)

    @classmethod
    def fit(cls, counts: dict[tuple[str, tuple[int, int, int], int], int]) -> SpanClassifier:
        """``counts``: candidates by kind, votes and feature; feature -1 counts each candidate once."""
        model = cls()
        for kind in KINDS:
            patterns = {votes: n for (k, votes, feature), n in counts.items() if k == kind and feature < 0}
            if not patterns:
                continue
            posterior = labeler_posteriors(patterns)
            total = sum(patterns.values())
            yes = sum(n * posterior[v] for v, n in patterns.items())
            model.priors[kind] = math.log((yes + 1) / (total - yes + 1))
            seen: dict[int, list[float]] = defaultdict(lambda: [0.0, 0.0])
            for (k, votes, feature), n in counts.items():
                if k == kind and feature >= 0:
                    seen[feature][0] += n * posterior[votes]
                    seen[feature][1] += n
            for feature, (a, n) in seen.items():  # smoothed towards the feature's share of all candidates
                usual = _SMOOTHING * n / total
                model.weights[kind, feature] = math.log((a + usual) / (yes + _SMOOTHING)) - math.log(
                    (n - a + usual) / (total - yes + _SMOOTHING)
                )
        return model

    def probability(self, candidate: Candidate) -> float:
        kind = candidate.span.kind
        odds = self.priors.get(kind, -10.0) + sum(self.weights.get((kind, f), 0.0) for f in candidate.features)
        return 1 / (1 + math.exp(min(-odds, 700)))

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """The strict spans of a text, and the looser ones that are accepted and overlap no other.

        Of overlapping looser spans, those that the pattern favours come first, then the earliest and likeliest.
        """
        found = candidates(text)
        strict = [c.span for c in found if c.strict]
        loose = [(-c.votes[0], c.span.start, -p, c.span) for c in found if not c.strict and (p := self.probability(c)) >= THRESHOLD]
        added: list[Span] = []
        for *_, x in sorted(loose):
            if not any(s.start < x.end and x.start < s.end for s in chain(strict, added)):
                added.append(x)
        return in_order(strict), in_order(added)


def fit_span_classifier(documents: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Estimate labeler reliabilities and train the span classifier on all candidates in ``documents``.

    Only counts per kind, votes and feature bucket leave the executors. Null
    texts have no candidates; without any candidate the classifier accepts nothing.
    """

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for frame in frames:
            for text in frame["text"].dropna():
                for c in candidates(text):
                    counts.update((c.span.kind, *c.votes, feature) for feature in (-1, *c.features))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["kind", "v0", "v1", "v2", "feature", "n"])

    schema = "kind string, v0 int, v1 int, v2 int, feature int, n long"
    counted = documents.select(F.col(text_column).alias("text")).mapInPandas(count, schema)
    rows = counted.groupBy("kind", "v0", "v1", "v2", "feature").agg(F.sum("n").alias("n")).collect()
    return SpanClassifier.fit({(r["kind"], (r["v0"], r["v1"], r["v2"]), r["feature"]): r["n"] for r in rows})


SPANS = "array<struct<start:long,end:long,kind:string>>"


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """List the personal data in every document's whole text.

    Returns ``id_column``, ``strict`` (spans of the fixed patterns) and
    ``added`` (those that the classifier accepts besides), one row per input
    row; positions are code points, ends are exclusive. Null and empty texts
    have empty lists. Other columns are ignored.
    """

    def find(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames):
            found = [[[s._asdict() for s in spans] for spans in classifier.spans(t)] for t in frame["text"]]
            yield frame[["id"]].assign(strict=[a for a, _ in found], added=[b for _, b in found])

    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(find, f"id {kind}, strict {SPANS}, added {SPANS}").withColumnRenamed("id", id_column)


def mask_text(text: str, spans: Iterable[Span]) -> str:
    """Replace each span by its kind in angle brackets; of overlapping spans the first gives the name."""
    parts, at = [], 0
    for span in in_order(spans):
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def mask_personal_data(documents: DataFrame, classifier: SpanClassifier, text_column: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text_column`` masked; null texts stay null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_text(t, chain(*classifier.spans(t))), na_action="ignore")

    return documents.withColumn(text_column, masked(F.col(text_column)))
