"""Repair of conversation structure at the lowest cost.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn. The turns of each conversation are aligned to every
feasible length of that pattern (Wagner-Fischer, in a band that the cheapest
repair found so far keeps narrow). Of the cheapest repairs, the one whose
edits spell the first word in the alphabet wins.

Conversations are aligned in blocks of turns: a block is solved once for each
role that may come before it, and the blocks are then joined at the least
total cost. So a conversation of any length is spread over many tasks, and
its texts move once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import dealt_anew, stored

#: Turns that are aligned together.
BLOCK_TURNS = 32

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST = 2, 5, 1
#: Added for a truncated turn that stays.
TRUNCATED_COST = 5

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
_ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\x0c\r"
_NO_TURN = -(2**63)

FINDINGS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_BLOCK = ("block", "turn", "seq", "low", "high", "known", "initials", "faults", "steps")
_BLOCK_SCHEMA = (
    "block long, turn long, seq long, low long, high long, known long, initials string, faults string, "
    "steps array<struct<before:string,after:string,cost:long,edits:string>>"
)

#: The last role so far (none yet, system, user, assistant), and what closing a conversation there costs.
_CLOSING = {"": 0, "s": 2 * INSERT_COST, "u": INSERT_COST, "a": 0}


class Repair(NamedTuple):
    """Repaired turns, and one row of findings per conversation."""

    turns: DataFrame
    conversations: DataFrame


def wagner_fischer(initials: str, faults: str, target: str, limit: int) -> tuple[int, str] | None:
    """The least cost, up to ``limit``, of turning the turns into ``target``, and the first of the edit strings that reach it.

    Every insertion comes before some turn; ``None`` if no repair is cheap enough.
    """
    n, m = len(initials), len(target)
    spare = limit - DELETE_COST * max(0, n - m) - INSERT_COST * max(0, m - n)
    if spare < 0:
        return None
    detours = spare // (DELETE_COST + INSERT_COST)
    low, high = -max(0, n - m) - detours, max(0, m - n) + detours
    rest: list[dict[int, int]] = [{} for _ in range(n)] + [{m: 0}]  # cost from turn i and target place j to the end

    def options(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in alphabetical order, each with the place it leads to and the cost from here."""
        if j in rest[i + 1]:
            yield DELETE, i + 1, j, DELETE_COST + rest[i + 1][j]
        if j < m:
            if target[j] != "s" and j + 1 in rest[i]:
                yield INSERT, i, j + 1, INSERT_COST + rest[i][j + 1]
            if faults[i] in (SOUND, TRUNCATED) and j + 1 in rest[i + 1]:
                cost = rest[i + 1][j + 1] + (TRUNCATED_COST if faults[i] == TRUNCATED else 0)
                if initials[i] == target[j]:
                    yield KEEP, i + 1, j + 1, cost
                elif target[j] != "s":
                    yield REROLE, i + 1, j + 1, cost + REROLE_COST

    for i in range(n - 1, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            cost = min((cost for *_, cost in options(i, j)), default=limit + 1)
            if cost <= limit:
                rest[i][j] = cost
    if 0 not in rest[0]:
        return None
    i, j, audit = 0, 0, []
    while i < n:
        edit, i, j = next((edit, a, b) for edit, a, b, cost in options(i, j) if cost == rest[i][j])
        audit.append(edit)
    return rest[0][0], "".join(audit)


@lru_cache(maxsize=50_000)
def repairs(initials: str, faults: str, before: str) -> list[tuple[str, str, int, str]]:
    """The best repair of a run of turns for each role it can end with, given the role ``before`` it.

    Returns (before, after, cost, edits), ordered by edits.
    """
    n = len(initials)
    best: dict[str, tuple[int, str]] = {}
    start = DELETE_COST * n + 2 * INSERT_COST  # deleting everything and inserting what is missing
    lengths = sorted(range(2 * n + 3), key=lambda m: DELETE_COST * max(0, n - m) + INSERT_COST * max(0, m - n))
    for m in lengths:
        pairs = "au" if before == "u" else "ua"
        targets = [(pairs * m)[:m]]
        if before == "" and m:
            targets.append("s" + targets[0][: m - 1])
        for target in targets:
            after = target[-1:] or before
            found = wagner_fischer(initials, faults, target, best[after][0] if after in best else start)
            if found:
                best[after] = min(best.get(after, found), found)
    return sorted(((before, after, *found) for after, found in best.items()), key=lambda step: step[3])


def _aligned(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted turns into blocks within their conversations and align each block."""
    number, run, before = TaskContext.get().partitionId() << 33, [], None

    def block() -> tuple:
        initials, faults = ("".join(letters) for letters in zip(*((row.initial, row.fault) for row in run)))
        opening = before not in (None, run[0].id)  # a task may start within a conversation
        steps = [step for role in ([""] if opening else _CLOSING) for step in repairs(initials, faults, role)]
        turns = [row.turn for row in run if row.turn != _NO_TURN] or [0]
        known = len(set(turns)) if run[-1].turn != _NO_TURN else 0
        return run[0].id, number, run[0].turn, run[0].seq, turns[0], turns[-1], known, initials, faults, steps

    for frame in chain(frames, [None]):
        blocks = []
        for row in [None] if frame is None else frame.itertuples(index=False):
            if run and (row is None or row.id != run[0].id or len(run) == BLOCK_TURNS):
                blocks.append(block())
                number, before, run = number + 1, run[0].id, []
            if row is not None:
                run.append(row)
        if blocks:
            yield pd.DataFrame(blocks, columns=["id", *_BLOCK])


def _joined(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Choose one repair of every block, so that each goes on where the one before it ends and the total cost is least."""
    for frame in frames:
        found = []
        for conversation, blocks in zip(frame["id"], frame["blocks"]):
            to_go = [_CLOSING]  # the least cost from each role on, last block first
            for block in reversed(blocks):
                onward: dict[str, int] = {}
                for step in block["steps"]:
                    cost = step["cost"] + to_go[-1].get(step["after"], float("inf"))
                    onward[step["before"]] = min(cost, onward.get(step["before"], cost))
                to_go.append(onward)
            role, total = "", to_go.pop()[""]
            left, edits = total, []
            for block in blocks:
                after = to_go.pop()
                fitting = (s for s in block["steps"] if s["before"] == role and s["after"] in after)
                step = next(s for s in fitting if s["cost"] + after[s["after"]] == left)  # the first in the alphabet
                role, left = step["after"], left - step["cost"]
                edits.append((block["turn"], block["seq"], step["edits"]))
            edits[-1] = (*edits[-1][:2], edits[-1][2] + INSERT * (left // INSERT_COST))
            dated = [block for block in blocks if block["known"]]
            shared = sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
            gaps = dated[-1]["high"] - dated[0]["low"] + 1 + shared - sum(b["known"] for b in dated) if dated else 0
            initials, faults = ("".join(block[part] for block in blocks) for part in ("initials", "faults"))
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            found.append((conversation, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, total, edits))
        yield pd.DataFrame(found, columns=["id", *FINDINGS, "edits"])


def _repaired(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry out the edits; those of a block arrive just before its first turn."""
    conversation, edits, place, last = None, "", 0, ""
    for frame in chain(frames, [None]):
        turns = []

        def insert() -> None:
            nonlocal edits, place, last
            while edits.startswith(INSERT):
                edits, last = edits[1:], "a" if last == "u" else "u"
                turns.append((conversation, place, INSERT, _ROLES[last], ""))
                place += 1

        for row in [None] if frame is None else frame.itertuples(index=False):
            if row is None or row.id != conversation:
                insert()
                conversation, edits, place, last = row and row.id, "", 0, ""
            if row is None:
                break
            if row.edits:
                edits += row.edits
                continue
            insert()
            edit, edits, role = edits[0], edits[1:], row.role
            if edit == REROLE:
                role = _ROLES["a" if last == "u" else "u"]
            if edit != DELETE:
                last = role[:1]
            turns.append((conversation, place, edit, role, row.text))
            place += 1
        if turns:
            yield pd.DataFrame(turns, columns=["id", "place", "edit", "role", "text"])


def _digests(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, audit, digest = None, [], None
    for frame in chain(frames, [None]):
        done = []
        for row in [None] if frame is None else frame.itertuples(index=False):
            if row is None or row.id != conversation:
                if audit:
                    done.append((conversation, "".join(audit), (digest or hashlib.sha256()).hexdigest()))
                conversation, audit, digest = row and row.id, [], None
            if row is None:
                break
            audit.append(row.edit)
            if row.edit != DELETE:
                line = f"{row.role}:{row.text}".encode()
                if digest is None:
                    digest = hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
        if done:
            yield pd.DataFrame(done, columns=["id", "audit", "repaired_sha256"])


def _findings(turns: DataFrame) -> DataFrame:
    """What alignment needs of each turn: its place, the first letter of its role and its first fault."""
    text = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(text == "", BLANK).when(F.right(text, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    thin = turns.select("id", "turn", "seq", "role", F.md5("text").alias("key"), initial.alias("initial"), fault.alias("fault"))
    earliest = F.min(F.struct("turn", "seq")).alias("earliest")
    repeated = thin.groupBy("id", "role", "key").agg(earliest, F.count("*").alias("copies")).filter("copies > 1")
    judged = thin.join(dealt_anew(repeated), ["id", "role", "key"], "left")
    again = (F.col("fault") != BLANK) & (F.struct("turn", "seq") > F.col("earliest"))
    return judged.select("id", "turn", "seq", "initial", F.when(again, DUPLICATE).otherwise(F.col("fault")).alias("fault"))


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> Repair:
    """Bring every conversation into the order (system)? (user assistant)+, or empty it, at the least cost.

    ``turns`` has ``id_column``, ``turn`` (a whole number), ``role`` and
    ``text``. Turns are taken by number, null first, and turns with equal
    numbers as they are stored. A turn is blank without anything but white
    space, a duplicate if its role and text came before in the conversation,
    truncated if its last character ends no sentence; only the first of these
    counts. Blank and duplicate turns are deleted. Only the first letter of a
    role is compared. Null roles and texts are read as empty, turns with a
    null id form one conversation, other columns are ignored, and an empty
    table gives empty results.

    ``turns`` of the result lists all turns with ``place`` (deleted ones
    count), ``edit`` (D delete, I insert, K keep, R change the role), ``role``
    and ``text`` after repair. Each conversation's turns lie in order within
    one partition. ``conversations`` counts for each its ``gaps`` in numbering,
    ``blank``, ``duplicate`` and ``truncated`` turns and ``illegal``
    neighbours before repair, and gives the ``cost``.
    """
    kind = turns.schema[id_column].dataType
    key = F.coalesce(F.concat(F.lit("="), F.col(id_column).cast("string")), F.lit(""))
    named = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    number = F.coalesce(F.col("turn").cast("long"), F.lit(_NO_TURN)).alias("turn")
    rows = stored(turns.select(key.alias("id"), number, F.monotonically_increasing_id().alias("seq"), *named), "turns")
    own = F.when(F.col("id") != "", F.substring("id", 2, 2**31 - 1)).cast(kind).alias(id_column)

    ordered = _findings(rows).repartitionByRange("id", "turn", "seq").sortWithinPartitions("id", "turn", "seq")
    blocks = stored(ordered.mapInPandas(_aligned, f"id string, {_BLOCK_SCHEMA}"), "turn-blocks")
    listed = blocks.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(*_BLOCK))).alias("blocks"))
    counts = ", ".join(f"{name} long" for name in FINDINGS)
    chosen = stored(listed.mapInPandas(_joined, f"id string, {counts}, edits array<struct<turn:long,seq:long,edits:string>>"), "turn-edits")

    edits = chosen.select("id", F.explode("edits").alias("e")).select("id", "e.turn", "e.seq", F.lit("").alias("role"), F.lit("").alias("text"), "e.edits")
    both = edits.union(rows.select("id", "turn", "seq", "role", "text", F.lit("").alias("edits")))
    both = both.repartition("id").sortWithinPartitions("id", "turn", "seq", F.desc("edits"))
    repaired = both.select("id", "role", "text", "edits").mapInPandas(_repaired, "id string, place long, edit string, role string, text string")
    return Repair(repaired.select(own, "place", "edit", "role", "text"), chosen.select(own, *FINDINGS))


def repair_digests(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Per conversation the edits as one string, ``audit``, and the SHA-256 of its repaired ``role:text`` lines.

    Takes the ``turns`` of a ``Repair`` as they are, in their order, and reads
    them as a stream, so that no conversation is held in memory.
    """
    kind = turns.schema[id_column].dataType
    key = F.coalesce(F.concat(F.lit("="), F.col(id_column).cast("string")), F.lit("")).alias("id")
    found = turns.select(key, "edit", "role", "text").mapInPandas(_digests, "id string, audit string, repaired_sha256 string")
    own = F.when(F.col("id") != "", F.substring("id", 2, 2**31 - 1)).cast(kind).alias(id_column)
    return found.select(own, "audit", "repaired_sha256")
