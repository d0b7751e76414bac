"""Dataset manifest, conversation repair and packing of whole documents, compared with plain versions of each.

All texts and conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
from pyspark.sql import functions as F

from rosterlens.llm import conversations, manifest, residual_packing

RANKS, TOKENIZER = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"))


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes, paths):
    """The top of one tree over (digest, leaves below) pairs; adds each step to the paths of the leaves below."""
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            digests = [digest for digest, _ in run]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf].append(("".join(digests[:k]), "".join(digests[k + 1 :])))
        nodes = [(_sha(*(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]) for run in runs]
    return nodes[0]


def test_every_row_gets_the_path_to_one_root(spark):
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "c": 70, "é": 1, "z": 600, "Ä": 2, "d": 1, "e": 1}
    keys = [(group, None if k == 1 else k - k % 7 // 6) for group, n in sizes.items() for k in range(n)]  # nulls and ties
    rows = [(k, group, key, "x", k) for k, (group, key) in enumerate(keys)]
    table = spark.createDataFrame(rows, "place long, tree string, key long, root string, n long").repartition(7)
    table = table.withColumn("leaf", manifest.record_digest("tree", "key", F.col("place")))
    found = manifest.merkle_proofs(table, "tree", "key")
    assert found.columns == ["place", "tree", "key", "n", "leaf", "subroot", "root", "path"]

    def text(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    leaves = {k: _sha(text(group), text(key), text(k)) for k, group, key, *_ in rows}
    paths, tops = {k: [] for k in leaves}, []
    for group in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted((key is not None, key or 0, leaves[k], k) for k, g, key, *_ in rows if g == group)
        tops.append(_climb([(leaf, [k]) for *_, leaf, k in own], paths))
    subroots = {k: digest for digest, below in tops for k in below}
    root, _ = _climb(tops, paths)
    checked = found.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert len(checked) == len(rows)
    for r in checked:
        assert (r.leaf, r.subroot, r.root, r.folded) == (leaves[r.place], subroots[r.place], root, root)
        assert [tuple(step) for step in r.path] == paths[r.place]


def test_one_leaf_is_its_own_root_and_no_rows_have_none(spark):
    one = spark.createDataFrame([("a", 1, _sha("x"))], "lang string, doc_id long, leaf string")
    found = manifest.merkle_proofs(one, "lang", "doc_id").first()
    assert (found.subroot, found.root, found.path) == (_sha("x"), _sha("x"), [])
    assert manifest.merkle_proofs(one.limit(0), "lang", "doc_id").collect() == []


def _cheapest_repair(turns):
    """The cheapest repair by trying all edits turn by turn; ties go to the first edit string."""
    seen, states = set(), {"": (0, "", ())}

    def keep(found, role, repair):
        if role not in found or repair[:2] < found[role][:2]:
            found[role] = repair

    def inserted(states):
        states = dict(states)
        for _ in range(3):
            for last, (cost, audit, lines) in list(states.items()):
                role = "assistant" if last == "u" else "user"
                keep(states, role[0], (cost + 5, audit + "I", (*lines, f"{role}:")))
        return states

    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        doomed = not end or (role, text) in seen
        seen.add((role, text))
        found = {}
        for last, (cost, audit, lines) in inserted(states).items():
            keep(found, last, (cost + 2, audit + "D", lines))
            if doomed:
                continue
            cost += 0 if end in ".!?" else 5
            wanted = "assistant" if last == "u" else "user"
            keep(found, wanted[0], (cost + 1, audit + "R", (*lines, f"{wanted}:{text}")))
            if role[:1] == wanted[0] or (role[:1] == "s" and last == ""):
                keep(found, role[0], (cost, audit + "K", (*lines, f"{role}:{text}")))
        states = found
    cost, audit, lines = min((v for k, v in inserted(states).items() if k in ("", "a")), key=lambda v: v[:2])
    return cost, audit, _sha("\n".join(lines))


def test_repairs_are_the_cheapest_at_every_length(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 31, 33, 100])):
            role = rng.choice(["user", "assistant", "user" if turn % 2 else "assistant", "system", "tool", ""])
            if conv % 3:
                role = ("user", "assistant")[(turn + rng.randint(0, 9) // 9) % 2]
            rows.append((conv, turn, role, rng.choice(["", " \n", "yes.", f"{turn} no", f"{turn} so!", f"{turn} why?\t"]), "x", conv))
    columns = "conv_id long, turn long, role string, text string, id string, seq long"
    repair = conversations.repair_conversations(spark.createDataFrame(rows, columns).repartition(5, "conv_id"))
    digests = {r.conv_id: (r.audit, r.repaired_sha256) for r in conversations.repair_digests(repair.turns).collect()}
    costs = {r.conv_id: r.cost for r in repair.conversations.collect()}
    for conv in range(120):
        turns = [(role, text) for c, _, role, text, *_ in rows if c == conv]
        assert (costs[conv], *digests[conv]) == _cheapest_repair(turns)


def test_faults_gaps_and_nulls_of_conversations(spark):
    rows = [
        (None, None, None, None), (None, None, "user", "Hi."), (None, 4, "user", "Hi."), (None, 7, "assistant", "cut"),
        (1, 2, "system", "Be brief."), (1, 2, "user", "Why?"), (1, 5, "assistant", "So."),
        (2, None, "tool", "Done."),
    ]
    repair = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {r.conv_id: tuple(r)[1:] for r in repair.conversations.collect()}
    assert found == {None: (2, 1, 1, 1, 2, 8), 1: (2, 0, 0, 0, 0, 0), 2: (0, 0, 0, 0, 0, 2)}
    turns = sorted((tuple(r) for r in repair.turns.filter("conv_id = 1 OR conv_id IS NULL").collect()), key=lambda r: (r[0] or 0, r[1]))
    assert [r[2] for r in turns] == ["D", "D", "D", "D", "K", "K", "K"]
    empty = conversations.repair_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))
    assert empty.turns.collect() == [] == empty.conversations.collect()
    assert conversations.repair_digests(empty.turns).collect() == []


def test_whole_documents_keep_their_tokens_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    odd = [None, "", " \n ", "漢字 😀 naïve", "a <|endoftext|> b", "x" * 30_000, "one", "one"]
    texts = odd + [" ".join(rng.choices(["alpha", "Beta,", "gamma!\n", "3.14"], k=rng.randint(1, 3000))) for _ in range(80)]
    documents = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, length int").repartition(9)
    rows = residual_packing.pack_pieces(residual_packing.token_pieces(documents, RANKS)).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, residual_packing.END_OF_DOCUMENT]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 1024 for r in own[1:])
    _check_sequences(rows)
    none = residual_packing.token_pieces(documents.limit(0), RANKS)
    assert residual_packing.pack_pieces(none).collect() == []


def _check_sequences(rows) -> int:
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= residual_packing.SEQUENCE_TOKENS
    return len(filled)


def test_pieces_find_partners_in_other_partitions(spark):
    # Every partition holds pieces of one length only, so none can fill a sequence alone.
    rows = [(length, k) for length in (700, 600, 324, 424) for k in range(900)]
    pieces = spark.createDataFrame(rows, "length long, sequence_id long").repartitionByRange(12, "length", "sequence_id")
    assert _check_sequences(residual_packing.pack_pieces(pieces).collect()) == 1800


def test_pieces_without_partners_stay_spread_over_tasks(spark):
    pieces = spark.range(0, 50_000, 1, 6).select("id", F.lit(600).cast("long").alias("length"))
    packed = residual_packing.pack_pieces(pieces)
    assert packed.select("sequence_id").distinct().count() == packed.select("id").distinct().count() == 50_000
    assert packed.select(F.shiftright("sequence_id", 32)).distinct().count() > 1


def test_best_fit_takes_the_fullest_bin_with_room():
    bins = residual_packing.best_fit(np.array([3, 6, 5, 4, 7, 1]), 10)
    assert bins[4] == bins[0] and bins[1] == bins[3] and bins[2] == bins[5] and len(set(bins)) == 3
