"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are leaves. Within a group, in order, every eight neighbouring nodes hash
to their parent until one is left, the group's subroot; the subroots form a
last tree of the same kind, whose top is the root. Changing, adding, removing
or moving any row changes the root.

Proofs come from pointer jumping. Each node first holds the siblings on its
way to its parent. Joining the table with itself replaces every node's
ancestor by that ancestor's ancestor and appends the siblings on the way, so
the distance doubles each time and a tree of any size takes few joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.storage import stored

#: Neighbouring nodes that share a parent.
FAN_OUT = 8

_ROOT = "root"  # the tree of subroots; names of groups start with "=" or are empty


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each written as its UTF-8 length, a colon and the value, or as ``-`` if null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in order, as ``place``, beside the tree's row count ``n``.

    Rows are sorted in ranges, so that a tree with most of the rows is spread
    over many tasks; each range then only needs the row counts of those before.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("number", F.monotonically_increasing_id()), "ordered-leaves")
    ordered = ordered.withColumn("range", F.shiftright("number", 33))
    ranges = ordered.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    ranges = ranges.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    numbered = ordered.join(ranges, ["tree", "range"])
    return numbered.withColumn("place", F.col("number") + F.col("shift")).drop("number", "range", "shift")


def _families(nodes: DataFrame, *payload: str) -> DataFrame:
    """The children of each parent, in order, with their digests run together before and after each child."""
    run = F.floor(F.col("place") / FAN_OUT).alias("run")
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *payload))).alias("members")
    return nodes.groupBy("tree", run).agg(members, F.first("n").alias("n"))


def _step(at: Column) -> Column:
    """What a family's child at ``at`` needs to reach its parent: the digests on its left and on its right."""
    digests = F.transform("members", lambda m: m["digest"])
    left, right = F.slice(digests, F.lit(1), at), F.slice(digests, at + 2, F.lit(FAN_OUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _node(level: int) -> Column:
    return F.struct("tree", F.lit(level).alias("level"), F.col("run").alias("place"))


def _parents(families: DataFrame, level: int) -> DataFrame:
    """One node for each family; a tree's only leaf stands for itself."""
    digests = F.transform("members", lambda m: m["digest"])
    digest = F.when(F.col("n") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest")
    return families.select(_node(level).alias("node"), "tree", F.col("run").alias("place"), F.ceil(F.col("n") / FAN_OUT).alias("n"), digest)


def _climb(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Build the trees above ``nodes``: links from nodes to parents level by level, the tops, and the height."""
    widest = nodes.agg(F.max("n")).first()[0] or 0
    links, tops, height = [], nodes.filter("n = 1"), 0
    while widest > 1:
        height += 1
        families = stored(_families(nodes.filter("n > 1"), "node"), "manifest-level")
        children = families.select("*", F.posexplode("members").alias("at", "child"))
        subroot = F.when(F.col("tree") == _ROOT, F.col("child.digest")).alias("subroot")
        path = F.array(_step(F.col("at"))).alias("path")
        root = F.lit(None).cast("string").alias("root")
        links.append(children.select("child.node", _node(level + height).alias("ancestor"), path, subroot, root))
        nodes = _parents(families, level + height)
        tops = tops.union(nodes.filter("n = 1"))
        widest = -(-widest // FAN_OUT)
    return links, tops, height


def _jumped(hops: DataFrame) -> DataFrame:
    """Move every node's ancestor as far again, with the siblings on the way."""
    far = hops.select(F.col("node").alias("ancestor"), *(F.col(c).alias(f"far_{c}") for c in ("ancestor", "path", "subroot", "root")))
    return hops.join(far, "ancestor", "left").select(
        "node",
        F.col("far_ancestor").alias("ancestor"),
        F.when(F.col("far_path").isNull(), F.col("path")).otherwise(F.concat("path", "far_path")).alias("path"),
        *(F.coalesce(c, f"far_{c}").alias(c) for c in ("subroot", "root")),
    )


def merkle_proofs(leaves: DataFrame, group_column: str, order_column: str, digest_column: str = "leaf") -> DataFrame:
    """Add to every row its group's ``subroot``, the dataset's ``root`` and the ``path`` that leads there.

    ``path`` lists for each level up to the root the sibling digests on the
    ``left`` and on the ``right``, each run together; ``folded_root`` hashes a
    leaf's digest along it. ``digest_column`` holds hexadecimal digests and is
    never null (see ``record_digest``). Groups are ordered by name, bytewise
    and null first; rows within a group by ``order_column``, null first, then
    by digest, so repeated rows are leaves of their own next to each other. A
    group with one row has that leaf as its subroot, a dataset with one group
    that subroot as its root, and an empty table gives no rows. All columns of
    ``leaves`` are kept but ``subroot``, ``root`` and ``path``, which are
    replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    rows = leaves.select(
        tree.alias("tree"), F.col(order_column).alias("key"), F.col(digest_column).alias("digest"), F.struct(*kept).alias("row")
    )
    rows = stored(rows, "manifest-leaves")  # sorting reads them twice, and digests may be costly
    families = stored(_families(_placed(rows, "key", "digest"), "row"), "manifest-level")
    links, subroots, height = _climb(_parents(families, 1), 1)
    tops = subroots.select(F.lit(_ROOT).alias("tree"), F.col("tree").alias("name"), "node", "digest")
    upper, top, more = _climb(_placed(tops, "name").select("node", "tree", "place", "n", "digest"), 0)
    ends = top.select(
        "node", F.lit(None).cast(top.schema["node"].dataType).alias("ancestor"), F.array().cast("array<struct<left:string,right:string>>").alias("path"),
        F.col("digest").alias("subroot"), F.col("digest").alias("root"),
    )
    hops = stored(reduce(DataFrame.union, [*links, *upper, ends]), "manifest-hops")
    for _ in range((height + more).bit_length()):
        hops = stored(_jumped(hops), "manifest-hops")
    reached = families.withColumn("node", _node(1)).join(hops.drop("ancestor"), "node")
    own = F.when(F.col("n") > 1, F.array(_step(F.col("at")))).otherwise(F.array())
    leaf = reached.select("*", F.posexplode("members").alias("at", "leaf"))
    return leaf.select(*(F.col("leaf.row")[c].alias(c) for c in kept), "subroot", "root", F.concat(own, "path").alias("path"))
