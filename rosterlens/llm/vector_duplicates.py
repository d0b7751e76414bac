"""Near-duplicate vectors by range search in a pruned neighbour graph.

Vectors are dealt to overlapping shards around sampled centres. Each shard
links its vectors to near ones and prunes every neighbour that a kept one
already leads to. The lists that a vector has in its shards are united, and
every vector is then searched for in each of its shards: greedily from the
medoid to the nearest node, and from there outwards through all nodes within
the range. Matches are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.components import connected_components
from rosterlens.llm.storage import dealt_anew, stored

SIMILARITY = 0.98
#: One centre for so many vectors, up to a number of centres that always fits in a broadcast.
SHARD_ROWS, MOST_CENTRES = 600, 8_192
#: Shards beyond this size are searched block against block.
BLOCK_ROWS = 1_500
NEAREST, PRUNING = 24, 1.2
SEARCH_WIDTH = 4


def unit_vectors(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """Vectors of length one in double precision."""
    stacked = np.stack([np.asarray(v, np.float64) for v in vectors])
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def pruned_neighbours(units: np.ndarray) -> list[np.ndarray]:
    """For each vector its near ones, closest first, without those that a closer one leads to."""
    n = len(units)
    near = min(NEAREST, n - 1)
    if near < 1:
        return [np.zeros(0, np.int64)] * n
    single = units.astype(np.float32)
    likeness = single @ single.T
    np.fill_diagonal(likeness, -2)
    closest = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
    order = np.argsort(-np.take_along_axis(likeness, closest, axis=1), axis=1)
    closest = np.take_along_axis(closest, order, axis=1)
    distance = 1 - np.take_along_axis(likeness, closest, axis=1)
    kept = np.zeros((n, near), bool)
    for k in range(near):
        between = 1 - likeness[closest[:, k : k + 1], closest[:, :k]]
        kept[:, k] = ~(kept[:, :k] & (PRUNING * between <= distance[:, k : k + 1])).any(axis=1)
    return [c[k] for c, k in zip(closest, kept)]


def range_search(units: np.ndarray, neighbours: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (vector, match) that the graph leads to; every vector is searched for from the medoid.

    The search keeps the ``SEARCH_WIDTH`` best nodes until they have no unseen
    neighbours, then expands every node within the range.
    """
    n = len(units)
    # Links lead both ways, so every list also names the vectors that name its owner.
    source = np.repeat(np.arange(n), [len(x) for x in neighbours])
    target = np.concatenate([*neighbours, np.zeros(0, np.int64)]).astype(np.int64)
    ends = np.unique(np.concatenate([source * n + target, target * n + source]))
    source, target = ends // n, ends % n
    count = np.bincount(source, minlength=n)
    table = np.full((n, max(count.max(initial=0), 1)), -1)
    table[source, np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)] = target

    single = units.astype(np.float32)
    medoid = int((units @ units.mean(axis=0)).argmax())
    likeness = np.full((n, n), -2, np.float32)  # -2: not seen yet
    query, node = np.arange(n), np.full(n, medoid)
    likeness[:, medoid] = single @ single[medoid]
    while len(query):
        ahead = np.zeros(n * n, bool)
        for k in range(table.shape[1]):
            reached = table[node, k]
            ahead[(query * n + reached)[reached >= 0]] = True
        fresh = np.flatnonzero(ahead & (likeness.ravel() == -2))
        query, node = fresh // n, fresh % n
        found = _products(single, query, node)
        likeness[query, node] = found
        # A node is expanded when it lies in the range or among the best that its query has seen.
        asking = np.flatnonzero(np.bincount(query, minlength=n))
        best = np.full(n, 2, np.float32)
        best[asking] = np.partition(likeness[asking], n - min(SEARCH_WIDTH, n), axis=1)[:, n - min(SEARCH_WIDTH, n)]
        good = (found >= similarity - 0.01) | (found >= best[query])
        query, node = query[good], node[good]
    query, node = np.nonzero(likeness >= similarity - 1e-4)
    match = (_products(units, query, node) >= similarity) & (query != node)
    return query[match], node[match]


def _products(units: np.ndarray, a: np.ndarray, b: np.ndarray, rows: int = 100_000) -> np.ndarray:
    """The products of the vectors numbered ``a`` with those numbered ``b``, in runs that fit in memory."""
    runs = [np.einsum("ij,ij->i", units[a[k : k + rows]], units[b[k : k + rows]]) for k in range(0, len(a), rows)]
    return np.concatenate([*runs, np.zeros(0, units.dtype)])


def _smallest_reachable(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each vector, the smallest id that it reaches through the pairs."""
    root = ids.copy()
    while True:
        before = root.copy()
        np.minimum.at(root, a, before[b])
        np.minimum.at(root, b, before[a])
        if (root == before).all():
            return root


def _build(frame: pd.DataFrame) -> pd.DataFrame:
    ids = frame["id"].to_numpy()
    lists = pruned_neighbours(unit_vectors(frame["vector"]))
    return pd.DataFrame({"id": ids, "near": [ids[x] for x in lists]})


def _search(similarity: float):
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        ids, units = frame["id"].to_numpy(), unit_vectors(frame["vector"])
        order = np.argsort(ids)
        lists = []
        for near in frame["near"]:
            at = np.minimum(np.searchsorted(ids, near, sorter=order), len(ids) - 1)
            lists.append(order[at][ids[order[at]] == near])
        a, b = range_search(units, lists, similarity)
        pairs = np.unique(np.concatenate([a * len(ids) + b, b * len(ids) + a]))
        a, b = pairs // len(ids), pairs % len(ids)
        root = _smallest_reachable(ids, a, b)
        # A pair counts in the first shard that both vectors share, and in the cell where their blocks meet.
        shards = np.stack(frame["shards"].to_numpy())
        common = (shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2)
        first = np.where(common, shards[a], np.iinfo(np.int64).max).min(axis=1)
        block, low, high = frame["block"].to_numpy(), frame["low"].iloc[0], frame["high"].iloc[0]
        here = (first == frame["shard"].iloc[0]) & (np.minimum(block[a], block[b]) == low) & (np.maximum(block[a], block[b]) == high)
        links = np.bincount(a[here], frame["copies"].to_numpy()[b[here]], len(ids)).astype(np.int64)
        return pd.DataFrame({"id": ids, "links": links, "root": root})

    return search


def _valid(vector: str) -> F.Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Link vectors of equal label whose cosine reaches ``similarity``.

    Returns, one row per vector, ``id_column``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links,
    the vector's own included) and ``kept`` (whether the vector has that id).
    Vectors link with nothing if they or their label are null, if they are zero, or
    if they hold null or non-finite components; neither do vectors of different length. Equal vectors collapse to one before
    the search and all count. Repeated rows are vectors of their own. Other
    columns are ignored.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = embeddings.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector"))
    rows = rows.withColumn("valid", _valid("vector") & F.col("label").isNotNull())
    keys = [F.xxhash64(F.lit(k), "label", "vector") for k in (1, 2)]
    rows = rows.withColumn("copy", F.when(F.col("valid"), F.struct(*keys)))
    distinct = rows.filter("valid").groupBy("copy").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    distinct = stored(distinct.withColumn("part", F.xxhash64("label", F.size("vector"))), "distinct-vectors")
    shards = stored(_sharded(distinct), "shards")

    near = shards.groupBy("shard", "low", "high").applyInPandas(_build, "id long, near array<long>")
    near = stored(near.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "neighbours")
    found = shards.join(near, "id").groupBy("shard", "low", "high")
    found = stored(found.applyInPandas(_search(similarity), "id long, links long, root long"), "vector-links")
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")).distinct())
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.select("copy", "id", "copies").join(links, "id").join(roots.withColumnRenamed("node", "id"), "id")
    known = known.select("copy", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    labelled = rows.select("id", "copy").join(dealt_anew(known), "copy", "left")
    component = F.coalesce("component_id", "id")
    return labelled.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def _sharded(vectors: DataFrame) -> DataFrame:
    """Deal every vector to the shards of its two nearest centres, large shards in blocks."""
    counts = {r["part"]: r["count"] for r in vectors.groupBy("part").count().orderBy(F.desc("count"), "part").limit(MOST_CENTRES).collect()}
    scale = max(SHARD_ROWS, 2 * sum(counts.values()) / MOST_CENTRES)
    order = Window.partitionBy("part").orderBy(F.xxhash64("id"))
    most = max([2, *(round(n / scale) for n in counts.values())])
    chosen = vectors.select("part", "id", "vector").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= most)
    centres: dict[int, list] = {}
    for r in chosen.orderBy("part", "place").limit(2 * MOST_CENTRES).collect():
        if len(centres.setdefault(r["part"], [])) < max(2, round(counts.get(r["part"], 0) / scale)):
            centres[r["part"]].append(r["vector"])
    shared = vectors.sparkSession.sparkContext.broadcast({part: unit_vectors(v).astype(np.float32) for part, v in centres.items()})

    def assign(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, own in frame.groupby("part"):
                known = shared.value.get(part)
                if known is None:
                    near = np.zeros((len(own), 1), np.int64)
                else:
                    likeness = unit_vectors(own["vector"]).astype(np.float32) @ known.T
                    near = np.argsort(-likeness, axis=1, kind="stable")[:, :2]
                if near.shape[1] < 2:
                    near = np.repeat(near, 2, axis=1)
                shards = pd.util.hash_array((near + part).ravel().astype(np.uint64)).view(np.int64).reshape(near.shape)
                yield own[["id", "copies", "vector"]].assign(shards=list(shards))

    rows = vectors.select("id", "copies", "vector", "part").mapInPandas(assign, "id long, copies long, vector array<double>, shards array<long>")
    rows = stored(rows, "assigned-vectors").withColumn("shard", F.explode(F.array_distinct("shards")))
    sizes = rows.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    rows = rows.join(dealt_anew(sizes), "shard").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    # Each row meets every block of its shard once.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    rows = rows.withColumn("other", other)
    return rows.select(
        "id", "copies", "vector", "shards", "shard", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
