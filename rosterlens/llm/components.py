"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import dealt_anew, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node it can reach.

    Returns ``node``, ``component``. Alternates the large-star and small-star
    steps, which rewire each node to its smallest neighbour until every
    component is a star around its smallest node; the number of passes grows
    with the logarithm of the longest chain. Self-links only label their own
    node, repeated links count once, links with a null end are ignored, and no
    links give an empty table.
    """
    links = links.filter("a IS NOT NULL AND b IS NOT NULL")
    loops = links.filter("a = b").select(F.col("a").alias("node")).distinct()
    stars = links.filter("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    stars = stored(stars.distinct(), "links")
    while not _settled(stars):
        stars = stored(_small_star(_large_star(stars)), "links")
    reached = stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = stars.select(F.col("low").alias("node")).union(loops).distinct()
    roots = roots.join(reached, "node", "left_anti")
    return reached.union(roots.select("node", F.col("node").alias("component")))


def _settled(stars: DataFrame) -> bool:
    """Whether every node is either the smallest of its component or linked to that one alone."""
    ends = F.inline(F.array(*(F.struct(F.col(end).alias("node"), F.lit(above).alias("above")) for end, above in (("high", 1), ("low", 0)))))
    ups = stars.select(ends).groupBy("node").agg(F.sum("above").alias("ups"), F.min("above").alias("root"))
    return ups.filter("ups > 1 OR (ups = 1 AND root = 0)").isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or the node itself)."""
    both = stars.select(F.col("low").alias("node"), F.col("high").alias("near")).union(
        stars.select(F.col("high").alias("node"), F.col("low").alias("near"))
    )
    lowest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    rewired = both.filter("near > node").join(dealt_anew(lowest), "node")
    return rewired.select(F.col("least").alias("low"), F.col("near").alias("high")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = stars.groupBy("high").agg(F.min("low").alias("least"))
    siblings = stars.join(dealt_anew(lowest), "high").filter("low > least")
    return (
        siblings.select(F.col("least").alias("low"), F.col("low").alias("high"))
        .union(lowest.select(F.col("least").alias("low"), "high"))
        .distinct()
    )
