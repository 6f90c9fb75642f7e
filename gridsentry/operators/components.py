"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.session import cut_lineage

LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable from it) for every
    node of ``edges``.

    Each round hooks every node's neighbours, and then every node itself, to the
    smallest node next to it (alternating large and small stars).  Roots move
    along with their trees, so rounds grow with the logarithm of the longest
    path.  The loop ends when a round changes nothing.  Links only get fewer, so
    each round is kept in as few partitions as they need.  Pairs with a null side
    are ignored; a node that is only linked to itself is a component.
    """
    known = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    alone = known.filter("u = v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    links = cut_lineage(known.filter("u != v")
                        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            break
        before = found
        tasks = -(-2 * found[0] // LINKS_PER_TASK)
        links = links.coalesce(tasks)
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.filter("v > u").join(lowest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").filter("v != m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = cut_lineage(small.union(lowest.select("u", F.col("m").alias("v"))).distinct().coalesce(tasks))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
    return found.union(alone).groupBy("node").agg(F.min("component").alias("component"))
