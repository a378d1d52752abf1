"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehome.llm.staging import stage


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge; ``component`` is the smallest node reachable.

    Alternates two steps until nothing changes. The first hangs every larger
    neighbour of a node on the node's smallest neighbour; the second does the
    same for its smaller neighbours. Trees flatten into stars in a number of
    rounds that grows with the logarithm of the graph's size, so long chains
    are no problem. Minima are aggregated before the shuffle and the joins are
    plain equality joins, so a node with very many edges is split like any
    other skewed key. Every round is written to shared storage.

    Edges with a NULL end are left out; self-loops yield a component of one
    node. Repeated edges change nothing; no edges give no rows.
    """
    a, b = F.col(left), F.col(right)
    whole = edges.where(a.isNotNull() & b.isNotNull()).select(a.alias("a"), b.alias("b"))
    edges = stage(whole.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    loops = edges.where("u = v").select("u")
    links = edges.where("u <> v")
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        links = stage(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("v").alias("node")).union(loops.select(F.col("u").alias("node"))).distinct()
    leaves = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    own = roots.join(leaves.select("node"), "node", "left_anti").withColumn("component", F.col("node"))
    return leaves.union(own)


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free digest of the links (they are distinct)."""
    mixed = F.xxhash64("u", "v")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 32))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
