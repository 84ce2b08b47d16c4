"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Every node points its larger neighbours to the least node it knows."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node points itself and its smaller neighbours to the least of these; links lead downwards."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); component is its least node.

    The links are contracted into stars, large and small ones in turn, until
    nothing changes. The number of turns grows with the logarithm of the number of nodes,
    also for long chains. Each turn is checkpointed. A link of a node to
    itself makes it a node of its own; links with a null are ignored.
    """
    checkpoint_root(links.sparkSession)
    known = links.select("a", "b").where("a is not null and b is not null")
    stars = known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    alone = stars.where("a = b").select(F.col("a").alias("node"))
    stars = stars.where("a <> b")
    before = None
    while True:
        state = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
        if state == before or not state[0]:
            break
        before = state
        stars = _small_star(_large_star(stars)).checkpoint()
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node")).unionByName(alone).join(found.select("node"), "node", "left_anti")
    return found.unionByName(roots.distinct().select("node", F.col("node").alias("component")))
