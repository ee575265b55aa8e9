"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.common import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Add to each edge (a, b) the smallest b of its a."""
    least = edges.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    return edges.join(least, edges["a"] == least["hub"]).select("a", "b", "low")


def _round(edges: DataFrame) -> DataFrame:
    """One contraction of edges a > b: larger neighbours move to the smallest, then smaller ones."""
    both = edges.union(edges.select("b", "a"))
    outer = (_to_smallest(both).where("b > a")
             .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
    inner = _to_smallest(outer)
    return (inner.select("a", F.col("low").alias("b"))
            .union(inner.where("b != low").select("b", "low")).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` but the roots; root is the group's smallest node.

    ``links`` has two columns of one orderable type. Self links and repeats don't matter.
    The number of contractions grows with the logarithm of the longest chain; only a count
    and a checksum reach the driver.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, edges = mark, stored(_round(edges))
