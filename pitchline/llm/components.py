"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """Name every linked node's component by its smallest node.

    ``links`` has columns ``a`` and ``b`` in any order, repeats allowed; links to itself or to null
    count for nothing. Returns ``node`` and ``component_id`` for nodes that have a link; no links
    give no rows. Every step hangs each node's larger neighbours, then its smaller ones, on the
    smallest node it knows, so a chain of n nodes needs about log(n) steps and the number of links
    never grows. Only counts reach the driver.
    """
    links = written(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        links = written(_hang_smaller(_hang_larger(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Tells whether a step changed anything."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()
