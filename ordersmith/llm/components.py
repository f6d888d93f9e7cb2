"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.session import remove_stored, stored, stored_and_any


def _both(one: Column, other: Column, rows: DataFrame) -> DataFrame:
    """Two rows (a, b) for each of ``rows``."""
    pair = "struct<a: bigint, b: bigint>"
    return rows.select(F.explode(F.array(one.cast(pair), other.cast(pair))).alias("link")).select("link.a", "link.b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the smallest node of its component.

    Alternates two steps until only stars are left: every node links its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number of
    rounds grows with the logarithm of the number of edges; stars need none.
    Nodes with very many neighbours are aggregated before the shuffle and
    joined by key, so none meets in one task as a group.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        # In every link, a is the larger node. Both ends of a link come from one row, not from a
        # second reading, which keeps the plan small.
        ends = _both(F.struct("a", "b"), F.struct("b", "a"), links).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        # In a star, the centre has larger neighbours only, and every other node has one neighbour.
        nodes, unfinished = stored_and_any(ends, "low < a and low < high")
        least = nodes.select(F.col("a").alias("node"), F.least("a", "low").alias("root"))
        if not unfinished:
            remove_stored(links)
            return least
        large = links.join(least.toDF("b", "low"), "b").select("a", F.col("low").alias("b"))
        small = large.join(large.groupBy("a").agg(F.min("b").alias("low")), "a")
        used = links, nodes
        links = stored(_both(F.struct("a", "low"), F.struct("b", "low"), small).where("a > b").distinct())
        for table in used:
            remove_stored(table)
