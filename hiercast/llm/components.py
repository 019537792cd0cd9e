"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.session import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of the edges (a, b): the smallest node that it is connected to.

    Every round links neighbours to their smallest common neighbour, from the larger side and
    then from the smaller, until each component is a star. Minimums are taken before
    the shuffle, so nodes with very many neighbours are no trouble. Each round is stored.
    """
    def linked(table: DataFrame) -> DataFrame:
        return table.where("a != b").distinct()

    edges = scratch_table(linked(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "edges")
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select("b", "b").distinct())
        state = found
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = linked(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        larger = scratch_table(larger, "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = scratch_table(linked(smaller.unionAll(least.select("a", F.col("least").alias("b")))), "edges")
