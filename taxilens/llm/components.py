"""Connected components of links between ids, without gathering links on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in the links ``a``, ``b``.

    In turn every id's larger, then its smaller neighbours are linked to the smallest one around, until all point
    straight to their component's smallest id. The number of rounds grows with the logarithm of a component's size.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = cut_lineage(large.filter("a != b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        near = large.join(least, "a")
        small = near.select("a", F.col("least").alias("b")).union(near.select(F.col("b").alias("a"), F.col("least").alias("b")))
        new = cut_lineage(small.filter("a != b").distinct())
        # Done when no id has two partners and none that others point to points on.
        settled = new.groupBy("a").count().filter("count > 1").isEmpty() and new.join(new.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty()
        edges = new
        if settled:
            ids = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return ids.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
