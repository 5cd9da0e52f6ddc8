"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseline.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id in ``links``: the smallest id it can reach.

    Each step points every id at its least neighbour, follows the pointers to their ends and
    links those ends in place of the old ids, until no links are left. All steps are joins and
    minimum aggregates that combine before the shuffle; an id with very many links is never
    gathered in one task.
    """
    edges = stored(
        links.select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).where("u < v").distinct()
    )
    ids = links.select(F.col(a).alias("id")).union(links.select(F.col(b))).distinct()
    known = stored(ids.withColumn("component", F.col("id")))
    while not edges.isEmpty():
        both = edges.union(edges.select("u", "v"))
        least = both.groupBy(F.col("v").alias("id")).agg(F.least(F.min("u"), F.col("id")).alias("root"))
        while True:  # follow pointers, twice as far each time, until all end at a local minimum
            hop = least.select(F.col("id").alias("root"), F.col("root").alias("further"))
            jumped = stored(least.join(hop, "root"))
            least = jumped.select("id", F.col("further").alias("root"))
            if jumped.where("further <> root").isEmpty():
                break
        known = stored(
            known.join(least.select(F.col("id").alias("component"), "root"), "component", "left")
            .select("id", F.coalesce("root", "component").alias("component"))
        )
        moved = (
            edges.join(least.select(F.col("id").alias("u"), F.col("root").alias("ru")), "u")
            .join(least.select(F.col("id").alias("v"), F.col("root").alias("rv")), "v")
            .where("ru <> rv")
        )
        edges = stored(moved.select(F.greatest("ru", "rv").alias("v"), F.least("ru", "rv").alias("u")).distinct())
    return known
