"""Connected components of a graph that lies distributed over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfact.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Node and root (the smallest node of its component) for every node in ``edges`` (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node it knows. Minima are
    combined before they are shuffled, so a node with many links is no problem.
    """
    links = stored(_ordered(edges), "links")
    seen = None
    while (state := _fingerprint(links)) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_ordered(_to_smallest(_to_smallest(both, larger=True), larger=False)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node a to the smaller b."""
    pair = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pair.distinct()


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.distinct()
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
