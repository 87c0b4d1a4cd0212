"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns ``a`` and ``b``) the smallest node it can reach: ``node``, ``component``.

    Alternates two steps until no edge changes: every node passes its smallest
    neighbour to its larger neighbours, then to its smaller ones. Neighbourhoods
    are only ever reduced to their minimum and joined back, so a node with very
    many neighbours is never gathered in one place.
    """
    current = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = current.unionAll(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least)
        current = stored(smaller.where("a != b").distinct(), "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(current.select("b", "b").distinct())
