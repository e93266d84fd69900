"""Connected components of a large set of links, without gathering any group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.session import materialize


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows of (``node``, ``component``), the smallest node of each component, for all linked nodes.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to the smallest node it knows. The
    result of each round is written, so a lost executor repeats one round only. The number of rounds follows the logarithm of
    the longest path.
    """
    link = lambda x, y: F.struct(F.greatest(x, y).alias("node"), F.least(x, y).alias("component")).alias("l")
    edges = links.select(link(F.col(a), F.col(b))).select("l.*").where("node <> component").distinct()
    edges = materialize(edges, purpose="links")
    while not _finished(edges):
        both = edges.union(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        large = both.join(least.withColumn("least", F.least("least", "node")), "node").where("component > node")
        large = large.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").where("component <> least")
        small = small.select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = materialize(small.union(least.withColumnRenamed("least", "component")).distinct(), purpose="links")
    return edges


def _finished(edges: DataFrame) -> bool:
    """Whether every node has one component, which is no node itself."""
    ends = edges.select("node", F.lit(1).alias("own"), F.lit(0).alias("above")).union(
        edges.select("component", F.lit(0), F.lit(1)).distinct()
    )
    sums = ends.groupBy("node").agg(F.sum("own").alias("own"), F.sum("above").alias("above"))
    return sums.where("own > 1 or (own > 0 and above > 0)").isEmpty()
