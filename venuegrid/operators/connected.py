"""Connected groups: everything that shared tokens lead to, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.session import materialize


def connected_groups(members: DataFrame, node: str, token: str) -> DataFrame:
    """Give each ``node`` its ``group``: the smallest node it is connected with.

    Two nodes are connected if they share a ``token``, directly or through others. In
    each turn a node takes the smallest group known under its tokens, and then the
    group of that group, so the number of turns follows the logarithm of the longest
    chain. Every turn is stored, and a lost executor repeats one turn at most. Nodes
    whose token is NULL form groups of their own.
    """
    known = members.select(F.col(node).alias("node"), F.col(token).alias("token")).distinct()
    known = materialize(known, purpose="members")
    groups = known.select("node", F.col("node").alias("group")).distinct()
    while True:
        under = known.join(groups, "node").groupBy("token").agg(F.min("group").alias("least"))
        least = known.join(under, "token").groupBy("node").agg(F.min("least").alias("least"))
        met = groups.join(least, "node", "left").select("node", "group", F.coalesce("least", "group").alias("least"))
        further = met.select(F.col("node").alias("least"), F.col("least").alias("further"))
        moved = met.join(further, "least").select("node", F.col("further").alias("group"), (F.col("further") != F.col("group")).alias("moved"))
        moved = materialize(moved, purpose="groups")
        groups = moved.select("node", "group")
        if moved.where("moved").isEmpty():
            return groups
