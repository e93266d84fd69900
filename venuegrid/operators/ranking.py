"""Top-k per group without sending a whole group to one task.

A window over ``partitionBy(group)`` sorts each group in a single task, which
fails when one group holds a large share of the rows. ``top_k_per_group``
first keeps the best k rows inside each (group, salt) bucket, then ranks only
those candidates per group, so the final window sees at most k x buckets rows
per group whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order is assumed).

    ``order`` must break all ties (for instance end with a unique column), so
    the result does not depend on how the rows are split.
    """
    salted = df.withColumn("__salt", F.abs(F.xxhash64(*df.columns)) % salt_buckets)
    w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    candidates = salted.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = candidates.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
    return ranked.drop("__salt", "__r")
