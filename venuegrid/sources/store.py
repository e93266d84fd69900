"""Stored tables that are replaced only when the new one is complete.

Every write goes to a folder of its own; a log in the same root then names it as the
table's current folder. Readers see the old table until that line is there, so a write
that fails changes nothing. Each line also says which input the table came from and the
counts that were taken while it was written. Earlier folders stay, and can be removed
by whoever runs the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

_LOG = "position long, run string, name string, folder string, inputs string, counts map<string,long>"


class TableStore:
    """The tables under ``root``, a folder that every executor can reach. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> list[Row]:
        """One row per finished write, oldest first."""
        try:
            rows = self.spark.read.schema(_LOG).json(f"{self.root}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return rows.orderBy("position").collect()

    def read(self, name: str) -> DataFrame:
        """The current table of that name."""
        folders = [r.folder for r in self.log() if r.name == name]
        if not folders:
            raise KeyError(f"no stored table {name!r} under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{folders[-1]}")

    def replace(self, name: str, df: DataFrame, run: str = "", inputs: str | None = None, counts: Mapping[str, str] = {}) -> dict[str, int]:
        """Write ``df`` as the new table ``name`` in one pass; return its ``rows`` and the other counts.

        ``counts`` maps names to aggregate expressions over the columns of ``df``.
        """
        seen = Observation()
        measures = [F.count(F.lit(1)).alias("rows"), *[F.expr(e).alias(c) for c, e in counts.items()]]
        folder = f"{name}/{uuid.uuid4().hex}"
        df.observe(seen, *measures).write.parquet(f"{self.root}/{folder}")
        found = dict(seen.get)
        position = max((r.position for r in self.log()), default=0) + 1
        line = self.spark.createDataFrame([(position, run, name, folder, inputs, found)], _LOG)
        line.coalesce(1).write.mode("append").json(f"{self.root}/log")
        return found
