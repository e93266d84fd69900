"""Access to the raw input tables of one build.

The raw tables are stored as Parquet with every CSV field kept as text, one
table per source, under a common folder (``<root>/<name>.parquet``). A
``RawTables`` object opens them lazily; nothing is read until a query runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw sources of the pipeline, by table name.
RAW_TABLE_NAMES = (
    "footprints",
    "landmark_buildings",
    "certified_vendors",
    "license_records",
    "food_stores",
    "corporations",
    "osm_elements",
    "boundary_features",
)


@dataclass
class RawTables:
    """Lazily opened raw tables under ``root``; ``overrides`` replace any of them."""

    spark: SparkSession
    root: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise KeyError(f"no raw table {name!r}")
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def version(self, *names: str) -> str | None:
        """Changes whenever a file of these tables does; None if one of them is no table of files.

        Only the list of files is read, not what they hold.
        """
        if self.root is None or any(n in self.overrides for n in names):
            return None
        paths = [f"{self.root.rstrip('/')}/{n}.parquet" for n in names]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return files.agg(F.format_string("%d files, %x", F.count("*"), digest)).head()[0]

    def with_tables(self, **frames: DataFrame) -> "RawTables":
        return RawTables(self.spark, self.root, {**self.overrides, **frames})

    def deliveries(self, names: Sequence[str]) -> Iterator[tuple[str | None, "RawTables"]]:
        """Each day of later deliveries with that day's rows alone, ascending.

        ``<name>_batches`` holds the rows that reached a source later, with the day in
        ``received_on``. Tables that are not named stay as they are.
        """
        later = {name: self.table(f"{name}_batches") for name in names}
        days = None
        for df in later.values():
            days = df.select("received_on") if days is None else days.union(df.select("received_on"))
        for (day,) in days.distinct().orderBy("received_on").collect():
            of_day = F.col("received_on").eqNullSafe(F.lit(day))
            yield day, self.with_tables(**{n: df.where(of_day).drop("received_on") for n, df in later.items()})


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when it has fewer.

    Parsing shapes and testing containment are CPU-heavy. A large input
    already arrives in many splits and is left alone; a small file read as one
    or two splits would otherwise run on one core while the rest idle.
    Streaming inputs are left as they are.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
