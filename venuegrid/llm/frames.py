"""DataFrame helpers of the text operators: Arrow-computed columns and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from venuegrid.llm.textarrays import slices

PARTS = 16


def table(spark, raw_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{raw_dir}/{name}.parquet")


def with_arrow_columns(
    df: DataFrame,
    text: str,
    added: str,
    compute: Callable[[pa.Array], Iterable],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add columns that ``compute`` derives from the text column of a bounded slice of rows.

    ``added`` is the schema of the new columns as DDL; ``compute`` returns one
    array or list per new column. Columns in ``drop`` are read but not returned,
    and a new column replaces an old one of the same name.
    """
    new = T.StructType.fromDDL(added)
    gone = {f.name.lower() for f in new} | {d.lower() for d in drop}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    names = [f.name for f in kept]
    kinds = [to_arrow_type(f.dataType) for f in new]

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(n) for n in names]
                columns += [pa.array(c, k) for c, k in zip(compute(part.column(text)), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *new.names])

    return df.mapInArrow(run, T.StructType([*kept, *new.fields]))


def smallest_hashes(df: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """For each group the ``size`` smallest distinct hashes of ``key``, as (``group``, ``sample_key``).

    An even sample of distinct keys whose rows do not depend on partitioning;
    copies of one key count once. Each group is thinned in ``PARTS`` parts first,
    so the last step reads at most ``PARTS`` times ``size`` keys of it.
    """
    keys = df.select(group, F.xxhash64(key).alias("sample_key")).where(F.col(group).isNotNull()).distinct()
    for part in ([group, F.pmod("sample_key", F.lit(PARTS))], [group]):
        place = F.row_number().over(Window.partitionBy(*part).orderBy("sample_key"))
        keys = keys.withColumn("sample_place", place).where(F.col("sample_place") <= size).drop("sample_place")
    return keys


def remainder(column: str, divisor: int) -> F.Column:
    """The CRC-32 of the column's text modulo ``divisor`` (null counts as an empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
