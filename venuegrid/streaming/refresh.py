"""Incremental refresh of the derived business table from appended batches.

A derived business row depends only on its own source row and the fixed
boundary, so new source rows never change existing derived rows: a refresh
derives the rows of the new batch alone and stores them as that batch's
partition of the table. Each batch is written with dynamic partition
overwrite, so rerunning an interrupted or repeated refresh of the same batch
replaces its partition instead of appending it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.plans import businesses as B
from venuegrid.plans import reports as RP
from venuegrid.plans.build import Build
from venuegrid.session import new_run_folder
from venuegrid.sources.raw import RawTables

SOURCES = ("osm_elements", "license_records", "food_stores", "certified_vendors")


def refresh_derived_businesses(
    spark: SparkSession,
    table_path: str,
    batch_id: str,
    osm: DataFrame,
    licenses: DataFrame,
    food: DataFrame,
    certified: DataFrame,
    boundary: DataFrame,
) -> DataFrame:
    """Merge one batch of loaded source rows into the stored table; per-source counts.

    The four frames hold only the batch's new rows, already loaded (typed).
    Returns the per-source row counts of the whole stored table afterwards.
    """
    rows = B.derived_businesses(osm, licenses, food, certified, boundary).withColumn(
        "batch_id", F.lit(batch_id)
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table_path)
    )
    return RP.business_counts_by_source(stored_derived_businesses(spark, table_path))


def stored_derived_businesses(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored table without its batch column."""
    return spark.read.parquet(table_path).select(*B.BUSINESS_COLUMNS)


def refresh_from_deliveries(spark: SparkSession, raw_dir: str, table_path: str | None = None) -> DataFrame:
    """Start the stored table from the source tables, then merge each day's deliveries; return the table.

    ``<source>_batches`` holds rows that reached a source later, with the day in
    ``received_on``. The per-source counts after each refresh are kept beside the
    table, in ``<table_path>_counts``. A rerun with the same path gives the same table.
    """
    table_path = table_path or new_run_folder(spark, "refresh_derived_businesses")
    raw = RawTables(spark, raw_dir)
    batches = [("start", raw), *((day or "undated", new) for day, new in raw.deliveries(SOURCES))]
    for batch_id, tables in batches:
        b = Build(tables)
        counts = refresh_derived_businesses(
            spark, table_path, batch_id, b.osm_businesses, b.issued_licenses, b.retail_food_stores,
            b.sbs_certified_businesses, b.boundary,
        )
        counts.write.mode("overwrite").parquet(f"{table_path}_counts/batch_id={batch_id}")
    return stored_derived_businesses(spark, table_path)
