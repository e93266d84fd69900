"""Keep stored venue documents up to date as new source rows arrive.

A batch of rows can change the documents of few buildings: those whose footprints,
landmark or certified records it brings, and those whose footprints hold a new
business. Only these are built again, from all rows received so far, and stored with
the batch. The current document of a building is the one of its latest batch.

Every batch writes folders of its own and reads only its own and earlier ones, so
repeating a batch that stopped part-way replaces what it left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.operators import venues as V
from venuegrid.operators.rollups import usable_key
from venuegrid.plans import buildings as BLD
from venuegrid.plans.build import Build
from venuegrid.session import materialize, new_run_folder
from venuegrid.sources.raw import RawTables

DELIVERED = ("footprints", "landmark_buildings", "certified_vendors", "license_records", "food_stores", "osm_elements")
"""Sources that receive rows later."""


def _store(df: DataFrame, root: str, name: str, batch_id: str) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch=at-{batch_id}")


def _received(spark: SparkSession, root: str, name: str, batch_id: str) -> DataFrame:
    """The rows of a table up to this batch."""
    return spark.read.parquet(f"{root}/{name}").where(F.col("batch") <= f"at-{batch_id}")


def refresh_venue_documents(spark: SparkSession, root: str, batch_id: str, new: RawTables) -> DataFrame:
    """Merge one batch of raw rows into the tables under ``root``; return all current documents.

    ``new`` holds the batch's rows alone, except for the boundary, which stays the same.
    Batches come in ascending text order of ``batch_id``.
    """
    this = f"at-{batch_id}"
    loaded = Build(new)
    brought = {
        "footprints": loaded.building_footprints,
        "landmarks": loaded.landmarks,
        "certified": loaded.sbs_certified_businesses,
        "businesses": loaded.derived_businesses,
    }
    for name, rows in brought.items():
        _store(rows, root, name, batch_id)
    tables = {name: _received(spark, root, name, batch_id) for name in brought}
    arrived = {name: rows.where(F.col("batch") == this) for name, rows in tables.items()}
    in_new = BLD.building_business_pairs(arrived["footprints"], tables["businesses"])
    in_old = BLD.building_business_pairs(tables["footprints"].where(F.col("batch") < this), arrived["businesses"])
    _store(in_new.unionByName(in_old), root, "pairs", batch_id)
    pairs = _received(spark, root, "pairs", batch_id)

    sources = [arrived["footprints"], arrived["landmarks"], arrived["certified"], pairs.where(F.col("batch") == this)]
    bins = [rows.where(usable_key("bin")).select("bin") for rows in sources]
    affected = bins[0].union(bins[1]).union(bins[2]).union(bins[3]).distinct()
    affected = materialize(affected, spark, "affected")
    footprints, landmarks, certified, pairs = (
        rows.join(affected, "bin", "left_semi") for rows in (tables["footprints"], tables["landmarks"], tables["certified"], pairs)
    )
    buildings = BLD.derived_buildings(footprints, landmarks, certified, pairs)
    _store(V.venue_documents(buildings, V.venue_summary(pairs), keep=["objectid"]), root, "documents", batch_id)
    return stored_venue_documents(spark, root, batch_id)


def stored_venue_documents(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """The documents as they are after a batch."""
    return _latest(_received(spark, root, "documents", batch_id)).select(*V.VENUE_DOCUMENT_COLUMNS)


def _latest(documents: DataFrame) -> DataFrame:
    latest = documents.groupBy("bin").agg(F.max("batch").alias("batch"))
    return documents.join(latest, ["bin", "batch"], "left_semi")


def changed_documents(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """The documents that a batch added or changed, with ``objectid``, ``change`` and ``changed_fields``.

    A document belongs to the footprint with its ``objectid``. Only what the batch
    built again is compared, with what was current before.
    """
    this = F.col("batch") == f"at-{batch_id}"
    documents = _received(spark, root, "documents", batch_id)
    new = documents.where(this).dropDuplicates(["objectid"]).drop("batch")
    before = _latest(documents.where(~this)).dropDuplicates(["objectid"])
    before = before.select("objectid", F.struct(*V.VENUE_DOCUMENT_COLUMNS).alias("before"))
    differs = [F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in sorted(V.VENUE_DOCUMENT_COLUMNS)]
    is_new = F.col("before").isNull()
    compared = new.join(before, "objectid", "left").withColumns({
        "change": F.when(is_new, "added").otherwise("changed"),
        "changed_fields": F.when(is_new, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))),
    })
    return compared.where(is_new | (F.size("changed_fields") > 0)).drop("before")


def venue_changes_by_delivery(spark: SparkSession, raw_dir: str, root: str | None = None) -> DataFrame:
    """Which venues each later delivery of source rows adds or changes, and in which fields.

    The documents concerned are written as JSON, one folder per delivery under
    ``<root>/changes``. A rerun on the same ``root`` writes the same again.
    """
    root = root or new_run_folder(spark, "venue_changes")
    raw = RawTables(spark, raw_dir)
    # Sorts before every day.
    refresh_venue_documents(spark, root, "", raw)
    days = []
    for day, new in raw.deliveries(DELIVERED):
        refresh_venue_documents(spark, root, day, new)
        changes = materialize(changed_documents(spark, root, day), purpose="changes")
        written = changes.select("objectid", *V.VENUE_DOCUMENT_COLUMNS).write.mode("overwrite")
        written.option("ignoreNullFields", False).json(f"{root}/changes/received_on={day}")
        days.append(changes.select(F.lit(day).alias("received_on"), "objectid", "bin", "change", "changed_fields"))
    kind = "received_on string, objectid string, bin string, change string, changed_fields array<string>"
    return reduce(DataFrame.unionByName, days, spark.createDataFrame([], kind))
