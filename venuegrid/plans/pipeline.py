"""Full rebuild: every stored table from the raw inputs, in dependency order.

Each table is written in full beside the old one and replaces it once complete, with its
counts taken during the write. Tables that depend on it read the stored one, so a lost
executor only recomputes the current step. A run that stopped part-way goes on with the
tables that are missing or whose raw files have changed since; after a finished run all
tables are built afresh.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from venuegrid.operators import venues as V
from venuegrid.plans import buildings as BLD
from venuegrid.plans import businesses as B
from venuegrid.plans import loads as L
from venuegrid.plans.osm import load_osm_businesses
from venuegrid.sources.files import write_documents
from venuegrid.sources.raw import RawTables, spread
from venuegrid.sources.store import TableStore

PAIRS = "building_business_pairs"
"""Building and business pairs, stored once for the buildings and the document export."""

_BUSINESS_INPUTS = ("osm_elements", "license_records", "food_stores", "certified_vendors", "boundary_features")
_GEOCODED = {"geocoded": "count(geometry)"}


class Step(NamedTuple):
    """How a stored table is made."""

    inputs: tuple[str, ...]
    """All raw tables it comes from, also through other stored tables."""
    build: Callable[[RawTables, TableStore], DataFrame]
    counts: dict[str, str] = {}
    """What is counted besides its rows."""


#: All stored tables; each comes after those it reads.
STEPS = {
    "building_footprints": Step(
        ("footprints",), lambda raw, stored: L.load_building_footprints(spread(raw.table("footprints")))
    ),
    "landmarks": Step(("landmark_buildings",), lambda raw, stored: L.load_landmarks(raw.table("landmark_buildings"))),
    "sbs_certified_businesses": Step(
        ("certified_vendors",), lambda raw, stored: L.load_certified_businesses(raw.table("certified_vendors")), _GEOCODED
    ),
    "issued_licenses": Step(
        ("license_records",), lambda raw, stored: L.load_issued_licenses(raw.table("license_records")),
        _GEOCODED | {"active": "count_if(license_status = 'Active')"},
    ),
    "retail_food_stores": Step(
        ("food_stores",), lambda raw, stored: L.load_retail_food_stores(raw.table("food_stores")), _GEOCODED
    ),
    "active_corporations": Step(
        ("corporations",), lambda raw, stored: L.load_active_corporations(raw.table("corporations"))
    ),
    "osm_businesses": Step(
        ("osm_elements",), lambda raw, stored: load_osm_businesses(raw.table("osm_elements")), {"named": "count(name)"}
    ),
    "building_footprints_centroids": Step(
        ("footprints",), lambda raw, stored: L.building_centroids(stored.read("building_footprints")),
        {"with_centroid": "count(centroid)"},
    ),
    "landmark_centroids": Step(
        ("landmark_buildings",), lambda raw, stored: L.landmark_centroids(stored.read("landmarks")),
        {"with_centroid": "count(centroid)"},
    ),
    "derived_businesses": Step(
        _BUSINESS_INPUTS,
        lambda raw, stored: B.derived_businesses(
            stored.read("osm_businesses"), stored.read("issued_licenses"), stored.read("retail_food_stores"),
            stored.read("sbs_certified_businesses"), L.load_boundary(raw.table("boundary_features")),
        ),
        _GEOCODED | {"tiered": "count(fit_category)"},
    ),
    PAIRS: Step(
        ("footprints", *_BUSINESS_INPUTS),
        lambda raw, stored: BLD.building_business_pairs(stored.read("building_footprints"), stored.read("derived_businesses")),
    ),
    "derived_buildings": Step(
        ("footprints", "landmark_buildings", *_BUSINESS_INPUTS),
        lambda raw, stored: BLD.derived_buildings(
            stored.read("building_footprints"), stored.read("landmarks"), stored.read("sbs_certified_businesses"), stored.read(PAIRS)
        ),
        {"with_landmark": "count_if(is_landmark)", "with_certified": "count_if(has_sbs_business)"},
    ),
}


def store_table(spark: SparkSession, raw: RawTables, root: str, name: str, run: str = "") -> dict[str, int]:
    """Build one table from the raw tables and the stored ones, replace it under ``root`` and return its counts."""
    step, stored = STEPS[name], TableStore(spark, root)
    # The files are listed first: a change during the build then shows as a change.
    version = raw.version(*step.inputs)
    return stored.replace(name, step.build(raw, stored), run, version, step.counts)


def rebuild_all_tables(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Build every stored table under ``root``; return (table_name, row_count).

    If the last run into ``root`` did not finish, its tables are kept as long as the
    files they came from are the same. Tables from frames in memory are always built again.
    """
    log = [r for r in TableStore(spark, root).log() if r.run]
    run = log[-1].run if log else ""
    done = {r.name: r for r in log if r.run == run}
    if not run or done.keys() == STEPS.keys():
        run, done = uuid.uuid4().hex, {}
    rows = {}
    for name, step in STEPS.items():
        kept = done.get(name)
        if kept and kept.inputs and kept.inputs == raw.version(*step.inputs):
            rows[name] = kept.counts["rows"]
        else:
            rows[name] = store_table(spark, raw, root, name, run)["rows"]
    del rows[PAIRS]
    return spark.createDataFrame(list(rows.items()), "table_name string, row_count long")


def export_venue_documents(spark: SparkSession, root: str, out_path: str) -> int:
    """Separate export step: venue documents from the stored tables as JSON Lines."""
    stored = TableStore(spark, root)
    docs = V.venue_documents(stored.read("derived_buildings"), V.venue_summary(stored.read(PAIRS)))
    write_documents(docs, out_path)
    return spark.read.text(out_path).count()
