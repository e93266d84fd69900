"""One build over a set of raw tables: every table of the pipeline.

``Build`` wires the loaders, the business unification, the containment join,
the enrichment and the venue documents together. Each table is a property
computed once per ``Build``.

The tables that several later steps read (parsed footprints, derived
businesses, containment pairs, enriched buildings, per-bin venue summaries)
are written once to the session's shared checkpoint folder when first used.
That computes each once, cuts the lineage so a lost executor recomputes only
the current step, and keeps the optimizer from copying the heavy shape
expressions into every pushed-down filter of the later plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from venuegrid.operators import venues as V
from venuegrid.plans import businesses as B
from venuegrid.plans import buildings as BLD
from venuegrid.plans import loads as L
from venuegrid.plans.osm import load_osm_businesses
from venuegrid.session import materialize
from venuegrid.sources.raw import RawTables, spread


class Build:
    """Tables of one pipeline run over ``raw``; shared steps are checkpointed."""

    def __init__(self, raw: RawTables, materialize: bool = True):
        self.raw = raw
        self.spark = raw.spark
        self.materialize = materialize

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """Store a table that several steps read under the shared root; read it back."""
        if not self.materialize:
            return df
        return materialize(df, self.spark, f"build/{name}")

    @classmethod
    def open(cls, spark: SparkSession, raw_dir: str) -> "Build":
        return cls(RawTables(spark, raw_dir))

    # raw layer ------------------------------------------------------------
    @cached_property
    def building_footprints(self) -> DataFrame:
        return self._shared(L.load_building_footprints(spread(self.raw.table("footprints"))), "footprints")

    @cached_property
    def footprint_attributes(self) -> DataFrame:
        """The footprints for steps that need no shapes: nothing is stored, and only the columns in use are read."""
        return L.load_building_footprints(self.raw.table("footprints"))

    @cached_property
    def landmarks(self) -> DataFrame:
        return L.load_landmarks(self.raw.table("landmark_buildings"))

    @cached_property
    def sbs_certified_businesses(self) -> DataFrame:
        return L.load_certified_businesses(self.raw.table("certified_vendors"))

    @cached_property
    def issued_licenses(self) -> DataFrame:
        return L.load_issued_licenses(self.raw.table("license_records"))

    @cached_property
    def retail_food_stores(self) -> DataFrame:
        return L.load_retail_food_stores(self.raw.table("food_stores"))

    @cached_property
    def active_corporations(self) -> DataFrame:
        return L.load_active_corporations(self.raw.table("corporations"))

    @cached_property
    def osm_businesses(self) -> DataFrame:
        return load_osm_businesses(self.raw.table("osm_elements"))

    @cached_property
    def boundary(self) -> DataFrame:
        return L.load_boundary(self.raw.table("boundary_features"))

    # derived layer --------------------------------------------------------
    @cached_property
    def building_footprints_centroids(self) -> DataFrame:
        return L.building_centroids(self.building_footprints)

    @cached_property
    def landmark_centroids(self) -> DataFrame:
        return L.landmark_centroids(self.landmarks)

    @cached_property
    def unified_business_sources(self) -> DataFrame:
        return B.unified_business_sources(
            self.osm_businesses, self.issued_licenses, self.retail_food_stores,
            self.sbs_certified_businesses,
        )

    @cached_property
    def derived_businesses(self) -> DataFrame:
        return self._shared(B.derived_businesses(
            self.osm_businesses, self.issued_licenses, self.retail_food_stores,
            self.sbs_certified_businesses, self.boundary,
        ), "derived_businesses")

    @cached_property
    def building_business_pairs(self) -> DataFrame:
        return self._shared(
            BLD.building_business_pairs(self.building_footprints, self.derived_businesses), "pairs"
        )

    @cached_property
    def derived_buildings(self) -> DataFrame:
        return self._shared(BLD.derived_buildings(
            self.building_footprints, self.landmarks, self.sbs_certified_businesses,
            self.building_business_pairs,
        ), "derived_buildings")

    @cached_property
    def venue_summary(self) -> DataFrame:
        return self._shared(V.venue_summary(self.building_business_pairs), "venue_summary")

    @cached_property
    def venue_documents(self) -> DataFrame:
        return V.venue_documents(self.derived_buildings, self.venue_summary)
