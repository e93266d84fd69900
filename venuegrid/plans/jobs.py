"""Entry points: each job opens the raw tables under a folder and returns a DataFrame.

Every function takes ``(spark, raw_dir)``: ``raw_dir`` holds the raw tables as
``<name>.parquet`` (see ``sources.raw``). The steps several tables share
(parsed footprints, derived businesses, containment pairs, enriched buildings,
venue summaries) and the boundary's edge table are stored under the shared
checkpoint folder when a job first needs them; everything after that is lazy
until the caller acts on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.operators import rollups as R
from venuegrid.operators import spatial as S
from venuegrid.operators import venues as V
from venuegrid.plans import buildings as BLD
from venuegrid.plans import businesses as B
from venuegrid.plans import diagnostics as D
from venuegrid.plans import entities as E
from venuegrid.plans import landmarks as LM
from venuegrid.plans import recovery as RC
from venuegrid.plans import reports as RP
from venuegrid.plans import sites as ST
from venuegrid.plans.build import Build
from venuegrid.plans.export import render_documents, write_single_array
from venuegrid.plans.osm import element_triage
from venuegrid.plans.pipeline import export_venue_documents
from venuegrid.plans.pipeline import rebuild_all_tables as _rebuild
from venuegrid.session import new_run_folder
from venuegrid.sources.raw import RawTables


def _b(spark: SparkSession, raw_dir: str) -> Build:
    return Build.open(spark, raw_dir)


# ------------------------------------------------------------------ loads


def load_building_footprints(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).building_footprints


def load_landmarks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).landmarks


def load_certified_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).sbs_certified_businesses


def load_issued_licenses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).issued_licenses


def load_retail_food_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).retail_food_stores


def load_active_corporations(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).active_corporations


def load_osm_businesses_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).osm_businesses


def load_boundary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).boundary


def building_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).building_footprints_centroids


def landmark_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).landmark_centroids


# ------------------------------------------------------------- businesses


def unified_business_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).unified_business_sources


def derived_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).derived_businesses


def derived_businesses_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.derived_businesses_metrics(_b(spark, raw_dir).derived_businesses)


def business_counts_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.business_counts_by_source(_b(spark, raw_dir).derived_businesses)


def business_counts_by_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.business_counts_by_tier(_b(spark, raw_dir).derived_businesses)


def points_in_boundary(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RP.points_in_boundary(S.clip_to_features(b.unified_business_sources, b.boundary))


def tiered_businesses_per_boundary_feature(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    tiered = B.keep_tiered(b.unified_business_sources)
    return RP.tiered_businesses_per_boundary_feature(S.clip_to_features(tiered, b.boundary))


def tiered_businesses_outside_boundary(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    tiered = B.keep_tiered(b.unified_business_sources)
    return RP.tiered_businesses_outside_boundary(S.flag_within_features(tiered, b.boundary))


def food_stores_in_boundary_by_county(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RP.food_stores_in_boundary_by_county(S.flag_within_features(b.retail_food_stores, b.boundary))


def osm_brands_in_boundary(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RP.osm_brands_in_boundary(b.osm_businesses, b.boundary)


# --------------------------------------------------------------- buildings


def landmark_rollup_by_bin(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.landmark_rollup_by_bin(_b(spark, raw_dir).landmarks)


def match_landmarks_by_shape(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return LM.match_landmarks_by_shape(b.landmarks, b.building_footprints)


def certified_rollup_by_bin(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.certified_rollup_by_bin(_b(spark, raw_dir).sbs_certified_businesses)


def building_business_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).building_business_pairs.select(
        "objectid", "bin", "source", "source_id", "fit_category"
    )


def occupied_bins(spark: SparkSession, raw_dir: str) -> DataFrame:
    from venuegrid.plans.buildings import occupied_bins as occupied

    return occupied(_b(spark, raw_dir).building_business_pairs)


def derived_buildings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).derived_buildings


def derived_buildings_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return BLD.derived_buildings_metrics(_b(spark, raw_dir).derived_buildings)


def nearest_building_for_unmatched_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return BLD.nearest_building_for_unmatched(b.derived_businesses, b.building_footprints)


def venue_distinct_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    return E.venue_distinct_businesses(_b(spark, raw_dir).building_business_pairs)


def business_legal_entities(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return E.business_legal_entities(b.unified_business_sources, b.active_corporations)


def place_unlocated_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RC.place_unlocated_businesses(b.unified_business_sources, b.building_footprints)


def tier_registered_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RC.tier_registered_businesses(b.unified_business_sources, b.boundary)


def nearby_venues(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ST.nearby_venues(_b(spark, raw_dir).derived_buildings)


def exhibition_site_selection(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return ST.exhibition_sites(b.derived_buildings, b.derived_businesses)


def venue_business_lists(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.venue_business_lists(_b(spark, raw_dir).building_business_pairs)


def building_best_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.building_best_tier(_b(spark, raw_dir).building_business_pairs)


def building_primary_subcategory(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.building_primary_subcategory(_b(spark, raw_dir).building_business_pairs)


def building_display_name(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RP.building_display_names(b.derived_buildings, b.venue_summary)


def venue_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _b(spark, raw_dir).venue_documents


# ---------------------------------------------------------- venue reports


def venue_name_origins(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RP.venue_name_origins(b.derived_buildings, b.venue_summary)


def primary_subcategory_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.primary_subcategory_distribution(_b(spark, raw_dir).venue_documents)


def venues_by_borough_and_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.venues_by_borough_and_tier(_b(spark, raw_dir).venue_documents)


def landmark_venues_tier1(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.landmark_venues_tier1(_b(spark, raw_dir).venue_documents)


def top_subcategories_by_borough(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.top_subcategories_by_borough(_b(spark, raw_dir).venue_documents)


def tallest_venues_per_borough(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.tallest_venues_per_borough(_b(spark, raw_dir).derived_buildings)


def venue_height_stats_by_tier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.venue_height_stats_by_tier(_b(spark, raw_dir).venue_documents)


def historic_districts_with_venues(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.historic_districts_with_venues(_b(spark, raw_dir).derived_buildings)


def certified_hosts_by_sector(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.certified_hosts_by_sector(_b(spark, raw_dir).derived_buildings)


def multi_source_venues(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.multi_source_venues(_b(spark, raw_dir).building_business_pairs)


def footprint_display_map_tiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.map_tiles(_b(spark, raw_dir).venue_documents)


# ------------------------------------------------------ profiles, samples


def raw_table_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RP.raw_table_profiles(
        {
            "building_footprints": b.building_footprints,
            "landmarks": b.landmarks,
            "sbs_certified_businesses": b.sbs_certified_businesses,
            "issued_licenses": b.issued_licenses,
            "retail_food_stores": b.retail_food_stores,
            "active_corporations": b.active_corporations,
            "osm_businesses": b.osm_businesses,
        }
    )


def osm_tag_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.osm_tag_coverage(_b(spark, raw_dir).osm_businesses)


def sample_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return RP.sample_centroids(
        {
            "building_footprints_centroids": b.building_footprints_centroids,
            "landmark_centroids": b.landmark_centroids,
        }
    )


def footprint_centroid_text(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.footprint_centroid_text(_b(spark, raw_dir).building_footprints_centroids)


def approx_distinct_bins_by_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    names = ("footprints", "landmark_buildings", "certified_vendors", "license_records")
    return RP.approx_distinct_bins({n: raw.table(n).select("bin") for n in names})


def approx_height_quantiles_by_borough(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.approx_height_quantiles_by_borough(_b(spark, raw_dir).footprint_attributes)


def corporations_by_county_and_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.corporations_by_county_and_type(_b(spark, raw_dir).active_corporations)


def license_geocoding_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.license_geocoding_by_status(_b(spark, raw_dir).issued_licenses)


# ------------------------------------------------------------ diagnostics


def orphan_certified_bins(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return D.orphan_certified_bins(b.sbs_certified_businesses, b.footprint_attributes)


def orphan_landmark_bins(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return D.orphan_landmark_bins(b.landmarks, b.footprint_attributes)


def shared_bin_footprints(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.shared_bin_footprints(_b(spark, raw_dir).footprint_attributes)


def businesses_in_several_footprints(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.businesses_in_several_footprints(_b(spark, raw_dir).building_business_pairs)


def blank_bin_footprints_with_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return D.blank_bin_footprints_with_businesses(b.building_footprints, b.building_business_pairs)


def unmatched_tiered_businesses(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return D.unmatched_tiered_businesses(b.derived_businesses, b.building_footprints)


def certified_bin_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    b = _b(spark, raw_dir)
    return D.certified_bin_mismatch(b.sbs_certified_businesses, b.building_footprints)


def footprint_shape_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.footprint_shape_checks(_b(spark, raw_dir).building_footprints)


def invalid_raw_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = RawTables(spark, raw_dir)
    names = ("footprints", "landmark_buildings", "certified_vendors", "license_records", "food_stores")
    return D.invalid_raw_values({n: raw.table(n) for n in names})


def osm_element_triage(spark: SparkSession, raw_dir: str) -> DataFrame:
    return element_triage(RawTables(spark, raw_dir).table("osm_elements"))


def osm_repeated_elements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.osm_repeated_elements(RawTables(spark, raw_dir).table("osm_elements"))


def osm_multi_key_elements(spark: SparkSession, raw_dir: str) -> DataFrame:
    return RP.osm_multi_key_elements(_b(spark, raw_dir).osm_businesses)


# ----------------------------------------------------------------- builds


def rebuild_all_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write all eleven tables under a new folder of the shared root, then export the venue documents; row counts."""
    root = new_run_folder(spark, "tables")
    counts = _rebuild(spark, RawTables(spark, raw_dir), root)
    export_venue_documents(spark, root, f"{root}/venue_documents")
    return counts


def venue_export_single_array(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the venue documents as one JSON array file under the shared root; its elements in file order."""
    rendered = render_documents(_b(spark, raw_dir).venue_documents)
    write_single_array(rendered, f"{new_run_folder(spark, 'venue_export')}/venues.json")
    return rendered.orderBy("bin", "digest").select("json")
