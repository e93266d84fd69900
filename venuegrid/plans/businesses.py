"""Unified business table: four registers on one schema, tiered and clipped.

``unified_business_sources`` maps each loaded source onto 19 common columns and
adds the fit tier; ``derived_businesses`` keeps the tiered rows and clips them
to the travel-time boundary (one row per containing boundary feature).
Nothing is deduplicated across sources: the same place may appear in several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions.text import street_address
from venuegrid.functions.tiers import FIT_TIERS, fit_category, tier_words
from venuegrid.operators.spatial import clip_to_features
from venuegrid.plans.osm import osm_category, osm_subcategory
from venuegrid.sources.raw import spread

BUSINESS_COLUMNS = (
    "geometry", "source", "source_id", "name", "dba_name", "category", "subcategory",
    "address_street", "address_city", "address_state", "address_zip", "borough", "phone",
    "website", "latitude", "longitude", "bin", "bbl", "fit_category",
)

def _conformed(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    cols = [
        values.get(c, F.lit(None).cast("string")).alias(c)
        for c in BUSINESS_COLUMNS
        if c != "fit_category"
    ]
    return df.select(*cols)


def conform_osm(osm: DataFrame) -> DataFrame:
    return _conformed(osm, {
        "geometry": F.col("geometry"),
        "source": F.lit("osm"),
        "source_id": F.concat(F.col("osm_type"), F.lit("/"), F.col("osm_id").cast("string")),
        "name": F.col("name"),
        "category": osm_category(),
        "subcategory": osm_subcategory(),
        "address_street": street_address("addr_housenumber", "addr_street"),
        "address_city": F.col("addr_city"),
        "address_zip": F.col("addr_postcode"),
        "phone": F.col("phone"),
        "website": F.col("website"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
    })


def conform_licenses(licenses: DataFrame) -> DataFrame:
    return _conformed(licenses, {
        "geometry": F.col("geometry"),
        "source": F.lit("dca_license"),
        "source_id": F.col("license_number"),
        "name": F.col("business_name"),
        "dba_name": F.col("dba_trade_name"),
        "category": F.col("business_category"),
        "subcategory": F.col("license_type"),
        "address_street": street_address("building_number", "street1"),
        "address_city": F.col("city"),
        "address_state": F.col("state"),
        "address_zip": F.col("zip_code"),
        "borough": F.col("borough"),
        "phone": F.col("contact_phone"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "bin": F.col("bin"),
        "bbl": F.col("bbl"),
    })


def conform_food_stores(food: DataFrame) -> DataFrame:
    return _conformed(food, {
        "geometry": F.col("geometry"),
        "source": F.lit("retail_food"),
        "source_id": F.col("license_number"),
        "name": F.col("entity_name"),
        "dba_name": F.col("dba_name"),
        "category": F.lit("food_retail"),
        "subcategory": F.col("establishment_type"),
        "address_street": street_address("street_number", "street_name"),
        "address_city": F.col("city"),
        "address_state": F.col("state"),
        "address_zip": F.col("zip_code"),
        "latitude": F.col("geometry.y"),
        "longitude": F.col("geometry.x"),
    })


def conform_certified(certified: DataFrame) -> DataFrame:
    return _conformed(certified, {
        "geometry": F.col("geometry"),
        "source": F.lit("sbs_certified"),
        "source_id": F.col("account_number"),
        "name": F.col("vendor_formal_name"),
        "dba_name": F.col("vendor_dba"),
        "category": F.col("naics_sector"),
        "subcategory": F.coalesce(F.col("naics_title"), F.col("certification")),
        "address_street": F.col("address_line_1"),
        "address_city": F.col("city"),
        "address_state": F.col("state"),
        "address_zip": F.col("postcode"),
        "borough": F.col("borough"),
        "phone": F.col("telephone"),
        "website": F.col("website"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "bin": F.col("bin"),
        "bbl": F.col("bbl"),
    })


def unified_business_sources(
    osm: DataFrame, licenses: DataFrame, food: DataFrame, certified: DataFrame,
    tiers: dict[str, tuple[str, ...]] = FIT_TIERS,
) -> DataFrame:
    """Bag union of the four conformed sources with their fit tier (may be NULL)."""
    union = (
        conform_osm(osm)
        .unionByName(conform_licenses(licenses))
        .unionByName(conform_food_stores(food))
        .unionByName(conform_certified(certified))
    )
    return union.withColumn("fit_category", fit_category("subcategory", tiers))


def keep_tiered(businesses: DataFrame, tiers: dict[str, tuple[str, ...]] = FIT_TIERS) -> DataFrame:
    """Rows whose subcategory is one of the tier words (pushed below the union)."""
    return businesses.where(F.col("subcategory").isin(*tier_words(tiers)))


def derived_businesses(
    osm: DataFrame, licenses: DataFrame, food: DataFrame, certified: DataFrame,
    boundary: DataFrame, tiers: dict[str, tuple[str, ...]] = FIT_TIERS,
) -> DataFrame:
    """Tiered businesses strictly inside the boundary, once per containing feature."""
    tiered = keep_tiered(unified_business_sources(osm, licenses, food, certified, tiers), tiers)
    clipped = clip_to_features(spread(tiered), boundary)
    return clipped.select(*BUSINESS_COLUMNS)


def derived_businesses_metrics(derived: DataFrame) -> DataFrame:
    """Totals of the derived table in one pass: rows, geocoded, tiered, sources."""
    return derived.agg(
        F.count(F.lit(1)).alias("num_businesses"),
        F.count("geometry").alias("num_geocoded"),
        F.count("fit_category").alias("num_with_fit_category"),
        F.count_distinct("source").alias("num_sources"),
    )
