"""Reports over the built tables: run metrics, profiles, counts and shortlists.

Each function takes the DataFrames it reads and returns a small result
DataFrame. They are aggregations with map-side partial aggregation; rankings
use the salted top-k of ``operators.ranking`` so a dominant group never lands
in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G
from venuegrid.functions.text import borough_of
from venuegrid.functions.tiers import fit_category, tier_words
from venuegrid.operators.ranking import top_k_per_group
from venuegrid.operators.rollups import usable_key
from venuegrid.operators.spatial import clip_to_features
from venuegrid.operators.venues import display_name, name_origin
from venuegrid.plans.businesses import keep_tiered
from venuegrid.plans.osm import BUSINESS_KEYS, osm_subcategory


def _count() -> Column:
    return F.count(F.lit(1))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ business counts


def business_counts_by_source(derived: DataFrame) -> DataFrame:
    return derived.groupBy("source").agg(_count().alias("n")).orderBy("source")


def business_counts_by_tier(derived: DataFrame) -> DataFrame:
    return (
        derived.where(F.col("fit_category").isNotNull())
        .groupBy("fit_category")
        .agg(_count().alias("n"))
        .orderBy("fit_category")
    )


def osm_tag_coverage(osm: DataFrame, keys: tuple[str, ...] = BUSINESS_KEYS) -> DataFrame:
    """Rows carrying each business key, zero counts omitted; one scan."""
    counts = osm.agg(*[F.count(k).alias(k) for k in keys])
    long = counts.unpivot([], list(keys), "tag_key", "element_count")
    return long.where(F.col("element_count") > 0)


# --------------------------------------------------------------- raw profiles

def raw_table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, column and conditional counts per loaded table, one pass each.

    ``tables`` maps the table names building_footprints, landmarks,
    sbs_certified_businesses, issued_licenses, retail_food_stores,
    active_corporations and osm_businesses to their loaded DataFrames.
    """
    null_long = F.lit(None).cast("long")
    rows = []
    for name, df in tables.items():
        geocoded = (
            F.count("geometry") if name in ("issued_licenses", "retail_food_stores") else null_long
        )
        active = F.count_if(F.col("license_status") == "Active") if name == "issued_licenses" else null_long
        named = F.count("name") if name == "osm_businesses" else null_long
        rows.append(
            df.agg(
                F.lit(name).alias("table_name"),
                _count().alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
                geocoded.cast("long").alias("geocoded_count"),
                active.cast("long").alias("active_count"),
                named.cast("long").alias("named_count"),
            )
        )
    return union_all(rows)


def sample_centroids(tables: dict[str, DataFrame]) -> DataFrame:
    """One real centroid per centroid table as 'POINT (x y)' text, or 'N/A'.

    The smallest centroid (by x, then y) is chosen, so reruns agree.
    """
    rows = []
    for name, df in tables.items():
        c = F.min(F.col("centroid"))
        rows.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(G.point_wkt(c), F.lit("N/A")).alias("sample_centroid"),
            )
        )
    return union_all(rows)


def footprint_centroid_text(centroids: DataFrame) -> DataFrame:
    return centroids.select("objectid", G.point_wkt("centroid").alias("centroid_wkt"))


# ------------------------------------------------------------- venue reports


def building_display_names(buildings: DataFrame, summary: DataFrame) -> DataFrame:
    """objectid, bin and display name of every enriched building row."""
    d = buildings.select("objectid", "bin", "name").join(
        summary.select("bin", "best_business_name"), "bin", "left"
    )
    return d.select("objectid", "bin", display_name("name", "best_business_name", "bin").alias("display_name"))


def venue_name_origins(buildings: DataFrame, summary: DataFrame) -> DataFrame:
    d = buildings.select("bin", "name").join(summary.select("bin", "best_business_name"), "bin", "left")
    origin = name_origin("name", "best_business_name", "bin")
    return d.groupBy(origin.alias("origin")).agg(_count().alias("n"))


def primary_subcategory_distribution(documents: DataFrame) -> DataFrame:
    return documents.groupBy("bestFitCategory", "primarySubcategory").agg(_count().alias("venues"))


def venues_by_borough_and_tier(documents: DataFrame) -> DataFrame:
    return documents.groupBy("borough", "bestFitCategory").agg(
        _count().alias("venues"), F.sum("businessCount").cast("long").alias("businesses")
    )


def landmark_venues_tier1(documents: DataFrame) -> DataFrame:
    return documents.where(
        F.col("isLandmark") & (F.col("bestFitCategory") == F.lit("tier_1_high_fit"))
    ).select("bin", "name", "borough", "isIndividualLandmark", "stylePrimary", "businessCount")


def venue_height_stats_by_tier(documents: DataFrame) -> DataFrame:
    return documents.groupBy("bestFitCategory").agg(
        _count().alias("venues"),
        F.count("heightRoof").alias("measured"),
        F.avg("heightRoof").alias("avg_height"),
        F.max("heightRoof").alias("max_height"),
    )


def top_subcategories_by_borough(documents: DataFrame, k: int = 3) -> DataFrame:
    entries = documents.select("borough", F.explode("containedBusinesses").alias("e")).select(
        "borough", F.col("e.subcategory").alias("subcategory")
    ).where(F.col("subcategory").isNotNull())
    counted = entries.groupBy("borough", "subcategory").agg(_count().alias("entries"))
    ranked = top_k_per_group(
        counted, ["borough"], [F.col("entries").desc(), F.col("subcategory").asc()], k
    )
    return ranked.select("borough", F.col("rank").cast("int").alias("rank"), "subcategory", "entries")


def tallest_venues_per_borough(buildings: DataFrame, k: int = 5) -> DataFrame:
    """Five tallest distinct footprints (by objectid) per borough."""
    distinct = (
        buildings.where(F.col("height_roof").isNotNull())
        .select("objectid", "bin", "height_roof", borough_of("base_bbl").alias("borough"))
        .dropDuplicates(["objectid"])
    )
    ranked = top_k_per_group(
        distinct, ["borough"], [F.col("height_roof").desc(), F.col("objectid").asc()], k
    )
    return ranked.select(
        "borough", F.col("rank").cast("int").alias("rank"), "objectid", "bin", "height_roof"
    )


def historic_districts_with_venues(buildings: DataFrame) -> DataFrame:
    rows = buildings.where(F.col("historic_districts").isNotNull()).select(
        F.explode(F.split("historic_districts", "; ", -1)).alias("historic_district"),
        "is_individual_landmark",
    )
    return rows.groupBy("historic_district").agg(
        _count().alias("venues"), F.count_if("is_individual_landmark").alias("individual")
    )


def certified_hosts_by_sector(buildings: DataFrame) -> DataFrame:
    rows = buildings.where(F.col("has_sbs_business") & F.col("sbs_naics_sectors").isNotNull()).select(
        F.explode(F.split("sbs_naics_sectors", "; ", -1)).alias("naics_sector")
    )
    return rows.groupBy("naics_sector").agg(_count().alias("venues"))


def multi_source_venues(pairs: DataFrame) -> DataFrame:
    per_bin = pairs.where(usable_key("bin")).groupBy("bin").agg(
        F.array_sort(F.collect_set("source")).alias("s")
    )
    return per_bin.where(F.size("s") >= 2).select(
        "bin", F.size("s").cast("int").alias("source_count"), F.array_join("s", ",").alias("sources")
    )


def map_tiles(documents: DataFrame, zoom: int = 15) -> DataFrame:
    """Venues and businesses per Web-Mercator tile at ``zoom``, for map display.

    Each venue falls in the tile of its centroid; a tile row carries counts
    of venues, landmark venues and listed businesses, and the number of venues
    per best tier.
    """
    n = float(2**zoom)
    lat = F.radians(F.col("latitude"))
    tx = F.floor((F.col("longitude") + 180.0) / 360.0 * n)
    ty = F.floor((F.lit(1.0) - F.log(F.tan(lat) + F.lit(1.0) / F.cos(lat)) / F.lit(3.141592653589793)) / 2.0 * n)
    located = documents.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(F.lit(zoom).alias("zoom"), tx.cast("long").alias("tile_x"), ty.cast("long").alias("tile_y")).agg(
        _count().alias("venues"),
        F.count_if("isLandmark").alias("landmark_venues"),
        F.sum("businessCount").cast("long").alias("businesses"),
        F.count_if(F.col("bestFitCategory") == "tier_1_high_fit").alias("tier_1_venues"),
        F.count_if(F.col("bestFitCategory") == "tier_2_strong_potential").alias("tier_2_venues"),
        F.count_if(F.col("bestFitCategory") == "tier_3_worth_exploring").alias("tier_3_venues"),
        F.avg("latitude").alias("mean_latitude"),
        F.avg("longitude").alias("mean_longitude"),
    )


# ----------------------------------------------------------- boundary reports


def points_in_boundary(clipped_unified: DataFrame) -> DataFrame:
    return clipped_unified.select("source", "source_id", "subcategory", "fit_category", "feature_id")


def tiered_businesses_per_boundary_feature(clipped_unified: DataFrame) -> DataFrame:
    return (
        clipped_unified.where(F.col("fit_category").isNotNull())
        .groupBy("feature_id", "fit_category")
        .agg(_count().alias("n"))
    )


def tiered_businesses_outside_boundary(flagged_tiered: DataFrame) -> DataFrame:
    """Per source and location presence, tiered rows no feature contains."""
    return (
        flagged_tiered.where(~F.col("within"))
        .groupBy("source", F.col("geometry").isNotNull().alias("has_location"))
        .agg(_count().alias("n"))
    )


def food_stores_in_boundary_by_county(flagged_food: DataFrame) -> DataFrame:
    return (
        flagged_food.where(F.col("within"))
        .groupBy("county")
        .agg(
            _count().alias("stores"),
            F.count_if(F.col("establishment_type").isin(*tier_words())).alias("tiered"),
        )
    )


# ------------------------------------------------------------- map elements


def osm_multi_key_elements(osm: DataFrame, keys: tuple[str, ...] = BUSINESS_KEYS) -> DataFrame:
    from venuegrid.plans.osm import osm_category, osm_subcategory

    present = F.filter(
        F.array(*[F.when(F.col(k).isNotNull(), F.concat(F.lit(f"{k}="), F.col(k))) for k in keys]),
        lambda x: x.isNotNull(),
    )
    rows = osm.withColumn("__present", present).where(F.size("__present") >= 2)
    return rows.select(
        "osm_type",
        "osm_id",
        osm_category().alias("category"),
        osm_subcategory().alias("subcategory"),
        F.array_join(F.slice("__present", 2, F.size("__present") - 1), ";").alias("overridden"),
    )


def osm_repeated_elements(elements: DataFrame) -> DataFrame:
    """(type, id) delivered more than once, and whether all copies are equal.

    Tags are compared as maps: entries are sorted into an array first, since
    Spark cannot compare map values directly.
    """
    content = F.struct(
        F.col("lat"), F.col("lon"), F.col("center"),
        F.array_sort(F.map_entries("tags")).alias("tags"),
        F.col("tags").isNull().alias("no_tags"),
    )
    per = elements.groupBy("type", "id").agg(
        _count().alias("copies"),
        F.min(content).alias("lo"),
        F.max(content).alias("hi"),
    )
    return per.where(F.col("copies") > 1).select(
        F.col("type").alias("osm_type"),
        F.col("id").alias("osm_id"),
        "copies",
        F.coalesce(F.col("lo").eqNullSafe(F.col("hi")), F.lit(False)).alias("identical"),
    )


def osm_brands_in_boundary(osm: DataFrame, boundary: DataFrame) -> DataFrame:
    """Brand of each tiered map business inside the boundary, counted per brand and tier.

    Every delivered copy of an element counts under its own brand, once for each
    boundary feature that contains it.
    """
    tiered = osm.where(F.col("brand").isNotNull()).select("geometry", "brand", osm_subcategory().alias("subcategory"))
    tiered = keep_tiered(tiered).select("geometry", "brand", fit_category("subcategory").alias("fit_category"))
    return clip_to_features(tiered, boundary).groupBy("brand", "fit_category").agg(_count().alias("n"))


# -------------------------------------------------------- register reports


def corporations_by_county_and_type(corporations: DataFrame) -> DataFrame:
    return corporations.groupBy("county", "entity_type").agg(_count().alias("n"))


def license_geocoding_by_status(licenses: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude").isNotNull(), F.col("longitude").isNotNull()
    return licenses.groupBy("license_status").agg(
        _count().alias("rows"),
        F.count("geometry").alias("geocoded"),
        F.count_if(lat != lon).alias("partial"),
        F.count_if(~lat & ~lon).alias("missing"),
    )


def approx_distinct_bins(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct usable bins per table."""
    rows = [
        df.where(usable_key("bin")).agg(
            F.lit(name).alias("table_name"),
            F.approx_count_distinct("bin", rsd).cast("long").alias("distinct_bins"),
        )
        for name, df in tables.items()
    ]
    return union_all(rows)


def approx_height_quantiles_by_borough(footprints: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("height_roof", [0.5, 0.9, 0.99], accuracy)
    per = footprints.where(F.col("height_roof").isNotNull()).groupBy(
        borough_of("base_bbl").alias("borough")
    ).agg(_count().alias("n"), q.alias("q"))
    return per.select("borough", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))



# ------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of some reports over the raw tables (views named as the
# tables); tests compare the DataFrame reports with them.

CORPORATIONS_BY_COUNTY_AND_TYPE_SQL = """
SELECT NULLIF(county, '') AS county, NULLIF(entity_type, '') AS entity_type, COUNT(*) AS n
FROM corporations GROUP BY 1, 2
"""

LICENSE_GEOCODING_BY_STATUS_SQL = """
WITH t AS (
  SELECT NULLIF(license_status, '') AS license_status,
    NOT (latitude IS NULL OR regexp_matches(latitude, '^\\p{Zs}*$')) AS has_lat,
    NOT (longitude IS NULL OR regexp_matches(longitude, '^\\p{Zs}*$')) AS has_lon
  FROM license_records
)
SELECT license_status, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE has_lat AND has_lon) AS geocoded,
  COUNT(*) FILTER (WHERE has_lat <> has_lon) AS partial,
  COUNT(*) FILTER (WHERE NOT has_lat AND NOT has_lon) AS missing
FROM t GROUP BY 1
"""

OSM_TAG_COVERAGE_SQL = """
WITH located AS (
  SELECT CASE WHEN type = 'node' THEN lat ELSE center.lat END AS la,
         CASE WHEN type = 'node' THEN lon ELSE center.lon END AS lo, tags
  FROM osm_elements
), kept AS (
  SELECT * FROM located
  WHERE la IS NOT NULL AND lo IS NOT NULL
    AND la BETWEEN 40.477 AND 45.016 AND lo BETWEEN -79.763 AND -71.856
    AND len(list_intersect(map_keys(tags), ['amenity', 'shop', 'tourism', 'craft', 'office', 'leisure'])) > 0
), k AS (SELECT unnest(['amenity', 'shop', 'tourism', 'craft', 'office', 'leisure']) AS tag_key)
SELECT tag_key, COUNT(*) AS element_count
FROM kept JOIN k ON list_contains(map_keys(kept.tags), k.tag_key)
GROUP BY tag_key
"""

SHARED_BIN_FOOTPRINTS_SQL = """
SELECT NULLIF(bin, '') AS bin, COUNT(DISTINCT objectid) AS footprint_count, COUNT(*) AS row_count
FROM footprints
WHERE the_geom IS NOT NULL AND the_geom <> '' AND bin IS NOT NULL AND bin <> ''
  AND NOT regexp_matches(bin, '^\\p{Zs}*$')
GROUP BY 1 HAVING COUNT(DISTINCT objectid) >= 2
"""
