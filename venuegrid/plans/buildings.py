"""Building enrichment: footprints that host a tiered business, with rollups.

The containment pairs (footprint x derived business) are the one expensive
join. They are computed once per plan and feed both the occupied-bin semi-join
here and the venue business lists; Spark reuses the identical exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.operators.nearest import nearest_areas
from venuegrid.operators.rollups import (
    CERTIFIED_LISTS,
    LANDMARK_LISTS,
    certified_rollup_by_bin,
    landmark_rollup_by_bin,
    usable_key,
)
from venuegrid.operators.spatial import containment_pairs
from venuegrid.plans.loads import FOOTPRINT_COLUMNS, with_centroid
from venuegrid.session import materialize

# Business fields carried through the containment join (what the venue
# documents and reports need), plus the footprint's identity.
PAIR_BUSINESS_FIELDS = (
    "source", "source_id", "name", "dba_name", "subcategory", "fit_category", "website",
    "phone", "address_street", "address_city",
)
PAIR_FOOTPRINT_FIELDS = ("objectid", "bin")

DERIVED_BUILDING_COLUMNS = (
    *FOOTPRINT_COLUMNS, "centroid", "is_landmark", *LANDMARK_LISTS.keys(),
    "is_individual_landmark", "landmark_entry_count", "has_sbs_business",
    "sbs_business_count", *CERTIFIED_LISTS.keys(),
)


def building_business_pairs(footprints: DataFrame, businesses: DataFrame) -> DataFrame:
    """All (footprint, business) containment pairs, repeats on either side kept.

    Columns: the footprint's objectid and bin, then ``PAIR_BUSINESS_FIELDS``.
    Footprints with a NULL or blank bin take part.
    """
    pairs = containment_pairs(
        businesses, footprints, point_keep=PAIR_BUSINESS_FIELDS, area_keep=PAIR_FOOTPRINT_FIELDS
    )
    return pairs.select(*PAIR_FOOTPRINT_FIELDS, *PAIR_BUSINESS_FIELDS)


def occupied_bins(pairs: DataFrame) -> DataFrame:
    """Distinct usable bins holding at least one business, with their pair count."""
    return pairs.where(usable_key("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("business_count")
    )


def derived_buildings(
    footprints: DataFrame, landmarks: DataFrame, certified: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Every footprint whose bin is occupied, with centroid and both rollups.

    Footprints sharing an occupied bin all qualify, occupied or not. Missing
    rollups give false flags and zero counts; their text stays NULL.
    """
    matched = occupied_bins(pairs).select("bin")
    venues = with_centroid(footprints.join(matched, "bin", "left_semi"))
    lm = landmark_rollup_by_bin(landmarks).withColumn("__lm", F.lit(True))
    sbs = certified_rollup_by_bin(certified).withColumn("__sbs", F.lit(True))
    joined = venues.join(lm, "bin", "left").join(sbs, "bin", "left")
    filled = joined.withColumns(
        {
            "is_landmark": F.coalesce(F.col("__lm"), F.lit(False)),
            "is_individual_landmark": F.coalesce(F.col("is_individual_landmark"), F.lit(False)),
            "landmark_entry_count": F.coalesce(F.col("landmark_entry_count"), F.lit(0).cast("long")),
            "has_sbs_business": F.coalesce(F.col("__sbs"), F.lit(False)),
            "sbs_business_count": F.coalesce(F.col("sbs_business_count"), F.lit(0).cast("long")),
        }
    )
    return filled.select(*DERIVED_BUILDING_COLUMNS)


def derived_buildings_metrics(buildings: DataFrame) -> DataFrame:
    """One row of counts over the table: rows, columns, landmarks, certified hosts and building numbers."""
    return buildings.agg(
        F.count(F.lit(1)).alias("num_buildings"),
        F.lit(len(buildings.columns)).alias("num_columns"),
        F.count_if("is_landmark").alias("buildings_with_landmark"),
        F.count_if("has_sbs_business").alias("buildings_with_sbs"),
        F.count_distinct("bin").alias("matched_bins"),
    )


def nearest_building_for_unmatched(businesses: DataFrame, footprints: DataFrame) -> DataFrame:
    """Every business that lies in no footprint, with the nearest one and its distance in metres.

    Businesses at the same place share one search. Repeated rows stay.
    """
    places = businesses.select("geometry", F.col("geometry.x").alias("px"), F.col("geometry.y").alias("py")).distinct()
    inside = containment_pairs(places, footprints, point_keep=("px", "py"), area_keep=("objectid",)).select("px", "py").distinct()
    outside = materialize(places.join(inside, ["px", "py"], "left_anti").select("px", "py"), purpose="outside")
    nearest = nearest_areas(outside, footprints, "objectid", ["bin"])
    named = outside.join(nearest, ["px", "py"], "left")
    located = businesses.select(
        "source", "source_id", "latitude", "longitude", F.col("geometry.x").alias("px"), F.col("geometry.y").alias("py")
    )
    distance = F.when(F.col("distance_m") < 1e-6, 0.0).otherwise(F.col("distance_m"))
    return located.join(named, ["px", "py"]).select(
        "source", "source_id", "latitude", "longitude", "objectid", "bin", distance.alias("distance_m")
    )
