"""Data-quality diagnostics: orphans, shared keys, unmatched rows, bad raw values.

These explain where rows go missing or multiply on the way to the venue
documents: keys that match nothing, placeholder building numbers shared by
many footprints, businesses no footprint contains, and raw text that would
stop a strict load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G
from venuegrid.functions.text import has_text, plain_cast, without_commas
from venuegrid.operators.rollups import usable_key
from venuegrid.operators.spatial import containment_pairs
from venuegrid.plans.businesses import BUSINESS_COLUMNS as BUSINESS_KEY_COLUMNS
from venuegrid.plans.reports import union_all


def _count() -> Column:
    return F.count(F.lit(1))


def orphan_certified_bins(certified: DataFrame, footprints: DataFrame) -> DataFrame:
    """Certified rows with a usable bin that no footprint carries (repeats kept)."""
    rows = certified.where(usable_key("bin")).select("account_number", "bin", "borough")
    return rows.join(footprints.select("bin"), "bin", "left_anti").select("account_number", "bin", "borough")


def orphan_landmark_bins(landmarks: DataFrame, footprints: DataFrame) -> DataFrame:
    per_bin = landmarks.where(usable_key("bin")).groupBy("bin").agg(_count().alias("entries"))
    return per_bin.join(footprints.select("bin"), "bin", "left_anti")


def shared_bin_footprints(footprints: DataFrame) -> DataFrame:
    """Bins held by two or more distinct footprints, with group sizes."""
    per = footprints.where(usable_key("bin")).groupBy("bin").agg(
        F.count_distinct("objectid").alias("footprint_count"), _count().alias("row_count")
    )
    return per.where(F.col("footprint_count") >= 2)


def businesses_in_several_footprints(pairs: DataFrame) -> DataFrame:
    per = pairs.groupBy("source", "source_id").agg(F.count_distinct("objectid").alias("footprint_count"))
    return per.where(F.col("footprint_count") >= 2)


def blank_bin_footprints_with_businesses(footprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Footprint rows without a usable bin that contain derived businesses.

    Rows sharing an objectid are copies: the pairs of one objectid are split
    evenly over its copies, and each copy is one output row.
    """
    blank = ~F.coalesce(usable_key("bin"), F.lit(False))
    copies = footprints.where(blank).groupBy("objectid", "bin").agg(_count().alias("__copies"))
    contained = pairs.where(blank).groupBy("objectid").agg(_count().alias("__pairs"))
    joined = copies.join(contained, "objectid", "inner")
    per_copy = (F.col("__pairs") / F.col("__copies")).cast("long")
    return joined.select(
        "objectid", "bin", per_copy.alias("business_count"),
        F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))).alias("__copy"),
    ).drop("__copy")


def unmatched_tiered_businesses(derived: DataFrame, footprints: DataFrame) -> DataFrame:
    """Per source, derived rows that no footprint strictly contains.

    Identical derived rows share their containment, so the join runs on
    distinct rows (with their multiplicity) and never needs a row id.
    """
    distinct = derived.groupBy(*BUSINESS_KEY_COLUMNS).agg(_count().alias("__n")).withColumn(
        "__key", F.struct(*BUSINESS_KEY_COLUMNS)
    )
    matched = containment_pairs(
        distinct, footprints, point_keep=("__key",), area_keep=("objectid",)
    ).select("__key").distinct()
    unmatched = distinct.join(matched, "__key", "left_anti")
    return unmatched.groupBy("source").agg(F.sum("__n").cast("long").alias("n"))


def certified_bin_mismatch(certified: DataFrame, footprints: DataFrame) -> DataFrame:
    """(certified row, containing footprint) pairs whose bins differ."""
    pairs = containment_pairs(
        certified.select("account_number", F.col("bin").alias("own_bin"), "geometry"),
        footprints.select("objectid", F.col("bin").alias("footprint_bin"), "geometry"),
        point_keep=("account_number", "own_bin"),
        area_keep=("footprint_bin", "objectid"),
    )
    return pairs.where(~F.col("own_bin").eqNullSafe(F.col("footprint_bin"))).select(
        "account_number", "own_bin", "footprint_bin", "objectid"
    )


def footprint_shape_checks(footprints: DataFrame) -> DataFrame:
    """Per footprint row: polygons, holes, vertices, ring closure and area."""
    g = F.col("geometry")
    rings = F.flatten(g)
    closed = F.forall(
        rings,
        lambda r: (F.size(r) >= 4)
        & (F.get(r, 0)["x"] == F.get(r, F.size(r) - 1)["x"])
        & (F.get(r, 0)["y"] == F.get(r, F.size(r) - 1)["y"]),
    )
    return footprints.select(
        "objectid",
        F.size(g).cast("int").alias("polygons"),
        (F.size(rings) - F.size(g)).cast("int").alias("holes"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.size(r)).cast("int").alias("vertices"),
        closed.alias("closed"),
        G.shoelace_area(g).alias("area"),
    )


# ------------------------------------------------------------ raw values


def _bad(df: DataFrame, table: str, column: str, is_bad: Column) -> DataFrame:
    return df.where(is_bad).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value")
    )


def _number_bad(c: str, type_name: str = "double") -> Column:
    v = F.col(c)
    return v.isNotNull() & (v != F.lit("")) & plain_cast(without_commas(v), type_name).isNull()


def invalid_raw_values(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw value that a strict load would reject; empty when loads succeed.

    ``raw`` maps the raw table names (footprints, landmark_buildings,
    certified_vendors, license_records, food_stores) to their DataFrames.
    """
    # numbers are converted only on rows the loads keep (non-empty shape text)
    with_shape = F.col("the_geom").isNotNull() & (F.col("the_geom") != F.lit(""))
    fp = raw["footprints"].where(with_shape)
    lm = raw["landmark_buildings"].where(with_shape)
    cv = raw["certified_vendors"]
    lr = raw["license_records"]
    fs = raw["food_stores"]

    def geom_bad(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & (v != F.lit("")) & ~F.coalesce(G.area_wkt_is_valid(v), F.lit(False))

    def strict_bad(c: str) -> Column:
        v = F.col(c)
        return v.isNotNull() & (v != F.lit("")) & plain_cast(v, "double").isNull()

    def blank_ok_bad(c: str, type_name: str = "double", commas: bool = False) -> Column:
        v = F.col(c)
        text = without_commas(v) if commas else v
        return has_text(v) & plain_cast(text, type_name).isNull()

    parts = [
        *[_bad(fp, "footprints", c, _number_bad(c)) for c in ("shape_area", "ground_elevation", "height_roof", "length")],
        _bad(fp, "footprints", "the_geom", geom_bad("the_geom")),
        *[_bad(lm, "landmark_buildings", c, _number_bad(c)) for c in ("shape_leng", "shape_area")],
        _bad(lm, "landmark_buildings", "the_geom", geom_bad("the_geom")),
        *[_bad(cv, "certified_vendors", c, strict_bad(c)) for c in ("latitude", "longitude")],
        *[_bad(lr, "license_records", c, blank_ok_bad(c)) for c in ("latitude", "longitude")],
        _bad(fs, "food_stores", "square_footage", blank_ok_bad("square_footage", "int", commas=True)),
        _bad(
            fs, "food_stores", "georeference",
            has_text("georeference") & ~F.coalesce(G.point_wkt_is_valid("georeference"), F.lit(False)),
        ),
    ]
    return union_all(parts)


# ------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of some diagnostics over the raw tables (views named as
# the tables); tests compare the DataFrame diagnostics with them.

ORPHAN_CERTIFIED_BINS_SQL = """
SELECT NULLIF(c.account_number, '') AS account_number, NULLIF(c.bin, '') AS bin,
       NULLIF(c.borough, '') AS borough
FROM certified_vendors c
WHERE c.bin IS NOT NULL AND c.bin <> '' AND NOT regexp_matches(c.bin, '^\\p{Zs}*$')
  AND NOT EXISTS (SELECT 1 FROM footprints f
                  WHERE f.the_geom IS NOT NULL AND f.the_geom <> '' AND f.bin = c.bin)
"""

ORPHAN_LANDMARK_BINS_SQL = """
SELECT l.bin, COUNT(*) AS entries
FROM landmark_buildings l
WHERE l.the_geom IS NOT NULL AND l.the_geom <> ''
  AND l.bin IS NOT NULL AND l.bin <> '' AND NOT regexp_matches(l.bin, '^\\p{Zs}*$')
  AND NOT EXISTS (SELECT 1 FROM footprints f
                  WHERE f.the_geom IS NOT NULL AND f.the_geom <> '' AND f.bin = l.bin)
GROUP BY l.bin
"""

OSM_ELEMENT_TRIAGE_SQL = """
WITH located AS (
  SELECT CASE WHEN type = 'node' THEN lat ELSE center.lat END AS la,
         CASE WHEN type = 'node' THEN lon ELSE center.lon END AS lo, tags
  FROM osm_elements
)
SELECT CASE
    WHEN la IS NULL OR lo IS NULL THEN 'unlocated'
    WHEN NOT (la BETWEEN 40.477 AND 45.016 AND lo BETWEEN -79.763 AND -71.856) THEN 'outside_box'
    WHEN tags IS NULL OR len(list_intersect(map_keys(tags),
         ['amenity', 'shop', 'tourism', 'craft', 'office', 'leisure'])) = 0 THEN 'no_business_key'
    ELSE 'kept' END AS reason,
  COUNT(*) AS n
FROM located GROUP BY 1
"""
