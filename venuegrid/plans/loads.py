"""Raw-layer table builds: typed, renamed copies of each source.

Each ``load_*`` function takes the raw DataFrame of one source (every field as
text, as read from CSV or from the Parquet landing copy) and returns the typed
table. Empty strings count as NULL everywhere. Conversions are strict: text that
does not parse stops the job instead of producing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G
from venuegrid.functions.text import (
    cast_unless_blank,
    grouped_number,
    has_text,
    nullify_empty_strings,
    strict_cast,
    strict_integer,
    without_commas,
)

# ---------------------------------------------------------------- footprints

FOOTPRINT_COLUMNS = (
    "geometry", "name", "bin", "doitt_id", "shape_area", "base_bbl", "objectid",
    "construction_year", "feature_code", "geometry_source", "ground_elevation",
    "height_roof", "last_edited_date", "last_status_type", "map_pluto_bbl", "length",
)
FOOTPRINT_MEASURES = ("shape_area", "ground_elevation", "height_roof", "length")


def load_building_footprints(raw: DataFrame) -> DataFrame:
    """Typed footprints; rows without shape text are dropped, repeats kept."""
    df = nullify_empty_strings(raw).where(F.col("the_geom").isNotNull())
    df = G.with_area_from_wkt(df, "the_geom", "geometry", "footprint")
    cols: list[Column] = []
    for name in FOOTPRINT_COLUMNS:
        if name == "geometry":
            cols.append(F.col("geometry"))
        elif name in FOOTPRINT_MEASURES:
            cols.append(grouped_number(name, "double", f"footprint {name}").alias(name))
        else:
            cols.append(F.col(name))
    return df.select(cols)


# ----------------------------------------------------------------- landmarks

# (output column, raw column) in output order; geometry and numbers are typed.
LANDMARK_COLUMNS = (
    ("geometry", "the_geom"), ("bin", "bin"), ("bbl", "bbl"), ("borough", "borough"),
    ("block", "block"), ("lot", "lot"), ("designated_address", "des_addres"),
    ("circa", "circa"), ("date_low", "date_low"), ("date_high", "date_high"),
    ("date_combo", "date_combo"), ("alt_date_1", "alt_date_1"), ("alt_date_2", "alt_date_2"),
    ("architect_builder", "arch_build"), ("owner_developer", "own_devel"),
    ("alt_architect_1", "alt_arch_1"), ("alt_architect_2", "alt_arch_2"),
    ("altered", "altered"), ("style_primary", "style_prim"), ("style_secondary", "style_sec"),
    ("style_other", "style_oth"), ("material_primary", "mat_prim"),
    ("material_secondary", "mat_sec"), ("material_third", "mat_third"),
    ("material_fourth", "mat_four"), ("material_other", "mat_other"),
    ("use_original", "use_orig"), ("use_other", "use_other"), ("building_type", "build_type"),
    ("building_type_other", "build_oth"), ("building_name", "build_nme"), ("notes", "notes"),
    ("historic_district", "hist_dist"), ("landmark_original", "lm_orig"),
    ("landmark_new", "lm_new"), ("shape_length", "shape_leng"), ("shape_area", "shape_area"),
)


def load_landmarks(raw: DataFrame) -> DataFrame:
    """Typed landmark records; rows without shape text are dropped."""
    df = nullify_empty_strings(raw).where(F.col("the_geom").isNotNull())
    df = G.with_area_from_wkt(df, "the_geom", "__geometry", "landmark")
    cols = []
    for out, src in LANDMARK_COLUMNS:
        if out == "geometry":
            cols.append(F.col("__geometry").alias(out))
        elif out in ("shape_length", "shape_area"):
            cols.append(grouped_number(src, "double", f"landmark {src}").alias(out))
        else:
            cols.append(F.col(src).alias(out))
    return df.select(cols)


# ------------------------------------------------------ certified businesses

_CERTIFIED_RENAMES = {
    "id6_digit_naics_code": "naics_code",
    "types_of_construction_projects_performed": "construction_project_types",
    "largest_value_of_contract": "largest_contract_value",
    **{f"name_of_client_job_exp_{n}": f"client_job_exp_{n}" for n in (1, 2, 3)},
    **{f"value_of_contract_job_exp_{n}": f"contract_value_{n}" for n in (2, 3)},
    **{f"percent_self_performed_job_exp_{n}": f"pct_self_performed_{n}" for n in (1, 2, 3)},
    **{f"date_of_work_job_exp_{n}": f"date_of_work_{n}" for n in (1, 2, 3)},
    **{f"description_of_work_job_exp_{n}": f"description_of_work_{n}" for n in (1, 2, 3)},
}

CERTIFIED_COLUMNS = (
    "geometry", "account_number", "vendor_formal_name", "vendor_dba", "first_name",
    "last_name", "telephone", "business_description", "certification",
    "certification_renewal_date", "ethnicity", "address_line_1", "address_line_2", "city",
    "state", "postcode", "mailing_address_line_1", "mailing_address_line_2", "mailing_city",
    "mailing_state", "mailing_zip", "website", "date_of_establishment",
    "aggregate_bonding_limit", "signatory_to_union_contracts", "naics_code", "naics_sector",
    "naics_subsector", "naics_title", "construction_project_types", "nigp_codes",
    "client_job_exp_1", "largest_contract_value", "pct_self_performed_1", "date_of_work_1",
    "description_of_work_1", "client_job_exp_2", "contract_value_2", "pct_self_performed_2",
    "date_of_work_2", "description_of_work_2", "client_job_exp_3", "contract_value_3",
    "pct_self_performed_3", "date_of_work_3", "description_of_work_3",
    "capacity_building_programs", "enrolled_in_passport", "borough", "latitude", "longitude",
    "community_board", "council_district", "bin", "bbl", "census_tract_2020", "nta_2020",
)


def load_certified_businesses(raw: DataFrame) -> DataFrame:
    """Typed certified businesses with a point location; every row kept.

    Coordinates are read strictly and untrimmed: white-space-only text fails.
    """
    df = nullify_empty_strings(raw)
    df = df.toDF(*[_CERTIFIED_RENAMES.get(c, c) for c in df.columns])
    lat = strict_cast("latitude", "double", "certified latitude")
    lon = strict_cast("longitude", "double", "certified longitude")
    df = df.withColumns({"latitude": lat, "longitude": lon})
    df = df.withColumn("geometry", G.point("longitude", "latitude"))
    return df.select(*CERTIFIED_COLUMNS)


# ------------------------------------------------------------------ licenses

LICENSE_COLUMNS = (
    "geometry", "license_number", "business_name", "dba_trade_name", "business_unique_id",
    "business_category", "license_type", "license_status", "initial_issuance_date",
    "expiration_date", "details", "contact_phone", "address_type", "building_number",
    "street1", "street2", "street3", "unit_type", "apt_suite", "city", "state", "zip_code",
    "borough", "community_board", "council_district", "bin", "bbl", "nta",
    "census_block_2010", "census_tract_2010", "latitude", "longitude",
)


def load_issued_licenses(raw: DataFrame) -> DataFrame:
    """Typed licenses of every status; blank coordinates become NULL."""
    df = nullify_empty_strings(raw)
    df = df.withColumns(
        {
            "latitude": cast_unless_blank("latitude", "double", "license latitude"),
            "longitude": cast_unless_blank("longitude", "double", "license longitude"),
        }
    )
    df = df.withColumn("geometry", G.point("longitude", "latitude"))
    return df.select(*LICENSE_COLUMNS)


# --------------------------------------------------------------- food stores

FOOD_STORE_COLUMNS = (
    "geometry", "county", "license_number", "operation_type", "establishment_type",
    "entity_name", "dba_name", "street_number", "street_name", "address_line_2",
    "address_line_3", "city", "state", "zip_code", "square_footage",
)


def load_retail_food_stores(raw: DataFrame) -> DataFrame:
    """Typed food stores: point parsed from WKT, integer floor area; all rows kept."""
    df = nullify_empty_strings(raw)
    sq = F.col("square_footage")
    df = df.withColumns(
        {
            "geometry": G.parse_point_wkt("georeference", "food store georeference"),
            "square_footage": F.when(
                has_text(sq), strict_integer(without_commas(sq), "food store square_footage")
            ),
        }
    )
    return df.select(*FOOD_STORE_COLUMNS)


# -------------------------------------------------------------- corporations

CORPORATION_COLUMNS = (
    "dos_id", "entity_name", "initial_filing_date", "county", "jurisdiction", "entity_type",
    "dos_process_name", "dos_process_address_1", "dos_process_address_2", "dos_process_city",
    "dos_process_state", "dos_process_zip", "ceo_name", "ceo_address_1", "ceo_address_2",
    "ceo_city", "ceo_state", "ceo_zip", "registered_agent_name", "registered_agent_address_1",
    "registered_agent_address_2", "registered_agent_city", "registered_agent_state",
    "registered_agent_zip", "location_name", "location_address_1", "location_address_2",
    "location_city", "location_state", "location_zip",
)


def load_active_corporations(raw: DataFrame) -> DataFrame:
    """Text copy of the corporation register with two columns renamed."""
    df = nullify_empty_strings(raw).withColumnsRenamed(
        {"current_entity_name": "entity_name", "initial_dos_filing_date": "initial_filing_date"}
    )
    return df.select(*CORPORATION_COLUMNS)


# ------------------------------------------------------------------ boundary


def load_boundary(raw: DataFrame) -> DataFrame:
    """One shape row per boundary feature: (feature_id, geometry)."""
    return raw.select(
        F.col("feature_id").cast("long").alias("feature_id"),
        G.geojson_area("coordinates", "geom_type").alias("geometry"),
    )


# ------------------------------------------------------------------ centroids


def with_centroid(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Append ``centroid``: the area-weighted centroid of the row's shape."""
    return G.with_centroid_column(df, geometry, "centroid")


def building_centroids(footprints: DataFrame) -> DataFrame:
    """Loaded footprints plus their centroid."""
    return with_centroid(footprints)


def landmark_centroids(landmarks: DataFrame) -> DataFrame:
    """Loaded landmarks plus their centroid."""
    return with_centroid(landmarks)


# ------------------------------------------------------- reference SQL (DuckDB)
# Plain-SQL statements of what some loads return, over the raw tables
# registered as views under their names; tests compare the loads with them.

LOAD_ACTIVE_CORPORATIONS_SQL = "SELECT " + ", ".join(
    f"NULLIF({src}, '') AS {out}"
    for src, out in [
        ("dos_id", "dos_id"), ("current_entity_name", "entity_name"),
        ("initial_dos_filing_date", "initial_filing_date"),
    ]
    + [(c, c) for c in CORPORATION_COLUMNS[3:]]
) + " FROM corporations"

LOAD_ISSUED_LICENSES_SQL = """
WITH t AS (
  SELECT *,
    CASE WHEN latitude IS NULL OR regexp_matches(latitude, '^\\p{Zs}*$') THEN NULL
         ELSE CAST(latitude AS DOUBLE) END AS lat_d,
    CASE WHEN longitude IS NULL OR regexp_matches(longitude, '^\\p{Zs}*$') THEN NULL
         ELSE CAST(longitude AS DOUBLE) END AS lon_d
  FROM license_records
)
SELECT
  CASE WHEN lat_d IS NOT NULL AND lon_d IS NOT NULL THEN struct_pack(x := lon_d, y := lat_d) END AS geometry,
""" + ",\n".join(f"  NULLIF({c}, '') AS {c}" for c in LICENSE_COLUMNS[1:-2]) + """,
  lat_d AS latitude, lon_d AS longitude
FROM t
"""

LOAD_RETAIL_FOOD_STORES_SQL = """
SELECT
  CASE WHEN georeference IS NULL OR regexp_matches(georeference, '^\\p{Zs}*$') THEN NULL
       ELSE struct_pack(
         x := CAST(regexp_extract(georeference, 'POINT \\(([^ ]+) ([^ )]+)\\)', 1) AS DOUBLE),
         y := CAST(regexp_extract(georeference, 'POINT \\(([^ ]+) ([^ )]+)\\)', 2) AS DOUBLE))
  END AS geometry,
""" + ",\n".join(f"  NULLIF({c}, '') AS {c}" for c in FOOD_STORE_COLUMNS[1:-1]) + """,
  CASE WHEN square_footage IS NULL OR regexp_matches(square_footage, '^\\p{Zs}*$') THEN NULL
       ELSE CAST(replace(square_footage, ',', '') AS INTEGER) END AS square_footage
FROM food_stores
"""
