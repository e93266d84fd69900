"""Per-key rollups: distinct-value lists, presence flags and counts.

All rollups are single ``groupBy`` aggregations. ``collect_set`` keeps the
distinct values with map-side partial aggregation, and sorting the set before
joining it makes the text deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions.text import col_, has_text, join_sorted


def join_distinct(c: Column | str, exclude: Sequence[str] = (), sep: str = "; ") -> Column:
    """Aggregate: distinct non-NULL, non-blank values not in ``exclude``, sorted, joined.

    Values are compared and emitted untrimmed; NULL when no value qualifies.
    """
    c = col_(c)
    ok = has_text(c)
    if exclude:
        ok = ok & ~c.isin(*exclude)
    return join_sorted(F.collect_set(F.when(ok, c)), sep)


def any_flag(c: Column | str, false_values: Sequence[str] = ("0", "")) -> Column:
    """Aggregate: true if any non-NULL value is outside ``false_values``; NULL if all NULL."""
    c = col_(c)
    return F.bool_or(~c.isin(*false_values))


def usable_key(key: str = "bin") -> Column:
    """The key is present and not blank after trimming spaces."""
    return has_text(key)


# Landmark rollup: output column -> (landmark column, extra excluded values).
LANDMARK_LISTS = {
    "historic_districts": ("historic_district", ("0",)),
    "landmark_styles": ("style_primary", ("0", "Not determined")),
    "landmark_architects": ("architect_builder", ("0", "Not determined")),
    "landmark_materials": ("material_primary", ("0", "Not determined")),
    "landmark_original_uses": ("use_original", ("0", "Not determined")),
}

# Certified-business rollup: output column -> certified column.
CERTIFIED_LISTS = {
    "sbs_certification_types": "certification",
    "sbs_business_names": "vendor_formal_name",
    "sbs_ethnicities": "ethnicity",
    "sbs_naics_sectors": "naics_sector",
}


def landmark_rollup_by_bin(landmarks: DataFrame) -> DataFrame:
    """One row per usable bin of the landmark records."""
    aggs = [join_distinct(src, excl).alias(out) for out, (src, excl) in LANDMARK_LISTS.items()]
    return (
        landmarks.where(usable_key("bin"))
        .groupBy("bin")
        .agg(
            F.count(F.lit(1)).alias("landmark_entry_count"),
            any_flag("landmark_original").alias("is_individual_landmark"),
            *aggs,
        )
        .select(
            "bin", "landmark_entry_count", "is_individual_landmark", *LANDMARK_LISTS.keys()
        )
    )


def certified_rollup_by_bin(certified: DataFrame) -> DataFrame:
    """One row per usable bin of the certified businesses (no boundary or tier filter)."""
    aggs = [join_distinct(src).alias(out) for out, src in CERTIFIED_LISTS.items()]
    return (
        certified.where(usable_key("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("sbs_business_count"), *aggs)
    )


# ------------------------------------------------------- reference SQL (DuckDB)
# The two rollups stated in plain SQL over the raw tables (views named as the
# tables); tests compare the DataFrame rollups with them.

_BLANK = "regexp_matches({c}, '^\\p{{Zs}}*$')"


def _listagg(col: str, out: str, exclude: tuple[str, ...]) -> str:
    cond = f"{col} IS NOT NULL AND NOT {_BLANK.format(c=col)}"
    for v in exclude:
        cond += f" AND {col} <> '{v}'"
    return f"STRING_AGG(DISTINCT {col}, '; ' ORDER BY {col}) FILTER (WHERE {cond}) AS {out}"


LANDMARK_ROLLUP_SQL = (
    "WITH l AS (SELECT NULLIF(bin, '') AS bin, NULLIF(hist_dist, '') AS historic_district, "
    "NULLIF(style_prim, '') AS style_primary, NULLIF(arch_build, '') AS architect_builder, "
    "NULLIF(mat_prim, '') AS material_primary, NULLIF(use_orig, '') AS use_original, "
    "NULLIF(lm_orig, '') AS landmark_original FROM landmark_buildings "
    "WHERE the_geom IS NOT NULL AND the_geom <> '') "
    "SELECT bin, COUNT(*) AS landmark_entry_count, "
    "BOOL_OR(landmark_original NOT IN ('0', '')) AS is_individual_landmark, "
    + ", ".join(_listagg(src, out, excl) for out, (src, excl) in LANDMARK_LISTS.items())
    + f" FROM l WHERE bin IS NOT NULL AND NOT {_BLANK.format(c='bin')} GROUP BY bin"
)

CERTIFIED_ROLLUP_SQL = (
    "WITH c AS (SELECT NULLIF(bin, '') AS bin, NULLIF(certification, '') AS certification, "
    "NULLIF(vendor_formal_name, '') AS vendor_formal_name, NULLIF(ethnicity, '') AS ethnicity, "
    "NULLIF(naics_sector, '') AS naics_sector FROM certified_vendors) "
    "SELECT bin, COUNT(*) AS sbs_business_count, "
    + ", ".join(_listagg(src, out, ()) for out, src in CERTIFIED_LISTS.items())
    + f" FROM c WHERE bin IS NOT NULL AND NOT {_BLANK.format(c='bin')} GROUP BY bin"
)
