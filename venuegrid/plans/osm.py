"""Map-element load: located business elements with promoted tags.

Saved area-query responses hold nodes (with their own lat/lon) and ways and
relations (with a computed center). The load keeps located elements inside the
state box that carry a business key, promotes sixteen tags to columns and keeps
the remaining tags as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G

# State bounding box of the area query, in degrees: south, west, north, east.
STATE_BOX = (40.477, -79.763, 45.016, -71.856)

# Tag keys that make an element a business, in category precedence order.
BUSINESS_KEYS = ("amenity", "shop", "tourism", "craft", "office", "leisure")

# Tag keys promoted to columns (':' becomes '_' in the column name).
PROMOTED_TAGS = (
    "name", "amenity", "shop", "tourism", "craft", "office", "leisure", "cuisine", "brand",
    "opening_hours", "phone", "website", "addr:street", "addr:housenumber", "addr:city",
    "addr:postcode",
)

OSM_BUSINESS_COLUMNS = (
    "geometry", "osm_type", "osm_id", "name", "amenity", "shop", "tourism", "craft", "office",
    "leisure", "cuisine", "brand", "opening_hours", "phone", "website", "addr_street",
    "addr_housenumber", "addr_city", "addr_postcode", "other_tags", "latitude", "longitude",
)


def tag_column(key: str) -> str:
    return key.replace(":", "_")


def element_location(df: DataFrame) -> DataFrame:
    """Add latitude / longitude: a node's own, any other element's center."""
    node = F.col("type") == F.lit("node")
    return df.withColumns(
        {
            "latitude": F.when(node, F.col("lat")).otherwise(F.col("center.lat")),
            "longitude": F.when(node, F.col("lon")).otherwise(F.col("center.lon")),
        }
    )


def is_located() -> Column:
    """Both latitude and longitude present (zero is a valid coordinate)."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def in_box(box: tuple[float, float, float, float] | None = STATE_BOX) -> Column:
    """Latitude and longitude inside the box, bounds inclusive (True without a box)."""
    if box is None:
        return F.lit(True)
    south, west, north, east = box
    return F.col("latitude").between(south, north) & F.col("longitude").between(west, east)


def has_business_key(tags: Column | str = "tags", keys: tuple[str, ...] = BUSINESS_KEYS) -> Column:
    """True when the tag map holds any business key; False for NULL tags."""
    t = F.col(tags) if isinstance(tags, str) else tags
    return F.coalesce(
        F.arrays_overlap(F.map_keys(t), F.array(*[F.lit(k) for k in keys])), F.lit(False)
    )


def residual_tags(tags: Column | str = "tags", promoted: tuple[str, ...] = PROMOTED_TAGS) -> Column:
    """Tags not promoted to columns, as JSON text; NULL when none remain."""
    t = F.col(tags) if isinstance(tags, str) else tags
    keep = F.map_filter(t, lambda k, v: ~k.isin(*promoted))
    return F.when(F.size(keep) > 0, F.to_json(keep))


def load_osm_businesses(
    elements: DataFrame,
    box: tuple[float, float, float, float] | None = STATE_BOX,
) -> DataFrame:
    """Located business elements, one row per kept element (repeats stay)."""
    located = element_location(elements).where(is_located())
    kept = located.where(in_box(box) & has_business_key())
    promoted = {tag_column(k): F.try_element_at(F.col("tags"), F.lit(k)) for k in PROMOTED_TAGS}
    out = kept.select(
        G.point("longitude", "latitude").alias("geometry"),
        F.col("type").alias("osm_type"),
        F.col("id").alias("osm_id"),
        *[v.alias(k) for k, v in promoted.items()],
        residual_tags().alias("other_tags"),
        "latitude",
        "longitude",
    )
    return out.select(*OSM_BUSINESS_COLUMNS)


def osm_category(keys: tuple[str, ...] = BUSINESS_KEYS) -> Column:
    """Key of the first present business tag ('shop' is labelled 'retail')."""
    out = None
    for k in keys:
        label = "retail" if k == "shop" else k
        out = (F.when if out is None else out.when)(F.col(k).isNotNull(), F.lit(label))
    return out


def osm_subcategory(keys: tuple[str, ...] = BUSINESS_KEYS) -> Column:
    """Value of the first present business tag."""
    return F.coalesce(*[F.col(k) for k in keys])


def element_triage(
    elements: DataFrame, box: tuple[float, float, float, float] | None = STATE_BOX
) -> DataFrame:
    """Why each element is dropped by the load, or 'kept': counts per reason."""
    located = element_location(elements)
    reason = (
        F.when(~is_located(), F.lit("unlocated"))
        .when(~in_box(box), F.lit("outside_box"))
        .when(~has_business_key(), F.lit("no_business_key"))
        .otherwise(F.lit("kept"))
    )
    return located.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))
