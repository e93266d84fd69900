"""Planar geometry as nested columns.

Spark has no geometry predicates, so shapes live in ordinary nested columns:

* point: ``struct<x: double, y: double>`` (x is longitude, y latitude)
* area:  ``array<array<array<point>>>`` = polygons -> rings -> vertices; ring 0 of
  a polygon is its shell, the others are holes; vertices keep their text order
  and the closing vertex.

All functions build Column expressions (higher-order functions over the arrays),
so parsing, centroids and point-in-polygon tests run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StructField,
    StructType,
)

from venuegrid.functions.text import col_, has_text

POINT_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RING_TYPE = ArrayType(POINT_TYPE)
POLYGON_TYPE = ArrayType(RING_TYPE)
AREA_TYPE = ArrayType(POLYGON_TYPE)
EDGE_TYPE = StructType(
    [
        StructField("x1", DoubleType()),
        StructField("y1", DoubleType()),
        StructField("x2", DoubleType()),
        StructField("y2", DoubleType()),
    ]
)

# Relative error bound of the double-precision orientation determinant; results
# closer to zero than this are decided by error-free arithmetic instead.
_ORIENT_ERROR = 1e-15


def point(x: Column | str, y: Column | str) -> Column:
    """Point from two double columns; NULL if either is NULL."""
    x, y = col_(x), col_(y)
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


# --------------------------------------------------------------------------- WKT


def _normalised_wkt(c: Column) -> Column:
    """Collapse white space and drop it around parentheses and commas."""
    s = F.regexp_replace(F.trim(c), r"\s+", " ")
    return F.regexp_replace(s, r" ?([(),]) ?", "$1")


# A number that JSON does not take as written: '+1', '.5', '-.5', '1.' or '01'.
_LOOSE_NUMBER = r"[ (,]\+|[ (,]-?\.[0-9]|[0-9]\.[ ),eE]|[ (,]-?0[0-9]"


def _json_numbers(body: Column) -> Column:
    """Write loose numbers of a WKT body in full."""
    body = F.regexp_replace(body, r"(?<=[ (,])\+", "")
    body = F.regexp_replace(body, r"(?<=[ (,]|[ (,]-)0+(?=[0-9])", "")
    body = F.regexp_replace(body, r"(?<=[ (,]|[ (,]-)\.(?=[0-9])", "0.")
    return F.regexp_replace(body, r"(?<=[0-9])\.(?=[ ),eE])", "")


def _area_json(c: Column) -> tuple[Column, Column, Column]:
    """(kind, is_empty, nested coordinate arrays) of area WKT text.

    The normalised body is rewritten as JSON ('x y' -> '[x,y]', parentheses ->
    brackets) and parsed natively by ``from_json``; text that is not a valid
    body comes back NULL.
    """
    s = _normalised_wkt(c)
    kind = F.upper(F.regexp_extract(s, r"^([A-Za-z]+)", 1))
    rest = F.regexp_replace(s, r"^[A-Za-z]+ ?", "")
    is_empty = F.upper(rest) == F.lit("EMPTY")
    # a POLYGON body "((..),(..))" is wrapped into a one-polygon MULTIPOLYGON body
    body = F.when(kind == "POLYGON", F.concat(F.lit("("), rest, F.lit(")"))).otherwise(rest)
    body = F.when(body.rlike(_LOOSE_NUMBER), _json_numbers(body)).otherwise(body)
    as_json = F.translate(F.regexp_replace(body, r"([^,() ]+) ([^,() ]+)", "[$1,$2]"), "()", "[]")
    nested = F.from_json(as_json, "array<array<array<array<double>>>>")
    return kind, is_empty, nested


def _area_text_ok(kind: Column, is_empty: Column, nested: Column) -> Column:
    filled = F.forall(nested, lambda p: (F.size(p) > 0) & F.forall(p, lambda r: F.size(r) > 0))
    body_ok = nested.isNotNull() & (F.size(nested) > 0) & filled & F.forall(
        F.flatten(F.flatten(nested)),
        lambda v: (F.size(v) == 2) & F.get(v, 0).isNotNull() & F.get(v, 1).isNotNull(),
    )
    return kind.isin("POLYGON", "MULTIPOLYGON") & (is_empty | body_ok)


def parse_area_wkt(c: Column | str, label: str = "shape") -> Column:
    """Parse POLYGON / MULTIPOLYGON WKT (and their EMPTY forms) into an area.

    NULL input gives NULL. Text that is not a 2D polygon or multipolygon stops
    the query with an error naming the value, so a bad shape never yields rows.
    """
    raw = col_(c)
    kind, is_empty, nested = _area_json(raw)
    shape = F.transform(
        nested,
        lambda p: F.transform(
            p, lambda r: F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))
        ),
    )
    error = F.raise_error(
        F.concat(F.lit(f"cannot parse {label} WKT: '"), F.substring(raw, 1, 200), F.lit("'"))
    ).cast(AREA_TYPE)
    return (
        F.when(raw.isNull(), F.lit(None).cast(AREA_TYPE))
        .when(~_area_text_ok(kind, is_empty, nested), error)
        .when(is_empty, F.array().cast(AREA_TYPE))
        .otherwise(shape)
    )


def area_wkt_is_valid(c: Column | str) -> Column:
    """True when ``parse_area_wkt`` would accept the (non-NULL) text."""
    return _area_text_ok(*_area_json(col_(c)))


def with_area_from_wkt(df: DataFrame, source: str, out: str, label: str = "shape") -> DataFrame:
    """Add ``out``: ``source`` WKT parsed as an area, failing the job on bad text.

    Same result as ``parse_area_wkt``, but the JSON parse is materialised in its
    own projection first, so it runs once per row instead of once per use.
    """
    kind, is_empty, nested = _area_json(F.col(source))
    staged = df.withColumns({"__wkt_kind": kind, "__wkt_empty": is_empty, "__wkt_nested": nested})
    k, e, n = F.col("__wkt_kind"), F.col("__wkt_empty"), F.col("__wkt_nested")
    shape = F.transform(
        n,
        lambda p: F.transform(
            p, lambda r: F.transform(r, lambda v: F.struct(v[0].alias("x"), v[1].alias("y")))
        ),
    )
    raw = F.col(source)
    error = F.raise_error(
        F.concat(F.lit(f"cannot parse {label} WKT: '"), F.substring(raw, 1, 200), F.lit("'"))
    ).cast(AREA_TYPE)
    area = (
        F.when(raw.isNull(), F.lit(None).cast(AREA_TYPE))
        .when(~_area_text_ok(k, e, n), error)
        .when(e, F.array().cast(AREA_TYPE))
        .otherwise(shape)
    )
    return staged.withColumn(out, area).drop("__wkt_kind", "__wkt_empty", "__wkt_nested")


_POINT_WKT = r"^POINT ?\(([^ ()]+) ([^ ()]+)\)$"


def parse_point_wkt(c: Column | str, label: str = "point") -> Column:
    """Parse 'POINT (x y)' into a point. NULL or blank text gives NULL.

    'POINT EMPTY' also gives NULL; any other text stops the query.
    """
    raw = col_(c)
    s = F.upper(_normalised_wkt(raw))
    x = F.regexp_extract(s, _POINT_WKT, 1).try_cast("double")
    y = F.regexp_extract(s, _POINT_WKT, 2).try_cast("double")
    error = F.raise_error(
        F.concat(F.lit(f"cannot parse {label} WKT: '"), raw, F.lit("'"))
    ).cast(POINT_TYPE)
    return (
        F.when(~has_text(raw), F.lit(None).cast(POINT_TYPE))
        .when(s == F.lit("POINT EMPTY"), F.lit(None).cast(POINT_TYPE))
        .when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))
        .otherwise(error)
    )


def point_wkt_is_valid(c: Column | str) -> Column:
    """True when ``parse_point_wkt`` accepts the (non-blank) text."""
    s = F.upper(_normalised_wkt(col_(c)))
    x = F.regexp_extract(s, _POINT_WKT, 1).try_cast("double")
    y = F.regexp_extract(s, _POINT_WKT, 2).try_cast("double")
    return (s == F.lit("POINT EMPTY")) | (x.isNotNull() & y.isNotNull())


def point_wkt(p: Column | str) -> Column:
    """Render a point as 'POINT (x y)'; NULL point gives NULL."""
    p = col_(p)
    return F.when(
        p.isNotNull(),
        F.concat(
            F.lit("POINT ("),
            p["x"].cast("string"),
            F.lit(" "),
            p["y"].cast("string"),
            F.lit(")"),
        ),
    )


def geojson_area(coordinates: Column | str, geom_type: Column | str) -> Column:
    """GeoJSON Polygon / MultiPolygon coordinates text into an area column."""
    coords = col_(coordinates)
    kind = col_(geom_type)
    polygon = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    nested = F.when(kind == "Polygon", F.array(polygon)).when(kind == "MultiPolygon", multi)
    return F.transform(
        nested,
        lambda p: F.transform(
            p,
            lambda r: F.transform(
                r, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y"))
            ),
        ),
    )


# ---------------------------------------------------------------------- measures


def ring_segments(ring: Column) -> Column:
    """Segments between consecutive vertices, plus last-to-first.

    For a closed ring the extra segment has zero length and changes nothing; an
    unclosed ring is treated as closed.
    """
    n = F.size(ring)
    shifted = F.concat(F.slice(ring, 2, F.greatest(n - 1, F.lit(0))), F.slice(ring, 1, F.least(n, F.lit(1))))
    return F.zip_with(
        ring,
        shifted,
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
        ),
    )


def polygon_edges(area: Column | str) -> Column:
    """Edges of each polygon (all of its rings), as ``array<array<edge>>``."""
    return F.transform(col_(area), lambda p: F.flatten(F.transform(p, ring_segments)))


def all_vertices(area: Column | str) -> Column:
    return F.flatten(F.flatten(col_(area)))


def bounding_box(area: Column | str) -> Column:
    """struct(xmin, ymin, xmax, ymax) in one pass; NULL for a NULL or empty area."""
    inf = F.lit(float("inf"))
    init = F.struct(inf.alias("xmin"), inf.alias("ymin"), (-inf).alias("xmax"), (-inf).alias("ymax"))

    def step(acc: Column, p: Column) -> Column:
        return F.struct(
            F.least(acc["xmin"], p["x"]).alias("xmin"),
            F.least(acc["ymin"], p["y"]).alias("ymin"),
            F.greatest(acc["xmax"], p["x"]).alias("xmax"),
            F.greatest(acc["ymax"], p["y"]).alias("ymax"),
        )

    box = F.aggregate(all_vertices(area), init, step)
    return F.when(box["xmin"] <= box["xmax"], box)


def _ring_moments(ring: Column, x0: Column, y0: Column) -> Column:
    """Twice the signed area and the first moments of one ring, about (x0, y0)."""

    def step(acc: Column, e: Column) -> Column:
        ax, ay = e["x1"] - x0, e["y1"] - y0
        bx, by = e["x2"] - x0, e["y2"] - y0
        cross = ax * by - bx * ay
        seg = F.sqrt((bx - ax) * (bx - ax) + (by - ay) * (by - ay))
        return F.struct(
            (acc["a"] + cross).alias("a"),
            (acc["mx"] + (ax + bx) * cross).alias("mx"),
            (acc["my"] + (ay + by) * cross).alias("my"),
            (acc["len"] + seg).alias("len"),
            (acc["lx"] + seg * (ax + bx) / 2).alias("lx"),
            (acc["ly"] + seg * (ay + by) / 2).alias("ly"),
        )

    zero = F.lit(0.0)
    init = F.struct(
        zero.alias("a"), zero.alias("mx"), zero.alias("my"),
        zero.alias("len"), zero.alias("lx"), zero.alias("ly"),
    )
    return F.aggregate(ring_segments(ring), init, step)


def _centroid_from(area: Column, first: Column) -> Column:
    x0, y0 = first["x"], first["y"]
    per_ring = F.flatten(
        F.transform(
            area,
            lambda p: F.transform(
                p, lambda r, j: F.struct(j.alias("j"), _ring_moments(r, x0, y0).alias("m"))
            ),
        )
    )

    def add(acc: Column, rm: Column) -> Column:
        m = rm["m"]
        role = F.when(rm["j"] == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        orient = F.when(m["a"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        return F.struct(
            (acc["w"] + role * F.abs(m["a"])).alias("w"),
            (acc["mx"] + role * orient * m["mx"]).alias("mx"),
            (acc["my"] + role * orient * m["my"]).alias("my"),
            (acc["len"] + m["len"]).alias("len"),
            (acc["lx"] + m["lx"]).alias("lx"),
            (acc["ly"] + m["ly"]).alias("ly"),
        )

    zero = F.lit(0.0)
    init = F.struct(
        zero.alias("w"), zero.alias("mx"), zero.alias("my"),
        zero.alias("len"), zero.alias("lx"), zero.alias("ly"),
    )

    def finish(t: Column) -> Column:
        verts = all_vertices(area)
        n = F.size(verts).cast("double")
        mean_x = F.aggregate(verts, F.lit(0.0), lambda acc, p: acc + (p["x"] - x0)) / n
        mean_y = F.aggregate(verts, F.lit(0.0), lambda acc, p: acc + (p["y"] - y0)) / n
        cx = (
            F.when(t["w"] != 0, t["mx"] / (t["w"] * 3))
            .when(t["len"] != 0, t["lx"] / t["len"])
            .otherwise(mean_x)
        )
        cy = (
            F.when(t["w"] != 0, t["my"] / (t["w"] * 3))
            .when(t["len"] != 0, t["ly"] / t["len"])
            .otherwise(mean_y)
        )
        return F.when(first.isNotNull(), F.struct((x0 + cx).alias("x"), (y0 + cy).alias("y")))

    return F.aggregate(per_ring, init, add, finish)


def centroid(area: Column | str) -> Column:
    """Planar area-weighted centroid of an area; NULL for a NULL or empty area.

    Each ring's area is signed by its role (shells add, holes subtract), not by
    its winding, so ring direction does not matter. Coordinates are taken
    relative to the first vertex for precision. A shape of zero area falls back
    to the length-weighted centroid of its edges, then to the vertex mean.
    Prefer ``with_centroid_column`` on whole tables: it stages the first vertex
    so that it is not recomputed for every segment.
    """
    area = col_(area)
    return _centroid_from(area, F.get(all_vertices(area), 0))


def with_centroid_column(df: DataFrame, geometry: str = "geometry", out: str = "centroid") -> DataFrame:
    """Add ``out``: the area-weighted centroid of ``geometry`` (see ``centroid``)."""
    staged = df.withColumn("__first_vertex", F.get(all_vertices(geometry), 0))
    c = _centroid_from(F.col(geometry), F.col("__first_vertex"))
    return staged.withColumn(out, c).drop("__first_vertex")


def shoelace_area(area: Column | str) -> Column:
    """Planar area on raw coordinates: shells minus holes, winding ignored.

    Coordinates are taken relative to each ring's first vertex, so that small
    shapes far from the origin keep their digits.
    """
    area = col_(area)

    def ring_area(r: Column) -> Column:
        x, y = F.get(r, 0)["x"], F.get(r, 0)["y"]
        return F.abs(
            F.aggregate(
                ring_segments(r),
                F.lit(0.0),
                lambda acc, e: acc + ((e["x1"] - x) * (e["y2"] - y) - (e["x2"] - x) * (e["y1"] - y)),
            )
        ) / 2

    per_polygon = F.transform(
        area,
        lambda p: F.aggregate(
            F.transform(p, lambda r, j: F.when(j == 0, ring_area(r)).otherwise(-ring_area(r))),
            F.lit(0.0),
            lambda acc, v: acc + v,
        ),
    )
    return F.aggregate(per_polygon, F.lit(0.0), lambda acc, v: acc + v)


# ----------------------------------------------------------- point in polygon


def _high_part(a: Column) -> Column:
    """The upper half of a double's digits, so that products of halves are exact."""
    scaled = a * F.lit(134217729.0)
    return scaled - (scaled - a)


def _exact_product(a: Column, b: Column) -> Column:
    """A product as an array of two doubles, the rounding error first, whose sum is exact."""
    p = a * b
    ah, bh = _high_part(a), _high_part(b)
    al, bl = a - ah, b - bh
    return F.array(((ah * bh - p) + ah * bl + al * bh) + al * bl, p)


def _added(parts: Column, b: Column) -> Column:
    """Add a double to a sum kept as doubles that do not overlap, ascending in size."""

    def step(acc: Column, x: Column) -> Column:
        q = acc["q"]
        total = q + x
        back = total - q
        error = (q - (total - back)) + (x - back)
        return F.struct(total.alias("q"), F.concat(acc["errors"], F.array(error)).alias("errors"))

    start = F.struct(b.alias("q"), F.array().cast("array<double>").alias("errors"))
    return F.aggregate(parts, start, step, lambda r: F.concat(r["errors"], F.array(r["q"])))


def exact_sign(products: list[tuple[Column, Column]]) -> Column:
    """Sign of a sum of products of doubles, without any rounding.

    Exact unless a product is too large or too small for its rounding error to be a double.
    """
    pairs = F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in products])
    terms = F.flatten(F.transform(pairs, lambda t: _exact_product(t["a"], t["b"])))
    total = F.aggregate(terms, F.array().cast("array<double>"), _added)
    return F.signum(F.aggregate(total, F.lit(0.0), lambda last, x: F.when(x != 0, x).otherwise(last)))


def orientation(e: Column, px: Column, py: Column) -> Column:
    """Sign (-1, 0, 1) of the side of point p relative to edge e, exact on the given doubles.

    Positive when p lies left of the directed edge (x1, y1) -> (x2, y2). The
    double determinant decides when it is clearly away from zero; otherwise its
    terms are summed without rounding.
    """
    l = (e["x2"] - e["x1"]) * (py - e["y1"])
    r = (px - e["x1"]) * (e["y2"] - e["y1"])
    det = l - r
    bound = (F.abs(l) + F.abs(r)) * F.lit(_ORIENT_ERROR)
    exact = exact_sign([
        (e["x2"], py), (-e["x2"], e["y1"]), (-e["x1"], py),
        (-px, e["y2"]), (px, e["y1"]), (e["x1"], e["y2"]),
    ])
    return F.when(F.abs(det) > bound, F.signum(det)).otherwise(exact).cast("int")


def _polygon_test(pe: Column, px: Column, py: Column) -> Column:
    """struct(touch, odd) of one polygon's edges against point p.

    Only edges whose vertical extent contains p can touch it or cross its +x
    ray, so the orientation is computed for those few edges only, once each.
    """
    near = F.filter(pe, lambda e: (F.least(e["y1"], e["y2"]) <= py) & (py <= F.greatest(e["y1"], e["y2"])))
    signed = F.transform(
        near,
        lambda e: F.struct(
            e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2"),
            orientation(e, px, py).alias("s"),
        ),
    )

    def step(acc: Column, e: Column) -> Column:
        touch = (
            (e["s"] == 0)
            & (F.least(e["x1"], e["x2"]) <= px)
            & (px <= F.greatest(e["x1"], e["x2"]))
        )
        # half-open crossing of the ray from p towards +x
        up = (e["y1"] <= py) & (e["y2"] > py) & (e["s"] > 0)
        down = (e["y2"] <= py) & (e["y1"] > py) & (e["s"] < 0)
        return F.struct(
            (acc["touch"] | touch).alias("touch"),
            (acc["odd"] != (up | down)).alias("odd"),
        )

    init = F.struct(F.lit(False).alias("touch"), F.lit(False).alias("odd"))
    return F.aggregate(signed, init, step)


def strictly_inside(px: Column | str, py: Column | str, edges_by_polygon: Column | str) -> Column:
    """True when the point lies strictly inside the shape given by its edges.

    ``edges_by_polygon`` is ``array<array<edge>>`` (see ``polygon_edges``), or the
    subset of those edges that can meet the horizontal line through the point.
    A point on any edge or vertex is outside; so is a point in a hole. A
    multi-part shape contains a point inside any of its parts.
    """
    px, py = col_(px), col_(py)
    per_polygon = F.transform(col_(edges_by_polygon), lambda pe: _polygon_test(pe, px, py))

    def step(acc: Column, t: Column) -> Column:
        return F.struct(
            (acc["touch"] | t["touch"]).alias("touch"),
            (acc["inside"] | t["odd"]).alias("inside"),
        )

    init = F.struct(F.lit(False).alias("touch"), F.lit(False).alias("inside"))
    verdict = F.aggregate(per_polygon, init, step)
    return F.coalesce(~verdict["touch"] & verdict["inside"], F.lit(False))
