"""Distributed point-in-polygon joins.

Spark has no spatial join, and a bare containment predicate would plan as a
nested loop. Both joins here turn containment into an equi-join on a grid key
followed by the exact test of ``geometry.strictly_inside`` as a residual:

``clip_to_features``
    Points against a few large, detailed shapes (the travel-time boundary).
    Each shape's edges are bucketed by horizontal band; a point meets only the
    edges of its own band, which are exactly the edges its +x ray can cross.
    The band table is stored once and broadcast when its checked size allows,
    so the point side is never shuffled; otherwise the shapes go through the
    cells of the other join.

``containment_pairs``
    Many points against many small shapes (building footprints), both large.
    Each shape is replicated to the grid cells under its bounding box, each
    point has one cell per grid level in use, and the sides meet on
    (level, cell). Shapes pick the level at which they cover at most
    ``max_cells`` x ``max_cells`` cells, so a huge shape never explodes into
    millions of cells and no shape is dropped or capped.

    Shapes that are wide or have many edges are cut into more cells, and a cell
    gets only the edges in its own columns. Of the edges farther east a point's
    ray needs no more than whether it meets an odd number of them. That changes
    only where one of them ends without another going on, so all of them together
    come down to a few vertical edges, and to a single one where a cell lies inside.
    The points of a huge shape are thus dealt over thousands of keys, most of which
    cost one comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G
from venuegrid.session import materialize

# Band height of the boundary edge buckets, in degrees (a power of two, so that
# band numbers are exact).
DEFAULT_BAND = 2.0**-9
# Finest grid cell of the footprint join, in degrees (about 54 m of latitude).
DEFAULT_CELL = 2.0**-11
# Edge entries up to which the band table is broadcast.
BROADCAST_EDGE_LIMIT = 2_000_000
# Shapes of more edges, or wider than so many finest cells, are cut into more cells:
# at least LARGE_CELLS along their longer side, more for more edges.
LARGE_EDGES = 512
LARGE_SPAN = 64
LARGE_CELLS = 64
MOST_CELLS = 1024


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def feature_bands(features: DataFrame, band: float = DEFAULT_BAND, id_cols: Sequence[str] = ("feature_id",),
                  geometry: str = "geometry") -> DataFrame:
    """(id_cols..., band, polys) with the edges of each polygon crossing each band.

    ``polys`` is ``array<array<edge>>``: for every polygon of the feature that
    reaches the band, the edges whose vertical extent meets it.
    """
    poly = features.select(
        *_cols(id_cols), F.posexplode(G.polygon_edges(geometry)).alias("poly", "edges")
    )
    edge = poly.select(*_cols(id_cols), "poly", F.explode("edges").alias("e"))
    lo = F.floor(F.least(F.col("e.y1"), F.col("e.y2")) / F.lit(band))
    hi = F.floor(F.greatest(F.col("e.y1"), F.col("e.y2")) / F.lit(band))
    banded = edge.select(*_cols(id_cols), "poly", "e", F.explode(F.sequence(lo, hi)).alias("band"))
    per_poly = banded.groupBy(*id_cols, "band", "poly").agg(F.collect_list("e").alias("edges"))
    return per_poly.groupBy(*id_cols, "band").agg(F.collect_list("edges").alias("polys"))


def _checked_bands(features: DataFrame, band: float, feature_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """The band table, written once to the shared folder, and its edge entries.

    Materialising the (small) table once lets its size be checked without
    building it twice, and keeps its lineage out of every later plan.
    """
    bands = materialize(feature_bands(features, band, feature_cols), purpose="bands")
    entries = bands.agg(F.sum(F.size(F.flatten("polys")))).first()[0] or 0
    return bands, entries


def clip_to_features(
    points: DataFrame,
    features: DataFrame,
    point: str = "geometry",
    feature_cols: Sequence[str] = ("feature_id",),
    band: float = DEFAULT_BAND,
    broadcast_edge_limit: int = BROADCAST_EDGE_LIMIT,
) -> DataFrame:
    """Inner join of points to every feature that strictly contains them.

    Returns the point rows with ``feature_cols`` appended, one row per
    containing feature; a NULL point matches nothing.
    """
    bands, entries = _checked_bands(features, band, feature_cols)
    if entries > broadcast_edge_limit:
        return containment_pairs(points, features, points.columns, feature_cols, point=point)
    bands = F.broadcast(bands)
    px, py = F.col(f"{point}.x"), F.col(f"{point}.y")
    keyed = points.withColumn("__band", F.floor(py / F.lit(band)))
    joined = keyed.join(bands, keyed["__band"] == bands["band"], "inner")
    hit = joined.where(G.strictly_inside(px, py, F.col("polys")))
    return hit.select(*[keyed[c] for c in points.columns], *_cols(feature_cols))


def flag_within_features(
    points: DataFrame,
    features: DataFrame,
    flag: str = "within",
    point: str = "geometry",
    feature_cols: Sequence[str] = ("feature_id",),
    band: float = DEFAULT_BAND,
    broadcast_edge_limit: int = BROADCAST_EDGE_LIMIT,
) -> DataFrame:
    """Append ``flag``: true when at least one feature strictly contains the point.

    Every point row is kept exactly once (a left join on the band, one band
    row per band), so the flag serves both semi- and anti-join questions.
    """
    per_feature, entries = _checked_bands(features, band, feature_cols)
    px, py = F.col(f"{point}.x"), F.col(f"{point}.y")
    if entries > broadcast_edge_limit:
        places = points.select(F.col(point).alias("__place")).distinct()
        inside = containment_pairs(places, features, ("__place",), feature_cols, point="__place").select("__place").distinct()
        found = points.join(inside, points[point] == inside["__place"], "left")
        return found.select(*[points[c] for c in points.columns], F.col("__place").isNotNull().alias(flag))
    table = F.broadcast(per_feature.groupBy("band").agg(
        F.collect_list(F.struct(*_cols(feature_cols), F.col("polys"))).alias("__features")
    ))
    keyed = points.withColumn("__band", F.floor(py / F.lit(band)))
    joined = keyed.join(table, keyed["__band"] == table["band"], "left")
    inside = F.coalesce(
        F.exists(F.col("__features"), lambda f: G.strictly_inside(px, py, f["polys"])), F.lit(False)
    )
    return joined.select(*[keyed[c] for c in points.columns], inside.alias(flag))


def _level(cells_along: Column, cell: float) -> Column:
    """The lowest level at which the bounding box has at most so many cells along its longer side."""
    span = F.greatest(F.col("__bbox.xmax") - F.col("__bbox.xmin"), F.col("__bbox.ymax") - F.col("__bbox.ymin"))
    # log2 of a zero span is NULL, and greatest() skips NULL, giving level 0
    return F.greatest(F.lit(0), F.ceil(F.log2(span / (F.lit(cell) * (cells_along - 1))))).cast("int")


def _is_large(cell: float) -> Column:
    edges = F.aggregate("__edges", F.lit(0), lambda n, polygon: n + F.size(polygon))
    return (edges > LARGE_EDGES) | (_level(F.lit(LARGE_SPAN), cell) > 0)


def _area_cells(areas: DataFrame, geometry: str, keep: Sequence[str], cell: float, max_cells: int) -> DataFrame:
    shapes = areas.select(
        *_cols(keep),
        G.polygon_edges(geometry).alias("__edges"),
        G.bounding_box(geometry).alias("__bbox"),
    )
    large = materialize(shapes.where(_is_large(cell)), purpose="large-shapes")
    # No filter on __bbox here: Catalyst would push it below the projection and
    # parse every shape twice. A NULL box gives a NULL cell list, and exploding
    # it yields no rows, which drops NULL, empty and large shapes just the same.
    shapes = shapes.withColumn("__level", _level(F.lit(max_cells), cell))
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("__level"))
    xs = F.sequence(F.floor(F.col("__bbox.xmin") / size), F.floor(F.col("__bbox.xmax") / size))
    ys = F.sequence(F.floor(F.col("__bbox.ymin") / size), F.floor(F.col("__bbox.ymax") / size))
    cells = F.flatten(F.transform(xs, lambda i: F.transform(ys, lambda j: F.struct(i.alias("cx"), j.alias("cy")))))
    cells = shapes.select("*", F.explode(F.when(~_is_large(cell), cells)).alias("__cell")).select(
        *_cols(keep), "__edges", "__bbox", "__level",
        F.col("__cell.cx").alias("__cx"), F.col("__cell.cy").alias("__cy"),
    )
    return cells if large.isEmpty() else cells.unionByName(_large_cells(large, keep, cell))


def _large_cells(shapes: DataFrame, keep: Sequence[str], cell: float) -> DataFrame:
    """The cells of large shapes, each with the edges that a point in it needs."""
    edges = F.aggregate("__edges", F.lit(0), lambda n, polygon: n + F.size(polygon))
    along = F.greatest(F.lit(LARGE_CELLS), F.least(F.lit(MOST_CELLS), F.ceil(F.sqrt(edges))))
    shapes = shapes.withColumns({"__row": F.monotonically_increasing_id(), "__level": _level(along, cell)})
    shapes = materialize(shapes, purpose="large-shapes")
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("__level"))
    edge = shapes.select(
        "__row", "__level", F.floor(F.col("__bbox.xmin") / size).alias("first"), (F.col("__bbox.xmax") + 1).alias("east"),
        F.posexplode("__edges").alias("polygon", "edges"),
    ).select("*", F.explode("edges").alias("e")).drop("edges")
    low, high = F.least("e.y1", "e.y2"), F.greatest("e.y1", "e.y2")
    edge = edge.select("*", F.explode(F.sequence(F.floor(low / size), F.floor(high / size))).alias("cy"))
    columns = [F.floor(f("e.x1", "e.x2") / size) for f in (F.least, F.greatest)]
    place = ["__row", "polygon", "cx", "cy"]
    own = edge.select("*", F.explode(F.sequence(*columns)).alias("cx")).select(*place, "e")
    # Ends of the part of each edge that lies in the row of cells, for all cells west of it.
    ends = F.array(F.greatest(low, F.col("cy") * size), F.least(high, (F.col("cy") + 1) * size))
    west = F.when(columns[0] > F.col("first"), F.sequence(F.col("first"), columns[0] - 1))
    farther = edge.select("*", F.explode(west).alias("cx")).select(*place, "east", F.explode(ends).alias("y"))
    # An end that two edges share changes nothing.
    odd = farther.groupBy(*place, "east", "y").count().where("count % 2 = 1")
    ys = odd.groupBy(*place, "east").agg(F.array_sort(F.collect_list("y")).alias("ys"))
    upright = F.transform(
        F.sequence(F.lit(0), F.size("ys") - 2, F.lit(2)),
        lambda i: F.struct(F.col("east").alias("x1"), F.get("ys", i).alias("y1"), F.col("east").alias("x2"), F.get("ys", i + 1).alias("y2")),
    )
    needed = own.unionByName(ys.select(*place, F.explode(upright).alias("e")))
    polygons = needed.groupBy(*place).agg(F.collect_list("e").alias("edges"))
    cells = polygons.groupBy("__row", F.col("cx").alias("__cx"), F.col("cy").alias("__cy")).agg(F.collect_list("edges").alias("__edges"))
    return cells.join(shapes.drop("__edges"), "__row").select(*_cols(keep), "__edges", "__bbox", "__level", "__cx", "__cy")


def containment_pairs(
    points: DataFrame,
    areas: DataFrame,
    point_keep: Sequence[str],
    area_keep: Sequence[str],
    point: str = "geometry",
    area: str = "geometry",
    cell: float = DEFAULT_CELL,
    max_cells: int = 4,
) -> DataFrame:
    """Every (point row, area row) pair where the area strictly contains the point.

    Output columns are ``point_keep`` then ``area_keep`` (names must not clash).
    Repeated rows on either side repeat the pair; NULL or empty shapes and NULL
    points match nothing.
    """
    cells = _area_cells(areas, area, area_keep, cell, max_cells)
    levels_in_use = cells.agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__level")))
    ).scalar()
    pts = points.select(
        *_cols(point_keep), F.col(f"{point}.x").alias("__px"), F.col(f"{point}.y").alias("__py")
    ).where(F.col("__px").isNotNull() & F.col("__py").isNotNull())
    # the level mask is a scalar subquery, which must be a column before a
    # higher-order function may read it
    pts = pts.withColumn("__mask", levels_in_use)
    lv = F.filter(
        F.sequence(F.lit(0), F.lit(62)),
        lambda l: F.call_function("shiftright", F.col("__mask"), l).bitwiseAND(F.lit(1)) == 1,
    )
    pts = pts.select("*", F.explode(lv).alias("__level")).drop("__mask")
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("__level"))
    pts = pts.withColumns(
        {"__cx": F.floor(F.col("__px") / size), "__cy": F.floor(F.col("__py") / size)}
    )
    joined = pts.join(cells, ["__level", "__cx", "__cy"], "inner")
    px, py = F.col("__px"), F.col("__py")
    in_box = (
        (F.col("__bbox.xmin") <= px) & (px <= F.col("__bbox.xmax"))
        & (F.col("__bbox.ymin") <= py) & (py <= F.col("__bbox.ymax"))
    )
    hit = joined.where(in_box & G.strictly_inside(px, py, F.col("__edges")))
    return hit.select(*_cols(point_keep), *_cols(area_keep))
