"""Which shapes overlap, and by how much.

A shape is what lies under its upper edges less what lies under its lower ones,
so the area that two shapes share is a signed sum over pairs of their edges of
the area under both. No outline of the common part is built, and holes, parts
and ring directions need no cases of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G
from venuegrid.operators.spatial import DEFAULT_CELL

CELLS_ALONG = 4
"""Cells along the longer side of a shape's box, at most."""


def sided_edges(area: Column | str) -> Column:
    """The edges of an area from west to east with their slope; ``side`` is 1 above the area and -1 below it."""
    area = F.col(area) if isinstance(area, str) else area

    def ring(points: Column, place: Column) -> Column:
        x, y = points[0]["x"], points[0]["y"]
        edges = G.ring_segments(points)
        turn = F.aggregate(edges, F.lit(0.0), lambda a, e: a + (e["x1"] - x) * (e["y2"] - y) - (e["x2"] - x) * (e["y1"] - y))
        return F.struct(edges.alias("edges"), F.when((turn > 0) == (place == 0), 1).otherwise(-1).alias("turn"))

    def sided(e: Column, turn: Column) -> Column:
        east = e["x1"] < e["x2"]
        return F.struct(
            F.least(e["x1"], e["x2"]).alias("x1"), F.greatest(e["x1"], e["x2"]).alias("x2"),
            F.when(east, e["y1"]).otherwise(e["y2"]).alias("y"), ((e["y2"] - e["y1"]) / (e["x2"] - e["x1"])).alias("slope"),
            F.when(east, -turn).otherwise(turn).alias("side"),
        )

    rings = F.flatten(F.transform(area, lambda polygon: F.transform(F.filter(polygon, lambda r: F.size(r) > 0), ring)))
    slanted = lambda r: F.filter(r["edges"], lambda e: e["x1"] != e["x2"])
    return F.flatten(F.transform(rings, lambda r: F.transform(slanted(r), lambda e: sided(e, r["turn"]))))


def shared_area(left: Column | str, right: Column | str, floor: Column) -> Column:
    """The area common to two shapes given by ``sided_edges``; heights are taken from ``floor``, a y close to both."""
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))

    def strip(e: Column, f: Column) -> Column:
        west, east = F.greatest(e["x1"], f["x1"]), F.least(e["x2"], f["x2"])
        at = lambda edge, x: (edge["y"] - floor) + edge["slope"] * (x - edge["x1"])
        return F.struct(
            ((east - west) * e["side"] * f["side"]).alias("width"),
            at(e, west).alias("e1"), at(e, east).alias("e2"), at(f, west).alias("f1"), at(f, east).alias("f2"),
        )

    def under_both(s: Column) -> Column:
        a, b = s["e1"] - s["f1"], s["e2"] - s["f2"]
        apart = F.when(a * b >= 0, F.abs(a + b)).otherwise((a * a + b * b) / (F.abs(a) + F.abs(b)))
        return s["width"] * (s["e1"] + s["e2"] + s["f1"] + s["f2"] - apart) / 4

    def along(e: Column) -> Column:
        beside = F.filter(right, lambda f: (f["x1"] < e["x2"]) & (e["x1"] < f["x2"]))
        return F.aggregate(F.transform(beside, lambda f: strip(e, f)), F.lit(0.0), lambda total, s: total + under_both(s))

    return F.aggregate(left, F.lit(0.0), lambda total, e: total + along(e))


def _boxes(df: DataFrame, geometry: str) -> DataFrame:
    """Add ``box`` and ``level``, that of the finest cells of which its box needs at most ``CELLS_ALONG`` a side."""
    box = G.bounding_box(geometry)
    span = F.greatest(F.col("box.xmax") - F.col("box.xmin"), F.col("box.ymax") - F.col("box.ymin"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(span / (DEFAULT_CELL * (CELLS_ALONG - 1))))).cast("int")
    return df.withColumn("box", box).withColumn("level", level)


def _in_cells(df: DataFrame, levels: list[int], side: str) -> DataFrame:
    """Repeat each row for the cells of its box, at its own level and at all coarser ones in use."""
    grids = F.filter(F.lit(levels).cast("array<int>"), lambda l: l >= F.col("level"))
    df = df.select(F.struct("*").alias(side), F.explode(grids).alias("grid"))
    size = DEFAULT_CELL * F.pow(F.lit(2.0), F.col("grid"))
    for axis in "xy":
        first, last = (F.floor(F.col(f"{side}.box.{axis}{end}") / size) for end in ("min", "max"))
        df = df.withColumn(f"c{axis}", F.explode(F.sequence(first, last)))
    return df


def overlapping_pairs(left: DataFrame, right: DataFrame, left_keep: Sequence[str], right_keep: Sequence[str], geometry: str = "geometry") -> DataFrame:
    """Every pair of rows whose shapes' boxes meet, with ``shared``, the area common to both shapes.

    Shapes meet in grid cells of the larger one's size, and a pair is taken only in
    the cell that holds the lower left corner of what their boxes share. NULL and
    empty shapes meet nothing. Columns to keep must differ in name.
    """
    sides = [_boxes(df.select(*keep, geometry), geometry) for df, keep in ((left, left_keep), (right, right_keep))]
    used = sides[0].select("level").union(sides[1].select("level")).distinct().where("level is not null")
    levels = sorted(r["level"] for r in used.collect())
    edged = [s.withColumn("edges", sided_edges(geometry)).drop(geometry) for s in sides]
    lefts, rights = _in_cells(edged[0], levels, "l"), _in_cells(edged[1], levels, "r")
    cell = ["grid", "cx", "cy"]
    # One of a pair is always in cells of its own level, so small shapes never meet in the wide cells of others.
    pairs = lefts.where("l.level = grid").join(rights, cell).unionByName(lefts.where("l.level < grid").join(rights.where("r.level = grid"), cell))
    size = DEFAULT_CELL * F.pow(F.lit(2.0), F.col("grid"))
    for axis in "xy":
        low, high = F.greatest(f"l.box.{axis}min", f"r.box.{axis}min"), F.least(f"l.box.{axis}max", f"r.box.{axis}max")
        pairs = pairs.where((low <= high) & (F.floor(low / size) == F.col(f"c{axis}")))
    shared = shared_area("l.edges", "r.edges", F.col("l.box.ymin"))
    return pairs.select(*[f"l.{c}" for c in left_keep], *[f"r.{c}" for c in right_keep], shared.alias("shared"))
