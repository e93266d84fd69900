"""Nearest shape for each point, however far it is.

The edges of all shapes are filed under the grid cells they pass. A search starts with
the few coarsest cells and goes down to finer ones. In each step it drops the cells
whose near side lies beyond the far side of another cell that surely holds a corner, so
a point follows only the cells around its nearest shape, at any distance and density.
Only the edges in the last cells are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G
from venuegrid.session import materialize

CELL = 2.0**-11
"""Side of the finest cells in degrees, unless places crowd."""
SMALLEST_CELL = 2.0**-19
CROWD = 16
"""Places that may share a cell with a place on average before cells are made smaller."""
STEP = 2
"""Halvings of the cell side from one step to the next."""
COARSEST_CELLS = 64
"""A search starts from at most so many cells."""
METRES = 111195.0
"""Length of a degree of latitude."""
TIE = 0.001
"""Shapes at most this many metres farther than the nearest are as near; the smallest id wins."""


def uncrowded_cell(spots: DataFrame, cell: float) -> float:
    """The largest side, at most ``cell``, whose cells are not crowded by the points ``x``, ``y``."""
    while cell > SMALLEST_CELL:
        held = spots.groupBy(F.floor(F.col("x") / cell), F.floor(F.col("y") / cell)).agg(F.count(F.lit(1)).cast("double").alias("n"))
        if (held.agg(F.sum(F.col("n") * F.col("n")) / F.sum("n")).head()[0] or 0) <= CROWD:
            break
        cell /= 2**STEP
    return cell


def _edges(areas: DataFrame, area_id: str, geometry: str, keep: list[str], cell: float) -> DataFrame:
    """Each edge once for every cell it may pass; long edges are followed column by column."""
    edges = areas.select(F.col(area_id).alias("area_id"), *keep, F.explode(F.flatten(G.polygon_edges(geometry))).alias("e"))
    west, east = F.least("e.x1", "e.x2"), F.greatest("e.x1", "e.x2")
    edges = edges.select("*", F.explode(F.sequence(F.floor(west / cell), F.floor(east / cell))).alias("cx"))
    slope = F.when(F.col("e.x1") != F.col("e.x2"), (F.col("e.y2") - F.col("e.y1")) / (F.col("e.x2") - F.col("e.x1")))
    at = lambda x: F.col("e.y1") + (x - F.col("e.x1")) * slope
    enters, leaves = at(F.greatest(west, F.col("cx") * cell)), at(F.least(east, (F.col("cx") + 1) * cell))
    # Rounding of the crossing heights is far below the margin of a hundredth of a cell.
    margin = cell / 100
    low, high = F.least("e.y1", "e.y2"), F.greatest("e.y1", "e.y2")
    bottom = F.greatest(low, F.coalesce(F.least(enters, leaves) - margin, low))
    top = F.least(high, F.coalesce(F.greatest(enters, leaves) + margin, high))
    rows = F.sequence(F.floor(F.least(bottom, top) / cell), F.floor(F.greatest(bottom, top) / cell))
    return edges.select("*", F.explode(rows).alias("cy"))


def _spans(cell: float) -> tuple[Column, Column]:
    """Squared distance in metres from the point to the near and the far side of its cell."""

    def along(p: str, c: str, metres: Column) -> tuple[Column, Column]:
        low, high = F.col(c) * cell - F.col(p), (F.col(c) + 1) * cell - F.col(p)
        near = F.greatest(low, -high, F.lit(0.0)) * metres
        return near * near, F.greatest(F.abs(low), F.abs(high)) * metres * F.greatest(F.abs(low), F.abs(high)) * metres

    (nx, fx), (ny, fy) = along("px", "cx", F.col("east_metres")), along("py", "cy", F.lit(METRES))
    return nx + ny, fx + fy


def _pruned(found: DataFrame, cell: float) -> DataFrame:
    """Drop the cells that cannot hold the nearest edge, or one as near within the tie."""
    near, far = _spans(cell)
    reach = F.min(F.when(F.col("corner"), far)).over(Window.partitionBy("px", "py"))
    kept = found.withColumns({"near": F.sqrt(near), "reach": F.sqrt(reach)})
    # The bounds are rounded, so a little more than the tie is allowed.
    return kept.where("reach is null or near <= reach * 1.000001 + 2 * " + str(TIE)).select("px", "py", "east_metres", "cx", "cy")


def edge_distance(e: Column, px: Column, py: Column, east_metres: Column) -> Column:
    """Metres from a point to an edge, on the plane around the point."""
    ax, ay = (e["x1"] - px) * east_metres, (e["y1"] - py) * METRES
    dx, dy = (e["x2"] - e["x1"]) * east_metres, (e["y2"] - e["y1"]) * METRES
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / length))).otherwise(0.0)
    return F.hypot(ax + along * dx, ay + along * dy)


def nearest_areas(points: DataFrame, areas: DataFrame, area_id: str, keep: list[str], geometry: str = "geometry", cell: float = CELL) -> DataFrame:
    """For each distinct point (``px``, ``py``) the nearest area: ``area_id``, ``keep`` and ``distance_m``.

    Distance runs to the nearest point of any edge, on a plane where a degree of
    longitude shrinks with the cosine of the point's latitude. Points without
    coordinates, and all points if no area has an edge, are left out.
    """
    corner = F.get(F.get(F.get(geometry, F.lit(0)), F.lit(0)), F.lit(0))
    corners = areas.select(corner.alias("c")).where("c is not null").select("c.x", "c.y").distinct()
    cell = uncrowded_cell(materialize(corners, purpose="corners"), cell)
    edges = materialize(_edges(areas, area_id, geometry, keep, cell), purpose="edges")
    on_corner = (F.floor(F.col("e.x1") / cell) == F.col("cx")) & (F.floor(F.col("e.y1") / cell) == F.col("cy"))
    levels = [materialize(edges.groupBy("cx", "cy").agg(F.bool_or(on_corner).alias("corner")), purpose="cells")]
    up = lambda c: F.shiftright(c, STEP)
    while levels[-1].count() > COARSEST_CELLS:
        coarser = levels[-1].groupBy(up("cx").alias("cx"), up("cy").alias("cy")).agg(F.bool_or("corner").alias("corner"))
        levels.append(materialize(coarser, purpose="cells"))
    side = cell * 2.0 ** (STEP * (len(levels) - 1))
    start = levels.pop().agg(F.collect_list(F.struct("cx", "cy", "corner")).alias("cells")).scalar()
    known = points.where("px is not null and py is not null").select("px", "py").distinct()
    known = known.withColumns({"east_metres": METRES * F.cos(F.radians("py")), "cells": start})
    found = materialize(_pruned(known.select("px", "py", "east_metres", F.inline("cells")), side), purpose="search")
    while levels:
        side /= 2**STEP
        finer = levels.pop().withColumns({"ux": up("cx"), "uy": up("cy")})
        within = found.withColumnsRenamed({"cx": "ux", "cy": "uy"}).join(finer, ["ux", "uy"]).drop("ux", "uy")
        found = materialize(_pruned(within, side), purpose="search")
    metres = edge_distance(F.col("e"), F.col("px"), F.col("py"), F.col("east_metres"))
    measured = found.join(edges, ["cx", "cy"]).select("px", "py", "area_id", *keep, metres.alias("distance_m"))
    measured = measured.groupBy("px", "py", "area_id").agg(F.min(F.struct("distance_m", *keep)).alias("best"))
    least = F.min("best.distance_m").over(Window.partitionBy("px", "py"))
    measured = measured.withColumn("least", least).where(F.col("best.distance_m") <= F.col("least") + TIE)
    chosen = measured.groupBy("px", "py").agg(F.min(F.struct("area_id", "best")).alias("c"))
    return chosen.select("px", "py", F.col("c.area_id").alias(area_id), *[F.col(f"c.best.{k}").alias(k) for k in keep], "c.best.distance_m")
