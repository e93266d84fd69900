"""The nearest places of other groups, and everything within a distance.

``nearest_of_other_groups`` compares grid cells before places. Each group has one place
as its anchor, so the anchors in a set of cells tell how many groups surely lie there.
From coarse cells to fine ones, a cell keeps only those other cells that can hold a
place nearer than enough anchors. Only places in the last pairs of cells are measured.
Cells are smaller where places crowd, and places with the same coordinates are searched
for and from once, so the work follows the number of places at any density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.operators.nearest import COARSEST_CELLS, METRES, STEP, uncrowded_cell
from venuegrid.session import materialize

CELL = 2.0**-9
"""Side of the finest cells in degrees, unless places crowd."""
MEASURED = 500_000
"""Distances measured in one task on average, which bounds its memory."""
SAME_PLACE = 0.001
"""Distances below this many metres are 0."""


def plane_distance(x1: Column, y1: Column, x2: Column, y2: Column, shrink: Column | None = None) -> Column:
    """Metres between two points, on the plane around the first; ``shrink`` is the cosine of its latitude, if known."""
    east, north = (x2 - x1) * METRES * (F.cos(F.radians(y1)) if shrink is None else shrink), (y2 - y1) * METRES
    return F.sqrt(east * east + north * north)


def _pruned(pairs: DataFrame, cell: float, count: int) -> DataFrame:
    """Drop the pairs of cells (q, c) too far apart for any of the ``count`` nearest groups."""
    apart = lambda a: F.greatest(F.abs(F.col(f"c{a}") - F.col(f"q{a}")) - 1, F.lit(0)) * cell * METRES
    across = lambda a: (F.abs(F.col(f"c{a}") - F.col(f"q{a}")) + 1) * cell * METRES
    # The length of a degree of longitude changes within the cell.
    south, north = F.col("qy") * cell, (F.col("qy") + 1) * cell
    least = F.least(F.cos(F.radians(south)), F.cos(F.radians(north)))
    most = F.when(south * north <= 0, 1.0).otherwise(F.greatest(F.cos(F.radians(south)), F.cos(F.radians(north))))
    pairs = pairs.withColumns({"near": F.hypot(apart("x") * least, apart("y")), "far": F.hypot(across("x") * most, across("y"))})
    own = Window.partitionBy("qx", "qy")
    # One anchor more, as one of them may be of the own group.
    pairs = pairs.withColumn("held", F.sum("anchors").over(own.orderBy("far")))
    pairs = pairs.withColumn("reach", F.min(F.when(F.col("held") > count, F.col("far"))).over(own))
    return pairs.where(f"reach is null or near <= reach * 1.000001 + {2 * SAME_PLACE}").select("qx", "qy", "cx", "cy")


def nearest_of_other_groups(places: DataFrame, place: str, group: str, count: int, cell: float = CELL) -> DataFrame:
    """The nearest places of the ``count`` nearest other groups, for every place.

    ``places`` has one row per place with coordinates ``x`` and ``y`` in degrees. Of each
    group only the nearest place counts; equal distances go by ``place``. Returns the
    place and group, ``rank``, ``neighbour``, ``neighbour_group`` and ``distance_m``.
    """
    held = places.select(F.col(place).alias("place"), F.col(group).alias("group"), "x", "y").where("group is not null")
    held = materialize(held, purpose="places")
    cell = uncrowded_cell(held.select("x", "y").distinct(), cell)
    held = held.withColumns({"cx": F.floor(F.col("x") / cell), "cy": F.floor(F.col("y") / cell)})
    anchors = held.groupBy("group").agg(F.min(F.struct("place", "cx", "cy")).alias("a")).select("a.place", F.lit(1).alias("anchor"))
    cells = held.join(anchors, "place", "left").groupBy("cx", "cy").agg(F.count("anchor").alias("anchors"))
    levels = [materialize(cells, purpose="cells")]
    up = lambda c: F.shiftright(c, STEP)
    while levels[-1].count() > COARSEST_CELLS:
        coarser = levels[-1].groupBy(up("cx").alias("cx"), up("cy").alias("cy")).agg(F.sum("anchors").alias("anchors"))
        levels.append(materialize(coarser, purpose="cells"))
    side = cell * 2.0 ** (STEP * (len(levels) - 1))
    top = levels.pop()
    start = top.agg(F.collect_list(F.struct("cx", "cy", "anchors")).alias("cells")).scalar()
    pairs = top.select(F.col("cx").alias("qx"), F.col("cy").alias("qy"), start.alias("cells")).select("qx", "qy", F.inline("cells"))
    pairs = materialize(_pruned(pairs, side, count), purpose="search")
    while levels:
        side /= 2**STEP
        finer = levels.pop()
        asking = finer.select(F.col("cx").alias("qx"), F.col("cy").alias("qy"), up("cx").alias("ux"), up("cy").alias("uy"))
        answering = finer.select("*", up("cx").alias("vx"), up("cy").alias("vy"))
        parents = pairs.toDF("ux", "uy", "vx", "vy")
        pairs = parents.join(asking, ["ux", "uy"]).join(answering, ["vx", "vy"])
        pairs = materialize(_pruned(pairs, side, count), purpose="search")

    # One group more than asked for, as one of them may be the own group.
    first = F.row_number().over(Window.partitionBy("cx", "cy", "x", "y").orderBy("neighbour"))
    others = held.groupBy("cx", "cy", "x", "y", F.col("group").alias("neighbour_group")).agg(F.min("place").alias("neighbour"))
    others = others.withColumn("first", first).where(F.col("first") <= count + 1).drop("first").withColumnsRenamed({"x": "nx", "y": "ny"})
    asked = held.withColumnsRenamed({"cx": "qx", "cy": "qy"})
    spot = ["qx", "qy", "x", "y"]
    spots = asked.select(*spot).distinct()
    sizes = pairs.join(others.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("c")), ["cx", "cy"])
    sizes = sizes.join(spots.groupBy("qx", "qy").agg(F.count(F.lit(1)).alias("q")), ["qx", "qy"])
    parts = 1 + (sizes.agg(F.sum(F.col("c") * F.col("q"))).head()[0] or 0) // MEASURED
    near = pairs.join(others, ["cx", "cy"]).repartition(parts, "qx", "qy")
    met = near.join(spots.repartition(parts, "qx", "qy"), ["qx", "qy"])
    metres = plane_distance(F.col("x"), F.col("y"), F.col("nx"), F.col("ny"))
    met = met.withColumn("distance_m", F.when(metres < SAME_PLACE, 0.0).otherwise(metres))
    best = met.groupBy(*spot, "neighbour_group").agg(F.min(F.struct("distance_m", "neighbour")).alias("b"))
    rank = lambda *of: F.row_number().over(Window.partitionBy(*of).orderBy("b.distance_m", "b.neighbour"))
    best = best.withColumn("rank", rank(*spot)).where(F.col("rank") <= count + 1).drop("rank")
    ranked = asked.join(best, spot).where("group <> neighbour_group").withColumn("rank", rank("place")).where(F.col("rank") <= count)
    return ranked.select(F.col("place").alias(place), F.col("group").alias(group), "rank", "b.neighbour", "neighbour_group", "b.distance_m")


def within_distance(centres: DataFrame, places: DataFrame, metres: float) -> DataFrame:
    """Join each centre with every place at most ``metres`` away; both have ``x`` and ``y`` in degrees.

    The other columns of both are kept and must have different names.
    """
    cell = metres / METRES
    east = cell / F.greatest(F.cos(F.radians("y")), F.lit(1e-6))
    rows = F.floor(F.col("y") / cell)
    # A hair more than the distance, for rounding.
    columns = F.sequence(F.floor((F.col("x") - east * 1.000001) / cell), F.floor((F.col("x") + east * 1.000001) / cell))
    spots = centres.withColumn("shrink", F.cos(F.radians("y")))
    spots = spots.withColumn("cy", F.explode(F.sequence(rows - 1, rows + 1))).withColumn("cx", F.explode(columns))
    met = places.withColumnsRenamed({"x": "px", "y": "py"}).withColumns(
        {"cx": F.floor(F.col("px") / cell), "cy": F.floor(F.col("py") / cell)}
    )
    distance = plane_distance(F.col("x"), F.col("y"), F.col("px"), F.col("py"), F.col("shrink"))
    return spots.join(met, ["cx", "cy"]).where(distance <= metres).drop("cx", "cy", "px", "py", "shrink")
