"""Venues in their surroundings: neighbours for a venue's page, and sites for an exhibition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.operators.nearest import METRES
from venuegrid.operators.neighbours import nearest_of_other_groups, plane_distance, within_distance
from venuegrid.session import materialize

NEIGHBOURS = 5
WALK = 800.0
"""Metres that visitors walk from a site."""
SITES = 20
CELL = 2.0**-11
"""Side in degrees of the grid cells whose businesses are added up to limit what a building can reach."""
FIRST = 100
"""Buildings counted first for a pick, which shows how many businesses the best one reaches at least."""


def nearby_venues(buildings: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The nearest venues with other building numbers, for every venue."""
    venues = buildings.where("centroid is not null").groupBy("objectid").agg(F.min(F.struct("bin", "centroid")).alias("v"))
    venues = venues.select("objectid", "v.bin", "v.centroid.x", "v.centroid.y")
    found = nearest_of_other_groups(venues, "objectid", "bin", count)
    return found.withColumnsRenamed({"neighbour": "neighbour_objectid", "neighbour_group": "neighbour_bin"})


def exhibition_sites(buildings: DataFrame, businesses: DataFrame, sites: int = SITES, metres: float = WALK) -> DataFrame:
    """Up to ``sites`` buildings, each chosen for the most businesses in reach that no earlier one reaches.

    Equal buildings go by building number. Choosing ends when no building adds a business.

    What a building adds never rises from one pick to the next, so an earlier count of it, or the
    businesses of all grid cells near it, limit what it can add. Only buildings whose limit is not
    below the best count known are counted again.
    """
    place = F.min(F.struct("objectid", "centroid"))["centroid"]
    centres = buildings.where("centroid is not null").groupBy("bin").agg(place.alias("c")).select("bin", "c.x", "c.y")
    places = businesses.select("source", "source_id", "geometry.x", "geometry.y").distinct()
    # Businesses at one place are reached together.
    places = materialize(places.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")), purpose="business-places")

    def reached(some: DataFrame, left: DataFrame, distance: float) -> DataFrame:
        return within_distance(some, left, distance).groupBy("bin", "x", "y").agg(F.sum("n").alias("n"))

    middle = lambda c: ((F.floor(F.col(c) / CELL) + 0.5) * CELL).alias(c)
    cells = materialize(places.groupBy(middle("x"), middle("y")).agg(F.sum("n").alias("n")), purpose="business-cells")
    limits = materialize(reached(centres, cells, metres + CELL * METRES * 0.7072), purpose="limits")
    left, chosen, total = places, [], 0
    while len(chosen) < sites:
        first = materialize(limits.orderBy(F.desc("n"), "bin").limit(FIRST).drop("n"), purpose="first-sites")
        known = reached(first, left, metres).agg(F.max("n")).head()[0] or 1
        likely = materialize(limits.where(F.col("n") >= known).drop("n"), purpose="likely-sites")
        counted = materialize(reached(likely, left, metres), purpose="counted-sites")
        best = counted.orderBy(F.desc("n"), "bin").head()
        if best is None:
            break
        total += best.n
        chosen.append((len(chosen) + 1, best.bin, best.y, best.x, best.n, total))
        left = left.where(plane_distance(F.lit(best.x), F.lit(best.y), F.col("x"), F.col("y")) > metres)
        limits = materialize(limits.where(F.col("n") < known).unionByName(counted), purpose="limits")
    schema = "pick int, bin string, latitude double, longitude double, new_businesses long, total_businesses long"
    return buildings.sparkSession.createDataFrame(chosen, schema)
