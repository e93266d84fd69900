"""Nearest buildings, distinct businesses and corporation names against brute force, on made-up rows."""

import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from venuegrid.functions import geometry as G
from venuegrid.operators.connected import connected_groups
from venuegrid.operators.nearest import nearest_areas
from venuegrid.plans import entities
from venuegrid.plans.reports import osm_brands_in_boundary

AREA = "array<array<array<struct<x:double,y:double>>>>"


def test_points_beside_slanted_edges_are_exact(spark):
    rng = random.Random(6)
    rows = [(0.0, 0.0, 0.054, 0.219, 0.018, 0.073)]
    for _ in range(3000):
        x1, y1, x2, y2 = (round(rng.uniform(-74.3, -73.6) if i % 2 == 0 else rng.uniform(40, 41), rng.choice([2, 6, 16])) for i in range(4))
        t = rng.random()
        rows.append((x1, y1, x2, y2, x1 + t * (x2 - x1), y1 + t * (y2 - y1)))
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double, px double, py double")
    sign = G.orientation(F.struct("x1", "y1", "x2", "y2"), F.col("px"), F.col("py"))
    for r in df.withColumn("sign", sign).collect():
        x1, y1, x2, y2, px, py = map(Fraction, r[:6])
        exact = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
        assert r["sign"] == (exact > 0) - (exact < 0), r


def distance(p, ring):
    """Metres from a point to a closed ring."""
    east = 111195 * math.cos(math.radians(p[1]))
    flat = [((x - p[0]) * east, (y - p[1]) * 111195) for x, y in ring]
    best = math.inf
    for (ax, ay), (bx, by) in zip(flat, flat[1:]):
        dx, dy = bx - ax, by - ay
        size = dx * dx + dy * dy
        t = max(0, min(1, -(ax * dx + ay * dy) / size)) if size else 0
        best = min(best, math.hypot(ax + t * dx, ay + t * dy))
    return best


@pytest.mark.parametrize("cell", [2.0**-11, 2.0**-6])
def test_nearest_areas_equal_brute_force(spark, cell):
    rng = random.Random(9)
    areas = []
    for i in range(300):
        x, y, w, h = -74 + rng.random() / 3, 40.7 + rng.random() / 3, rng.random() / 500, rng.random() / 500
        areas.append((f"a{i}", f"b{i % 7}", [(x, y), (x + w, y + h / 3), (x + w / 2, y + h), (x, y)]))
    long = [(-74.9, 40.0), (-73.2, 41.9), (-73.2, 41.91), (-74.9, 40.0)]
    areas += [("long", None, long), ("b-copy", "b", areas[0][2]), areas[0]]
    points = [(-74 + rng.random() / 3, 40.7 + rng.random() / 3) for _ in range(200)]
    points += [(-70.0, 45.0), (0.0, 0.0), areas[0][2][0], areas[0][2][0], (-74.0, 38.0)]
    shapes = spark.createDataFrame([(i, b, [[[{"x": x, "y": y} for x, y in ring]]]) for i, b, ring in areas] + [("empty", "b", []), ("none", "b", None)], f"objectid string, bin string, geometry {AREA}")
    df = spark.createDataFrame(points + [(None, None)], "px double, py double")
    found = {(r["px"], r["py"]): r for r in nearest_areas(df, shapes, "objectid", ["bin"], cell=cell).collect()}
    assert set(found) == set(points)
    for p in points:
        metres = {i: distance(p, ring) for i, _, ring in areas}
        best = min(i for i, m in metres.items() if m <= min(metres.values()) + 0.001)
        assert found[p]["objectid"] == best and found[p]["distance_m"] == pytest.approx(metres[best], abs=1e-5, rel=1e-9)
        assert found[p]["bin"] == next(b for i, b, _ in areas if i == best)
    assert nearest_areas(df, shapes.where("objectid = 'none'"), "objectid", ["bin"]).count() == 0


def test_long_chains_are_one_group(spark):
    rng = random.Random(1)
    links = [(f"n{i:03}", f"t{j}") for i in range(200) for j in (i, i + 1) if i != 120] + [("alone", None), ("n000", None)]
    rng.shuffle(links)
    groups = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()}
    assert groups == {"alone": "alone"} | {f"n{i:03}": "n000" if i < 120 else "n121" for i in range(200) if i != 120}


def test_records_of_one_business_are_merged(spark):
    # Made-up records: A and B share a name, B and C a trade name, D repeats A's id elsewhere.
    rows = [
        ("1", "osm", "a", "Blue  Cafe", None, "tier_2_strong_potential"),
        ("1", "dca_license", "b", "BLUE CAFE ", "Blue Holding", "tier_1_high_fit"),
        ("1", "retail_food", None, " ", "blue\tholding", "tier_2_strong_potential"),
        ("1", "osm", "d", "Other", None, "tier_3_worth_exploring"),
        ("1", "osm", "d", None, None, "tier_3_worth_exploring"),
        ("2", "osm", "a", "Blue Cafe", None, "tier_2_strong_potential"),
        (" ", "osm", "e", "No Building", None, "tier_2_strong_potential"),
    ]
    df = spark.createDataFrame(rows + rows[:2], "bin string, source string, source_id string, name string, dba_name string, fit_category string")
    found = sorted(tuple(r) for r in entities.venue_distinct_businesses(df).collect())
    assert found == [
        ("1", "dca_license:b", ["dca_license:b", "osm:a", "retail_food:"], ["blue cafe", "blue holding"], 3, "tier_1_high_fit"),
        ("1", "osm:d", ["osm:d"], ["other"], 1, "tier_3_worth_exploring"),
        ("2", "osm:a", ["osm:a"], ["blue cafe"], 1, "tier_2_strong_potential"),
    ]


@pytest.mark.parametrize("shared_rows", [3, 10_000])
def test_corporations_are_found_by_either_name(spark, shared_rows):
    rng = random.Random(2)
    names = ["Acme, L.L.C.", "ACME LLC", "Café 1", "café 1", "CAFÉ-1", "Straße", "STRASSE", "...", "", None, "Common", "common!", "Unique"]
    businesses = [(rng.choice(["osm", "x"]), rng.choice([None, *map(str, range(30))]), rng.choice(names), rng.choice(names)) for _ in range(300)]
    corporations = [(str(i), rng.choice(names), "t", None, "2020") for i in range(40)]
    key = lambda n: re.sub(r"[\W_]", "", (n or "").upper().replace("́", "Q")) or None
    want = {}
    for source, source_id, name, dba in businesses:
        for dos_id, entity, *_ in corporations:
            for matched_on, n in (("dba_name", dba), ("name", name)):
                if key(n) and key(n) == key(entity):
                    want[source, source_id, dos_id] = max(matched_on, want.get((source, source_id, dos_id), ""))
    b = spark.createDataFrame(businesses, "source string, source_id string, name string, dba_name string")
    c = spark.createDataFrame(corporations, "dos_id string, entity_name string, entity_type string, county string, initial_filing_date string")
    rows = entities.business_legal_entities(b, c, shared_rows).collect()
    assert len(rows) == len(want) and {(r[0], r[1], r[2]): r[3] for r in rows} == want


def test_each_copy_of_a_map_element_counts_under_its_own_brand(spark):
    keys = "amenity string, shop string, tourism string, craft string, office string, leisure string"
    rows = [((0.5, 0.5), b, "cafe", None, None, None, None, None) for b in ("A", "B", "B", None, "")] + [((5.0, 5.0), "A", "cafe", None, None, None, None, None)]
    osm = spark.createDataFrame(rows, f"geometry struct<x:double,y:double>, brand string, {keys}")
    square = [[[{"x": x, "y": y} for x, y in [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]]]
    boundary = spark.createDataFrame([(1, square), (2, square)], f"feature_id long, geometry {AREA}")
    assert {r["brand"]: r["n"] for r in osm_brands_in_boundary(osm, boundary).collect()} == {"A": 2, "B": 4, "": 2}
