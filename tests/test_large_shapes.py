"""Containment in wide and detailed shapes against an exact brute force, on made-up shapes."""

import math
import random

import pytest
from geometry_oracle import strictly_inside
from pyspark.sql import functions as F

from venuegrid.operators import spatial

AREA = "array<array<array<struct<x:double,y:double>>>>"
STEP = 2.0**-12


def star(x, y, radius, corners, seed):
    """A closed ring of uneven radius, on a lattice."""
    rng = random.Random(seed)
    ring = []
    for k in range(corners):
        r, turn = radius * rng.uniform(0.4, 1), 2 * math.pi * k / corners
        ring.append((round((x + r * math.cos(turn)) / STEP) * STEP, round((y + r * math.sin(turn)) / STEP) * STEP))
    return [*ring, ring[0]]


@pytest.fixture(scope="module")
def shapes():
    square = lambda x, y, w: [(x, y), (x + w, y), (x + w, y + w), (x, y + w), (x, y)]
    return {
        "detailed": [[star(-74.0, 40.75, 0.05, 700, 1)]],
        "wide, with a hole": [[square(-74.5, 40.25, 0.75), star(-74.1, 40.6, 0.2, 90, 2)]],
        "parts that overlap": [[square(-74.25, 40.5, 0.125)], [star(-74.15, 40.6, 0.2, 50, 3)]],
        "small": [[square(-74.0, 40.75, 2 * STEP)]],
        "whole earth": [[[(-180.0, -90.0), (180.0, -90.0), (180.0, 90.0), (-180.0, 90.0), (-180.0, -90.0)]]],
    }


@pytest.fixture(scope="module")
def points(shapes):
    rng = random.Random(4)
    found = [(-74.5 + rng.randint(0, 3500) * STEP, 40.25 + rng.randint(0, 3500) * STEP) for _ in range(700)]
    corners = [p for shape in shapes.values() for polygon in shape for ring in polygon for p in ring]
    found += [(x + dx * STEP, y) for x, y in rng.sample(corners, 150) for dx in (0, -1)]
    return found + [(-74.125, 40.5), (0.0, 0.0), (180.0, 3.0), (-179.5, -89.0)]


@pytest.fixture(scope="module")
def frames(spark, shapes, points):
    areas = [(k, [[[{"x": x, "y": y} for x, y in ring] for ring in polygon] for polygon in s]) for k, s in shapes.items()]
    return (
        spark.createDataFrame([(i, {"x": x, "y": y}) for i, (x, y) in enumerate(points)] + [(-1, None)], "id long, geometry struct<x:double,y:double>"),
        spark.createDataFrame([*areas, ("none", None), ("empty", [])], f"feature_id string, geometry {AREA}"),
    )


@pytest.fixture(scope="module")
def expected(shapes, points):
    return sorted((i, k) for i, p in enumerate(points) for k, s in shapes.items() if strictly_inside(p, s))


def test_containment_equals_brute_force(frames, expected):
    found = spatial.containment_pairs(*frames, ["id"], ["feature_id"])
    assert sorted(map(tuple, found.collect())) == expected


def test_boundaries_beyond_the_broadcast_limit(frames, expected):
    found = spatial.clip_to_features(*frames, broadcast_edge_limit=0)
    assert found.columns == ["id", "geometry", "feature_id"]
    assert sorted((r["id"], r["feature_id"]) for r in found.collect()) == expected
    flags = spatial.flag_within_features(*frames, broadcast_edge_limit=0).collect()
    assert {r["id"] for r in flags if r["within"]} == {i for i, _ in expected} and len(flags) == frames[0].count()


def test_cells_of_a_large_shape_hold_few_edges(spark, frames):
    cells = spatial._area_cells(frames[1].where("feature_id in ('detailed', 'whole earth')"), "geometry", ["feature_id"], spatial.DEFAULT_CELL, 4)
    edges = F.size(F.flatten("__edges"))
    counts = {r["feature_id"]: r for r in cells.groupBy("feature_id").agg(F.max(edges).alias("most"), F.count("*").alias("cells")).collect()}
    assert counts["detailed"]["most"] < 60 and counts["detailed"]["cells"] > 500
    # In a corner: two sides, the ring's closing point, and one upright edge for all that lies farther east.
    assert counts["whole earth"]["most"] <= 4 and counts["whole earth"]["cells"] > 500
