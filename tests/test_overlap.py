"""Areas shared by made-up shapes, against counted lattice squares and against clipping."""

import math
import random

import pytest
from pyspark.sql import functions as F

from venuegrid.operators.overlap import overlapping_pairs
from venuegrid.plans.landmarks import match_landmarks_by_shape

AREA = "array<array<array<struct<x:double,y:double>>>>"
X, Y, STEP = -74.0, 40.75, 2.0**-14


def box(x, y, w, h, turned=False):
    ring = [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]
    return ring[::-1] if turned else ring


def placed(shape):
    return [[[{"x": X + x * STEP, "y": Y + y * STEP} for x, y in ring] for ring in polygon] for polygon in shape]


def area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1], strict=True)) / 2


def clipped(ring, by):
    """What of a ring lies in a convex one that turns left."""
    for a, b in zip(by, by[1:] + by[:1], strict=True):
        side = [(b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) for p in ring]
        kept = []
        for i, p in enumerate(ring):
            before, s, t = ring[i - 1], side[i - 1], side[i]
            if s * t < 0:
                kept.append(tuple(u + (v - u) * s / (s - t) for u, v in zip(before, p, strict=True)))
            if t >= 0:
                kept.append(p)
        ring = kept
    return area(ring) if len(ring) > 2 else 0.0


def test_holes_parts_and_directions(spark):
    r = random.Random(3)
    shapes, squares = [], []
    for k in range(60):
        x, y, w, h = r.randint(0, 60), r.randint(0, 60), r.randint(3, 40), r.randint(3, 40)
        if k == 0:
            x, y, w, h = -3000, -3000, 9000, 9000
        shapes.append([[box(x, y, w, h, k % 2), box(x + 1, y + 1, w - 2, h - 2, k % 3)], [box(x + w + 2, y, 2, h, k % 5)]])
        within = lambda i, j, x, y, w, h: x <= i < x + w and y <= j < y + h
        squares.append({
            (i, j) for i in range(-2, 110) for j in range(-2, 110)
            if within(i, j, x, y, w, h) and not within(i, j, x + 1, y + 1, w - 2, h - 2) or within(i, j, x + w + 2, y, 2, h)
        })
    df = spark.createDataFrame([*enumerate(map(placed, shapes)), (-1, None), (-2, [])], f"a int, geometry {AREA}").repartition(4)
    found = overlapping_pairs(df, df.withColumnRenamed("a", "b"), ["a"], ["b"]).where("a > 0 or b > 0").collect()
    assert len(found) == len({(p["a"], p["b"]) for p in found})
    shared = {(p["a"], p["b"]): p["shared"] / STEP**2 for p in found}
    for a in range(60):
        for b in range(1, 60):
            assert shared.get((a, b), 0) == pytest.approx(len(squares[a] & squares[b]), abs=1e-3)


def test_slanted_edges(spark):
    r = random.Random(4)
    rings = []
    for _ in range(40):
        x, y, size = r.uniform(0, 30), r.uniform(0, 30), r.uniform(2, 20)
        rings.append([(x + size * math.cos(t), y + size * math.sin(t)) for t in sorted(r.uniform(0, 2 * math.pi) for _ in range(r.randint(3, 9)))])
    df = spark.createDataFrame([(i, placed([[ring if i % 2 else ring[::-1]]])) for i, ring in enumerate(rings)], f"a int, geometry {AREA}")
    shared = {(p["a"], p["b"]): p["shared"] / STEP**2 for p in overlapping_pairs(df, df.withColumnRenamed("a", "b"), ["a"], ["b"]).collect()}
    for a, ring in enumerate(rings):
        for b, other in enumerate(rings):
            assert shared.get((a, b), 0) == pytest.approx(clipped(ring, other), abs=1e-5)


def test_landmarks_take_the_footprint_that_covers_most(spark):
    shape = lambda *b: placed([[box(*b)]])
    footprints = [("9", "b9", shape(0, 0, 10, 10)), ("10", None, shape(0, 0, 10, 10)), ("10", None, shape(0, 0, 10, 10)), ("2", "b2", shape(10, 0, 9, 10))]
    landmarks = [("all", shape(2, 2, 4, 4)), ("all", shape(2, 2, 4, 4)), ("most", shape(8, 0, 8, 10)), ("touches", shape(-5, 0, 5, 5)), ("line", shape(1, 1, 5, 0)), ("empty", [])]
    found = match_landmarks_by_shape(
        spark.createDataFrame(landmarks, f"bin string, geometry {AREA}").withColumns({"bbl": F.lit("1"), "designated_address": F.lit(None).cast("string")}),
        spark.createDataFrame(footprints, f"objectid string, bin string, geometry {AREA}"),
    ).collect()
    got = sorted((r["bin"], r["objectid"] or "", r["footprint_bin"] or "", round(r["overlap_share"], 6)) for r in found)
    assert got == [("all", "10", "", 1.0), ("all", "10", "", 1.0), ("empty", "", "", 0.0), ("line", "", "", 0.0), ("most", "2", "b2", 0.75), ("touches", "", "", 0.0)]
