"""Shape parsing, centroids and exact point-in-shape tests."""

import random

import pytest
from pyspark.sql import functions as F

from geometry_oracle import strictly_inside as oracle_inside
from venuegrid.functions import geometry as G
from venuegrid.operators.spatial import clip_to_features, containment_pairs, flag_within_features


def _one(spark, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema)


def test_parse_polygon_and_multipolygon(spark):
    df = spark.createDataFrame(
        [
            ("POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 1))",),
            ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))",),
            ("MULTIPOLYGON EMPTY",),
            ("POLYGON EMPTY",),
            (None,),
        ],
        "s string",
    )
    rows = G.with_area_from_wkt(df, "s", "g").collect()
    poly = rows[0]["g"]
    assert len(poly) == 1 and len(poly[0]) == 2
    assert [(p.x, p.y) for p in poly[0][1]] == [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 1.0)]
    assert len(rows[1]["g"]) == 2
    assert rows[2]["g"] == [] and rows[3]["g"] == []
    assert rows[4]["g"] is None


@pytest.mark.parametrize(
    "text",
    ["POINT (1 2)", "POLYGON ((0 0, 1 0, 1))", "POLYGON ((0 0 1, 1 0 1, 1 1 1, 0 0 1))", "garbage", " "],
)
def test_bad_shape_text_fails_the_job(spark, text):
    df = G.with_area_from_wkt(_one(spark, text), "s", "g")
    with pytest.raises(Exception, match="cannot parse"):
        df.collect()


def test_point_wkt(spark):
    df = spark.createDataFrame([("POINT (-73.5 40.25)",), (" ",), (None,)], "s string")
    rows = df.select(G.parse_point_wkt("s").alias("p")).collect()
    assert (rows[0]["p"].x, rows[0]["p"].y) == (-73.5, 40.25)
    assert rows[1]["p"] is None and rows[2]["p"] is None


def _centroid(spark, wkt):
    df = G.with_area_from_wkt(_one(spark, wkt), "s", "g")
    c = G.with_centroid_column(df, "g", "c").collect()[0]["c"]
    return None if c is None else (c.x, c.y)


def test_centroids(spark):
    assert _centroid(spark, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))") == pytest.approx((1, 1))
    # clockwise ring gives the same centroid
    assert _centroid(spark, "POLYGON ((0 0, 0 2, 2 2, 2 0, 0 0))") == pytest.approx((1, 1))
    # a hole in the right half moves the centroid left
    cx, cy = _centroid(spark, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (2 1, 3 1, 3 3, 2 3, 2 1))")
    assert cx == pytest.approx((16 * 2 - 2 * 2.5) / 14) and cy == pytest.approx(2)
    # two equal squares
    assert _centroid(
        spark, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((3 0, 4 0, 4 1, 3 1, 3 0)))"
    ) == pytest.approx((2, 0.5))
    assert _centroid(spark, "MULTIPOLYGON EMPTY") is None
    # zero area: falls back to the edges' length-weighted centre
    assert _centroid(spark, "POLYGON ((0 0, 2 0, 0 0))") == pytest.approx((1, 0))


def test_l_shape_centroid(spark):
    cx, cy = _centroid(spark, "POLYGON ((0 0, 2 0, 2 1, 1 1, 1 2, 0 2, 0 0))")
    # two unit squares at x 0..2 (y 0..1) and one at (0..1, 1..2): area 3
    assert cx == pytest.approx((0.5 + 1.5 + 0.5) / 3)
    assert cy == pytest.approx((0.5 + 0.5 + 1.5) / 3)


SQUARE_WITH_HOLE = "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1)), ((10 0, 12 0, 11 2, 10 0)))"


@pytest.mark.parametrize(
    "x,y,expected",
    [
        (0.5, 0.5, True),   # inside the shell
        (2, 2, False),      # in the hole
        (0, 2, False),      # on the shell edge
        (4, 4, False),      # on a vertex
        (1, 2, False),      # on the hole edge
        (3, 3, False),      # on a hole vertex
        (11, 1, True),      # inside the second part
        (10.5, 1, False),   # on the slanted edge of the second part
        (5, 2, False),      # between the parts
        (3.5, 0.0, False),  # on the bottom edge
    ],
)
def test_strictly_inside_edge_cases(spark, x, y, expected):
    df = G.with_area_from_wkt(_one(spark, SQUARE_WITH_HOLE), "s", "g")
    got = df.select(
        G.strictly_inside(F.lit(float(x)), F.lit(float(y)), G.polygon_edges("g")).alias("r")
    ).collect()[0]["r"]
    assert got is expected
    assert oracle_inside((x, y), [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]], [[(10, 0), (12, 0), (11, 2), (10, 0)]]]) is expected


# ------------------------------------------------------------ random shapes

STEP = 2.0**-12  # lattice step: every coordinate and midpoint is exact


def _random_shapes(rng, n):
    shapes = []
    for i in range(n):
        x0 = -74.0 + rng.randint(0, 600) * STEP
        y0 = 40.7 + rng.randint(0, 600) * STEP
        w, h = rng.randint(2, 12) * 2 * STEP, rng.randint(2, 12) * 2 * STEP
        kind = rng.choice(["rect", "tri", "hole", "two", "big"])
        rect = [(x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h), (x0, y0)]
        if kind == "rect":
            shape = [[rect]]
        elif kind == "tri":
            shape = [[[(x0, y0), (x0 + w, y0 + h / 2), (x0, y0 + h), (x0, y0)]]]
        elif kind == "hole":
            hole = [(x0 + w / 4, y0 + h / 4), (x0 + w / 4, y0 + 3 * h / 4), (x0 + 3 * w / 4, y0 + 3 * h / 4), (x0 + 3 * w / 4, y0 + h / 4), (x0 + w / 4, y0 + h / 4)]
            shape = [[rect, hole]]
        elif kind == "two":
            other = [(x + w * 2, y) for x, y in rect]
            shape = [[rect], [list(reversed(other))]]
        else:  # a shape spanning many grid cells, to exercise coarser levels
            W = 300 * STEP
            shape = [[[(x0, y0), (x0 + W, y0), (x0 + W, y0 + W), (x0, y0 + W), (x0, y0)]]]
        shapes.append((f"s{i}", shape))
    return shapes


def _random_points(rng, shapes, n):
    pts = []
    for i in range(n):
        if rng.random() < 0.4:
            _, shape = rng.choice(shapes)
            ring = rng.choice(shape)[0]
            a, b = rng.choice(list(zip(ring, ring[1:])))
            pts.append((f"p{i}", (a[0] + b[0]) / 2, (a[1] + b[1]) / 2) if rng.random() < 0.5 else (f"p{i}", a[0], a[1]))
        else:
            pts.append((f"p{i}", -74.0 + rng.randint(0, 1300) * STEP / 2, 40.7 + rng.randint(0, 1300) * STEP / 2))
    pts.append(("pnull", None, None))
    return pts


def _frames(spark, shapes, points):
    area_t = "array<array<array<struct<x:double,y:double>>>>"
    a = spark.createDataFrame(
        [(k, [[[{"x": x, "y": y} for x, y in ring] for ring in poly] for poly in s]) for k, s in shapes]
        + [("empty", []), ("none", None)],
        f"area_id string, geometry {area_t}",
    )
    p = spark.createDataFrame(
        [(k, {"x": x, "y": y} if x is not None else None) for k, x, y in points],
        "point_id string, geometry struct<x:double,y:double>",
    )
    return a, p


def _brute(shapes, points):
    out = []
    for pk, x, y in points:
        if x is None:
            continue
        for ak, s in shapes:
            if oracle_inside((x, y), s):
                out.append((pk, ak))
    return sorted(out)


@pytest.mark.parametrize("seed,cell", [(1, 2.0**-11), (2, 2.0**-14), (3, 2.0**-8)])
def test_grid_join_equals_brute_force(spark, seed, cell):
    rng = random.Random(seed)
    shapes = _random_shapes(rng, 40)
    points = _random_points(rng, shapes, 400)
    a, p = _frames(spark, shapes, points)
    got = containment_pairs(p, a, ["point_id"], ["area_id"], cell=cell)
    assert sorted(tuple(r) for r in got.collect()) == _brute(shapes, points)


def test_band_join_equals_brute_force(spark):
    rng = random.Random(7)
    shapes = _random_shapes(rng, 12)
    points = _random_points(rng, shapes, 300)
    a, p = _frames(spark, shapes, points)
    a = a.withColumnRenamed("area_id", "feature_id")
    for band in (2.0**-9, 2.0**-13):
        got = clip_to_features(p, a, band=band).select("point_id", "feature_id")
        assert sorted(tuple(r) for r in got.collect()) == _brute(shapes, points)
    flagged = flag_within_features(p, a).select("point_id", "within").collect()
    inside = {pk for pk, _ in _brute(shapes, points)}
    assert len(flagged) == len(points)
    assert {r.point_id for r in flagged if r.within} == inside


def test_join_does_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    shapes = _random_shapes(rng, 30)
    points = _random_points(rng, shapes, 300)
    a, p = _frames(spark, shapes, points)
    one = containment_pairs(p.coalesce(1), a.coalesce(1), ["point_id"], ["area_id"])
    many = containment_pairs(p.repartition(7), a.repartition(5), ["point_id"], ["area_id"])
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_containment_join_plans_as_equi_join(spark):
    rng = random.Random(3)
    shapes = _random_shapes(rng, 5)
    a, p = _frames(spark, shapes, _random_points(rng, shapes, 10))
    plan = containment_pairs(p, a, ["point_id"], ["area_id"])._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
