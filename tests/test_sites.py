"""Neighbouring venues, exhibition sites and recovered businesses against brute force."""

import math
import random

import pytest

from venuegrid.operators.nearest import uncrowded_cell
from venuegrid.operators.neighbours import nearest_of_other_groups
from venuegrid.plans import sites
from venuegrid.session import materialize

AREA = "array<array<array<struct<x:double,y:double>>>>"
POINT = "struct<x:double,y:double>"


def metres(a, b):
    d = math.hypot((b[0] - a[0]) * 111195 * math.cos(math.radians(a[1])), (b[1] - a[1]) * 111195)
    return d if d >= 0.001 else 0.0


@pytest.mark.parametrize("count, cell", [(400, 2.0**-9), (400, 2.0**-12), (4, 2.0**-9), (1, 2.0**-9), (0, 2.0**-9)])
def test_nearest_of_other_groups(spark, count, cell):
    rng = random.Random(count)
    spot = lambda: (rng.choice([-74, 0, 12]) + rng.randrange(40) * rng.choice([0.0005, 0.02]), rng.choice([40.7, -0.01]) + rng.randrange(40) / 1000)
    places = [(f"p{i}", f"g{rng.randrange(1 + count // 2)}", *spot()) for i in range(count)]
    df = spark.createDataFrame(places, "id string, grp string, x double, y double")
    found = {(r.id, r["rank"]): (r.neighbour, r.neighbour_group, r.distance_m) for r in nearest_of_other_groups(df, "id", "grp", 5, cell).collect()}
    size = 0
    for i, g, *at in places:
        best = {}
        for j, h, *there in places:
            if h != g:
                best[h] = min(best.get(h, (math.inf, "")), (metres(at, there), j))
        for rank, (m, h) in enumerate(sorted((m, h) for h, (m, _) in best.items())[:5], start=1):
            # Distances that differ only by rounding may come in either order.
            _, group, distance = found[i, rank]
            assert distance == pytest.approx(m, abs=1e-6) and best[group][0] == pytest.approx(m, abs=1e-6)
            size += 1
    assert len(found) == size


def test_cells_are_smaller_where_places_crowd(spark):
    rng = random.Random(7)
    spots = spark.createDataFrame([(-74 + rng.random() / 500, 40.7 + rng.random() / 500) for _ in range(3000)], "x double, y double")
    assert uncrowded_cell(spots, 2.0**-9) == 2.0**-13
    assert uncrowded_cell(spots.limit(10), 2.0**-9) == uncrowded_cell(spots.limit(0), 2.0**-9) == 2.0**-9


def test_neighbours_in_a_crowd(spark):
    """Many places in one small area, several of them with the same coordinates."""
    rng = random.Random(8)
    spots = [(-74 + rng.random() / 1000, 40.7 + rng.random() / 1000) for _ in range(60)]
    places = [(f"p{i:03}", f"g{i % 150}", *rng.choice(spots)) for i in range(400)]
    df = spark.createDataFrame(places, "id string, grp string, x double, y double")
    found = {(r.id, r["rank"]): (r.neighbour, r.neighbour_group) for r in nearest_of_other_groups(df, "id", "grp", 5).collect()}
    assert len(found) == 2000
    for i, g, *at in places:
        best = {}
        for j, h, *there in places:
            if h != g:
                best[h] = min(best.get(h, (math.inf, "")), (metres(at, there), j))
        assert [found[i, k][::-1] for k in range(1, 6)] == [(h, j) for (_, j), h in sorted((m, h) for h, m in best.items())[:5]]


def test_exhibition_sites_are_greedy(spark):
    rng = random.Random(5)
    spot = lambda: (-74 + rng.random() * 0.08, 40.7 + rng.random() * 0.05)
    buildings = [(str(i), f"b{i % 60}", spot()) for i in range(80)] + [("x", "none", None)]
    businesses = [("osm", str(i % 250), spot()) for i in range(300)]
    centre = {}
    for objectid, number, at in sorted(buildings):
        if at:
            centre.setdefault(number, at)
    reach = {n: {i for i, b in enumerate(businesses) if metres(at, b[2]) <= 800} for n, at in centre.items()}
    want, seen = [], set()
    while len(want) < 20:
        n, number = min((-len(r - seen), number) for number, r in reach.items())
        if not n:
            break
        seen |= reach[number]
        want.append((len(want) + 1, number, -n, len(seen)))
    b = spark.createDataFrame(buildings * 2, f"objectid string, bin string, centroid {POINT}")
    s = spark.createDataFrame(businesses * 2, f"source string, source_id string, geometry {POINT}")
    rows = sites.exhibition_sites(b, s).collect()
    assert [(r.pick, r.bin, r.new_businesses, r.total_businesses) for r in rows] == want
    assert (rows[0].longitude, rows[0].latitude) == centre[rows[0].bin]
    assert sites.exhibition_sites(b, s.limit(0)).count() == 0


def test_site_choice_stores_no_pairs(spark, monkeypatch):
    stored = []

    def counted(df, purpose):
        kept = materialize(df, purpose=purpose)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(sites, "materialize", counted)
    rng = random.Random(6)
    spot = lambda: (-74 + rng.random() * 0.004, 40.7 + rng.random() * 0.004)
    buildings = spark.createDataFrame([(str(i), f"b{i}", spot()) for i in range(500)], f"objectid string, bin string, centroid {POINT}")
    businesses = spark.createDataFrame([("osm", str(i), spot()) for i in range(700)], f"source string, source_id string, geometry {POINT}")
    assert [r.new_businesses for r in sites.exhibition_sites(buildings, businesses).collect()] == [700]
    assert max(stored) <= 700


def square(x, y, side):
    return [[[{"x": x + a * side, "y": y + b * side} for a, b in [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]]]]
