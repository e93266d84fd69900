"""Exact, independent point-in-shape test with rational arithmetic.

Used as the brute-force reference for the distributed joins: a point is
strictly inside when it lies on no edge and inside an odd number of rings of
some polygon.
"""

from __future__ import annotations

from fractions import Fraction


def _on_segment(p, a, b) -> bool:
    (px, py), (ax, ay), (bx, by) = p, a, b
    cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
    return cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _ring_crossings(p, ring) -> int:
    px, py = p
    n = 0
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > py) != (by > py):
            x = ax + (py - ay) * (bx - ax) / (by - ay)
            if x > px:
                n += 1
    return n


def strictly_inside(point, shape) -> bool:
    p = tuple(Fraction(c) for c in point)
    polys = [[[tuple(Fraction(c) for c in v) for v in ring] for ring in poly] for poly in shape]
    for poly in polys:
        for ring in poly:
            for a, b in zip(ring, ring[1:] + ring[:1]):
                if _on_segment(p, a, b):
                    return False
    return any(sum(_ring_crossings(p, ring) for ring in poly) % 2 == 1 for poly in polys)
