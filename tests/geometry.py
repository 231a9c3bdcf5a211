"""Brute-force geometry in pure Python, used as a reference for the indexed spatial joins."""

import cmath
import math
from itertools import pairwise


def _relative_edges(ring: list[dict], x: float, y: float):
    """Return the edges of a ring as pairs of complex numbers relative to (x, y)."""
    return pairwise(complex(vertex["x"] - x, vertex["y"] - y) for vertex in ring)


def ring_distance(geometry: list | None, x: float, y: float) -> float:
    """Return the distance from (x, y) to the nearest ring of the geometry."""
    edges = (
        edge
        for rings in geometry or []
        for ring in rings
        for edge in _relative_edges(ring, x, y)
    )
    nearest_points = (
        a if a == b else a + (b - a) * min(1, max(0, (a / (a - b)).real))
        for a, b in edges
    )
    return min(map(abs, nearest_points), default=math.inf)


def holds(geometry: list | None, x: float, y: float) -> bool:
    """Return whether (x, y) is strictly inside any polygon of the geometry, using the winding number test."""

    def contains_point(ring: list[dict]) -> bool:
        return (
            abs(sum(cmath.phase(b / a) for a, b in _relative_edges(ring, x, y)))
            > math.pi
        )

    return any(
        ring_distance([rings], x, y) > 1e-12
        and contains_point(rings[0])
        and not any(map(contains_point, rings[1:]))
        for rings in geometry or []
    )
