"""Planar geometry in degrees.

A point has fields ``x`` and ``y``, an edge has endpoints ``a`` and ``b``, and a box has ``min_x``, ``min_y``,
``max_x`` and ``max_y``. A segment is an edge preprocessed for distance calculations by :func:`as_segment`.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from boltgrid.functions.numbers import is_finite
from boltgrid.functions.sharing import evaluate_once

# Distances within this tolerance of each other are treated as equal.
DISTANCE_EPSILON = 1e-9

BOX_FIELDS = ("min_x", "min_y", "max_x", "max_y")


def make_point(x: Column, y: Column) -> Column:
    """Build a point struct from longitude and latitude, in that order."""
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))


def is_valid_point(point: Column) -> Column:
    """Return false if the point is null or has a null or non-finite coordinate, and true otherwise."""
    return is_finite(point.x) & is_finite(point.y)


def distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _length(point_a.x - point_b.x, point_a.y - point_b.y)


def snap_to_zero(dist: Column) -> Column:
    """Return the distance, or 0 if it is below the floating-point tolerance."""
    return F.when(dist < DISTANCE_EPSILON, 0.0).otherwise(dist)


def _length(dx: Column, dy: Column) -> Column:
    return F.sqrt(dx * dx + dy * dy)


def make_box(min_x: Column, min_y: Column, max_x: Column, max_y: Column) -> Column:
    """Build a box struct from its bounds."""
    return F.struct(
        *(
            bound.alias(name)
            for bound, name in zip((min_x, min_y, max_x, max_y), BOX_FIELDS)
        )
    )


def box_of_points(point: Column) -> Column:
    """Aggregate a group's points into their minimum bounding box."""
    return make_box(F.min(point.x), F.min(point.y), F.max(point.x), F.max(point.y))


def box_of_boxes(box: Column) -> Column:
    """Aggregate a group's boxes into their minimum bounding box."""
    return make_box(
        F.min(box.min_x), F.min(box.min_y), F.max(box.max_x), F.max(box.max_y)
    )


def box_around(centre: Column, radius: Column) -> Column:
    """Return a box containing every point within ``radius`` of the centre, padded for floating-point error."""
    half_width = radius * (1 + DISTANCE_EPSILON) + DISTANCE_EPSILON
    return make_box(
        centre.x - half_width,
        centre.y - half_width,
        centre.x + half_width,
        centre.y + half_width,
    )


def box_covers(box: Column, point: Column) -> Column:
    """Return whether a point lies inside a box or on its boundary."""
    return point.x.between(box.min_x, box.max_x) & point.y.between(box.min_y, box.max_y)


def min_distance_to_box(box: Column, point: Column) -> Column:
    """Return the distance from a point to the nearest point of a box, or 0 if it is inside."""
    return _length(
        F.greatest(box.min_x - point.x, point.x - box.max_x, F.lit(0.0)),
        F.greatest(box.min_y - point.y, point.y - box.max_y, F.lit(0.0)),
    )


def max_distance_to_box(box: Column, point: Column) -> Column:
    """Return the distance from a point to the farthest corner of a box."""
    return _length(
        F.greatest(point.x - box.min_x, box.max_x - point.x),
        F.greatest(point.y - box.min_y, box.max_y - point.y),
    )


def _orientation(edge: Column, point: Column) -> Column:
    """Return the cross product: positive if the point is left of the edge, negative if right, 0 if collinear."""
    a, b = edge.a, edge.b
    return (b.x - a.x) * (point.y - a.y) - (b.y - a.y) * (point.x - a.x)


def crosses_eastward_ray(edge: Column, point: Column) -> Column:
    """Return whether an edge crosses the ray cast east from a point. A vertex on the ray counts as below it."""
    a, b = edge.a, edge.b
    return ((a.y > point.y) != (b.y > point.y)) & (
        (_orientation(edge, point) > 0) == (b.y > a.y)
    )


def lies_on_edge(edge: Column, point: Column) -> Column:
    """Return whether a point lies exactly on an edge."""
    a, b = edge.a, edge.b
    box = make_box(
        F.least(a.x, b.x), F.least(a.y, b.y), F.greatest(a.x, b.x), F.greatest(a.y, b.y)
    )
    return (_orientation(edge, point) == 0) & box_covers(box, point)


def as_segment(edge: Column, shape_id: Column) -> Column:
    """Convert an edge to its midpoint, unit direction and half length, so distance calculations avoid division."""
    a, b = edge.a, edge.b
    length = F.hypot(b.x - a.x, b.y - a.y)
    return F.struct(
        shape_id.alias("shape_id"),
        ((a.x + b.x) / 2).alias("x"),
        ((a.y + b.y) / 2).alias("y"),
        F.coalesce(F.try_divide(b.x - a.x, length), F.lit(1.0)).alias("unit_x"),
        F.coalesce(F.try_divide(b.y - a.y, length), F.lit(0.0)).alias("unit_y"),
        (length / 2).alias("half_length"),
    )


def distance_to_segment(segment: Column, point: Column) -> Column:
    """Return the distance from a point to the closest point on a segment."""
    dx, dy = point.x - segment.x, point.y - segment.y
    parallel = dx * segment.unit_x + dy * segment.unit_y
    perpendicular = dx * segment.unit_y - dy * segment.unit_x
    return F.hypot(
        F.greatest(F.abs(parallel) - segment.half_length, F.lit(0.0)), perpendicular
    )


def segment_distances(segments: Column, point: Column) -> Column:
    """Return the ``distance`` from a point to each segment in an array, with the segment's ``shape_id``."""
    return F.transform(
        segments,
        lambda segment: make_shape_distance(
            distance_to_segment(segment, point), segment.shape_id
        ),
    )


def make_shape_distance(dist: Column, shape_id: Column) -> Column:
    """Build a ``(distance, shape_id)`` struct, the element type of :func:`segment_distances`."""
    return F.struct(dist.alias("distance"), shape_id.alias("shape_id"))


def nearest_shape(distances: Column, max_distance: float = math.inf) -> Column:
    """Return the nearest entry from :func:`segment_distances`, or null if it is beyond ``max_distance``.

    Ties within floating-point tolerance are broken by the lowest shape id.
    """

    def select_nearest(entries: Column, min_dist: Column) -> Column:
        tied = F.filter(
            entries, lambda entry: entry.distance <= min_dist + DISTANCE_EPSILON
        )
        return F.when(
            min_dist <= max_distance,
            make_shape_distance(min_dist, F.array_min(tied.shape_id)),
        )

    return evaluate_once(
        distances,
        lambda entries: evaluate_once(
            F.array_min(entries.distance),
            lambda min_dist: select_nearest(entries, min_dist),
        ),
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges of a closed ring, in order."""
    edge_count = F.size(ring) - 1
    return F.arrays_zip(
        F.slice(ring, 1, edge_count).alias("a"), F.slice(ring, 2, edge_count).alias("b")
    )


def vertex_count(shape: Column) -> Column:
    """Count a shape's vertices, including closing and duplicate ones. Return null for a null or empty shape."""
    return F.when(F.size(shape) > 0, F.size(F.flatten(F.flatten(shape))))


def hole_count(shape: Column) -> Column:
    """Count a shape's interior rings. Return null for a null shape."""
    return F.array_size(F.flatten(shape)) - F.array_size(shape)


def bounding_box(shape: Column) -> Column:
    """Return the minimum bounding box of all polygons in a shape. Its bounds are null for a null or empty shape."""
    vertices = F.flatten(F.flatten(shape))
    return make_box(
        F.array_min(vertices.x),
        F.array_min(vertices.y),
        F.array_max(vertices.x),
        F.array_max(vertices.y),
    )


def ring_area(ring: Column) -> Column:
    """Return the area enclosed by a ring, regardless of winding order."""
    return (
        F.abs(
            F.aggregate(
                ring_edges(ring),
                F.lit(0.0),
                lambda acc, edge: acc + _orientation(edge, ring[0]),
            )
        )
        / 2
    )


def shape_area(shape: Column) -> Column:
    """Return the total area of a shape's shells minus its holes, or null for a null or empty shape."""

    def signed_areas(rings: Column) -> Column:
        return F.transform(
            rings,
            lambda ring, ring_index: ring_area(ring)
            * F.when(ring_index == 0, 1).otherwise(-1),
        )

    areas = F.flatten(F.transform(shape, signed_areas))
    return F.when(
        vertex_count(shape) > 0,
        F.aggregate(areas, F.lit(0.0), lambda acc, area: acc + area),
    )
