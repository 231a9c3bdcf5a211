"""Conversion between shapes and GeoJSON geometry strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from boltgrid.functions.geometry import make_point
from boltgrid.functions.numbers import is_finite

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_RINGS = "array<array<array<double>>>"


def shape_from_geojson(text: Column) -> Column:
    """Parse a Polygon or MultiPolygon into a shape, preserving the order of polygons, rings and vertices.

    Return null unless the JSON is well formed, no coordinate array is empty, and every ring is closed and has at
    least four numeric positions. Coordinates beyond the first two, such as altitude, are dropped.
    """
    polygon = _parse_geometry(text, _RINGS)
    multipolygon = _parse_geometry(text, f"array<{_RINGS}>")
    polygons = F.when(polygon["type"] == "Polygon", F.array(polygon.coordinates)).when(
        multipolygon["type"] == "MultiPolygon", multipolygon.coordinates
    )
    valid = (F.size(polygons) > 0) & F.forall(
        polygons, lambda rings: (F.size(rings) > 0) & F.forall(rings, _is_ring)
    )
    return F.when(
        _is_single_json_value(text) & valid, _map_vertices(polygons, _as_point)
    )


def shape_to_geojson(shape: Column) -> Column:
    """Serialize a shape as a GeoJSON MultiPolygon, or return null for a null shape."""
    positions = _map_vertices(shape, lambda point: F.array(point.x, point.y))
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"), positions.alias("coordinates")
    )
    return F.when(shape.isNotNull(), F.to_json(geometry))


def _parse_geometry(text: Column, coordinates_type: str) -> Column:
    """Parse the geometry inside a wrapper object, since ``from_json`` ignores content after the first value."""
    schema = f"body struct<type:string,coordinates:{coordinates_type}>, closed boolean"
    wrapper = F.from_json(
        F.concat(F.lit('{"body":'), text, F.lit(',"closed":true}')),
        schema,
        _STRICT_JSON,
    )
    return F.when(wrapper.closed, wrapper.body)


def _is_single_json_value(text: Column) -> Column:
    """Return whether the text parses as a single element inside an array wrapper.

    Text that closes the object wrapper in :func:`_parse_geometry` early cannot also close an array, so text that
    passes both checks is exactly one JSON value.
    """
    wrapper = F.concat(F.lit('{"body":['), text, F.lit('],"closed":true}'))
    parsed = F.from_json(
        wrapper, "body array<struct<type:string>>, closed boolean", _STRICT_JSON
    )
    return parsed.closed & (F.size(parsed.body) == 1)


def _as_point(position: Column) -> Column:
    return make_point(F.get(position, 0), F.get(position, 1))


def _is_ring(ring: Column) -> Column:
    is_numeric = F.forall(
        ring, lambda position: (F.size(position) >= 2) & F.forall(position, is_finite)
    )
    is_closed = _as_point(F.get(ring, 0)) == _as_point(
        F.try_element_at(ring, F.lit(-1))
    )
    return (F.size(ring) >= 4) & is_numeric & is_closed


def _map_vertices(polygons: Column, convert: Callable[[Column], Column]) -> Column:
    return F.transform(
        polygons,
        lambda rings: F.transform(rings, lambda ring: F.transform(ring, convert)),
    )
