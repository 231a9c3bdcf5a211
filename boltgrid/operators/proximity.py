"""Spatial joins between points and bounding boxes or circles, implemented as equi-joins on grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.geometry import (
    bounding_box,
    box_around,
    box_covers,
    distance,
    is_valid_point,
    make_point,
)
from boltgrid.functions.numbers import clamp, is_finite, shift_right
from boltgrid.operators.joins import join_lookup

# Level n cells are 4^n times as wide as level 0 cells. Coordinates outside the grid are clamped to its edge cells.
FINEST_CELL_SIZE = 1 / 64
_MAP_LIMIT = 1024.0
_CELLS_ACROSS_MAP = int(2 * _MAP_LIMIT / FINEST_CELL_SIZE) + 1
_MAX_CELLS_ACROSS_BOX = 8


def finest_cell(coordinate: Column) -> Column:
    """Return the non-negative level 0 cell index of a coordinate along one axis."""
    return F.floor(
        (clamp(coordinate, -_MAP_LIMIT, _MAP_LIMIT) + _MAP_LIMIT) / FINEST_CELL_SIZE
    )


def _cell_at_level(cell: Column, level: Column) -> Column:
    return shift_right(cell, 2 * level)


def _key(level: Column, cell_x: Column, cell_y: Column) -> Column:
    return (
        level.cast("bigint") * _CELLS_ACROSS_MAP + cell_x
    ) * _CELLS_ACROSS_MAP + cell_y


def join_on_cells(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return unique candidate pairs of each ``geom`` and every ``box`` covering it, plus some nearby false positives.

    Each box is indexed in at most 81 cells at a grid level chosen by its size, so a large box costs no more than a
    small one. Each point probes the index once per level in use. ``boxes`` should have only a few numeric columns.
    """
    box = F.col("box")
    point = F.col("geom")
    level = F.col("_level")
    west, south, east, north = (
        finest_cell(bound) for bound in (box.min_x, box.min_y, box.max_x, box.max_y)
    )
    cells_across = F.greatest(east - west, north - south, F.lit(_MAX_CELLS_ACROSS_BOX))
    box_cells = (
        boxes.filter((box.min_x <= box.max_x) & (box.min_y <= box.max_y))
        .withColumn(
            "_level",
            F.ceil(F.log(4.0, cells_across / _MAX_CELLS_ACROSS_BOX)).cast("int"),
        )
        .withColumn(
            "_x",
            F.explode(
                F.sequence(_cell_at_level(west, level), _cell_at_level(east, level))
            ),
        )
        .withColumn(
            "_y",
            F.explode(
                F.sequence(_cell_at_level(south, level), _cell_at_level(north, level))
            ),
        )
    )
    rows_per_level = dict(box_cells.groupBy("_level").count().collect())
    box_cells = box_cells.withColumn(
        "_key", _key(level, F.col("_x"), F.col("_y"))
    ).drop("_level", "_x", "_y")

    x, y = finest_cell(point.x), finest_cell(point.y)
    join_keys = (
        _key(lvl, _cell_at_level(x, lvl), _cell_at_level(y, lvl))
        for lvl in map(F.lit, sorted(rows_per_level) or [0])
    )
    probes = points.filter(is_valid_point(point)).withColumn(
        "_key", F.explode(F.array(*join_keys))
    )
    return join_lookup(
        probes, box_cells, ["_key"], lookup_rows=sum(rows_per_level.values())
    ).drop("_key")


def join_state_boxes(strikes: DataFrame, states: DataFrame) -> DataFrame:
    """Join each strike to every state bounding box covering it, edges included. ``state_id`` comes from the box."""
    boxes = states.select("state_id", bounding_box(F.col("geom")).alias("box"))
    return (
        join_on_cells(strikes.drop("state_id"), boxes)
        .filter(box_covers(F.col("box"), F.col("geom")))
        .drop("box")
    )


def filter_located_sites(sites: DataFrame) -> DataFrame:
    """Keep sites with finite ``x`` and ``y`` coordinates, adding them as the point column ``site``."""
    return sites.withColumn("site", make_point(F.col("x"), F.col("y"))).filter(
        is_valid_point(F.col("site"))
    )


def join_within_radius(strikes: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each strike to every site within that site's ``radius_deg``, adding ``site_id`` and ``distance_deg``."""
    site, radius = F.col("site"), F.col("radius_deg")
    circles = (
        filter_located_sites(sites)
        .filter(is_finite(radius))
        .select("site_id", site, radius, box_around(site, radius).alias("box"))
    )
    candidates = join_on_cells(strikes, circles).withColumn(
        "distance_deg", distance(F.col("geom"), site)
    )
    return candidates.filter(F.col("distance_deg") <= radius).drop(
        "site", "radius_deg", "box"
    )
