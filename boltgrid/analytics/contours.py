"""Contour polygons of smoothed strike density."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.analytics.maps import strikes_per_cell
from boltgrid.domain import POINT_TYPE
from boltgrid.functions.geojson import shape_to_geojson
from boltgrid.functions.geometry import hole_count, make_point, shape_area, vertex_count
from boltgrid.functions.numbers import clamp
from boltgrid.operators.components import with_component
from boltgrid.operators.kernels import chain_rings
from boltgrid.sources.scratch import stage

# The corners of a square of four neighbouring cell centres, anticlockwise. Side n runs from corner n to the next.
_CORNERS = ((0, 0), (1, 0), (1, 1), (0, 1))


def smoothed_density(
    strikes: DataFrame, cell_size: float, bandwidth: float
) -> DataFrame:
    """Estimate strikes per square degree at each cell centre, using a Gaussian kernel that preserves the total."""
    kernel_radius = math.ceil(3 * bandwidth / cell_size)
    weights = {
        offset: math.exp(-((offset * cell_size / bandwidth) ** 2) / 2)
        for offset in range(-kernel_radius, kernel_radius + 1)
    }
    scale = sum(weights.values()) * cell_size
    kernel = F.array(
        *(
            F.struct(F.lit(offset).alias("step"), F.lit(w / scale).alias("weight"))
            for offset, w in weights.items()
        )
    )
    cells = strikes_per_cell(strikes, cell_size).withColumnRenamed(
        "total_strikes", "density"
    )
    for axis in ("cell_x", "cell_y"):
        cells = (
            cells.select("*", F.inline(kernel))
            .withColumn(axis, F.col(axis) + F.col("step"))
            .groupBy("cell_x", "cell_y")
            .agg(F.sum(F.col("density") * F.col("weight")).alias("density"))
        )
    return cells


def density_zones(
    strikes: DataFrame,
    multiples: Sequence[float] = (1, 2, 4, 8, 16),
    cell_size: float = 0.25,
    bandwidth: float = 0.5,
) -> DataFrame:
    """Return one polygon, including holes, per level and connected zone with density of at least ``min_density``.

    Thresholds are ``multiples`` of the mean density over non-empty smoothed cells. A zone is identified by its
    ``level`` and its density peak (``peak_x``, ``peak_y``). Contours are traced with marching squares. Only the final
    ring assembly processes a whole zone at once, and contour length depends only on the grid.
    """
    density_grid = stage(smoothed_density(strikes, cell_size, bandwidth))
    mean_density = density_grid.agg(F.avg("density")).first()[0] or 1.0
    thresholds = F.lit([mean_density * multiple for multiple in sorted(multiples)])
    dense_cells = (
        density_grid.select("*", F.posexplode(thresholds).alias("level", "min_density"))
        .filter(F.col("density") >= F.col("min_density"))
        .withColumn("node", _grid_node(0, 0))
    )
    neighbours = dense_cells.select(
        "node", F.explode(F.array(_grid_node(1, 0), _grid_node(0, 1))).alias("other")
    )
    edges = neighbours.join(dense_cells.select(F.col("node").alias("other")), "other")
    zone_cells = stage(with_component(dense_cells, "node", edges, "zone"))

    segments = _contour_segments(density_grid, thresholds, cell_size).join(
        zone_cells.select("node", "zone"), "node"
    )
    ring_schema = (
        f"zone {dict(zone_cells.dtypes)['zone']}, rings array<array<{POINT_TYPE}>>"
    )
    contours = segments.groupBy("zone").applyInArrow(chain_rings, ring_schema)

    peak, shape = F.col("peak"), F.array("rings")
    peaks = zone_cells.groupBy("zone", "min_density").agg(
        F.max(F.struct("density", "cell_x", "cell_y")).alias("peak")
    )
    return peaks.join(contours, "zone").select(
        (F.col("zone.level") + 1).alias("level"),
        "min_density",
        ((peak.cell_x + 0.5) * cell_size).alias("peak_x"),
        ((peak.cell_y + 0.5) * cell_size).alias("peak_y"),
        peak.density.alias("peak_density"),
        shape_area(shape).alias("area_sq_deg"),
        hole_count(shape).alias("holes"),
        vertex_count(shape).alias("vertices"),
        shape_to_geojson(shape).alias("geojson"),
    )


def _grid_node(dx: Column | int, dy: Column | int) -> Column:
    return F.struct(
        "level",
        (F.col("cell_y") + dy).alias("cell_y"),
        (F.col("cell_x") + dx).alias("cell_x"),
    )


def _marching_squares_edges(corner_mask: int) -> list[list[int]]:
    """Return the start and end side of each contour segment, given a bitmask of a square's dense corners.

    Each run of dense corners lies to the left of one segment, so diagonally opposite corners stay disconnected.
    """
    is_dense = [bool(corner_mask >> corner & 1) for corner in range(4)]
    start_sides = (
        side for side in range(4) if is_dense[side] and not is_dense[(side + 1) % 4]
    )
    return [
        [
            side,
            next(
                (side - offset) % 4
                for offset in range(1, 4)
                if not is_dense[side - offset]
            ),
        ]
        for side in start_sides
    ]


def _contour_segments(
    density_grid: DataFrame, thresholds: Column, cell_size: float
) -> DataFrame:
    """Return the ``start`` and ``end`` of every contour segment, with the dense ``node`` on its left."""
    corner = F.col("corner")
    corner_x, corner_y = (F.lit(list(offsets)) for offsets in zip(*_CORNERS))
    squares = (
        density_grid.withColumn("corner", F.explode(F.lit([0, 1, 2, 3])))
        .groupBy(
            (F.col("cell_x") - corner_x[corner]).alias("cell_x"),
            (F.col("cell_y") - corner_y[corner]).alias("cell_y"),
        )
        .agg(
            F.array(
                *(
                    F.max(F.when(corner == n, F.col("density")).otherwise(0.0))
                    for n in range(4)
                )
            ).alias("values")
        )
        .select("*", F.posexplode(thresholds).alias("level", "min_density"))
    )
    values = F.col("values")
    threshold = F.col("min_density")
    sides = F.col("sides")
    corner_mask = sum((values[n] >= threshold).cast("int") * 2**n for n in range(4))
    sides_by_mask = F.array(
        *(
            F.lit(_marching_squares_edges(mask)).cast("array<array<int>>")
            for mask in range(16)
        )
    )

    def interpolate_crossing(low: int, high: int) -> Column:
        """Interpolate the crossing on a side. Adjacent squares get the same point, and different sides never do."""
        fraction = clamp(
            F.try_divide(threshold - values[low], values[high] - values[low]),
            1e-6,
            1 - 1e-6,
        )
        x, y = (
            (
                F.col(name)
                + _CORNERS[low][axis]
                + 0.5
                + fraction * (_CORNERS[high][axis] - _CORNERS[low][axis])
            )
            * cell_size
            for axis, name in enumerate(("cell_x", "cell_y"))
        )
        return make_point(x, y)

    crossings = F.array(
        interpolate_crossing(0, 1),
        interpolate_crossing(1, 2),
        interpolate_crossing(3, 2),
        interpolate_crossing(0, 3),
    )
    return squares.withColumn("sides", F.explode(sides_by_mask[corner_mask])).select(
        _grid_node(corner_x[sides[0]], corner_y[sides[0]]).alias("node"),
        crossings[sides[0]].alias("start"),
        crossings[sides[1]].alias("end"),
    )
