"""Point-in-polygon and border proximity matching as an equi-join on grid cells.

The index has one row per cell covered by or near a shape. Joining it to points therefore never duplicates rows,
and needs no shuffle as long as the index is small enough to broadcast. Interior cells store their covering shape
ids directly. Border cells store only the edges that pass through or near them, so the cost per point does not grow
with the size of a shape.

Containment uses ray casting (the even-odd rule) with an eastward ray. Edges east of a cell are not stored in it;
their crossing parity is precomputed along the cell's bottom scanline. Between that line and the point, the parity
changes only where a ring passes from the stored edges to the eastern ones, that is, at an endpoint of a stored
edge. The result is therefore equivalent to testing every edge.
"""

import copy
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.geometry import (
    DISTANCE_EPSILON,
    as_segment,
    crosses_eastward_ray,
    lies_on_edge,
    make_point,
    nearest_shape,
    ring_edges,
    segment_distances,
    make_shape_distance,
)
from boltgrid.functions.grid import cell_key, cell_index, cell_of_point
from boltgrid.functions.numbers import clamp
from boltgrid.functions.sharing import built_once
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import stage

# Number of cells across the indexed extent: the minimum for coarse borders, the maximum for detailed ones.
_MIN_CELLS_ACROSS = 256
_MAX_CELLS_ACROSS = 1024
_MIN_CELL_SIZE = 2.0**-16

_SCANLINE_KEYS = ("cell_y", "shape_id", "polygon_no")


def shape_edges(shapes: DataFrame, id_column: str) -> DataFrame:
    """Explode the shapes in ``geom`` into one row per ``edge``, with its ``shape_id`` and ``polygon_no``."""
    polygons = shapes.select(
        F.col(id_column).alias("shape_id"),
        F.posexplode("geom").alias("polygon_no", "rings"),
    )
    rings = polygons.select("shape_id", "polygon_no", F.explode("rings").alias("ring"))
    return rings.select(
        "shape_id", "polygon_no", F.explode(ring_edges(F.col("ring"))).alias("edge")
    )


class PolygonIndex:
    """Spatial index for finding shapes that contain, or are within ``tolerance`` of, the point in a ``geom`` column.

    :meth:`attach` joins the index to a DataFrame; the query methods return expressions over the result. A shape
    contains a point that is strictly inside one of its polygons: within the shell, outside all holes and on no ring.
    With zero tolerance, the index supports only containment queries and is several times smaller.
    """

    def __init__(
        self,
        shapes: DataFrame,
        tolerance: float = 0.0,
        id_column: str = "state_id",
        cell_size: float | None = None,
    ):
        edges = shape_edges(shapes, id_column)
        self.tolerance = tolerance
        self.cell_size = cell_size or _choose_cell_size(edges, tolerance)
        self.cells = stage(_build_cells(edges, self.cell_size, tolerance))

    def attach(self, points: DataFrame) -> DataFrame:
        """Left-join ``points`` to the index, adding each row's index entry as ``_cell``."""
        keyed_points = points.withColumn(
            "_cell_key", cell_of_point(F.col("geom"), self.cell_size)
        )
        return join_lookup(
            keyed_points, self.cells.select("_cell_key", "_cell"), ["_cell_key"], "left"
        ).drop("_cell_key")

    def differences_from(
        self, shapes: DataFrame, id_column: str = "state_id"
    ) -> tuple["PolygonIndex", "PolygonIndex"]:
        """Return an index of ``shapes`` and a copy of this index, both restricted to the cells where they differ."""
        indexes = PolygonIndex(
            shapes, self.tolerance, id_column, self.cell_size
        ), copy.copy(self)
        digests = [
            index.cells.select("_cell_key", _cell_digest().alias("digest"))
            for index in indexes
        ]
        unmatched = (
            digests[0]
            .union(digests[1])
            .groupBy("_cell_key", "digest")
            .count()
            .filter(F.col("count") == 1)
        )
        changed_keys = stage(unmatched.select("_cell_key"))
        for index in indexes:
            index.cells = stage(
                index.cells.join(changed_keys, "_cell_key", "left_semi")
            )
        return indexes

    def cell_centres(self) -> DataFrame:
        """Return the centre of each indexed cell as ``geom``, with its ``_cell`` entry and ``_cell_key``."""
        x, y = ((F.col(name) + 0.5) * self.cell_size for name in ("cell_x", "cell_y"))
        return self.cells.select("_cell_key", "_cell", make_point(x, y).alias("geom"))

    def holder(self) -> Column:
        """Return the lowest id among the shapes that contain the point, or null if there are none."""
        return F.least(
            F.array_min("_cell.covering"), F.array_min(_containing_border_polygon_ids())
        )

    def holders(self) -> Column:
        """Return the distinct ids of all shapes that contain the point."""
        return F.array_union(
            _empty_if_null(F.col("_cell.covering")),
            _empty_if_null(_containing_border_polygon_ids()),
        )

    def reachers(self) -> Column:
        """Return the distinct ids of all shapes that contain the point or have a ring within the tolerance."""
        within_tolerance = F.filter(
            _ring_distances(), lambda entry: entry.distance <= self.tolerance
        )
        return F.array_union(self.holders(), _empty_if_null(within_tolerance.shape_id))

    def nearest_ring(self) -> Column:
        """Return the ``distance`` and ``shape_id`` of the nearest ring, or null if none is within the tolerance."""
        return F.when(
            F.col("_cell.segments").isNotNull(),
            nearest_shape(_ring_distances(), self.tolerance),
        )

    def nearest_reacher(self) -> Column:
        """Return the nearest shape as in :meth:`nearest_ring`, treating containing shapes as being at distance 0."""
        containing_shapes = F.transform(
            self.holders(), lambda shape_id: make_shape_distance(F.lit(0.0), shape_id)
        )
        distances = F.concat(containing_shapes, _empty_if_null(_ring_distances()))
        return F.when(
            F.col("_cell").isNotNull(), nearest_shape(distances, self.tolerance)
        )


@built_once
def _ring_distances() -> Column:
    return segment_distances(F.col("_cell.segments"), F.col("geom"))


@built_once
def _containing_border_polygon_ids() -> Column:
    """Return the shape ids of polygons that contain the point and whose border crosses its cell."""
    point = F.col("geom")
    bottom = F.col("_cell.bottom")

    def flips_east_parity(endpoint: Column) -> Column:
        return (endpoint.x > point.x) & (endpoint.y > bottom) & (endpoint.y <= point.y)

    def flips_parity(edge: Column) -> Column:
        return crosses_eastward_ray(edge, point) != (
            flips_east_parity(edge.a) != flips_east_parity(edge.b)
        )

    def contains_point(border: Column) -> Column:
        is_odd = F.aggregate(
            border.edges,
            border.odd_to_east,
            lambda parity, edge: parity != flips_parity(edge),
        )
        return is_odd & ~F.exists(border.edges, lambda edge: lies_on_edge(edge, point))

    return F.filter("_cell.borders", contains_point).shape_id


def _cell_digest() -> Column:
    """Return an order-independent hash of a cell's contents."""
    border_hashes = F.transform(
        "_cell.borders",
        lambda b: F.xxhash64(b.shape_id, b.odd_to_east, F.sort_array(b.edges)),
    )
    return F.xxhash64(
        *map(F.sort_array, ("_cell.covering", border_hashes, "_cell.segments"))
    )


def _empty_if_null(values: Column) -> Column:
    return F.coalesce(values, F.array())


def _null_if_empty(values: Column) -> Column:
    return F.when(F.size(values) > 0, values)


def _choose_cell_size(edges: DataFrame, tolerance: float) -> float:
    """Choose a cell size that leaves few edges per border cell. A power of two keeps cell bounds exact."""
    a, b = F.col("edge.a"), F.col("edge.b")
    extent, avg_edge_length = edges.agg(
        F.greatest(F.max(a.x) - F.min(a.x), F.max(a.y) - F.min(a.y)),
        F.avg(F.hypot(b.x - a.x, b.y - a.y)),
    ).first()
    target_size = (
        max(
            min(2 * avg_edge_length, extent / _MIN_CELLS_ACROSS),
            extent / _MAX_CELLS_ACROSS,
        )
        if extent
        else 1.0
    )
    return 2.0 ** math.ceil(math.log2(max(target_size, tolerance, _MIN_CELL_SIZE)))


def _build_cells(edges: DataFrame, cell_size: float, tolerance: float) -> DataFrame:
    """Build one index row per cell with its ``covering`` shapes, intersecting ``borders`` and nearby ``segments``."""
    # Every aggregation and window is keyed by cell_y, so one shuffle serves them all. The data is small but
    # CPU-intensive, so set the partition count explicitly instead of relying on adaptive query execution.
    num_partitions = min(
        edges.sparkSession.sparkContext.defaultParallelism, _MIN_CELLS_ACROSS
    )
    segment = F.when(F.lit(tolerance > 0), as_segment(F.col("edge"), F.col("shape_id")))
    border_cells = (
        _edges_by_cell(edges, cell_size, tolerance)
        .repartition(num_partitions, "cell_y")
        .withColumns({"edge": F.when(F.col("cuts"), F.col("edge")), "segment": segment})
        .groupBy(*_SCANLINE_KEYS, "cell_x")
        .agg(
            F.collect_list("edge").alias("edges"),
            F.collect_list("segment").alias("segments"),
            F.count_if("crosses_bottom").alias("crossings"),
        )
    )
    cells = (
        _with_interior_cells(border_cells)
        .groupBy("cell_y", "cell_x")
        .agg(
            F.collect_set("covering").alias("covering"),
            F.collect_list("border").alias("borders"),
            F.flatten(F.collect_list("segments")).alias("segments"),
        )
    )
    cell_fields = (
        _null_if_empty(F.col(name)).alias(name)
        for name in ("covering", "borders", "segments")
    )
    return cells.select(
        "cell_x",
        "cell_y",
        cell_key(F.col("cell_x"), F.col("cell_y")).alias("_cell_key"),
        F.struct((F.col("cell_y") * cell_size).alias("bottom"), *cell_fields).alias(
            "_cell"
        ),
    )


def _with_interior_cells(border_cells: DataFrame) -> DataFrame:
    """Return each polygon's border cells together with the interior cells found by scanline fill.

    Scanning a row westward, cells after an odd number of crossings are interior, up to the next border cell.
    """
    scanline_window = Window.partitionBy(*_SCANLINE_KEYS).orderBy(F.desc("cell_x"))
    crossing_counts = border_cells.withColumns(
        {
            "passed": F.sum("crossings").over(scanline_window),
            "next_x": F.lead("cell_x").over(scanline_window),
        }
    )
    first_x = F.when(F.col("passed") % 2 == 1, F.col("next_x") + 1).otherwise(
        F.col("cell_x")
    )
    is_border_cell = F.col("filled_x") == F.col("cell_x")
    has_edges = is_border_cell & (F.size("edges") > 0)
    odd_to_east = ~is_border_cell | ((F.col("passed") - F.col("crossings")) % 2 == 1)
    return crossing_counts.withColumn(
        "filled_x", F.explode(F.sequence(first_x, "cell_x"))
    ).select(
        "cell_y",
        F.when(odd_to_east & ~has_edges, F.col("shape_id")).alias("covering"),
        F.when(
            has_edges, F.struct("shape_id", odd_to_east.alias("odd_to_east"), "edges")
        ).alias("border"),
        F.when(is_border_cell, F.col("segments")).alias("segments"),
        F.col("filled_x").alias("cell_x"),
    )


def _edges_by_cell(edges: DataFrame, cell_size: float, tolerance: float) -> DataFrame:
    """Explode each edge into one row per cell within ``tolerance`` of it.

    ``cuts`` flags the cells the edge intersects. ``crosses_bottom`` flags the westernmost of those in each row whose
    bottom scanline the edge crosses, so all cells further west count it as a crossing to their east.
    """
    a = F.col("edge.a")
    b = F.col("edge.b")
    cell_x = F.col("cell_x")
    cell_y = F.col("cell_y")
    bottom = cell_y * cell_size

    def get_y_range(margin: float) -> tuple[Column, Column]:
        return cell_index(F.least(a.y, b.y) - margin, cell_size), cell_index(
            F.greatest(a.y, b.y) + margin, cell_size
        )

    def get_x_range(margin: float) -> tuple[Column, Column]:
        def interpolate_x(y: Column, fraction_if_horizontal: float) -> Column:
            fraction = F.coalesce(
                F.try_divide(y - a.y, b.y - a.y), F.lit(fraction_if_horizontal)
            )
            return a.x + clamp(fraction, 0.0, 1.0) * (b.x - a.x)

        x_bounds = interpolate_x(bottom - margin, 0.0), interpolate_x(
            bottom + cell_size + margin, 1.0
        )
        return cell_index(F.least(*x_bounds) - margin, cell_size), cell_index(
            F.greatest(*x_bounds) + margin, cell_size
        )

    buffer_distance = tolerance + 2 * DISTANCE_EPSILON
    min_cell_x, max_cell_x = get_x_range(DISTANCE_EPSILON)
    return (
        edges.withColumn("cell_y", F.explode(F.sequence(*get_y_range(buffer_distance))))
        .withColumn("cell_x", F.explode(F.sequence(*get_x_range(buffer_distance))))
        .withColumns(
            {
                "cuts": cell_y.between(*get_y_range(DISTANCE_EPSILON))
                & cell_x.between(min_cell_x, max_cell_x),
                "crosses_bottom": (cell_x == min_cell_x)
                & ((a.y > bottom) != (b.y > bottom)),
            }
        )
    )
