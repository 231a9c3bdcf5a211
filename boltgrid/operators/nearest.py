"""Exact nearest-neighbour searches without a distance limit.

Both searches first aggregate strikes into grid cells, whose number is bounded regardless of table size.
Cell-level distance bounds prune the candidates before distances are computed for individual strikes.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.geometry import (
    as_segment,
    box_around,
    box_of_boxes,
    box_of_points,
    distance,
    max_distance_to_box,
    is_valid_point,
    min_distance_to_box,
    make_point,
    nearest_shape,
    segment_distances,
)
from boltgrid.functions.grid import cell_key
from boltgrid.functions.numbers import explode_range, shift_right
from boltgrid.operators.joins import join_lookup, with_column_computed_once
from boltgrid.operators.kernels import possibly_nearest
from boltgrid.operators.polygon_index import shape_edges
from boltgrid.operators.proximity import (
    FINEST_CELL_SIZE,
    finest_cell,
    join_on_cells,
    filter_located_sites,
)
from boltgrid.sources.scratch import stage

# A cell at shift n is 2^n times as wide as the finest cell. At the coarsest shift, one cell covers the whole map.
_COARSEST_SHIFT = 18
_STRIKE_SEARCH_SHIFT = 2
_BORDER_SEARCH_SHIFT = 4
_SHAPE_GROUPS = 8


def _occupied_cells(points: DataFrame, shift: int) -> DataFrame:
    """Aggregate points by grid cell, returning each cell's point count (``rows``) and bounding box (``extent``)."""
    x, y = _cell_of(F.col("geom"), F.lit(shift))
    return stage(
        points.groupBy(x.alias("cell_x"), y.alias("cell_y")).agg(
            F.count("*").alias("rows"), box_of_points(F.col("geom")).alias("extent")
        )
    )


def _cell_of(point: Column, shift: Column) -> tuple[Column, Column]:
    return shift_right(finest_cell(point.x), shift), shift_right(
        finest_cell(point.y), shift
    )


def _coarsen_cells(cells: DataFrame, shift: Column, *keys: str) -> DataFrame:
    coords = (
        shift_right(F.col(name), shift).alias(name) for name in ("cell_x", "cell_y")
    )
    return cells.groupBy(*keys, *coords).agg(
        F.sum("rows").alias("rows"), box_of_boxes(F.col("extent")).alias("extent")
    )


def _cell_join_key() -> Column:
    return cell_key(F.col("cell_x"), F.col("cell_y")).alias("_cell_key")


def nearest_strikes(sites: DataFrame, strikes: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` nearest strikes per located site, with their ``closeness`` rank and ``distance_deg``.

    Ties are broken by event id, then strike time.
    """
    points = strikes.filter(is_valid_point(F.col("geom")))
    cells = _occupied_cells(points, _STRIKE_SEARCH_SHIFT)
    candidates = stage(
        _prune_candidate_cells(
            _search_boxes(filter_located_sites(sites), cells, count), cells, count
        )
    )
    keyed_points = points.withColumn(
        "_cell_key", cell_key(*_cell_of(F.col("geom"), F.lit(_STRIKE_SEARCH_SHIFT)))
    )
    distance_window = Window.partitionBy("site_id").orderBy(
        "distance_deg", "event_id", "strike_time"
    )
    # Spark applies the rank limit in each task before the shuffle, so even a dense cell shuffles only a few rows.
    return (
        join_lookup(keyed_points, candidates, ["_cell_key"])
        .withColumn("distance_deg", distance(F.col("geom"), F.col("site")))
        .withColumn("closeness", F.row_number().over(distance_window))
        .filter(F.col("closeness") <= count)
        .drop("_cell_key", "site")
    )


def _search_boxes(sites: DataFrame, cells: DataFrame, count: int) -> DataFrame:
    """Compute a search ``box`` for each site that fully contains the cells of its nearest strikes.

    The farthest corner of any cell with at least ``count`` strikes gives an upper bound on the search radius.
    The tightest bound among the site's neighbouring cells across all resolutions is used.
    """
    shift, site = F.col("shift"), F.col("site")
    shifts = range(_STRIKE_SEARCH_SHIFT, _COARSEST_SHIFT + 1, 2)
    pyramid = _coarsen_cells(
        cells.withColumn("shift", explode_range(shifts)),
        shift - _STRIKE_SEARCH_SHIFT,
        "shift",
    )
    x, y = _cell_of(site, shift)
    coords = (
        F.struct((x + dx).alias("cell_x"), (y + dy).alias("cell_y"))
        for dx, dy in product((-1, 0, 1), repeat=2)
    )
    neighbours = sites.select(
        "site_id", site, explode_range(shifts).alias("shift")
    ).select("*", F.inline(F.array(*coords)))
    search_radius = (
        F.min(max_distance_to_box(F.col("extent"), site))
        + FINEST_CELL_SIZE * 2**_STRIKE_SEARCH_SHIFT
    )
    return stage(
        neighbours.join(
            pyramid.filter((F.col("rows") >= count) | (shift == _COARSEST_SHIFT)),
            ["shift", "cell_x", "cell_y"],
        )
        .groupBy("site_id", "site")
        .agg(box_around(site, search_radius).alias("box"))
    )


def _prune_candidate_cells(boxes: DataFrame, cells: DataFrame, count: int) -> DataFrame:
    """Keep cells whose minimum distance to a site is within the upper bound for its ``count`` nearest strikes."""
    extent, site = F.col("extent"), F.col("site")
    pairs = join_on_cells(
        cells.withColumn("geom", make_point(extent.min_x, extent.min_y)), boxes
    ).select(
        "site_id",
        site,
        _cell_join_key(),
        "rows",
        min_distance_to_box(extent, site).alias("near"),
        max_distance_to_box(extent, site).alias("far"),
    )
    window = Window.partitionBy("site_id").orderBy("far", "_cell_key")
    nearest_cells = pairs.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= count
    )
    required_cells = nearest_cells.withColumn(
        "before", F.sum("rows").over(window) - F.col("rows")
    ).filter(F.col("before") < count)
    upper_bounds = stage(
        required_cells.groupBy("site_id").agg(F.max("far").alias("limit"))
    )
    candidates = join_lookup(pairs, upper_bounds, ["site_id"]).filter(
        F.col("near") <= F.col("limit")
    )
    return candidates.select("site_id", site, "_cell_key")


def with_nearest_border(
    points: DataFrame, shapes: DataFrame, id_column: str = "state_id"
) -> DataFrame:
    """Return valid points with a ``nearest`` struct holding the ``distance`` and ``shape_id`` of the nearest ring.

    ``nearest`` is null only if no shape has a ring.
    """
    points = points.filter(is_valid_point(F.col("geom")))
    cells = _occupied_cells(points, _BORDER_SEARCH_SHIFT)
    x, y = F.col("cell_x"), F.col("cell_y")
    bounds = cells.agg(
        F.min(x), F.min(y), F.greatest(F.max(x) - F.min(x), F.max(y) - F.min(y))
    ).first()
    min_x, min_y, span = (bound or 0 for bound in bounds)

    segments = shape_edges(shapes, id_column).select(
        as_segment(F.col("edge"), F.col("shape_id")).alias("segment")
    )
    candidates = _segments_per_cell(
        cells.withColumns({"cell_x": x - min_x, "cell_y": y - min_y}), span, segments
    )
    segments_by_cell = stage(
        candidates.groupBy("_cell_key").agg(
            F.collect_list("segment").alias("_segments")
        )
    )

    cell_x, cell_y = _cell_of(F.col("geom"), F.lit(_BORDER_SEARCH_SHIFT))
    keyed_points = points.withColumn(
        "_cell_key", cell_key(cell_x - min_x, cell_y - min_y)
    )
    nearest = nearest_shape(segment_distances(F.col("_segments"), F.col("geom")))
    joined = join_lookup(keyed_points, segments_by_cell, ["_cell_key"], "left")
    return with_column_computed_once(joined, "nearest", nearest).drop(
        "_cell_key", "_segments"
    )


def _segments_per_cell(cells: DataFrame, span: int, segments: DataFrame) -> DataFrame:
    """Find the candidate nearest segments for each cell, given cell coordinates from 0 to ``span``.

    Segments are hash-partitioned by shape and pruned against a coarse grid of at most 16 by 16 cells. Each cell's
    candidates are then pruned against its children (at most 8 by 8) until the input resolution is reached.
    """
    schema = f"_cell_key bigint, segment {dict(segments.dtypes)['segment']}"

    def prune_segments(cells_df: DataFrame, segments_df: DataFrame) -> DataFrame:
        return (
            cells_df.groupBy("group")
            .cogroup(segments_df.groupBy("group"))
            .applyInArrow(possibly_nearest, schema)
        )

    coarsest_shift, *finer_shifts = reversed(range(0, max(span.bit_length() - 1, 1), 3))
    candidates = prune_segments(
        _coarsen_cells(cells, F.lit(coarsest_shift)).select(
            explode_range(range(_SHAPE_GROUPS)).alias("group"),
            _cell_join_key(),
            "extent",
        ),
        segments.withColumn(
            "group", F.pmod(F.hash("segment.shape_id"), F.lit(_SHAPE_GROUPS))
        ),
    )
    parent_key = cell_key(F.shiftright("cell_x", 3), F.shiftright("cell_y", 3)).alias(
        "group"
    )
    for shift in finer_shifts:
        child_cells = _coarsen_cells(cells, F.lit(shift)).select(
            parent_key, _cell_join_key(), "extent"
        )
        candidates = prune_segments(
            child_cells, candidates.withColumnRenamed("_cell_key", "group")
        )
    return candidates
