"""Square grid cells: computing cell indices and packing them into a single key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boltgrid.functions.geometry import is_valid_point
from boltgrid.functions.numbers import clamp, floor_div

MICRODEGREES = 1_000_000

# Bound on the magnitude of cell indices, so that two of them fit in one 64-bit key.
CELL_LIMIT = 2**29


def microdegrees(coordinate_col: str) -> Column:
    """Convert a stored six-decimal coordinate to exact integer microdegrees for much cheaper arithmetic."""
    return F.rint(F.col(coordinate_col).cast("double") * MICRODEGREES).cast("bigint")


def map_cell(cell_size: float) -> list[Column]:
    """Return the exact ``cell_x`` and ``cell_y`` of a strike's coordinates, for cells of ``cell_size`` degrees."""
    size_microdegrees = round(cell_size * MICRODEGREES)
    return [
        floor_div(microdegrees("longitude"), size_microdegrees)
        .cast("int")
        .alias("cell_x"),
        floor_div(microdegrees("latitude"), size_microdegrees)
        .cast("int")
        .alias("cell_y"),
    ]


def cell_index(coordinate: Column, cell_size: Column | float) -> Column:
    """Return a finite coordinate's cell index on one axis, clamping out-of-range values to the outermost cell."""
    return clamp(F.floor(coordinate / cell_size), -CELL_LIMIT, CELL_LIMIT - 1)


def cell_key(cell_x: Column, cell_y: Column) -> Column:
    """Pack two cell indices into one key. Spark joins and groups fastest on a single long."""
    return cell_x.cast("bigint") * (2 * CELL_LIMIT) + cell_y


def cell_of_point(point: Column, cell_size: Column | float) -> Column:
    """Return the key of the cell containing a point, or null for a null or invalid point."""
    return F.when(
        is_valid_point(point),
        cell_key(cell_index(point.x, cell_size), cell_index(point.y, cell_size)),
    )
