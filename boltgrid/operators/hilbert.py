"""Order points along a Hilbert curve. The curve is continuous, so consecutive rows cover a compact region."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.geometry import is_valid_point
from boltgrid.functions.grid import CELL_LIMIT, cell_index

# This cell size gives 30-bit cell indexes. The upper 28 bits are encoded, four at a time.
_CELL_SIZE = 2.0**-20
_SHIFTS = range(26, 0, -4)


def with_curve_position(df: DataFrame) -> DataFrame:
    """Add the Hilbert index of ``geom`` as ``curve_position``, or null if the point is missing."""
    point = F.col("geom")
    state = F.col("curve_position")
    transitions = F.expr(f"array{_build_transition_table()}")
    cell_columns = {
        f"_{axis}": cell_index(point[axis], _CELL_SIZE) + CELL_LIMIT for axis in "xy"
    }
    df = df.withColumns({**cell_columns, "curve_position": F.lit(0).cast("bigint")})
    for shift in _SHIFTS:
        x, y = (F.shiftright(name, shift) % 16 for name in cell_columns)
        transition = transitions[(state % 4 * 256 + x * 16 + y).cast("int")]
        df = df.withColumn(
            "curve_position", F.shiftleft(F.shiftright(state, 2), 10) + transition
        )
    return df.withColumn(
        "curve_position", F.when(is_valid_point(point), F.shiftright(state, 2))
    ).drop(*cell_columns)


def along_curve(strikes: DataFrame) -> DataFrame:
    """Add ``curve_position`` and range-partition strikes by year, curve position and event id."""
    return with_curve_position(strikes).repartitionByRange(
        "strike_year", "curve_position", "event_id"
    )


def _build_transition_table() -> tuple[int, ...]:
    """Map each orientation and 4-bit x and y to eight position bits followed by two bits for the next orientation."""
    transitions = []
    for mirrored, transposed, x, y in product((0, 1), (0, 1), range(16), range(16)):
        position = 0
        for bit in (3, 2, 1, 0):
            x_bit, y_bit = (
                (value >> bit & 1) ^ mirrored
                for value in ((y, x) if transposed else (x, y))
            )
            position = position * 4 + (3 * x_bit ^ y_bit)
            if not y_bit:
                mirrored, transposed = mirrored ^ x_bit, transposed ^ 1
        transitions.append(position * 4 + mirrored * 2 + transposed)
    return tuple(transitions)
