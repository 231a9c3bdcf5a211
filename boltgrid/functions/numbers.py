"""Exact integer division, bit manipulation and other numeric column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide by a positive integer, rounding toward positive infinity. Exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor)) + (value % divisor > 0).cast(
        "int"
    )


def shift_right(value: Column, num_bits: Column) -> Column:
    """Apply an arithmetic right shift by a per-row number of bits."""
    return F.call_function("shiftright", value, num_bits)


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the given bit set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def bitmap_word_index(col_name: str) -> Column:
    """Return the index of the 64-bit bitmap word that stores an integer, aliased as ``word``."""
    return F.shiftright(col_name, 6).alias("word")


def bitmap_bit_mask(col_name: str) -> Column:
    """Return the bit mask for an integer within its bitmap word."""
    return single_bit(F.col(col_name).bitwiseAND(63))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to an inclusive range. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def explode_range(values: range) -> Column:
    """Explode a non-empty range into one row per integer."""
    return F.explode(
        F.sequence(F.lit(values[0]), F.lit(values[-1]), F.lit(values.step))
    )
