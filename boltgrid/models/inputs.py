"""Shared inputs and feature engineering for the per-strike models."""

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import COVERAGE
from boltgrid.functions.numbers import clamp
from boltgrid.functions.times import hour_in, timestamp_literal
from boltgrid.models.linear import Features
from boltgrid.sources.scratch import stage

# Models are trained on strikes before this timestamp and evaluated on those at or after it.
HOLDOUT_START = datetime(2026, 1, 1, tzinfo=UTC)

# Bin width for each continuous input when aggregating strikes into weighted samples.
_INPUT_BIN_WIDTHS = {"brightness": 0.125, "north": 0.125, "east": 0.125, "hour": 3}
_TYPICAL_LOG_RADIANCE = 4.5


def is_held_out(start: datetime, time_column: str = "strike_time") -> Column:
    """Return whether a row falls in the holdout period."""
    return F.col(time_column) >= timestamp_literal(start)


def with_model_inputs(strikes: DataFrame) -> DataFrame:
    """Add ``brightness`` (centred log radiance), ``north`` and ``east`` (coverage scaled to [-1, 1]), and ``hour``."""

    def min_max_scale(name: str, low: float, high: float) -> Column:
        return clamp(
            (2 * F.col(name).cast("double") - low - high) / (high - low), -1.0, 1.0
        )

    radiance = F.col("radiance").cast("double")
    return strikes.withColumns(
        {
            "brightness": F.log1p(F.when(radiance < 0, 0.0).otherwise(radiance))
            - _TYPICAL_LOG_RADIANCE,
            "north": min_max_scale(
                "latitude", COVERAGE.min_latitude, COVERAGE.max_latitude
            ),
            "east": min_max_scale(
                "longitude", COVERAGE.min_longitude, COVERAGE.max_longitude
            ),
            "hour": hour_in("strike_time"),
        }
    )


def brightness_to_radiance(brightness: Column) -> Column:
    """Convert brightness back to radiance, clipping negative values to zero."""
    return F.greatest(F.expm1(brightness + _TYPICAL_LOG_RADIANCE), F.lit(0.0))


def count_binned_inputs(strikes: DataFrame, *keys: Column | str) -> DataFrame:
    """Group strikes by binned inputs and ``keys``, returning each group's count as ``weight``."""
    binned_cols = (
        (F.rint(F.col(name) / width) * width).alias(name)
        for name, width in _INPUT_BIN_WIDTHS.items()
    )
    return stage(
        with_model_inputs(strikes)
        .groupBy(*binned_cols, *keys)
        .agg(F.count("*").alias("weight"))
    )


def brightness_features() -> Features:
    """Return brightness and a missing-value indicator. Dead and saturated sensor readings are clipped."""
    brightness = F.col("brightness")
    return {
        "brightness": clamp(F.coalesce(brightness, F.lit(0.0)), -2.5, 2.5),
        "no_radiance": brightness.isNull().cast("double"),
    }


def place_and_time_features() -> Features:
    """Return position, squared distance from the network centre, and a cyclical encoding of the hour."""
    north = F.col("north")
    east = F.col("east")
    phase = F.col("hour") * (math.tau / 24)
    return {
        "north": north,
        "east": east,
        "remoteness": north * north + east * east,
        "hour_sine": F.sin(phase),
        "hour_cosine": F.cos(phase),
    }


def one_hot_features(column: str, codes: tuple) -> Features:
    """One-hot encode a column. Nulls and unknown codes encode as all zeros."""
    return {
        f"{column}_{code}": F.col(column).eqNullSafe(code).cast("double")
        for code in codes
    }
