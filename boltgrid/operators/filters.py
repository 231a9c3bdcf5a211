"""Strike filters designed for predicate pushdown to the Parquet scan."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import (
    HIGH_RADIANCE,
    INTENSITY_CLASSES,
    MEDIUM_RADIANCE,
    UNKNOWN_STATE,
)
from boltgrid.functions.geometry import (
    box_around,
    box_covers,
    distance,
    make_box,
    make_point,
)
from boltgrid.functions.times import TimeRange


def filter_by_period(strikes: DataFrame, period: TimeRange) -> DataFrame:
    """Return strikes within a time range, pruning partitions if the table is partitioned by year."""
    if "strike_year" in strikes.columns:
        strikes = strikes.filter(
            f"strike_year >= {period.start.year} AND strike_year <= {period.end.year}"
        )
    return strikes.filter(period.holds("strike_time"))


def filter_by_years(strikes: DataFrame, years: range) -> DataFrame:
    """Return strikes within a range of consecutive UTC calendar years."""
    return filter_by_period(
        strikes,
        TimeRange.of(f"{years[0]:04d}-01-01", f"{years[-1]:04d}-12-31T23:59:59.999999"),
    )


def assigned(strikes: DataFrame) -> DataFrame:
    """Return strikes that are assigned to a state."""
    return strikes.filter("state_id IS NOT NULL")


def filter_unassigned(strikes: DataFrame) -> DataFrame:
    """Return strikes that are not assigned to a state."""
    return strikes.filter("state_id IS NULL")


def filter_by_flash_types(strikes: DataFrame, flash_types: Iterable[str]) -> DataFrame:
    """Return strikes whose flash type exactly matches one of ``flash_types``."""
    return strikes.filter(F.col("flash_type").isin(list(flash_types)))


def filter_by_intensity(strikes: DataFrame, category: str) -> DataFrame:
    """Filter by intensity class, using the ``intensity_category`` column if present and radiance otherwise."""
    if category not in INTENSITY_CLASSES:
        raise ValueError(
            f"intensity must be one of {INTENSITY_CLASSES}, not {category!r}"
        )
    if "intensity_category" in strikes.columns:
        return strikes.filter(F.col("intensity_category") == category)
    radiance = F.col("radiance")
    predicates = (
        radiance < MEDIUM_RADIANCE,
        (radiance >= MEDIUM_RADIANCE) & (radiance < HIGH_RADIANCE),
        (radiance >= HIGH_RADIANCE) | radiance.isNull(),
    )
    return strikes.filter(predicates[INTENSITY_CLASSES.index(category)])


def filter_by_viewport(
    strikes: DataFrame, min_x: float, min_y: float, max_x: float, max_y: float
) -> DataFrame:
    """Return strikes within a bounding box, including its boundary."""
    return strikes.filter(
        box_covers(make_box(*map(F.lit, (min_x, min_y, max_x, max_y))), F.col("geom"))
    )


def filter_by_distance(
    strikes: DataFrame, x: float, y: float, radius: float
) -> DataFrame:
    """Return strikes at most ``radius`` planar degrees from a point, adding a ``distance_deg`` column."""
    centre = make_point(F.lit(x), F.lit(y))
    point = F.col("geom")
    candidates = strikes.filter(box_covers(box_around(centre, F.lit(radius)), point))
    return candidates.withColumn("distance_deg", distance(point, centre)).filter(
        F.col("distance_deg") <= radius
    )


def filter_by_states(
    strikes: DataFrame, states: DataFrame, state_names: Iterable[str]
) -> DataFrame:
    """Return strikes assigned to the named states. ``UNKNOWN_STATE`` matches all strikes without a known state.

    Names are first resolved to ids, at most one per state, because pushdown requires literal values.
    """
    state_names = list(state_names)
    state_id = F.col("state_id")
    is_selected = F.col("state_name").isin(state_names)
    include_unknown = UNKNOWN_STATE in state_names
    ids = [
        row.state_id
        for row in states.filter(is_selected != include_unknown)
        .select(state_id)
        .collect()
    ]
    return strikes.filter(
        state_id.isNull() | ~state_id.isin(ids)
        if include_unknown
        else state_id.isin(ids)
    )
