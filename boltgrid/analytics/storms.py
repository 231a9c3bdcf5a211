"""Storm detection and tracking. A storm is a connected component of adjacent space-time boxes containing strikes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.geometry import distance, make_point, snap_to_zero
from boltgrid.functions.grid import map_cell
from boltgrid.functions.measures import summed_count
from boltgrid.functions.times import to_micros, slot_start, time_slot
from boltgrid.operators.components import (
    neighbouring_boxes,
    aggregate_by_box,
    with_component,
)
from boltgrid.sources.scratch import stage

_STORM_KEY_COLUMNS = ("first_slot", "first_cell_y", "first_cell_x")


@dataclass(frozen=True)
class StormGrid:
    """Dimensions of a space-time box: the time slot duration and the square cell size in degrees."""

    slot: timedelta = timedelta(minutes=10)
    cell_size: float = 0.1


def _boxes_with_storm(
    strikes: DataFrame, grid: StormGrid, *measures: Column
) -> DataFrame:
    """Return one row per non-empty ``box``, with ``storm`` set to the minimum box of its connected component."""
    binned = strikes.select(
        "*",
        time_slot("strike_time", to_micros(grid.slot)).alias("slot"),
        *map_cell(grid.cell_size),
    )
    boxes = stage(
        aggregate_by_box(binned, F.count("*").alias("total_strikes"), *measures)
    )
    edges = neighbouring_boxes(boxes.select("box"), reach=1).select("a.box", "b.box")
    return with_component(boxes, "box", edges, "storm")


def _storm_key_columns(grid: StormGrid) -> list[Column]:
    storm = F.col("storm")
    key_cols = slot_start(storm.slot, to_micros(grid.slot)), storm.cell_y, storm.cell_x
    return [column.alias(name) for column, name in zip(key_cols, _STORM_KEY_COLUMNS)]


def find_storms(strikes: DataFrame, grid: StormGrid = StormGrid()) -> DataFrame:
    """Return one row per storm, keyed by its minimum box, with its size, time range and spatial extent."""
    bounds = {
        "start_time": (F.min, "strike_time"),
        "end_time": (F.max, "strike_time"),
        "min_latitude": (F.min, "latitude"),
        "max_latitude": (F.max, "latitude"),
        "min_longitude": (F.min, "longitude"),
        "max_longitude": (F.max, "longitude"),
    }
    boxes = _boxes_with_storm(
        strikes,
        grid,
        *(agg_fn(source).alias(name) for name, (agg_fn, source) in bounds.items()),
    )
    storms = boxes.groupBy("storm").agg(
        F.count("*").alias("boxes"),
        summed_count("total_strikes"),
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in bounds.items()),
    )
    return storms.select(*_storm_key_columns(grid), "boxes", "total_strikes", *bounds)


def track_storms(strikes: DataFrame, grid: StormGrid = StormGrid()) -> DataFrame:
    """Return each storm's centroid per time slot, with displacement and strike count change from the previous slot."""
    axes = ("longitude", "latitude")
    total = F.col("total_strikes")
    centroid = F.col("centre")
    boxes = _boxes_with_storm(
        strikes, grid, *(F.sum(axis).alias(axis) for axis in axes)
    )
    steps = boxes.groupBy("storm", F.col("box.slot").alias("slot")).agg(
        summed_count("total_strikes"),
        make_point(*(F.sum(axis).cast("double") / F.sum(total) for axis in axes)).alias(
            "centre"
        ),
    )
    storm_window = Window.partitionBy("storm").orderBy("slot")
    return steps.select(
        *_storm_key_columns(grid),
        F.row_number().over(storm_window).alias("step_no"),
        slot_start(F.col("slot"), to_micros(grid.slot)).alias("slot_start"),
        total,
        centroid.x.alias("centre_x"),
        centroid.y.alias("centre_y"),
        snap_to_zero(distance(centroid, F.lag(centroid).over(storm_window))).alias(
            "moved_deg"
        ),
        (total - F.lag(total).over(storm_window)).alias("strike_change"),
    )


def detect_lightning_jumps(
    tracks: DataFrame, lookback: int = 5, sigmas: int = 2, min_strikes: int = 10
) -> DataFrame:
    """Return the storm track steps where the strike rate jumps, which often precedes hail and damaging wind.

    A jump is an increase of more than ``sigmas`` standard deviations of the storm's previous ``lookback`` changes, to
    at least ``min_strikes`` (after Schultz, Petersen and Carey, 2009). ``usual_change`` is that standard deviation.
    """
    change = F.col("strike_change").cast("double")
    window = (
        Window.partitionBy(*_STORM_KEY_COLUMNS)
        .orderBy("step_no")
        .rowsBetween(-lookback, -1)
    )
    # Variance times lookback * (lookback - 1) is an integer, so an increase exactly at the threshold is not flagged.
    scaled_variance = F.col("spread")
    scale = lookback * (lookback - 1)
    return (
        tracks.withColumn(
            "spread",
            lookback * F.sum(change**2).over(window) - F.sum(change).over(window) ** 2,
        )
        .filter(
            (F.col("step_no") > lookback + 1) & (F.col("total_strikes") >= min_strikes)
        )
        .filter((change > 0) & (change**2 * scale > sigmas**2 * scaled_variance))
        .withColumn("usual_change", F.sqrt(scaled_variance / scale))
        .drop("spread", "moved_deg")
    )
