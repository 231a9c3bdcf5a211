"""Cluster strokes into flashes: connected components of strokes that are close in time and space.

To avoid pairwise comparison, strokes are bucketed into boxes small enough that all strokes in a box are linked, so
only links between neighbouring boxes need checking. The extents of their strokes resolve most pairs. Unresolved
boxes are subdivided and their parts compared in the same way, down to single positions if necessary. All
comparisons use integer arithmetic, so the thresholds apply exactly.
"""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.grid import MICRODEGREES, cell_key, microdegrees
from boltgrid.functions.numbers import floor_div
from boltgrid.functions.times import to_micros, time_slot, utc_year
from boltgrid.operators.components import (
    neighbouring_boxes,
    aggregate_by_box,
    with_component,
)
from boltgrid.operators.joins import join_lookup, union_all
from boltgrid.sources.scratch import stage

# Parts with at most this many strokes are split directly into single positions.
_SMALL_PART_STROKES = 16


@dataclass(frozen=True)
class FlashThresholds:
    """Two strokes are linked if they are at most ``max_gap`` and ``radius`` planar degrees apart."""

    max_gap: timedelta = timedelta(milliseconds=500)
    radius: float = 0.05

    @property
    def reach(self) -> int:
        """The radius in microdegrees."""
        return round(self.radius * MICRODEGREES)

    @property
    def box_side(self) -> int:
        """The maximum box side, in microdegrees, that keeps opposite corners within the radius."""
        return math.isqrt(self.reach**2 // 2) + 1


def with_flash_id(
    strikes: DataFrame, thresholds: FlashThresholds = FlashThresholds()
) -> DataFrame:
    """Add a ``flash`` column that uniquely identifies the flash each stroke belongs to."""
    x = microdegrees("longitude")
    y = microdegrees("latitude")
    box = F.struct(
        time_slot("strike_time", to_micros(thresholds.max_gap) + 1).alias("slot"),
        floor_div(y, thresholds.box_side).cast("int").alias("cell_y"),
        floor_div(x, thresholds.box_side).cast("int").alias("cell_x"),
    )
    bucketed_strikes = strikes.withColumn("box", box)
    root_part = F.lit(0).cast("bigint").alias("part")
    strokes = bucketed_strikes.select(
        "box",
        root_part,
        F.unix_micros("strike_time").alias("t"),
        x.alias("x"),
        y.alias("y"),
    )
    return with_component(
        bucketed_strikes, "box", _find_linked_boxes(strokes, thresholds), "flash"
    ).drop("box")


def find_flashes(
    strikes: DataFrame, thresholds: FlashThresholds = FlashThresholds()
) -> DataFrame:
    """Return one row per flash with its time range, row count, distinct event count and maximum radiance."""
    return (
        with_flash_id(strikes, thresholds)
        .groupBy("flash")
        .agg(
            F.min("event_id").alias("first_event_id"),
            F.min("strike_time").alias("start_time"),
            F.max("strike_time").alias("end_time"),
            F.count("*").alias("total_rows"),
            F.count_distinct("event_id").alias("strokes"),
            F.max("radiance").alias("max_radiance"),
        )
        .drop("flash")
    )


def stroke_counts(flashes: DataFrame) -> DataFrame:
    """Return the flash count, share of the yearly total and mean duration by UTC year and number of strokes."""
    duration_ms = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1000
    counts = flashes.groupBy(
        utc_year("start_time").alias("strike_year"), "strokes"
    ).agg(F.count("*").alias("flashes"), F.avg(duration_ms).alias("mean_duration_ms"))
    return counts.withColumn(
        "year_share",
        F.col("flashes") / F.sum("flashes").over(Window.partitionBy("strike_year")),
    )


def _find_linked_boxes(strokes: DataFrame, thresholds: FlashThresholds) -> DataFrame:
    """Return the pairs of boxes with at least one link between their strokes."""
    pairs = neighbouring_boxes(
        stage(_part_extents(strokes)), math.ceil(thresholds.reach / thresholds.box_side)
    )
    part_side = 2 ** thresholds.box_side.bit_length()
    links = []
    while True:
        candidates = stage(_compare_part_pairs(pairs, thresholds))
        links.append(candidates.filter(F.col("doubt").isNull()).drop("doubt"))
        unresolved_pairs = candidates.filter(F.col("doubt").isNotNull()).select(
            "box_a", "box_b", "doubt.*"
        )
        if len(links) > 1:
            # One link between any of their parts is enough, so skip box pairs that are already linked.
            unresolved_pairs = stage(
                unresolved_pairs.join(
                    links[-1].distinct(), ["box_a", "box_b"], "left_anti"
                )
            )
        if unresolved_pairs.isEmpty():
            return union_all(links)
        part_side = max(part_side // 4, 1)
        strokes = stage(_subdivide_parts(strokes, unresolved_pairs, part_side))
        pairs = _subpart_pairs(unresolved_pairs, _part_extents(strokes, "parent"))


def _part_extents(strokes: DataFrame, *keys: str) -> DataFrame:
    bounds = (
        agg_fn(axis).alias(f"{prefix}_{axis}")
        for axis in "txy"
        for prefix, agg_fn in (("min", F.min), ("max", F.max))
    )
    return aggregate_by_box(
        strokes.select("*", "box.*"),
        F.count("*").alias("strokes"),
        *bounds,
        keys=["part", *keys],
    )


def _compare_part_pairs(pairs: DataFrame, thresholds: FlashThresholds) -> DataFrame:
    """Return the boxes of possibly linked part pairs. ``doubt`` holds the parts, or null if the link is certain."""
    a, b = F.col("a"), F.col("b")

    def min_distance(axis: str) -> Column:
        return F.greatest(
            a[f"min_{axis}"] - b[f"max_{axis}"],
            b[f"min_{axis}"] - a[f"max_{axis}"],
            F.lit(0),
        )

    def max_distance(axis: str) -> Column:
        return F.greatest(
            a[f"max_{axis}"] - b[f"min_{axis}"], b[f"max_{axis}"] - a[f"min_{axis}"]
        )

    def is_within_radius(dx: Column, dy: Column) -> Column:
        return dx * dx + dy * dy <= thresholds.reach**2

    possibly_linked = (
        min_distance("t") <= to_micros(thresholds.max_gap)
    ) & is_within_radius(min_distance("x"), min_distance("y"))
    # If all strokes are within the radius, the two closest in time are guaranteed to be linked.
    definitely_linked = is_within_radius(max_distance("x"), max_distance("y"))
    parts = F.struct(
        *(
            F.col(side)[name].alias(f"{name}_{side}")
            for side in "ab"
            for name in ("part", "strokes")
        )
    )
    return (
        pairs.filter(possibly_linked)
        .select(a.box, b.box, F.when(~definitely_linked, parts))
        .toDF("box_a", "box_b", "doubt")
    )


def _subdivide_parts(
    strokes: DataFrame, unresolved_pairs: DataFrame, part_side: int
) -> DataFrame:
    """Return the strokes of unresolved parts, splitting each ``parent`` into at most 16 parts keyed by corner."""
    pair_members = (
        F.struct(
            *(
                F.col(f"{name}_{side}").alias(name)
                for name in ("box", "part", "strokes")
            )
        )
        for side in "ab"
    )
    unresolved_parts = stage(
        unresolved_pairs.select(F.inline(F.array(*pair_members))).distinct()
    )
    side_length = F.when(F.col("strokes") <= _SMALL_PART_STROKES, 1).otherwise(
        part_side
    )
    corner_key = cell_key(*(F.col(axis) - F.pmod(axis, side_length) for axis in "xy"))
    return join_lookup(strokes, unresolved_parts, ["box", "part"]).select(
        "box", F.col("part").alias("parent"), corner_key.alias("part"), "t", "x", "y"
    )


def _subpart_pairs(unresolved_pairs: DataFrame, parts: DataFrame) -> DataFrame:
    pairs = unresolved_pairs
    for side in "ab":
        join_keys = [f"box_{side}", f"part_{side}"]
        pairs = pairs.join(
            parts.select("box", "parent", F.struct("*")).toDF(*join_keys, side),
            join_keys,
        )
    return pairs.select("a", "b")
