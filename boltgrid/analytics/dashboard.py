"""Dashboard queries filtered by state and time range."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.measures import MEASURES, avg_radiance, merged_tallies
from boltgrid.functions.times import TimeRange
from boltgrid.operators.filters import filter_by_period, filter_by_states
from boltgrid.operators.joins import join_lookup, null_safe_join
from boltgrid.operators.views import master_rows, aggregate_by_state
from boltgrid.sources.scratch import stage

# Timestamps are bucketed into steps of 2^36 microseconds (about 19 hours), with 32 steps per block.
_STEP_BITS = 36
_BLOCK_BITS = 41
_MAX_MICROS = 2**63 - 1

# Master table columns needed to render the map.
MAP_COLUMNS = (
    "event_id",
    "latitude",
    "longitude",
    "strike_time",
    "radiance",
    "flash_type",
    "intensity_category",
    "state_name",
    "region",
)


def points_on_map(
    strikes: DataFrame, states: DataFrame, state_names: Iterable[str], period: TimeRange
) -> DataFrame:
    """Return the map columns for all strikes in the given states and time range."""
    return master_rows(
        filter_by_states(filter_by_period(strikes, period), states, state_names), states
    ).select(*MAP_COLUMNS)


def totals_per_filter(
    filters: DataFrame, strikes: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute totals for every saved filter in a single pass over the strikes.

    To avoid joining strikes to filters, strikes are pre-aggregated into time slices split at every filter bound.
    Each filter then combines the full blocks within its range and the matching slices of its two boundary blocks.
    """
    slices = stage(_aggregate_per_slice(filters, strikes, states))
    blocks = slices.groupBy("scope", "block").agg(*merged_tallies())

    # A null scope means all states.
    state_names = F.col("state_names")
    start = F.col("first")
    end = F.col("last")
    scopes = F.when(
        F.size(state_names) > 0, F.array_distinct(F.array_compact(state_names))
    ).otherwise(F.array(F.lit(None)))
    filter_ranges = filters.select(
        "filter_id",
        F.explode(scopes).alias("scope"),
        F.coalesce(F.unix_micros("start_time"), F.lit(-_MAX_MICROS)).alias("first"),
        F.coalesce(F.unix_micros("end_time"), F.lit(_MAX_MICROS)).alias("last"),
    )
    boundary_blocks = filter_ranges.withColumn(
        "block",
        F.explode(F.array_distinct(F.array(_time_block(start), _time_block(end)))),
    )
    boundary_slices = null_safe_join(
        boundary_blocks, slices, ["scope", "block"]
    ).filter(F.col("slice").between(start, end))
    interior_blocks = null_safe_join(filter_ranges, blocks, ["scope"]).filter(
        (F.col("block") > _time_block(start)) & (F.col("block") < _time_block(end))
    )

    partial_totals = boundary_slices.select("filter_id", *MEASURES).unionByName(
        interior_blocks.select("filter_id", *MEASURES)
    )
    return (
        partial_totals.unionByName(
            filters.select("filter_id"), allowMissingColumns=True
        )
        .groupBy("filter_id")
        .agg(*merged_tallies())
        .select(
            "filter_id", "total_strikes", "high_count", avg_radiance(), "max_radiance"
        )
    )


def _time_block(epoch_micros: Column) -> Column:
    return F.shiftright(epoch_micros, _BLOCK_BITS)


def _step_start(epoch_micros: Column) -> Column:
    return F.shiftleft(F.shiftright(epoch_micros, _STEP_BITS), _STEP_BITS)


def _aggregate_per_slice(
    filters: DataFrame, strikes: DataFrame, states: DataFrame
) -> DataFrame:
    """Aggregate strikes by ``scope`` and ``slice``, where slices are time steps split at any filter bounds."""
    bounds = F.array(
        F.unix_micros("start_time"), F.try_add(F.unix_micros("end_time"), F.lit(1))
    )
    split_point, bound = F.col("cut"), F.col("bound")
    split_points = (
        filters.select(F.explode(F.array_compact(bounds)).alias("bound"))
        .select(
            _step_start(bound).alias("step"),
            F.explode(F.array(_step_start(bound), bound)).alias("cut"),
        )
        .distinct()
    )
    intervals = stage(
        split_points.withColumn(
            "next_cut",
            F.lead(split_point, 1, _MAX_MICROS).over(
                Window.partitionBy("step").orderBy(split_point)
            ),
        )
    )

    strike_micros = F.unix_micros("strike_time")
    in_interval = (strike_micros >= split_point) & (strike_micros < F.col("next_cut"))
    bucketed_strikes = join_lookup(
        strikes.withColumn("step", _step_start(strike_micros)),
        intervals,
        ["step"],
        "left",
        condition=in_interval,
    )
    return (
        aggregate_by_state(
            bucketed_strikes, states, slice=F.coalesce(split_point, "step")
        )
        .withColumn("scope", F.explode(F.array("state_name", F.lit(None))))
        .groupBy("scope", _time_block(F.col("slice")).alias("block"), "slice")
        .agg(*merged_tallies())
    )
