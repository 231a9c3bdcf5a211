"""Assign states to strikes. Functions neither add nor drop input rows unless documented otherwise."""

import math
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import BORDER_TOLERANCE
from boltgrid.functions.geometry import snap_to_zero
from boltgrid.functions.grid import cell_of_point
from boltgrid.operators.filters import filter_unassigned
from boltgrid.operators.joins import join_lookup, with_column_computed_once
from boltgrid.operators.polygon_index import PolygonIndex
from boltgrid.sources.scratch import stage


class Mode(StrEnum):
    """Strategy that selects the state matching passes and their order."""

    FILL = "fill"
    OVERWRITE = "overwrite"
    TWO_PASS = "two-pass"


# "stored" is the row's current state, "inside" a point-in-polygon match, and "near" a match within the tolerance.
_PASSES = {
    Mode.FILL: ("stored", "inside"),
    Mode.OVERWRITE: ("inside", "stored"),
    Mode.TWO_PASS: ("stored", "inside", "near"),
}


def index_states(
    states: DataFrame, mode: Mode = Mode.TWO_PASS, tolerance: float = BORDER_TOLERANCE
) -> PolygonIndex:
    """Build the spatial index that :func:`assign_states` needs for the given mode."""
    return PolygonIndex(states, tolerance if "near" in _PASSES[mode] else 0.0)


def assign_states(
    strikes: DataFrame, index: PolygonIndex, mode: Mode = Mode.TWO_PASS
) -> DataFrame:
    """Set ``state_id`` from the mode's first matching pass.

    Adds ``old_state_id`` and ``match_pass``, which holds the name of that pass or ``none``.
    """
    if "state_id" not in strikes.columns:
        strikes = clear_states(strikes)
    sources = {
        "stored": F.col("state_id"),
        "inside": index.holder(),
        "near": index.nearest_ring().shape_id,
    }
    df = index.attach(strikes)
    matches: dict[str, Column] = {}
    for name in _PASSES[mode]:
        is_unmatched = (
            F.coalesce(*matches.values()).isNull() if matches else F.lit(True)
        )
        df = df.withColumn(f"_{name}", F.when(is_unmatched, sources[name]))
        matches[name] = F.col(f"_{name}")
    match_pass = F.coalesce(
        *(F.when(state.isNotNull(), name) for name, state in matches.items()),
        F.lit("none"),
    )
    return df.withColumns(
        {
            "old_state_id": F.col("state_id"),
            "state_id": F.coalesce(*matches.values()),
            "match_pass": match_pass,
        }
    ).drop("_cell", *(f"_{name}" for name in matches))


def reassign_states(
    strikes: DataFrame, old_index: PolygonIndex, new_index: PolygonIndex
) -> DataFrame:
    """Update ``state_id`` where the match differs between two boundary versions, even if the new match is null.

    Adds ``old_state_id`` and ``reassigned``. All other strikes keep their stored state.
    """
    df = strikes.withColumn("old_state_id", F.col("state_id"))
    for name, index in (("_old_match", old_index), ("_new_match", new_index)):
        match = F.coalesce(index.holder(), index.nearest_ring().shape_id)
        df = index.attach(df).withColumn(name, match).drop("_cell")
    reassigned = ~F.col("_old_match").eqNullSafe(F.col("_new_match"))
    state_id = F.when(reassigned, F.col("_new_match")).otherwise(F.col("state_id"))
    return df.withColumns({"state_id": state_id, "reassigned": reassigned}).drop(
        "_old_match", "_new_match"
    )


def clear_states(strikes: DataFrame) -> DataFrame:
    """Set every ``state_id`` to null."""
    return strikes.withColumn("state_id", F.lit(None).cast("bigint"))


def assign_near_border_strikes(strikes: DataFrame, index: PolygonIndex) -> DataFrame:
    """Return only unassigned strikes within the tolerance of a state, with the nearest state and ``distance_deg``."""
    unassigned = with_column_computed_once(
        index.attach(filter_unassigned(strikes)), "_nearest", index.nearest_reacher()
    )
    nearest = F.col("_nearest")
    return (
        unassigned.filter(nearest.isNotNull())
        .withColumns(
            {
                "state_id": nearest.shape_id,
                "distance_deg": snap_to_zero(nearest.distance),
            }
        )
        .drop("_cell", "_nearest")
    )


def assign_states_approx(
    strikes: DataFrame, states: DataFrame, tolerance: float = BORDER_TOLERANCE
) -> DataFrame:
    """Set ``state_id`` with one raster lookup per strike, ignoring stored ids.

    Each strike gets the state at its cell's centre, which is at most ``tolerance`` away, so only
    strikes within that distance of a border can be misassigned.
    """
    cell_size = 2.0 ** math.floor(math.log2(tolerance * math.sqrt(2)))
    index = PolygonIndex(states, cell_size=cell_size)
    raster = stage(
        index.cell_centres().select("_cell_key", index.holder().alias("state_id"))
    )
    keyed = strikes.drop("state_id").withColumn(
        "_cell_key", cell_of_point(F.col("geom"), cell_size)
    )
    return join_lookup(keyed, raster, ["_cell_key"], "left").drop("_cell_key")
