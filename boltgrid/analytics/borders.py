"""State boundary reports: assignment coverage, mismatches, overlaps and the impact of boundary updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import BORDER_TOLERANCE
from boltgrid.functions.geometry import is_valid_point
from boltgrid.operators.assignment import assign_states, clear_states
from boltgrid.operators.boundaries import validate_features, is_usable
from boltgrid.operators.filters import assigned
from boltgrid.operators.joins import with_column_computed_once
from boltgrid.operators.nearest import with_nearest_border
from boltgrid.operators.polygon_index import PolygonIndex
from boltgrid.sources.scratch import stage


def assignment_coverage_by_pass(
    strikes: DataFrame, states: DataFrame, tolerance: float = BORDER_TOLERANCE
) -> DataFrame:
    """Return one row with the match count per pass and the overall match rate, ignoring existing assignments."""
    matched = assign_states(clear_states(strikes), PolygonIndex(states, tolerance))
    counts = matched.agg(
        F.count("*").alias("total_strikes"),
        *(
            F.count_if(F.col("match_pass") == name).alias(f"{name}_count")
            for name in ("inside", "near")
        ),
    )
    total = F.col("total_strikes")
    matched_count = F.col("inside_count") + F.col("near_count")
    return counts.withColumns(
        {
            "matched_count": matched_count,
            "unmatched_count": total - matched_count,
            "matched_share": F.try_divide(matched_count, total),
        }
    )


def audit_assignments(
    strikes: DataFrame, states: DataFrame, tolerance: float = BORDER_TOLERANCE
) -> DataFrame:
    """Count each state's assigned strikes that lack a valid point, match it, match only another state, or match none."""
    index = PolygonIndex(states, tolerance)
    state_id = F.col("state_id")
    statuses = ("no_point", "confirmed", "elsewhere", "nowhere")
    no_point, confirmed, elsewhere, nowhere = statuses
    # Most strikes lie inside their assigned state and can skip the distance calculation.
    matching_state_ids = F.when(
        F.array_contains(index.holders(), state_id), F.array(state_id)
    ).otherwise(index.reachers())
    status = (
        F.when(~is_valid_point(F.col("geom")), no_point)
        .when(F.array_contains("fitting", state_id), confirmed)
        .when(F.size("fitting") > 0, elsewhere)
        .otherwise(nowhere)
    )
    counts = (
        index.attach(assigned(strikes))
        .withColumn("fitting", matching_state_ids)
        .withColumn("verdict", status)
        .groupBy("state_id")
        .agg(
            F.count("*").alias("total_strikes"),
            *(F.count_if(F.col("verdict") == name).alias(name) for name in statuses),
        )
    )
    return (
        states.select("state_id", "state_name")
        .join(counts, "state_id", "left")
        .fillna(0)
    )


def border_overlap_counts(
    strikes: DataFrame, states: DataFrame, tolerance: float = BORDER_TOLERANCE
) -> DataFrame:
    """For each pair of states, count the strikes within tolerance of both and those strictly inside both.

    Strikes are pre-aggregated by their set of matching states, so pairs are generated per set rather than per strike.
    """
    index = PolygonIndex(states, tolerance)
    state_matches = F.struct(
        F.sort_array(index.reachers()).alias("reachers"),
        F.sort_array(index.holders()).alias("holders"),
    )
    overlap_counts = (
        with_column_computed_once(index.attach(strikes), "claim", state_matches)
        .filter(F.size("claim.reachers") > 1)
        .groupBy("claim.reachers", "claim.holders")
        .count()
    )
    low_id = F.col("low_state_id")
    high_id = F.col("high_state_id")
    inside_both = F.array_contains("holders", low_id) & F.array_contains(
        "holders", high_id
    )
    return (
        overlap_counts.withColumn("low_state_id", F.explode("reachers"))
        .withColumn(
            "high_state_id",
            F.explode(F.filter("reachers", lambda state_id: state_id > low_id)),
        )
        .groupBy(low_id, high_id)
        .agg(
            F.sum("count").alias("reached_by_both"),
            F.sum(F.when(inside_both, F.col("count")).otherwise(0)).alias(
                "held_by_both"
            ),
        )
    )


def boundary_update_impact(
    strikes: DataFrame, states: DataFrame, features: DataFrame
) -> DataFrame:
    """Count strikes by current containing state and new containing feature, flagging state code changes."""
    usable_features = stage(validate_features(features).drop("geojson")).filter(
        is_usable()
    )
    old_index = PolygonIndex(states)
    new_index = PolygonIndex(usable_features, id_column="feature_no")
    old_assignments = old_index.attach(strikes).select(
        "geom", old_index.holder().alias("old_state_id")
    )
    counts = (
        new_index.attach(old_assignments)
        .groupBy("old_state_id", new_index.holder().alias("new_feature_no"))
        .count()
    )
    old_codes = states.select(
        F.col("state_id").alias("old_state_id"), F.col("state_code").alias("old_code")
    )
    new_codes = usable_features.select(
        F.col("feature_no").alias("new_feature_no"),
        F.col("state_code").alias("new_code"),
    )
    return (
        counts.join(old_codes, "old_state_id", "left")
        .join(new_codes, "new_feature_no", "left")
        .select(
            "old_state_id",
            "new_feature_no",
            "old_code",
            "new_code",
            (~F.col("old_code").eqNullSafe(F.col("new_code"))).alias("moved"),
            F.col("count").alias("total_strikes"),
        )
    )


def offshore_distances(
    strikes: DataFrame, states: DataFrame, tolerance: float = BORDER_TOLERANCE
) -> DataFrame:
    """Return geolocated strikes beyond the tolerance of every state, with ``nearest_state_id`` and ``distance_deg``."""
    index = PolygonIndex(states)
    outside = index.attach(strikes).filter(index.holder().isNull()).drop("_cell")
    nearest = F.col("nearest")
    return (
        with_nearest_border(outside, states)
        .filter(nearest.isNull() | (nearest.distance > tolerance))
        .withColumns(
            {"nearest_state_id": nearest.shape_id, "distance_deg": nearest.distance}
        )
        .drop("nearest")
    )
