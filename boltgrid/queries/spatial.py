"""Spatial queries for boundaries, state assignment and proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.analytics import borders
from boltgrid.analytics.sites import exposure
from boltgrid.analytics.summaries import strike_density
from boltgrid.domain import GROUND_FLASH
from boltgrid.functions.geometry import (
    BOX_FIELDS,
    bounding_box,
    hole_count,
    vertex_count,
)
from boltgrid.operators.assignment import Mode, index_states, assign_near_border_strikes
from boltgrid.operators.filters import filter_by_flash_types, filter_by_distance
from boltgrid.operators.nearest import nearest_strikes
from boltgrid.operators.proximity import join_state_boxes
from boltgrid.plans.boundaries import REJECTED_FEATURES, load_states, upsert_states
from boltgrid.plans.enrich import enrich_states, undo_enrichment
from boltgrid.plans.migrate import upgrade
from boltgrid.queries.common import (
    DAILY_REPORT_COLUMNS,
    event_location_columns,
    create_scratch_store,
)
from boltgrid.sources.dataset import read_input, read_inputs
from boltgrid.sources.store import Store
from boltgrid.tables import DAILY_SUMMARY

_STATE_LABELS = ("state_name", "state_code", "region")


def load_state_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming boundary features as states and report each feature's load status and geometry statistics."""
    store = Store.temporary(spark)
    geom = F.col("geom")
    loaded_states = load_states(
        store, read_input(spark, data_dir, "boundary_features")
    ).withColumn("status", F.lit("loaded"))
    return loaded_states.unionByName(
        store.read(REJECTED_FEATURES), allowMissingColumns=True
    ).select(
        "feature_no",
        "status",
        "state_id",
        *_STATE_LABELS,
        F.array_size(geom).alias("polygons"),
        hole_count(geom).alias("holes"),
        vertex_count(geom).alias("vertices"),
        *(bounding_box(geom)[name].alias(name) for name in BOX_FIELDS),
    )


def upsert_state_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming boundary features on ``state_code`` and report the merge action for each state."""
    merged_states = upsert_states(
        create_scratch_store(spark, data_dir, "states"),
        read_input(spark, data_dir, "boundary_features"),
    )
    return merged_states.select(
        "state_id",
        *_STATE_LABELS,
        vertex_count(F.col("geom")).alias("vertices"),
        "feature_no",
        "action",
    )


def _run_enrichment(spark: SparkSession, data_dir: str, mode: Mode) -> DataFrame:
    return enrich_states(
        create_scratch_store(spark, data_dir, "strikes", "states"), mode
    )


def enrich_states_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null state IDs with the containing state and return all stored strikes."""
    return _run_enrichment(spark, data_dir, Mode.FILL).select(
        *event_location_columns(), "old_state_id", "state_id"
    )


def enrich_states_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite state IDs with the containing state, where there is one, and return all stored strikes."""
    return _run_enrichment(spark, data_dir, Mode.OVERWRITE).select(
        *event_location_columns(), "old_state_id", "state_id"
    )


def enrich_states_two_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill state IDs by containment, then by proximity, and return all strikes with the pass that matched."""
    return _run_enrichment(spark, data_dir, Mode.TWO_PASS).select(
        *event_location_columns(), "state_id", "match_pass"
    )


def rollback_state_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear all state assignments and return the stored daily summary."""
    store = create_scratch_store(spark, data_dir, "strikes", "states")
    upgrade(store)
    undo_enrichment(store)
    return store.read(DAILY_SUMMARY).select(*DAILY_REPORT_COLUMNS)


def bbox_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each strike to every state whose bounding box covers it."""
    return join_state_boxes(*read_inputs(spark, data_dir, "strikes", "states")).select(
        *event_location_columns(), "state_id"
    )


def boundary_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest state for each unassigned strike inside a state or near its border."""
    strikes, states = read_inputs(spark, data_dir, "strikes", "states")
    return assign_near_border_strikes(strikes, index_states(states)).select(
        *event_location_columns(), "state_id", "distance_deg"
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strikes matched by each state assignment pass."""
    return borders.assignment_coverage_by_pass(
        *read_inputs(spark, data_dir, "strikes", "states")
    )


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each state's stored strike assignments against the current boundaries."""
    return borders.audit_assignments(*read_inputs(spark, data_dir, "strikes", "states"))


def contested_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of states, count the strikes that could be assigned to either."""
    return borders.border_overlap_counts(
        *read_inputs(spark, data_dir, "strikes", "states")
    )


def boundary_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the strikes that would be reassigned between states under the incoming boundaries."""
    return borders.boundary_update_impact(
        *read_inputs(spark, data_dir, "strikes", "states", "boundary_features")
    )


def nearest_state_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest state and its distance for each strike left unmatched by state assignment."""
    unmatched_strikes = borders.offshore_distances(
        *read_inputs(spark, data_dir, "strikes", "states")
    )
    return unmatched_strikes.select(
        *event_location_columns(), "nearest_state_id", "distance_deg"
    )


def state_strike_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ground strikes per unit area for each state."""
    return strike_density(*read_inputs(spark, data_dir, "strikes", "states"))


def near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all strikes within 0.5 degrees of longitude 88, latitude 24."""
    nearby_strikes = filter_by_distance(
        read_input(spark, data_dir, "strikes"), x=88.0, y=24.0, radius=0.5
    )
    return nearby_strikes.select(*event_location_columns(), "radiance", "distance_deg")


def site_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the strikes within each watch site's radius."""
    return exposure(*read_inputs(spark, data_dir, "strikes", "watch_sites"))


def site_nearest_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest ground strikes to each watch site, with no distance limit."""
    sites, strikes = read_inputs(spark, data_dir, "watch_sites", "strikes")
    nearest = nearest_strikes(
        sites, filter_by_flash_types(strikes, [GROUND_FLASH]), count=5
    )
    return nearest.select(
        "site_id", "closeness", "event_id", "strike_time", "distance_deg"
    )
