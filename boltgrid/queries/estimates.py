"""Approximate queries that trade a documented error for speed or size: sketches, previews, samples and contours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.analytics import maps
from boltgrid.analytics.contours import density_zones
from boltgrid.analytics.radiance import approx_percentiles
from boltgrid.analytics.sampling import sample_per_cell
from boltgrid.operators.assignment import assign_states_approx
from boltgrid.operators.id_filter import build_bloom_filter, probe_bloom_filter
from boltgrid.operators.validation import validate_rows, valid_strikes
from boltgrid.queries.common import event_location_columns
from boltgrid.sources.dataset import read_input, read_inputs
from boltgrid.sources.store import Store


def approx_radiance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six radiance quantiles per state, with a relative rank error of at most 0.001."""
    return approx_percentiles(
        *read_inputs(spark, data_dir, "strikes", "states"),
        percents=[5, 25, 50, 75, 95, 99]
    )


def approx_struck_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sketches of struck cells per state and year, then estimate yearly and overall distinct counts from them."""
    sketches = maps.struck_cell_sketches(
        *read_inputs(spark, data_dir, "strikes", "states")
    )
    return maps.estimate_struck_cells(
        Store.temporary(spark).publish("struck_cell_sketches", sketches)
    )


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter-degree cells that account for at least 0.2% of all strikes."""
    heavy_hitters = maps.busiest_cells(
        read_input(spark, data_dir, "strikes"), least_share=0.002
    )
    return heavy_hitters.withColumnRenamed("total_strikes", "estimated_strikes")


def approx_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of existing event IDs and probe it with the feed's valid IDs, without an exact lookup."""
    feed, strikes = read_inputs(spark, data_dir, "strike_feed", "strikes")
    bloom_filter = Store.temporary(spark).publish(
        "id_filter", build_bloom_filter(strikes)
    )
    incoming_ids = (
        valid_strikes(validate_rows(feed))
        .groupBy("event_id")
        .agg(F.count("*").alias("feed_rows"))
    )
    return probe_bloom_filter(incoming_ids, bloom_filter)


def approx_state_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an approximate state to each strike. Errors can only occur within 0.05 degrees of a border."""
    return assign_states_approx(
        *read_inputs(spark, data_dir, "strikes", "states")
    ).select(*event_location_columns(), "state_id")


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 strikes per one-degree cell, with sample weights, for the scatter map."""
    return sample_per_cell(read_input(spark, data_dir, "strikes"), per_cell=20)


def density_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GeoJSON contour polygons at 1, 2, 4, 8 and 16 times the mean smoothed strike density."""
    return density_zones(read_input(spark, data_dir, "strikes"))
