"""Data quality audits of stored data and backfill input."""

from pyspark.sql import DataFrame, SparkSession

from boltgrid.analytics import quality
from boltgrid.operators.constraints import check_constraints, list_violations
from boltgrid.sources.dataset import read_input, read_inputs


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation of the strike table's constraints in the backfill, by row and column."""
    return list_violations(
        check_constraints(*read_inputs(spark, data_dir, "strike_backfill", "states")),
        "row_id",
    )


def unique_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that would violate the unique keys of the state table, master table and daily summary."""
    return quality.find_duplicate_keys(
        *read_inputs(spark, data_dir, "strikes", "states")
    )


def latitude_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latitude range of each batch of 10,000 event ids in the backfill."""
    return quality.latitude_ranges(read_input(spark, data_dir, "strike_backfill"))


def monthly_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly profile of duplicate ids, null values, and suspect, out-of-bounds or late-arriving rows."""
    return quality.monthly_profile(read_input(spark, data_dir, "strikes"))


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in the detector's event id sequence."""
    return quality.id_gaps(read_input(spark, data_dir, "strikes"))


def detection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 longest time gaps between consecutive strikes."""
    return quality.longest_time_gaps(read_input(spark, data_dir, "strikes"), count=100)
