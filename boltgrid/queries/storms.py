"""Queries that cluster strokes into flashes and strikes into storms."""

from pyspark.sql import DataFrame, SparkSession

from boltgrid.analytics.flashes import find_flashes, stroke_counts
from boltgrid.analytics.storms import find_storms, detect_lightning_jumps, track_storms
from boltgrid.sources.dataset import read_input


def flash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per flash: a connected component of strokes linked within 0.5 seconds and 0.05 degrees."""
    return find_flashes(read_input(spark, data_dir, "strikes"))


def flash_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flashes by year and stroke count. A shift toward single-stroke flashes suggests detector degradation."""
    return stroke_counts(find_flashes(read_input(spark, data_dir, "strikes")))


def storm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per storm: a connected component of adjacent 10-minute by 0.1-degree grid cells."""
    return find_storms(read_input(spark, data_dir, "strikes"))


def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each storm's centroid and strike rate per 10-minute window."""
    return track_storms(read_input(spark, data_dir, "strikes"))


def lightning_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a storm's strike rate relative to the preceding hour, an indicator of severe weather."""
    return detect_lightning_jumps(track_storms(read_input(spark, data_dir, "strikes")))
