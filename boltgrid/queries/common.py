"""Shared setup helpers and output columns for queries."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from boltgrid.functions.measures import CATEGORY_COUNTS
from boltgrid.operators.views import DAILY_KEYS
from boltgrid.plans.load import import_tables
from boltgrid.sources.dataset import read_input
from boltgrid.sources.scratch import create_scratch_folder
from boltgrid.sources.store import Store

OBSERVATION_COLUMNS = (
    "event_id",
    "latitude",
    "longitude",
    "strike_time",
    "radiance",
    "flash_type",
)
CLASSIFIED_OBSERVATION_COLUMNS = (
    *OBSERVATION_COLUMNS,
    "intensity_category",
    "quality_flag",
)
DAILY_REPORT_COLUMNS = (
    *DAILY_KEYS,
    "total_strikes",
    "avg_radiance",
    "max_radiance",
    *CATEGORY_COUNTS,
)

# Bounding box of the default map viewport: (west, south, east, north).
VIEWPORT = (87.5, 23.5, 88.5, 24.5)


def position() -> list[Column]:
    """Flatten a strike's point geometry into ``x`` and ``y`` columns."""
    return [F.col("geom.x").alias("x"), F.col("geom.y").alias("y")]


def event_location_columns() -> list[Column | str]:
    """Return the event ID, timestamp and coordinate columns."""
    return ["event_id", "strike_time", *position()]


def output_path(spark: SparkSession, name: str) -> str:
    """Return a path for an export or rejected rows, inside a new scratch directory that can also hold their history."""
    return f"{create_scratch_folder(spark, name)}/{name}"


def create_scratch_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a temporary store with copies of the given input tables (``strikes`` or ``states``)."""
    store = Store.temporary(spark)
    import_tables(
        store, **{name: read_input(spark, data_dir, name) for name in table_names}
    )
    return store
