"""Read input tables stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from boltgrid.domain import (
    COORDINATE_TYPE,
    FEED_FIELDS,
    POINT_TYPE,
    RADIANCE_TYPE,
    SHAPE_TYPE,
)

# Explicit schemas avoid a schema inference job per read and fail on type mismatches instead of allowing schema drift.
INPUT_SCHEMAS = {
    "strikes": (
        f"event_id bigint, latitude {COORDINATE_TYPE}, longitude {COORDINATE_TYPE}, strike_time timestamp, "
        f"radiance {RADIANCE_TYPE}, flash_type string, quality_flag smallint, geom {POINT_TYPE}, "
        "state_id bigint, created_at timestamp"
    ),
    "states": f"state_id bigint, state_name string, state_code string, region string, geom {SHAPE_TYPE}",
    "strike_feed": (
        "row_id bigint, file_name string, received_at timestamp, "
        + ", ".join(f"{name} string" for name in (*FEED_FIELDS, "remark"))
    ),
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "strike_backfill": (
        "row_id bigint, event_id bigint, latitude double, longitude double, strike_time timestamp, "
        "radiance double, flash_type string, quality_flag int, point_text string, state_id bigint"
    ),
    "boundary_features": "feature_no bigint, state_name string, state_code string, region string, geojson string",
    "watch_sites": "site_id bigint, site_name string, x double, y double, radius_deg double",
    "map_filters": "filter_id bigint, state_names array<string>, start_time timestamp, end_time timestamp",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the input tables."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]
