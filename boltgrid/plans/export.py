"""CSV export of strikes in a format that the ingest job and GIS tools can reload losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.domain import CSV_COLUMNS
from boltgrid.functions.parsing import format_point, format_timestamp
from boltgrid.sources.csv_dialect import READ_OPTIONS, WRITE_OPTIONS
from boltgrid.sources.files import SharedPath
from boltgrid.sources.outputs import OutputFolder

_EXPORT_DIR_NAME = "strike_export"
_COLUMNS = (*CSV_COLUMNS, "point_text")


def export_csv(strikes: DataFrame, path: str) -> str:
    """Write a CSV export under ``path`` and return its directory. The previous export moves to ``<path>.history``."""
    formatted = strikes.withColumns(
        {
            "timestamp": format_timestamp(F.col("strike_time")),
            "point_text": format_point(F.col("longitude"), F.col("latitude")),
        }
    )
    output = OutputFolder(strikes.sparkSession, path)
    formatted.select(*(F.col(name).cast("string") for name in _COLUMNS)).write.options(
        **WRITE_OPTIONS
    ).csv(str(output.drafts / _EXPORT_DIR_NAME))
    output.publish(_EXPORT_DIR_NAME)
    return str(output.path / _EXPORT_DIR_NAME)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export under ``path`` with all columns as strings."""
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in _COLUMNS)
    ).options(**READ_OPTIONS)
    return reader.csv(str(SharedPath(spark, path) / _EXPORT_DIR_NAME)).fillna("")
