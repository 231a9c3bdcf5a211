"""Read boundary features from GeoJSON files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.operators.sequences import with_row_numbers
from boltgrid.sources.scratch import stage

_ATTRIBUTES = ("state_name", "state_code", "region")


def read_features(
    spark: SparkSession, path: str, property_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Read FeatureCollection files as unvalidated features, numbered by file path and position.

    ``property_mapping`` maps ``state_name``, ``state_code`` or ``region`` to its GeoJSON property if the names differ.
    Geometries are kept as strings, so a malformed one affects only its own feature.
    """
    schema = "features array<struct<properties:map<string,string>,geometry:string>>"
    raw_df = (
        spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(path)
    )
    features_df = stage(
        raw_df.select(
            "_metadata.file_path", F.posexplode("features").alias("position", "feature")
        )
    )
    property_keys = {
        name: (property_mapping or {}).get(name, name) for name in _ATTRIBUTES
    }
    return with_row_numbers(
        features_df, ["file_path", "position"], "feature_no"
    ).select(
        "feature_no",
        *(
            F.try_element_at("feature.properties", F.lit(key)).alias(name)
            for name, key in property_keys.items()
        ),
        F.col("feature.geometry").alias("geojson"),
    )
