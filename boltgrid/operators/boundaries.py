"""Convert source boundary features to states and upsert new boundary versions into existing states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.geojson import shape_from_geojson
from boltgrid.functions.geometry import make_point, vertex_count
from boltgrid.operators.sequences import with_row_numbers

_ATTRIBUTES = ("state_name", "region", "geom")


def validate_features(features: DataFrame) -> DataFrame:
    """Add each feature's parsed ``geom`` and its ``status``: ``no_name``, ``bad_geometry`` or ``loaded``.

    A feature with no geometry is valid and becomes a state with a null ``geom``.
    """
    status = (
        F.when(F.col("state_name").isNull(), "no_name")
        .when(F.col("geojson").isNotNull() & F.col("geom").isNull(), "bad_geometry")
        .otherwise("loaded")
    )
    return features.withColumn("geom", shape_from_geojson(F.col("geojson"))).withColumn(
        "status", status
    )


def is_usable() -> Column:
    """Return whether a feature passed validation and can be loaded as a state."""
    return F.col("status") == "loaded"


def with_serial_ids(features: DataFrame, offset: int = 0) -> DataFrame:
    """Add consecutive ``state_id`` values in ``feature_no`` order."""
    return with_row_numbers(features, ["feature_no"], "state_id", offset)


def merge_boundary_features(states: DataFrame, validated: DataFrame) -> DataFrame:
    """Upsert validated features by ``state_code`` and return all states with their ``feature_no`` and ``action``.

    Features are deduplicated to the last valid one per code. Matched states keep their ids so that foreign keys
    in strikes stay valid. New codes get the next sequential ids, and no states are deleted.
    """
    feature_struct = F.struct("feature_no", *_ATTRIBUTES)
    latest_features = (
        validated.filter(is_usable() & F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(F.max_by(feature_struct, "feature_no").alias("offered"))
    )
    incoming = F.col("offered")
    is_unchanged = (
        (incoming.state_name == F.col("state_name"))
        & incoming.region.eqNullSafe(F.col("region"))
        & incoming.geom.eqNullSafe(
            F.when(vertex_count(F.col("geom")) > 0, F.col("geom"))
        )
    )
    existing = states.join(latest_features, "state_code", "left").select(
        "state_id",
        "state_code",
        *(
            F.when(incoming.isNull(), F.col(name)).otherwise(incoming[name]).alias(name)
            for name in _ATTRIBUTES
        ),
        incoming.feature_no.alias("feature_no"),
        F.when(incoming.isNull(), "kept")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
        .alias("action"),
    )
    unmatched = latest_features.join(states, "state_code", "left_anti").select(
        "state_code", "offered.*"
    )
    max_id = states.agg(F.max("state_id")).first()[0]
    return existing.unionByName(
        with_serial_ids(unmatched, max_id or 0).withColumn("action", F.lit("inserted"))
    )


def compare_state_ids(old: DataFrame, new: DataFrame, strikes: DataFrame) -> DataFrame:
    """Return old and new names, ``change`` and ``total_strikes`` for each id in either state table or the strikes.

    A state is the ``same`` if its code matches (or name, if it has no code). Other changes set ``blocks`` on ids in use.
    """

    def select_labels(states: DataFrame, prefix: str) -> DataFrame:
        return states.select(
            "state_id",
            F.col("state_name").alias(f"{prefix}_name"),
            F.col("state_code").alias(f"{prefix}_code"),
        )

    old_name, new_name, old_code, total = map(
        F.col, ("old_name", "new_name", "old_code", "total_strikes")
    )
    change = (
        F.when(
            old_name.isNull(), F.when(new_name.isNull(), "orphan").otherwise("added")
        )
        .when(new_name.isNull(), "dropped")
        .when(
            old_code.eqNullSafe(F.col("new_code"))
            & (old_code.isNotNull() | (old_name == new_name)),
            "same",
        )
        .otherwise("reused")
    )
    counts = (
        strikes.filter(F.col("state_id").isNotNull())
        .groupBy("state_id")
        .agg(F.count("*").alias("total_strikes"))
    )
    joined = (
        select_labels(old, "old")
        .join(select_labels(new, "new"), "state_id", "full")
        .join(counts, "state_id", "full")
    )
    is_blocking = (total > 0) & (change != "same")
    return joined.fillna(0, ["total_strikes"]).select(
        "state_id",
        old_name,
        new_name,
        change.alias("change"),
        total,
        is_blocking.alias("blocks"),
    )


def shapes_from_vertices(vertices: DataFrame, id_column: str = "state_id") -> DataFrame:
    """Assemble ``geom`` per id from rows of ``polygon_no``, ``ring_no``, ``vertex_no``, ``x`` and ``y``."""
    parts = vertices.withColumn("geom", make_point(F.col("x"), F.col("y")))
    keys = [id_column, "polygon_no", "ring_no", "vertex_no"]
    while len(keys) > 1:
        sort_key = keys.pop()
        parts = parts.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct(sort_key, "geom"))).geom.alias("geom")
        )
    return parts
