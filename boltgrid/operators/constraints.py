"""Constraint checks for the strike table, since Parquet does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import (
    COORDINATE_OVERFLOW,
    FLASH_TYPES,
    GOOD_QUALITY,
    QUALITY_FLAGS,
    RADIANCE_OVERFLOW,
)
from boltgrid.functions.parsing import is_point_text
from boltgrid.operators.joins import join_lookup
from boltgrid.operators.validation import require_columns

REQUIRED_COLUMNS = ("event_id", "latitude", "longitude", "strike_time")

# Default value and data type for each column that the input may omit.
_OPTIONAL_COLUMNS = {
    "radiance": (None, "double"),
    "flash_type": (None, "string"),
    "quality_flag": (GOOD_QUALITY, "int"),
    "point_text": (None, "string"),
    "state_id": (None, "bigint"),
}


def with_column_defaults(df: DataFrame) -> DataFrame:
    """Add missing optional columns with their default values. Nulls in existing columns are preserved."""
    require_columns(df, REQUIRED_COLUMNS)
    return df.withColumns(
        {
            name: F.lit(default).cast(dtype)
            for name, (default, dtype) in _OPTIONAL_COLUMNS.items()
            if name not in df.columns
        }
    )


def check_constraints(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``violations`` to typed rows, listing ``column: violation`` per invalid column, or null for valid rows."""
    known_states = states.select("state_id", F.lit(True).alias("_known_state"))
    joined = join_lookup(with_column_defaults(df), known_states, ["state_id"], "left")
    checks = {
        "event_id": _missing_violation("event_id"),
        "latitude": F.coalesce(
            _missing_violation("latitude"),
            _overflow_violation("latitude", COORDINATE_OVERFLOW),
        ),
        "longitude": F.coalesce(
            _missing_violation("longitude"),
            _overflow_violation("longitude", COORDINATE_OVERFLOW),
        ),
        "strike_time": _missing_violation("strike_time"),
        "radiance": _overflow_violation("radiance", RADIANCE_OVERFLOW),
        "flash_type": F.when(~F.col("flash_type").isin(*FLASH_TYPES), "not_allowed"),
        "quality_flag": F.when(
            ~F.col("quality_flag").isin(*QUALITY_FLAGS), "not_allowed"
        ),
        "point_text": F.when(~is_point_text(F.col("point_text")), "bad_point"),
        "state_id": F.when(
            F.col("state_id").isNotNull() & F.col("_known_state").isNull(),
            "unknown_state",
        ),
    }
    violations = F.concat_ws(
        "; ",
        *(
            F.concat(F.lit(f"{name}: "), violation)
            for name, violation in checks.items()
        ),
    )
    return joined.withColumn("violations", F.nullif(violations, F.lit(""))).drop(
        "_known_state"
    )


def list_violations(validated: DataFrame, key: str) -> DataFrame:
    """Explode ``violations`` into one row per ``key`` and invalid column, with ``column_name`` and ``violation``."""
    entries = validated.select(
        key, F.explode(F.split("violations", "; ")).alias("entry")
    )
    parts = F.split("entry", ": ")
    return entries.select(
        key, parts[0].alias("column_name"), parts[1].alias("violation")
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their row counts as ``copies``."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )


def _missing_violation(column: str) -> Column:
    return F.when(F.col(column).isNull(), "missing")


def _overflow_violation(column: str, threshold: float) -> Column:
    """Flag numeric overflow. Spark orders NaN above all numbers, so one comparison also catches NaN and infinities."""
    return F.when(F.abs(F.col(column).cast("double")) >= threshold, "not_storable")
