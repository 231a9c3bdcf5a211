"""Validation of raw feed rows, splitting them into typed strikes and rejected rows with error messages."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import (
    COORDINATE_TYPE,
    COVERAGE,
    ERRORS_COLUMN,
    FEED_FIELDS,
    FLASH_TYPES,
    QUALITY_FLAGS,
    RADIANCE_OVERFLOW,
    RADIANCE_TYPE,
    Area,
)
from boltgrid.functions.geometry import make_point
from boltgrid.functions.measures import intensity_category
from boltgrid.functions.parsing import (
    parse_integer,
    parse_number,
    parse_timestamp,
    strip,
)
from boltgrid.functions.sharing import built_once
from boltgrid.operators.joins import with_column_computed_once

# Columns added by validate_rows.
CHECK_COLUMNS = ("parsed", "failed_rules")

_PARSERS = {
    "event_id": parse_integer,
    "latitude": parse_number,
    "longitude": parse_number,
    "strike_time": parse_timestamp,
    "radiance": parse_number,
    "flash_type": lambda text: F.upper(strip(text)),
    "quality_flag": strip,
}


class MissingColumnsError(ValueError):
    """Raised before any write when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise :class:`MissingColumnsError` if any of ``columns`` is missing. Matching is case-sensitive."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")


@dataclass(frozen=True)
class _Rule:
    """A row validation rule. If ``stops`` is set, its failure suppresses the failures of all later rules."""

    reason: str
    failed: Column
    message: Column
    stops: bool = False


@built_once
def _rules(area: Area) -> Sequence[_Rule]:
    """Return the validation rules in reporting order, with the messages that data providers see in reject files."""
    event_id, latitude, longitude, strike_time, radiance, flash_type, quality_flag = (
        F.col(f"parsed.{name}") for name in FEED_FIELDS
    )

    def build_range_rule(axis: str, value: Column, low: float, high: float) -> _Rule:
        message = F.concat(
            F.lit(f"{axis} "),
            _format_number(value),
            F.lit(f" outside {area.name} bounds"),
        )
        return _Rule(f"{axis}_range", ~value.between(low, high), message)

    def build_enum_rule(field: str, value: Column, allowed: Iterable) -> _Rule:
        return _Rule(
            f"bad_{field}",
            ~value.isin(*map(str, allowed)),
            F.concat(F.lit(f"invalid {field}: "), value),
        )

    invalid_radiance = (
        radiance.isNull() | F.isnan(radiance) | (radiance >= RADIANCE_OVERFLOW)
    )
    return [
        _Rule(
            "bad_position",
            latitude.isNull() | longitude.isNull(),
            F.lit("invalid lat/lon"),
            stops=True,
        ),
        build_range_rule("latitude", latitude, area.min_latitude, area.max_latitude),
        build_range_rule(
            "longitude", longitude, area.min_longitude, area.max_longitude
        ),
        _Rule("bad_event_id", event_id.isNull(), F.lit("invalid event_id"), stops=True),
        _Rule("bad_radiance", invalid_radiance, F.lit("invalid radiance"), stops=True),
        _Rule("negative_radiance", radiance < 0, F.lit("radiance cannot be negative")),
        build_enum_rule("flash_type", flash_type, FLASH_TYPES),
        build_enum_rule("quality_flag", quality_flag, QUALITY_FLAGS),
        _Rule("bad_timestamp", strike_time.isNull(), F.lit("invalid timestamp format")),
    ]


def _format_number(value: Column) -> Column:
    return (
        F.when(F.isnan(value), "nan")
        .when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .otherwise(value.cast("string"))
    )


@built_once
def _parsed_fields() -> Column:
    return F.struct(
        *(parse(F.col(name)).alias(name) for name, parse in _PARSERS.items())
    )


@built_once
def _failed_rules(area: Area) -> Column:
    return sum(
        F.when(rule.failed, 1 << position).otherwise(0)
        for position, rule in enumerate(_rules(area))
    )


def _reported_failures(area: Area) -> Iterator[tuple[_Rule, Column]]:
    """Yield each rule with a predicate that is true when it failed and no earlier ``stops`` rule did."""
    stop_mask = 0
    for position, rule in enumerate(_rules(area)):
        bit = 1 << position
        yield rule, F.col("failed_rules").bitwiseAND(stop_mask | bit) == bit
        if rule.stops:
            stop_mask |= bit


def with_parsed_fields(raw: DataFrame) -> DataFrame:
    """Parse the seven feed fields into the struct column ``parsed``, without range checks."""
    require_columns(raw, FEED_FIELDS)
    return with_column_computed_once(raw, "parsed", _parsed_fields())


def validate_rows(raw: DataFrame, area: Area = COVERAGE) -> DataFrame:
    """Add the ``parsed`` struct and the ``failed_rules`` bitmask (one bit per rule). Requires no shuffle."""
    return with_parsed_fields(raw).withColumn("failed_rules", _failed_rules(area))


def clear_valid_raw_fields(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Null out the raw columns of valid rows, except ``keep_cols``. Only rejected rows need them after parsing."""
    raw_cols = (
        name for name in validated.columns if name not in (*keep_cols, *CHECK_COLUMNS)
    )
    return validated.withColumns(
        {name: F.when(~is_valid(), validated[f"`{name}`"]) for name in raw_cols}
    )


def is_valid() -> Column:
    """Return a predicate that is true for rows that passed every validation rule."""
    return F.col("failed_rules") == 0


def valid_strikes(validated: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the valid rows as typed strikes, with ``keep_cols`` as the leading columns.

    Numeric columns are rounded to their storage scale, while ``geom`` keeps the original coordinate precision.
    """
    parsed = F.col("parsed")
    radiance = parsed.radiance.try_cast(RADIANCE_TYPE)
    return validated.filter(is_valid()).select(
        *keep_cols,
        parsed.event_id.alias("event_id"),
        parsed.latitude.try_cast(COORDINATE_TYPE).alias("latitude"),
        parsed.longitude.try_cast(COORDINATE_TYPE).alias("longitude"),
        parsed.strike_time.alias("strike_time"),
        radiance.alias("radiance"),
        parsed.flash_type.alias("flash_type"),
        intensity_category(radiance).alias("intensity_category"),
        parsed.quality_flag.try_cast("smallint").alias("quality_flag"),
        make_point(parsed.longitude, parsed.latitude).alias("geom"),
    )


def rejected_rows(validated: DataFrame, area: Area = COVERAGE) -> DataFrame:
    """Return the invalid rows with their raw values and a trailing column of error messages."""
    errors = F.concat_ws(
        "; ",
        *(
            F.when(is_reported, rule.message)
            for rule, is_reported in _reported_failures(area)
        ),
    )
    return (
        validated.filter(~is_valid())
        .withColumn(ERRORS_COLUMN, errors)
        .drop(*CHECK_COLUMNS)
    )


def rule_failures_per_file(validated: DataFrame) -> DataFrame:
    """Return the failure count, first failing row id and failure rate per ``file_name`` and reason."""
    outcomes = validated.groupBy("file_name", "failed_rules").agg(
        F.count("*").alias("rows"), F.min("row_id").alias("first_row_id")
    )
    # A file has at most one outcome per combination of rules, so the list stays small regardless of file size.
    file_stats = outcomes.groupBy("file_name").agg(
        F.sum("rows").alias("file_rows"),
        F.collect_list(F.struct("failed_rules", "rows", "first_row_id")).alias(
            "outcomes"
        ),
    )
    reasons = F.array(
        *(
            F.when(is_reported, rule.reason)
            for rule, is_reported in _reported_failures(COVERAGE)
        )
    )
    return (
        file_stats.select("file_name", "file_rows", F.inline("outcomes"))
        .withColumn("reason", F.explode(reasons))
        .filter(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(
            F.sum("rows").alias("failed_rows"),
            F.min("first_row_id").alias("first_row_id"),
            (F.sum("rows") / F.max("file_rows")).alias("file_share"),
        )
    )
