"""Mergeable partial aggregates (tallies) for strike reports.

Partial aggregates store a sum and a count instead of a mean, so they can be merged exactly across groups.
This lets reports aggregate before joining, and lets stored summaries incorporate late-arriving strikes. Spark
prunes the aggregates that a report does not use, along with their input columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from boltgrid.domain import (
    FLASH_TYPES,
    HIGH_RADIANCE,
    INTENSITY_CLASSES,
    MEDIUM_RADIANCE,
)
from boltgrid.functions.sharing import built_once

RADIANCE_MEASURES = ("total_strikes", "radiance_count", "radiance_sum", "max_radiance")
CATEGORY_COUNTS = tuple(
    f"{value.lower()}_count" for value in (*INTENSITY_CLASSES, *FLASH_TYPES)
)
MEASURES = (*RADIANCE_MEASURES, *CATEGORY_COUNTS)


def intensity_category(radiance: Column) -> Column:
    """Classify radiance as Low, Medium or High. Null radiance is classified as High."""
    low, medium, high = INTENSITY_CLASSES
    return (
        F.when(radiance < MEDIUM_RADIANCE, low)
        .when(radiance < HIGH_RADIANCE, medium)
        .otherwise(high)
    )


def category_counts(category: Column, values: tuple[str, ...]) -> list[Column]:
    """Return a ``<value>_count`` aggregate for each value, which is 0 if the value does not occur."""
    return [
        F.count_if(category == value).alias(f"{value.lower()}_count")
        for value in values
    ]


@built_once
def radiance_tallies() -> Sequence[Column]:
    """Return aggregates for the strike count and the count, sum and maximum of radiance."""
    aggregates = F.count("*"), F.count("radiance"), F.sum("radiance"), F.max("radiance")
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, RADIANCE_MEASURES)
    ]


@built_once
def tallies() -> Sequence[Column]:
    """Return all partial aggregates for a group of strikes."""
    return [
        *radiance_tallies(),
        *category_counts(intensity_category(F.col("radiance")), INTENSITY_CLASSES),
        *category_counts(F.col("flash_type"), FLASH_TYPES),
    ]


@built_once
def merged_tallies(names: tuple[str, ...] = MEASURES) -> Sequence[Column]:
    """Return expressions that merge the named partial aggregates within a group."""
    merge_fns = {"radiance_sum": F.sum, "max_radiance": F.max}
    return [
        merge_fns[name](name).alias(name) if name in merge_fns else summed_count(name)
        for name in names
    ]


def summed_count(name: str) -> Column:
    """Sum a count column, keeping its name and defaulting to 0 for empty or all-null input."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


@built_once
def avg_radiance() -> Column:
    """Return the mean radiance from a row's partial aggregates, or null if there are no non-null radiances."""
    return F.try_divide(
        F.col("radiance_sum").cast("double"), F.col("radiance_count")
    ).alias("avg_radiance")
