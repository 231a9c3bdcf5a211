"""Transformations that build the rows of the strike, master and daily summary tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import RADIANCE_TYPE, UNKNOWN_STATE
from boltgrid.functions.measures import (
    avg_radiance,
    intensity_category,
    merged_tallies,
    tallies,
)
from boltgrid.functions.times import local_date, timestamp_literal, month_key, utc_year
from boltgrid.operators.joins import join_lookup
from boltgrid.tables import DAILY_SUMMARY, MASTER, STRIKES

DAILY_KEYS = ("strike_date", "state_name", "region")


def prepare_strike_rows(
    strikes: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add any missing strike table columns to typed strikes, preserving extra columns.

    The intensity category and year are always recomputed. A missing ``created_at`` column defaults to the load time.
    """
    defaults = {
        name: F.lit(None).cast(dtype)
        for name, dtype in STRIKES.columns.items()
        if name not in strikes.columns
    }
    if "created_at" in defaults:
        defaults["created_at"] = timestamp_literal(loaded_at or datetime.now(UTC))
    derived = {
        "intensity_category": intensity_category(F.col("radiance").cast(RADIANCE_TYPE)),
        "strike_year": utc_year("strike_time"),
    }
    return strikes.withColumns({**defaults, **derived})


def with_state_names(df: DataFrame, states: DataFrame) -> DataFrame:
    """Look up ``state_name`` and ``region`` by ``state_id``. Unmatched rows get ``UNKNOWN_STATE`` as their name."""
    joined = join_lookup(
        df, states.select("state_id", "state_name", "region"), ["state_id"], "left"
    )
    return joined.withColumn(
        "state_name", F.coalesce("state_name", F.lit(UNKNOWN_STATE))
    )


def aggregate_by_state(
    strikes: DataFrame,
    states: DataFrame,
    label_cols: Sequence[str] = ("state_name",),
    **group_keys: Column
) -> DataFrame:
    """Aggregate strikes by state label and any extra ``group_keys``. States with identical labels are combined.

    Strikes are pre-aggregated by numeric ``state_id``, so only the small result is joined to the state names.
    """
    by_state_id = strikes.groupBy(
        "state_id", *(key.alias(name) for name, key in group_keys.items())
    ).agg(*tallies())
    return (
        with_state_names(by_state_id, states)
        .groupBy(*label_cols, *group_keys)
        .agg(*merged_tallies())
    )


def master_rows(strikes: DataFrame, states: DataFrame) -> DataFrame:
    """Return every strike with its intensity category, state name and region."""
    prepared = (
        strikes
        if set(STRIKES.columns) <= set(strikes.columns)
        else prepare_strike_rows(strikes)
    )
    return with_state_names(prepared, states).select(*MASTER.columns)


def daily_summary(
    strikes: DataFrame, states: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Aggregate counts and radiance by date in ``zone``, state name and region. Days without strikes are omitted."""
    return _to_daily_summary(
        aggregate_by_state(
            strikes, states, DAILY_KEYS[1:], strike_date=local_date("strike_time", zone)
        )
    )


def merge_daily_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries by day and state. The result is the same as aggregating all their strikes at once."""
    return _to_daily_summary(summaries.groupBy(*DAILY_KEYS).agg(*merged_tallies()))


def _to_daily_summary(daily_totals: DataFrame) -> DataFrame:
    periods = {
        "strike_year": F.year("strike_date"),
        "strike_month": month_key("strike_date"),
    }
    return daily_totals.withColumns({"avg_radiance": avg_radiance(), **periods}).select(
        *DAILY_SUMMARY.columns
    )
