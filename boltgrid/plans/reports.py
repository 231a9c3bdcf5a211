"""Predefined reports over a store's tables. Each scans only the year partitions that overlap its time range."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.analytics.dashboard import MAP_COLUMNS
from boltgrid.analytics.summaries import rank_states, strike_statistics
from boltgrid.domain import UNKNOWN_STATE
from boltgrid.functions.times import TimeRange
from boltgrid.operators.filters import (
    assigned,
    filter_by_period,
    filter_by_states,
    filter_by_intensity,
)
from boltgrid.sources.store import Table, Snapshot
from boltgrid.tables import MASTER, STATES, STRIKES

# Default report periods. Each ends at 00:00 on its end date.
ONE_YEAR = TimeRange.of("2023-01-01", "2023-12-31")
HALF_YEAR = TimeRange.of("2022-01-01", "2022-06-30")
FIVE_YEARS = TimeRange.of("2021-01-01", "2025-12-31")
MONSOON = TimeRange.of("2023-06-01", "2023-09-30")

MAP_STATES = ("Quorvath", "Lumbreth", UNKNOWN_STATE)


@dataclass(frozen=True)
class Report:
    """A report definition: source table, transformation of the filtered rows, and default period and state filters."""

    table: Table
    answer: Callable[[DataFrame], DataFrame]
    period: TimeRange
    state_names: Sequence[str] = ()


REPORTS = {
    "range_stats": Report(STRIKES, strike_statistics, ONE_YEAR),
    "assigned_stats": Report(
        STRIKES, lambda df: strike_statistics(assigned(df)), HALF_YEAR
    ),
    "high_intensity_stats": Report(
        STRIKES,
        lambda df: strike_statistics(filter_by_intensity(df, "High")),
        FIVE_YEARS,
    ),
    "state_ranking": Report(MASTER, rank_states, ONE_YEAR),
    "map_points": Report(
        MASTER, lambda df: df.select(*MAP_COLUMNS), MONSOON, MAP_STATES
    ),
}


def run_report(
    snapshot: Snapshot,
    name: str,
    period: TimeRange | None = None,
    state_names: Sequence[str] | None = None,
) -> DataFrame:
    """Run a report, optionally overriding its default period and states. Empty ``state_names`` selects all states."""
    report = REPORTS[name]
    df = filter_by_period(snapshot.read(report.table), period or report.period)
    if names := list(report.state_names if state_names is None else state_names):
        has_state_name = "state_name" in report.table.columns
        df = (
            df.filter(F.col("state_name").isin(names))
            if has_state_name
            else filter_by_states(df, snapshot.read(STATES), names)
        )
    return report.answer(df)
