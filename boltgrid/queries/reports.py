"""Queries for time-range aggregates, rankings, seasonality and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from boltgrid.analytics import maps, radiance, seasons
from boltgrid.analytics.dashboard import totals_per_filter, points_on_map
from boltgrid.analytics.summaries import (
    rank_states,
    rollup_by_region,
    strike_statistics,
)
from boltgrid.domain import LOCAL_ZONE
from boltgrid.operators.filters import (
    assigned,
    filter_by_period,
    filter_by_flash_types,
    filter_by_intensity,
)
from boltgrid.operators.views import daily_summary
from boltgrid.plans.reports import FIVE_YEARS, HALF_YEAR, MAP_STATES, MONSOON, ONE_YEAR
from boltgrid.queries.common import DAILY_REPORT_COLUMNS, OBSERVATION_COLUMNS
from boltgrid.sources.dataset import read_input, read_inputs


def range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strike count and the mean and maximum radiance over one year."""
    return strike_statistics(
        filter_by_period(read_input(spark, data_dir, "strikes"), ONE_YEAR)
    )


def assigned_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean radiance of strikes with an assigned state over six months."""
    return strike_statistics(
        assigned(filter_by_period(read_input(spark, data_dir, "strikes"), HALF_YEAR))
    ).drop("max_radiance")


def high_intensity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean radiance of high-intensity strikes over five years."""
    high_intensity_strikes = filter_by_intensity(
        filter_by_period(read_input(spark, data_dir, "strikes"), FIVE_YEARS), "High"
    )
    return strike_statistics(high_intensity_strikes).drop("max_radiance")


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by strike count over one year."""
    strikes, states = read_inputs(spark, data_dir, "strikes", "states")
    return rank_states(filter_by_period(strikes, ONE_YEAR), states).drop("max_radiance")


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map points for two states and ``Ocean/Unknown`` during one monsoon season."""
    return points_on_map(
        *read_inputs(spark, data_dir, "strikes", "states"), MAP_STATES, MONSOON
    )


def flash_type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intra-cloud (IC) and cloud-to-cloud (CC) strikes."""
    return filter_by_flash_types(
        read_input(spark, data_dir, "strikes"), ["IC", "CC"]
    ).select(*OBSERVATION_COLUMNS, "quality_flag")


def daily_summary_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily summary per state, using dates in the local time zone."""
    return daily_summary(
        *read_inputs(spark, data_dir, "strikes", "states"), zone=LOCAL_ZONE
    ).select(*DAILY_REPORT_COLUMNS)


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for each saved dashboard filter."""
    return totals_per_filter(
        *read_inputs(spark, data_dir, "map_filters", "strikes", "states")
    )


def map_grid_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate strikes by grid cell at five zoom levels."""
    return maps.grid_pyramid(read_input(spark, data_dir, "strikes"))


def hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hotspot z-score (Getis-Ord Gi*) of each quarter-degree cell's neighbourhood."""
    return maps.hotspot_scores(read_input(spark, data_dir, "strikes"))


def thunder_day_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean annual thunder days and ground strike density (per square kilometre) for each half-degree cell."""
    return maps.lightning_climatology(read_input(spark, data_dir, "strikes"))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up strikes by year, region and state, with subtotals and a grand total."""
    return rollup_by_region(*read_inputs(spark, data_dir, "strikes", "states"))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strike statistics per state and calendar month over six years."""
    return seasons.seasonal_cycle(*read_inputs(spark, data_dir, "strikes", "states"))


def diurnal_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strike counts and mean radiance per state and local hour of day."""
    return seasons.hourly_cycle(*read_inputs(spark, data_dir, "strikes", "states"))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change and linear trend in each state's strike count."""
    return seasons.yearly_trend(*read_inputs(spark, data_dir, "strikes", "states"))


def rolling_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily strike counts per state, with running totals and rolling 30-day maxima."""
    return seasons.rolling_activity(*read_inputs(spark, data_dir, "strikes", "states"))


def thunder_day_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's streaks of consecutive days with at least one strike."""
    return seasons.activity_streaks(read_input(spark, data_dir, "strikes"))


def top_strikes_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 strikes by radiance for each state and year."""
    return radiance.brightest_strikes(
        *read_inputs(spark, data_dir, "strikes", "states"), count=10
    )


def radiance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact radiance percentiles per year and flash type."""
    strikes = read_input(spark, data_dir, "strikes")
    return radiance.exact_percentiles(
        strikes, ["strike_year", "flash_type"], [10, 50, 90, 99]
    )
