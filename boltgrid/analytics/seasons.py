"""Hourly, daily, monthly and yearly strike activity per state.

Strikes are pre-aggregated to one row per state and calendar period, so window size is bounded by the period count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.domain import LOCAL_ZONE, REPORT_YEARS
from boltgrid.functions.measures import avg_radiance
from boltgrid.functions.times import local_date, hour_in, utc_year
from boltgrid.operators.filters import assigned, filter_by_years
from boltgrid.operators.sequences import with_run_number
from boltgrid.operators.views import aggregate_by_state


def _fill_missing_periods(
    counts: DataFrame,
    period_col: str,
    start: int | date,
    end: int | date,
    *measures: Column | str
) -> DataFrame:
    """Return a row per state name and period from ``start`` to ``end``, filling missing periods with 0 strikes.

    Each state's rows are collected into one array, bounded by the period count, so strikes are scanned only once.
    """
    entry = F.struct(period_col, F.struct("total_strikes", *measures).alias("found"))
    collected = counts.groupBy("state_name").agg(F.collect_list(entry).alias("active"))
    periods = F.array_union(
        F.col("active")[period_col], F.sequence(F.lit(start), F.lit(end))
    )
    rows = collected.select(
        "state_name",
        F.inline(F.arrays_zip(periods, "active.found")).alias(period_col, "found"),
    )
    return rows.select("state_name", period_col, "found.*").fillna(0, ["total_strikes"])


def monthly_counts(strikes: DataFrame, states: DataFrame, years: range) -> DataFrame:
    """Count strikes per state name, ``strike_year`` and ``month_no``, including months with no strikes."""
    month = F.col("month")
    day = local_date("strike_time")
    counts = aggregate_by_state(
        filter_by_years(strikes, years),
        states,
        month=F.year(day) * 12 + F.month(day) - 1,
    )
    return _fill_missing_periods(
        counts, "month", years[0] * 12, years[-1] * 12 + 11
    ).select(
        "state_name",
        F.floor(month / 12).cast("int").alias("strike_year"),
        (month % 12 + 1).alias("month_no"),
        "total_strikes",
    )


def seasonal_cycle(
    strikes: DataFrame, states: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return the total, mean and standard deviation across years per state name and month, flagging peak months."""
    total = F.col("total_strikes")
    state_window = Window.partitionBy("state_name")
    monthly_stats = (
        monthly_counts(strikes, states, years)
        .groupBy("state_name", "month_no")
        .agg(
            F.sum(total).alias("total_strikes"),
            F.avg(total).alias("mean_strikes"),
            F.stddev_samp(total).alias("stddev_strikes"),
        )
    )
    return monthly_stats.withColumns(
        {
            "annual_share": total / F.sum(total).over(state_window),
            "is_peak": total == F.max(total).over(state_window),
        }
    )


def hourly_cycle(
    strikes: DataFrame, states: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return the strike count, share of the state total and mean radiance per state name and local hour."""
    counts = aggregate_by_state(
        strikes, states, local_hour=hour_in("strike_time", time_zone)
    )
    hourly = _fill_missing_periods(
        counts, "local_hour", 0, 23, "cg_count", avg_radiance()
    ).fillna(0, ["cg_count"])
    share = F.col("total_strikes") / F.sum("total_strikes").over(
        Window.partitionBy("state_name")
    )
    return hourly.select(
        "state_name",
        "local_hour",
        "total_strikes",
        "cg_count",
        share.alias("hour_share"),
        "avg_radiance",
    )


def yearly_trend(
    strikes: DataFrame, states: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return the strike count, year-over-year change and least-squares trend per state name and year."""
    counts = aggregate_by_state(
        filter_by_years(strikes, years), states, strike_year=utc_year("strike_time")
    )
    series = _fill_missing_periods(counts, "strike_year", years[0], years[-1])
    total = F.col("total_strikes")
    state_window = Window.partitionBy("state_name")
    previous = F.lag(total).over(state_window.orderBy("strike_year"))

    # Doubling each year's offset from the mean year makes it an integer, which keeps the slope exact.
    twice_mean_year = years[0] + years[-1]
    denominator = sum((2 * year - twice_mean_year) ** 2 for year in years)
    numerator = F.sum(2 * (2 * F.col("strike_year") - twice_mean_year) * total).over(
        state_window
    )
    return series.withColumns(
        {
            "previous_strikes": previous,
            "change_ratio": F.try_divide(total - previous, previous),
            "trend_per_year": F.try_divide(
                numerator.cast("decimal(20,0)"), F.lit(denominator)
            ).cast("decimal(18,4)"),
        }
    )


def rolling_activity(
    strikes: DataFrame, states: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return a gap-filled daily series per state name, with 7-day and year-to-date totals and a 30-day high flag."""
    counts = aggregate_by_state(
        filter_by_years(strikes, years), states, strike_date=local_date("strike_time")
    )
    series = _fill_missing_periods(
        counts, "strike_date", date(years[0], 1, 1), date(years[-1], 12, 31)
    )
    total = F.col("total_strikes")
    daily_window = Window.partitionBy("state_name").orderBy("strike_date")
    ytd_window = Window.partitionBy("state_name", F.year("strike_date")).orderBy(
        "strike_date"
    )
    return series.withColumns(
        {
            "week_strikes": F.sum(total).over(daily_window.rowsBetween(-6, 0)),
            "year_to_date": F.sum(total).over(ytd_window),
            "prior_30_max": F.coalesce(
                F.max(total).over(daily_window.rowsBetween(-30, -1)), F.lit(0)
            ),
        }
    ).withColumn("is_new_high", total > F.col("prior_30_max"))


def activity_streaks(strikes: DataFrame) -> DataFrame:
    """Return each state's runs of consecutive UTC days with strikes, including the peak day (earliest on ties)."""
    day = F.col("strike_date")
    total = F.col("total_strikes")
    daily_counts = (
        assigned(strikes)
        .groupBy("state_id", local_date("strike_time").alias("strike_date"))
        .agg(F.count("*").alias("total_strikes"))
    )
    return (
        with_run_number(daily_counts, ["state_id"], day, F.date_add(day, 1))
        .groupBy("state_id", "run")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            F.count("*").cast("int").alias("spell_days"),
            F.sum(total).alias("total_strikes"),
            F.min_by(day, F.struct(-total, day)).alias("peak_date"),
            F.max(total).alias("peak_strikes"),
        )
        .drop("run")
    )
