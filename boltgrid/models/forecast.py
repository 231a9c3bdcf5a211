"""Forecast each state's monthly strike counts for a year from prior years."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.analytics.seasons import monthly_counts
from boltgrid.models.linear import Evaluation
from boltgrid.sources.scratch import stage
from boltgrid.sources.store import Store, Table

FORECAST_TABLE = "monthly_forecast"


def forecast_months(
    strikes: DataFrame, states: DataFrame, year: int, history_years: int = 5
) -> DataFrame:
    """Return forecast, actual and prior-year counts for all twelve months of each state name with history.

    Storms make counts bursty, and one large storm is a poor predictor of the next year, so each month's peak year
    is excluded. The remaining years set a state's annual total, which is allocated by the all-state seasonal profile.
    """
    if history_years < 2:
        raise ValueError("a forecast needs at least two years of history")
    strike_year = F.col("strike_year")
    total = F.col("total_strikes")
    trimmed_mean = F.col("typical")
    past_count = F.when(strike_year < year, total)
    monthly_stats = stage(
        monthly_counts(strikes, states, range(year - history_years, year + 1))
        .groupBy("state_name", "month_no")
        .agg(
            F.sum(past_count).alias("past_strikes"),
            ((F.sum(past_count) - F.max(past_count)) / (history_years - 1)).alias(
                "typical"
            ),
            F.max(F.when(strike_year == year, total)).alias("actual_strikes"),
            F.max(F.when(strike_year == year - 1, total)).alias("last_year_strikes"),
        )
    )
    state_window = Window.partitionBy("state_name")
    month_window = Window.partitionBy("month_no")
    seasonal_share = F.try_divide(
        F.sum(trimmed_mean).over(month_window),
        monthly_stats.agg(F.sum(trimmed_mean)).scalar(),
    )
    forecast = F.sum(trimmed_mean).over(state_window) * F.coalesce(
        seasonal_share, F.lit(0.0)
    )
    return (
        monthly_stats.withColumns(
            {
                "forecast_strikes": forecast,
                "has_history": F.sum("past_strikes").over(state_window) > 0,
            }
        )
        .filter("has_history")
        .select(
            "state_name",
            "month_no",
            "forecast_strikes",
            "actual_strikes",
            "last_year_strikes",
        )
    )


def evaluate(forecast: DataFrame) -> Evaluation:
    """Compare the forecast's total absolute error with a seasonal naive (prior-year) baseline."""
    errors = (
        F.sum(F.abs(F.col(name) - F.col("actual_strikes"))).cast("double")
        for name in ("forecast_strikes", "last_year_strikes")
    )
    return Evaluation(
        "total absolute error", *forecast.agg(F.count("*"), *errors).first()
    )


def publish(forecast: DataFrame, store: Store) -> DataFrame:
    """Save the forecast, record its evaluation in the store's history, and return the stored table."""
    with store.change(f"publish {FORECAST_TABLE}") as change:
        stored = change.replace(Table.like(FORECAST_TABLE, forecast), forecast)
        evaluation = evaluate(stored)
        change.report = asdict(evaluation)
    evaluation.log(FORECAST_TABLE)
    return stored
