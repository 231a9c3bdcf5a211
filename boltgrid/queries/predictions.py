"""Queries that train models on strikes before 2026, save them, and score holdout or unlabelled records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.models import flash_type, forecast, nowcast, radiance, suspect_quality
from boltgrid.models.centres import find_centres
from boltgrid.models.inputs import HOLDOUT_START, is_held_out
from boltgrid.sources.dataset import read_input, read_inputs
from boltgrid.sources.store import Store


def _filter_held_out_or_null(strikes: DataFrame, label_column: str) -> DataFrame:
    return strikes.filter(is_held_out(HOLDOUT_START) | F.col(label_column).isNull())


def flash_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict flash type probabilities for holdout strikes and those with a null flash type."""
    strikes = read_input(spark, data_dir, "strikes")
    store = Store.temporary(spark)
    flash_type.train(strikes, store)
    predictions = flash_type.classify(
        _filter_held_out_or_null(strikes, "flash_type"), store
    )
    return predictions.select(
        "event_id",
        "strike_time",
        "flash_type",
        "p_cg",
        "p_ic",
        "p_cc",
        "predicted_type",
    )


def suspect_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a suspect quality flag for holdout strikes and those with a null flag."""
    strikes = read_input(spark, data_dir, "strikes")
    store = Store.temporary(spark)
    suspect_quality.train(strikes, store)
    predictions = suspect_quality.score(
        _filter_held_out_or_null(strikes, "quality_flag"), store
    )
    return predictions.select(
        "event_id", "strike_time", suspect_quality.is_suspect(), "p_suspect"
    )


def radiance_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate radiance and intensity category for holdout strikes and those with null radiance."""
    strikes = read_input(spark, data_dir, "strikes")
    store = Store.temporary(spark)
    radiance.train(strikes, store)
    predictions = radiance.estimate(
        _filter_held_out_or_null(strikes, "radiance"), store
    )
    return predictions.select(
        "event_id",
        "strike_time",
        "radiance",
        "estimated_radiance",
        "estimated_category",
    )


def monthly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual monthly strike counts per state for 2026."""
    monthly_forecast = forecast.forecast_months(
        *read_inputs(spark, data_dir, "strikes", "states"), year=HOLDOUT_START.year
    )
    return forecast.publish(monthly_forecast, Store.temporary(spark))


def cell_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a strike in the next 15-minute slot for each active cell and slot in the holdout."""
    activity = nowcast.cell_activity(read_input(spark, data_dir, "strikes"))
    store = Store.temporary(spark)
    nowcast.train(activity, store)
    return nowcast.predict(
        activity.filter(is_held_out(HOLDOUT_START, "slot_start")), store
    )


def activity_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster strike locations and return the 12 cluster centres as candidate sites for monitoring stations."""
    return find_centres(read_input(spark, data_dir, "strikes"), count=12)
