"""Predict the probability that a detection is flagged as doubtful or poor quality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.domain import FLASH_TYPES, GOOD_QUALITY
from boltgrid.models.inputs import (
    HOLDOUT_START,
    brightness_features,
    one_hot_features,
    count_binned_inputs,
    is_held_out,
    place_and_time_features,
    with_model_inputs,
)
from boltgrid.models.linear import Evaluation, Features, LinearModel, fit_classifier
from boltgrid.sources.scratch import scratch_scope
from boltgrid.sources.store import Store

MODEL_TABLE = "suspect_quality_model"
_SCORE_STEPS = 100_000


def is_suspect() -> Column:
    """Return whether a strike's quality flag is other than good, or null if the flag is missing."""
    return (F.col("quality_flag") != GOOD_QUALITY).alias("is_suspect")


def train(
    strikes: DataFrame, store: Store, holdout_start: datetime = HOLDOUT_START
) -> Evaluation:
    """Fit and save the model. Compare its ROC AUC with a baseline that ranks lower radiance as more suspect."""
    labeled = strikes.filter(F.col("quality_flag").isNotNull())
    with scratch_scope():
        samples = count_binned_inputs(
            labeled.filter(~is_held_out(holdout_start)), "flash_type", is_suspect()
        )
        model = fit_classifier(
            samples, _build_features(), F.col("is_suspect"), ("false", "true")
        )
    scored = _apply_model(model, labeled.filter(is_held_out(holdout_start)))
    baseline_score = F.coalesce(
        0.5 - F.atan(F.col("radiance").cast("double") / 100) / 4, F.lit(0.0)
    )
    row_count, auc = area_under_roc(scored, F.col("p_suspect"), is_suspect())
    evaluation = Evaluation(
        "area under ROC",
        row_count,
        auc,
        area_under_roc(scored, baseline_score, is_suspect())[1],
    )
    model.save(store, MODEL_TABLE, evaluation)
    return evaluation


def score(strikes: DataFrame, store: Store) -> DataFrame:
    """Add ``p_suspect`` using the saved model."""
    return _apply_model(LinearModel.load(store, MODEL_TABLE), strikes)


def area_under_roc(
    df: DataFrame, score_col: Column, is_positive: Column
) -> tuple[int, float | None]:
    """Return the row count and ROC AUC: the probability that a positive outranks a negative, ties counting as half.

    ``score_col`` must be in [0, 1]. It is binned to five decimal places to bound the size of the sorted histogram.
    """
    histogram = df.groupBy(F.floor(score_col * _SCORE_STEPS).alias("step")).agg(
        F.count_if(is_positive).cast("double").alias("positives"),
        F.count_if(~is_positive).cast("double").alias("negatives"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    auc_expr = F.try_divide(
        F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
    )
    row_count, auc = (
        histogram.withColumn("outranked", negatives_below)
        .agg(F.sum(positives + negatives), auc_expr)
        .first()
    )
    return int(row_count or 0), auc


def _build_features() -> Features:
    return {
        **brightness_features(),
        **one_hot_features("flash_type", FLASH_TYPES),
        **place_and_time_features(),
    }


def _apply_model(model: LinearModel, strikes: DataFrame) -> DataFrame:
    scored = model.with_probabilities(
        with_model_inputs(strikes), _build_features(), {"true": "p_suspect"}
    )
    return scored.select(*strikes.columns, "p_suspect")
