"""Classify a strike's flash type from its radiance, location and time."""

import math
from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import FLASH_TYPES, INTENSITY_CLASSES
from boltgrid.functions.measures import intensity_category
from boltgrid.models.inputs import (
    HOLDOUT_START,
    brightness_features,
    count_binned_inputs,
    is_held_out,
    place_and_time_features,
    with_model_inputs,
)
from boltgrid.models.linear import Evaluation, Features, LinearModel, fit_classifier
from boltgrid.operators.filters import filter_by_flash_types
from boltgrid.sources.scratch import scratch_scope
from boltgrid.sources.store import Store

MODEL_TABLE = "flash_type_model"
_PROBABILITIES = {flash_type: f"p_{flash_type.lower()}" for flash_type in FLASH_TYPES}


def train(
    strikes: DataFrame, store: Store, holdout_start: datetime = HOLDOUT_START
) -> Evaluation:
    """Fit and save the model. Compare its log loss with a baseline of flash type priors per intensity class."""
    labeled = filter_by_flash_types(strikes, FLASH_TYPES).withColumn(
        "category", intensity_category(F.col("radiance"))
    )
    with scratch_scope():
        samples = count_binned_inputs(
            labeled.filter(~is_held_out(holdout_start)), "flash_type", "category"
        )
        model = fit_classifier(
            samples, _build_features(), F.col("flash_type"), FLASH_TYPES
        )
        baseline_loss = _baseline_loss(samples)
    label_prob = F.coalesce(
        *(
            F.when(F.col("flash_type") == label, F.col(name))
            for label, name in _PROBABILITIES.items()
        )
    )
    scored = _apply_model(model, labeled.filter(is_held_out(holdout_start)))
    evaluation = Evaluation(
        "log loss",
        *scored.agg(
            F.count("*"), F.avg(-F.log(label_prob)), F.avg(baseline_loss)
        ).first(),
    )
    model.save(store, MODEL_TABLE, evaluation)
    return evaluation


def classify(strikes: DataFrame, store: Store) -> DataFrame:
    """Add ``p_cg``, ``p_ic``, ``p_cc`` and the most probable ``predicted_type`` using the saved model."""
    return _apply_model(LinearModel.load(store, MODEL_TABLE), strikes)


def _build_features() -> Features:
    return {**brightness_features(), **place_and_time_features()}


def _apply_model(model: LinearModel, strikes: DataFrame) -> DataFrame:
    scored = model.with_probabilities(
        with_model_inputs(strikes), _build_features(), _PROBABILITIES
    )
    max_prob = F.greatest(*_PROBABILITIES.values())
    predicted = F.coalesce(
        *(
            F.when(F.col(name) == max_prob, label)
            for label, name in _PROBABILITIES.items()
        )
    )
    return scored.select(
        *strikes.columns, *_PROBABILITIES.values(), predicted.alias("predicted_type")
    )


def _baseline_loss(samples: DataFrame) -> Column:
    """Return the per-row log loss of the training priors for each intensity class, with add-one smoothing."""
    totals = samples.groupBy("category", "flash_type").agg(F.sum("weight")).collect()
    counts = Counter({(category, label): count for category, label, count in totals})
    losses = []
    for category in INTENSITY_CLASSES:
        category_total = sum(counts[category, label] + 1 for label in FLASH_TYPES)
        for label in FLASH_TYPES:
            condition = (F.col("category") == category) & (F.col("flash_type") == label)
            losses.append(
                F.when(
                    condition, math.log(category_total / (counts[category, label] + 1))
                )
            )
    return F.coalesce(*losses)
