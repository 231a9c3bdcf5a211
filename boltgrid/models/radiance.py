"""Impute missing radiance for strikes that would otherwise all be classified as High.

Radiance is approximately log-normal, so a regression on the log scale estimates its median, which
minimises absolute error.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import FLASH_TYPES, QUALITY_FLAGS
from boltgrid.functions.measures import intensity_category
from boltgrid.models.inputs import (
    HOLDOUT_START,
    one_hot_features,
    count_binned_inputs,
    is_held_out,
    place_and_time_features,
    brightness_to_radiance,
    with_model_inputs,
)
from boltgrid.models.linear import Evaluation, Features, LinearModel, fit_regression
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import scratch_scope, stage
from boltgrid.sources.store import Store

MODEL_TABLE = "radiance_model"


def train(
    strikes: DataFrame, store: Store, holdout_start: datetime = HOLDOUT_START
) -> Evaluation:
    """Fit and save the model. Compare its mean absolute error with a baseline of the median per flash type."""
    labeled = strikes.filter(F.col("radiance").isNotNull())
    training = labeled.filter(~is_held_out(holdout_start))
    holdout = labeled.filter(is_held_out(holdout_start))
    with scratch_scope():
        samples = count_binned_inputs(training, "flash_type", "quality_flag")
        model = fit_regression(
            samples, _build_features(), F.col("brightness"), "brightness"
        )
        errors = (
            F.avg(F.abs(F.col(name) - F.col("radiance")))
            for name in ("estimated_radiance", "median")
        )
        metrics = (
            _with_type_median(_apply_model(model, holdout), training)
            .agg(F.count("*"), *errors)
            .first()
        )
    evaluation = Evaluation("mean absolute error", *metrics)
    model.save(store, MODEL_TABLE, evaluation)
    return evaluation


def estimate(strikes: DataFrame, store: Store) -> DataFrame:
    """Add ``estimated_radiance`` and its ``estimated_category`` using the saved model."""
    return _apply_model(LinearModel.load(store, MODEL_TABLE), strikes)


def _build_features() -> Features:
    return {
        **one_hot_features("flash_type", FLASH_TYPES),
        **one_hot_features("quality_flag", QUALITY_FLAGS),
        **place_and_time_features(),
    }


def _apply_model(model: LinearModel, strikes: DataFrame) -> DataFrame:
    estimated = brightness_to_radiance(
        model.score("brightness", _build_features())
    ).alias("estimated_radiance")
    scored = with_model_inputs(strikes).select(*strikes.columns, estimated)
    return scored.withColumn(
        "estimated_category", intensity_category(F.col("estimated_radiance"))
    )


def _with_type_median(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add the training ``median`` for each row's flash type, falling back to the overall median for unseen types."""
    median = F.percentile_approx(F.col("radiance").cast("double"), 0.5).alias("median")
    medians = stage(
        training.rollup("flash_type").agg(
            median, (F.grouping("flash_type") == 1).alias("overall")
        )
    )
    type_medians = medians.filter(~F.col("overall")).select("flash_type", "median")
    overall_median = medians.filter("overall").agg(F.max("median")).scalar()
    joined = join_lookup(df, type_medians, ["flash_type"], "left", matching_nulls=True)
    return joined.withColumn("median", F.coalesce("median", overall_median))
