"""Predict whether an active grid cell will have another strike in the next time slot."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.grid import map_cell
from boltgrid.functions.numbers import single_bit
from boltgrid.functions.times import MINUTE, timestamp_literal, slot_start, time_slot
from boltgrid.models.inputs import HOLDOUT_START, is_held_out
from boltgrid.models.linear import Evaluation, Features, LinearModel, fit_classifier
from boltgrid.operators.components import neighbouring_boxes, aggregate_by_box
from boltgrid.sources.scratch import scratch_scope, stage
from boltgrid.sources.store import Store

MODEL_TABLE = "nowcast_model"
CELL_SIZE = 0.25
SLOT_MINUTES = 15

_SLOT = SLOT_MINUTES * MINUTE

# Active minutes for the cell and its neighbours in the current and previous slots, and strike timing within the slot.
_ACTIVITY = ("own", "around", "own_before", "around_before")
_TIMING = ("first_minute", "last_minute")


def cell_activity(strikes: DataFrame) -> DataFrame:
    """Return one row per cell and slot with strikes, holding inputs as of slot end and the ``struck_next`` label.

    Activity is the number of distinct minutes with a strike, so multiple strokes of one flash count once.
    """
    minute = F.pmod(time_slot("strike_time", MINUTE), F.lit(SLOT_MINUTES)).cast("int")
    boxes = stage(
        aggregate_by_box(
            strikes.select(
                "strike_time",
                time_slot("strike_time", _SLOT).alias("slot"),
                *map_cell(CELL_SIZE),
            ),
            F.count("*").alias("total_strikes"),
            F.bit_count(F.bit_or(single_bit(minute))).alias("own"),
            F.min(minute).alias("first_minute"),
            F.max(minute).alias("last_minute"),
        )
    )
    return stage(
        boxes.join(_neighbour_activity(boxes.select("box", "own")), "box", "left")
        .select(
            "box.cell_x",
            "box.cell_y",
            slot_start(F.col("box.slot"), _SLOT).alias("slot_start"),
            "total_strikes",
            "struck_next",
            *_ACTIVITY,
            *_TIMING,
        )
        .fillna({"struck_next": False, **dict.fromkeys(_ACTIVITY, 0)})
    )


def _neighbour_activity(boxes: DataFrame) -> DataFrame:
    """For each box with neighbours, sum their current and previous slot activity and derive ``struck_next``."""
    directed_pairs = (
        F.struct(F.col(src).box.alias("box"), F.col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    box, other = F.col("box"), F.col("other.box")
    same_cell = (box.cell_x == other.cell_x) & (box.cell_y == other.cell_y)
    slot_offset = other.slot - box.slot

    def sum_activity_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("other.own")))

    return (
        neighbouring_boxes(boxes, reach=1)
        .select(F.inline(F.array(*directed_pairs)))
        .groupBy("box")
        .agg(
            sum_activity_if(slot_offset == 0).alias("around"),
            sum_activity_if((slot_offset == -1) & same_cell).alias("own_before"),
            sum_activity_if((slot_offset == -1) & ~same_cell).alias("around_before"),
            F.bool_or((slot_offset == 1) & same_cell).alias("struck_next"),
        )
    )


def train(
    activity: DataFrame, store: Store, holdout_start: datetime = HOLDOUT_START
) -> Evaluation:
    """Fit and save the model. Compare its mean squared error with a baseline that always predicts the base rate.

    To avoid label leakage, a slot is used for training only if the next slot also ends by ``holdout_start``.
    """
    label = F.col("struck_next").cast("double")
    training = activity.filter(
        F.unix_micros("slot_start") + 2 * _SLOT
        <= F.unix_micros(timestamp_literal(holdout_start))
    )
    with scratch_scope():
        features = _build_features()
        binned_cols = (
            (F.rint(value * 8) / 8).alias(name) for name, value in features.items()
        )
        samples = stage(
            training.groupBy(*binned_cols, "struck_next").agg(
                F.count("*").alias("weight")
            )
        )
        model = fit_classifier(
            samples,
            {name: F.col(name) for name in features},
            F.col("struck_next"),
            ("false", "true"),
        )
        base_rate = (
            samples.agg(F.sum(label * F.col("weight")) / F.sum("weight")).first()[0]
            or 0.0
        )
    scored = _apply_model(
        model, activity.filter(is_held_out(holdout_start, "slot_start"))
    )
    errors = (
        F.avg((prediction - label) ** 2)
        for prediction in (F.col("p_next"), F.lit(base_rate))
    )
    evaluation = Evaluation(
        "mean squared error", *scored.agg(F.count("*"), *errors).first()
    )
    model.save(store, MODEL_TABLE, evaluation)
    return evaluation


def predict(activity: DataFrame, store: Store) -> DataFrame:
    """Add ``p_next`` to the output of :func:`cell_activity` using the saved model."""
    return _apply_model(LinearModel.load(store, MODEL_TABLE), activity)


def _build_features() -> Features:
    return {
        **{name: F.log1p(name) for name in _ACTIVITY},
        **{name: F.col(name) / SLOT_MINUTES for name in _TIMING},
        "isolated": (sum(F.col(name) for name in _ACTIVITY) == 1).cast("double"),
    }


def _apply_model(model: LinearModel, activity: DataFrame) -> DataFrame:
    return model.with_probabilities(
        activity, _build_features(), {"true": "p_next"}
    ).drop(*_ACTIVITY, *_TIMING)
