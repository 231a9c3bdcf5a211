"""Jobs that load and update the state table from incoming boundary features."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.operators.boundaries import (
    validate_features,
    compare_state_ids,
    is_usable,
    merge_boundary_features,
    with_serial_ids,
)
from boltgrid.plans.refresh import update_derived
from boltgrid.sources.scratch import scratch_scope, stage
from boltgrid.sources.store import Transaction, Store, Table
from boltgrid.tables import STATES, STRIKES

log = logging.getLogger(__name__)

# Invalid features from the latest load, with the rejection reason in the status column.
REJECTED_FEATURES = Table(
    "refused_features",
    {
        "feature_no": "bigint",
        **dict.fromkeys(
            ("status", "state_name", "state_code", "region", "geojson"), "string"
        ),
    },
)


class StatesInUseError(ValueError):
    """Raised when a reload would drop or renumber states referenced by stored strikes.

    ``ids`` holds the comparison result for every state id.
    """

    def __init__(self, ids: DataFrame, conflict_count: int):
        super().__init__(
            f"{conflict_count} state ids in use would lose their meaning; merge the edition instead"
        )
        self.ids = ids


def load_states(store: Store, features: DataFrame) -> DataFrame:
    """Overwrite the state table with the valid features, numbered from 1. Returns the states with ``feature_no``.

    Raises :class:`StatesInUseError` without committing unless every id used by stored strikes maps to the same state.
    """
    with store.change("load states") as txn:
        return replace_states(txn, features)[0]


def try_load_states(store: Store, features: DataFrame) -> DataFrame:
    """Reload the states of a store that contains strikes, returning a per-id report instead of raising on conflicts.

    The report has the columns of :func:`compare_state_ids`, an ``applied`` flag for the reload, and ``stored_name``.
    """
    try:
        with store.change("load states") as txn:
            txn.create(STRIKES)
            id_comparison, applied = replace_states(txn, features)[1], True
    except StatesInUseError as error:
        id_comparison, applied = error.ids, False
    stored_names = store.read(STATES).select(
        "state_id", F.col("state_name").alias("stored_name")
    )
    return id_comparison.withColumn("applied", F.lit(applied)).join(
        stored_names, "state_id", "left"
    )


def replace_states(
    txn: Transaction, features: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Perform :func:`load_states` in an existing transaction. Also returns the state id comparison, if any."""
    txn.create(STATES)
    old_states = txn.read(STATES)
    with scratch_scope():
        new_states = txn.replace(
            STATES,
            with_serial_ids(_quarantine_invalid_features(txn, features)),
            also=["feature_no"],
        )
    if not txn.has(STRIKES):
        return new_states, None
    id_comparison = stage(compare_state_ids(old_states, new_states, txn.read(STRIKES)))
    if conflict_count := id_comparison.filter("blocks").count():
        raise StatesInUseError(id_comparison, conflict_count)
    if txn.paths(STRIKES):
        update_derived(txn)
    return new_states, id_comparison


def upsert_states(store: Store, features: DataFrame) -> DataFrame:
    """Upsert features into the state table by state code. Returns every state with ``feature_no`` and ``action``."""
    with store.change("upsert states") as txn:
        return merge_states(txn, features)


def merge_states(txn: Transaction, features: DataFrame) -> DataFrame:
    """Perform :func:`upsert_states` in an existing transaction."""
    with scratch_scope():
        txn.create(STATES)
        merged = merge_boundary_features(
            txn.read(STATES), _quarantine_invalid_features(txn, features)
        )
        return txn.replace(STATES, merged, also=["feature_no", "action"])


def _quarantine_invalid_features(txn: Transaction, features: DataFrame) -> DataFrame:
    validated = stage(validate_features(features))
    rejected_count = txn.report["refused_features"] = txn.replace(
        REJECTED_FEATURES, validated.filter(~is_usable())
    ).count()
    if rejected_count:
        log.warning(
            "%d features are unusable; %s says why",
            rejected_count,
            REJECTED_FEATURES.name,
        )
    return validated.filter(is_usable()).drop("geojson")
