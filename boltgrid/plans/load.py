"""Bulk loading of typed strikes, bypassing feed validation and deduplication."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.parsing import parse_point
from boltgrid.operators.constraints import check_constraints
from boltgrid.operators.views import prepare_strike_rows
from boltgrid.sources.store import Transaction, Store, Table
from boltgrid.tables import STATES, STRIKES

log = logging.getLogger(__name__)

BULK_LOAD_REJECTS = "bulk_load_rejects"


def import_tables(
    store: Store, strikes: DataFrame | None = None, states: DataFrame | None = None
) -> None:
    """Overwrite base tables with trusted data, such as an export from another system."""
    with store.change("import") as txn:
        if states is not None:
            txn.replace(STATES, states)
        if strikes is not None:
            txn.replace(txn.layout(STRIKES), prepare_strike_rows(strikes))


def resolve_rewrite_input(txn: Transaction, strikes: DataFrame | None) -> DataFrame:
    """Return the input for a rewrite job: ``strikes`` prepared for storage if provided, otherwise the strike table."""
    return txn.read(STRIKES) if strikes is None else prepare_strike_rows(strikes)


def bulk_load(
    store: Store, input_df: DataFrame, loaded_at: datetime | None = None
) -> dict[str, int]:
    """Append typed rows that satisfy the strike table's constraints, and return the inserted and rejected counts.

    Rejected rows and their ``violations`` overwrite the ``bulk_load_rejects`` table. Numbers are rounded to the
    target column's scale, and the point geometry is parsed from ``point_text``.
    """
    with store.change("bulk load") as txn:
        txn.create(STATES)
        validated_df = check_constraints(input_df, txn.read(STATES))
        is_valid = F.col("violations").isNull()
        rejected_df = txn.replace(
            Table.like(BULK_LOAD_REJECTS, validated_df), validated_df.filter(~is_valid)
        )
        valid_df = validated_df.filter(is_valid).withColumn(
            "geom", parse_point(F.col("point_text"))
        )
        appended_df = txn.append(
            STRIKES,
            prepare_strike_rows(valid_df, loaded_at).hint("rebalance", "strike_year"),
        )
        txn.report = {"inserted": appended_df.count(), "held_back": rejected_df.count()}
    log.info("bulk load: %s", txn.report)
    return txn.report
