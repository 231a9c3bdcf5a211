"""Schema migrations that create and drop a store's base tables and derived tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.operators.joins import union_all
from boltgrid.plans.refresh import drop_derived, rebuild
from boltgrid.sources.store import Transaction, Store, Table, Snapshot
from boltgrid.tables import BASE_TABLES, DERIVED_TABLES, STRIKES


def upgrade(store: Store) -> None:
    """Create any missing tables. Existing tables keep their data; new derived tables are backfilled."""
    with store.change("upgrade") as change:
        create_tables(change)


def create_tables(change: Transaction) -> None:
    """Create any missing tables within an existing transaction. See :func:`upgrade`."""
    has_strikes = change.has(STRIKES)
    for table in BASE_TABLES:
        change.create(table)
    for table in DERIVED_TABLES:
        if has_strikes and not change.has(table):
            rebuild(change, table)
        change.create(table)


def roll_back(store: Store, everything: bool = False) -> None:
    """Drop the derived tables if they exist. If ``everything`` is set, drop all tables and clear batch checkpoints."""
    with store.change("roll back") as change:
        for table in DERIVED_TABLES:
            drop_derived(change, table)
        if everything:
            for name in change.table_names():
                change.drop(name)
            change.progress.clear()


def row_counts(
    snapshot: Snapshot, tables: Sequence[Table] = (*BASE_TABLES, *DERIVED_TABLES)
) -> DataFrame:
    """Return each ``table_name``, whether it is ``present`` in the snapshot, and its ``row_count`` (null if absent)."""

    def count_rows(table: Table) -> DataFrame:
        metadata_cols = F.lit(table.name).alias("table_name"), F.lit(
            snapshot.has(table)
        ).alias("present")
        if snapshot.has(table):
            return snapshot.read(table).agg(
                *metadata_cols, F.count("*").alias("row_count")
            )
        return snapshot.spark.range(1, numPartitions=1).select(
            *metadata_cols, F.lit(None).cast("bigint").alias("row_count")
        )

    return union_all([count_rows(table) for table in tables])
