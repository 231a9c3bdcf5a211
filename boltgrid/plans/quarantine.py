"""Quarantine for a source's rejected rows: a CSV table in the store, partitioned by feed id."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import ERRORS_COLUMN
from boltgrid.operators.joins import union_all
from boltgrid.sources.outputs import OutputFolder
from boltgrid.sources.store import Transaction, Store, Table, Snapshot

# Partition column identifying the feed that a rejected row came from.
FEED_ID_COLUMN = "rejected_from"


@dataclass(frozen=True)
class Quarantine:
    """A quarantine table whose files are written under ``path`` if set, otherwise inside the store."""

    name: str
    path: str | None

    def add(self, txn: Transaction, rejected_df: DataFrame) -> None:
        """Append rows that include the errors and feed id columns. New columns evolve the whole table's schema."""
        if txn.has(self.name):
            existing_df = txn.read(self.name)
            rejected_df = union_all([existing_df.limit(0), rejected_df], ragged=True)
            if rejected_df.dtypes != existing_df.dtypes:
                raw_cols = (
                    f"`{name}`"
                    for name in rejected_df.columns
                    if name not in (ERRORS_COLUMN, FEED_ID_COLUMN)
                )
                rejected_df = union_all([existing_df, rejected_df], ragged=True).select(
                    *raw_cols, ERRORS_COLUMN, FEED_ID_COLUMN
                )
                txn.drop(self.name)
        location = self.path and f"{self.path}/{self.name}"
        table = Table.like(
            self.name,
            rejected_df,
            partition_by=(FEED_ID_COLUMN,),
            file_format="csv",
            location=location,
        )
        txn.append(table, rejected_df)

    def forget(self, txn: Transaction, feed_id: str) -> None:
        """Delete a feed's rejected rows."""
        if txn.has(self.name):
            existing_df = txn.read(self.name).filter(F.col(FEED_ID_COLUMN) == feed_id)
            if not existing_df.isEmpty():
                txn.replace_partitions(
                    txn.definition(self.name), [feed_id], existing_df.limit(0)
                )

    def read(self, snapshot: Snapshot, feed: DataFrame, feed_id: str) -> DataFrame:
        """Return a feed's rejects, or an empty DataFrame with the feed and errors columns if the table is missing."""
        if not snapshot.has(self.name):
            return feed.limit(0).withColumn(ERRORS_COLUMN, F.lit(""))
        return (
            snapshot.read(self.name)
            .filter(F.col(FEED_ID_COLUMN) == feed_id)
            .drop(FEED_ID_COLUMN)
        )

    def tidy(self, store: Store) -> None:
        """Keep only current files under ``path``, moving superseded and uncommitted ones to its history."""
        if self.path:
            OutputFolder(store.spark, self.path).keep_only(
                self.name, store.current().paths(self.name)
            )
