"""Merge new rows into a stored table, rewriting only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import stage
from boltgrid.sources.store import Transaction, Table

Combine = Callable[[DataFrame, DataFrame], DataFrame]


def merge_into(
    txn: Transaction, table: Table, source_df: DataFrame, combine: Combine
) -> None:
    """Overwrite the partitions present in ``source_df`` with ``combine(their existing rows, source_df)``."""
    txn.create(table)
    partition_col = table.partition_by[0]
    source_df = stage(source_df)
    if affected_partitions := partition_values(source_df, partition_col):
        target_df = txn.read(table).filter(
            F.col(partition_col).isin(affected_partitions)
        )
        txn.replace_partitions(
            table,
            affected_partitions,
            combine(target_df, source_df).hint("rebalance", partition_col),
        )


def partition_values(df: DataFrame, partition_col: str) -> list[int]:
    """Return the distinct values of a partition column."""
    return df.agg(F.collect_set(partition_col)).first()[0]


def upsert_on(keys: Sequence[str]) -> Combine:
    """Return a combine function that upserts source rows into the target on ``keys``."""
    return lambda target_df, source_df: target_df.join(
        source_df, list(keys), "left_anti"
    ).unionByName(source_df)


def accumulate_on(
    keys: Sequence[str], merge: Callable[[DataFrame], DataFrame]
) -> Combine:
    """Return a combine function that merges partial aggregates per source key. Unmatched target rows are unchanged."""

    def combine(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        matched_df = join_lookup(
            target_df, source_df.select(*keys), keys, "left_semi", matching_nulls=True
        )
        unmatched_df = join_lookup(
            target_df, source_df.select(*keys), keys, "left_anti", matching_nulls=True
        )
        return unmatched_df.unionByName(merge(matched_df.unionByName(source_df)))

    return combine
