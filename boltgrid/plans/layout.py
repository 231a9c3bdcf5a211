"""Clustering and partitioning of strikes for data skipping.

Parquet has no indexes, but it stores min/max statistics for every row group and page. Sorting by a query's filter
columns narrows those ranges. A rewrite also compacts the small files produced by appends.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.operators.checksums import checksum, require_same_rows
from boltgrid.operators.hilbert import with_curve_position
from boltgrid.plans.load import resolve_rewrite_input
from boltgrid.plans.refresh import appended_since, mark_current
from boltgrid.sources.store import Transaction, Store, Table, Snapshot
from boltgrid.tables import STRIKES, STRIKES_BY_LOCATION, LayoutGranularity


def cluster_by_time(
    store: Store,
    strikes: DataFrame | None = None,
    grain: LayoutGranularity = LayoutGranularity(),
) -> None:
    """Sort each year partition of the strike table by time and then state, to speed up short time-range queries.

    Like the other rewrites, this reads the strike table unless ``strikes`` is provided.
    """
    _rewrite_strikes(store, strikes, grain)


def split_by_intensity(
    store: Store,
    strikes: DataFrame | None = None,
    grain: LayoutGranularity = LayoutGranularity(),
) -> None:
    """Partition the strike table by year and intensity category. Later appends use the same layout."""
    _rewrite_strikes(store, strikes, grain, "intensity_category")


def split_by_flash_type(
    store: Store,
    strikes: DataFrame | None = None,
    grain: LayoutGranularity = LayoutGranularity(),
) -> None:
    """Partition the strike table by year and flash type. Later appends use the same layout."""
    _rewrite_strikes(store, strikes, grain, "flash_type")


def cluster_by_location(
    store: Store,
    strikes: DataFrame | None = None,
    grain: LayoutGranularity = LayoutGranularity(),
) -> None:
    """Write a copy of the strikes clustered along a Hilbert curve, for viewport and proximity queries.

    A copy of the strike table is updated incrementally on ingest and partitioned by year, so a job that rewrites some
    years only overwrites the matching partitions. If ``strikes`` is provided, the copy is static and unpartitioned.
    """
    with store.change(f"rewrite {STRIKES_BY_LOCATION.name}") as txn:
        df = with_curve_position(resolve_rewrite_input(txn, strikes))
        if strikes is None:
            _write_sorted(txn, STRIKES_BY_LOCATION, df, grain)
            mark_current(txn, STRIKES_BY_LOCATION)
        else:
            _write_sorted(txn, replace(STRIKES_BY_LOCATION, partition_by=()), df, grain)


def read_by_location(snapshot: Snapshot) -> DataFrame:
    """Read the location-clustered copy plus any strikes appended since, or the strike table if the copy is unusable."""
    appended_df = appended_since(snapshot, STRIKES_BY_LOCATION)
    return (
        snapshot.read(STRIKES)
        if appended_df is None
        else snapshot.read(STRIKES_BY_LOCATION).unionByName(appended_df)
    )


def _rewrite_strikes(
    store: Store,
    strikes: DataFrame | None,
    grain: LayoutGranularity,
    *extra_partition_cols: str,
) -> None:
    with store.change(f"rewrite {STRIKES.name}") as txn:
        table = replace(
            STRIKES, partition_by=(*STRIKES.partition_by, *extra_partition_cols)
        )
        _write_sorted(txn, table, resolve_rewrite_input(txn, strikes), grain)


def _write_sorted(
    txn: Transaction, table: Table, df: DataFrame, grain: LayoutGranularity
) -> None:
    expected = checksum(df, table.columns)
    # A unique tiebreaker as the last range key avoids skew by letting rows with equal keys span several files.
    indexed_df = df.withColumn("place", F.monotonically_increasing_id())
    partitioned_df = indexed_df.repartitionByRange(
        grain.ranges(expected.rows), *table.partition_by, *table.sort_by, "place"
    )
    written_df = txn.replace(
        replace(table, options=grain.parquet_options()), partitioned_df
    )
    require_same_rows(table.name, expected, checksum(written_df, table.columns))
    txn.report["rows"] = expected.rows
