"""Archive old years from the live tables, retaining their event IDs for deduplication during ingestion."""

from dataclasses import replace
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.measures import summed_count
from boltgrid.operators.checksums import checksum, require_same_rows
from boltgrid.operators.dedup import id_words
from boltgrid.operators.joins import union_all
from boltgrid.plans.merge import partition_values
from boltgrid.plans.refresh import refresh_incremental, replace_years
from boltgrid.sources.outputs import OutputFolder
from boltgrid.sources.store import Store, Snapshot
from boltgrid.tables import ARCHIVED_IDS, DAILY_SUMMARY, DERIVED_TABLES, MASTER, STRIKES

ARCHIVE = replace(STRIKES, name="archived_strikes")


def archive_years(store: Store, archive_path: str, first_kept_year: int) -> dict:
    """Move strikes before ``first_kept_year`` (UTC) to the ``archived_strikes`` table under ``archive_path``.

    The archive is partitioned by year. Archived rows are read back and verified by checksum, then removed from the
    live and derived tables in the same commit that publishes them. Files left by an interrupted run are moved to
    ``<archive_path>.history``, so no rows are lost or duplicated. Multiple stores can share the archive path.
    Partitions for retained years are not rewritten. Returns the archived row count and years.
    """
    output = OutputFolder(store.spark, archive_path)
    store_dir = f"store={uuid5(NAMESPACE_URL, store.root.qualified())}"
    with store.change(f"archive before {first_kept_year}") as txn:
        archive_table = replace(ARCHIVE, location=str(output.path / store_dir))
        txn.create(archive_table)
        expired_df = txn.read(STRIKES).filter(F.col("strike_year") < first_kept_year)
        years = partition_values(expired_df, "strike_year")
        expected_checksum = checksum(expired_df, STRIKES.columns)
        if years:
            archived_df = txn.append(archive_table, expired_df)
            require_same_rows(
                archive_table.name,
                expected_checksum,
                checksum(archived_df, STRIKES.columns),
            )
            txn.append(ARCHIVED_IDS, id_words(archived_df))
            replace_years(txn, years, expired_df.limit(0))
        for table in DERIVED_TABLES:
            refresh_incremental(txn, table)
        txn.report = {"archived": expected_checksum.rows, "years": sorted(years)}
    output.keep_only(store_dir, txn.paths(archive_table))
    return txn.report


def rows_per_year(version: Snapshot) -> DataFrame:
    """Return live, archive and master row counts, archived radiance and summary strike totals for each year."""
    row_count = F.count("*")
    table_aggs = (
        (STRIKES, [row_count.alias("live_rows")]),
        (
            ARCHIVE,
            [
                row_count.alias("archived_rows"),
                F.sum("radiance").alias("archived_radiance"),
            ],
        ),
        (MASTER, [row_count.alias("master_rows")]),
        (DAILY_SUMMARY, [F.sum("total_strikes").alias("summary_strikes")]),
    )
    yearly_dfs = [
        version.read(table).groupBy("strike_year").agg(*agg_exprs)
        for table, agg_exprs in table_aggs
    ]
    by_year = union_all(yearly_dfs, ragged=True).groupBy("strike_year")
    return by_year.agg(
        *map(summed_count, ("live_rows", "archived_rows")),
        F.max("archived_radiance").alias("archived_radiance"),
        *map(summed_count, ("master_rows", "summary_strikes")),
    )
