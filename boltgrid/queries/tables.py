"""Queries that load, refresh, repair, partition, cluster and export the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.analytics.quality import year_partition_stats
from boltgrid.domain import LOCAL_ZONE
from boltgrid.functions.times import TimeRange, local_date
from boltgrid.operators.assignment import index_states
from boltgrid.operators.filters import (
    filter_by_period,
    filter_by_states,
    filter_by_viewport,
    filter_by_intensity,
)
from boltgrid.operators.joins import null_safe_join, union_all
from boltgrid.operators.views import DAILY_KEYS, prepare_strike_rows
from boltgrid.plans import layout, migrate, refresh
from boltgrid.plans.export import export_csv, read_export
from boltgrid.plans.ingest import IngestOptions, ingest_feed
from boltgrid.plans.load import bulk_load
from boltgrid.plans.repair import remove_duplicates
from boltgrid.queries.common import (
    CLASSIFIED_OBSERVATION_COLUMNS,
    DAILY_REPORT_COLUMNS,
    OBSERVATION_COLUMNS,
    VIEWPORT,
    event_location_columns,
    output_path,
    position,
    create_scratch_store,
)
from boltgrid.sources.dataset import read_input, read_inputs
from boltgrid.sources.store import Store
from boltgrid.tables import DAILY_SUMMARY, MASTER, STATES, STRIKES, STRIKES_BY_LOCATION


def bulk_load_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load the backfill rows that satisfy the strikes table's constraints and read them back."""
    store = create_scratch_store(spark, data_dir, "states")
    bulk_load(store, read_input(spark, data_dir, "strike_backfill"))
    return store.read(STRIKES).select(
        "row_id",
        *CLASSIFIED_OBSERVATION_COLUMNS,
        *position(),
        "state_id",
        "strike_year"
    )


def migrate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after each stage: create, populate, rerun the upgrade, roll back and upgrade again."""
    strikes, states = read_inputs(spark, data_dir, "strikes", "states")

    def populate_tables(store: Store) -> None:
        with store.change("fill") as change:
            change.append(STATES, states)
            change.append(STRIKES, prepare_strike_rows(strikes))
            refresh.rebuild_derived(change)

    store, counts = Store.temporary(spark), []
    for stage, step in enumerate(
        (
            migrate.upgrade,
            populate_tables,
            migrate.upgrade,
            migrate.roll_back,
            migrate.upgrade,
        ),
        start=1,
    ):
        step(store)
        counts.append(
            migrate.row_counts(store.current()).select(F.lit(stage).alias("stage"), "*")
        )
    return union_all(counts)


def refresh_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the master table (strikes enriched with intensity category, state name and region) and read it back."""
    store = Store.temporary(spark)
    refresh.refresh_from(
        store, MASTER, *read_inputs(spark, data_dir, "strikes", "states")
    )
    return store.read(MASTER).select(
        *CLASSIFIED_OBSERVATION_COLUMNS,
        *position(),
        "state_name",
        "region",
        "state_id",
        "created_at"
    )


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily summary per state and read it back."""
    store = Store.temporary(spark)
    refresh.refresh_from(
        store, DAILY_SUMMARY, *read_inputs(spark, data_dir, "strikes", "states")
    )
    return store.read(DAILY_SUMMARY).select(*DAILY_REPORT_COLUMNS)


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new strikes into the daily summary and return each row with its count delta and merge action."""
    feed, states = read_inputs(spark, data_dir, "strike_feed", "states")
    store = create_scratch_store(spark, data_dir, "strikes", "states")
    with store.change("summarise") as change:
        refresh.rebuild(change, DAILY_SUMMARY)
    previous_counts = store.read(DAILY_SUMMARY).select(
        *DAILY_KEYS, F.col("total_strikes").alias("before")
    )
    ingest_feed(
        store, feed, IngestOptions(states=index_states(states), update_derived=True)
    )

    count_delta = F.col("total_strikes") - F.coalesce("before", F.lit(0))
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(count_delta > 0, "updated")
        .otherwise("unchanged")
    )
    joined = null_safe_join(
        store.read(DAILY_SUMMARY), previous_counts, DAILY_KEYS, "left"
    )
    return joined.select(
        *DAILY_REPORT_COLUMNS,
        count_delta.alias("added_strikes"),
        action.alias("action")
    )


def dedupe_stored_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strikes table deduplicated by event id, with the original row count for each id."""
    deduplicated = remove_duplicates(
        Store.temporary(spark), read_input(spark, data_dir, "strikes")
    )
    return deduplicated.select(
        *OBSERVATION_COLUMNS, "quality_flag", "state_id", "created_at", "copies"
    )


def export_strikes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all strikes as CSV and read the values back as strings."""
    path = output_path(spark, "export")
    export_csv(read_input(spark, data_dir, "strikes"), path)
    return read_export(spark, path).withColumnRenamed("timestamp", "strike_time")


def partition_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strikes partitioned by year and return per-partition statistics."""
    return year_partition_stats(
        create_scratch_store(spark, data_dir, "strikes").read(STRIKES)
    )


def local_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read strikes from 1 January to 31 March 2024 local time, pruning to the two overlapping UTC year partitions."""
    strikes = create_scratch_store(spark, data_dir, "strikes").read(STRIKES)
    q1_strikes = filter_by_period(
        strikes, TimeRange.of("2024-01-01", "2024-03-31", LOCAL_ZONE)
    )
    return q1_strikes.select(
        *OBSERVATION_COLUMNS,
        "strike_year",
        local_date("strike_time", LOCAL_ZONE).alias("local_date")
    )


def cluster_by_time_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strikes clustered by time and read back one state's strikes for July 2023."""
    strikes, states = read_inputs(spark, data_dir, "strikes", "states")
    store = Store.temporary(spark)
    layout.cluster_by_time(store, strikes)
    july_strikes = filter_by_period(
        store.read(STRIKES), TimeRange.of("2023-07-01", "2023-07-31")
    )
    return filter_by_states(july_strikes, states, ["Quorvath"]).select(
        *OBSERVATION_COLUMNS, "state_id"
    )


def cluster_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strikes clustered by location and read back a one-degree viewport."""
    store = Store.temporary(spark)
    layout.cluster_by_location(store, read_input(spark, data_dir, "strikes"))
    viewport_strikes = filter_by_viewport(store.read(STRIKES_BY_LOCATION), *VIEWPORT)
    return viewport_strikes.select(*event_location_columns(), "radiance")


def high_intensity_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strikes split by intensity category and read back the High category for June to December 2025."""
    store = Store.temporary(spark)
    layout.split_by_intensity(store, read_input(spark, data_dir, "strikes"))
    high_intensity = filter_by_intensity(store.read(STRIKES), "High")
    return filter_by_period(
        high_intensity, TimeRange.of("2025-06-01", "2025-12-31")
    ).select(*OBSERVATION_COLUMNS)
