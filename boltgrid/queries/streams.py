"""Queries that run the streaming jobs by replaying an input table in batches, restarting between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.operators.assignment import index_states
from boltgrid.plans.ingest import IngestOptions
from boltgrid.plans.migrate import upgrade
from boltgrid.queries.common import (
    CLASSIFIED_OBSERVATION_COLUMNS,
    DAILY_REPORT_COLUMNS,
    position,
    create_scratch_store,
)
from boltgrid.sources.dataset import read_input, read_inputs
from boltgrid.sources.store import Store
from boltgrid.streaming import monitors
from boltgrid.streaming.ingest import start_feed_ingest
from boltgrid.streaming.replay import replay
from boltgrid.tables import DAILY_SUMMARY, STRIKES


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the strikes table and return the inserted rows with their source row ids."""
    store = create_scratch_store(spark, data_dir, "strikes")
    replay(
        read_input(spark, data_dir, "strike_feed"),
        "row_id",
        partial(start_feed_ingest, store=store),
    )
    inserted = store.read(STRIKES).filter(F.col("row_id").isNotNull())
    return inserted.select(
        "event_id",
        "row_id",
        *CLASSIFIED_OBSERVATION_COLUMNS[1:],
        *position(),
        "strike_year"
    )


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, assigning states and updating derived tables per micro-batch, and return the daily summary."""
    feed, states = read_inputs(spark, data_dir, "strike_feed", "states")
    store = create_scratch_store(spark, data_dir, "strikes", "states")
    upgrade(store)
    options = IngestOptions(states=index_states(states), update_derived=True)
    replay(feed, "row_id", partial(start_feed_ingest, store=store, options=options))
    return store.read(DAILY_SUMMARY).select(*DAILY_REPORT_COLUMNS)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, rejection and lateness metrics for the streamed feed by arrival date."""
    store = Store.temporary(spark)
    replay(
        read_input(spark, data_dir, "strike_feed"),
        "row_id",
        partial(monitors.start_feed_health, store=store),
    )
    return store.read(monitors.FEED_HEALTH).drop("received_year")


def stream_state_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream strikes in ingestion order and count them per state in one-hour windows sliding every 15 minutes."""
    strikes, states = read_inputs(spark, data_dir, "strikes", "states")
    store = Store.temporary(spark)
    replay(
        strikes,
        "created_at",
        partial(monitors.start_state_windows, states=states, store=store),
    )
    return store.read(monitors.STATE_WINDOWS).drop("window_month")


def stream_site_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream strikes in ingestion order and return the lightning alerts for each monitored site."""
    strikes, sites = read_inputs(spark, data_dir, "strikes", "watch_sites")
    store = Store.temporary(spark)
    replay(
        strikes,
        "created_at",
        partial(monitors.start_site_alerts, sites=sites, store=store),
    )
    return store.read(monitors.SITE_ALERTS).drop("clear_month")


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream strikes in ingestion order and return the strike count and latest strike for each map cell."""
    store = Store.temporary(spark)
    replay(
        read_input(spark, data_dir, "strikes"),
        "created_at",
        partial(monitors.start_live_map, store=store),
    )
    return store.read(monitors.LIVE_MAP).drop("band")
