"""Streaming monitors that tolerate out-of-order data: feed health, live map, sliding windows and site alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boltgrid.analytics.sites import (
    QUIET_PERIOD,
    alert_fragments,
    find_overlapping_alerts,
    merge_alerts,
)
from boltgrid.domain import COVERAGE, Area
from boltgrid.functions.grid import map_cell
from boltgrid.functions.measures import merged_tallies
from boltgrid.functions.numbers import explode_range, floor_div
from boltgrid.functions.times import (
    local_date,
    to_micros,
    month_key,
    slot_start,
    time_slot,
)
from boltgrid.operators.validation import validate_rows, is_valid
from boltgrid.operators.views import aggregate_by_state
from boltgrid.plans.merge import accumulate_on, merge_into, partition_values, upsert_on
from boltgrid.session import session_setting
from boltgrid.sources.scratch import stage
from boltgrid.sources.store import Transaction, Store, Table
from boltgrid.streaming.runner import start_stream

FEED_HEALTH = "feed_health"
LIVE_MAP = "live_map"
STATE_WINDOWS = "state_windows"
SITE_ALERTS = "site_alerts"

_MAP_ROWS_PER_BAND = 64

# Each micro-batch writes a file per state store partition, so small state should not inherit thousands of partitions.
_STATE_PARTITIONS = 8


def start_feed_health(
    feed: DataFrame,
    store: Store,
    late_after: timedelta = timedelta(days=30),
    area: Area = COVERAGE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of total, rejected, late and future-dated events per UTC arrival date."""
    strike_time = F.when(is_valid(), F.col("parsed.strike_time"))
    delay = F.unix_micros("received_at") - F.unix_micros(strike_time)
    daily_metrics_df = (
        validate_rows(feed, area)
        .groupBy(local_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("total"),
            F.count_if(~is_valid()).alias("rejected"),
            (F.count_if(~is_valid()) / F.count("*")).alias("reject_share"),
            F.count_if(delay > to_micros(late_after)).alias("late"),
            F.count_if(delay < 0).alias("ahead"),
            F.min(strike_time).alias("oldest_time"),
        )
        .withColumn("received_year", F.year("received_date"))
    )
    return _start_upserts(
        daily_metrics_df,
        store,
        FEED_HEALTH,
        ["received_date"],
        "received_year",
        interval,
    )


def start_live_map(
    strikes: DataFrame,
    store: Store,
    cell_size: float = 0.25,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each cell's running count and latest strike. Late strikes are counted but never replace a newer one."""
    strike_struct = F.struct(
        F.col("strike_time").alias("last_time"),
        F.col("event_id").alias("last_event_id"),
        F.col("radiance").alias("last_radiance"),
    )
    cells_df = (
        strikes.groupBy(*map_cell(cell_size))
        .agg(F.count("*").alias("total_strikes"), F.max(strike_struct).alias("latest"))
        .select("cell_x", "cell_y", "total_strikes", "latest.*")
        .withColumn("band", floor_div(F.col("cell_y"), _MAP_ROWS_PER_BAND))
    )
    return _start_upserts(
        cells_df, store, LIVE_MAP, ["cell_x", "cell_y"], "band", interval
    )


def _start_upserts(
    aggregated_df: DataFrame,
    store: Store,
    table_name: str,
    keys: list[str],
    partition_col: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation. Its state is bounded by the number of dates or map cells."""
    table = Table.like(
        table_name, aggregated_df, partition_by=(partition_col,), sort_by=keys
    )

    def upsert_batch(txn: Transaction, updates_df: DataFrame) -> None:
        merge_into(txn, table, updates_df, upsert_on(keys))

    with session_setting(
        aggregated_df.sparkSession,
        "spark.sql.shuffle.partitions",
        str(_STATE_PARTITIONS),
    ):
        return start_stream(aggregated_df, store, table_name, upsert_batch, interval)


def start_state_windows(
    strikes: DataFrame,
    states: DataFrame,
    store: Store,
    step: timedelta = timedelta(minutes=15),
    steps_per_window: int = 4,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain sliding-window strike counts per state name, pre-aggregating per step before exploding into windows."""
    step_micros = to_micros(step)
    keys = ("window_start", "window_end", "state_name", "window_month")
    measures = ("total_strikes", "high_count", "max_radiance")

    def merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*keys).agg(*merged_tallies(measures))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        first_slot = F.col("slot") - F.col("steps_back")
        partials_df = (
            aggregate_by_state(
                batch_df, states, slot=time_slot("strike_time", step_micros)
            )
            .withColumn("steps_back", explode_range(range(steps_per_window)))
            .withColumn("window_start", slot_start(first_slot, step_micros))
            .withColumn(
                "window_end", slot_start(first_slot + steps_per_window, step_micros)
            )
            .withColumn("window_month", month_key(local_date("window_start")))
            .select(*keys, *measures)
        )
        table = Table.like(
            STATE_WINDOWS,
            partials_df,
            partition_by=("window_month",),
            sort_by=("window_start",),
        )
        merge_into(
            txn, table, partials_df, accumulate_on(keys, merge_partial_aggregates)
        )

    return start_stream(strikes, store, STATE_WINDOWS, process_batch, interval)


def start_site_alerts(
    strikes: DataFrame,
    sites: DataFrame,
    store: Store,
    quiet: timedelta = QUIET_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each site's alerts. A late strike can extend or merge existing alerts, replacing the originals.

    Alerts are partitioned by the month in which they cleared. Each micro-batch merges only the alerts that its strikes
    overlap, and rewrites only the partitions those alerts move out of or into.
    """

    def with_clear_month(alerts_df: DataFrame) -> DataFrame:
        return alerts_df.withColumn("clear_month", month_key(local_date("all_clear")))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        fragments_df = stage(with_clear_month(alert_fragments(batch_df, sites, quiet)))
        keys = ["site_id", "alert_start"]
        table = Table.like(
            SITE_ALERTS, fragments_df, partition_by=("clear_month",), sort_by=keys
        )
        txn.create(table)
        first_month = fragments_df.agg(
            F.min(month_key(local_date("alert_start")))
        ).first()[0]
        if first_month is None:
            return
        existing_df = txn.read(table).filter(F.col("clear_month") >= first_month)
        overlapping_df = stage(find_overlapping_alerts(existing_df, fragments_df))
        merged_df = stage(
            with_clear_month(merge_alerts(overlapping_df.unionByName(fragments_df)))
        )
        months = partition_values(overlapping_df.unionByName(merged_df), "clear_month")
        unchanged_df = existing_df.filter(F.col("clear_month").isin(months)).join(
            overlapping_df, keys, "left_anti"
        )
        txn.replace_partitions(
            table,
            months,
            unchanged_df.unionByName(merged_df).hint("rebalance", "clear_month"),
        )

    return start_stream(strikes, store, SITE_ALERTS, process_batch, interval)
