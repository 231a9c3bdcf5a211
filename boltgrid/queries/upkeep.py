"""Store maintenance queries: corrections, archiving, boundary updates, validated refreshes and standard reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.analytics.summaries import rank_states
from boltgrid.operators.assignment import Mode
from boltgrid.operators.checksums import checksum, require_same_rows
from boltgrid.operators.filters import filter_by_viewport
from boltgrid.operators.joins import union_all
from boltgrid.plans import archive, layout, refresh, repair
from boltgrid.plans.boundaries import try_load_states
from boltgrid.plans.corrections import apply_corrections
from boltgrid.plans.enrich import apply_boundary_update, enrich_states
from boltgrid.plans.ingest import ingest_feed, ingest_feed_in_batches
from boltgrid.plans.load import bulk_load, import_tables
from boltgrid.plans.migrate import upgrade
from boltgrid.plans.reports import REPORTS, run_report
from boltgrid.queries.common import (
    CLASSIFIED_OBSERVATION_COLUMNS,
    VIEWPORT,
    event_location_columns,
    position,
    create_scratch_store,
)
from boltgrid.sources.dataset import read_input
from boltgrid.tables import DAILY_SUMMARY, MASTER, STRIKES, STRIKES_BY_LOCATION


def apply_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply resent feed rows as corrections and return the strikes table with updated rows flagged."""
    store = create_scratch_store(spark, data_dir, "strikes", "states")
    corrected = apply_corrections(store, read_input(spark, data_dir, "strike_feed"))
    return corrected.select(
        *CLASSIFIED_OBSERVATION_COLUMNS,
        *position(),
        "state_id",
        "strike_year",
        "revised",
    )


def archive_old_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per year after each stage: archive years before 2023, ingest the feed and archive again."""
    store = create_scratch_store(spark, data_dir, "strikes", "states")
    archive_path = str(store.root / "archive")
    counts = []

    archive.archive_years(store, archive_path, first_kept_year=2023)
    counts.append(archive.rows_per_year(store.current()))
    ingest_feed(store, read_input(spark, data_dir, "strike_feed"))
    refresh.update(store)
    counts.append(archive.rows_per_year(store.current()))
    archive.archive_years(store, archive_path, first_kept_year=2023)
    counts.append(archive.rows_per_year(store.current()))
    return _union_with_stage(counts)


def gated_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict refresh result after each stage: load, deduplicate, disambiguate state names and backfill."""
    store = create_scratch_store(spark, data_dir, "states")
    upgrade(store)

    def attempt_refresh() -> DataFrame:
        report = refresh.strict_refresh(store)
        strike_count_exprs = (
            (MASTER, F.count("*")),
            (DAILY_SUMMARY, F.coalesce(F.sum("total_strikes"), F.lit(0))),
        )
        return union_all(
            [
                store.read(table).agg(
                    F.lit(table.name).alias("table_name"),
                    F.lit(report[f"{table.name}_key_breaches"])
                    .cast("bigint")
                    .alias("broken_keys"),
                    F.lit(report["published"]).alias("published"),
                    F.count("*").alias("row_count"),
                    strike_count.alias("total_strikes"),
                )
                for table, strike_count in strike_count_exprs
            ]
        )

    import_tables(store, strikes=read_input(spark, data_dir, "strikes"))
    attempts = [attempt_refresh()]
    repair.remove_duplicates(store, update=False)
    attempts.append(attempt_refresh())
    repair.disambiguate_state_names(store)
    attempts.append(attempt_refresh())
    bulk_load(store, read_input(spark, data_dir, "strike_backfill"))
    attempts.append(attempt_refresh())
    return _union_with_stage(attempts)


def guard_state_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to reload the states from the incoming boundaries and report the impact on every state id in use."""
    store = create_scratch_store(spark, data_dir, "strikes", "states")
    upgrade(store)
    return try_load_states(store, read_input(spark, data_dir, "boundary_features"))


def maintain_location_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a viewport from the location-clustered table after clustering, batched ingest and filling null state ids."""
    store = create_scratch_store(spark, data_dir, "strikes", "states")

    def verify_and_read_viewport() -> DataFrame:
        clustered = layout.read_by_location(store.current())
        table_name = STRIKES_BY_LOCATION.name
        require_same_rows(
            table_name,
            checksum(store.read(STRIKES), STRIKES.columns),
            checksum(clustered, STRIKES.columns),
        )
        return filter_by_viewport(clustered, *VIEWPORT).select(
            *event_location_columns(), "radiance", "state_id"
        )

    layout.cluster_by_location(store)
    results = [verify_and_read_viewport()]
    ingest_feed_in_batches(store, read_input(spark, data_dir, "strike_feed"), batches=2)
    results.append(verify_and_read_viewport())
    enrich_states(store, Mode.FILL)
    results.append(verify_and_read_viewport())
    return _union_with_stage(results)


def reassign_changed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the boundary update and return the stored strikes with reassigned rows flagged."""
    store = create_scratch_store(spark, data_dir, "strikes", "states")
    strikes = apply_boundary_update(
        store, read_input(spark, data_dir, "boundary_features")
    )
    return strikes.select(
        *event_location_columns(), "old_state_id", "state_id", "reassigned"
    )


def serve_store_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard reports after ingest and state assignment, with map points aggregated by state."""
    store = create_scratch_store(spark, data_dir, "strikes", "states")
    ingest_feed(store, read_input(spark, data_dir, "strike_feed"))
    enrich_states(store)
    reports = {name: run_report(store.current(), name) for name in REPORTS}
    reports["map_points"] = rank_states(reports["map_points"]).drop("strike_rank")
    combined = union_all(
        [df.withColumn("report", F.lit(name)) for name, df in reports.items()],
        ragged=True,
    )
    return combined.select(
        "report",
        "state_name",
        "total_strikes",
        "avg_radiance",
        "max_radiance",
        "strike_rank",
    )


def _union_with_stage(results: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        [
            df.select(F.lit(stage).alias("stage"), "*")
            for stage, df in enumerate(results, start=1)
        ]
    )
