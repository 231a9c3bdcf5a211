"""Queries for parsing, validating and ingesting the strike feed."""

from pyspark.sql import DataFrame, SparkSession

from boltgrid.domain import ERRORS_COLUMN, FEED_FIELDS
from boltgrid.operators.csv_records import parse_records, parse_file_headers
from boltgrid.operators.dedup import compare_resent
from boltgrid.operators.validation import (
    validate_rows,
    rule_failures_per_file,
    valid_strikes,
    with_parsed_fields,
)
from boltgrid.plans import ingest
from boltgrid.plans.repair import replay_swapped
from boltgrid.queries.common import (
    CLASSIFIED_OBSERVATION_COLUMNS,
    output_path,
    position,
    create_scratch_store,
)
from boltgrid.sources.dataset import read_input, read_inputs
from boltgrid.sources.scratch import stage
from boltgrid.sources.store import Store
from boltgrid.tables import STRIKES


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming file's header and report its missing required columns and record count."""
    headers = parse_file_headers(read_input(spark, data_dir, "csv_lines"))
    return headers.select(
        "file_name", "accepted", "missing_columns", "extra_columns", "data_lines"
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted files into raw string fields, mapping columns by each file's header."""
    lines = read_input(spark, data_dir, "csv_lines")
    records = parse_records(
        lines, stage(parse_file_headers(lines)), optional=["remark"]
    )
    return records.select("line_id", "file_name", *FEED_FIELDS, "remark")


def feed_parsed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row into typed fields, with null for unparseable values."""
    return with_parsed_fields(read_input(spark, data_dir, "strike_feed")).select(
        "row_id", "parsed.*"
    )


def feed_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that pass validation, cast to their storage types."""
    valid_rows = valid_strikes(
        validate_rows(read_input(spark, data_dir, "strike_feed")), "row_id"
    )
    return valid_rows.select("row_id", *CLASSIFIED_OBSERVATION_COLUMNS, *position())


def feed_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows as CSV and read them back with their validation errors."""
    options = ingest.IngestOptions(reject_path=output_path(spark, "rejects"))
    rejected_rows = ingest.validate_feed(
        Store.temporary(spark), read_input(spark, data_dir, "strike_feed"), options
    )
    return rejected_rows.select(
        "row_id", *FEED_FIELDS, "remark", rejected_rows[ERRORS_COLUMN].alias("errors")
    )


def feed_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming event IDs that already exist, with counts of resent rows that differ from the stored values."""
    feed, strikes = read_inputs(spark, data_dir, "strike_feed", "strikes")
    return compare_resent(
        stage(
            valid_strikes(validate_rows(feed), "row_id").select("row_id", *FEED_FIELDS)
        ),
        strikes,
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per feed file and rule."""
    return rule_failures_per_file(
        validate_rows(read_input(spark, data_dir, "strike_feed"))
    )


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return the full strikes table."""
    store = create_scratch_store(spark, data_dir, "strikes")
    ingest.ingest_feed(store, read_input(spark, data_dir, "strike_feed"))
    return store.read(STRIKES).select(
        *CLASSIFIED_OBSERVATION_COLUMNS, *position(), "state_id", "strike_year"
    )


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt batched ingestion after the first commit, resume from disk, and reconcile every feed row."""
    feed = read_input(spark, data_dir, "strike_feed")
    interrupted_store = create_scratch_store(spark, data_dir, "strikes")
    ingest.ingest_feed_in_batches(interrupted_store, feed, batches=3, stop_after=1)
    resumed_store = Store(spark, str(interrupted_store.root))
    ingest.ingest_feed_in_batches(resumed_store, feed, batches=2)
    return ingest.reconcile_feed(resumed_store.current(), feed)


def replay_swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, then repair and replay rejected rows whose latitude and longitude were swapped."""
    store = create_scratch_store(spark, data_dir, "strikes")
    ingest.ingest_feed(store, read_input(spark, data_dir, "strike_feed"))
    return replay_swapped(store)
