"""Raw feed ingestion: validate rows, quarantine invalid ones, deduplicate by event id and append new strikes."""

import logging
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import COVERAGE, FEED_FIELDS, Area
from boltgrid.operators.assignment import assign_states
from boltgrid.operators.batching import split_ordered_batches
from boltgrid.operators.checksums import checksum
from boltgrid.operators.dedup import filter_new_strikes, find_existing_rows
from boltgrid.operators.joins import join_lookup, union_all
from boltgrid.operators.polygon_index import PolygonIndex
from boltgrid.operators.validation import (
    validate_rows,
    is_valid,
    rejected_rows,
    require_columns,
    valid_strikes,
    clear_valid_raw_fields,
)
from boltgrid.operators.views import prepare_strike_rows
from boltgrid.plans.quarantine import FEED_ID_COLUMN, Quarantine
from boltgrid.plans.refresh import refresh_incremental, update_derived
from boltgrid.sources.scratch import scratch_scope, stage
from boltgrid.sources.store import Transaction, Store, Snapshot
from boltgrid.tables import ARCHIVED_IDS, STORED_IDS, STRIKES, STRIKES_BY_LOCATION

log = logging.getLogger(__name__)

# A feed has seven raw string fields plus a unique row_id assigned in read order.
FEED_COLUMNS = ("row_id", *FEED_FIELDS)


@dataclass(frozen=True)
class IngestOptions:
    """Ingestion settings for one source.

    ``source`` is the name under which rejects and checkpoints are stored. ``feed_id`` identifies a delivery, so that
    a corrected delivery can replace its rejects; it defaults to a checksum of the feed. Rejects are written under
    ``reject_path`` if set, otherwise to the store. ``states`` is an optional polygon index with a border tolerance,
    used to assign states to new strikes before writing. ``update_derived`` also updates the master table and the daily
    summary. If ``multiline`` is false, every line break ends a CSV record, even inside quotes.
    """

    source: str = "feed"
    feed_id: str | None = None
    area: Area = COVERAGE
    reject_path: str | None = None
    states: PolygonIndex | None = None
    update_derived: bool = False
    multiline: bool = True
    loaded_at: datetime | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]*", self.feed_id or "", re.ASCII):
            raise ValueError(
                "a feed_id names a folder, and may only have letters, digits, '_', '.' and '-'"
            )

    @property
    def quarantine(self) -> str:
        """The name of this source's quarantine table."""
        return f"{self.source}_rejects"

    @property
    def rejects(self) -> Quarantine:
        """This source's quarantine table and its storage location."""
        return Quarantine(self.quarantine, self.reject_path)


@dataclass(frozen=True)
class IngestCounts:
    """Row counts for one batch. ``inserted``, ``duplicates`` and ``rejected`` sum to ``total``."""

    total: int
    inserted: int
    duplicates: int
    rejected: int


def ingest_feed(
    store: Store, feed: DataFrame, options: IngestOptions = IngestOptions()
) -> IngestCounts:
    """Ingest a whole feed in one commit. The feed's previous rejects are replaced, so reruns are idempotent."""
    options = _with_feed_id(feed, options)
    with store.change(f"ingest {options.source}") as change:
        options.rejects.forget(change, options.feed_id)
        counts = ingest_batch(change, feed, options)
    options.rejects.tidy(store)
    return counts


def ingest_feed_in_batches(
    store: Store,
    feed: DataFrame,
    batches: int,
    options: IngestOptions = IngestOptions(),
    stop_after: int | None = None,
) -> list[IngestCounts]:
    """Ingest a feed's remaining rows in ``row_id`` order, in about ``batches`` batches with one commit each.

    Each commit includes the batch's strikes, its rejects and a checkpoint of its last ``row_id``. After a failure or
    an early exit via ``stop_after``, the next call resumes from that checkpoint with any number of batches.
    Checkpoints are keyed by the feed's checksum, so a feed with different content starts from its first row.
    """
    content_id = _content_id(feed)
    options, checkpoint_key = (
        replace(options, feed_id=options.feed_id or content_id),
        f"{options.source} {content_id} row_id",
    )
    if (checkpoint := store.current().progress.get(checkpoint_key)) is not None:
        log.info("%s: resuming after row_id %d", options.source, checkpoint)
        feed = feed.filter(F.col("row_id") > checkpoint)
    counts = []
    for last_row_id, batch in split_ordered_batches(feed, "row_id", batches)[
        :stop_after
    ]:
        with store.change(f"ingest {options.source}") as change:
            if checkpoint_key not in change.progress:
                options.rejects.forget(change, options.feed_id)
            counts.append(ingest_batch(change, batch, options))
            change.progress[checkpoint_key] = last_row_id
    options.rejects.tidy(store)
    return counts


def _with_feed_id(feed: DataFrame, options: IngestOptions) -> IngestOptions:
    require_columns(feed, FEED_COLUMNS)
    return replace(options, feed_id=options.feed_id or _content_id(feed))


def _content_id(feed: DataFrame) -> str:
    require_columns(feed, FEED_COLUMNS)
    return "{}-rows-{:016x}".format(*checksum(feed, dict(sorted(feed.dtypes))))


def ingest_batch(
    change: Transaction, batch: DataFrame, options: IngestOptions
) -> IngestCounts:
    """Ingest one batch within a transaction. Validation results are staged so the raw text is parsed only once."""
    with scratch_scope():
        lineage_cols = lineage_columns(batch)
        validated_df = stage(
            clear_valid_raw_fields(validate_rows(batch, options.area), *lineage_cols)
        )
        total, rejected = validated_df.agg(
            F.count("*"), F.count_if(~is_valid())
        ).first()
        inserted = append_new_strikes(
            change, valid_strikes(validated_df, *lineage_cols), ["row_id"], options
        ).count()
        if rejected:
            quarantine(change, rejected_rows(validated_df, options.area), options)
    counts = IngestCounts(total, inserted, total - inserted - rejected, rejected)
    change.report.update(asdict(counts))
    log.info("%s: %s", options.source, counts)
    return counts


def lineage_columns(feed: DataFrame) -> list[str]:
    """Return the names of the feed's lineage columns, which are stored with each strike."""
    return [name for name in ("file_name", "row_id") if name in feed.columns]


def append_new_strikes(
    change: Transaction,
    valid_df: DataFrame,
    order_by: Sequence[str],
    options: IngestOptions,
) -> DataFrame:
    """Append the first valid row per new event id, ordered by ``order_by``, and return the appended rows."""
    change.create(STRIKES)
    refresh_incremental(change, STORED_IDS)
    known_ids = union_all(
        [
            change.read(table)
            for table in (STORED_IDS, ARCHIVED_IDS)
            if change.has(table)
        ]
    )
    new_df = filter_new_strikes(valid_df, known_ids, order_by)
    if options.states:
        new_df = assign_states(new_df, options.states)
    appended_df = change.append(
        STRIKES,
        prepare_strike_rows(new_df, options.loaded_at).hint("rebalance", "strike_year"),
    )
    if change.has(STRIKES_BY_LOCATION):
        refresh_incremental(change, STRIKES_BY_LOCATION)
    if options.update_derived:
        update_derived(change)
    return appended_df


def quarantine(
    change: Transaction, rejected: DataFrame, options: IngestOptions
) -> None:
    """Append raw rejected rows to the source's quarantine table. A stream uses its source name as the feed id."""
    options.rejects.add(
        change,
        rejected.withColumn(FEED_ID_COLUMN, F.lit(options.feed_id or options.source)),
    )


def validate_feed(
    store: Store, feed: DataFrame, options: IngestOptions = IngestOptions("dry_run")
) -> DataFrame:
    """Dry run that writes no strikes: overwrite all the source's rejects with the invalid rows and return them."""
    with scratch_scope(), store.change(f"check {options.source}") as change:
        change.drop(options.quarantine)
        rejected = stage(rejected_rows(validate_rows(feed, options.area), options.area))
        if not rejected.isEmpty():
            quarantine(change, rejected, options)
    options.rejects.tidy(store)
    return options.rejects.read(change, feed, options.feed_id or options.source)


def reconcile_feed(
    version: Snapshot, feed: DataFrame, options: IngestOptions = IngestOptions()
) -> DataFrame:
    """Reconcile an ingested feed against the store to detect lost or duplicated rows.

    For each ``row_id``, return its ``outcome``, its parsed ``event_id``, the number of strikes with that id
    (``stored_copies``) and the number of times the row appears in the quarantine table (``reject_copies``).
    """
    valid_id = F.when(is_valid(), F.col("parsed.event_id")).alias("event_id")
    feed_ids = stage(validate_rows(feed, options.area).select("row_id", valid_id))
    stored_counts = stage(
        find_existing_rows(version.read(STRIKES), feed_ids)
        .groupBy("event_id")
        .agg(F.count("*").alias("stored_copies"), F.min("row_id").alias("stored_from"))
    )
    feed_rejects = options.rejects.read(
        version, feed, _with_feed_id(feed, options).feed_id
    )
    reject_counts = feed_rejects.groupBy("row_id").agg(
        F.count("*").alias("reject_copies")
    )
    outcome = (
        F.when(F.col("event_id").isNull(), "rejected")
        .when(F.col("stored_copies").isNull(), "lost")
        .when(F.col("stored_from") == F.col("row_id"), "inserted")
        .otherwise("duplicate")
    )
    return (
        join_lookup(feed_ids, stored_counts, ["event_id"], "left")
        .join(reject_counts, "row_id", "left")
        .select(
            "row_id",
            outcome.alias("outcome"),
            "event_id",
            "stored_copies",
            "reject_copies",
        )
        .fillna(0, ["reject_copies"])
    )
