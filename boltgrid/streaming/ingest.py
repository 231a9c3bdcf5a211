"""Streaming ingestion from a feed stream or a CSV landing directory."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boltgrid.operators.validation import require_columns
from boltgrid.plans.csv_ingest import (
    CSV_INGEST_OPTIONS,
    LEDGER,
    ingest_text,
    require_disjoint_paths,
)
from boltgrid.plans.ingest import FEED_COLUMNS, IngestOptions, ingest_batch
from boltgrid.sources.csv_files import read_text_stream, with_empty_files
from boltgrid.sources.store import Transaction, Store
from boltgrid.streaming.runner import start_stream


def start_feed_ingest(
    feed: DataFrame,
    store: Store,
    options: IngestOptions = IngestOptions(),
    interval: str | None = None,
) -> StreamingQuery:
    """Validate, quarantine, deduplicate and append each micro-batch, recording row counts in the commit history.

    Event IDs never expire from deduplication, because each batch is checked against the strikes table itself.
    """
    require_columns(feed, FEED_COLUMNS)
    options.rejects.tidy(store)
    return start_stream(
        feed,
        store,
        f"ingest_{options.source}",
        partial(ingest_batch, options=options),
        interval,
    )


def start_folder_ingest(
    store: Store,
    input_dir: str,
    reject_path: str,
    options: IngestOptions = CSV_INGEST_OPTIONS,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest each new file under a directory exactly once, and record it in the file ledger.

    Producers should write to a name starting with ``.`` or ``_`` and rename the file when it is complete. A
    ``.parts`` directory must be read in a single micro-batch, so it is incompatible with ``max_files_per_trigger``.
    """
    require_disjoint_paths(store.spark, input_dir, str(store.root), reject_path)
    text_stream = read_text_stream(store.spark, input_dir, max_files_per_trigger)
    if not store.current().has(LEDGER):
        with store.change(f"create {LEDGER.name}") as txn:
            txn.create(LEDGER)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        text_df = with_empty_files(batch_df, input_dir, known=txn.read(LEDGER))
        ingest_text(txn, text_df, replace(options, reject_path=reject_path))

    return start_stream(
        text_stream, store, f"ingest_{options.source}", process_batch, interval
    )
