"""Initial load of a store from state boundaries, historical strikes and a directory of CSV files."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from boltgrid.operators.assignment import (
    Mode,
    assign_states,
    clear_states,
    index_states,
)
from boltgrid.operators.views import prepare_strike_rows
from boltgrid.plans.boundaries import replace_states
from boltgrid.plans.csv_ingest import (
    CSV_INGEST_OPTIONS,
    ingest_text,
    require_disjoint_paths,
)
from boltgrid.plans.ingest import IngestOptions
from boltgrid.plans.migrate import create_tables
from boltgrid.plans.refresh import rebuild_derived
from boltgrid.sources.csv_files import scan_text
from boltgrid.sources.scratch import scratch_scope
from boltgrid.sources.store import Transaction, Store
from boltgrid.tables import STATES, STRIKES

log = logging.getLogger(__name__)

_PROGRESS = "install step"


def install(
    store: Store,
    features: DataFrame,
    strikes: DataFrame,
    csv_path: str,
    reject_path: str,
    options: IngestOptions = CSV_INGEST_OPTIONS,
) -> None:
    """Create the tables, load the boundaries, load the strikes with reassigned states, and ingest the CSV files.

    Derived tables are refreshed after the strike load and again after the CSV ingest, which assigns no states.
    Each step commits separately, so an interrupted run resumes from the first incomplete step.
    """
    csv_text = scan_text(store.spark, csv_path)
    require_disjoint_paths(store.spark, csv_path, str(store.root), reject_path)
    csv_options = replace(options, reject_path=reject_path, update_derived=True)
    steps = {
        "create tables": create_tables,
        "load states": lambda txn: replace_states(txn, features),
        "load strikes": lambda txn: _load_strikes(txn, strikes),
        "ingest files": lambda txn: ingest_text(txn, csv_text, csv_options),
    }
    completed_steps = store.current().progress.get(_PROGRESS, 0)
    for step_number, (name, step) in list(enumerate(steps.items(), start=1))[
        completed_steps:
    ]:
        with store.change(f"install: {name}") as txn:
            step(txn)
            txn.progress[_PROGRESS] = step_number
        log.info("installed step %d of %d: %s", step_number, len(steps), name)


def _load_strikes(txn: Transaction, strikes: DataFrame) -> None:
    """Load the strikes and rebuild the derived tables. States are assigned first to avoid a second write."""
    with scratch_scope():
        index = index_states(txn.read(STATES), Mode.FILL)
        txn.replace(
            txn.layout(STRIKES),
            assign_states(prepare_strike_rows(clear_states(strikes)), index, Mode.FILL),
        )
    rebuild_derived(txn)
