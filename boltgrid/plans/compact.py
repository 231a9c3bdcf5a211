"""Compaction of the small files created by frequent appends, without a full table rewrite."""

from boltgrid.plans.csv_ingest import LEDGER
from boltgrid.plans.refresh import COMPUTED_TABLES, refresh_incremental, mark_current
from boltgrid.sources.store import Store
from boltgrid.tables import STRIKES


def compact(store: Store, small_bytes: int = 2**30) -> dict[str, int]:
    """Compact appended batches smaller than ``small_bytes``. Returns the number of batches merged per table.

    Compacted strikes can no longer be distinguished by load batch, so downstream tables are refreshed first.
    """
    with store.change("compact") as txn:
        computed_tables = list(filter(txn.has, COMPUTED_TABLES))
        for table in computed_tables:
            refresh_incremental(txn, table)
        for table in filter(txn.has, (STRIKES, LEDGER, *computed_tables)):
            txn.report[table.name] = txn.gather(table, small_bytes)
        for table in computed_tables:
            mark_current(txn, table)
    return txn.report
