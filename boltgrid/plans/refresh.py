"""Full, incremental and per-year refreshes of the tables computed from the strike table."""

import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.times import months_of
from boltgrid.operators.constraints import repeated_keys
from boltgrid.operators.dedup import id_words, repeated_ids
from boltgrid.operators.hilbert import along_curve
from boltgrid.operators.views import (
    DAILY_KEYS,
    daily_summary,
    master_rows,
    merge_daily_summaries,
)
from boltgrid.plans.merge import Combine, accumulate_on, merge_into
from boltgrid.sources.scratch import scratch_scope, stage
from boltgrid.sources.store import Transaction, Store, Table, Snapshot
from boltgrid.tables import (
    DAILY_SUMMARY,
    DERIVED_TABLES,
    MASTER,
    STATES,
    STORED_IDS,
    STRIKES,
    STRIKES_BY_LOCATION,
)

log = logging.getLogger(__name__)

COMPUTED_TABLES = (*DERIVED_TABLES, STORED_IDS, STRIKES_BY_LOCATION)


@dataclass(frozen=True)
class _DerivedTableSpec:
    """Defines how a table's ``rows`` derive from strikes and ``lookups``. New rows are appended unless ``combine`` is set.

    ``partitions`` maps years to partition values. ``breaches`` finds unique key violations.
    """

    rows: Callable[..., DataFrame]
    lookups: tuple[Table, ...] = ()
    partitions: Callable[[Iterable[int]], list[int]] | None = list
    breaches: Callable[[DataFrame], DataFrame] | None = None
    combine: Combine | None = None


_RECIPES = {
    MASTER.name: _DerivedTableSpec(master_rows, (STATES,), breaches=repeated_ids),
    DAILY_SUMMARY.name: _DerivedTableSpec(
        lambda strikes, states: daily_summary(strikes, states).repartition(
            "strike_month"
        ),
        (STATES,),
        partitions=months_of,
        breaches=lambda summary_df: repeated_keys(
            summary_df, ("strike_date", "state_name")
        ),
        combine=accumulate_on(DAILY_KEYS, merge_daily_summaries),
    ),
    STORED_IDS.name: _DerivedTableSpec(id_words, partitions=None),
    STRIKES_BY_LOCATION.name: _DerivedTableSpec(along_curve),
}


def refresh(store: Store) -> dict[str, int]:
    """Rebuild both derived tables and audit their unique keys. Readers see the previous snapshot until the commit.

    Returns the number of duplicate keys per table; the keys are written to the ``<name>_key_breaches`` tables.
    """
    with store.change("refresh") as txn:
        rebuild_derived(txn)
        audit_derived(txn)
    return txn.report


def strict_refresh(store: Store) -> dict[str, int]:
    """Like :func:`refresh`, but leave both tables unchanged if either would violate its unique key.

    Keys are checked against the base tables, so a failed check writes only the duplicate keys. The returned
    report also indicates whether the tables were ``published``.
    """
    with scratch_scope(), store.change("strict refresh") as txn:
        summary_df = stage(_computed(txn, DAILY_SUMMARY, txn.read(STRIKES)))
        violation_count = _audit_unique_key(
            txn, MASTER, txn.read(STRIKES)
        ) + _audit_unique_key(txn, DAILY_SUMMARY, summary_df)
        txn.report["published"] = not violation_count
        if not violation_count:
            for table, df in (
                (MASTER, _computed(txn, MASTER, txn.read(STRIKES))),
                (DAILY_SUMMARY, summary_df),
            ):
                txn.replace(table, df)
                mark_current(txn, table)
    return txn.report


def refresh_from(
    store: Store, table: Table, strikes: DataFrame, states: DataFrame
) -> dict[str, int]:
    """Like :func:`refresh`, but for a single derived table whose base tables are external to the store."""
    with store.change(f"refresh {table.name}") as txn:
        _audit_unique_key(
            txn, table, txn.replace(table, _RECIPES[table.name].rows(strikes, states))
        )
    return txn.report


def update(store: Store) -> None:
    """Refresh the derived tables, incrementally wherever that is equivalent to a full rebuild."""
    with store.change("update") as txn:
        update_derived(txn)


def rebuild_derived(txn: Transaction) -> None:
    """Rebuild both derived tables from the base tables, including this transaction's uncommitted writes."""
    for table in DERIVED_TABLES:
        rebuild(txn, table)


def update_derived(txn: Transaction) -> None:
    """Incrementally refresh the derived tables and the location-clustered copy, skipping any that do not exist."""
    for table in filter(txn.has, (*DERIVED_TABLES, STRIKES_BY_LOCATION)):
        refresh_incremental(txn, table)


def audit_derived(txn: Transaction) -> None:
    """Create or refresh both derived tables, and audit the unique keys of any that changed since their last audit."""
    for table in DERIVED_TABLES:
        refresh_incremental(txn, table)
        audit_table = _key_violations_table_name(table)
        if txn.has(audit_table) and txn.made_from(txn.definition(audit_table)) == {
            table.name: txn.position(table)
        }:
            txn.report[audit_table] = txn.read(audit_table).count()
        else:
            _audit_unique_key(txn, table, txn.read(table))
            txn.record_sources(txn.definition(audit_table), [table])


def replace_years(
    txn: Transaction, years: Collection[int], df: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the strike partitions for ``years`` and return the written rows. ``df`` must not add new event ids.

    Files for other years are untouched in both the strike table and its dependent tables. A dependent table that
    cannot be refreshed incrementally is left for :func:`refresh_incremental` to rebuild later.
    """
    if not years:
        return df.select(*STRIKES.columns, *also).limit(0)
    incremental_tables = [
        table for table in COMPUTED_TABLES if appended_since(txn, table) is not None
    ]
    for table in incremental_tables:
        refresh_incremental(txn, table)
    written_df = txn.replace_partitions(STRIKES, years, df, also)
    for table in incremental_tables:
        if partitions_for_years := _RECIPES[table.name].partitions:
            txn.replace_partitions(
                table, partitions_for_years(years), _computed(txn, table, written_df)
            )
        mark_current(txn, table)
    return written_df


def split_by_years(
    strikes: DataFrame, years: Collection[int]
) -> tuple[DataFrame, DataFrame]:
    """Split stored strikes into those within ``years`` and the rest."""
    in_years = F.col("strike_year").isin(list(years))
    return strikes.filter(in_years), strikes.filter(~in_years)


def rebuild(txn: Transaction, table: Table) -> None:
    """Recompute a table from all strikes."""
    drop_derived(txn, table)
    txn.replace(table, _computed(txn, table, txn.read(STRIKES)))
    mark_current(txn, table)


def refresh_incremental(txn: Transaction, table: Table) -> None:
    """Apply the strikes appended since a table's last refresh. Fall back to a full rebuild if anything else changed."""
    appended_df = appended_since(txn, table)
    if appended_df is None:
        rebuild(txn, table)
    elif txn.made_from(table)[STRIKES.name] != txn.position(STRIKES):
        incremental_df = _computed(txn, table, appended_df)
        if combine := _RECIPES[table.name].combine:
            with scratch_scope():
                merge_into(txn, table, incremental_df, combine)
        else:
            txn.append(table, incremental_df)
        mark_current(txn, table)


def appended_since(version: Snapshot, table: Table) -> DataFrame | None:
    """Return strikes appended since a table's last refresh, or ``None`` if it is missing or needs a full rebuild."""
    source_positions = version.made_from(table)
    if source_positions is None or version.definition(table).columns != table.columns:
        return None
    lookups_unchanged = all(
        source_positions[lookup.name] == version.position(lookup)
        for lookup in _RECIPES[table.name].lookups
    )
    return (
        version.read_after(STRIKES, source_positions[STRIKES.name])
        if lookups_unchanged
        else None
    )


def mark_current(txn: Transaction, table: Table) -> None:
    """Record that a table is up to date with its base tables."""
    txn.record_sources(table, (STRIKES, *_RECIPES[table.name].lookups))


def drop_derived(txn: Transaction, table: Table) -> None:
    """Drop a derived table and its key violations table, if they exist."""
    txn.drop(table)
    txn.drop(_key_violations_table_name(table))


def _computed(txn: Transaction, table: Table, strikes: DataFrame) -> DataFrame:
    spec = _RECIPES[table.name]
    return spec.rows(strikes, *map(txn.read, spec.lookups))


def _key_violations_table_name(table: Table) -> str:
    return f"{table.name}_key_breaches"


def _audit_unique_key(txn: Transaction, table: Table, df: DataFrame) -> int:
    """Write the duplicate keys in ``df`` to the key violations table for ``table``, and return their count."""
    audit_table = _key_violations_table_name(table)
    with scratch_scope():
        duplicate_keys = _RECIPES[table.name].breaches(df)
        txn.report[audit_table] = count = txn.replace(
            Table.like(audit_table, duplicate_keys), duplicate_keys
        ).count()
    if count:
        log.warning(
            "%d key values repeat in %s; see table %s", count, table.name, audit_table
        )
    return count
