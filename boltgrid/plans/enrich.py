"""Jobs that assign and clear states in the stored strike table.

Each job first reads only the points and states to find the year partitions where an assignment changes, then rewrites
only those. Derived tables are refreshed in the same commit, and their duplicate keys are reported.
"""

import logging
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import BORDER_TOLERANCE
from boltgrid.operators.assignment import (
    Mode,
    assign_states,
    clear_states,
    index_states,
    reassign_states,
)
from boltgrid.operators.filters import assigned
from boltgrid.plans.boundaries import merge_states
from boltgrid.plans.merge import partition_values
from boltgrid.plans.refresh import audit_derived, split_by_years, replace_years
from boltgrid.sources.scratch import scratch_scope
from boltgrid.sources.store import Store
from boltgrid.tables import STATES, STRIKES

log = logging.getLogger(__name__)


def enrich_states(
    store: Store, mode: Mode = Mode.TWO_PASS, tolerance: float = BORDER_TOLERANCE
) -> DataFrame:
    """Assign states to the stored strikes. Returns the updated table with ``old_state_id`` and ``match_pass``.

    Row counts per pass are recorded in the store's history. In years that are not rewritten, every assigned strike
    is returned with a ``match_pass`` of ``stored``.
    """
    with scratch_scope(), store.change(f"assign states ({mode})") as txn:
        strikes = txn.read(STRIKES)
        index = index_states(txn.read(STATES), mode, tolerance)
        needs_assignment = F.lit(mode == Mode.OVERWRITE) | F.col("state_id").isNull()
        assignments = assign_states(
            strikes.filter(needs_assignment), index, mode
        ).unionByName(_with_unchanged_states(strikes.filter(~needs_assignment)))
        match_stats = (
            assignments.groupBy("strike_year", "match_pass")
            .agg(F.count("*"), F.bool_or(_is_state_changed()))
            .collect()
        )
        years = {year for year, _, _, has_changes in match_stats if has_changes}

        affected, unaffected = split_by_years(strikes, years)
        written = replace_years(
            txn,
            years,
            assign_states(affected, index, mode),
            ["old_state_id", "match_pass"],
        )
        audit_derived(txn)
        txn.report.update(
            sum(
                (
                    Counter({match_pass: count})
                    for _, match_pass, count, _ in match_stats
                ),
                Counter(),
            )
        )
        txn.report["rewritten_years"] = sorted(years)
    log.info("assigned states: %s", txn.report)
    return written.unionByName(_with_unchanged_states(unaffected))


def apply_boundary_update(
    store: Store, features: DataFrame, tolerance: float = BORDER_TOLERANCE
) -> DataFrame:
    """Upsert new boundaries into the state table and reassign the strikes they affect.

    Only strikes in grid cells where the old and new boundaries differ are rematched. All others keep their stored
    state, even if it is incorrect. Returns the strike table with ``old_state_id`` and ``reassigned``.
    """
    with store.change("adopt edition") as txn:
        old_states = txn.read(STATES)
        strikes = txn.read(STRIKES)
        merge_states(txn, features)
        boundary_diff = index_states(
            txn.read(STATES), tolerance=tolerance
        ).differences_from(old_states)
        years = partition_values(
            reassign_states(strikes, *boundary_diff).filter(_is_state_changed()),
            "strike_year",
        )

        affected, unaffected = split_by_years(strikes, years)
        written = replace_years(
            txn,
            years,
            reassign_states(affected, *boundary_diff),
            ["old_state_id", "reassigned"],
        )
        audit_derived(txn)
        txn.report["rewritten_years"] = sorted(years)
    return written.unionByName(reassign_states(unaffected, *boundary_diff))


def undo_enrichment(store: Store) -> None:
    """Clear every strike's state assignment, leaving all other columns unchanged."""
    with store.change("clear states") as txn:
        strikes = txn.read(STRIKES)
        years = partition_values(assigned(strikes), "strike_year")
        replace_years(txn, years, clear_states(split_by_years(strikes, years)[0]))
        audit_derived(txn)


def _with_unchanged_states(strikes: DataFrame) -> DataFrame:
    match_pass = F.when(F.col("state_id").isNull(), "none").otherwise("stored")
    return strikes.withColumns(
        {"old_state_id": F.col("state_id"), "match_pass": match_pass}
    )


def _is_state_changed() -> Column:
    return ~F.col("state_id").eqNullSafe(F.col("old_state_id"))
