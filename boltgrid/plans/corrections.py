"""Corrections to stored strikes from resent feed rows, which the regular ingest skips as duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import COVERAGE, FEED_FIELDS, Area
from boltgrid.operators.assignment import assign_states, clear_states, index_states
from boltgrid.operators.joins import join_lookup
from boltgrid.operators.validation import validate_rows, require_columns, valid_strikes
from boltgrid.operators.views import prepare_strike_rows
from boltgrid.plans.ingest import FEED_COLUMNS
from boltgrid.plans.merge import partition_values
from boltgrid.plans.refresh import audit_derived, split_by_years, replace_years
from boltgrid.sources.scratch import scratch_scope, stage
from boltgrid.sources.store import Store, Table
from boltgrid.tables import STATES, STRIKES

# Audit table holding the previous version of each corrected row and the id of the feed row that corrected it.
REPLACED_STRIKES = Table(
    "replaced_strikes", {**STRIKES.columns, "correction_row_id": "bigint"}
)

_VALUE_COLUMNS = tuple(name for name in FEED_FIELDS if name != "event_id")


def apply_corrections(
    store: Store, feed: DataFrame, area: Area = COVERAGE
) -> DataFrame:
    """Update each stored strike from the latest valid feed row with the same event id. Unknown ids are ignored.

    A position change recomputes the strike's geometry and state, and a time change may move it to another year.
    Only the affected source and target year partitions are rewritten. Returns the strike table with ``revised``.
    """
    require_columns(feed, FEED_COLUMNS)
    with scratch_scope(), store.change("apply corrections") as txn:
        txn.create(REPLACED_STRIKES)
        latest = F.max_by(F.struct(*_VALUE_COLUMNS, "geom", "row_id"), "row_id").alias(
            "correction"
        )
        corrections = stage(
            valid_strikes(validate_rows(feed, area), "row_id")
            .groupBy("event_id")
            .agg(latest)
        )

        def join_corrections(strikes: DataFrame, how: str) -> DataFrame:
            return join_lookup(
                strikes,
                corrections,
                ["event_id"],
                how,
                condition=_any_column_differs(*_VALUE_COLUMNS),
            )

        outdated = stage(join_corrections(txn.read(STRIKES), "inner"))
        revised = stage(_build_corrected_rows(outdated, txn.read(STATES)))
        years = partition_values(
            outdated.select("strike_year").union(revised.select("strike_year")),
            "strike_year",
        )
        if years:
            txn.append(
                REPLACED_STRIKES,
                outdated.withColumn("correction_row_id", F.col("correction.row_id")),
            )

        affected, unaffected = split_by_years(
            txn.read(STRIKES).withColumn("revised", F.lit(False)), years
        )
        written = replace_years(
            txn,
            years,
            join_corrections(affected, "left_anti").unionByName(revised),
            ["revised"],
        )
        audit_derived(txn)
        txn.report.update(revised=revised.count(), rewritten_years=sorted(years))
    return written.unionByName(unaffected)


def _build_corrected_rows(outdated: DataFrame, states: DataFrame) -> DataFrame:
    position_changed = _any_column_differs("latitude", "longitude")
    relocated = clear_states(
        outdated.filter(position_changed).withColumn("geom", F.col("correction.geom"))
    )
    with_states = outdated.filter(~position_changed).unionByName(
        assign_states(relocated, index_states(states)).select(*outdated.columns)
    )
    corrected = prepare_strike_rows(
        with_states.withColumns(
            {name: F.col("correction")[name] for name in _VALUE_COLUMNS}
        )
    )
    return corrected.select(*STRIKES.columns, F.lit(True).alias("revised"))


def _any_column_differs(*columns: str) -> Column:
    """Check whether any of ``columns`` differs from its correction. Comparing structs makes this null-safe."""
    return F.struct(*columns) != F.struct(
        *(F.col("correction")[name].alias(name) for name in columns)
    )
