"""Data repair jobs: deduplicate strikes, disambiguate state names and replay rejects with swapped coordinates."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.operators.dedup import deduplicate_by_id, split_duplicates
from boltgrid.operators.validation import validate_rows, valid_strikes
from boltgrid.plans.ingest import IngestOptions, append_new_strikes, lineage_columns
from boltgrid.plans.load import resolve_rewrite_input
from boltgrid.plans.quarantine import FEED_ID_COLUMN
from boltgrid.plans.refresh import update_derived
from boltgrid.sources.scratch import scratch_scope, stage
from boltgrid.sources.store import Store, Table
from boltgrid.tables import STATES, STRIKES

log = logging.getLogger(__name__)

# Audit table of all rows that repairs have removed from the strike table.
REMOVED_STRIKES = Table("removed_strikes", STRIKES.columns)

# Audit table of successfully replayed rejects, with corrected values. The outcome is 'inserted' or 'duplicate'.
REPLAYED_ROWS = Table(
    "replayed_rows",
    {
        **{
            name: STRIKES.columns[name]
            for name in (
                "row_id",
                "event_id",
                "latitude",
                "longitude",
                "strike_time",
                "radiance",
                "flash_type",
            )
        },
        "outcome": "string",
    },
)


def remove_duplicates(
    store: Store, strikes: DataFrame | None = None, update: bool = True
) -> DataFrame:
    """Keep the first stored row per event id, and return the result with each id's original row count in ``copies``.

    Reads the strike table unless ``strikes`` is provided to replace it. If ``update`` is false, the derived
    tables remain stale until a later refresh, such as a strict refresh.
    """
    with scratch_scope(), store.change("remove repeats") as txn:
        deduplicated_df, duplicates_df = split_duplicates(
            resolve_rewrite_input(txn, strikes)
        )
        written_df = txn.replace(txn.layout(STRIKES), deduplicated_df, also=["copies"])
        txn.report["removed"] = txn.append(REMOVED_STRIKES, duplicates_df).count()
        if update:
            update_derived(txn)
    log.info("repeated strikes: %s", txn.report)
    return written_df


def disambiguate_state_names(store: Store) -> None:
    """Suffix duplicate state names with the state id, so that grouping by name does not merge different states."""
    with store.change("number namesakes") as txn:
        is_duplicate = F.count("*").over(Window.partitionBy("state_name")) > 1
        unique_name = F.concat_ws(
            " ", "state_name", F.when(is_duplicate, F.col("state_id").cast("string"))
        )
        txn.replace(STATES, txn.read(STATES).withColumn("state_name", unique_name))


def replay_swapped(store: Store, options: IngestOptions = IngestOptions()) -> DataFrame:
    """Reingest and return the quarantined rows that pass validation once latitude and longitude are swapped.

    Replayed rows are removed from quarantine, so the operation is idempotent. All other rejects are unchanged.
    """
    with scratch_scope(), store.change(f"replay {options.quarantine}") as txn:
        txn.create(REPLAYED_ROWS)
        if not txn.has(options.quarantine):
            return txn.read(REPLAYED_ROWS).limit(0)
        rejected_df = txn.read(options.quarantine)
        swapped_df = rejected_df.withColumns(
            {"latitude": F.col("longitude"), "longitude": F.col("latitude")}
        )
        repaired_df = stage(
            valid_strikes(
                validate_rows(swapped_df, options.area),
                FEED_ID_COLUMN,
                *lineage_columns(rejected_df),
            )
        )
        key_cols = ["row_id", FEED_ID_COLUMN]
        appended_df = append_new_strikes(txn, repaired_df, key_cols, options)

        txn.drop(options.quarantine)
        options.rejects.add(
            txn,
            rejected_df.join(repaired_df, key_cols, "left_anti").select(
                *rejected_df.columns
            ),
        )
        inserted_keys = deduplicate_by_id(
            repaired_df.select("event_id", *key_cols), key_cols
        ).join(appended_df, "event_id", "left_semi")
        outcomes_df = repaired_df.join(
            inserted_keys.select(*key_cols, F.lit("inserted").alias("outcome")),
            key_cols,
            "left",
        )
        replayed_df = txn.append(
            REPLAYED_ROWS, outcomes_df.fillna("duplicate", ["outcome"])
        )
    options.rejects.tidy(store)
    return replayed_df
