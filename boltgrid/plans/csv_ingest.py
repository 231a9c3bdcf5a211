"""CSV ingestion that parses each file using its own header and records the outcome in a ledger."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.functions.measures import summed_count
from boltgrid.operators.csv_records import (
    parse_records,
    parse_file_headers,
    format_reject_lines,
)
from boltgrid.operators.validation import (
    CHECK_COLUMNS,
    validate_rows,
    is_valid,
    rejected_rows,
    valid_strikes,
    clear_valid_raw_fields,
)
from boltgrid.plans.ingest import IngestOptions, append_new_strikes
from boltgrid.plans.reject_files import replace_reject_files
from boltgrid.sources.csv_files import open_records, scan_text
from boltgrid.sources.files import SharedPath
from boltgrid.sources.scratch import scratch_scope, stage
from boltgrid.sources.store import Transaction, Store, Table

log = logging.getLogger(__name__)

CSV_INGEST_OPTIONS = IngestOptions(source="files")

_COUNTS = ("total", "inserted", "duplicates", "rejected")

# One row per file and run. The status is 'loaded', or 'refused' if required columns are missing.
# first_time and last_time give the strike time range of the inserted rows.
LEDGER = Table(
    "file_ledger",
    {
        "file_name": "string",
        "status": "string",
        **dict.fromkeys(_COUNTS, "bigint"),
        "first_time": "timestamp",
        "last_time": "timestamp",
        "missing_columns": "string",
        "version": "bigint",
    },
)


def ingest_csv(
    spark: SparkSession,
    input_path: str,
    store_path: str,
    reject_path: str,
    options: IngestOptions = CSV_INGEST_OPTIONS,
) -> DataFrame:
    """Ingest a CSV file, or all files under a directory in name order, in one commit. Returns their ledger rows.

    Loading a file overwrites its previous rejects under ``reject_path``. If a file is refused (for example, because
    it is zero bytes), its previous rejects are preserved.
    """
    text = scan_text(spark, input_path)
    require_disjoint_paths(spark, input_path, store_path, reject_path)
    with Store(spark, store_path).change(f"ingest {input_path}") as txn:
        return ingest_text(txn, text, replace(options, reject_path=reject_path))


def require_disjoint_paths(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise if an output path is inside the input path, where the next run would ingest the output as new files."""
    for path in output_paths:
        if SharedPath(spark, input_path).holds(SharedPath(spark, path)):
            raise ValueError(f"output {path} must lie outside the input {input_path}")


def ingest_text(txn: Transaction, text: DataFrame, options: IngestOptions) -> DataFrame:
    """Ingest scanned files in a transaction, writing new strikes, rejects and ledger rows. Returns the ledger rows."""
    with scratch_scope():
        with open_records(text, options.multiline) as (first_lines, lines):
            headers = stage(parse_file_headers(first_lines))
            records = validate_rows(parse_records(lines, headers), options.area).select(
                *lines.columns, *CHECK_COLUMNS
            )
            validated = stage(clear_valid_raw_fields(records, "file_name", "line_id"))
        valid = valid_strikes(validated, "file_name", "line_id").withColumnRenamed(
            "line_id", "row_id"
        )
        inserted = append_new_strikes(txn, valid, ["file_name", "row_id"], options)
        entries = _build_ledger_rows(headers, validated, inserted).withColumn(
            "version", F.lit(txn.number)
        )
        ledger = txn.append(LEDGER, entries)

        refused_count = F.count_if(F.col("status") == "refused").alias("refused_files")
        totals = ledger.agg(refused_count, *map(summed_count, _COUNTS)).first()
        rejects = (
            format_reject_lines(rejected_rows(validated, options.area), headers)
            if totals.rejected
            else None
        )
        replace_reject_files(options.reject_path, headers.filter("accepted"), rejects)
    txn.report.update(totals.asDict())
    log.info("%s: %s", options.source, totals.asDict())
    if totals.refused_files:
        log.warning(
            "%d files lack required columns; %s names them",
            totals.refused_files,
            LEDGER.name,
        )
    return ledger


def ledger_totals(ledger: DataFrame, group_key: str) -> DataFrame:
    """Aggregate ledger rows by a column, such as the run's ``version``. A group is refused if any of its files was."""
    return ledger.groupBy(group_key).agg(
        _status(F.bool_and(F.col("status") == "loaded")).alias("status"),
        *map(summed_count, _COUNTS),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _status(accepted: Column) -> Column:
    return F.when(accepted, "loaded").otherwise("refused")


def _build_ledger_rows(
    headers: DataFrame, validated: DataFrame, inserted: DataFrame
) -> DataFrame:
    input_stats = validated.groupBy("file_name").agg(
        F.count("*").alias("total"), F.count_if(~is_valid()).alias("rejected")
    )
    insert_stats = inserted.groupBy("file_name").agg(
        F.count("*").alias("inserted"),
        F.min("strike_time").alias("first_time"),
        F.max("strike_time").alias("last_time"),
    )
    return (
        headers.join(input_stats, "file_name", "left")
        .join(insert_stats, "file_name", "left")
        .fillna(0, ["total", "inserted", "rejected"])
        .withColumn("status", _status(F.col("accepted")))
        .withColumn(
            "duplicates", F.col("total") - F.col("inserted") - F.col("rejected")
        )
    )
