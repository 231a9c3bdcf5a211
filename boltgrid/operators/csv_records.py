"""Parse lines from multiple CSV files into records, using each file's own header.

Input rows have ``file_name``, ``line_id`` and ``line_text``. A file's header is the line with the lowest id. Files
are never collected: only the small header table is joined to the lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import CSV_COLUMNS, ERRORS_COLUMN, FEED_FIELDS
from boltgrid.functions.csv_text import quote, split_fields, split_values
from boltgrid.functions.numbers import floor_div
from boltgrid.operators.joins import join_lookup

_LINES_PER_REJECT_PART = 2_000_000


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header, whether all required columns are present, and its record count."""
    files = lines.groupBy("file_name").agg(
        F.min("line_id").alias("header_id"),
        F.min_by("line_text", "line_id").alias("header_text"),
        F.count_if(F.col("line_text") != "").alias("filled_lines"),
    )
    header = F.col("header_text")
    column_names = F.col("names")
    parsed = files.withColumn(
        "names", F.when(header != "", split_values(header)).otherwise(F.array())
    )
    missing_columns = F.array_except(F.lit(list(CSV_COLUMNS)), column_names)
    return parsed.select(
        "file_name",
        "header_id",
        "header_text",
        "names",
        (F.size(missing_columns) == 0).alias("accepted"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        F.size(F.filter(column_names, lambda name: ~name.isin(*CSV_COLUMNS))).alias(
            "extra_columns"
        ),
        (F.col("filled_lines") - (header != "").cast("int")).alias("data_lines"),
    )


def parse_records(
    lines: DataFrame, headers: DataFrame, optional: Sequence[str] = ()
) -> DataFrame:
    """Parse the non-empty data lines of each accepted file into untrimmed string fields.

    A duplicate column name resolves to its last position. Missing fields become empty strings and extra fields are
    ignored. An ``optional`` column is null for files whose header omits it.
    """
    field_to_column = {
        **dict(zip(FEED_FIELDS, CSV_COLUMNS)),
        **{name: name for name in optional},
    }
    layouts = headers.filter("accepted").select(
        "file_name",
        "header_id",
        F.struct(
            *(
                _last_position(name).alias(field)
                for field, name in field_to_column.items()
            )
        ).alias("position"),
    )
    records = (
        join_lookup(lines.filter(F.col("line_text") != ""), layouts, ["file_name"])
        .filter(F.col("line_id") > F.col("header_id"))
        .withColumn("fields", split_values(F.col("line_text")))
    )

    def extract_field(field: str) -> Column:
        position = F.col("position")[field]
        return F.when(
            position.isNotNull(), F.coalesce(F.get("fields", position), F.lit(""))
        ).alias(field)

    return records.select(
        "file_name", "line_id", "line_text", *map(extract_field, field_to_column)
    )


def _last_position(name: str) -> Column:
    reverse_position = F.array_position(F.reverse("names"), name)
    return F.when(reverse_position > 0, F.size("names") - reverse_position).cast("int")


def format_reject_lines(rejected: DataFrame, headers: DataFrame) -> DataFrame:
    """Format each file's rejected records as CSV lines with the original header, raw fields and an errors column.

    To keep the errors column aligned, short records are padded and extra fields are placed after it.
    Rejects from a large file are split into parts, each with a header, so no single task writes them all.
    Each part is contained in one output partition.
    """
    layouts = headers.select(
        "file_name", "header_id", "header_text", F.size("names").alias("width")
    )
    part = floor_div(F.col("line_id"), _LINES_PER_REJECT_PART)
    records = join_lookup(rejected, layouts, ["file_name"]).withColumn("part", part)
    fields = F.array_insert(
        split_fields(F.col("line_text")),
        F.col("width") + 1,
        quote(F.col(ERRORS_COLUMN)),
    )
    data_lines = records.select(
        "file_name", "part", "line_id", F.array_join(fields, ",", "").alias("line_text")
    )
    header_lines = records.select(
        "file_name",
        "part",
        F.col("header_id").alias("line_id"),
        F.concat("header_text", F.lit(f",{ERRORS_COLUMN}")).alias("line_text"),
    ).distinct()
    return header_lines.unionByName(data_lines).repartition("file_name", "part")
