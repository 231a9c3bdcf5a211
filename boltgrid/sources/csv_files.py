"""Read CSV records with per-file line numbers, in batch from a path or as a stream from a directory.

Large files are read in parallel blocks. The first pass only collects each block's line count and first line, so the
second can number and parse lines without a shuffle. The raw text is never copied or fully held in memory.

A directory named ``<name>.parts`` is treated as the single file ``<name>``, with its parts concatenated in name order.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boltgrid.functions.csv_text import leaves_quote_open
from boltgrid.operators.joins import join_lookup
from boltgrid.operators.quoted_lines import join_quoted_lines
from boltgrid.session import session_setting
from boltgrid.sources.files import SharedPath
from boltgrid.sources.scratch import stage

PARTS_SUFFIX = ".parts"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Split on line feeds only, so every other byte stays in its line. Byte order mark (BOM) detection relies on this.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a file, or recursively from a directory. Names starting with ``.`` or ``_`` are skipped.

    Each file also gets a placeholder row with a null line, so that zero-byte files are detected.
    """
    source_path = _require_existing_path(spark, path)
    text = spark.read.options(**_TEXT_OPTIONS).text(path)
    urls_df = _create_urls_df(spark, text.inputFiles())
    return _with_source_depth(
        _select_file_metadata(text).unionByName(urls_df, allowMissingColumns=True),
        source_path,
    )


def read_text_stream(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Like :func:`scan_text`, but stream non-empty files as they arrive, regardless of their modification time."""
    source_path = _require_existing_path(spark, input_dir)
    reader = spark.readStream.options(**_TEXT_OPTIONS, maxFileAge="100000d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _with_source_depth(
        _select_file_metadata(reader.text(input_dir)), source_path
    )


def with_empty_files(
    batch_df: DataFrame, input_dir: str, known: DataFrame
) -> DataFrame:
    """Add a row to a :func:`read_text_stream` batch for each zero-byte file whose ``file_name`` is not in ``known``."""
    spark = batch_df.sparkSession
    source_path = _require_existing_path(batch_df.sparkSession, input_dir)
    urls = spark.read.options(**_TEXT_OPTIONS).text(input_dir).inputFiles()
    files_df = _with_file_name(
        _with_source_depth(_create_urls_df(spark, urls), source_path)
    )
    new_files_df = files_df.filter(~F.col("url").contains(f"{PARTS_SUFFIX}/")).join(
        known, "file_name", "left_anti"
    )
    empty_urls = [
        file.url
        for file in new_files_df.collect()
        if not (source_path / file.file_name).size()
    ]
    return batch_df.unionByName(
        _with_source_depth(_create_urls_df(spark, empty_urls), source_path),
        allowMissingColumns=True,
    )


@contextmanager
def open_records(
    text: DataFrame, multiline: bool = True
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield two DataFrames, each file's first line and all records, with ``file_name``, ``line_id`` and ``line_text``.

    ``line_id`` is the 1-based line number within a file. With ``multiline``, quoted fields may contain line breaks.
    Consume the records inside the ``with`` block, which keeps Spark's file splits stable even if executors are lost.
    """
    spark = text.sparkSession
    with session_setting(
        spark,
        "spark.sql.files.minPartitionNum",
        str(spark.sparkContext.defaultParallelism),
    ):
        text = text.withColumn("position", F.monotonically_increasing_id())
        blocks_df = stage(_compute_block_metadata(text))
        first_lines_df = blocks_df.filter("opens_file").select(
            "file_name",
            F.lit(1).cast("long").alias("line_id"),
            _restore_byte_order_mark(F.col("first_line"), F.lit(True)),
        )
        joined_df = join_lookup(
            text, blocks_df.drop("depth", "first_line"), ["url", "offset"]
        )
        line_id = (
            F.col("position") - F.col("first_position") + F.col("lines_before") + 1
        )
        line_text = _restore_byte_order_mark(
            F.col("value"), F.col("position") == F.col("first_position")
        )
        records_df = joined_df.select("file_name", line_id.alias("line_id"), line_text)
        if multiline and not blocks_df.filter("leaves_quote_open").isEmpty():
            records_df = join_quoted_lines(records_df)
        yield _strip_carriage_return(first_lines_df), _strip_carriage_return(records_df)


def _compute_block_metadata(text: DataFrame) -> DataFrame:
    """Compute each block's ``file_name`` and ``lines_before``, plus its ``first_line`` where ``opens_file`` is true.

    Hadoop silently strips a leading BOM. This is detected as a three-byte difference between the file size and the
    total size of its lines, or a two-byte difference if the last line has no line feed.
    """
    blocks_df = text.groupBy("url", "offset", "depth").agg(
        F.min("position").alias("first_position"),
        F.count("value").alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.max("file_size").alias("file_size"),
        F.bool_or(leaves_quote_open(F.col("value"))).alias("leaves_quote_open"),
        F.min_by(F.when(F.col("offset") == 0, F.col("value")), "position").alias(
            "first_line"
        ),
    )
    file_window = Window.partitionBy("file_name").orderBy(
        F.col("lines") == 0, F.length("url"), "url", "offset"
    )
    missing_bytes = F.col("file_size") - F.sum("bytes").over(
        Window.partitionBy("file_name", "url")
    )
    return _with_file_name(blocks_df).withColumns(
        {
            "lines_before": F.sum("lines").over(file_window) - F.col("lines"),
            "opens_file": F.row_number().over(file_window) == 1,
            "lost_mark": (F.col("offset") == 0) & missing_bytes.isin(2, 3),
        }
    )


def _restore_byte_order_mark(line: Column, is_block_start: Column) -> Column:
    """Restore the BOM if it was stripped, so that headers are validated as they were sent."""
    return F.concat_ws(
        "", F.when(F.col("lost_mark") & is_block_start, _BYTE_ORDER_MARK), line
    ).alias("line_text")


def _strip_carriage_return(lines_df: DataFrame) -> DataFrame:
    text = F.col("line_text")
    return lines_df.withColumn(
        "line_text",
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text),
    )


def _require_existing_path(spark: SparkSession, path: str) -> SharedPath:
    source_path = SharedPath(spark, path)
    if not source_path.exists():
        raise FileNotFoundError(path)
    return source_path


def _create_urls_df(spark: SparkSession, urls: list[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))


def _select_file_metadata(text: DataFrame) -> DataFrame:
    metadata = F.col("_metadata")
    return text.select(
        metadata.file_path.alias("url"),
        metadata.file_size.alias("file_size"),
        metadata.file_block_start.alias("offset"),
        "value",
    )


def _with_source_depth(text: DataFrame, source_path: SharedPath) -> DataFrame:
    """Add ``depth``, the number of ``url`` segments up to the scanned directory or the scanned file's parent."""
    segments = [segment for segment in source_path.qualified().split("/") if segment]
    depth = len(segments) - (
        segments[-1].endswith(PARTS_SUFFIX) or not source_path.is_folder()
    )
    return text.withColumn("depth", F.lit(depth))


def _with_file_name(files_df: DataFrame) -> DataFrame:
    """Add ``file_name``, the ``url`` relative to the source, to each file or block. Too expensive to run per line."""
    strip_pattern = F.format_string(
        rf"^(?:[^/]++/++){{%d}}|\Q{PARTS_SUFFIX}\E/.*", "depth"
    )
    relative_path = F.regexp_replace("url", strip_pattern, F.lit(""))
    return files_df.withColumn(
        "file_name", F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    )
