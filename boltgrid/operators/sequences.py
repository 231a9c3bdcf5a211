"""Row numbering, consecutive row pairing and gaps-and-islands grouping over ordered data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.operators.joins import union_all
from boltgrid.sources.scratch import stage


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers ordered by the unique key ``order_by``, without a single-partition sort.

    Sorted keys are numbered within each range partition, then offset by the row counts of the preceding partitions.
    """
    sorted_keys = df.select(*order_by).sort(*order_by)
    indexed_keys = stage(
        sorted_keys.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = indexed_keys.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_place").alias("last")
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("rows").over(Window.orderBy("_range")) - F.col("last")).alias("_shift"),
    )
    row_numbers = indexed_keys.join(offsets, "_range").select(
        *order_by, (F.col("_place") + F.col("_shift") + after).alias(output_col)
    )
    return df.join(row_numbers, list(order_by))


def consecutive_pairs(
    df: DataFrame, key: str, key_bits: int = 64, bucket_bits: int = 16
) -> DataFrame:
    """Pair each row with the next in ``key`` order, as the structs ``before`` and ``after``.

    Keys must be unique signed integers that fit in ``key_bits``. To avoid a single-partition sort, adjacent rows are
    paired within key buckets, then across bucket boundaries within progressively wider buckets. A window partition
    never has more than ``2 ** bucket_bits`` rows.
    """
    spans = df.select(
        F.col(key).alias("place"),
        F.struct("*").alias("first"),
        F.struct("*").alias("last"),
    )

    def aggregate_endpoint(
        endpoint: str, agg_func: Callable[[Column, str], Column]
    ) -> Column:
        return F.struct(
            *(
                agg_func(F.col(endpoint)[name], "place").alias(name)
                for name in df.columns
            )
        ).alias(endpoint)

    pairs = []
    for bits_left in range(key_bits, 0, -bucket_bits):
        spans = spans.withColumn(
            "bucket",
            F.shiftright("place", bucket_bits) if bits_left > bucket_bits else F.lit(0),
        )
        previous = F.lag("last").over(Window.partitionBy("bucket").orderBy("place"))
        pairs.append(
            spans.select(previous.alias("before"), F.col("first").alias("after"))
        )
        merged = spans.groupBy("bucket").agg(
            aggregate_endpoint("first", F.min_by), aggregate_endpoint("last", F.max_by)
        )
        spans = merged.withColumnRenamed("bucket", "place")
    return union_all(pairs).filter(F.col("before").isNotNull())


def with_run_number(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Add a ``run`` number per key, grouping closed intervals that overlap or touch, directly or transitively.

    Each key's intervals are sorted in a single task, so pre-aggregate them to one per day or other fixed bucket.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_prior_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "_opens_run", max_prior_end.isNull() | (start > max_prior_end)
    )
    return flagged.withColumn("run", F.count_if("_opens_run").over(window)).drop(
        "_opens_run"
    )
