"""Deduplicate events within a batch and against stored data.

The stored table is much larger than any batch, so it is filtered by the batch's ids and only shuffled when the
batch is too large to broadcast. Both sides are aggregated by id before the join, so heavily duplicated ids do not
cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import FEED_FIELDS
from boltgrid.functions.numbers import bitmap_bit_mask, bitmap_word_index
from boltgrid.operators.constraints import repeated_keys
from boltgrid.operators.joins import fits_broadcast, join_lookup
from boltgrid.sources.scratch import stage

# Ids up to about 10^12 are partitioned into fixed-width ranges of 268 million ids each.
_WORDS_PER_RANGE_BITS = 22
_FIXED_WIDTH_RANGES = 4096

# Sort order for choosing which duplicate to keep: earliest loaded, then lowest values, always with nulls last.
_DEDUP_ORDER = (
    "created_at",
    "strike_time",
    "latitude",
    "longitude",
    "radiance",
    "flash_type",
    "quality_flag",
    "state_id",
)


def find_existing_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return stored rows from any year whose ``event_id`` appears in the incoming batch."""
    return join_lookup(
        stored, incoming.select("event_id").distinct(), ["event_id"], "left_semi"
    )


def id_words(strikes: DataFrame) -> DataFrame:
    """Build an exact bitmap of event ids, where each row holds the ``bits`` for a ``word`` of 64 consecutive ids.

    Detectors assign sequential ids, so the bitmap has up to 64 times fewer rows than the input.
    """
    bitmap = strikes.groupBy(bitmap_word_index("event_id")).agg(
        F.bit_or(bitmap_bit_mask("event_id")).alias("bits")
    )
    return bitmap.withColumn("id_range", _id_range_partition()).hint(
        "rebalance", "id_range"
    )


def prune_id_bitmap(id_bitmap: DataFrame, incoming: DataFrame) -> DataFrame:
    """Prune an :func:`id_words` bitmap, retaining at least the words needed to look up the incoming ids.

    Reads only the batch's ``id_range`` partitions and, in each, the row groups between its min and max word.
    """
    words = incoming.select(bitmap_word_index("event_id")).distinct()
    stats = (
        words.groupBy(_id_range_partition())
        .agg(F.min("word"), F.max("word"), F.count("*"))
        .collect()
    )
    predicates = [
        f"(id_range = {id_range} AND word BETWEEN {lower} AND {upper})"
        for id_range, lower, upper, _ in stats
    ]
    pruned = id_bitmap.filter(" OR ".join(predicates) or "false")
    if fits_broadcast(words, id_bitmap, row_count=sum(count for *_, count in stats)):
        return pruned.join(F.broadcast(words), "word", "left_semi")
    return pruned


def repeated_ids(strikes: DataFrame) -> DataFrame:
    """Count the ``copies`` of each duplicated event id. Only ids in bitmap words with a duplicate are shuffled."""
    has_duplicates = F.count("*") > F.bit_count(F.bit_or(bitmap_bit_mask("event_id")))
    candidate_words = stage(
        strikes.groupBy(bitmap_word_index("event_id"))
        .agg(has_duplicates.alias("has_repeat"))
        .filter("has_repeat")
    )
    ids = strikes.select("event_id", bitmap_word_index("event_id"))
    return repeated_keys(
        join_lookup(ids, candidate_words, ["word"], "left_semi"), ["event_id"]
    )


def _id_range_partition() -> Column:
    """Return the partition for a ``word``. Widths double past the fixed ranges, so outlier ids add few partitions."""
    range_index = F.shiftright("word", _WORDS_PER_RANGE_BITS)
    overflow_index = F.signum(range_index) * (
        _FIXED_WIDTH_RANGES + F.length(F.bin(F.abs(range_index)))
    )
    return (
        F.when(F.abs(range_index) < _FIXED_WIDTH_RANGES, range_index)
        .otherwise(overflow_index)
        .cast("int")
    )


def deduplicate_by_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row for each ``event_id``, ordered by the ``order_by`` columns."""
    value_columns = [name for name in df.columns if name != "event_id"]
    first_rows = df.groupBy("event_id").agg(
        F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("first")
    )
    return first_rows.select("event_id", "first.*")


def filter_new_strikes(
    incoming: DataFrame, id_bitmap: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first incoming row for each id that is absent from the stored :func:`id_words` bitmap."""
    stored_words = (
        prune_id_bitmap(id_bitmap, incoming)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return (
        deduplicate_by_id(incoming, order_by)
        .withColumn("word", bitmap_word_index("event_id"))
        .join(stored_words, "word", "left")
        .filter(
            F.coalesce("bits", F.lit(0)).bitwiseAND(bitmap_bit_mask("event_id")) == 0
        )
        .drop("word", "bits")
    )


def compare_resent(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """For each incoming id already stored, count the rows on each side and the resent rows with no exact match."""
    combined = incoming.select(*FEED_FIELDS, "row_id").unionByName(
        find_existing_rows(stored.select(*FEED_FIELDS), incoming),
        allowMissingColumns=True,
    )
    variants = combined.groupBy(*FEED_FIELDS).agg(
        F.count("row_id").alias("sent"),
        F.min("row_id").alias("first_row_id"),
        F.count_if(F.col("row_id").isNull()).alias("kept"),
    )
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("sent").alias("feed_rows"),
            F.min("first_row_id").alias("first_row_id"),
            F.sum("kept").alias("stored_rows"),
            F.sum(F.when(F.col("kept") == 0, F.col("sent")).otherwise(0)).alias(
                "differing_rows"
            ),
        )
        .filter(F.col("stored_rows") > 0)
    )


def split_duplicates(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows, each with its id's count in ``copies``, and the removed duplicates.

    Full rows are shuffled only for duplicated ids.
    """
    duplicate_ids = stage(repeated_ids(stored))
    unique_rows = join_lookup(
        stored, duplicate_ids, ["event_id"], "left_anti"
    ).withColumn("copies", F.lit(1).cast("bigint"))
    duplicates = stage(
        join_lookup(stored, duplicate_ids, ["event_id"]).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    sort_keys = [
        key for name in _DEDUP_ORDER for key in (F.col(name).isNull(), F.col(name))
    ]
    retained_row_ids = duplicates.groupBy("event_id").agg(
        F.min_by("_row", F.struct(*sort_keys, "_row")).alias("_row")
    )
    retained_rows = duplicates.join(retained_row_ids, "_row", "left_semi").drop("_row")
    removed_rows = duplicates.join(retained_row_ids, "_row", "left_anti").drop(
        "_row", "copies"
    )
    return unique_rows.unionByName(retained_rows), removed_rows
