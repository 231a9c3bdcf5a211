"""Exact deduplication using a tree merge of sorted digest runs.

Each input partition reduces its texts to a sorted run of digests. In each round, partitions whose ids differ only in
a few bits exchange the parts of their runs that match those bits and merge the results. Each digest is aggregated up
a binomial tree, but the trees have different roots, so no task holds more than about one run.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.llm.columns import null_to_empty, packed, unpack_row
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import stage

# To guard against digest collisions, the key also includes the text length and a second, independent hash.
_DEDUP_KEY_COLUMNS = ("text_sha256", "text_bytes", "text_hash")
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def find_exact_duplicates(
    docs: DataFrame,
    text: Column | str = "text",
    id_col: str = "doc_id",
    keep: Literal["smallest", "largest"] = "smallest",
    bits_per_round: int = 4,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Pass a normalising expression as ``text`` to deduplicate on normalised text. Each round merges up to
    ``2 ** bits_per_round`` runs. Texts are read once and never shuffled.

    Null text is treated as an empty string. Exactly one row per group is kept, even with duplicate rows or ids. A null
    id is kept only if its group has no non-null id. Other columns are ignored, and empty input returns no rows.
    """
    if keep not in _KEEP_AGGREGATES or bits_per_round < 1:
        raise ValueError(
            "keep must be 'smallest' or 'largest', and bits_per_round positive"
        )
    texts = docs.select(F.col(id_col).alias("id"), null_to_empty(text).alias("text"))
    digests = stage(
        texts.select(
            "id",
            F.monotonically_increasing_id().alias("place"),
            F.spark_partition_id().alias("run"),
            F.sha2("text", 256).alias("text_sha256"),
            F.octet_length("text").alias("text_bytes"),
            F.xxhash64("text").alias("text_hash"),
        )
    )
    null_sort_key = (
        F.col("id").isNull() if keep == "smallest" else F.col("id").isNotNull()
    )
    entries = digests.withColumns(
        {"survivor": F.struct(null_sort_key, "id", "place"), "group_size": F.lit(1)}
    )
    groups = _tree_merge(entries, _KEEP_AGGREGATES[keep], bits_per_round)

    duplicate_groups = stage(groups.filter(F.col("group_size") > 1).drop("run"))
    return join_lookup(digests, duplicate_groups, _DEDUP_KEY_COLUMNS, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("survivor.id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("survivor.place", "place") == F.col("place")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    text: Column | str = "text",
    id_col: str = "doc_id",
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving all columns.

    Rows with the same id and text are deduplicated. Texts that share an id, including null, are evaluated separately.
    """
    duplicates = find_exact_duplicates(docs, text, id_col, keep).filter(
        F.col("group_size") > 1
    )
    keep_flags = duplicates.groupBy(F.col(id_col).alias("id"), "text_sha256").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    duplicate_keys = stage(keep_flags.filter(~F.col("all_stay")))
    join_keys = ["id", "text_sha256"]
    packed_docs = packed(
        docs, id=F.col(id_col), text_sha256=F.sha2(null_to_empty(text), 256)
    )
    deduplicated = join_lookup(
        packed_docs, duplicate_keys, join_keys, "left_anti", matching_nulls=True
    )
    if not (retained_keys := duplicate_keys.filter("one_stays")).isEmpty():
        duplicate_rows = join_lookup(
            packed_docs, retained_keys, join_keys, "left_semi", matching_nulls=True
        )
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates(join_keys))
    return unpack_row(deduplicated)


def _tree_merge(
    entries: DataFrame, survivor_agg: Callable[[str], Column], bits_per_round: int
) -> DataFrame:
    """Merge runs into one entry per text. Each round replaces some bits of ``run`` with those of the text hash."""

    def merge_entries(df: DataFrame) -> DataFrame:
        # Spark uses sort-based aggregation for structs, so each run is processed in digest order and can spill.
        return df.groupBy("run", *_DEDUP_KEY_COLUMNS).agg(
            survivor_agg("survivor").alias("survivor"),
            F.sum("group_size").alias("group_size"),
        )

    run_bits = (entries.agg(F.max("run")).first()[0] or 0).bit_length()
    runs = merge_entries(entries)
    for low_bit in range(0, run_bits, bits_per_round):
        bit_mask = 2 ** min(low_bit + bits_per_round, run_bits) - 2**low_bit
        target_run = (
            F.col("run")
            .bitwiseAND(~bit_mask)
            .bitwiseOR(F.col("text_hash").bitwiseAND(bit_mask))
        )
        runs = merge_entries(
            runs.withColumn("run", target_run.cast("int")).repartitionById(
                2**run_bits, "run"
            )
        )
    return runs
