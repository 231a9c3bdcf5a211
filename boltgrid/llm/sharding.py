"""Size-bounded sharding using extendible hashing.

A shard is the set of rows whose key hashes share a bit prefix. A bucket over the byte limit is split on the next bit
without affecting other buckets, so only the shards that overflow change as the corpus grows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.numbers import shift_right, single_bit
from boltgrid.llm.columns import packed, unpack_row
from boltgrid.operators.joins import join_lookup, union_all
from boltgrid.sources.scratch import stage

SHARD_BYTES = 64 * 2**20

_HASH_BITS = 62
_BITS_PER_PASS = 8


@dataclass(frozen=True)
class ShardDirectory:
    """Directory of a corpus's shards, indexed by the first ``slot_bits`` bits of the key hash.

    ``buckets`` has one row per non-empty shard: ``depth``, ``prefix``, ``shard_bytes``, ``shard_rows``.
    """

    buckets: DataFrame
    slot_bits: int
    keys: Sequence[str]
    max_bytes: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        size: Column,
        max_bytes: int = SHARD_BYTES,
        keys: Sequence[str] = ("doc_id",),
    ) -> "ShardDirectory":
        """Split buckets until each one's total ``size`` is at most ``max_bytes``. Only aggregates are shuffled.

        A null size counts as 0, and null is treated as a regular key. Rows with equal keys cannot be split, so a key
        or single document that exceeds the limit gets its own shard. Empty input produces no shards.
        """
        if max_bytes < 1:
            raise ValueError("max_bytes must be positive")
        size = F.greatest(size.cast("long"), F.lit(0))
        rows = stage(docs.select(_key_hash(keys).alias("hash"), size.alias("bytes")))
        slot_bits = (
            2 * (rows.agg(F.sum("bytes")).first()[0] or 0) // max_bytes
        ).bit_length()

        leaves, min_depth, max_depth = [], 0, slot_bits
        while True:
            buckets = stage(_split_buckets(rows, min_depth, max_depth, max_bytes))
            leaves.append(buckets.filter(~F.col("splits")).drop("splits"))
            oversized = buckets.filter(
                F.col("splits") & (F.col("depth") == max_depth)
            ).select("prefix")
            if oversized.isEmpty():
                return cls(union_all(leaves), slot_bits, keys, max_bytes)
            prefixed = rows.withColumn(
                "prefix", _hash_prefix(F.col("hash"), F.lit(max_depth))
            )
            rows = stage(join_lookup(prefixed, oversized, ["prefix"], "left_semi"))
            min_depth = max_depth + 1
            max_depth = min(max_depth + _BITS_PER_PASS, _HASH_BITS)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add shard columns to the rows the directory was built from, replacing any columns with the same names.

        ``shard_id`` is the shard's prefix with a 1 bit prepended, and ``shard_depth`` is the prefix length.
        ``shard_bytes`` and ``shard_rows`` are its totals; ``oversized`` flags an unsplittable shard over the limit.
        """
        key_hash = _key_hash(self.keys)
        rows = packed(
            docs, hash=key_hash, slot=_hash_prefix(key_hash, F.lit(self.slot_bits))
        )
        in_bucket = _hash_prefix(F.col("hash"), F.col("depth")) == F.col("prefix")
        return unpack_row(
            join_lookup(
                rows, stage(self._slots()), ["slot"], "left", condition=in_bucket
            ),
            shard_id=single_bit(F.col("depth")) + F.col("prefix"),
            shard_depth=F.col("depth"),
            shard_bytes=F.col("shard_bytes"),
            shard_rows=F.col("shard_rows"),
            oversized=F.col("shard_bytes") > self.max_bytes,
        )

    def gather(self, docs: DataFrame) -> DataFrame:
        """Apply :meth:`assign`, then co-locate each shard's rows and sort them by hash, which interleaves sources.

        Partitions cover equal hash ranges, so each holds about one shard's worth of bytes.
        """
        partition_bits = max(self.slot_bits - 1, 0)
        depth = F.col("shard_depth")
        first_hash = (F.col("shard_id") - single_bit(depth)) * single_bit(
            _HASH_BITS - depth
        )
        df = self.assign(docs).repartitionById(
            2**partition_bits,
            _hash_prefix(first_hash, F.lit(partition_bits)).cast("int"),
        )
        return df.sortWithinPartitions("shard_id", _key_hash(self.keys))

    def write(self, docs: DataFrame, path: str) -> None:
        """Write one Parquet file per shard under ``path``, which must not exist yet."""
        self.gather(docs).write.partitionBy("shard_id").parquet(path)

    def _slots(self) -> DataFrame:
        """Map buckets to slots. Shallow buckets span several; deeper ones share one, so the directory never doubles."""
        width = single_bit(_HASH_BITS - F.col("depth"))
        first_hash = F.col("prefix") * width
        last_hash = (F.col("prefix") + 1) * width - 1
        slot_bounds = (
            _hash_prefix(bound, F.lit(self.slot_bits))
            for bound in (first_hash, last_hash)
        )
        return self.buckets.withColumn("slot", F.explode(F.sequence(*slot_bounds)))


def _split_buckets(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets created at ``min_depth`` to ``max_depth``, with ``splits`` flagging those to split further."""
    deepest_buckets = rows.groupBy(_hash_prefix(F.col("hash"), F.lit(max_depth))).agg(
        F.sum("bytes").alias("shard_bytes"),
        F.count("*").alias("shard_rows"),
        F.min("hash").alias("least"),
        F.max("hash").alias("greatest"),
    )
    by_depth = deepest_buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    buckets = by_depth.groupBy(
        "depth", _hash_prefix(F.col("least"), F.col("depth")).alias("prefix")
    ).agg(
        F.sum("shard_bytes").alias("shard_bytes"),
        F.sum("shard_rows").alias("shard_rows"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )

    def should_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash < max_hash)

    siblings = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_splits = should_split(
        *(
            agg.over(siblings)
            for agg in (F.sum("shard_bytes"), F.min("least"), F.max("greatest"))
        )
    )
    reachable = buckets.withColumn(
        "reached", parent_splits | (F.col("depth") == 0)
    ).filter("reached")
    bucket_splits = should_split(
        F.col("shard_bytes"), F.col("least"), F.col("greatest")
    )
    return reachable.select(
        "depth", "prefix", "shard_bytes", "shard_rows", bucket_splits.alias("splits")
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _HASH_BITS)


def _hash_prefix(key_hash: Column, depth: Column) -> Column:
    return shift_right(key_hash, _HASH_BITS - depth)
