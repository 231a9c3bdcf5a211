"""A blocked Bloom filter over event ids, stored as a table so it can scale beyond a single machine.

Each id sets one bit in each of the eight words of one block (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). The filter is built by grouping on the block index and probed by joining on it.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.numbers import single_bit
from boltgrid.operators.joins import join_lookup

_WORDS = tuple(f"word_{index}" for index in range(8))
_BLOCK_BITS = 64 * len(_WORDS)


def build_bloom_filter(strikes: DataFrame, bits_per_id: float = 11.0) -> DataFrame:
    """Build a Bloom filter of event ids. At 11 bits per id, the false positive rate is below 1%."""
    distinct_count = strikes.agg(F.approx_count_distinct("event_id")).first()[0]
    num_blocks = max(1, math.ceil(distinct_count * bits_per_id / _BLOCK_BITS))
    return strikes.groupBy(_block_index(num_blocks)).agg(
        F.lit(num_blocks).cast("bigint").alias("blocks"),
        *(F.bit_or(_bit_mask(word)).alias(word) for word in _WORDS),
    )


def probe_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` membership flag. False positives are possible, but false negatives are not."""
    first_block = bloom_filter.select("blocks").first()
    probes = df.withColumn(
        "block", _block_index(first_block.blocks if first_block else 1)
    )
    joined = join_lookup(
        probes, bloom_filter.select("block", *_WORDS), ["block"], "left"
    )
    all_bits_set = F.least(
        *(F.col(word).bitwiseAND(_bit_mask(word)) != 0 for word in _WORDS)
    )
    return joined.withColumn(
        "maybe_stored", F.coalesce(all_bits_set, F.lit(False))
    ).drop("block", *_WORDS)


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(num_blocks)).alias("block")


def _bit_mask(word: str) -> Column:
    return single_bit(
        F.shiftright(
            F.xxhash64("event_id", F.lit(1)), 6 * _WORDS.index(word)
        ).bitwiseAND(63)
    )
