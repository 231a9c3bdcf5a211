"""Bloom filter cascade for exact set membership over a known universe of keys (Larisch et al. 2017).

The first level encodes the member keys. The second encodes the first level's false positives within the universe,
the third the members that are false positives of the second, and so on until a level has no false positives.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.functions.numbers import bitmap_bit_mask, bitmap_word_index
from boltgrid.functions.sharing import evaluate_once
from boltgrid.sources.scratch import stage

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter. Its ``seed`` makes its false positives independent of other levels."""

    seed: int
    probes: int
    words: list[int]

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, error_rate: float, seed: int
    ) -> "BloomLevel":
        """Build a filter from the ``num_keys`` values in column ``key``.

        Bits are set on the executors, and only the bitmap is collected to the driver.
        """
        num_probes = math.ceil(-math.log2(error_rate))
        words = [0] * math.ceil(num_keys * num_probes / math.log(2) / _WORD_BITS)
        bits = F.transform(
            _probe_indices(num_probes),
            lambda probe: _bit_position(F.col("key"), seed, probe, len(words)),
        )
        bitmap = (
            keys.select(F.explode(bits).alias("bit"))
            .groupBy(bitmap_word_index("bit"))
            .agg(F.bit_or(bitmap_bit_mask("bit")))
        )
        for word_index, word in bitmap.collect():
            words[word_index] = word
        return cls(seed, num_probes, words)

    def might_contain(self, key: Column) -> Column:
        """Test whether a key may be in the filter. False positives are possible; false negatives are not."""
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_set(bit: Column) -> Column:
            return (
                F.getbit(words[F.shiftright(bit, 6)], (bit % _WORD_BITS).cast("int"))
                == 1
            )

        probes = _probe_indices(self.probes)
        return F.forall(
            probes,
            lambda probe: evaluate_once(
                _bit_position(key, self.seed, probe, len(self.words)), is_set
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately encode members and non-members."""

    levels: list[BloomLevel]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, error_rate: float = 1 / 16
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a non-null ``key`` column, which may contain duplicates.

        The first level is sized to produce about as many false positives as there are members. The cascade
        therefore grows linearly with the member count and only logarithmically with the universe: under 10 bytes
        per member for up to 2**40 keys. The universe is filtered map-side, so only matching keys are shuffled.
        """
        if not 0 < error_rate < 1:
            raise ValueError("error_rate must lie between 0 and 1")
        encoded = stage(members.distinct())
        if not (num_keys := encoded.count()):
            return cls([])
        universe_size = universe.agg(F.approx_count_distinct("key")).first()[0]
        levels = [
            BloomLevel.build(
                encoded,
                num_keys,
                min(error_rate, num_keys / max(universe_size, 1)),
                seed=0,
            )
        ]
        false_positives = stage(
            universe.filter(levels[0].might_contain(F.col("key")))
            .distinct()
            .exceptAll(encoded)
        )
        while num_keys := false_positives.count():
            levels.append(
                BloomLevel.build(
                    false_positives, num_keys, error_rate, seed=len(levels)
                )
            )
            encoded, false_positives = false_positives, stage(
                encoded.filter(levels[-1].might_contain(F.col("key")))
            )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test membership. Exact for keys in the universe; other keys may be false positives."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member


def _probe_indices(num_probes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(num_probes))


def _bit_position(key: Column, seed: int, probe: Column, num_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(num_words * _WORD_BITS))
