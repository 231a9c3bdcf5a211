"""Join helpers with size-aware broadcasting and salting for skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.sources.scratch import stage

BROADCAST_LIMIT_SETTING = "spark.boltgrid.broadcastLimitBytes"
HOT_KEY_SETTING = "spark.boltgrid.rowsPerHotKeyTask"

_DEFAULT_ROWS_PER_HOT_KEY_TASK = 250_000

# The default broadcast limit is 0.1% of the table that would otherwise be shuffled, clamped to these bounds.
_MIN_BROADCAST_LIMIT = 128 * 2**20
_MAX_BROADCAST_LIMIT = 1024 * 2**20

# Approximate overhead per broadcast row, and the factor by which data grows when decompressed.
_BYTES_PER_ROW = 96
_DECOMPRESSION_FACTOR = 4
_UNKNOWN_SIZE = 2**63 - 1

# Hot key detection samples about this many rows for each task's worth of input.
_SAMPLES_PER_TASK = 100
_MAX_HOT_KEYS = 10_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the on-disk size for stored and staged tables) without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(
    df: DataFrame, other: DataFrame, row_count: int | None = None
) -> bool:
    """Return whether ``df`` is known to be small enough to broadcast in a join with ``other``.

    On-disk size decides the clear cases. Borderline cases also count rows, since data can be highly compressed.
    For a table with only a few numeric columns, pass ``row_count`` to estimate from that instead.
    """
    limit = _get_int_conf(df, BROADCAST_LIMIT_SETTING, 0) or _broadcast_limit_for(other)
    if row_count is not None:
        return row_count * 2 * _BYTES_PER_ROW <= limit
    data_bytes = estimate_size_bytes(df) * _DECOMPRESSION_FACTOR
    return data_bytes <= limit // 8 or (
        data_bytes <= limit and data_bytes + df.count() * _BYTES_PER_ROW <= limit
    )


def _broadcast_limit_for(other: DataFrame) -> int:
    """Derive the broadcast limit from the first table scanned, since Spark greatly overestimates join output sizes."""
    scan_bytes = int(
        other._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )
    limit = 0 if scan_bytes >= _UNKNOWN_SIZE else scan_bytes // 1000
    return min(max(limit, _MIN_BROADCAST_LIMIT), _MAX_BROADCAST_LIMIT)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    matching_nulls: bool = False,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup is broadcast if it fits. Otherwise both sides are shuffled and hot keys are salted: their rows are
    split into task-sized buckets, and their lookup rows are replicated to each bucket. ``how`` is inner, left,
    left_semi or left_anti, and ``condition`` is an additional join predicate.
    """
    if fits_broadcast(lookup, df, lookup_rows):
        return _join(df, F.broadcast(lookup), keys, how, condition, matching_nulls)

    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
    hot_keys = F.broadcast(_find_hot_keys(df.select(key_hash.alias("_route"))))
    num_buckets = F.coalesce("_ways", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, key_hash == F.col("_route"), "left")
            .withColumn("_salt", salt)
            .drop("_route", "_ways")
        )

    # Salt by input partition id rather than randomly, so rows get the same salt when a task is retried.
    left = add_salt(df, F.spark_partition_id() % num_buckets)
    right = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return _join(left, right, [*keys, "_salt"], how, condition, matching_nulls).drop(
        "_salt"
    )


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Estimate the hot keys and their salt bucket counts (``_ways``). A missed key only affects performance."""
    rows_per_task = _get_int_conf(
        key_hashes, HOT_KEY_SETTING, _DEFAULT_ROWS_PER_HOT_KEY_TASK
    )
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    num_buckets = F.ceil(F.count("*") / sample_fraction / rows_per_task).cast("int")
    bucket_counts = (
        key_hashes.sample(sample_fraction, seed=0)
        .groupBy("_route")
        .agg(num_buckets.alias("_ways"))
    )
    return stage(
        bucket_counts.filter(F.col("_ways") > 1)
        .orderBy(F.desc("_ways"))
        .limit(_MAX_HOT_KEYS)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping only the left side's key columns."""
    return _join(left, right, keys, how, None, matching_nulls=True)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
    matching_nulls: bool,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in aliases.items()]
    predicates = [
        lhs.eqNullSafe(rhs) if matching_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(
        right.withColumnsRenamed(aliases), reduce(and_, predicates), how
    ).drop(*aliases.values())


def _get_int_conf(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def union_all(dfs: Sequence[DataFrame], ragged: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``ragged`` is true, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, ragged), dfs)


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark inlines a projected expression into every filter that uses it, but a generator is an optimization barrier.
    """
    return (
        df.withColumn("_computed", expression)
        .withColumn(name, F.explode(F.array("_computed")))
        .drop("_computed")
    )
