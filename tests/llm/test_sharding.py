"""Tests for extendible hashing against a pure-Python reference that splits buckets recursively."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from boltgrid.llm.columns import byte_count
from boltgrid.llm.sharding import ShardDirectory
from tests.llm.corpus import preserves_input_columns, is_jvm_only, texts

EDGE_CASE_ROWS = [
    (None, "x" * 40),
    (None, None),
    (-1, ""),
    (-2, "é" * 5000),
    *[(-3, "y" * 400)] * 3,
    (2**63 - 1, "z"),
]
ROWS = [*((doc_id, "a" * (doc_id % 190)) for doc_id in range(400)), *EDGE_CASE_ROWS]


def reference_shard_assignments(rows, max_bytes, shard_id=1, depth=0):
    """Map each key hash to its shard ID and that shard's size in bytes."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len({key for key, _ in rows}) == 1:
        return {key: (shard_id, total_bytes) for key, _ in rows}
    halves = (
        [row for row in rows if row[0] >> (63 - depth) & 1 == bit] for bit in (0, 1)
    )
    children = (
        reference_shard_assignments(half, max_bytes, 2 * shard_id + bit, depth + 1)
        for bit, half in enumerate(halves)
    )
    return {key: value for child in children for key, value in child.items()}


def build_and_assign_shards(docs_df, max_bytes):
    return ShardDirectory.build(docs_df, byte_count("text"), max_bytes).assign(docs_df)


def test_splits_only_oversized_buckets_until_within_limit_or_unsplittable(spark):
    sharded_df = build_and_assign_shards(
        texts(spark, ROWS).withColumn("shard_id", F.lit("stale")), 1000
    )
    rows = sharded_df.withColumn("key_hash", F.xxhash64("doc_id")).collect()
    expected = reference_shard_assignments(
        [(row.key_hash, len((row.text or "").encode())) for row in rows], 1000
    )
    assert (
        len(rows) == len(ROWS)
        and preserves_input_columns(rows)
        and is_jvm_only(sharded_df)
    )
    assert {row.key_hash: (row.shard_id, row.shard_bytes) for row in rows} == expected
    assert all(row.shard_depth == row.shard_id.bit_length() - 1 for row in rows)
    assert {(row.doc_id, row.shard_rows) for row in rows if row.oversized} == {
        (-2, 1),
        (-3, 3),
    }


def test_adding_rows_only_splits_existing_shards(spark):
    sharded_dfs = (
        build_and_assign_shards(texts(spark, ROWS[:count]), 2000)
        for count in (300, 400)
    )
    before, after = (
        dict(df.select("doc_id", "shard_id").collect()) for df in sharded_dfs
    )
    assert all(
        f"{after[doc_id]:b}".startswith(f"{shard_id:b}")
        for doc_id, shard_id in before.items()
    )
    assert (
        0
        < sum(after[doc_id] == shard_id for doc_id, shard_id in before.items())
        < len(before)
    )


@pytest.mark.parametrize("rows, shards", [([], []), ([(1, "ab"), (2, "cd")], [1, 1])])
def test_empty_input_has_no_shards_and_input_at_size_limit_is_not_split(
    spark, rows, shards
):
    assert [
        row.shard_id for row in build_and_assign_shards(texts(spark, rows), 4).collect()
    ] == shards


def test_writes_one_file_per_shard_and_fails_if_path_exists(spark, tmp_path):
    docs_df = texts(spark, ROWS[:200])
    path = tmp_path / "shards"
    directory = ShardDirectory.build(docs_df, byte_count("text"), 4000)
    directory.write(docs_df, str(path))
    files = list(path.glob("*/*.parquet"))
    contents = [pq.ParquetFile(file).read()["text"].to_pylist() for file in files]
    assert (
        len({file.parent for file in files}) == len(files) == directory.buckets.count()
    )
    assert (
        sum(map(len, contents)) == 200
        and max(len("".join(shard)) for shard in contents) <= 4000
    )
    with pytest.raises(AnalysisException):
        directory.write(docs_df, str(path))
