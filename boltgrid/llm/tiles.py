"""Partition the candidate comparisons within hash buckets into tiles of bounded size.

A tile is a group of documents that one task compares in memory: each ``probe`` with each ``target`` in a different
``component``. Each row of a plan assigns one document to one tile. Candidate pairs are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.operators.components import connected_components
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import stage

# Minimum load per document, in shingles, so that a block's load limit also bounds its document count.
_MIN_LOAD = 512
_BUNDLES_PER_BLOCK = 8
_LINKS_PER_CHUNK = 100_000


def load() -> Column:
    """Return a document's contribution to its block's load: ``n_shingles``, with a minimum of ``_MIN_LOAD``."""
    return F.greatest("n_shingles", F.lit(_MIN_LOAD))


def assign_leader_tiles(followers: DataFrame, block_load: int) -> DataFrame:
    """Assign each document to a tile with the ``leader`` of each of its buckets. Hot leaders are replicated."""
    pairs = stage(
        followers.select("id", "n_shingles", F.col("leader").alias("home")).distinct()
    )
    assignments = (
        _with_block(pairs, block_load)
        .select("block", F.posexplode(F.array("home", "id")))
        .distinct()
    )
    return assignments.select(
        F.col("block").alias("tile"),
        F.col("col").alias("id"),
        F.col("col").alias("component"),
        (F.col("pos") == 0).alias("probe"),
        (F.col("pos") == 1).alias("target"),
    )


def assign_block_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Assign members to tiles so that any two in the same bucket but different components share a tile.

    Each document belongs to one block, and a tile is a pair of blocks, so documents sharing many buckets are compared
    once. Members of a bucket's largest component are paired only with blocks holding the bucket's other components,
    so the cost of a large cluster of near-duplicates is linear in its size rather than quadratic.
    """
    doc_blocks = stage(_assign_home_blocks(members, block_load))
    member_blocks = members.join(doc_blocks.drop("component"), "id")
    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    flagged = join_lookup(
        member_blocks,
        largest,
        ["bucket"],
        lookup_rows=estimate_key_count(members, "bucket"),
    )
    flagged = flagged.withColumn("outsider", F.col("component") != F.col("largest"))

    groups = stage(
        flagged.groupBy("bucket", "outsider", "block").agg(
            F.min("component").alias("least"),
            F.max("component").alias("greatest"),
            F.collect_set("id").alias("party"),
        )
    )
    left_groups = groups.withColumn(
        "sought", F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("outsider"))))
    )
    right_groups = groups.select(
        "bucket",
        F.col("outsider").alias("sought"),
        F.struct("block", "least", "greatest").alias("host"),
    )
    spans_components = F.least("least", "host.least") < F.greatest(
        "greatest", "host.greatest"
    )
    joined = join_lookup(
        left_groups, right_groups, ["bucket", "sought"], condition=spans_components
    )
    block = F.col("block")
    other_block = F.col("other")
    block_pairs = joined.groupBy(block, F.col("host.block").alias("other")).agg(
        F.collect_list("party").alias("parties")
    )
    assignments = block_pairs.select(
        F.xxhash64(F.least(block, other_block), F.greatest(block, other_block)).alias(
            "tile"
        ),
        F.explode(F.array_distinct(F.flatten("parties"))).alias("id"),
        (block <= other_block).alias("probe"),
        (block >= other_block).alias("target"),
    )
    return assignments.join(doc_blocks.drop("block"), "id")


def with_component(
    df: DataFrame, links: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Label each row with the smallest id in its connected component of ``links``, defaulting to its own ``id``."""
    edges = links.select(
        *(
            F.struct(F.col(endpoint).alias("id")).alias(endpoint)
            for endpoint in links.columns
        )
    )
    coalesced = edges.coalesce(edges.count() // _LINKS_PER_CHUNK + 1)
    labels = connected_components(coalesced, _LINKS_PER_CHUNK).select(
        "node.id", F.col("component.id").alias(output_col)
    )
    return join_lookup(df, labels, ["id"], "left").withColumn(
        output_col, F.coalesce(output_col, "id")
    )


def with_key_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row. Unlike a window, this never moves all rows of a hot key to one partition."""
    return join_lookup(
        df,
        df.groupBy(key).agg(*aggregates),
        [key],
        lookup_rows=estimate_key_count(df, key),
    )


def estimate_key_count(df: DataFrame, key: str) -> int:
    """Estimate the number of distinct keys, to decide whether a table with one row per key can be broadcast."""
    return df.agg(F.approx_count_distinct(key)).first()[0]


def _assign_home_blocks(members: DataFrame, block_load: int) -> DataFrame:
    """Assign documents to blocks by neighbourhood of overlapping buckets, so that each is replicated to few tiles.

    Documents that share a leader are co-located in small bundles. A large component gets dedicated blocks.
    """
    docs = members.groupBy("id", "component").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("leader").alias("home")
    )
    docs = stage(with_component(docs, members.select("id", "leader"), "neighbourhood"))
    bundled = _with_block(docs, block_load / _BUNDLES_PER_BLOCK).withColumnRenamed(
        "block", "bundle"
    )
    size_flags = docs.groupBy("component").agg(
        (F.sum(load()) > block_load).alias("large")
    )
    group_key = F.when(F.col("large"), F.xxhash64("component")).otherwise(
        F.col("neighbourhood")
    )
    flagged = join_lookup(
        bundled,
        size_flags,
        ["component"],
        lookup_rows=estimate_key_count(docs, "component"),
    )
    assignments = _with_block(
        stage(flagged.withColumn("home", group_key)), block_load, unit="bundle"
    )
    return assignments.select("id", "component", "block")


def _with_block(docs: DataFrame, block_load: float, unit: str = "id") -> DataFrame:
    """Hash-partition each ``home`` group by the ``unit`` column into as many blocks as its total load requires."""
    with_counts = with_key_aggregates(
        docs, "home", F.ceil(F.sum(load()) / block_load).alias("parts")
    )
    return with_counts.withColumn(
        "block", F.xxhash64("home", F.pmod(F.xxhash64(unit), "parts"))
    ).drop("parts")
