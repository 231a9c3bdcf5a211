"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. Deduplicate documents with identical shingle sets, then assign the rest to LSH buckets by band.
2. Verify each bucket member against the bucket's most central member. This resolves nearly all true duplicate groups.
3. In buckets that still span multiple components, verify all remaining pairs tile by tile. In oversized buckets, such
   as those caused by shared boilerplate, an exact bound first prunes members that cannot match.

No bucket is capped or skipped, every edge is verified on full sets, and tasks return only edges that merge components.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.llm.columns import packed, unpack_row
from boltgrid.llm.overlaps import overlap_matrix
from boltgrid.llm.shingles import Ragged, shingles, hash_whitespace_tokens, text_slices
from boltgrid.llm.superminhash import band_keys, band_width, compute_signatures
from boltgrid.llm.tiles import (
    assign_block_tiles,
    estimate_key_count,
    assign_leader_tiles,
    load,
    with_component,
    with_key_aggregates,
)
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import stage, stage_result


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. A match needs ``min_percent`` Jaccard similarity on ``shingle_words``-word shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Bands are sized so that the false negative rate
    at the threshold is at most ``miss_rate``. ``block_shingles`` controls task size and does not affect results.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5
    block_shingles: int = 2**18

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the hashed shingle set of each text."""
        return shingles(hash_whitespace_tokens(texts), self.shingle_words).distinct()

    def links(self, overlap, left_size, right_size):
        """Check whether an overlap and two set sizes meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the document's connected component. A text shorter than the shingle width is
    treated as one shingle. Null or blank texts have no shingles and never match. Rows with the same id form one
    document with the edges of all its texts. Rows with a null id are kept and have no component. Other columns are
    ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
    )
    return stage_result(
        docs.sparkSession, partial(_label_components, texts, similarity)
    ).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, deduplicated by id and text, preserving all columns."""
    flagged = find_near_duplicates(docs, similarity, id_col, text_col)
    id_counts = (
        flagged.groupBy(F.col(id_col).alias("id"), "kept")
        .count()
        .filter(F.col("id").isNotNull())
    )
    duplicate_ids = stage(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    packed_docs = packed(docs, id=F.col(id_col), text=F.col(text_col))
    deduplicated = join_lookup(packed_docs, duplicate_ids, ["id"], "left_anti")
    if not (retained_ids := duplicate_ids.filter("kept")).isEmpty():
        deduplicated = deduplicated.union(
            join_lookup(packed_docs, retained_ids, ["id"], "left_semi").dropDuplicates(
                ["id", "text"]
            )
        )
    return unpack_row(deduplicated)


def _label_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signature_schema = "id long, n_shingles long, digest binary, bands array<long>"
    signatures = stage(
        texts.mapInArrow(partial(_compute_signatures, similarity), signature_schema)
    )
    groups = (
        signatures.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("id"), F.count("*").alias("rows"))
    )
    canonical_ids = stage(
        groups.filter(F.col("rows") > 1).select(
            "digest", F.col("min(id)").alias("original")
        )
    )
    docs = join_lookup(signatures, canonical_ids, ["digest"], "left").withColumn(
        "original", F.coalesce("original", "id")
    )

    is_duplicate = F.col("id") != F.col("original")
    edges = _find_duplicate_edges(
        docs.filter(F.col("digest").isNotNull() & ~is_duplicate), texts, similarity
    )
    return with_component(
        signatures.select("id", "n_shingles"),
        edges.union(docs.filter(is_duplicate).select("original", "id")),
    )


def _find_duplicate_edges(
    signatures: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that produce the same connected components as verifying every pair in every bucket."""
    members = stage(_bucket_members(signatures))
    ids = members.select("id").distinct()
    candidates = stage(
        join_lookup(
            texts,
            ids,
            ["id"],
            "left_semi",
            lookup_rows=estimate_key_count(members, "id"),
        )
    )

    def verify_tiles(tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(candidates, "id").groupBy("tile")
        return stage(
            tiles.applyInArrow(
                lambda tile: _verify_tile(similarity, tile), "source long, target long"
            )
        )

    non_leaders = members.filter(F.col("id") != F.col("leader"))
    edges = verify_tiles(assign_leader_tiles(non_leaders, similarity.block_shingles))
    unresolved = _filter_multi_component_buckets(with_component(non_leaders, edges))
    if not unresolved.filter(
        F.col("bucket_load") > similarity.block_shingles
    ).isEmpty():
        unresolved = _filter_multi_component_buckets(
            _prune_unmatchable_members(unresolved, candidates, similarity)
        )
    return (
        edges
        if unresolved.isEmpty()
        else edges.union(
            verify_tiles(assign_block_tiles(unresolved, similarity.block_shingles))
        )
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets with their ``leader``.

    The leader is the member with the highest centrality, defined as the total size of the buckets it belongs to.
    """
    entries = signatures.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    bucket_counts = stage(entries.groupBy("bucket").count().filter(F.col("count") > 1))
    centrality = F.sum("count").over(Window.partitionBy("id"))
    members = stage(
        join_lookup(entries, bucket_counts, ["bucket"])
        .distinct()
        .withColumn("centrality", centrality)
    )
    leader = F.min(F.struct(-F.col("centrality"), "id"))["id"].alias("leader")
    return with_key_aggregates(members, "bucket", leader).select(
        "id", "n_shingles", "bucket", "leader"
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding ``bucket_load`` and ``least_size``."""
    with_bucket_stats = with_key_aggregates(
        members.select("id", "n_shingles", "bucket", "leader", "component"),
        "bucket",
        (F.min("component") < F.max("component")).alias("mixed"),
        F.sum(load()).alias("bucket_load"),
        F.min("n_shingles").alias("least_size"),
    )
    return stage(with_bucket_stats.filter("mixed"))


def _prune_unmatchable_members(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune members of oversized buckets that provably cannot match another component in the bucket.

    Only shingles that occur in multiple components can contribute to such a match. The similarity upper bound assumes
    the other document contains all of them and is as small as that overlap and the bucket's minimum set size allow.
    """
    is_oversized = F.col("bucket_load") > similarity.block_shingles
    bucket_docs = candidates.join(
        members.filter(is_oversized).select("id").distinct(), "id", "left_semi"
    )
    sets = bucket_docs.mapInArrow(
        partial(_list_shingles, similarity), "id long, shingles array<long>"
    )
    labelled_sets = stage(
        sets.join(
            members.filter(is_oversized).select("id", "component").distinct(), "id"
        )
    )
    occurrences = labelled_sets.select(
        "id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("spread")
    )
    shared_counts = (
        join_lookup(
            occurrences, stage(shingle_flags.filter("spread")), ["shingle"], "left_semi"
        )
        .groupBy("id")
        .count()
    )

    max_overlap = F.coalesce("count", F.lit(0))
    can_match = similarity.links(
        max_overlap, F.col("n_shingles"), F.greatest(max_overlap, "least_size")
    )
    return join_lookup(members, stage(shared_counts), ["id"], "left").filter(
        ~is_oversized | can_match
    )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle count, band keys and set digest. The digest is null for a null id or empty set."""
    width = band_width(similarity.min_percent / 100, similarity.miss_rate)
    for ids, sets in _iter_shingle_sets(similarity, batches):
        can_match = (sets.lengths > 0) & ids.is_valid().to_numpy(zero_copy_only=False)
        digests = [
            hashlib.sha256(sets[row]).digest()[:16] if can_match[row] else None
            for row in range(len(sets))
        ]
        keys = band_keys(compute_signatures(sets), width)
        bands = pa.FixedSizeListArray.from_arrays(keys.reshape(-1), keys.shape[1]).cast(
            pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {
                "id": ids,
                "n_shingles": sets.lengths,
                "digest": pa.array(digests, pa.binary()),
                "bands": bands,
            }
        )


def _list_shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, sets in _iter_shingle_sets(similarity, batches):
        yield pa.record_batch(
            {
                "id": ids,
                "shingles": pa.ListArray.from_arrays(
                    sets.offsets, sets.values.view(np.int64)
                ),
            }
        )


def _iter_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, Ragged]]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield batch["id"][rows], similarity.sets(batch["text"][rows])


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare a tile's probes with its targets and return the edges that merge distinct components."""
    sets = similarity.sets(tile["text"].combine_chunks())
    components = tile["component"].to_numpy()
    probes, targets = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("probe", "target")
    )
    overlaps = overlap_matrix(sets.take(probes), sets.take(targets))
    is_match = similarity.links(
        overlaps, sets.lengths[probes, None], sets.lengths[targets]
    )

    roots, edges = components.copy(), []
    for row in np.flatnonzero(is_match.any(axis=1)):
        root = roots[probes[row]]
        for other_root in set(roots[targets[is_match[row]]].tolist()) - {root}:
            roots[roots == other_root] = root
            edges.append((root, other_root))
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )
