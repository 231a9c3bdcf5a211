"""Benchmark decontamination using MinHash containment search over size partitions (Zhu et al. 2016).

MinHash estimates Jaccard similarity, which is very low between a short item and a long document that contains it.
Items are therefore partitioned by size, and document signatures are computed over windows of each partition's maximum
size. The item and window sizes convert the containment threshold into a collision probability per hash function,
which determines how many functions each partition needs. Candidates are verified against the full document.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from boltgrid.llm.columns import packed, unpack_row, sanitize_utf8
from boltgrid.llm.shingles import (
    GOLDEN_GAMMA,
    Ragged,
    hash_alphanumeric_tokens,
    mix,
    shingles,
    text_slices,
)
from boltgrid.operators.joins import join_lookup, union_all
from boltgrid.sources.scratch import stage

_ITEM_TYPE = "item long, width int, window int, shingles binary, signature binary"
_MATCH_TYPE = "id long, item long, shared long"

# Each index entry consists of an 8-byte key, a 4-byte item index and its slots in the lookup prefilter.
_PREFILTER_SLOTS_PER_KEY = 16
_ENTRY_BYTES = 8 + 4 + 2 * _PREFILTER_SLOTS_PER_KEY


@dataclass(frozen=True)
class ContainmentConfig:
    """Leak detection settings. A document must contain ``min_percent`` of an item's ``shingle_words``-word shingles.

    Tokens are lowercased alphanumeric sequences. ``miss_rate`` bounds the false negative rate, regardless of where the
    shingles occur in the document. ``index_bytes`` limits the broadcast size: a larger benchmark is split into
    blocks, each requiring one pass over the documents.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-7
    index_bytes: int = 256 * 2**20

    def functions(self, window: int) -> int:
        """Return the signature length for items with more than ``window / 2`` and at most ``window`` shingles.

        Signatures collide if the item's minimum-hash shingle occurs in the document and is also its window's minimum.
        """
        min_item_size = window // 2 + 1
        collision_prob = min(
            self.min_percent / 100 * min_item_size / (min_item_size + window - 1), 0.5
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item, with the integer id, ``item_id`` and ``containment`` ratio.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Documents are scanned without a shuffle.

    An item shorter than one shingle must match as a whole phrase. Documents and items with null text or no tokens
    never match. Duplicate rows or ids, including null ids, are reported once with their highest containment. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), sanitize_utf8(text_col).alias("text")
    )
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text"))
    items = stage(items.withColumn("item", F.monotonically_increasing_id()))
    signatures = stage(
        items.mapInArrow(partial(_compute_item_signatures, containment), _ITEM_TYPE)
    )

    matches = []
    for block in _split_into_blocks(signatures, containment.index_bytes):
        index = docs.sparkSession.sparkContext.broadcast(_build_block_index(block))
        matches.append(
            stage(
                texts.mapInArrow(
                    partial(_search_index, containment, index), _MATCH_TYPE
                )
            )
        )
        index.destroy()

    sizes = signatures.select(
        "item", (F.octet_length("shingles") / 8).alias("size")
    ).join(items.drop("text"), "item")
    joined = join_lookup(union_all(matches), stage(sizes), ["item"])
    max_containment = F.max(F.col("shared") / F.col("size"))
    return joined.groupBy(F.col("id").alias(id_col), "item_id").agg(
        max_containment.alias("containment")
    )


def flag_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``contaminated``, the maximum ``containment`` (default 0) and sorted ``item_ids`` from :func:`find_leaks`."""
    leaks_per_doc = leaks.groupBy(F.col(id_col).alias("id")).agg(
        F.max("containment").alias("best"),
        F.sort_array(F.collect_list("item_id")).alias("items"),
    )
    return unpack_row(
        join_lookup(
            packed(docs, id=F.col(id_col)),
            stage(leaks_per_doc),
            ["id"],
            "left",
            matching_nulls=True,
        ),
        contaminated=F.col("best").isNotNull(),
        containment=F.coalesce("best", F.lit(0.0)),
        item_ids=F.coalesce("items", F.array()),
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Drop rows whose id was reported by :func:`find_leaks`, preserving all columns."""
    ids = stage(leaks.select(F.col(id_col).alias("id")).distinct())
    return unpack_row(
        join_lookup(
            packed(docs, id=F.col(id_col)),
            ids,
            ["id"],
            "left_anti",
            matching_nulls=True,
        )
    )


def _compute_item_signatures(
    containment: ContainmentConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each item's partition key (shingle ``width`` and maximum size ``window``), shingle set and signature."""
    names = ("item", "width", "window", "shingles", "signature")
    types = ("int64", "int32", "int32", "binary", "binary")
    for batch in batches:
        tokens = hash_alphanumeric_tokens(batch["text"])
        shingle_sets = shingles(tokens, containment.shingle_words).distinct()
        windows = np.array(
            [
                size and 1 << (size - 1).bit_length()
                for size in shingle_sets.lengths.tolist()
            ]
        )
        for window in set(windows.tolist()) - {0}:
            rows = np.flatnonzero(windows == window)
            partition_sets = shingle_sets.take(rows)
            min_hashes = _min_hashes(
                partition_sets.values,
                partition_sets.offsets[:-1],
                containment.functions(window),
            )
            columns = [
                batch["item"].take(rows),
                np.minimum(tokens.lengths[rows], containment.shingle_words),
                windows[rows],
                [shingle_sets[row].tobytes() for row in rows],
                [
                    signature.tobytes()
                    for signature in np.stack(list(min_hashes), axis=1)
                ],
            ]
            yield pa.record_batch(columns, schema=pa.schema(zip(names, types)))


def _min_hashes(
    hashes: np.ndarray, starts: np.ndarray, num_hashes: int
) -> Iterator[np.ndarray]:
    """Yield one array per hash function, containing the MinHash of each segment of ``hashes``."""
    for multiplier in (
        mix(np.arange(1, num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1
    ):
        yield np.minimum.reduceat(hashes * multiplier, starts)


def _split_into_blocks(signatures: DataFrame, max_bytes: int) -> Iterator[list[Row]]:
    """Yield blocks of items whose index fits in ``max_bytes``. An oversized item gets its own block."""
    block, block_bytes = [], 0
    for item in signatures.toLocalIterator():
        item_bytes = len(item.shingles) + len(item.signature) // 8 * _ENTRY_BYTES
        if block and block_bytes + item_bytes > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append(item)
        block_bytes += item_bytes
    yield block


def _build_block_index(block: list[Row]) -> list[dict]:
    """Build the :class:`_IndexPartition` fields for each partition of the block, as plain arrays for broadcasting."""
    partitions = defaultdict(list)
    for item in block:
        partitions[item.width, item.window].append(item)

    def build_partition_fields(width: int, window: int, items: list[Row]) -> dict:
        keys = np.stack([np.frombuffer(item.signature, np.uint64) for item in items])
        order = keys.argsort(axis=None)
        prefilter = np.zeros(
            1 << (keys.size * _PREFILTER_SLOTS_PER_KEY).bit_length(), bool
        )
        prefilter[keys & (len(prefilter) - 1)] = True
        shingle_sets = Ragged.of(
            [np.frombuffer(item.shingles, np.uint64) for item in items]
        )
        return {
            "width": width,
            "window": window,
            "items": np.array([item.item for item in items]),
            "keys": keys.reshape(-1)[order],
            "holders": (order // keys.shape[1]).astype(np.int32),
            "screen": prefilter,
            "sets": (shingle_sets.values, shingle_sets.offsets),
        }

    return [
        build_partition_fields(*partition_key, items)
        for partition_key, items in partitions.items()
    ]


@dataclass(frozen=True)
class _IndexPartition:
    """Index of similarly sized items.

    Stores the sorted signature ``keys``, the item index of each key (``holders``) and the items' shingle ``sets``.
    """

    width: int
    window: int
    items: np.ndarray
    keys: np.ndarray
    holders: np.ndarray
    screen: np.ndarray
    sets: tuple[np.ndarray, np.ndarray]

    def agreements(self, doc_shingles: Ragged, num_hashes: int) -> dict[int, set[int]]:
        """Map each document to its window MinHash values found in the index, omitting documents with no matches."""
        windows = Ragged.ranges(
            doc_shingles.offsets[:-1],
            -(-doc_shingles.lengths // self.window),
            step=self.window,
        )
        doc_indices = windows.owners
        keys_by_doc = defaultdict(set)
        for min_hashes in _min_hashes(doc_shingles.values, windows.values, num_hashes):
            candidates = np.flatnonzero(
                self.screen[(min_hashes & (len(self.screen) - 1)).view(np.int64)]
            )
            matches = candidates[_isin_sorted(min_hashes[candidates], self.keys)]
            for doc_idx, key in zip(
                doc_indices[matches].tolist(), min_hashes[matches].tolist()
            ):
                keys_by_doc[doc_idx].add(key)
        return keys_by_doc

    def verify(
        self, doc_shingles: np.ndarray, keys: set[int], min_percent: int
    ) -> Iterator[tuple[int, int]]:
        """Return (item, shared shingle count) for items that match ``keys`` and meet the containment threshold."""
        keys = np.fromiter(keys, np.uint64)
        starts = self.keys.searchsorted(keys)
        ends = self.keys.searchsorted(keys, "right")
        candidates = np.unique(
            self.holders[Ragged.ranges(starts, ends - starts).values]
        )
        candidate_sets = Ragged(*self.sets).take(candidates)
        overlaps = candidate_sets.count(
            _isin_sorted(candidate_sets.values, np.sort(doc_shingles))
        )
        is_leaked = 100 * overlaps >= min_percent * candidate_sets.lengths
        return zip(
            self.items[candidates[is_leaked]].tolist(), overlaps[is_leaked].tolist()
        )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _search_index(
    containment: ContainmentConfig, index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partitions = [_IndexPartition(**fields) for fields in index.value]

    def find_matches(chunk: pa.RecordBatch) -> Iterator[dict]:
        tokens = hash_alphanumeric_tokens(chunk["text"])
        shingles_by_width = {
            width: shingles(tokens, width)
            for width in {partition.width for partition in partitions}
        }
        for partition in partitions:
            doc_shingles = shingles_by_width[partition.width]
            for row, keys in partition.agreements(
                doc_shingles, containment.functions(partition.window)
            ).items():
                for item, overlap in partition.verify(
                    doc_shingles[row], keys, containment.min_percent
                ):
                    yield {
                        "id": chunk["id"][row].as_py(),
                        "item": item,
                        "shared": overlap,
                    }

    schema = pa.schema(dict.fromkeys(("id", "item", "shared"), pa.int64()))
    for batch in batches:
        for rows in text_slices(batch["text"]):
            yield pa.RecordBatch.from_pylist(list(find_matches(batch[rows])), schema)
