"""Pipeline from raw documents to training shards: language filter, near-dedup, decontamination, mixing, sharding.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages handle null,
empty and very long values, duplicate rows and empty tables, and pass extra columns through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.llm.columns import byte_count, packed, unpack_row, word_count
from boltgrid.llm.decontamination import drop_leaks, find_leaks
from boltgrid.llm.language import drop_rejected, fit_languages
from boltgrid.llm.mixing import mix_sources, repeat_rows
from boltgrid.llm.near_duplicates import drop_near_duplicates
from boltgrid.llm.queries import MIX, read_corpus, round_robin_weights
from boltgrid.llm.sharding import ShardDirectory
from boltgrid.sources.scratch import stage_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents that match no known language.

    Documents without letters are also dropped. A missing label does not exclude a document unless all are unlabelled.
    """
    return drop_rejected(docs, fit_languages(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster.

    Duplicate rows are kept once. Documents with no words or a null id are never clustered and are retained.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows that share an id are dropped together. Documents without words are retained.
    """
    return drop_leaks(docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark")))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the word count.

    Repeated documents keep their id. A document without words appears once per full epoch of its source.
    """
    packed_df = packed(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
    )
    return unpack_row(
        repeat_rows(
            mix_sources(packed_df, round_robin_weights(docs), word_count("text"), MIX),
            "copies",
        )
    )


def gather_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Partition all rows into shards of at most 64 MiB of text, adding or overwriting the shard identifier columns."""
    return ShardDirectory.build(docs, byte_count("text")).gather(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("sharding", gather_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the checkpoint directory, read back, and deleted once the next
    stage's output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_corpus(spark, sf_dir, "documents")
        _, apply_stage = STAGES[num_stages - 1]
        return stage_result(
            spark, lambda: apply_stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
