"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boltgrid.llm.boilerplate import drop_site_boilerplate, visible_lines
from boltgrid.llm.columns import ascii_lower, byte_count, url_host, word_count
from boltgrid.llm.credentials import find_credentials, format_spans
from boltgrid.llm.decontamination import find_leaks, flag_leaks
from boltgrid.llm.exact_duplicates import find_exact_duplicates
from boltgrid.llm.language import fit_languages, identify_languages
from boltgrid.llm.mixing import MixSettings, mix_sources
from boltgrid.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from boltgrid.llm.sharding import ShardDirectory
from boltgrid.llm.url_filter import ALLOW, BLOCK, classify_urls
from boltgrid.sources.scratch import stage

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Host, path and verdict of each URL rule.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Target 1.5x the corpus size, with at most two epochs per source. Weights are assigned to sources round-robin.
MIX = MixSettings(total_share=1.5, max_epochs=2)
MIX_WEIGHTS = (3, 1, 2)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard, with a limit of 64 MiB of text per shard."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_sizes = stage(docs.select("doc_id", byte_count("text").alias("n_bytes")))
    return ShardDirectory.build(doc_sizes, F.col("n_bytes")).assign(doc_sizes)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing at least 80% of a benchmark item's five-word shingles, and list the matching items."""
    docs = read_corpus(spark, data_dir, "documents")
    return flag_leaks(
        docs.select("doc_id"),
        find_leaks(docs, read_corpus(spark, data_dir, "benchmark")),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is ``held_out`` from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_languages(docs.filter(~F.col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, dropping lines found on over 1% of its host's pages (minimum three pages)."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", url_host("url").alias("host"), visible_lines("html").alias("text")
    )
    return drop_site_boilerplate(texts).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule. Unmatched pages are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array).toDF("host", "path", "verdict")
    return classify_urls(read_corpus(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case. The largest id in each group is marked as kept."""
    return find_exact_duplicates(
        read_corpus(spark, data_dir, "documents"),
        ascii_lower(F.col("text")),
        keep="largest",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind, a digest of the strong full matches, and all spans."""
    matches = find_credentials(
        read_corpus(spark, data_dir, "documents"), whole_matches=True
    )

    def count_spans(kind: str) -> Column:
        return (
            F.array_size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return matches.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of four-word shingles. Each cluster's smallest id is marked as kept."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")))
    mixed = mix_sources(doc_sizes, round_robin_weights(doc_sizes), F.col("size"), MIX)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign ``MIX_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit(list(MIX_WEIGHTS))[index % len(MIX_WEIGHTS)])
    )
