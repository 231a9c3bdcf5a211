"""Tests for the built-in corpus queries and the corpus pipeline, using the sample tables."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from boltgrid.llm import queries, queries_sql
from boltgrid.sources.scratch import stage
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, preserves_input_columns, spaced, texts
from tests.llm.test_credentials import ACCESS, HEX, reference_strong_spans


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return {
        row.doc_id: row
        for row in queries.read_corpus(spark, sample_dir, "documents").collect()
    }


@pytest.mark.parametrize(
    "name", ["benchmark_leaks", "url_verdicts", "exact_duplicates", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in queries.CORPUS_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "document_shards",
        "benchmark_leaks",
        "document_languages",
        "exact_duplicates",
        "source_mix",
    ],
)
def test_salted_joins_match_broadcast_joins(
    spark, without_broadcasts, sample_dir, name
):
    assert_same_rows(
        getattr(queries, name)(without_broadcasts, sample_dir),
        getattr(queries, name)(spark, sample_dir),
    )


def test_predicts_held_out_languages_without_label_leakage(
    spark, sample_dir, sample, tmp_path
):
    held_out_ids = [doc_id for doc_id in sample if crc32(str(doc_id).encode()) % 4 == 2]
    corrupted_lang = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    docs_df = queries.read_corpus(spark, sample_dir, "documents")
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert len(rows) == len(sample) and {
        row.doc_id for row in rows if row.held_out
    } == set(held_out_ids)
    assert sum(
        row.lang_pred == sample[row.doc_id].lang for row in rows if row.held_out
    ) > 0.97 * len(held_out_ids)
    assert "xx" not in {row.lang_pred for row in rows} and sum(
        row.rejected for row in rows
    ) < 0.01 * len(rows)


def test_secret_counts_and_digests_match_reference_scan(spark, sample_dir, sample):
    def summarize(text):
        spans = reference_strong_spans(text, whole_matches=True)
        counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        return (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized.encode()).hexdigest(),
        )

    rows = queries.document_secrets(spark, sample_dir).collect()
    assert {row.doc_id: row[1:5] for row in rows} == {
        doc_id: summarize(doc.text) for doc_id, doc in sample.items()
    }


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake credentials used only for testing.
    cases = [
        (f'😀 Token = "{HEX}"', (1, 0, 1), "assign:2:43,hex:11:43", ""),
        (f"my_apikey:{ACCESS}", (1, 1, 0), "assign:3:30,access:10:30", ""),
        ("passwd=12345678 user=ann", (1, 0, 0), "assign:0:15", ",account:21:24"),
        ("passwd=1234567", (0, 0, 0), "", ""),
        ("token=token: 12345678", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    texts(spark, enumerate(text for text, *_ in cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(queries.document_secrets(spark, str(tmp_path)).collect()) == [
        (
            doc_id,
            *counts,
            sha256(strong_spans.encode()).hexdigest(),
            strong_spans + weak_spans,
        )
        for doc_id, (_, counts, strong_spans, weak_spans) in enumerate(cases)
    ]


def test_source_mix_meets_each_target_within_tolerance(spark, sample_dir, sample):
    mixed_df = stage(queries.source_mix(spark, sample_dir))
    sizes = {doc_id: len(spaced(doc.text)) for doc_id, doc in sample.items()}
    source_totals = mixed_df.groupBy("source", "target").sum("taken").collect()
    assert dict(mixed_df.select("doc_id", "size").collect()) == sizes
    assert sum(target for _, target, _ in source_totals) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.1)
        for _, target, sampled_size in source_totals
    )


def test_every_document_is_sharded_and_boilerplate_removal_keeps_every_page(
    spark, sample_dir, sample
):
    assert {
        row.doc_id
        for row in queries.document_shards(spark, sample_dir).collect()
        if row.shard_id
    } == set(sample)
    pages = queries.pages_without_boilerplate(spark, sample_dir).collect()
    assert len(pages) == queries.read_corpus(spark, sample_dir, "pages").count()
    assert (
        0
        < sum(page.n_dropped for page in pages)
        < sum(page.n_lines for page in pages) / 2
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample):
    en_texts = sorted(
        {
            doc.text
            for doc in sample.values()
            if doc.lang == "en" and 1500 < len(doc.text) < 1600
        }
    )[::2]
    benchmark_text = queries.read_corpus(spark, sample_dir, "benchmark").first().text
    clean = [
        (n, " ".join(reversed(text.split())), "en", "web", None)
        for n, text in enumerate(en_texts[2:])
    ]
    unlabelled = (None, " ".join(sorted(en_texts[0].split())) * 300, None, None, 0)
    contaminated = (50, f"{en_texts[1]} {benchmark_text}", "en", "web", 0)
    unknown_lang = [
        (n, text, None, "web", 0)
        for n, text in enumerate([None, "", "人人生而自由"], start=60)
    ]
    near_duplicate = (70, f"{clean[0][1]} the end", "en", "web", 0)
    docs_df = documents(
        spark,
        [*clean, clean[1], unlabelled, contaminated, *unknown_lang, near_duplicate],
    )
    ids = [Counter(row.doc_id for row in docs_df.collect())]
    input_columns = docs_df.columns
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(apply_stage(spark, docs_df, sample_dir))
        ids.append(Counter(row.doc_id for row in docs_df.collect()))
    assert [sorted(before - after) for before, after in zip(ids, ids[1:4])] == [
        [60, 61, 62],
        [1, 70],
        [50],
    ]
    assert (
        ids[4] == ids[5]
        and all(ids[4][doc_id] == 2 for doc_id, *_ in clean)
        and ids[4][None] == 1
    )
    assert "shard_id" in docs_df.columns and preserves_input_columns(docs_df.collect())


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name, schema in queries.CORPUS_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name",
    ["benchmark_leaks", "document_languages", "document_secrets", "near_duplicates"],
)
def test_invalid_utf8_does_not_fail_python_tasks(spark, tmp_path, name):
    # The text intentionally contains invalid UTF-8.
    text = F.concat(
        F.lit("some words "), F.unhex(F.lit("C328FF")).cast("string")
    ).alias("text")
    df = spark.range(2).select(
        F.col("id").alias("doc_id"), text, F.lit("en").alias("lang")
    )
    for table in ("documents", "benchmark"):
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    assert len(getattr(queries, name)(spark, str(tmp_path)).collect()) == 2
