"""Tests for language identification on held-out texts in synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from boltgrid.llm.language import drop_rejected, fit_languages, identify_languages
from boltgrid.llm.queries import read_corpus
from tests.llm.corpus import preserves_input_columns, table

LABELLED_SCHEMA = "lang string, text string"

# The second language is written in two scripts.
SYLLABLES = [
    ("ka", "ka ki ku na ni to"),
    ("or", "or el und sch ber ei"),
    ("or", "ор ел ун шч бе ей"),
]


def generate_examples(count, seed):
    rng = random.Random(seed)

    def make_text(syllables):
        return " ".join(
            "".join(rng.choices(syllables.split(), k=3))
            for _ in range(rng.randint(2, 60))
        )

    return [
        (lang, make_text(syllables))
        for lang, syllables in SYLLABLES
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "zzz"), ("und", "zzz"), ("zz", None), ("zz", "123")]
    return fit_languages(
        table(
            spark,
            [*generate_examples(80, 1), *[("ka", "kaki")] * 80, *invalid_rows],
            LABELLED_SCHEMA,
        ),
        60,
    )


def test_classifies_held_out_texts_of_any_length_and_script(spark, model):
    held_out = generate_examples(50, 2)
    held_out += [
        held_out[0],
        ("ka", held_out[0][1].upper() + "!!! 123"),
        ("or", "1 " * 600_000 + held_out[60][1]),
    ]
    rows = identify_languages(
        table(spark, held_out, LABELLED_SCHEMA).withColumn("score", F.lit("stale")),
        model,
    ).collect()
    assert len(rows) == len(held_out) and preserves_input_columns(rows)
    assert all(
        row.lang_pred == row.lang and 0 < row.score <= 1 and not row.rejected
        for row in rows
    )
    # A single centroid halfway between two scripts would have a cosine similarity of at most 0.71 to either.
    assert min(row.score for row in rows if len(row.text) > 300) > 0.85
    assert set(model.languages) == {"ka", "or"} and np.allclose(
        np.linalg.norm(model.centroids, axis=0), 1
    )


def test_rejects_outliers_and_marks_texts_without_letters_undetermined(spark, model):
    outliers = ["人人生而自由", "wyxq jjzv pfff " * 9]
    non_alphabetic = [None, "", "12 + 3 ?"]
    docs = table(
        spark,
        [(None, text) for text in [*outliers, *non_alphabetic, "kanito kukina"]],
        LABELLED_SCHEMA,
    )
    rows = {row.text: row for row in identify_languages(docs, model).collect()}
    assert all(
        rows[text].rejected and rows[text].lang_pred in ("ka", "or")
        for text in outliers
    )
    assert all(
        (rows[text].lang_pred, rows[text].score, rows[text].rejected)
        == ("und", 0, True)
        for text in non_alphabetic
    )
    accepted = drop_rejected(docs.withColumn("rejected", F.lit(True)), model)
    assert accepted.columns == [*docs.columns, "rejected"] and [
        row.text for row in accepted.collect()
    ] == ["kanito kukina"]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = table(spark, generate_examples(40, 3), LABELLED_SCHEMA)
    base_model, repartitioned_model = (
        fit_languages(df, docs_per_language=3, centroids_per_language=9)
        for df in (docs, docs.repartition(5))
    )
    assert base_model.languages == ["ka"] * 3 + ["or"] * 3 and np.array_equal(
        base_model.centroids, repartitioned_model.centroids
    )


def test_duplicates_and_non_alphabetic_rows_do_not_dominate_training_sample(spark):
    docs = spark.createDataFrame(generate_examples(4, 4), LABELLED_SCHEMA)
    duplicates = spark.createDataFrame([("ka", "kaki")], LABELLED_SCHEMA).select(
        "*", F.explode(F.array_repeat(F.lit(0), 50_000))
    )
    numeric_docs = spark.range(50_000).select(F.lit("or"), F.col("id").cast("string"))
    labelled = docs.union(duplicates.select("lang", "text")).union(numeric_docs)
    fitted_model = fit_languages(
        labelled, docs_per_language=10, centroids_per_language=10
    )
    assert fitted_model.languages == ["ka"] * 5 + ["or"] * 8


def test_handles_empty_input_for_training_and_prediction(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, model).collect() == []
    predictions = identify_languages(
        table(spark, [("ka", "kaki")], LABELLED_SCHEMA), fit_languages(empty_df)
    )
    assert predictions.select("lang_pred", "score", "rejected").collect() == [
        ("und", 0, False)
    ]


@pytest.mark.parametrize("count", [1, 3])
def test_accepts_texts_in_language_with_few_training_examples(spark, sample_dir, count):
    docs = read_corpus(spark, sample_dir, "documents").filter("lang = 'fr'")
    assert (
        drop_rejected(docs, fit_languages(docs, docs_per_language=count)).count()
        > 0.97 * docs.count()
    )
