"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is encoded as a unit TF-IDF vector over hashed character n-grams. Each language's training vectors are
clustered with spherical k-means, so different scripts and registers get separate centroids. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that is too low for its length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.draws import uniform_from_keys
from boltgrid.llm.columns import packed, unpack_row, sanitize_utf8
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import scratch_scope, stage

UNDETERMINED = "und"
MIN_RELATIVE_SIMILARITY = 0.4

_FEATURE_BITS = 16
_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 2**20
_KMEANS_ITERATIONS = 8
_MIN_COSINE = 0.1
_MAX_MODEL_BYTES = 256 * 2**20

_PREDICTION_ARROW_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and ``centroids`` (one per column), with each centroid's language and that language's ``noise``.

    Short texts are noisier: the expected cosine similarity for n characters is ``1 / sqrt(1 + noise / n)``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    noise: list[float]

    def nearest(
        self, features: np.ndarray, counts: np.ndarray, min_similarity: float
    ) -> tuple[str, float, bool]:
        """Return the nearest centroid's language and cosine similarity, and whether the text is rejected."""
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        best = cosines.argmax()
        cosine = min(float(cosines[best]), 1.0)
        expected = (1 + self.noise[best] / _estimate_char_count(counts)) ** -0.5
        return self.languages[best], cosine, cosine < min_similarity * expected


def fit_languages(
    labelled_docs: DataFrame,
    docs_per_language: int = 2000,
    centroids_per_language: int = 4,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on up to ``docs_per_language`` distinct, untruncated texts per language, sampled by hash.

    Rows that are unlabelled, labelled as undetermined or contain no letters are ignored. These rows and duplicate
    texts do not count towards the sample limit. Raises ``ValueError`` if the model would exceed 256 MiB (1024
    centroids), since it is broadcast to every executor.
    """
    docs = labelled_docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_utf8(text_col).alias("text"),
    )
    docs = docs.filter(F.col("lang") != UNDETERMINED)
    with scratch_scope():
        counts = stage(
            docs.filter(_has_letter())
            .groupBy("lang")
            .agg(F.approx_count_distinct("text").alias("texts"))
        )
        if counts.count() * centroids_per_language * _FEATURES * 4 > _MAX_MODEL_BYTES:
            raise ValueError("too many languages for this number of centroids")
        sample = _sample_per_language(docs, counts, docs_per_language)
        ngrams = stage(
            sample.mapInArrow(
                _count_ngram_batches,
                "lang string, place int, features array<int>, counts binary",
            )
        )

        doc_frequencies = np.zeros(_FEATURES)
        feature_counts = (
            ngrams.select(F.explode("features").alias("feature"))
            .groupBy("feature")
            .count()
            .toArrow()
        )
        doc_frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
            "count"
        ].to_numpy()
        idf = (1 + np.log((1 + ngrams.count()) / (1 + doc_frequencies))).astype(
            np.float32
        )

        clustered = ngrams.groupBy("lang").applyInArrow(
            lambda group: _fit_centroids(group, idf, centroids_per_language),
            "lang string, noise double, centroid binary",
        )
        rows = sorted(clustered.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, _FEATURES)
    return LanguageModel(
        idf, centroids.T.copy(), [row.lang for row in rows], [row.noise for row in rows]
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_similarity: float = MIN_RELATIVE_SIMILARITY,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` and ``rejected``, overwriting columns with those names.

    A text is rejected if its score is below ``min_similarity`` times the expected score for its length. It is still
    assigned the nearest language, with ties broken alphabetically. A text that is null or has no letters is
    undetermined and rejected, with a score of 0. An empty model marks all other texts as undetermined without
    rejecting them. Every row, including duplicates, is classified on its full text.
    """
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_fields.value)
        return pa.array(
            [
                local_model.nearest(*ngrams, min_similarity)
                for ngrams in _ngram_counts(texts)
            ],
            _PREDICTION_ARROW_TYPE,
        )

    predictions = packed(docs, prediction=classify(sanitize_utf8(text_col)))
    return unpack_row(
        predictions,
        **{
            field.name: F.col("prediction")[field.name]
            for field in _PREDICTION_ARROW_TYPE
        },
    )


def drop_rejected(
    docs: DataFrame,
    model: LanguageModel,
    min_similarity: float = MIN_RELATIVE_SIMILARITY,
    text_col: str = "text",
) -> DataFrame:
    """Drop rows rejected by :func:`identify_languages`, preserving the input schema."""
    predictions = identify_languages(
        packed(docs, text=F.col(text_col)), model, min_similarity
    )
    return unpack_row(predictions.filter(~F.col("rejected")))


def _sample_per_language(
    docs: DataFrame, counts: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` texts per language, with their row number in ``place``.

    A hash-based prefilter reduces each language to about twice the limit before any shuffle.
    """
    with_draws = join_lookup(docs, counts, ["lang"]).withColumn(
        "draw", uniform_from_keys(F.col("text"))
    )
    candidates = with_draws.filter(
        (F.col("draw") * F.col("texts") < 2 * max_docs) & _has_letter()
    ).distinct()
    ranked = candidates.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    return ranked.filter(F.col("place") <= max_docs).select("lang", "place", "text")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _count_ngram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams = list(_ngram_counts(batch["text"]))
        features = pa.array(
            [features.astype(np.int32) for features, _ in ngrams], pa.list_(pa.int32())
        )
        counts = pa.array([counts.tobytes() for _, counts in ngrams], pa.binary())
        yield batch.drop_columns("text").append_column(
            "features", features
        ).append_column("counts", counts)


def _ngram_counts(
    texts: Iterable[pa.StringScalar],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature indices and counts for each text. Very long texts are processed in chunks."""
    for scalar in texts:
        text = scalar.as_py() or ""
        counts = np.bincount(_hash_ngrams(text[:_CHARS_PER_CHUNK]), minlength=_FEATURES)
        for start in range(_CHARS_PER_CHUNK, len(text), _CHARS_PER_CHUNK):
            counts += np.bincount(
                _hash_ngrams(text[start : start + _CHARS_PER_CHUNK]),
                minlength=_FEATURES,
            )
        features = np.flatnonzero(counts > 0)
        yield features, counts[features].astype(np.float32)


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash character n-grams after lowercasing, padding with spaces and collapsing non-letters to a single space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(codes.view("<U1"))
    if not is_letter.any():
        return np.empty(0, np.intp)
    codes = np.where(is_letter, codes, ord(" "))[
        is_letter | np.concatenate([[True], is_letter[:-1]])
    ]
    ngrams = [codes * _NGRAM_HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = ngrams[-1][:-1]
        ngrams.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + codes[length:])
            * _NGRAM_HASH_MULTIPLIER
        )
    ngrams[0] = ngrams[0][codes != ord(" ")]
    return np.concatenate(ngrams) >> (32 - _FEATURE_BITS)


def _estimate_char_count(counts: np.ndarray) -> float:
    return float(counts.sum()) / _MAX_NGRAM_LENGTH


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts) * idf[features]
    return weights / np.sqrt(weights @ weights)


def _fit_centroids(group: pa.Table, idf: np.ndarray, max_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's bounded sample, using its first texts as the initial centroids."""
    group = group.sort_by("place")
    features = [row.values.to_numpy() for row in group["features"]]
    counts = [np.frombuffer(row.as_py(), np.float32) for row in group["counts"]]
    vectors = [
        (indices, _normalized_tfidf(indices, term_freqs, idf))
        for indices, term_freqs in zip(features, counts)
    ]

    assignments = np.arange(min(max_centroids, len(vectors)))
    for _ in range(_KMEANS_ITERATIONS):
        clusters = np.unique(assignments, return_inverse=True)[1]
        sums = np.zeros((_FEATURES, clusters.max() + 1))
        for (indices, weights), cluster in zip(vectors, clusters):
            sums[indices, cluster] += weights
        norms = np.linalg.norm(sums, axis=0)
        dot_products = np.stack(
            [weights @ sums.take(indices, axis=0) for indices, weights in vectors]
        )
        assignments = (dot_products / norms).argmax(axis=1)

    cosines = _leave_one_out_cosines(dot_products, norms, clusters)
    noise = float(
        np.median(
            (cosines**-2 - 1)
            * [_estimate_char_count(term_freqs) for term_freqs in counts]
        )
    )
    centroids = (sums / norms).astype(np.float32)
    language = group["lang"][0].as_py()
    return pa.Table.from_pylist(
        [
            {"lang": language, "noise": noise, "centroid": c.tobytes()}
            for c in centroids.T
        ]
    )


def _leave_one_out_cosines(
    dot_products: np.ndarray, norms: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Return each text's highest cosine similarity, excluding it from its own cluster to avoid small-sample bias."""
    is_own_cluster = clusters[:, None] == np.arange(len(norms))
    squared_norms = np.maximum(norms**2 - is_own_cluster * (2 * dot_products - 1), 1)
    return (
        ((dot_products - is_own_cluster) / np.sqrt(squared_norms))
        .max(axis=1)
        .clip(_MIN_COSINE, 1)
    )
