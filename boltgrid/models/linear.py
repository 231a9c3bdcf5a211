"""Linear models fitted with MLlib, stored as a table of weights, and applied as native column expressions.

Fitting takes many passes, so it runs on weighted samples instead of individual strikes. Each sample is a distinct
combination of binned inputs with its strike count as ``weight``. Samples take one pass to build and are bounded in number.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.sources.scratch import stage
from boltgrid.sources.store import Store, Table

log = logging.getLogger(__name__)

Features = Mapping[str, Column]

_INTERCEPT = "intercept"
_L2_REG_PARAM = 1e-4
_PRIOR_WEIGHT = 0.5


@dataclass(frozen=True)
class Evaluation:
    """Holdout metrics for a model and a simple baseline. Both are ``None`` if the holdout set is empty."""

    measure: str
    rows: int
    model: float | None
    baseline: float | None

    def log(self, name: str) -> None:
        """Log the model and baseline metrics."""
        log.info(
            "%s: %s %s, baseline %s, on %d rows",
            name,
            self.measure,
            self.model,
            self.baseline,
            self.rows,
        )


@dataclass(frozen=True)
class LinearModel:
    """Feature weights and an intercept for each outcome."""

    weights: Mapping[str, Mapping[str, float]]

    def score(self, outcome: str, features: Features) -> Column:
        """Return the weighted sum of the features plus the intercept for one outcome."""
        weights = self.weights[outcome]
        return sum(
            (value * weights[name] for name, value in features.items()),
            F.lit(weights[_INTERCEPT]),
        )

    def with_probabilities(
        self, df: DataFrame, features: Features, output_cols: Mapping[str, str]
    ) -> DataFrame:
        """Add softmax probabilities, with ``output_cols`` mapping each requested outcome to its column name."""
        scores = F.struct(
            *(self.score(outcome, features).alias(outcome) for outcome in self.weights)
        )
        logits = F.col("_scores")
        probabilities = {
            name: 1
            / sum(F.exp(logits[other] - logits[outcome]) for other in self.weights)
            for outcome, name in output_cols.items()
        }
        return (
            df.withColumn("_scores", scores).withColumns(probabilities).drop("_scores")
        )

    def save(self, store: Store, name: str, evaluation: Evaluation) -> None:
        """Write the weights to table ``name`` and record the evaluation in the store's history."""
        records = [
            {"outcome": outcome, "feature": feature, "weight": weight}
            for outcome, weights in self.weights.items()
            for feature, weight in weights.items()
        ]
        weights_df = store.spark.createDataFrame(
            pa.Table.from_pylist(records)
        ).coalesce(1)
        with store.change(f"train {name}") as change:
            change.replace(Table.like(name, weights_df), weights_df)
            change.report = asdict(evaluation)
        evaluation.log(name)

    @classmethod
    def load(cls, store: Store, name: str) -> "LinearModel":
        """Load a model from the weights written by :meth:`save`."""
        weights: dict[str, dict[str, float]] = {}
        for outcome, feature, weight in sorted(store.read(name).collect()):
            weights.setdefault(outcome, {})[feature] = weight
        return cls(weights)


def fit_classifier(
    samples: DataFrame, features: Features, label: Column, outcomes: Sequence[str]
) -> LinearModel:
    """Fit a multinomial logistic regression. A 0.5 pseudocount per outcome gives unseen ones nonzero probability."""
    label_index = F.array_position(F.lit(list(outcomes)), label.cast("string")) - 1
    training = _build_training_data(
        samples,
        features,
        label_index,
        prior_labels=len(outcomes),
        prior_weight=_PRIOR_WEIGHT,
    )
    fitted = LogisticRegression(
        family="multinomial", weightCol="weight", regParam=_L2_REG_PARAM, tol=1e-5
    ).fit(training)
    params = zip(
        outcomes, fitted.interceptVector.toArray(), fitted.coefficientMatrix.toArray()
    )
    return LinearModel(
        {
            outcome: _coefficients_by_name(features, intercept, coefs)
            for outcome, intercept, coefs in params
        }
    )


def fit_regression(
    samples: DataFrame, features: Features, label: Column, outcome: str
) -> LinearModel:
    """Fit a weighted least squares regression. All model weights are 0 if there are no samples."""
    training = _build_training_data(
        samples, features, label, prior_labels=1, prior_weight=1e-6
    )
    fitted = LinearRegression(
        weightCol="weight", regParam=_L2_REG_PARAM, solver="normal"
    ).fit(training)
    return LinearModel(
        {
            outcome: _coefficients_by_name(
                features, fitted.intercept, fitted.coefficients.toArray()
            )
        }
    )


def _build_training_data(
    samples: DataFrame,
    features: Features,
    label: Column,
    prior_labels: int,
    prior_weight: float,
) -> DataFrame:
    """Convert samples to MLlib format, adding a zero-vector sample for each of the first ``prior_labels`` labels."""
    observed = samples.select(
        F.array(*features.values()).cast("array<double>"), label, "weight"
    )
    prior = samples.sparkSession.range(prior_labels, numPartitions=1).select(
        F.lit([0.0] * len(features)), "id", F.lit(prior_weight)
    )
    training = stage(observed.union(prior).toDF("values", "label", "weight"))
    return training.select(
        array_to_vector("values").alias("features"),
        F.col("label").cast("double"),
        "weight",
    )


def _coefficients_by_name(
    features: Features, intercept: float, coefs: Sequence[float]
) -> dict[str, float]:
    return {_INTERCEPT: float(intercept), **dict(zip(features, map(float, coefs)))}
