"""Scorers that turn the ten classifier features into a research probability.

Three kinds of scorer share one interface, ``probability(features) -> Column``:

- ``LinearScorer``: a logistic model compiled into a Column expression. It
  runs inside whole-stage code generation and needs no Python at run time.
- ``MLlibScorer``: a fitted ``pyspark.ml`` model whose output column
  ``probability`` holds the class probabilities.
- ``ExternalScorer``: any object with ``predict_proba`` produced by a
  caller-supplied loader on each executor, applied to Arrow batches through a
  pandas UDF. Models are never unpickled on the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.operators.classify import FEATURE_NAMES

WEIGHT_TERMS = ("intercept", *FEATURE_NAMES)

# The external-model UDF and LogisticModel travel to the Python workers by
# value, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LinearScorer:
    """``p = 1 / (1 + exp(-z))`` with ``z = w0 + sum(wk * feature_k)``."""

    intercept: float
    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.weights) != len(FEATURE_NAMES):
            raise ValueError(f"expected {len(FEATURE_NAMES)} weights, got {len(self.weights)}")

    @classmethod
    def from_table(cls, weights: DataFrame) -> "LinearScorer":
        """Read a weights table ``(term, position, weight)``.

        Position 0 is the intercept and positions 1 to 10 the features in
        scoring order. The table is model parameters of a fixed size: at most
        eleven rows are fetched to the driver, and any other layout is
        rejected.
        """
        rows = (
            weights.where(F.col("position").between(0, len(FEATURE_NAMES)))
            .select("position", "weight")
            .limit(len(FEATURE_NAMES) + 2)
            .collect()
        )
        by_position = {r["position"]: r["weight"] for r in rows}
        if len(rows) != len(FEATURE_NAMES) + 1 or sorted(by_position) != list(range(len(FEATURE_NAMES) + 1)):
            raise ValueError("weights table must hold positions 0 to 10 exactly once")
        return cls(
            intercept=float(by_position[0]),
            weights=tuple(float(by_position[k]) for k in range(1, len(FEATURE_NAMES) + 1)),
        )

    def z(self, features: Sequence[Column] | None = None) -> Column:
        cols = features or [F.col(n) for n in FEATURE_NAMES]
        total = F.lit(self.intercept)
        for w, c in zip(self.weights, cols):
            total = total + F.lit(w) * c.cast("double")
        return total

    def probability(self, features: DataFrame | None = None) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.z()))

    def to_rows(self) -> list[tuple[str, int, float]]:
        """The scorer in the ``(term, position, weight)`` layout."""
        values = (self.intercept, *self.weights)
        return [(t, i, float(w)) for i, (t, w) in enumerate(zip(WEIGHT_TERMS, values))]


def score_features(features: DataFrame, scorer) -> DataFrame:
    """Append ``p``, the raw probability, to a feature table."""
    if isinstance(scorer, LinearScorer):
        return features.withColumn("p", scorer.probability())
    return scorer.score(features)


@dataclass(frozen=True)
class ExternalScorer:
    """A pre-trained classifier loaded on executors by ``loader()``.

    ``loader`` must be picklable (a function, or a ``functools.partial`` of
    one) and return an object with ``predict_proba(matrix)``; column
    ``class_index`` of its output is the research probability. Scoring goes
    through ``predict_batch_udf``: the model is loaded once per Python worker
    and called on Arrow batches of ``batch_size`` rows.
    """

    loader: Callable[[], object]
    class_index: int = 1
    batch_size: int = 4096

    def score(self, features: DataFrame) -> DataFrame:
        from pyspark.ml.functions import predict_batch_udf

        loader, idx = self.loader, self.class_index

        def make_predict_fn():
            import numpy as np

            model = loader()

            def predict(inputs):
                return np.asarray(model.predict_proba(inputs), dtype="float64")[:, idx]

            return predict

        predict = predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=self.batch_size,
                                    input_tensor_shapes=[[len(FEATURE_NAMES)]])
        vector = F.array(*[F.col(n).cast("double") for n in FEATURE_NAMES])
        return features.withColumn("p", predict(vector))


class LogisticModel:
    """A minimal pre-trained binary logistic model with ``predict_proba``.

    It stands for any classifier object with the same method, for instance
    one a caller unpickles from a file in its loader.
    """

    def __init__(self, intercept: float, weights: Sequence[float]):
        self.intercept = float(intercept)
        self.weights = tuple(float(w) for w in weights)

    def predict_proba(self, matrix):
        import numpy as np

        z = self.intercept + np.asarray(matrix, dtype="float64") @ np.asarray(self.weights)
        p = 1.0 / (1.0 + np.exp(-z))
        return np.column_stack([1.0 - p, p])


@dataclass(frozen=True)
class MLlibScorer:
    """A fitted ``pyspark.ml`` classification model or pipeline model.

    The model reads a vector column ``features_column`` assembled from the
    ten features; the research probability is element ``class_index`` of its
    ``probability`` output.
    """

    model: object
    features_column: str = "features"
    class_index: int = 1

    def score(self, features: DataFrame) -> DataFrame:
        from pyspark.ml.feature import VectorAssembler
        from pyspark.ml.functions import vector_to_array

        assembled = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol=self.features_column).transform(features)
        scored = self.model.transform(assembled)
        drop = [c for c in ("rawPrediction", "prediction", "probability", self.features_column) if c in scored.columns]
        return scored.withColumn("p", vector_to_array("probability")[self.class_index]).drop(*drop)
