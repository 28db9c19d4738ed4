"""Fitting the linear scorer to resolved human labels.

An unpenalised logistic regression with intercept on the ten features, fitted
by MLlib's distributed L-BFGS and polished by Newton steps: each iteration is
one pass of gradient (and Hessian) sums over the training rows, so rows never
gather on the driver. The fitted model
is returned as a ``LinearScorer`` and can be saved in the weights-table layout
``(term, position, weight)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.operators.classify import FEATURE_NAMES
from scriptorium.operators.common import attach_totals
from scriptorium.operators.scoring import LinearScorer
from scriptorium.session import checkpoint_root


def fit_linear_scorer(rows: DataFrame, label: str = "label", max_iter: int = 100, tol: float = 1e-10) -> LinearScorer:
    """Maximum-likelihood logistic weights for the ten features of ``rows``.

    The training rows are checkpointed once, since every optimiser step reads
    them again.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    checkpoint_root(rows.sparkSession)
    rows = rows.select(*FEATURE_NAMES, label).checkpoint(eager=True)

    assembled = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="features").transform(
        rows.select(*[F.col(c).cast("double").alias(c) for c in FEATURE_NAMES], F.col(label).cast("double").alias("label")))
    model = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
        standardization=True, maxIter=max_iter, tol=tol, family="binomial",
    ).fit(assembled)
    start = LinearScorer(intercept=float(model.intercept), weights=tuple(float(w) for w in model.coefficients))
    return refine_newton(rows, start, label=label)


def _newton_sums(rows: DataFrame, scorer: LinearScorer, label: str):
    """Mean log-loss, gradient and Hessian of the log-loss at ``scorer``, in one aggregation.

    The weights come in as a broadcast one-row table rather than as literals,
    so the generated code is the same at every step and compiled once.
    """
    import numpy as np

    spark = rows.sparkSession
    names = ["w0", *[f"w{k}" for k in range(1, len(FEATURE_NAMES) + 1)]]
    weights = spark.createDataFrame([(scorer.intercept, *scorer.weights)], ", ".join(f"{n} double" for n in names))
    x = [F.lit(1.0)] + [F.col(n).cast("double") for n in FEATURE_NAMES]
    z = F.col("w0")
    for k, n in enumerate(FEATURE_NAMES, 1):
        z = z + F.col(f"w{k}") * F.col(n).cast("double")
    per_row = attach_totals(rows, weights).select(*FEATURE_NAMES, F.col(label).cast("double").alias("y"), z.alias("z"))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))
    per_row = per_row.select(*FEATURE_NAMES, (p - F.col("y")).alias("r"), (p * (F.lit(1.0) - p)).alias("v"),
                             (F.log1p(F.exp(-F.abs("z"))) + F.greatest("z", F.lit(0.0)) - F.col("y") * F.col("z"))
                             .alias("loss"))
    k = len(x)
    aggs = [F.avg("loss").alias("loss")]
    aggs += [F.sum(F.col("r") * x[i]).alias(f"g{i}") for i in range(k)]
    aggs += [F.sum(F.col("v") * x[i] * x[j]).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]
    r = per_row.agg(*aggs).first()
    g = np.array([r[f"g{i}"] for i in range(k)])
    h = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            h[i, j] = h[j, i] = r[f"h{i}_{j}"]
    return r["loss"], g, h


def refine_newton(rows: DataFrame, scorer: LinearScorer, label: str = "label", max_iter: int = 60,
                  tol: float = 1e-9, floor: float = 1e-13) -> LinearScorer:
    """Newton steps with step halving from ``scorer`` until the log-loss stops falling.

    Each step is one aggregation over the training rows (gradient and the
    11 x 11 Hessian); only those sums reach the driver. Steps stop when the
    loss improves by less than ``tol`` relative, or falls below ``floor``; on
    separable data, where no finite optimum exists, the loss keeps falling
    towards zero until then.
    """
    import numpy as np

    w = np.array([scorer.intercept, *scorer.weights])
    loss, g, h = _newton_sums(rows, scorer, label)
    for _ in range(max_iter):
        step = np.linalg.lstsq(h + 1e-12 * np.eye(len(w)), g, rcond=None)[0]
        t, improved = 1.0, False
        while t > 1e-6:
            cand = LinearScorer(float(w[0] - t * step[0]), tuple(float(v) for v in w[1:] - t * step[1:]))
            c_loss, c_g, c_h = _newton_sums(rows, cand, label)
            if c_loss < loss:
                improved = loss - c_loss > tol * loss
                w, loss, g, h = np.array([cand.intercept, *cand.weights]), c_loss, c_g, c_h
                break
            t /= 2
        if not improved or loss < floor:
            break
    else:
        raise RuntimeError(f"training did not converge in {max_iter} steps")
    return LinearScorer(float(w[0]), tuple(float(v) for v in w[1:]))


def weights_table(spark: SparkSession, scorer: LinearScorer) -> DataFrame:
    """The scorer as a weights table ``(term, position, weight)``."""
    return spark.createDataFrame(scorer.to_rows(), "term string, position int, weight double")


def mean_log_loss(rows: DataFrame, scorer: LinearScorer, label: str = "label") -> float:
    """Mean log-loss of ``scorer`` over ``rows``, computed stably from ``z``."""
    z = scorer.z()
    y = F.col(label).cast("double")
    # log(1 + e^-|z|) + max(z, 0) - y z  is the log-loss without overflow.
    loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - y * z
    return rows.agg(F.avg(loss)).first()[0]
