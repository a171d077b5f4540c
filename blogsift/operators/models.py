"""Linear and logistic spam models.

The linear model h = C0 + C1*x1 + C2*x2 + C3*x3 is fitted by full-batch
gradient descent. Every quantity descent needs (cost, gradient, the
least-squares optimum) is a function of the sufficient statistics
X^T X (4 x 4), X^T y and y^T y with x0 = 1, which one distributed aggregation
computes in a single pass over the rows. Descent then iterates on those 21
numbers: the number of passes over the data is one, whatever the iteration
count.

The classifier is MLlib's logistic regression behind a VectorAssembler, and
the split is a hash of each row's key, so it does not depend on partitioning
or row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAR_FEATURES = ("count", "blacklist_count", "num_of_links")
CLASSIFIER_FEATURES = ("num_of_links", "blacklist_count", "count")
# Buckets of hashed words (2^16).
TEXT_BUCKETS = 65536
LEARNING_RATE = 0.03
TOLERANCE = 1e-9
MAX_ITERATIONS = 5000
CONFUSION_CELLS = (
    (0, 0, "true_negative"),
    (0, 1, "false_positive"),
    (1, 0, "false_negative"),
    (1, 1, "true_positive"),
)


def linear_predict(features: Sequence[str], coef: Sequence[float]) -> Column:
    """h = C0 + sum of Cj * xj."""
    h = F.lit(float(coef[0]))
    for c, x in zip(coef[1:], features):
        h = h + F.lit(float(c)) * F.col(x)
    return h


def residual(label: Column, prediction: Column) -> Column:
    """y - h, with a boolean label read as 0 or 1."""
    return label.cast("double") - prediction


@dataclass(frozen=True)
class LinearStats:
    """Sufficient statistics of least squares: m, X^T X, X^T y and y^T y (x0 = 1)."""

    m: int
    gram: np.ndarray
    xty: np.ndarray
    yty: float

    def cost(self, coef: np.ndarray) -> float:
        """J = sum of (y - h)^2 / (2m)."""
        c = np.asarray(coef, dtype=float)
        sse = self.yty - 2.0 * c @ self.xty + c @ self.gram @ c
        return float(max(sse, 0.0) / (2.0 * self.m))

    def gradient(self, coef: np.ndarray) -> np.ndarray:
        """dJ/dCj = sum of (h - y) * xj / m."""
        return (self.gram @ np.asarray(coef, dtype=float) - self.xty) / self.m


def linear_stats(df: DataFrame, features: Sequence[str], label: str) -> LinearStats:
    """One aggregation over ``df`` for X^T X, X^T y and y^T y."""
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("m")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"g{i}{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"b{i}"))
    aggs.append(F.sum(y * y).alias("yy"))
    row = df.agg(*aggs).collect()[0]
    m = int(row["m"])
    if m == 0:
        raise ValueError("no training rows")
    gram = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            gram[i, j] = gram[j, i] = float(row[f"g{i}{j}"])
    xty = np.array([float(row[f"b{i}"]) for i in range(k)])
    return LinearStats(m, gram, xty, float(row["yy"]))


def gradient_descent(
    stats: LinearStats,
    alpha: float = LEARNING_RATE,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> list[tuple[int, list[float], float]]:
    """Full-batch descent from zero with simultaneous updates.

    Returns ``(iteration, coefficients, cost)`` for iteration 0 (the start)
    through the first iteration whose every coefficient change is within
    ``tol``, or ``max_iter``. Raises if a value stops being finite.
    """
    coef = np.zeros(stats.gram.shape[0])
    history = [(0, coef.tolist(), stats.cost(coef))]
    for it in range(1, max_iter + 1):
        step = alpha * stats.gradient(coef)
        coef = coef - step
        if not np.all(np.isfinite(coef)):
            raise FloatingPointError(f"gradient descent diverged at iteration {it}")
        history.append((it, coef.tolist(), stats.cost(coef)))
        if np.all(np.abs(step) <= tol):
            break
    return history


def least_squares(stats: LinearStats) -> tuple[np.ndarray, float]:
    """Minimum-norm least-squares coefficients and the cost there."""
    coef = np.linalg.pinv(stats.gram, rcond=1e-12, hermitian=True) @ stats.xty
    return coef, stats.cost(coef)


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, max_iter: int = 50) -> list[float]:
    """Intercept and weights of an unpenalised logistic regression, by Newton's method.

    Each step is one aggregation of the gradient and the curvature, so a few
    passes reach the maximum of the likelihood. Where the classes can be
    separated there is none; the weights then stay at the last step.
    """
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    k = len(xs)
    y, weights, best = F.col(label).cast("double"), np.zeros(k), -np.inf
    step = np.zeros(k)
    for _ in range(max_iter):
        z = sum((F.lit(float(w)) * x for w, x in zip(weights + step, xs)), F.lit(0.0))
        p = 1 / (1 + F.exp(-z))
        # ln p(y) without overflow for either label
        likelihood = F.sum(y * z - F.greatest(z, F.lit(0.0)) - F.log1p(F.exp(-F.abs(z))))
        row = df.agg(
            likelihood, *[F.sum((y - p) * x) for x in xs],
            *[F.sum(p * (1 - p) * xs[i] * xs[j]) for i in range(k) for j in range(i, k)],
        ).first()
        if row[0] is None:
            raise ValueError("no training rows")
        if row[0] < best - 1e-9 * abs(best):
            step = step / 2
            continue
        gained, best, weights = row[0] - best, row[0], weights + step
        curvature = np.zeros((k, k))
        curvature[np.triu_indices(k)] = row[1 + k :]
        curvature = np.maximum(curvature, curvature.T)
        step = np.linalg.lstsq(curvature, np.array(row[1 : 1 + k]), rcond=1e-12)[0]
        if gained <= 1e-10 * abs(best) or np.abs(step).max() <= 1e-8:
            break
    return weights.tolist()


def text_tokens(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and underscores."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9_]+"), lambda w: w != "")


def fit_text_classifier(train: DataFrame) -> PipelineModel:
    """Logistic regression on the hashed, weighted words of ``(words, label)``."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=TEXT_BUCKETS),
        IDF(inputCol="counts", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]).fit(train.withColumn("label", F.col("label").cast("double")))


def train_test_split(df: DataFrame, keys: Sequence[str], seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of each row's key."""
    buckets = 10000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))
    return df.withColumn(
        "split", F.when(h < F.lit(int(round(test_share * buckets))), "test").otherwise("train")
    )


def fit_spam_classifier(train: DataFrame, features: Sequence[str] = CLASSIFIER_FEATURES) -> PipelineModel:
    """VectorAssembler + unpenalised logistic regression with intercept."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, maxIter=100, threshold=0.5,
    )
    return Pipeline(stages=[assembler, lr]).fit(train.withColumn("label", F.col("label").cast("double")))


def predict_spam(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` of class 1 and ``prediction`` (1 when above 0.5)."""
    scored = model.transform(df.withColumn("label", F.col("label").cast("double")))
    p1 = vector_to_array("probability").getItem(1)
    return scored.withColumn("p1", p1).select(
        *[c for c in df.columns],
        F.col("p1").alias("probability"),
        F.when(F.col("p1") > 0.5, 1).otherwise(0).cast("int").alias("prediction"),
    ).withColumn("label", F.col("label").cast("int"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """One row per (label, prediction) cell, all four present, with counts."""
    spark = predictions.sparkSession
    cells = spark.createDataFrame(list(CONFUSION_CELLS), "label int, prediction int, cell string")
    counts = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return cells.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", "cell", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
