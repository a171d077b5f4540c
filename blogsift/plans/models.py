"""Spam model jobs: linear model by gradient descent and least squares, and the
logistic-regression classifier with its split, confusion matrix and scores.

The linear model trains on the distinct comments of the quantile relabelling
(``spam`` overwritten by ``spam_factor >= limit``); the classifier trains on
the scored table's weak ``label``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.operators import models as ops
from blogsift.plans.spam import SPAM_FLAG_QUANTILE_SQL, scored, spam_flag_quantile
from blogsift.workspace import ensure_checkpoint_dir, job_dir, load_table, write_table

SPLIT_SEED = 42
SPLIT_KEYS = ("comment_content", "author", "spam")
# Coefficients (C0, C1, C2, C3) at which predictions are reported.
PREDICTION_COEFFICIENTS = (0.006, 0.0, 0.006, 0.0)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comments with scaled x1 = count, x2 = blacklist_count, x3 = num_of_links and y."""
    flagged = spam_flag_quantile(spark, data_dir)
    return flagged.withColumn("y", F.when(F.col("spam"), 1).otherwise(0).cast("int"))


def _stats(spark: SparkSession, data_dir: str) -> ops.LinearStats:
    return ops.linear_stats(training_rows(spark, data_dir), ops.LINEAR_FEATURES, "y")


def linear_cost_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and gradient at zero coefficients over all distinct comments, in one aggregation."""
    rows = training_rows(spark, data_dir)
    y = F.col("y").cast("double")
    xs = [F.lit(1.0)] + [F.col(f) for f in ops.LINEAR_FEATURES]
    m = F.count(F.lit(1))
    return rows.agg(
        m.cast("long").alias("m"),
        (F.sum(y * y) / (F.lit(2.0) * m)).alias("cost"),
        *[(F.sum(-y * x) / m).alias(f"g{j}") for j, x in enumerate(xs)],
    )


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and residual of every distinct comment at the fixed coefficients."""
    rows = training_rows(spark, data_dir)
    h = ops.linear_predict(ops.LINEAR_FEATURES, PREDICTION_COEFFICIENTS)
    return rows.select(
        "comment_content", "author", "y", h.alias("prediction"),
        ops.residual(F.col("y"), h).alias("residual"),
    )


def gradient_descent_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients and cost at every iteration of descent from zero."""
    history = ops.gradient_descent(_stats(spark, data_dir))
    rows = [(it, *[float(c) for c in coef], float(cost)) for it, coef, cost in history]
    return spark.createDataFrame(
        rows, "iteration int, c0 double, c1 double, c2 double, c3 double, cost double"
    )


def fit_linear_spam_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm least-squares coefficients and the cost there."""
    coef, cost = ops.least_squares(_stats(spark, data_dir))
    return spark.createDataFrame(
        [(*[float(c) for c in coef], float(cost))],
        "c0 double, c1 double, c2 double, c3 double, cost double",
    )


def split_rows(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """The scored table with its reproducible 80/20 ``split``."""
    return ops.train_test_split(scored(spark, data_dir), SPLIT_KEYS, seed)


def spam_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored distinct comment with 'train' or 'test'."""
    return split_rows(spark, data_dir).select(
        "comment_content", "author", "spam", "label", "split"
    )


def train_spam_classifier(rows: DataFrame, model_dir: str) -> PipelineModel:
    """Fit on the training split of ``rows`` only and save the model at ``model_dir``."""
    model = ops.fit_spam_classifier(rows.filter(F.col("split") == "train"))
    model.write().save(model_dir)
    return model


def _holdout_predictions(spark: SparkSession, data_dir: str, model_dir: str | None) -> DataFrame:
    model_dir = job_dir(spark, "spam_classifier", model_dir) + "/model"
    cols = ["comment_content", "author", "spam", "label", "split", *ops.CLASSIFIER_FEATURES]
    # Training and scoring both read the split rows; score the comments once.
    ensure_checkpoint_dir(spark)
    rows = split_rows(spark, data_dir).select(*cols).checkpoint(eager=True)
    model = train_spam_classifier(rows, model_dir)
    test = rows.filter(F.col("split") == "test").drop("split")
    return ops.predict_spam(model, test)


def spam_classifier_train_eval(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the weak labels and report the confusion matrix on held-out comments."""
    return ops.confusion_matrix(_holdout_predictions(spark, data_dir, model_dir))


def predict_spam_holdout(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score each held-out distinct comment with the trained classifier."""
    preds = _holdout_predictions(spark, data_dir, model_dir)
    out = job_dir(spark, "predict_spam_holdout")
    return write_table(
        preds.select("comment_content", "author", "spam", "label", "probability", "prediction"), out
    )


def spam_text_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn known spam from the words of comments, and score the texts that were held out.

    Each distinct text counts once, with label 1 if known spam has it. The model
    is saved below ``model_dir``.
    """
    out_dir = job_dir(spark, "spam_text_classifier", model_dir)
    comments, known = (load_table(spark, data_dir, t).select("comment_content") for t in ("blog_comments", "known_spam"))
    both = comments.withColumn("label", F.lit(0)).unionByName(known.withColumn("label", F.lit(1)))
    texts = both.where("comment_content IS NOT NULL").groupBy("comment_content").agg(F.max("label").alias("label"))
    split = ops.train_test_split(texts, ["comment_content"], SPLIT_SEED)
    rows = write_table(split.withColumn("words", ops.text_tokens(F.col("comment_content"))), f"{out_dir}/texts")
    model = ops.fit_text_classifier(rows.where("split = 'train'"))
    model.write().save(f"{out_dir}/model")
    return ops.predict_spam(model, rows.where("split = 'test'")).select("comment_content", "label", "probability", "prediction")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect; tables as views).

_TRAINING_SQL = f"""
WITH f AS ({SPAM_FLAG_QUANTILE_SQL}),
t AS (SELECT *, CASE WHEN spam THEN 1 ELSE 0 END AS y FROM f)
"""

LINEAR_COST_GRADIENT_SQL = _TRAINING_SQL + """
SELECT CAST(count(*) AS BIGINT) AS m, sum(y * y) / (2.0 * count(*)) AS cost,
       sum(-y * 1.0) / count(*) AS g0, sum(-y * count) / count(*) AS g1,
       sum(-y * blacklist_count) / count(*) AS g2, sum(-y * num_of_links) / count(*) AS g3
FROM t
"""

LINEAR_PREDICTIONS_SQL = _TRAINING_SQL + """
SELECT comment_content, author, y,
       0.006 + 0.0 * count + 0.006 * blacklist_count + 0.0 * num_of_links AS prediction,
       y - (0.006 + 0.0 * count + 0.006 * blacklist_count + 0.0 * num_of_links) AS residual
FROM t
"""

GRADIENT_DESCENT_SPAM_SQL = _TRAINING_SQL.replace("WITH f AS", "WITH RECURSIVE f AS", 1) + """
, s AS (
  SELECT count(*)::DOUBLE AS m,
         sum(count) AS s1, sum(blacklist_count) AS s2, sum(num_of_links) AS s3,
         sum(count * count) AS s11, sum(count * blacklist_count) AS s12, sum(count * num_of_links) AS s13,
         sum(blacklist_count * blacklist_count) AS s22, sum(blacklist_count * num_of_links) AS s23,
         sum(num_of_links * num_of_links) AS s33,
         sum(y)::DOUBLE AS b0, sum(y * count) AS b1, sum(y * blacklist_count) AS b2,
         sum(y * num_of_links) AS b3, sum(y * y)::DOUBLE AS yy
  FROM t
),
gd AS (
  SELECT 0 AS iteration, 0.0::DOUBLE AS c0, 0.0::DOUBLE AS c1, 0.0::DOUBLE AS c2, 0.0::DOUBLE AS c3,
         false AS done
  UNION ALL
  SELECT iteration + 1,
         c0 - 0.03 * ((m * c0 + s1 * c1 + s2 * c2 + s3 * c3) - b0) / m,
         c1 - 0.03 * ((s1 * c0 + s11 * c1 + s12 * c2 + s13 * c3) - b1) / m,
         c2 - 0.03 * ((s2 * c0 + s12 * c1 + s22 * c2 + s23 * c3) - b2) / m,
         c3 - 0.03 * ((s3 * c0 + s13 * c1 + s23 * c2 + s33 * c3) - b3) / m,
         abs(0.03 * ((m * c0 + s1 * c1 + s2 * c2 + s3 * c3) - b0) / m) <= 1e-9
           AND abs(0.03 * ((s1 * c0 + s11 * c1 + s12 * c2 + s13 * c3) - b1) / m) <= 1e-9
           AND abs(0.03 * ((s2 * c0 + s12 * c1 + s22 * c2 + s23 * c3) - b2) / m) <= 1e-9
           AND abs(0.03 * ((s3 * c0 + s13 * c1 + s23 * c2 + s33 * c3) - b3) / m) <= 1e-9
  FROM gd, s
  WHERE NOT done AND iteration < 5000
)
SELECT CAST(iteration AS INTEGER) AS iteration, c0, c1, c2, c3,
       (SELECT sum((y - (gd.c0 + gd.c1 * count + gd.c2 * blacklist_count + gd.c3 * num_of_links)) ^ 2)
          / (2.0 * count(*)) FROM t) AS cost
FROM gd
"""
