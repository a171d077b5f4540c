"""Linear model, descent, least squares and the logistic classifier."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from blogsift.operators import models as ops
from blogsift.operators import spam
from blogsift.plans import models as jobs

from conftest import assert_same_rows, data_dir, duck
from test_spam import small_case


def five_rows(spark):
    comments, known = small_case(spark)
    flagged = spam.flag_spam(spam.score_comments(spam.spam_features(comments, known)))
    return flagged.withColumn("y", F.when(F.col("spam"), 1).otherwise(0))


def test_first_step_and_cost(spark):
    stats = ops.linear_stats(five_rows(spark), ops.LINEAR_FEATURES, "y")
    assert stats.m == 5
    assert abs(stats.cost(np.zeros(4)) - 0.1) < 1e-12
    history = ops.gradient_descent(stats, max_iter=1)
    assert np.allclose(history[1][1], [0.006, 0.0, 0.006, 0.0])


def test_descent_cost_never_rises_and_reaches_least_squares(spark):
    rows = jobs.training_rows(spark, data_dir("sf0.001"))
    stats = ops.linear_stats(rows, ops.LINEAR_FEATURES, "y")
    history = ops.gradient_descent(stats)
    costs = [c for _, _, c in history]
    assert all(b <= a + 1e-15 for a, b in zip(costs, costs[1:]))
    coef, cost = ops.least_squares(stats)
    assert cost <= costs[-1] + 1e-12
    pdf = rows.select(*ops.LINEAR_FEATURES, "y").toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy() for f in ops.LINEAR_FEATURES])
    direct, *_ = np.linalg.lstsq(x, pdf["y"].to_numpy(dtype=float), rcond=None)
    assert np.allclose(coef, direct, atol=1e-8)
    # Cost from the sufficient statistics equals the cost summed over rows.
    for it, c, j in history[:: max(1, len(history) // 7)]:
        resid = pdf["y"].to_numpy(dtype=float) - x @ np.array(c)
        assert abs(j - (resid @ resid) / (2 * len(pdf))) < 1e-12


def test_least_squares_agrees_with_mllib(spark):
    rows = jobs.training_rows(spark, data_dir("sf0.01"))
    coef, _ = ops.least_squares(ops.linear_stats(rows, ops.LINEAR_FEATURES, "y"))
    feats = VectorAssembler(inputCols=list(ops.LINEAR_FEATURES), outputCol="f").transform(rows)
    lr = LinearRegression(featuresCol="f", labelCol="y", regParam=0.0, solver="normal", standardization=False).fit(
        feats.withColumn("y", F.col("y").cast("double")))
    assert np.allclose([lr.intercept, *lr.coefficients], coef, atol=1e-6)


def test_linear_jobs_match_sql(spark):
    d, con = data_dir("sf0.01"), duck("sf0.01")
    assert_same_rows(jobs.linear_cost_gradient(spark, d), con, jobs.LINEAR_COST_GRADIENT_SQL)
    assert_same_rows(jobs.linear_predictions(spark, d), con, jobs.LINEAR_PREDICTIONS_SQL)
    assert_same_rows(jobs.gradient_descent_spam(spark, d), con, jobs.GRADIENT_DESCENT_SPAM_SQL)


def test_split_is_reproducible_and_sized(spark):
    d = data_dir("sf0.01")
    a = {(r.comment_content, r.author, r.spam): r.split for r in jobs.spam_train_test_split(spark, d).collect()}
    shuffled = jobs.scored(spark, d).repartition(7, "author")
    b = {(r.comment_content, r.author, r.spam): r.split
         for r in ops.train_test_split(shuffled, jobs.SPLIT_KEYS, jobs.SPLIT_SEED).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "test") / len(a)
    assert abs(share - 0.2) <= 0.05


def test_classifier_confusion_and_predictions(spark, scratch_dir):
    d = data_dir("sf0.01")
    cells = jobs.spam_classifier_train_eval(spark, d, scratch_dir + "/model").collect()
    assert {(r.label, r.prediction): r.cell for r in cells} == {
        (0, 0): "true_negative", (0, 1): "false_positive", (1, 0): "false_negative", (1, 1): "true_positive"}
    n_test = jobs.split_rows(spark, d).filter("split = 'test'").count()
    assert sum(r.n for r in cells) == n_test
    test = jobs.split_rows(spark, d).filter("split = 'test'")
    majority = max(test.filter("label = 1").count(), test.filter("label = 0").count()) / n_test
    accuracy = sum(r.n for r in cells if r.label == r.prediction) / n_test
    assert accuracy >= majority - 0.01
    preds = jobs.predict_spam_holdout(spark, d, scratch_dir + "/model2").collect()
    assert len(preds) == n_test
    assert all(0.0 <= p.probability <= 1.0 and p.prediction == int(p.probability > 0.5) for p in preds)
