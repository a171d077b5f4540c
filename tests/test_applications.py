"""Jobs that put the scores, models and clusters to use, on small made-up tables."""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest
from blogsift.operators import models as ml
from blogsift.plans import ingest, models, spam

from conftest import data_dir

POST = "post_id long, id string, title string, author string, date_created string, comment_count long, post_url string, post_content string, crawled_at timestamp"


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_quarantine_lists_exactly_the_fetches_without_records(spark, scratch_dir):
    schema = "fetch_id long, url string, fetched_at timestamp, status int, body string"
    good = "<feed><entry><id>blog-1.post-2</id></entry></feed>"
    rows = [(1, "a", None, 200, good), (2, "b", None, 503, good), (3, "c", None, 200, None), (4, "d", None, 200, good + "x"), (5, "e", None, 200, "<feed/>")]
    save(spark, scratch_dir, "post_feeds", rows, schema)
    save(spark, scratch_dir, "comment_feeds", [r for r in rows if r[0] > 3], schema)
    got = {(r.feed, r.fetch_id): (r.url, r.status, r.reason) for r in ingest.feed_fetch_quarantine(spark, scratch_dir).collect()}
    assert got.keys() == {("post", 2), ("post", 3), ("post", 4), ("comment", 4)}
    assert got["post", 2][:2] == ("b", 503) and len({v[2] for v in got.values()}) == 3


def spam_tables(spark, folder, comments, known):
    save(spark, folder, "blog_comments", [(i, t, None, a, None) for i, (t, a) in enumerate(comments)],
         "comment_id long, comment_content string, published_date string, author string, fetched_at timestamp")
    save(spark, folder, "known_spam", [(i, t, "", "") for i, t in enumerate(known)],
         "spam_id long, comment_content string, published_date string, author string")


def test_scores_with_derived_blacklist(spark, scratch_dir):
    comments = [("network of work", "a"), ("WORK", "b"), ("nothing here", None)]
    spam_tables(spark, scratch_dir, comments, ["network work", "work work"])
    got = {r.comment_content: r for r in spam.spam_scores_derived_blacklist(spark, scratch_dir).collect()}
    counts = {t: t.count("work") + t.count("network") for t, _ in comments} | {"network work": 3, "work work": 2}
    assert {t: r.blacklist_count for t, r in got.items()} == {t: n / 3 for t, n in counts.items()}
    assert got["network work"].label == 1


def test_scores_without_known_spam(spark, scratch_dir):
    spam_tables(spark, scratch_dir, [("work", "a"), ("http", "b")], [])
    rows = spam.spam_scores_derived_blacklist(spark, scratch_dir).collect()
    assert [r.blacklist_count for r in rows] == [0.0, 0.0]


def test_text_classifier_beats_the_base_rate(spark):
    rows = models.spam_text_classifier(spark, data_dir("sf0.01")).collect()
    share = sum(r.label for r in rows) / len(rows)

    def loss(pairs):
        return -sum(math.log(min(max(p if y else 1 - p, 1e-6), 1 - 1e-6)) for y, p in pairs) / len(rows)

    assert loss((r.label, r.probability) for r in rows) < 0.5 * loss((r.label, share) for r in rows)


def test_logistic_fit_reaches_the_maximum(spark):
    draw = np.random.default_rng(4)
    x = draw.random((3000, 2)) ** 4
    y = (draw.random(3000) < 1 / (1 + np.exp(3 - 9 * x[:, 0]))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), 0.0, int(c)) for (a, b), c in zip(x, y)], "a double, b double, zero double, y int")
    weights = ml.fit_logistic(df, ["a", "b", "zero"], "y")
    full = np.column_stack([np.ones(3000), x, np.zeros(3000)])
    gradient = full.T @ (y - 1 / (1 + np.exp(-full @ weights)))
    assert np.abs(gradient).max() < 1e-4 and weights[3] == 0
    with pytest.raises(ValueError):
        ml.fit_logistic(df.limit(0), ["a"], "y")


def test_new_comments_get_the_kept_model(spark, scratch_dir):
    d = data_dir("sf0.01")
    rows = ingest.classify_new_feed_comments(spark, d, scratch_dir + "/new").collect()
    run = next(iter(spark.read.parquet(scratch_dir + "/new/run-*/model").toJSON().map(json.loads).collect()))
    assert len(rows) == ingest.ingest_comment_feeds(spark, d, scratch_dir + "/again").where("comment_content IS NOT NULL").count()
    for r in rows:
        z = run["intercept"] + sum(run[f] * r[f] for f in ml.CLASSIFIER_FEATURES)
        assert math.isclose(r.probability, 1 / (1 + math.exp(-z)), abs_tol=1e-9)
        assert r.prediction == (r.probability > 0.5)
