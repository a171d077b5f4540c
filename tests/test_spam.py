"""Spam scoring: hand-worked cases and agreement with the equivalent SQL."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from blogsift.functions.text import count_blacklist, count_links
from blogsift.operators import spam as ops
from blogsift.operators.ranking import exact_quantile, with_global_row_number
from blogsift.plans import spam as jobs

from conftest import assert_same_rows, data_dir, duck

COMMENT_SCHEMA = "comment_content string, author string"


def small_case(spark):
    comments = spark.createDataFrame(
        [
            ("nice post", "ann"), ("nice post", "ann"), ("nice post", "ann"),
            ("see http://a and https://b", "bob"),
            ("buy free emails", "Anonymous"),
            ("BUY FREE", "eve"),
            (None, "zed"),
        ],
        COMMENT_SCHEMA,
    )
    known = spark.createDataFrame([("network http://c", "cy")], COMMENT_SCHEMA)
    return comments, known


def test_feature_counts(spark):
    comments, known = small_case(spark)
    f = {(r.comment_content, r.spam): r for r in ops.spam_features(comments, known).collect()}
    assert len(f) == 5
    assert f[("nice post", False)]["count"] == 3
    assert f[("see http://a and https://b", False)].num_of_links == 2
    assert f[("buy free emails", False)].blacklist_count == 7
    assert f[("buy free emails", False)].is_anonymous is True
    assert f[("network http://c", True)].blacklist_count == 1
    assert f[("BUY FREE", False)].blacklist_count == 0


def test_scores_and_labels(spark):
    comments, known = small_case(spark)
    scored = ops.scored_comments(comments, known)
    got = {r.comment_content: (round(r.spam_factor, 6), r.label) for r in scored.collect()}
    assert got["nice post"] == (0.25, 0)
    assert got["see http://a and https://b"] == (0.25, 0)
    assert got["buy free emails"] == (0.5, 1)
    assert got["network http://c"] == (0.196429, 1)
    assert got["BUY FREE"] == (0.0, 0)


def test_constant_feature_scales_to_zero(spark):
    comments = spark.createDataFrame([("a", "x"), ("b", "y")], COMMENT_SCHEMA)
    known = spark.createDataFrame([], COMMENT_SCHEMA)
    scored = ops.score_comments(ops.spam_features(comments, known))
    assert all(r.num_of_links == 0.0 and r.spam_factor == 0.0 for r in scored.collect())


@pytest.mark.parametrize("n,expected", [(49, 49), (50, 49), (51, 50), (100, 98)])
def test_exact_quantile_rank(spark, n, expected):
    df = spark.range(1, n + 1).select(F.col("id").cast("double").alias("v")).repartition(5)
    row = exact_quantile(df, "v").collect()[0]
    assert row.n == n and row.limit == expected


def test_exact_quantile_of_many_values(spark):
    """More than 200,000 distinct values, half of all rows in one, far outliers, nulls; several steps."""
    v = F.when(F.col("id") % 2 == 0, 0.25).when(F.col("id") % 1001 == 0, F.col("id") * 1e300).otherwise(1 / (F.col("id") + 1))
    df = spark.range(600_000).select(F.when(F.col("id") % 50 != 49, v).alias("v"))
    values = sorted(r.v for r in df.where("v IS NOT NULL").collect())
    assert len(set(values)) > 200_000
    for numerator in (0, 1, 40, 50, 98, 99, 100):
        rank = max(1, -(-len(values) * numerator // 100))
        assert tuple(exact_quantile(df, "v", numerator).first()) == (len(values), values[rank - 1])


def test_exact_quantile_with_a_coarse_sketch(spark, monkeypatch):
    monkeypatch.setattr("blogsift.operators.ranking.SKETCH", 20)
    df = spark.range(5000).select(((F.col("id") * 7919) % 4001).cast("double").alias("v"))
    values = sorted(r.v for r in df.collect())
    for numerator in (3, 50, 98):
        assert exact_quantile(df, "v", numerator).first().limit == values[-(-5000 * numerator // 100) - 1]


def test_exact_quantile_without_values(spark):
    assert tuple(exact_quantile(spark.createDataFrame([(None,)], "v double"), "v").first()) == (0, None)


def test_global_row_number_matches_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(7)
    ranked = with_global_row_number(df, [F.col("k").desc()], out="pos", num_partitions=6)
    rows = sorted((r.pos, r.k) for r in ranked.collect())
    assert [k for _, k in rows] == sorted((r.k for r in df.collect()), reverse=True)
    assert [p for p, _ in rows] == list(range(1, 5001))


def test_link_and_blacklist_expressions(spark):
    df = spark.createDataFrame([("HTTP://x https://y http",), ("emails network",)], "t string")
    got = df.select(count_links("t").alias("l"), count_blacklist("t").alias("b")).collect()
    assert [tuple(r) for r in got] == [(2, 0), (0, 5)]


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.spam_features, jobs.SPAM_FEATURES_SQL),
        (jobs.feature_ranges, jobs.FEATURE_RANGES_SQL),
        (jobs.scored, jobs.SPAM_SCORED_COMMENTS_SQL),
        (jobs.top_spam_comments, jobs.TOP_SPAM_COMMENTS_SQL),
        (jobs.spam_threshold, jobs.SPAM_THRESHOLD_SQL),
        (jobs.spam_flag_quantile, jobs.SPAM_FLAG_QUANTILE_SQL),
        (jobs.spam_flag_fixed_threshold, jobs.SPAM_FLAG_FIXED_THRESHOLD_SQL),
        (jobs.spam_plain_mean_score, jobs.SPAM_PLAIN_MEAN_SCORE_SQL),
        (jobs.rank_comment_features, jobs.RANK_COMMENT_FEATURES_SQL),
        (jobs.spam_score_precision_recall, jobs.SPAM_SCORE_PRECISION_RECALL_SQL),
        (jobs.spam_author_profile, jobs.SPAM_AUTHOR_PROFILE_SQL),
        (jobs.spam_link_hosts, jobs.SPAM_LINK_HOSTS_SQL),
        (jobs.repeat_counts_by_text, jobs.REPEAT_COUNTS_BY_TEXT_SQL),
        (jobs.derive_spam_blacklist, jobs.DERIVE_SPAM_BLACKLIST_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)


def test_scored_table_is_written(spark, scratch_dir):
    out = scratch_dir + "/scored"
    df = jobs.spam_scored_comments(spark, data_dir("sf0.001"), out)
    written = glob.glob(out + "/run-*")
    assert len(written) == 1
    assert df.count() == spark.read.parquet(written[0]).count() > 0
    rows = df.collect()
    assert all(0.0 <= r.spam_factor <= 1.0 for r in rows)
    assert all(r.label == 1 for r in rows if r.spam)
    assert sum(r.label for r in rows) >= 0.02 * len(rows)


def test_approx_threshold_rank_error(spark):
    d = data_dir("sf0.01")
    approx = jobs.approx_spam_threshold(spark, d).collect()[0]
    values = sorted(r.spam_factor for r in jobs.scored(spark, d).select("spam_factor").collect())
    n = len(values)
    target = (98 * n + 99) // 100
    ranks = [i + 1 for i, v in enumerate(values) if v == approx.limit]
    assert ranks, "limit must be one of the values"
    assert min(abs(r - target) for r in (ranks[0], ranks[-1])) <= 0.001 * n or ranks[0] <= target <= ranks[-1]


def test_precision_recall_by_hand(spark):
    rows = [(0.9, True), (0.5, False), (0.5, True), (0.1, False)]
    got = ops.precision_recall(spark.createDataFrame(rows, "spam_factor double, spam boolean")).collect()
    assert {tuple(r) for r in got} == {(0.9, 1, 1, 1.0, 0.5), (0.5, 3, 2, 2 / 3, 1.0), (0.1, 4, 2, 0.5, 1.0)}
    none = ops.precision_recall(spark.createDataFrame([(0.3, False)], "spam_factor double, spam boolean")).collect()
    assert [tuple(r) for r in none] == [(0.3, 1, 0, 0.0, None)]


def test_link_hosts_by_hand(spark):
    """Comments made up for the test."""
    comments = [
        ("See HTTP://Deals.Example/1 and http://deals.example.", "ann"), ("<a href=\"https://deals.example\">x</a>", "ann"),
        ("http://http://inner.example", None), ("https://... http:/none.example", "bob"), (None, "bob"), ("http://inner.example", "Ann"),
    ]
    known = [("http://deals.example:80/", ""), ("http://only-spam.example", "")]
    got = ops.link_host_counts(
        spark.createDataFrame(comments, COMMENT_SCHEMA), spark.createDataFrame(known, COMMENT_SCHEMA)
    ).collect()
    assert {tuple(r) for r in got} == {
        ("deals.example", 2, 1, 1), ("http", 1, 0, 0), ("inner.example", 2, 1, 0), ("only-spam.example", 0, 0, 1),
    }
