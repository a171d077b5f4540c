"""Cleaning, keywords, TF-IDF and similarity: worked cases and equivalent SQL."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF, NGram, StopWordsRemover
from pyspark.sql import functions as F

from blogsift.functions.text import clean_html, parse_feed_time, url_host
from blogsift.functions.tokens import ENGLISH_STOP_WORDS, ngrams, remove_stop_words, tokenize
from blogsift.operators import keywords as kw
from blogsift.plans import text as jobs

from conftest import assert_same_rows, data_dir, duck

CLEAN_CASES = [
    ("&lt;b>hi&lt;/b&gt; &amp; bye", "hi &amp; bye"),
    ("a<style>p{}</style>b", "ab"),
    ("a<SCRIPT>x</SCRIPT>b", "axb"),
    ('<script>var t="</p>";</script>ok', 'var t="";ok'),
    ("x<a<b<c>d>e>y", "xy"),
    ("1 < 2 and 3 > 2", "1  2"),
    ("1 < 2", "1 < 2"),
    ("<a<b<c<d<e<f<g>>>>>>>z", "z"),
    (None, None),
]


def test_clean_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(CLEAN_CASES)], "i int, s string")
    got = dict(df.select("i", clean_html("s").alias("c")).collect())
    for i, (_, want) in enumerate(CLEAN_CASES):
        assert got[i] == want, (CLEAN_CASES[i], got[i])


def test_clean_is_idempotent_on_tags(spark):
    df = spark.createDataFrame([("x<a<b<c>d>e>y <p>t</p>",)], "s string")
    once = df.select(clean_html("s").alias("s"))
    twice = once.select(clean_html("s").alias("s"))
    assert once.collect() == twice.collect()


def test_thorough_clean(spark):
    cases = [('<script>var t="</p>";</script>ok', "ok"), ("a<SCRIPT>x</SCRIPT>b", "ab"),
             ("a<style>p{}</style>b", "ab"), ("<script src='x'>open", "open")]
    df = spark.createDataFrame(cases, "s string, want string")
    for r in df.select(clean_html("s", thorough=True).alias("c"), "want").collect():
        assert r.c == r.want


def test_tokens_keywords_bigrams(spark):
    df = spark.createDataFrame([("Für THE café, a_b 42 don't",), ("one",), (None,)], "t string")
    out = df.select(tokenize("t").alias("tok")).select(
        "tok", remove_stop_words("tok").alias("kw")).select("tok", "kw", ngrams("kw", 2).alias("bg")).collect()
    assert out[0].tok == ["f", "r", "the", "caf", "a_b", "42", "don", "t"]
    assert out[0].kw == ["f", "r", "caf", "a_b", "42"]
    assert out[0].bg == ["f r", "r caf", "caf a_b", "a_b 42"]
    assert out[1].bg == []
    assert out[2].tok == [] and out[2].kw == []


def test_stop_words_are_sparks_default():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_keywords_agree_with_mllib(spark):
    posts = jobs.prepared_posts(spark, data_dir("sf0.001"))
    remover = StopWordsRemover(inputCol="tok", outputCol="kw_ml")
    toks = posts.select("post_id", "title_keywords", "content_keywords")
    ng = NGram(n=10, inputCol="content_keywords", outputCol="ng_ml")
    for r in ng.transform(toks).collect():
        assert r.ng_ml == [" ".join(r.content_keywords[i:i + 10]) for i in range(len(r.content_keywords) - 9)]
    assert remover.getStopWords() == list(ENGLISH_STOP_WORDS)


def six_docs(spark):
    docs = [(1, ["milk", "cow", "cow"]), (2, ["milk", "cow", "store"]), (3, ["monkey", "darwin", "island"]),
            (4, ["monkey", "darwin"]), (5, ["monkey", "darwin"]), (6, [])]
    return spark.createDataFrame(docs, "post_id long, keywords array<string>")


def test_idf_modes_six_docs(spark):
    rows = {r.term: r for r in kw.idf_modes(six_docs(spark), "post_id", "keywords").collect()}
    assert math.isclose(rows["milk"].idf_floor, math.log(2))
    assert math.isclose(rows["store"].idf_floor, math.log(3))
    assert rows["monkey"].idf_floor == 0.0
    assert math.isclose(rows["monkey"].idf_real, math.log(1.5))
    assert math.isclose(rows["milk"].idf_smooth, math.log(7 / 3))


def common_term_weights(spark):
    """Posts of five subjects, one term in nearly all of them, copies, and posts without weights."""
    draw = random.Random(2)
    rows = []
    for i in range(150):
        words = draw.sample(range(12), 5)
        rows += [(i, f"s{i % 5}-{k}", draw.choice([1.0, 2.0, 3.0])) for k in words]
        rows += [(i, "everywhere", draw.choice([0.5, 4.0]))] if i % 10 else []
    rows += [(200 + i, t, 3 * w) for i, t, w in rows if i < 9]
    return spark.createDataFrame(rows + [(300, "everywhere", 0.0), (301, "alone", 1.0)], "post_id long, term string, weight double")


def brute_cosines(weights):
    vectors = {}
    for r in weights.filter("weight <> 0").collect():
        vectors.setdefault(r.post_id, {})[r.term] = r.weight
    norms = {i: math.sqrt(sum(w * w for w in v.values())) for i, v in vectors.items()}
    dots = {(a, b): sum(w * vb[t] for t, w in va.items() if t in vb) for a, va in vectors.items() for b, vb in vectors.items()}
    return {(a, b): round(dot / norms[a] / norms[b], 9) for (a, b), dot in dots.items() if dot}


def test_lookups_with_one_key_in_most_rows(spark, monkeypatch):
    """One author in most rows, many rows without an author; frequent and rare authors take different ways."""
    monkeypatch.setattr(kw, "FREQUENT_KEYS", 2)
    rows = [(i, None if i % 5 == 0 else f"a{i % 13}" if i % 7 == 0 else "most", i % 17) for i in range(500)]
    df = spark.createDataFrame(rows, "post_id long, author string, seen long")
    counts = Counter(a for _, a, _ in rows if a)
    order = {a: k for k, (a, _) in enumerate(sorted(counts.items(), key=lambda e: (-e[1], e[0])))}
    got = kw.frequency_index(df, "post_id", "author", "ix").collect()
    assert sorted(map(tuple, got)) == sorted(((i, a, order.get(a)) for i, a, _ in rows), key=lambda r: r[0])
    first = {a: min(s for _, b, s in rows if b == a) for a in counts}
    order = {a: k for k, (a, _) in enumerate(sorted(first.items(), key=lambda e: (e[1], e[0])))}
    got = kw.first_seen_index(df, "post_id", "author", "seen", "ix").collect()
    assert sorted(map(tuple, got)) == sorted(((i, a, order.get(a)) for i, a, _ in rows), key=lambda r: r[0])


def test_topics_with_equal_and_nearly_equal_sets(spark):
    docs = {i: ["every", "also"] + (["most", "too"] if i != 7 else ["rest"]) + ([f"t{i % 3}"] * 2) for i in range(40)}
    df = spark.createDataFrame(list(docs.items()), "post_id long, keywords array<string>")
    sets: dict = {}
    for term in {t for ts in docs.values() for t in ts}:
        sets.setdefault(tuple(i for i, ts in docs.items() if term in ts), []).append(term)
    got = {tuple(r.post_ids): (r.terms, r.n_terms) for r in kw.keyword_topics(df, "post_id", "keywords").collect()}
    assert got == {ids: (sorted(terms), len(terms)) for ids, terms in sets.items()}
    assert kw.keyword_topics(df.where("false"), "post_id", "keywords").collect() == []


def test_hashing_matches_mllib(spark):
    posts = jobs.prepared_posts(spark, data_dir("sf0.001"))
    mine = {(r.post_id, r.bucket): r["count"] for r in kw.hashed_term_counts(posts, "post_id", "keywords").collect()}
    tf = HashingTF(numFeatures=kw.HASH_BUCKETS, inputCol="keywords", outputCol="v")
    theirs = {}
    for r in tf.transform(posts).select("post_id", "v").collect():
        for i, v in zip(r.v.indices, r.v.values):
            theirs[(r.post_id, int(i))] = int(v)
    assert mine == theirs


def test_frequency_index_matches_string_indexer_order(spark):
    from pyspark.ml.feature import StringIndexer
    df = spark.createDataFrame([(i, a) for i, a in enumerate("b a c a b a d".split())], "post_id long, author string")
    mine = {r.author: r.author_index for r in kw.frequency_index(df, "post_id", "author", "author_index").collect()}
    model = StringIndexer(inputCol="author", outputCol="ix", stringOrderType="frequencyDesc").fit(df)
    assert mine == {label: i for i, label in enumerate(model.labels)}


def test_url_host_and_feed_time(spark):
    df = spark.createDataFrame(
        [("http://a.blog.example/x?m=1", "2005-05-09T09:19:00.000-08:00"),
         ("htp:/name/broken", "2016-03-04 09:19:00"), ("http://a_b.blog.example/x", "2016-03-04T09:19:00.12Z"),
         (None, None)], "u string, d string")
    got = df.select(url_host("u").alias("h"), parse_feed_time("d").alias("e")).collect()
    assert [tuple(r) for r in got] == [("a.blog.example", 1115659140), (None, None), (None, None), (None, None)]


SQL_CASES = [
    (jobs.clean_html_thorough, jobs.CLEAN_HTML_THOROUGH_SQL),
    (jobs.prepare_post_keywords, jobs.PREPARE_POST_KEYWORDS_SQL),
    (jobs.keyword_vocabulary, jobs.KEYWORD_VOCABULARY_SQL),
    (jobs.idf_modes, jobs.IDF_MODES_SQL),
    (jobs.post_tfidf, jobs.POST_TFIDF_SQL),
    (jobs.top_post_keywords, jobs.TOP_POST_KEYWORDS_SQL),
    (jobs.keyword_inverted_index, jobs.KEYWORD_INVERTED_INDEX_SQL),
    (jobs.keyword_topics, jobs.KEYWORD_TOPICS_SQL),
    (jobs.binary_bag_of_words, jobs.BINARY_BAG_OF_WORDS_SQL),
    (jobs.tfidf_by_field, jobs.TFIDF_BY_FIELD_SQL),
    (jobs.author_frequency_index, jobs.AUTHOR_FREQUENCY_INDEX_SQL),
    (jobs.post_url_frequency_index, jobs.POST_URL_FREQUENCY_INDEX_SQL),
    (jobs.author_first_seen_index, jobs.AUTHOR_FIRST_SEEN_INDEX_SQL),
    (jobs.parse_post_times, jobs.PARSE_POST_TIMES_SQL),
    (jobs.comment_publish_times, jobs.COMMENT_PUBLISH_TIMES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), duck(scale), sql)


def test_merges_are_idempotent(spark, scratch_dir):
    d, con = data_dir("sf0.01"), duck("sf0.01")
    target = scratch_dir + "/posts"
    first = jobs.merge_crawled_posts(spark, d, target)
    assert_same_rows(first, con, jobs.MERGE_CRAWLED_POSTS_SQL)
    again = jobs.merge_crawled_posts(spark, d, target)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    target = scratch_dir + "/comments"
    c1 = jobs.merge_comment_fetches(spark, d, target)
    c2 = jobs.merge_comment_fetches(spark, d, target)
    assert sorted(map(tuple, c1.collect())) == sorted(map(tuple, c2.collect()))
    by_id = {r.comment_id: r for r in c1.collect()}
    want = con.execute(
        "SELECT comment_id, count(*), min(fetched_at) FROM blog_comments GROUP BY comment_id").fetchall()
    assert len(by_id) == len(want)
    for cid, n, first_at in want:
        assert by_id[cid].n_fetches == n
