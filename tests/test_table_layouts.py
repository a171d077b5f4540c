"""Ingestion of tables stored as folders, merges of added files, and damaged feeds, pages and JSON (made up here)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from blogsift.functions.text import strip_script_style
from blogsift.plans import text

WHEN = dt.datetime(2020, 1, 1)
FEED = (
    "<feed><id>tag:blogs.example,1999:blog-7</id><entry><id>tag:blogs.example,1999:blog-7.post-{n}</id>"
    '{links}<content type="html">{content}</content></entry></feed>{after}'
)
REPLIES = '<link rel="replies" type="text/html" title="3 Comments"/>'
POST_FORM = '<link rel="replies" type="application/atom+xml" title="Post Comments"/>'


def feed(n, content="text", links=REPLIES, after=""):
    return FEED.format(n=n, content=content, links=links, after=after)


def test_merges_take_added_files_once(spark, scratch_dir):
    schema = "comment_id long, comment_content string, published_date string, author string, fetched_at timestamp"

    def add(*ids):
        rows = [(i, f"c{i}", None, "a", WHEN) for i in ids]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/blog_comments.parquet")

    def merged(path):
        table = text.merge_comment_fetches(spark, path, f"{scratch_dir}/out")
        return {(r.comment_id, r.n_fetches) for r in table.collect()}

    add(1, 2, 2)
    assert merged(f"{scratch_dir}/in") == {(1, 1), (2, 2)}
    add(2, 3)
    assert merged(f"{scratch_dir}/in") == {(1, 1), (2, 3), (3, 1)}
    assert merged(f"{scratch_dir}/in/") == {(1, 1), (2, 3), (3, 1)}


def test_script_and_style_go_in_text_order(spark):
    row = spark.range(1).select(strip_script_style(F.lit("<style>a<script>b</style>c</script>d"), thorough=True))
    assert row.first()[0] == "c</script>d"
